"""Extract article text from web pages using wrappers (page templates) inferred per host.

Inference uses every page without shuffling any of them: each task aligns its input pages into
partial wrappers, and only those are shuffled and merged by host.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.arrays import split_batches
from ratehouse.llm.frames import keep, to_utf8_bytes
from ratehouse.llm.html_tokens import parse_page
from ratehouse.llm.main_text import extract_article_text
from ratehouse.llm.wrappers import Wrapper
from ratehouse.operators.skew import salted_join

MAX_TERMS_IN_MEMORY = 100_000
MAX_WRAPPERS_IN_MEMORY = 256
# Number of groups per host in the first stage of merging partial wrappers.
MERGE_GROUPS = 64
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_WRAPPER_SCHEMA = "host string, wrapper binary"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one serialized ``wrapper`` per ``host`` from the ``url`` and ``html`` columns.

    Deserialize with ``Wrapper.from_bytes``. Pages without a host belong to no site and are skipped.
    """
    return (
        _with_host(pages)
        .filter("host != ''")
        .mapInArrow(_learn_wrappers, _WRAPPER_SCHEMA)
        .repartition("host", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_GROUPS)))
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(_merge_wrappers, _WRAPPER_SCHEMA)
        .repartition("host")
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(_merge_wrappers, _WRAPPER_SCHEMA)
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null HTML or a page without an article yields an empty string.

    ``wrappers`` are inferred from ``pages`` by default. A page with none gets a single-page wrapper.
    """
    if wrappers is None:
        wrappers = keep(infer_wrappers(pages).hint("rebalance"))
    pages_with_wrappers = salted_join(
        _with_host(pages, "page_id", "url"), wrappers, ["host"], "left"
    )
    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema
    return pages_with_wrappers.mapInArrow(_extract_texts, schema)


def _with_host(pages: DataFrame, *columns: str) -> DataFrame:
    host = F.lower(
        F.regexp_extract(F.coalesce(pages["url"], F.lit("")), _HOST_PATTERN, 1)
    )
    return pages.select(
        *columns, host.alias("host"), to_utf8_bytes(pages["html"]).alias("text")
    )


def _wrappers_to_batch(wrappers: dict[str, Wrapper]) -> pa.RecordBatch:
    serialized = pa.array(
        [wrapper.to_bytes() for wrapper in wrappers.values()], pa.binary()
    )
    return pa.record_batch(
        {"host": pa.array(wrappers.keys(), pa.string()), "wrapper": serialized}
    )


def _learn_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers, num_terms = defaultdict(Wrapper), 0
    for batch in split_batches(batches):
        for host, page in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
            num_terms -= wrappers[host].size if host in wrappers else 0
            wrappers[host].absorb_page(parse_page(page.decode(errors="replace")))
            num_terms += wrappers[host].size
        if num_terms > MAX_TERMS_IN_MEMORY:
            yield _wrappers_to_batch(wrappers)
            wrappers, num_terms = defaultdict(Wrapper), 0
    yield _wrappers_to_batch(wrappers)


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers = defaultdict(Wrapper)
    rows = (row for batch in batches for row in batch.to_pylist())
    for host, host_rows in groupby(rows, itemgetter("host")):
        for row in host_rows:
            wrappers[host].absorb_wrapper(Wrapper.from_bytes(row["wrapper"]))
        if len(wrappers) >= MAX_WRAPPERS_IN_MEMORY:
            yield _wrappers_to_batch(wrappers)
            wrappers.clear()
    yield _wrappers_to_batch(wrappers)


def _extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = [""] * len(batch)
        rows = zip(batch["wrapper"].fill_null(b"").to_pylist(), range(len(batch)))
        for serialized, group in groupby(sorted(rows), itemgetter(0)):
            host_wrapper = Wrapper.from_bytes(serialized) if serialized else None
            for _, row_idx in group:
                page = parse_page(
                    batch["text"][row_idx].as_py().decode(errors="replace")
                )
                wrapper = host_wrapper or Wrapper()
                if not host_wrapper:
                    wrapper.absorb_page(page)
                texts[row_idx] = extract_article_text(page, wrapper.root)
        yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts))
