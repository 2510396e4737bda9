"""Detect and drop training documents that overlap with a benchmark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.frames import keep, left_join_sparse, pack_keyed_rows
from ratehouse.llm.positional_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
)
from ratehouse.scratch import temporary_folder

_COVERED_WORDS_SQL = """
    aggregate(
        spans,
        named_struct('words', 0L, 'reach', 0L),
        (seen, span) -> named_struct(
            'words', seen.words + greatest(0L, span.end - greatest(span.start, seen.reach)),
            'reach', greatest(span.end, seen.reach)),
        seen -> seen.words)
"""


def measure_contamination_in_index(
    index: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    slop: int = 0,
    percent: int = 5,
) -> DataFrame:
    """Measure the overlap between a stored index and a benchmark (``item_id``, ``text``).

    A word is a hit if it falls within a match of ``window`` consecutive words of a benchmark item,
    as found by :func:`find_phrases`. For every indexed row, returns its ``key``, ``doc_id``,
    ``n_words``, ``n_hit``, the sorted distinct ``items`` as strings, the matched ``spans``, and
    ``contaminated``, which is true if there are hits and they cover at least ``percent`` percent of
    the words. An item with a null id counts toward hits but is not listed in ``items``.
    """
    hits_df = (
        find_phrases(index, benchmark, window=window, slop=slop)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        )
        .withColumn("n_hit", F.expr(_COVERED_WORDS_SQL))
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        get_indexed_documents(index)
        .join(hits_df, "key", "left")
        .select(
            "key",
            "key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array()).alias("items"),
            F.coalesce("spans", F.array()).alias("spans"),
            ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, **rule: int
) -> DataFrame:
    """Run :func:`measure_contamination_in_index` on a temporary index built from ``docs``."""
    with temporary_folder(docs.sparkSession, "index") as folder:
        index = build_index(docs, f"{folder}/segments")
        return keep(measure_contamination_in_index(index, benchmark, **rule))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **rule: int) -> DataFrame:
    """Return the uncontaminated rows, preserving all columns."""
    report_df = measure_contamination(docs, benchmark, **rule)
    contaminated_df = keep(
        report_df.filter("contaminated").select("key", "contaminated")
    )
    return (
        left_join_sparse(pack_keyed_rows(docs), contaminated_df)
        .filter("contaminated IS NULL")
        .select("row.*")
    )
