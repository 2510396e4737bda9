"""Remove byte ranges from texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratehouse.llm import arrays
from ratehouse.llm.frames import to_utf8_bytes

SPAN_REMOVAL_TYPE = (
    "kept binary, n_removed long, spans array<struct<start: long, end: long>>"
)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte range ``[start, end)`` of each of the ``spans`` from ``text``.

    Spans may overlap, and null means no spans. Returns a struct of the remaining bytes (``kept``),
    the number of bytes removed (``n_removed``), and the merged removed ranges (``spans``).
    """

    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for rows in arrays.iter_text_slices(texts):
                yield _remove_spans_arrow(texts[rows], span_lists[rows])

    # Nondeterministic so that the optimizer does not re-evaluate the UDF for a filter on its result.
    return F.arrow_udf(remove_from_batches, SPAN_REMOVAL_TYPE).asNondeterministic()(
        to_utf8_bytes(text), spans
    )


def _remove_spans_arrow(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_strings(texts)
    spans, span_offsets = arrays.flatten_lists(span_lists)
    row_prefix = arrays.offsets_to_row_indices(span_offsets) << 32
    starts, ends = arrays.merge_intervals(
        row_prefix + spans.field("start").to_numpy(),
        row_prefix + spans.field("end").to_numpy(),
    )
    text_idx = starts >> 32
    start = starts & 0xFFFFFFFF
    length = ends - starts
    keep_mask = np.ones(len(data), bool)
    keep_mask[arrays.concat_ranges(offsets[text_idx] + start, length)] = False
    merged_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    removed_before = arrays.lengths_to_offsets(length)[merged_offsets]
    return arrays.build_struct_array(
        kept=arrays.build_binary_array(data[keep_mask], offsets - removed_before),
        n_removed=np.diff(removed_before),
        spans=arrays.build_list_array(
            arrays.build_struct_array(start=start, end=start + length), merged_offsets
        ),
    )
