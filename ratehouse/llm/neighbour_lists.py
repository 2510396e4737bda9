"""Executor-side functions for the neighbour graph: score small groups and merge neighbour lists.

Vectors are encoded as a ``code``: the unit vector in float16. A ``NEIGHBOUR_LIST_SCHEMA`` row holds
a node's top neighbours (``others``) and their ``scores`` in descending score order. A row with a
code is the node's current neighbour list; a row with a null code holds new candidates.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ratehouse.llm import arrays

NEIGHBOUR_LIST_SCHEMA = "node long, code binary, others array<long>, scores array<float>, fresh array<boolean>"
_MAX_VALUES_PER_BATCH = 2 << 20


def pad_and_scale_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return zero-padded rows, scaled by powers of two so that their squares stay in range."""
    values, offsets = arrays.flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def encode(vectors: pa.Array, dimensions: int) -> pa.Array:
    matrix = pad_and_scale_vectors(vectors, dimensions)
    unit_vectors = matrix[:, :dimensions] / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    return arrays.build_binary_array(
        unit_vectors.astype("<f2"), 2 * dimensions * np.arange(len(vectors) + 1)
    )


def decode(codes: pa.Array) -> np.ndarray:
    matrix = (
        arrays.flatten_strings(codes)[0]
        .view("<f2")
        .reshape(len(codes), -1)
        .astype(np.float32)
    )
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix) + 1e-30)[:, None]
    return matrix


def cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the cosine similarity of each pair of vectors in double precision."""
    dimensions = max(
        side.value_lengths().to_numpy().max(initial=1) for side in (left, right)
    )
    a = pad_and_scale_vectors(left, dimensions)
    b = pad_and_scale_vectors(right, dimensions)
    return pa.array(
        (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    )


def cells(codes: pa.Array, num_tables: int, num_bits: int) -> pa.Array:
    """Return each code's random-hyperplane LSH bucket per table. The first table has one bucket."""
    vectors = decode(codes)
    hyperplanes = np.random.default_rng(0).standard_normal(
        (vectors.shape[1], num_tables * num_bits)
    )
    sign_bits = (vectors @ hyperplanes > 0).reshape(len(codes), num_tables, num_bits)
    bucket_ids = sign_bits @ (1 << np.arange(num_bits)) * (
        np.arange(num_tables) > 0
    ) * num_tables + np.arange(num_tables)
    return arrays.build_list_array(
        bucket_ids.ravel(), num_tables * np.arange(len(codes) + 1)
    )


class _Side(NamedTuple):
    node: np.ndarray
    vector: np.ndarray
    floor: (
        np.ndarray
    )  # Score a candidate must exceed to enter this node's neighbour list
    fresh: np.ndarray
    offsets: list[int]

    @classmethod
    def of(cls, groups: pa.Array) -> "_Side":
        entries, offsets = arrays.flatten_lists(groups)
        node, code, threshold, is_new = entries.flatten()
        return cls(
            np.asarray(node),
            decode(code),
            np.asarray(threshold),
            np.asarray(is_new),
            offsets,
        )


def make_offers(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each node in a row's ``visitors``, yield the ``members`` that would improve its list.

    Without a ``visitors`` column, members are compared with each other, skipping pairs where both
    were already present in the previous iteration.
    """
    for batch in batches:
        entries, offsets = arrays.flatten_lists(batch["members"])
        sizes = np.diff(offsets)
        if is_self_join := "visitors" not in batch.column_names:
            sizes = 2 * sizes
        else:
            sizes = sizes + batch["visitors"].value_lengths().to_numpy()
        values_per_entry = max(len(entries.field("code")[0].as_py()) // 2, width)
        for rows in arrays.iter_bounded_slices(
            sizes * values_per_entry, _MAX_VALUES_PER_BATCH
        ):
            members = _Side.of(batch["members"][rows])
            queries = members if is_self_join else _Side.of(batch["visitors"][rows])
            node, neighbour, score = map(
                np.concatenate, zip(*_find_better_candidates(queries, members, width))
            )
            yield _select_top_neighbours(
                node, neighbour, score, np.ones(len(node), bool), width
            )


def _find_better_candidates(
    queries: _Side, members: _Side, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for (q_start, q_end), (m_start, m_end) in zip(
        pairwise(queries.offsets), pairwise(members.offsets)
    ):
        scores = queries.vector[q_start:q_end] @ members.vector[m_start:m_end].T
        is_better = scores > queries.floor[q_start:q_end, None]
        if queries is members:
            is_better &= (
                queries.node[q_start:q_end, None] != members.node[m_start:m_end]
            )
            is_better &= (
                queries.fresh[q_start:q_end, None] | members.fresh[m_start:m_end]
            )
        if m_end - m_start > 3 * width:
            is_better &= (
                scores >= np.partition(scores, -width - 1, axis=1)[:, -width - 1, None]
            )
        row, column = np.divmod(np.flatnonzero(is_better), m_end - m_start)
        yield queries.node[q_start + row], members.node[m_start + column], scores[
            row, column
        ]


def merge_offers(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge candidates into neighbour lists and flag additions as ``fresh``. Sort by node first."""
    bounded_batches = (
        batch[rows]
        for batch in batches
        for rows in arrays.iter_bounded_slices(
            batch["others"].value_lengths(), _MAX_VALUES_PER_BATCH // 8
        )
    )
    for batch in arrays.rebatch_by_key(bounded_batches, "node"):
        neighbours, offsets = arrays.flatten_lists(batch["others"])
        row = arrays.offsets_to_row_indices(offsets)
        scores = batch["scores"].flatten().to_numpy()
        is_candidate = np.asarray(batch["code"].is_null())
        node = batch["node"].to_numpy()[row]
        current_lists = batch.filter(~is_candidate)
        yield _select_top_neighbours(
            node, neighbours.to_numpy(), scores, is_candidate[row], width, current_lists
        )


def _select_top_neighbours(
    node: np.ndarray,
    neighbour: np.ndarray,
    score: np.ndarray,
    is_new: np.ndarray,
    width: int,
    current_lists: pa.RecordBatch | None = None,
) -> pa.RecordBatch:
    """Select the top ``width`` distinct neighbours per node, breaking ties by the smaller id."""
    order = np.lexsort((is_new, neighbour, node))
    order = order[arrays.find_run_starts(node[order], neighbour[order])]
    order = order[np.lexsort((-score[order], node[order]))]
    nodes = (
        arrays.distinct(node)
        if current_lists is None
        else current_lists["node"].to_numpy()
    )
    starts = np.searchsorted(node[order], nodes)
    lengths = np.minimum(np.diff(starts, append=len(order)), width)
    top_indices = order[arrays.concat_ranges(starts, lengths)]
    offsets = arrays.lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "node": nodes,
            "code": (
                pa.nulls(len(nodes), pa.binary())
                if current_lists is None
                else current_lists["code"]
            ),
            "others": arrays.build_list_array(neighbour[top_indices], offsets),
            "scores": arrays.build_list_array(score[top_indices], offsets),
            "fresh": arrays.build_list_array(is_new[top_indices], offsets),
        }
    )
