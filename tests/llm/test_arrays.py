import numpy as np
import pytest

from ratehouse.llm import arrays


@pytest.mark.parametrize("bits", [0, 3, 15, 64])
@pytest.mark.parametrize("size", [0, 1, 255, 256, 70_000])
def test_factorizes_values_in_first_occurrence_order(bits, size):
    values = np.random.default_rng(0).integers(0, 1 << bits, size, np.uint64)
    first_index_by_value = {}
    expected = [
        first_index_by_value.setdefault(value, i)
        for i, value in enumerate(values.tolist())
    ]
    first_indices, codes = arrays.numbered(values)
    assert (
        arrays.find_first_occurrences(values).tolist()
        == first_indices[codes].tolist()
        == expected
    )
    assert first_indices.tolist() == list(first_index_by_value.values())


@pytest.mark.parametrize("bits", [2, 29, 63])
@pytest.mark.parametrize("size", [0, 1, 5_000])
def test_argsort_columns_matches_lexsort_for_any_bit_width(bits, size):
    rng = np.random.default_rng(0)
    columns = (
        rng.random(size) < 0.5,
        rng.choice(rng.integers(-(1 << bits), 1 << bits, 20), size),
        rng.choice(np.int32([-(2**31), -1, 0, 1, 2**31 - 1]), size),
    )
    assert (
        arrays.argsort_columns(*columns).tolist() == np.lexsort(columns[::-1]).tolist()
    )
