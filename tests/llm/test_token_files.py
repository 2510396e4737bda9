import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratehouse.llm import pfor
from ratehouse.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


@given(
    st.lists(st.integers(0, 32), max_size=6), st.integers(0, 100), st.integers(0, 2**32)
)
def test_pfor_blocks_round_trip(bit_widths, percentile, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2 ** np.repeat(np.array(bit_widths, int), pfor.BLOCK_SIZE))
    values[rng.random(len(values)) < 0.03] = 2**32 - 1
    data, offsets = pfor.pack(values, percentile)
    assert pfor.unpack(data, offsets[:-1]).tolist() == values.tolist()


def test_outliers_do_not_increase_block_bit_width():
    values = 40_000 + np.arange(128) % 8
    values[[5, 77]] = 50_000
    data, _ = pfor.pack(values, 90)
    assert data[:7].view(pfor.HEADER_DTYPE).tolist() == [(40_000, 3, 2, 2)]
    assert len(data) == 7 + 3 * 16 + 2 * 3
    assert len(pfor.pack(np.full(128, 9), 90)[0]) == 7


def test_files_contain_all_documents_in_order(spark, tmp_path, ids_of):
    rows = [
        *((100 - i, generate_text(i, i)) for i in range(100)),
        *make_edge_case_rows(),
        (50, "word " * 500_000),
    ]
    output_dir = str(tmp_path / "odd [name]")
    docs = documents(spark, rows, clashing=True)
    manifest_df = write_token_files(
        docs, output_dir, end_id=7, tokens_per_file=1_000
    ).orderBy("start")

    token_stream, expected = [], []
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ):
        ids = [*ids_of(text), 7]
        expected.append((doc_id, len(token_stream), len(ids), ids))
        token_stream += ids
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )

    for entry in manifest_df.collect():
        with pa.OSFile(f"{output_dir}/{entry.file}") as file:
            start, stop = entry.n_tokens // 3, entry.n_tokens // 2
            token_slice = TokenFile(file).tokens(start, stop)
        assert (
            token_slice.tolist()
            == token_stream[entry.start + start : entry.start + stop]
        )
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir)


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="whole token file"):
        TokenFile(pa.BufferReader(bytes(100)))


def test_handles_empty_corpus(spark, tmp_path, tokenizer_file):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
