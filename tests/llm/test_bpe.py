import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratehouse.llm import byte_bpe, chunk_bpe
from ratehouse.llm.byte_bpe import ByteBpe
from ratehouse.llm.chunk_bpe import encode_documents, fit_codec
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000\ufeff",
    *(
        "  ",
        "\n\n",
        "'s",
        "'",
        "ll",
        "the",
        "ing",
        "A",
        "é",
        "à",
        "日本",
        "🙂",
        "12",
        "3",
    ),
    *(".", ",", "!", "...", "<|endoftext|>", "<|", "|>"),
]


@pytest.fixture(scope="module")
def bpe(tokenizer_file):
    return ByteBpe(tokenizer_file.read_text(encoding="utf-8"))


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_reference_and_round_trips(bpe, ids_of, texts):
    ids, offsets = bpe.encode(pa.array(texts, pa.binary()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )
    assert bpe.decode(ids, offsets).to_pylist() == texts


def test_encoding_is_correct_when_word_cache_overflows(bpe, ids_of, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 1_000)
    for text in (generate_text(seed % 3, 40) for seed in range(8)):
        assert bpe.encode(pa.array([text], pa.binary()))[0].tolist() == ids_of(text)


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(
            tokenizer_file.with_name("word_bpe_49k.json").read_text(encoding="utf-8")
        )


@pytest.mark.parametrize("mean_chunk", [3, 256])
def test_chunked_encoding_matches_full_text_encoding(
    spark, ids_of, monkeypatch, mean_chunk
):
    monkeypatch.setattr(chunk_bpe, "MEAN_CHUNK", mean_chunk)
    rng = random.Random(0)
    passage = "".join(rng.choices(TEXT_FRAGMENTS, k=800))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=i)) + passage[i:] for i in range(100)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    encoded_df = encode_documents(documents(spark, rows, clashing=True))
    expected = (
        (*row, *CONFLICTING_COLUMNS, ids_of(row[1]), len(ids_of(row[1])))
        for row in rows
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)


def test_codec_shares_chunks_of_shifted_passage_and_respects_limit(
    spark, tokenizer_file
):
    passage = generate_text("passage", 2_000)
    docs_df = documents(
        spark, [(i, f"{generate_text(i, 100 + i)} {passage}") for i in range(5)]
    )
    chunks = fit_codec(docs_df).shared_chunks.value["chunk"].to_pylist()
    assert all(chunk in passage.encode() for chunk in chunks)
    assert sum(map(len, chunks)) > 0.75 * len(passage.encode())
    assert len(fit_codec(docs_df, max_shared_chunks=3).shared_chunks.value) == 3


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(256), 1000, 50256, 60000], k=size) for size in range(40)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, 64]]], "ids array<int>"
    )
    decoded = ids_df.select(
        fit_codec(documents(spark, [])).decode(F.col("ids"))
    ).collect()
    expected = library.decode_batch(id_lists, skip_special_tokens=False)
    assert [text for (text,) in decoded] == [*expected, "", "a"]


def test_handles_empty_input(spark, tokenizer_file):
    assert encode_documents(documents(spark, [])).collect() == []
