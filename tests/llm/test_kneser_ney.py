import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ratehouse.llm import arrays, kneser_ney, ngram_counts, task_files
from ratehouse.llm.hash_arrays import ShardFile, writing_shards
from ratehouse.llm.kneser_ney import LanguageModel, train_language_model
from tests.llm.corpus import WORDS, documents, make_edge_case_rows, split_words


class ReferenceModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.frequency = Counter(
            ngram[-1] for text in texts for ngram in self.ngrams(text)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_freqs[c] for c in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimated = [
                    c - (c + 1) * y * count_freqs[c + 1] / count_freqs[c]
                    for c in (1, 2, 3)
                ]
                if min(estimated) > 0:
                    self.discounts[n] = [0, *estimated]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(next_counts.values()),
                sum(self.off(context, c) for c in next_counts.values()),
            )
            for context, next_counts in self.followers.items()
        }

    def ngrams(self, text):
        tokens = [*["<s>"] * (self.order - 1), *split_words(text), "</s>"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def off(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.frequency) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(ngram[-1], 0),
            self.sums[context],
        )
        return (
            count - self.off(context, count) + discount_mass * lower_order_prob
        ) / total

    def scores(self, text):
        ngrams = self.ngrams(text)
        smoothed_total = self.frequency.total() + len(self.frequency) + 1
        counts = [self.frequency[ngram[-1]] for ngram in ngrams]
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(ngrams)),
        )


def generate_markov_text(seed):
    """Generate text from a Markov chain in which each word has a few likely successors."""
    rng = random.Random(seed)
    word_index = 0
    words = []
    for _ in range(60):
        word_index = (7 * word_index + int(rng.paretovariate(0.9))) % 300
        words.append(WORDS[word_index])
    return " ".join(words)


def score_documents(spark, model, rows):
    docs = documents(spark, rows)
    return docs.select("text", model.score(docs["text"])).collect()


@pytest.mark.parametrize(
    ("order", "waves", "files"), [(2, 1, 2), (3, 3, 1), (5, 2, 64)]
)
def test_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order, waves, files
):
    monkeypatch.setattr(ngram_counts, "FILES_PER_WAVE", files)
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 10_000)
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_WORD_SHARD", 100_000)
    train_rows = [
        *((i, generate_markov_text(i)) for i in range(300)),
        *make_edge_case_rows(),
    ]
    held_out_rows = [
        (1, generate_markov_text(-1000)),
        (2, "never seen WORDS la la"),
        (3, None),
    ]
    docs = documents(spark, train_rows, clashing=True)
    train_language_model(docs, str(tmp_path), order=order, waves=waves)

    model = LanguageModel(spark, str(tmp_path))
    reference = ReferenceModel([t for _, t in train_rows], order)
    assert model.training_tokens == reference.frequency.total()
    for text, scores in score_documents(spark, model, train_rows[280:] + held_out_rows):
        assert tuple(scores) == pytest.approx(reference.scores(text), rel=1e-9)
    context = reference.ngrams(generate_markov_text(0))[9][:-1]
    vocabulary = [*reference.frequency, "unknown"]
    assert sum(
        reference.probability((*context, token)) for token in vocabulary
    ) == pytest.approx(1)


def test_held_out_text_outscores_unigram_baseline_and_reversed_text(spark, tmp_path):
    docs = documents(spark, [(i, generate_markov_text(i)) for i in range(300)])
    model = train_language_model(docs, str(tmp_path), waves=1)
    text = generate_markov_text("held out")
    reversed_text = " ".join(reversed(text.split()))
    (_, scores), (_, reversed_scores) = score_documents(
        spark, model, [(1, text), (2, reversed_text)]
    )
    assert scores.score > scores.unigram_score + 20
    assert 5 * scores.perplexity < reversed_scores.perplexity
    with pytest.raises(FileExistsError):
        train_language_model(docs, str(tmp_path))


def test_trains_and_scores_on_unmounted_storage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(task_files, "_is_mounted", lambda uri: False)
    for name in ("first", "second"):
        rows = [(i, generate_markov_text(f"{name} {i}")) for i in range(20)]
        model = train_language_model(
            documents(spark, rows), f"{tmp_path}/{name}/a model", waves=1
        )
        ((text, scores),) = score_documents(spark, model, rows[:1])
        assert tuple(scores) == pytest.approx(
            ReferenceModel([t for _, t in rows], 3).scores(text)
        )


def test_ngram_lookups_are_deduplicated(spark, tmp_path, monkeypatch):
    text = "one two three " * 500
    lookup_sizes = []
    original_look_up = ngram_counts.CountTable.look_up
    metadata = train_language_model(
        documents(spark, [(1, text)]), str(tmp_path), waves=1
    )._facts

    def look_up_spy(table, ngrams):
        lookup_sizes.append(ngrams.shape[1])
        return original_look_up(table, ngrams)

    monkeypatch.setattr(ngram_counts.CountTable, "look_up", look_up_spy)
    (scores,) = kneser_ney._score_texts(
        metadata, metadata.tables(str(tmp_path)), pa.array([text])
    ).to_pylist()
    assert tuple(scores.values()) == pytest.approx(
        ReferenceModel([text], 3).scores(text), rel=1e-9
    )
    assert max(lookup_sizes) < 10


@pytest.mark.parametrize(("most_waiting", "sums"), [(1_000, 1), (400, 3)])
def test_shard_aggregation_is_deferred_until_buffer_fills(
    monkeypatch, most_waiting, sums
):
    table = ngram_counts.CountTable("", "", "t", 1, 1, 1)
    batch_sizes = []
    original_summed = ngram_counts._summed
    block = table.blocks(
        np.arange(100, dtype=np.uint8)[None], np.full((1, 100), 200, np.uint8)
    )

    def summed_spy(ngrams, counts):
        batch_sizes.append(ngrams.shape[1])
        return original_summed(ngrams, counts)

    monkeypatch.setattr(ngram_counts, "_summed", summed_spy)
    monkeypatch.setattr(ngram_counts, "MOST_WAITING", most_waiting)
    _, _, counts = ngram_counts._sum_shard_counts(
        table, ngram_counts._iter_shard_runs([block] * 10)
    )
    assert counts.tolist() == [[2_000] * 100]
    assert len(batch_sizes) == sums and max(batch_sizes) <= most_waiting + 100


def test_trains_on_empty_corpus(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path), waves=1)
    assert [tuple(s) for _, s in score_documents(spark, model, [(1, "two words")])] == [
        (3, 0, 0, 0, 1)
    ]


@pytest.mark.parametrize("whole_keys", [False, True])
@pytest.mark.parametrize(
    "sizes", [[0], [1], [17], [50_000], [0, 17, 0, 900_000, 1, 5_000, 0]]
)
def test_shard_lookup_finds_only_stored_keys(tmp_path, sizes, whole_keys):
    num_keys = sum(sizes)
    path = str(tmp_path / "shards")
    rng = np.random.default_rng(num_keys)
    keys = rng.integers(0, 2**64, num_keys + 1_000, np.uint64)
    counts = rng.zipf(1.3, (num_keys, 2))
    shard_ids = np.repeat(np.arange(len(sizes)), sizes)
    with writing_shards(path, whole_keys=whole_keys) as add_shard:
        for shard_id in range(len(sizes)):
            add_shard(
                keys[:num_keys][shard_ids == shard_id], counts[shard_ids == shard_id]
            )
    shard_file = ShardFile(path, 2)
    found, positions = shard_file.find(
        np.append(shard_ids, rng.integers(0, len(sizes), 1_000)), keys
    )
    assert found.tolist() == list(range(num_keys))
    assert np.array_equal(shard_file.counts(shard_ids, positions), counts)


@pytest.mark.parametrize("needed", [1, 64, 65, 2_341, 16_384, 100_001])
def test_shards_per_file_increases_before_file_count(needed):
    table = ngram_counts.CountTable(
        "", "", "grams3", 3, 1, ngram_counts.round_up_shard_count(needed)
    )
    num_files, remainder = divmod(table.shards_per_wave, table.shards_per_file)
    assert table.shards_per_wave >= needed and remainder == 0
    assert num_files <= max(64, math.ceil(needed / 256))


@pytest.mark.parametrize("bits", [3, 20, 64])
@pytest.mark.parametrize("size", [0, 1, 40_000])
def test_argsort_hashes_is_exact_even_if_only_low_bits_differ(bits, size):
    hashes = np.random.default_rng(0).integers(0, 1 << bits, size, np.uint64)
    order, sorted_hashes = arrays.argsort_hashes(hashes)
    assert order.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert sorted_hashes.tolist() == sorted(hashes.tolist())
