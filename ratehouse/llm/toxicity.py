"""A toxicity classifier regularised to reduce bias from identity terms.

The model is a sparse logistic regression on word *forms*: whole words, and prefixes that match
their inflections. Each form has three binary features: present, repeated, and frequent relative
to the text's length. Weights are non-negative, so benign words cannot offset toxic ones.

Each labelled sentence containing an identity term is paired with copies that substitute other
terms, and the squared logit difference is added to the loss. This is counterfactual logit pairing
(Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

import logging
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.arrays import (
    SLICE_BYTES,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_batches,
)
from ratehouse.llm.frames import map_texts, to_utf8_bytes, workspace
from ratehouse.llm.words import NON_ALPHANUMERIC, split_words

log = logging.getLogger(__name__)

# Demographic identity terms. Counterfactuals replace a term with another from the same tuple.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "homosexual",
        "heterosexual",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "indigenous",
        "european",
    ),
    ("american", "brazilian", "chinese", "indian", "mexican", "nigerian", "russian"),
    ("women", "men", "girls", "boys", "immigrants", "refugees"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee"),
    ("female", "male", "nonbinary", "disabled", "deaf", "blind", "elderly"),
)
TOXICITY_THRESHOLD = 0.5
STEM_BYTES = (3, 4, 5, 6, 7, 8)
FEATURE_LEVELS = 3
# A repeated form is frequent if it occurs at least once per this many words.
HIGH_FREQUENCY_THRESHOLD = 250
SWAPS_PER_SENTENCE = 3
# Likelihood-ratio test critical values for p = 1e-3 and p = 1e-6. Forms that also appear in clean
# texts must meet the stricter one, since a false positive there would drop clean documents.
EVIDENCE, STRONG_EVIDENCE = 10.83, 23.93
LASSO, RIDGE = 0.1, 0.3
CONVERGENCE_TOLERANCE = 0.01
_PENALTY_ENTRY_SCHEMA = "row long, column long, total long"
# A sparse matrix, stored as the column indices and values of each row's nonzero entries.
_SparseRows = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ToxicityModel:
    """A model with three ``weights`` per form (a word prefix, or a whole word plus a space)."""

    weights: dict[bytes, list[float]]
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts use only the bias."""
        return map_texts(text, self._probabilities, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        _, text_idx, feature_ids = _extract_features(
            texts, pa.array(list(self.weights), pa.binary())
        )
        weights = np.ravel(list(self.weights.values()))
        return pa.array(
            _sigmoid(
                self.bias + np.bincount(text_idx, weights[feature_ids], len(texts))
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 100_000,
    max_forms: int | None = None,
    toxic_weight: float = 4.0,
    fairness: float = 1.0,
    max_sweeps: int = 500,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``max_labels`` ids, sampled by hash, and all forms significantly
    associated with toxicity. To limit memory further, set ``max_forms`` to keep only the most
    significant forms; a warning is logged if any are dropped. Relative to a clean example, a toxic
    example has weight ``toxic_weight`` and a sentence's counterfactual penalty has weight
    ``fairness``. A warning is logged if the weights have not converged after ``max_sweeps``.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. With no
    toxic examples, every text scores below the threshold.
    """
    sample = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    texts = docs.select("doc_id", to_utf8_bytes(docs["text"]).alias("text"))
    with workspace(docs.sparkSession) as materialize:
        examples = texts.join(F.broadcast(materialize(sample)), "doc_id").select(
            "text", "toxic"
        )
        n_total, n_toxic = examples.selectExpr(
            "count(*)", "count_if(toxic = 1)"
        ).first()
        if n_toxic in (0, n_total):
            return ToxicityModel(
                {}, float(np.log((n_toxic + 0.5) / (n_total - n_toxic + 1)))
            )
        forms = _select_predictive_forms(examples, n_total, n_toxic, max_forms)
        pattern_counts = examples.groupBy(
            _active_feature_ids(forms).alias("features"), "toxic"
        ).count()
        unscaled_penalty = _build_counterfactual_penalty(
            examples, forms, identity_terms
        )
        penalty = [(columns, fairness * values) for columns, values in unscaled_penalty]
        weights, bias = _fit_logistic_regression(
            pattern_counts.toArrow(), penalty, toxic_weight, max_sweeps
        )
    form_weights = zip(forms.to_pylist(), weights.reshape(-1, FEATURE_LEVELS).tolist())
    return ToxicityModel(
        {form: levels for form, levels in form_weights if any(levels)}, bias
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, with all columns. Requires no shuffle."""
    return docs.filter(model.score(docs["text"]) < threshold)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_features(
    texts: pa.Array, known_forms: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the forms and parallel arrays of text indices and active feature ids.

    Uses ``known_forms`` if given, otherwise all forms in ``texts``. A feature id is
    ``FEATURE_LEVELS`` times its form's index, plus its level.
    """
    words = split_words(texts, NON_ALPHANUMERIC)
    vocabulary, word_ids = words.numbered()
    full_words = pc.binary_join_element_wise(vocabulary, b"", b" ")
    variants = pa.concat_arrays(
        [full_words, *(pc.binary_slice(full_words, 0, n) for n in STEM_BYTES)]
    )
    forms = variants.unique() if known_forms is None else known_forms
    word_forms = pc.index_in(variants, forms).fill_null(-1).to_numpy()
    is_long_enough = pc.binary_length(full_words).to_numpy()[:, None] > [0, *STEM_BYTES]
    word_forms = np.where(
        is_long_enough, word_forms.reshape(1 + len(STEM_BYTES), len(full_words)).T, -1
    )
    has_form = (word_forms >= 0).any(axis=1)[word_ids]
    text_idx, word_ids = (
        offsets_to_row_indices(words.offsets)[has_form] << 32,
        word_ids[has_form],
    )
    # Forms of different lengths never collide, so each length can be counted separately.
    pair_counts = [
        np.unique_counts((text_idx | col[word_ids])[col[word_ids] >= 0])
        for col in word_forms.T
    ]
    pairs, counts = map(np.concatenate, zip(*pair_counts))
    order = np.argsort(pairs, kind="stable")
    text_idx, form_idx, counts = (
        np.int32(pairs >> 32)[order],
        np.int32(pairs)[order],
        counts[order],
    )
    is_frequent = (counts > 1) & (
        counts * HIGH_FREQUENCY_THRESHOLD >= np.diff(words.offsets)[text_idx]
    )
    pair_idx, level = np.nonzero(np.column_stack([counts > 0, counts > 1, is_frequent]))
    return (
        forms,
        text_idx[pair_idx],
        FEATURE_LEVELS * form_idx[pair_idx] + level.astype(np.int32),
    )


def _active_feature_ids(forms: pa.Array) -> Column:
    """Return an array column of each text's active feature ids for ``forms``."""

    def build_feature_lists(texts: pa.Array) -> pa.Array:
        _, text_idx, feature_ids = _extract_features(texts, forms)
        return build_list_array(
            feature_ids, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    return map_texts(F.col("text"), build_feature_lists, "array<int>")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Use smaller batches than usual, since each word expands to several forms.
    for batch in split_batches(batches, SLICE_BYTES // 2):
        forms, text_idx, feature_ids = _extract_features(batch["text"])
        total_counts = np.bincount(feature_ids)
        is_toxic = batch["toxic"].to_numpy()[text_idx] == 1
        toxic_counts = np.bincount(feature_ids[is_toxic], minlength=len(total_counts))
        observed_ids = np.flatnonzero(total_counts)
        yield pa.record_batch(
            {
                "form": forms.take(observed_ids // FEATURE_LEVELS),
                "level": observed_ids % FEATURE_LEVELS,
                "toxic": toxic_counts[observed_ids],
                "clean": (total_counts - toxic_counts)[observed_ids],
            }
        )


def _select_predictive_forms(
    examples: DataFrame, n_total: int, n_toxic: int, max_forms: int | None
) -> pa.Array:
    """Return the forms with a feature over-represented in toxic texts, ranked by likelihood ratio."""

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        terms = [
            F.when(n > 0, n * F.log(n / (positives + negatives))).otherwise(0)
            for n in (positives, negatives)
        ]
        return terms[0] + terms[1]

    positives = F.col("toxic")
    negatives = F.col("clean")
    g_statistic = 2 * (
        log_likelihood(positives, negatives)
        + log_likelihood(n_toxic - positives, n_total - n_toxic - negatives)
        - log_likelihood(F.lit(n_toxic), F.lit(n_total - n_toxic))
    )
    critical_value = F.when(positives >= 4 * negatives, EVIDENCE).otherwise(
        STRONG_EVIDENCE
    )
    significant_forms = (
        examples.mapInArrow(
            _count_features, "form binary, level long, toxic long, clean long"
        )
        .groupBy("form", "level")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (positives * n_total > (positives + negatives) * n_toxic)
            & (g_statistic >= critical_value)
        )
        .groupBy("form")
        .agg(F.max(g_statistic).alias("evidence"))
    )
    ranked = sorted(
        significant_forms.collect(), key=lambda row: (-row.evidence, row.form)
    )
    if max_forms is not None and len(ranked) > max_forms:
        log.warning(
            "Only %d of the %d forms that go with toxicity are used.",
            max_forms,
            len(ranked),
        )
    return pa.array([bytes(row.form) for row in ranked[:max_forms]], pa.binary())


def _generate_counterfactuals(
    texts: pa.Array, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[bytes, bytes]]:
    """Yield several (original, counterfactual) pairs for each sentence with an identity term."""
    encoded_groups = [[term.encode() for term in group] for group in groups]
    substitutes = {
        term: [other for other in group if other != term]
        for group in encoded_groups
        for term in group
    }
    term_regex = re.compile(
        rb"(?<![a-z0-9])(?:%b)(?![a-z0-9])" % b"|".join(map(re.escape, substitutes))
    )
    _, text_idx, _ = _extract_features(
        texts, pa.array([term + b" " for term in substitutes], pa.binary())
    )

    def substitute_term(seed: int, match: re.Match) -> bytes:
        return substitutes[match[0]][seed % len(substitutes[match[0]])]

    for text in texts.take(np.unique(text_idx)).to_pylist():
        for sentence in filter(term_regex.search, re.split(rb"[.!?\n]+", text.lower())):
            for swap_idx in range(SWAPS_PER_SENTENCE):
                yield sentence, term_regex.sub(
                    partial(substitute_term, zlib.crc32(sentence) + swap_idx), sentence
                )


def _compute_penalty_entries(
    forms: pa.Array, groups: Sequence[Sequence[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products dd' over counterfactual pairs, where d is the feature difference."""
    totals = Counter()
    for batch in split_batches(batches, SLICE_BYTES // 2):
        deltas = defaultdict(Counter)
        for sign, sentences in zip(
            (-1, 1), zip(*_generate_counterfactuals(batch["text"], groups))
        ):
            _, pair_ids, feature_ids = _extract_features(pa.array(sentences), forms)
            for pair_id, feature_id in zip(pair_ids.tolist(), feature_ids.tolist()):
                deltas[pair_id][feature_id] += sign
        for delta in deltas.values():
            for row, column in product(filter(delta.get, delta), repeat=2):
                totals[row, column] += delta[row] * delta[column]
    entries = np.array(
        [(*coords, total) for coords, total in totals.items()], np.int64
    ).reshape(-1, 3)
    yield pa.record_batch(list(entries.T), ["row", "column", "total"])


def _build_counterfactual_penalty(
    examples: DataFrame, forms: pa.Array, groups: Sequence[Sequence[str]]
) -> _SparseRows:
    """Build the matrix Q such that w'Qw sums each sentence's mean squared logit difference."""
    entries = (
        examples.mapInArrow(
            partial(_compute_penalty_entries, forms, groups), _PENALTY_ENTRY_SCHEMA
        )
        .groupBy("row", "column")
        .sum("total")
    )
    row, column, total = (values.to_numpy() for values in entries.toArrow().columns)
    order = np.lexsort([column, row])
    indices_by_row = np.split(
        order,
        lengths_to_offsets(np.bincount(row, minlength=FEATURE_LEVELS * len(forms)))[1:],
    )
    return [
        (column[indices], total[indices] / SWAPS_PER_SENTENCE)
        for indices in indices_by_row[:-1]
    ]


def _fit_logistic_regression(
    pattern_counts: pa.Table, penalty: _SparseRows, toxic_weight: float, max_sweeps: int
) -> tuple[np.ndarray, float]:
    """Minimise log loss + elastic net + w'Qw by coordinate descent with damped Newton steps."""
    feature_ids, offsets = flatten_lists(pattern_counts["features"].combine_chunks())
    feature_ids = feature_ids.to_numpy()
    sorted_rows = offsets_to_row_indices(offsets)[
        np.argsort(feature_ids, kind="stable")
    ]
    rows_by_feature = np.split(
        sorted_rows,
        lengths_to_offsets(np.bincount(feature_ids, minlength=len(penalty)))[1:],
    )
    labels = pattern_counts["toxic"].to_numpy()
    sample_weight = pattern_counts["count"].to_numpy() * np.where(
        labels, toxic_weight, 1
    )
    weights, bias, logits = np.zeros(len(penalty)), 0.0, np.zeros(len(labels))
    diagonal = [
        values[columns == row].sum() for row, (columns, values) in enumerate(penalty)
    ]

    def compute_derivatives(rows) -> tuple[float, float]:
        probs = _sigmoid(logits[rows] + bias)
        return (
            sample_weight[rows] @ (probs - labels[rows]),
            sample_weight[rows] @ (probs * (1 - probs)) + RIDGE,
        )

    for _ in range(max_sweeps):
        prev_params = np.append(weights, bias)
        gradient, hessian = compute_derivatives(slice(None))
        bias -= min(max(gradient / hessian, -1), 1)
        for feature_id, rows in enumerate(rows_by_feature[:-1]):
            gradient, hessian = compute_derivatives(rows)
            columns, values = penalty[feature_id]
            gradient += (
                LASSO + RIDGE * weights[feature_id] + 2 * values @ weights[columns]
            )
            step = -gradient / (hessian + 2 * diagonal[feature_id])
            step = min(max(step, -1, -weights[feature_id]), 1)
            weights[feature_id] += step
            logits[rows] += step
        if np.abs(np.append(weights, bias) - prev_params).max() < CONVERGENCE_TOLERANCE:
            break
    else:
        log.warning("The toxicity model has not settled after %d sweeps.", max_sweeps)
    return weights, float(bias)
