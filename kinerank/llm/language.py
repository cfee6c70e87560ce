"""Identify languages using averaged embeddings of hashed character n-grams and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), with two
additions that let it abstain. A background class, trained on random n-grams, absorbs the
probability mass of unseen scripts and strings. A length-dependent temperature is fitted on held-out
documents, so that scores are calibrated probabilities and rejecting low scores filters out likely
misclassifications.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.llm.support import arrays
from kinerank.llm.support.batches import with_text_batch_columns
from kinerank.llm.support.columns import uniform
from kinerank.llm.support.words import Words
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize_as_parquet
from kinerank.tasks import to_list_array, to_matrix

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_BUCKET_BITS = 18
_CALIBRATION_SHARE = 0.2
# Number of documents and of random background examples per training step.
_BATCH, _NOISE = 48, 16
# Training steps cycle through these n-gram counts per document, so short texts are learned too.
_NGRAM_SAMPLE_SIZES = (8, 16, 32, 64, 128)


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over hashed character n-grams.

    ``embeddings`` has one row per dimension. ``weights`` has one column per class, with the
    background class last.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust_ngrams: float = 0.0

    def predict(
        self, documents: DataFrame, min_score: float = 0.6, score: str = "score"
    ) -> DataFrame:
        """Add ``lang_pred``, its probability as ``score``, and ``rejected`` (below ``min_score``).

        Reads only ``text``, without truncation. Null texts and texts without letters are labelled
        ``und`` with a score of 0 and rejected, as is every text if the model has no languages. Ties
        are broken by language name. Returns one row per input row, so empty input produces empty
        output. Other columns are preserved, but any named like an output column is overwritten.
        """
        class_names = np.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> Sequence:
            logits, n_ngrams = self.logits(texts)
            probs = self.calibrated(logits, n_ngrams)
            probs[:, -1] = 0
            predicted = np.where(
                n_ngrams > 0, probs.argmax(axis=1), len(self.languages)
            )
            scores = probs[np.arange(len(predicted)), predicted]
            return (
                class_names[predicted],
                scores,
                (scores < min_score) | (predicted == len(self.languages)),
            )

        schema = f"lang_pred string, {score} double, rejected boolean"
        return with_text_batch_columns(documents, predict_batch, schema)

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the n-gram count of each text."""
        words = Words(texts)
        buckets, bucket_offsets = _ngram_buckets(words.vocabulary)
        n_ngrams = arrays.reduce_runs(
            np.diff(bucket_offsets)[words.codes], words.offsets
        )
        logits = np.zeros((len(texts), self.weights.shape[1]))
        for embedding_row, weights in zip(self.embeddings, self.weights):
            word_sums = arrays.reduce_runs(embedding_row[buckets], bucket_offsets)
            logits += np.outer(
                arrays.reduce_runs(word_sums[words.codes], words.offsets), weights
            )
        return logits / np.maximum(n_ngrams, 1)[:, None], n_ngrams

    def calibrated(self, logits: np.ndarray, n_ngrams: np.ndarray) -> np.ndarray:
        """Return calibrated class probabilities, with lower confidence for shorter texts."""
        length_scale = n_ngrams / np.maximum(n_ngrams + self.half_trust_ngrams, 1)
        return _softmax(logits * self.sharpness * length_scale[:, None])


def train_language_model(
    documents: DataFrame,
    max_documents: int = 8_000,
    dimensions: int = 16,
    steps: int = 2_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of a sample of at most ``max_documents`` rows.

    Rows are sampled by text hash, balanced across languages and deduplicated by text. A fifth of
    the sample is held out for calibration. Rows with no language or no letters are ignored.
    Training is deterministic given the rows and the ``seed``.

    Each time a document is used in a step, its n-grams are resampled from the full text. Sampling
    runs on the executors, so the data collected to the driver scales with ``steps`` rather than
    with text length.
    """
    sample = _balanced_sample(documents, max_documents, seed)
    # A language with very few documents may fall entirely within the calibration split.
    calibration_only_flags = sample.groupBy("lang").agg(
        F.min("calibrates").alias("untaught")
    )
    train_df = sample.join(calibration_only_flags, "lang").filter(
        "untaught OR NOT calibrates"
    )
    n_epochs = ceil(
        steps * _BATCH / len(_NGRAM_SAMPLE_SIZES) / max(train_df.count(), 1)
    )
    sample_batch = partial(_sample_ngrams, n_draws=n_epochs * sum(_NGRAM_SAMPLE_SIZES))
    schema = "ngrams array<int>, has_letter boolean"
    seeds = F.xxhash64(F.lit(seed), "text")
    ngrams_df = with_text_batch_columns(train_df, sample_batch, schema, seeds).filter(
        "has_letter"
    )
    train_table = _in_order(ngrams_df.select("lang", "draw", "ngrams").toArrow())
    languages = tuple(sorted(pc.unique(train_table["lang"]).to_pylist()))
    if not languages:
        return LanguageModel((), np.zeros((0, 1 << _BUCKET_BITS)), np.zeros((0, 1)))

    # A linear model gains nothing from having more dimensions than classes.
    shape = min(dimensions, len(languages) + 1), len(languages) + 1
    ngrams = to_matrix(train_table["ngrams"].combine_chunks())
    labels = _class_indices(train_table, languages)
    train_data = ngrams.reshape(-1, sum(_NGRAM_SAMPLE_SIZES)), labels.repeat(n_epochs)
    model = LanguageModel(languages, *_fit_sgd(*train_data, shape, steps, seed))
    return _calibrate(model, sample.filter("calibrates"))


def _balanced_sample(documents: DataFrame, max_documents: int, seed: int) -> DataFrame:
    labelled = documents.filter(F.col("lang").isNotNull()).select("lang", "text")
    counts = materialize_as_parquet(labelled.groupBy("lang").count())
    docs_per_language = max_documents / max(counts.count(), 1)
    sampled = materialize_as_parquet(
        skew_safe_join(labelled, counts, ["lang"])
        .withColumn("draw", uniform(F.lit(seed), "text") * F.col("count"))
        .filter((F.col("draw") < docs_per_language) & F.col("text").rlike(r"\p{L}"))
        .dropDuplicates(["lang", "draw"])
        .withColumn("calibrates", uniform("text", F.lit(seed)) < _CALIBRATION_SHARE)
        .drop("count")
    )
    # The limit runs in a single task, so apply it to the keys only. It also bounds the broadcast.
    selected_keys = (
        sampled.select("lang", "draw").orderBy("draw", "lang").limit(max_documents)
    )
    return sampled.join(
        F.broadcast(materialize_as_parquet(selected_keys)),
        ["lang", "draw"],
        "left_semi",
    )


def _ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's n-gram hash buckets as a ragged array. Non-letters are word boundaries."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
    characters, offsets = arrays.characters(padded)
    is_letter = np.strings.isalpha(characters)
    code_points = np.where(is_letter, characters.view(np.uint32), ord(" "))
    buckets = np.empty((len(code_points), _LONGEST_NGRAM), np.int32)
    is_valid = np.empty(buckets.shape, bool)
    hashes = np.zeros(len(code_points), np.uint64)
    interior_is_alpha = np.ones(len(code_points), bool)
    for shift in range(_LONGEST_NGRAM):
        hashes = arrays.hash_pairs(hashes, np.roll(code_points, -shift))
        buckets[:, shift] = hashes >> 64 - _BUCKET_BITS
        if shift < 2:
            is_valid[:, shift] = is_letter | np.roll(is_letter, -shift)
        else:
            interior_is_alpha &= np.roll(is_letter, 1 - shift)
            is_valid[:, shift] = interior_is_alpha
    valid_indices = np.flatnonzero(is_valid)
    bucket_offsets = np.searchsorted(valid_indices, offsets * _LONGEST_NGRAM)
    return buckets.ravel()[valid_indices].astype(np.intp), bucket_offsets


def _sample_ngrams(texts: pa.Array, seeds: pa.Array, n_draws: int) -> Sequence:
    """Sample each text's n-grams uniformly with replacement, and flag the texts that have any."""
    words = Words(texts)
    buckets, bucket_offsets = _ngram_buckets(words.vocabulary)
    word_offsets = arrays.lengths_to_offsets(np.diff(bucket_offsets)[words.codes])
    text_offsets = word_offsets[words.offsets]
    has_ngrams = np.diff(text_offsets) > 0
    keys = seeds.to_numpy().view(np.uint64)[has_ngrams, None]
    random_ints = arrays.hash_pairs(keys, np.arange(n_draws, dtype=np.uint64)).view(
        np.int64
    )
    ngram_indices = (
        text_offsets[:-1][has_ngrams, None]
        + random_ints % np.diff(text_offsets)[has_ngrams, None]
    )
    word_indices = np.searchsorted(word_offsets, ngram_indices, "right") - 1
    samples = np.zeros((len(texts), n_draws), np.int32)
    samples[has_ngrams] = buckets[
        bucket_offsets[words.codes[word_indices]]
        + ngram_indices
        - word_offsets[word_indices]
    ]
    return to_list_array(samples), has_ngrams


def _fit_sgd(
    examples: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    steps: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero.

    Each row of ``examples`` concatenates one sample of a document's n-grams for each size in
    ``_NGRAM_SAMPLE_SIZES``.
    """
    rng = np.random.default_rng(seed % 2**64)
    embeddings = np.zeros((shape[0], 1 << _BUCKET_BITS))
    weights = np.linalg.qr(rng.normal(size=shape[::-1]))[0].T
    examples_by_size = np.split(examples, np.cumsum(_NGRAM_SAMPLE_SIZES)[:-1], axis=1)
    n_cycles = ceil(steps / len(_NGRAM_SAMPLE_SIZES))
    batch_indices = [
        np.resize(rng.permutation(len(examples)), (n_cycles, _BATCH))
        for _ in _NGRAM_SAMPLE_SIZES
    ]
    for step, learning_rate in enumerate(np.linspace(1, 0, steps, endpoint=False)):
        cycle, size_index = divmod(step, len(_NGRAM_SAMPLE_SIZES))
        rows = batch_indices[size_index][cycle]
        sample_size = _NGRAM_SAMPLE_SIZES[size_index]
        noise = rng.integers(embeddings.shape[1], size=(_NOISE, sample_size))
        batch = np.concatenate([examples_by_size[size_index][rows], noise])
        batch_labels = np.append(labels[rows], [shape[1] - 1] * _NOISE)

        mean_embeddings = embeddings[:, batch].mean(axis=2)
        errors = _softmax(mean_embeddings.T @ weights)
        errors[np.arange(len(batch)), batch_labels] -= 1
        for embedding_row, gradients in zip(embeddings, weights @ errors.T):
            np.add.at(
                embedding_row,
                batch.ravel(),
                (-learning_rate * gradients / sample_size).repeat(sample_size),
            )
        weights -= learning_rate * mean_embeddings @ errors / len(batch)
    return embeddings.astype(np.float32), weights


def _calibrate(model: LanguageModel, holdout_df: DataFrame) -> LanguageModel:
    """Grid-search the temperature parameters that minimize log loss on held-out documents."""

    def score_batch(texts: pa.Array) -> Sequence:
        logits, n_ngrams = model.logits(texts)
        return to_list_array(logits), n_ngrams

    scored_df = with_text_batch_columns(
        holdout_df, score_batch, "logits array<double>, n_ngrams bigint"
    )
    scored_table = _in_order(scored_df.filter("n_ngrams > 0").drop("text").toArrow())
    if not len(scored_table):
        return model
    logits = to_matrix(scored_table["logits"].combine_chunks())
    n_ngrams = scored_table["n_ngrams"].to_numpy()
    # Smooth the labels, as in Platt scaling, to avoid overconfidence when the sample has no errors.
    smoothing = 1 / (len(logits) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(logits)), _class_indices(scored_table, model.languages)] += (
        1 - smoothing
    )

    def loss(candidate: LanguageModel) -> float:
        return -(targets * np.log(candidate.calibrated(logits, n_ngrams) + 1e-12)).sum()

    grid = product(2 ** np.arange(-2, 3.1, 0.25), [0, *2 ** np.arange(10)])
    return min(
        (replace(model, sharpness=s, half_trust_ngrams=n) for s, n in grid), key=loss
    )


def _in_order(sample: pa.Table) -> pa.Table:
    return sample.sort_by([("draw", "ascending"), ("lang", "ascending")])


def _class_indices(sample: pa.Table, languages: Sequence[str]) -> np.ndarray:
    return pc.index_in(sample["lang"], pa.array(languages)).to_numpy()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
