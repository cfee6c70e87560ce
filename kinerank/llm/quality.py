"""Score text quality with an additive model over surface-level text features.

    features_df = materialize_as_parquet(with_quality_features(documents).drop("text"))
    model = train_quality_model(features_df.join(labels_df, "doc_id"), label="quality")
    scored_df = with_quality_scores(features_df, model)

The texts are read once; training and scoring need only their features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.llm.additive import AdditiveModel, fit_additive_model
from kinerank.llm.support import arrays
from kinerank.llm.support.batches import with_batch_columns, with_text_batch_columns
from kinerank.llm.support.columns import uniform
from kinerank.llm.support.words import Words
from kinerank.tasks import to_list_array

FEATURES = (
    "log_words",
    "word_length",
    "line_words",
    "letter_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "sentence_end_share",
    "finished_line_share",
    "repeated_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
)

# Sentence-ending punctuation, and other punctuation common in prose.
_SENTENCE_ENDS = ".?!。"
_PAUSE_PUNCTUATION = ",;:'\"()-、，"


def with_quality_features(documents: DataFrame) -> DataFrame:
    """Add a ``features`` column with the ``FEATURES`` of ``text``, all 0 for null or empty text.

    Texts are never truncated. All rows are preserved, and any existing ``features`` is replaced.
    """
    return with_text_batch_columns(
        documents,
        lambda texts: [to_list_array(compute_quality_features(texts))],
        "features array<float>",
    )


def train_quality_model(
    examples: DataFrame,
    label: Column | str = "quality",
    max_examples: int = 50_000,
    **boosting_params,
) -> AdditiveModel:
    """Train a model to predict ``label`` (0 to 1) from ``features``, on up to ``max_examples`` rows.

    Rows with a null label are dropped. Rows are deduplicated by features and their labels averaged,
    so duplicates cannot dominate the sample, which is selected by hashing the features. With no
    examples, the model always predicts 0.5. ``boosting_params`` are passed to ``fit_additive_model``.
    """
    deduped_df = examples.groupBy("features").agg(F.avg(label).alias("label")).dropna()
    keyed_df = deduped_df.withColumn("draw", uniform("features") * deduped_df.count())
    sample = (
        keyed_df.filter(F.col("draw") < max_examples)
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = _to_feature_matrix(sample["features"].combine_chunks())
    return fit_additive_model(
        feature_matrix, sample["label"].to_numpy(), **boosting_params
    )


def with_quality_scores(
    features_df: DataFrame, model: AdditiveModel, score_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1 as ``score_col``. Identical texts score the same.

    All rows are preserved, and empty input gives empty output. An existing column with the same
    name is replaced.
    """

    def score_batch(features: pa.Array) -> Iterator[Sequence]:
        yield [model.probabilities(_to_feature_matrix(features))]

    return with_batch_columns(
        features_df, score_batch, f"{score_col} double", F.col("features")
    )


def compute_quality_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Characters are counted once per distinct word."""
    words = Words(texts)
    characters, char_offsets = arrays.characters(words.vocabulary)
    word_lengths = np.diff(char_offsets)
    n_words = np.diff(words.offsets)

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return arrays.reduce_runs(vocab_values[words.codes], words.offsets)

    def mean_per_word(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(n_words, 1)

    def char_fraction(char_mask: np.ndarray) -> np.ndarray:
        return sum_per_text(arrays.reduce_runs(char_mask, char_offsets)) / np.maximum(
            n_characters, 1
        )

    n_characters = sum_per_text(word_lengths)
    is_letter = np.strings.isalpha(characters)
    is_digit = np.strings.isdigit(characters)
    is_punctuation = _is_among(characters, _SENTENCE_ENDS + _PAUSE_PUNCTUATION)
    ends_sentence = _is_among(characters[char_offsets[1:] - 1], _SENTENCE_ENDS)
    ends_line = _ends_line(words)
    n_lines = np.maximum(arrays.reduce_runs(ends_line, words.offsets), 1)
    n_punctuated_lines = arrays.reduce_runs(
        ends_line & ends_sentence[words.codes], words.offsets
    )
    is_doubled = (words.codes == np.roll(words.codes, -1)) & (words.remaining > 1)
    word_repeats, top_word_repeats = _repetition_counts(words, words.codes)
    features = {
        "log_words": np.log1p(n_words),
        "word_length": mean_per_word(n_characters),
        "line_words": n_words / n_lines,
        "letter_share": char_fraction(is_letter),
        "upper_share": char_fraction(
            np.strings.isupper(characters)
            & (arrays.positions_in_runs(char_offsets) > 0)
        ),
        "digit_share": char_fraction(is_digit),
        "punctuation_share": char_fraction(is_punctuation),
        "symbol_share": char_fraction(~(is_letter | is_digit | is_punctuation)),
        "short_word_share": mean_per_word(sum_per_text(word_lengths <= 3)),
        "letterless_word_share": mean_per_word(
            sum_per_text(arrays.reduce_runs(is_letter, char_offsets) == 0)
        ),
        "sentence_end_share": mean_per_word(sum_per_text(ends_sentence)),
        "finished_line_share": n_punctuated_lines / n_lines,
        "repeated_word_share": mean_per_word(word_repeats),
        "top_word_share": mean_per_word(top_word_repeats),
        "doubled_word_share": mean_per_word(
            arrays.reduce_runs(is_doubled, words.offsets)
        ),
        "repeated_trigram_share": mean_per_word(
            _repetition_counts(words, words.windows(3) >> 32)[0]
        ),
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def _is_among(characters: np.ndarray, char_set: str) -> np.ndarray:
    return np.isin(characters.view(np.uint32), [ord(char) for char in char_set])


def _ends_line(words: Words) -> np.ndarray:
    is_line_end = words.remaining == 1
    last_word_indices = (
        np.searchsorted(words.starts, np.flatnonzero(words.content == ord("\n"))) - 1
    )
    is_line_end[last_word_indices[last_word_indices >= 0]] = True
    return is_line_end


def _repetition_counts(words: Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats of the 32-bit word keys in each text, in total and for the most frequent key."""
    sorted_keys = np.sort(arrays.owners(words.offsets) << 32 | keys.astype(np.int64))
    starts = np.flatnonzero(arrays.run_starts(sorted_keys))
    repeats = np.diff(starts, append=len(keys)) - 1
    text_offsets = np.searchsorted(starts, words.offsets)
    return arrays.reduce_runs(repeats, text_offsets), arrays.reduce_runs(
        repeats, text_offsets, np.maximum
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES)).astype(float)
