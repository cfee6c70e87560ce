"""Encode texts as sampled SentencePiece segmentations and decode them losslessly.

Training on varied segmentations makes a model more robust (Kudo, "Subword Regularization", 2018).
Segmentations are sampled exactly, using forward filtering and backward sampling over the piece
lattice. Texts are split into chunks at byte boundaries that no piece can span, so the forward pass
runs once per distinct chunk in a batch, and only the backward pass runs for every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.llm.lattice import Lattice, Vocabulary
from kinerank.llm.support import arrays
from kinerank.llm.support.batches import with_batch_columns, with_text_batch_columns
from kinerank.llm.support.vocabularies import vocabulary_file

MODEL_FILE = "piece_bpe_32k.model"

_DECODED_ROWS = 256


def encode(
    documents: DataFrame,
    model: str = MODEL_FILE,
    key: Column | str = "doc_id",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``text``, adding ``piece_ids``, ``n_pieces`` and a ``lossless`` round-trip flag.

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 samples
    uniformly, and a large value always picks the most likely one. Sampling depends only on the
    text, the row's ``key`` and the ``seed``, so use a new seed for each epoch.

    Texts are not normalized, and special token names are treated as ordinary text. Null text gives
    null pieces and empty text gives an empty list. All null keys count as the same key, and
    duplicate rows get identical pieces. Texts are never truncated. All rows are preserved, and
    empty input gives empty output. Other columns are kept unless an output column replaces them.
    """
    vocabulary = Vocabulary(vocabulary_file(model))

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> Sequence:
        ids = sample_pieces(texts, seeds.to_numpy().view(np.uint64), vocabulary, alpha)
        is_lossless = pc.equal(
            spell(ids, vocabulary), texts.cast(pa.binary())
        ).fill_null(True)
        return ids, pc.list_value_length(ids).cast(pa.int64()), is_lossless

    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    return with_text_batch_columns(
        documents, encode_batch, schema, F.xxhash64(F.lit(seed), key)
    )


def decode(encoded_df: DataFrame, model: str = MODEL_FILE) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column. A null list decodes to null.

    Null, unknown and special IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = Vocabulary(vocabulary_file(model))

    def decode_batch(ids: pa.Array) -> Iterator[Sequence]:
        for start in range(0, len(ids), _DECODED_ROWS):
            yield [spell(ids.slice(start, _DECODED_ROWS), vocabulary)]

    decoded_df = with_batch_columns(
        encoded_df, decode_batch, "text binary", F.col("piece_ids")
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


def sample_pieces(
    texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, alpha: float
) -> pa.Array:
    """Sample one segmentation per text, after prepending a space as SentencePiece does."""
    content, text_offsets = arrays.from_strings(texts)
    is_nonempty = np.diff(text_offsets) > 0
    content = np.insert(content, text_offsets[:-1][is_nonempty], ord(" "))
    text_offsets = text_offsets + arrays.lengths_to_offsets(is_nonempty)

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = vocabulary.can_cut(content)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = arrays.to_binary(content, boundaries).dictionary_encode()
    chunk_offsets = np.searchsorted(boundaries, text_offsets)
    seeds = arrays.hash_pairs(
        seeds[arrays.owners(chunk_offsets)],
        arrays.positions_in_runs(chunk_offsets).view(np.uint64),
    )

    lattice = Lattice(chunks.dictionary, vocabulary, alpha)
    ids_by_position = lattice.sample(chunks.indices.to_numpy(), seeds)
    piece_starts = np.flatnonzero(ids_by_position >= 0)
    piece_offsets = np.searchsorted(piece_starts, text_offsets)
    return pa.ListArray.from_arrays(
        piece_offsets, ids_by_position[piece_starts], mask=texts.is_null()
    )


def spell(piece_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of IDs to bytes, stripping the leading space added during encoding."""
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    content, offsets = arrays.from_strings(vocabulary.spellings.take(valid_ids))
    lengths = pc.list_value_length(piece_ids).fill_null(0).to_numpy()
    decoded = arrays.to_binary(content, offsets[arrays.lengths_to_offsets(lengths)])
    trimmed = pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )
    return pc.if_else(piece_ids.is_valid(), trimmed, None)
