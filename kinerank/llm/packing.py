"""Pack tokenized documents into fixed-length sequences with minimal truncation and padding.

Concatenating documents needs no padding, but splits many that would fit in one sequence. Here a
document is split only if it exceeds the sequence length, and the pieces are packed with first-fit
decreasing, as in Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Documents are
hash-partitioned into groups of bounded size. Each group has the same length distribution as the
corpus, so packing it independently wastes little more than its last sequence. The texts are
shuffled once; token IDs are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.llm.support import arrays
from kinerank.llm.support.columns import row_bytes
from kinerank.llm.token_ids import TOKENIZER_FILE, Encoder

GROUP_BYTES = 8 << 20

# A small corpus gets sqrt(corpus size / this value) groups, so it still runs in parallel.
_SMALL_GROUP_BYTES = 256 << 10
# Maximum number of groups a task packs sequentially. Words they share are encoded only once.
_GROUPS_PER_TASK = 12
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = f"""sequence_id bigint, n_tokens bigint, token_ids binary,
                 pieces array<struct<{", ".join(f"{name}: bigint" for name in _PIECE_FIELDS)}>>"""


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer: str = TOKENIZER_FILE,
    end_id: int = 1,
    pad_id: int = 0,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the token IDs into sequences.

    Each sequence has a unique ``sequence_id`` and ``n_tokens`` of at most ``capacity``. Its
    ``token_ids`` are little-endian uint32 values, padded with ``pad_id`` unless the token count is
    a power of two, which can be batched as is. Each entry in ``pieces`` describes a slice of
    document ``doc_id``: its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    and its ``offset`` in the sequence.

    Null or empty text produces only the end token, and malformed UTF-8 is replaced. A long text
    fills whole sequences, and the remainder is packed like any other document. Every row is treated
    as a document, even if its ``doc_id`` is null or duplicated. Pieces of equal length are ordered
    by ``doc_id`` and text, so the result depends only on the rows and the arguments. Other columns
    are not read, and empty input produces no sequences.
    """
    if min(capacity, group_bytes) < 1:
        raise ValueError("Neither a sequence nor a group can be empty.")
    corpus_bytes = documents.agg(F.sum(row_bytes("text"))).first()[0] or 1
    n_groups = ceil(
        max(corpus_bytes / group_bytes, sqrt(corpus_bytes / _SMALL_GROUP_BYTES))
    )
    group_id = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(n_groups))
    assigned_df = documents.select(
        group_id.cast("int").alias("group"),
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8("text").alias("text"),
    )
    packer = _Packer(Encoder(tokenizer), capacity, end_id, pad_id)
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_groups, n_cores * ceil(n_groups / n_cores / _GROUPS_PER_TASK))
    groups = assigned_df.repartitionById(n_tasks, "group").groupBy("group")
    return groups.applyInArrow(lambda rows: packer.pack(rows), _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    id_bytes = _TOKEN_ID_DTYPE.itemsize
    token_slice = F.expr(
        f"substring(token_ids, int(offset) * {id_bytes} + 1, int(length) * {id_bytes})"
    )
    pieces_df = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    return pieces_df.withColumn("token_ids", token_slice)


class TournamentTree:
    """Tracks the free space in each bin. Each internal node stores the maximum of its children."""

    def __init__(self, n_bins: int, capacity: int):
        self._n_leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._n_leaves)

    def take(self, length: int) -> tuple[int, int]:
        """Allocate ``length`` in the first bin that fits; return its index and prior free space."""
        free_space, node = self._room, 1
        if length > free_space[node]:
            raise ValueError(f"No bin has room for {length}.")
        while node < self._n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        allocation = node - self._n_leaves, free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return allocation


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Items of equal length keep their input order."""
    # First fit leaves at most one bin half empty, which bounds the number of bins.
    tree = TournamentTree(2 * int(lengths.sum()) // capacity + 1, capacity)
    bins, free_space = np.zeros((2, len(lengths)), np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        bins[item], free_space[item] = tree.take(int(lengths[item]))
    return bins, capacity - free_space


@dataclass(frozen=True)
class _Packer:
    encoder: Encoder
    capacity: int
    end_id: int
    pad_id: int

    def pack(self, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_offsets = self.encoder.encode(rows["text"])
        token_ids = np.insert(token_ids, doc_offsets[1:], self.end_id)
        doc_tokens = np.diff(doc_offsets) + 1

        piece_bounds = arrays.lengths_to_offsets(-(-doc_tokens // self.capacity))
        doc_indices = arrays.owners(piece_bounds)
        starts = arrays.positions_in_runs(piece_bounds) * self.capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, self.capacity)
        bins, offsets = first_fit_decreasing(lengths, self.capacity)

        n_tokens = np.bincount(bins, lengths).astype(np.int64)
        bin_bounds = arrays.lengths_to_offsets(
            np.where(n_tokens & (n_tokens - 1), self.capacity, n_tokens)
        )
        packed = np.full(bin_bounds[-1], self.pad_id, _TOKEN_ID_DTYPE)
        for source, target, n in zip(
            arrays.lengths_to_offsets(lengths), bin_bounds[bins] + offsets, lengths
        ):
            packed[target : target + n] = token_ids[source : source + n]

        doc_ids = rows["doc_id"].take(doc_indices).combine_chunks()
        fields = doc_ids, starts, lengths, doc_tokens[doc_indices], offsets
        pieces = pa.StructArray.from_arrays(fields, _PIECE_FIELDS).take(
            np.lexsort((offsets, bins))
        )
        return pa.table(
            {
                "sequence_id": (rows["group"][0].as_py() << 32)
                + np.arange(len(n_tokens)),
                "n_tokens": n_tokens,
                "token_ids": arrays.to_binary(packed, bin_bounds),
                "pieces": pa.ListArray.from_arrays(
                    arrays.lengths_to_offsets(np.bincount(bins)), pieces
                ),
            }
        )
