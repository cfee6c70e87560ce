"""Look up corpus-wide counts and first occurrences for every word position.

Shuffling one row per word would move many times the size of the corpus. Instead, documents are
partitioned into *blocks* and hashes into *buckets*, both of bounded size, and all requests from one
block to one bucket are shuffled as a single row of packed arrays. Responses use the same format. A
block sends each distinct hash once, so even a hot key adds only one entry per block to its bucket.

More buckets mean fewer entries per row, down to one. For a terabyte-scale corpus, increase
``block_bytes`` as far as task memory allows; processing a block takes about 60 times its size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinerank.llm.support import arrays
from kinerank.llm.support.columns import row_bytes
from kinerank.tasks import get_shuffle_partitions

BLOCK_BYTES = 2 << 20
BLOCKS_PER_BUCKET = 4

PACKET_SCHEMA = "block int, bucket int, keys binary, values binary"
"""The schema of packed ``Entries``."""

_FULL_KEY_BYTES = 8


class Entries(NamedTuple):
    """Requests or responses as four parallel arrays. Packing truncates keys to ``key_bytes``."""

    blocks: np.ndarray
    buckets: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    key_bytes: int

    @classmethod
    def unpack(cls, packets: pa.Table, key_bytes: int, value_type: type) -> Entries:
        packed_keys, offsets = arrays.from_strings(packets["keys"])
        keys = np.zeros(len(packed_keys) // key_bytes, "<u8")
        _low_bytes(keys, key_bytes)[:] = packed_keys.reshape(-1, key_bytes)
        values, _ = arrays.from_strings(packets["values"])
        lengths = np.diff(offsets) // key_bytes
        routing_ids = (
            np.repeat(packets[name].to_numpy(), lengths) for name in ("block", "bucket")
        )
        return cls(*routing_ids, keys, values.view(value_type), key_bytes)

    def pack(self) -> pa.Table:
        starts = np.flatnonzero(arrays.run_starts(self.blocks, self.buckets))
        offsets = np.append(starts, len(self.keys))
        keys = _low_bytes(self.keys, self.key_bytes).ravel()
        return pa.table(
            {
                "block": pa.array(self.blocks[starts], pa.int32()),
                "bucket": pa.array(self.buckets[starts], pa.int32()),
                "keys": arrays.to_binary(keys, offsets * self.key_bytes),
                "values": arrays.to_binary(self.values, offsets),
            }
        )

    def answer(self, indices: np.ndarray, values: np.ndarray) -> pa.Table:
        selected = (
            column[indices] for column in (self.blocks, self.buckets, self.keys)
        )
        return Entries(*selected, values, self.key_bytes).pack()


class Block:
    """A block's ``rows``, sorted by ``doc_id`` and ``text``, and the responses to its last request."""

    def __init__(
        self, rows: pa.Table, responses: pa.Table | None, n_buckets: int, tag_bytes: int
    ):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._answers = responses
        self._n_buckets = n_buckets
        self._tag_bytes = tag_bytes
        self._tag_bits = 8 * tag_bytes

    def ask_counts(self, hashes: np.ndarray) -> pa.Table:
        """Pre-aggregate hash counts into request packets for ``Corpus.count``."""
        slots = np.sort(self._cells(hashes))
        starts = np.flatnonzero(arrays.run_starts(slots))
        counts = np.diff(starts, append=len(slots)).astype(np.uint32)
        slots = slots[starts]
        return self._question(slots >> self._tag_bits, slots, counts, self._tag_bytes)

    def count_magnitudes(self, hashes: np.ndarray) -> np.ndarray:
        """Return ``ceil(log2(count))`` for each hash, which is 0 if it occurs once.

        Hashes with the same bucket and tag share a counter, so counts may be overestimated but
        never underestimated. They are consistent across blocks.
        """
        responses = Entries.unpack(self._answers, self._tag_bytes, np.uint8)
        repeated_slots = (
            responses.buckets.astype(np.uint64) << self._tag_bits | responses.keys
        )
        return np.append(responses.values, np.uint8(0))[
            arrays.index_in(self._cells(hashes), repeated_slots)
        ]

    def ask_firsts(
        self, keys: np.ndarray, bucket_hashes: np.ndarray, doc_ids: np.ndarray
    ) -> pa.Table:
        """Build requests for ``Corpus.find_firsts`` from distinct keys and their first documents.

        ``bucket_hashes`` holds a second hash of each key's source value. It selects the bucket, so
        keys only need to be collision-free within one bucket, regardless of corpus size.
        """
        buckets = (bucket_hashes % self._n_buckets).astype(
            np.min_scalar_type(self._n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        return self._question(
            buckets[order], keys[order], doc_ids[order], _FULL_KEY_BYTES
        )

    def first_elsewhere(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key occurs in an earlier document in another block."""
        return (
            arrays.index_in(
                keys, Entries.unpack(self._answers, _FULL_KEY_BYTES, bool).keys
            )
            >= 0
        )

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % (self._n_buckets << self._tag_bits)

    def _question(
        self, buckets: np.ndarray, keys: np.ndarray, values: np.ndarray, key_bytes: int
    ) -> pa.Table:
        blocks = np.broadcast_to(self.rows["block"][0].as_py(), len(keys))
        return Entries(blocks, buckets, keys, values, key_bytes).pack()


class Corpus:
    """Rows of ``doc_id`` and ``text``, hash-partitioned into blocks of about ``block_bytes``.

    Block assignment depends only on row content, so task retries are deterministic. All steps of a
    query plan reuse the same shuffle of the texts.

    Within its bucket, a hash is truncated to a tag of ``tag_bytes`` for counting. With three bytes,
    about 1 in 13 unique hashes falsely appears repeated, which still prunes most of them.
    """

    def __init__(
        self, documents: DataFrame, block_bytes: int = BLOCK_BYTES, tag_bytes: int = 3
    ):
        estimated_blocks = (
            documents.agg(F.sum(row_bytes("text"))).first()[0] or 0
        ) / block_bytes
        n_partitions = get_shuffle_partitions(documents.sparkSession)
        block_id = F.pmod(
            F.xxhash64("doc_id", "text"),
            F.lit(max(n_partitions, ceil(estimated_blocks))),
        )
        self._blocks = documents.withColumn("block", block_id.cast("int"))
        n_buckets = max(n_partitions, ceil(estimated_blocks / BLOCKS_PER_BUCKET))
        self._tag_bytes = tag_bytes
        self._block = partial(Block, n_buckets=n_buckets, tag_bytes=tag_bytes)

    def apply(
        self,
        func: Callable[[Block], pa.Table],
        schema: StructType | str,
        responses_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with its rows of ``responses_df`` if given."""
        make_block = self._block
        blocks = self._blocks.toDF(*self._blocks.columns).groupBy("block")
        if responses_df is None:
            return blocks.applyInArrow(
                lambda rows: func(make_block(rows, None)), schema
            )
        return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
            lambda rows, responses: func(make_block(rows, responses)), schema
        )

    def count(
        self,
        request_fn: Callable[[Block], pa.Table],
        responses_df: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate counts from ``Block.ask_counts`` for lookup by ``Block.count_magnitudes``."""
        buckets = self.apply(request_fn, PACKET_SCHEMA, responses_df).groupBy("bucket")
        tag_bytes = self._tag_bytes
        return buckets.applyInArrow(
            lambda packets: _count(packets, tag_bytes), PACKET_SCHEMA
        )

    def find_firsts(
        self,
        request_fn: Callable[[Block], pa.Table],
        responses_df: DataFrame | None = None,
    ) -> DataFrame:
        """Flag duplicate keys from ``Block.ask_firsts`` for lookup by ``Block.first_elsewhere``."""
        requests_df = self.apply(request_fn, PACKET_SCHEMA, responses_df)
        return requests_df.groupBy("bucket").applyInArrow(
            _flag_duplicates, PACKET_SCHEMA
        )


def _count(packets: pa.Table, tag_bytes: int) -> pa.Table:
    requests = Entries.unpack(packets, tag_bytes, np.uint32)
    sorted_keys = np.sort(requests.keys)
    repeated_keys = np.concatenate(
        [
            sorted_keys[~arrays.run_starts(sorted_keys)],
            requests.keys[requests.values > 1],
        ]
    )
    counter_ids = arrays.index_in(requests.keys, repeated_keys)
    indices = np.flatnonzero(counter_ids >= 0)
    totals = np.bincount(counter_ids[indices], requests.values[indices])[
        counter_ids[indices]
    ]
    return requests.answer(indices, np.frexp(totals - 1)[1].astype(np.uint8))


def _flag_duplicates(packets: pa.Table) -> pa.Table:
    requests = Entries.unpack(packets, _FULL_KEY_BYTES, np.int64)
    order = np.lexsort((requests.blocks, requests.values, requests.keys))
    duplicate_indices = np.sort(order[~arrays.run_starts(requests.keys[order])])
    return requests.answer(duplicate_indices, np.ones(len(duplicate_indices), bool))


def _low_bytes(keys: np.ndarray, n_bytes: int) -> np.ndarray:
    return keys.view(np.uint8).reshape(-1, _FULL_KEY_BYTES)[:, :n_bytes]
