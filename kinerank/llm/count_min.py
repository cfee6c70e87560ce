"""A count-min sketch (Cormode and Muthukrishnan, 2005) specialised for duplicate detection.

Each hash increments one counter per row, and its estimated count is the minimum of those counters.
The sketch never underestimates, so an estimate of 1 proves that the hash is unique. Tasks aggregate
the counters by page, and the driver collects only one bit per counter: whether it exceeds 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinerank.llm.support import arrays

MAX_COUNTERS = 1 << 29
"""Uses 64 MB and is sized for 45 million hashes. More hashes only raise the false positive rate."""

_ROWS = 3
# Counters per hash in each row. Gives a false positive rate of about 1 in 90 unique hashes.
_COUNTERS_PER_HASH = 4
_PAGE_COUNTERS = 1 << 16
_BATCHES_PER_PACKET = 64


@dataclass(frozen=True)
class CountMinSketch:
    """Three rows of ``width`` counters, stored as the bitmap ``above_one``."""

    width: int
    above_one: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, max_counters: int = MAX_COUNTERS) -> CountMinSketch:
        """Build a sketch from a single-column DataFrame of 64-bit hashes, scanning it twice."""
        width = max(min(hashes.count() * _COUNTERS_PER_HASH, max_counters // _ROWS), 1)

        def emit_increments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            columns = (batch.column(0).to_numpy() for batch in batches)
            while buffered := list(islice(columns, _BATCHES_PER_PACKET)):
                yield _increments(np.concatenate(buffered), width)

        packets = hashes.mapInArrow(emit_increments, "page bigint, counters binary")
        pages = (
            packets.groupBy("page")
            .applyInArrow(_merge_page_increments, "page bigint, bits binary")
            .toArrow()
        )
        bits = np.zeros(
            (ceil(_ROWS * width / _PAGE_COUNTERS), _PAGE_COUNTERS // 8), np.uint8
        )
        page_bytes, _ = arrays.from_strings(pages["bits"])
        bits[pages["page"].to_numpy()] = page_bytes.reshape(-1, bits.shape[1])
        return cls(width, bits.ravel())

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash's estimate exceeds 1. False means it occurred at most once."""
        return arrays.get_bits(
            self.above_one, _counter_indices(hashes, self.width)
        ).all(axis=0)


def _counter_indices(hashes: np.ndarray, width: int) -> np.ndarray:
    rows = np.arange(_ROWS, dtype=np.uint64)[:, None]
    return rows * width + arrays.hash_pairs(hashes.view(np.uint64), rows) % width


def _increments(hashes: np.ndarray, width: int) -> pa.RecordBatch:
    """Return the counters to increment per page, each listed at most twice even for hot keys."""
    counters, counts = np.unique(_counter_indices(hashes, width), return_counts=True)
    pages, offsets = np.divmod(
        np.repeat(counters, np.minimum(counts, 2)), _PAGE_COUNTERS
    )
    starts = np.flatnonzero(arrays.run_starts(pages))
    packed = arrays.to_binary(offsets.astype(np.uint16), np.append(starts, len(pages)))
    return pa.record_batch({"page": pages[starts].astype(np.int64), "counters": packed})


def _merge_page_increments(
    key: tuple[pa.Scalar, ...], packets: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(_PAGE_COUNTERS, np.int64)
    for batch in packets:
        offset_bytes, _ = arrays.from_strings(batch["counters"])
        counters += np.bincount(offset_bytes.view(np.uint16), minlength=_PAGE_COUNTERS)
    yield pa.record_batch(
        {"page": [key[0].as_py()], "bits": [np.packbits(counters > 1).tobytes()]}
    )
