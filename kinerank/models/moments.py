"""Single-pass means and covariances of a vector column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.tasks import to_matrix


@dataclass(frozen=True)
class Moments:
    """Sum of outer products of vectors, each augmented with non-null indicators and a constant 1.

    Moments are additive. Missing elements are imputed with the mean of the observed values.
    """

    products: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Moments:
        """Return the moments of an empty set of vectors."""
        return cls(np.zeros((2 * width + 1, 2 * width + 1)))

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.products + other.products)

    @property
    def width(self) -> int:
        """The length of the vectors."""
        return len(self.products) // 2

    @property
    def count(self) -> int:
        """The number of vectors."""
        return int(self.products[-1, -1])

    @property
    def mean(self) -> np.ndarray:
        """The mean of each element, or 0 if it is always missing."""
        sums, counts = self.products[-1, :-1].reshape(2, self.width)
        return sums / np.maximum(counts, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance matrix."""
        centring = np.hstack([np.eye(self.width), -np.diag(self.mean)])
        return centring @ self.products[:-1, :-1] @ centring.T / max(self.count - 1, 1)


def moments_by(
    df: DataFrame, group: Column, vector: Column, width: int
) -> dict[int, Moments]:
    """Compute moments grouped by a low-cardinality integer key. Absent keys map to empty moments.

    Products are summed within each partition and then across partitions, so only one small matrix
    per group is collected to the driver.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            groups = batch["group"].to_numpy()
            values = to_matrix(batch["vector"])
            augmented = np.c_[
                np.nan_to_num(values), ~np.isnan(values), np.ones(len(values))
            ]
            for key in np.unique(groups):
                group_rows = augmented[groups == key]
                totals[key] += group_rows.T @ group_rows
        for key, products in totals.items():
            columns = [
                np.full(products.size, key),
                np.arange(products.size),
                products.ravel(),
            ]
            yield pa.record_batch(columns, names=["group", "entry", "product"])

    entries = (
        df.select(group.cast("bigint").alias("group"), vector.alias("vector"))
        .mapInArrow(aggregate_partition, "group bigint, entry bigint, product double")
        .groupBy("group", "entry")
        .agg(F.sum("product"))
        .toArrow()
    )
    moments = defaultdict(lambda: Moments.empty(width))
    keys, flat_indices, sums = (column.to_numpy() for column in entries.columns)
    for key in np.unique(keys):
        moments[int(key)].products.flat[flat_indices[keys == key]] = sums[keys == key]
    return moments
