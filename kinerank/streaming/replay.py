"""Feed a streaming job from a landing directory, or backfill it from a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinerank.scratch import scratch_folder
from kinerank.sources import paths
from kinerank.streaming.job import StreamJob

# A delivery may have only a few files; small row groups let Spark split them across all tasks.
_ROW_GROUP_BYTES = 2**21


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int = 2**36,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay(df: DataFrame, job: StreamJob, n_deliveries: int = 3) -> DataFrame:
    """Replay a table's unmodified rows through a new job in ``arrived_at`` order; return its result.

    Rows are split into deliveries of roughly equal size, each released once the job has caught up.
    The job is stopped after the first delivery and resumes from its checkpoint for the rest.
    """
    spark = df.sparkSession
    staging_dir = scratch_folder(spark, "staged")
    landing_dir = scratch_folder(spark, "landing")
    delivery_ids = range(_stage_deliveries(df, staging_dir, n_deliveries))
    paths.make_folder(spark, landing_dir)
    stream_df = read_landing_stream(spark, landing_dir, df.schema)
    for run_delivery_ids in filter(None, (delivery_ids[:1], delivery_ids[1:])):
        query = job.start(stream_df)
        try:
            for delivery_id in run_delivery_ids:
                paths.move(
                    spark,
                    f"{staging_dir}/{delivery_id}",
                    f"{landing_dir}/{delivery_id}",
                )
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()


def _stage_deliveries(df: DataFrame, staging_dir: str, n_deliveries: int) -> int:
    """Write up to ``n_deliveries`` deliveries to numbered directories and return the number written.

    Each uses a separate filtered scan, because a single partitioned write would sort each task's rows.
    """
    quantiles = [(i + 1) / n_deliveries for i in range(n_deliveries)]
    quantile_values = df.agg(
        F.percentile_approx(F.unix_micros("arrived_at"), quantiles, 100)
    ).first()[0]
    cutoffs = sorted(set(quantile_values or []))
    remaining_df = df
    for delivery_id, cutoff in enumerate(cutoffs):
        has_arrived = F.col("arrived_at") <= F.timestamp_micros(F.lit(cutoff))
        writer = remaining_df.filter(has_arrived).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet(f"{staging_dir}/{delivery_id}", compression="zstd")
        remaining_df = df.filter(~has_arrived)
    return len(cutoffs)
