"""From raw documents to tokenized training data, in five stages.

    spark-submit corpus_pipeline.py tables/ encoded.parquet

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last return exactly ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
Every stage supports empty input and processes texts of any length without truncation.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinerank.llm import pieces
from kinerank.llm.boilerplate import drop_boilerplate
from kinerank.llm.jaccard import drop_near_duplicates
from kinerank.llm.language import train_language_model
from kinerank.llm.mixing import mix_sources
from kinerank.llm.queries import cycling_weights, read_table
from kinerank.scratch import scratch_folder, scratch_scope
from kinerank.session import get_default_session
from kinerank.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with an uncertain language prediction and impute missing ``lang``.

    The model is trained on the labelled documents. Texts that are null or contain no letters are
    dropped. If no document is labelled, all rows are dropped. Duplicate rows are preserved.
    """
    accepted_df = train_language_model(docs).predict(docs).filter("NOT rejected")
    return _select_document_columns(
        accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, retaining documents even if they become empty.

    Exact and near-duplicates count once; otherwise a heavily duplicated document would be emptied
    before the next stage could deduplicate it. Null text stays null, and null sources form one group.
    """
    return _select_document_columns(
        drop_boilerplate(docs, host="source", count_copies=False)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and keep the smallest ``doc_id`` in each near-duplicate cluster.

    Documents with no words or no ID are never treated as duplicates and are retained.
    """
    return _select_document_columns(drop_near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to rebalance sources, emitting each document's sampled words up to three times.

    Null and empty texts have no words to sample and are dropped. Duplicate rows count separately.
    """
    return _select_document_columns(mix_sources(docs, cycling_weights(docs)).texts())


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled subword IDs and verify that they decode to the original.

    Duplicate rows, such as those from source mixing, get a zero-based ``epoch`` and are sampled
    independently. Null text yields null pieces, and empty text yields no pieces.
    """
    docs = _select_document_columns(docs)
    epochs = F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("epoch")
    docs_with_epoch = docs.groupBy(*docs.columns).count().select(*docs.columns, epochs)
    return pieces.encode(docs_with_epoch, key=F.struct("doc_id", "epoch")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("sampled_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing intermediate results as Parquet.

    A stage's input and temporary tables are released as soon as its output is written.
    """
    *upstream_stages, (_, final_stage) = STAGES
    return final_stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)


def _run_stages(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir)
    *upstream_stages, (name, stage) = stages
    output_dir = scratch_folder(spark, name)
    with scratch_scope(spark):
        return write_table(
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir),
            output_dir,
        )


def _select_document_columns(df: DataFrame) -> DataFrame:
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return df.select("doc_id", "text", "lang", "source", n_chars)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the Parquet dataset to write")
    arguments = parser.parse_args()
    run(get_default_session(), arguments.tables).write.parquet(arguments.output)
