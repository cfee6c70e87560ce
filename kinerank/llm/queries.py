"""Run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinerank.llm import pieces, quality
from kinerank.llm.boilerplate import drop_boilerplate
from kinerank.llm.collocations import collocations
from kinerank.llm.embeddings import near_duplicate_vectors
from kinerank.llm.jaccard import jaccard_join
from kinerank.llm.language import train_language_model
from kinerank.llm.mixing import mix_sources
from kinerank.llm.packing import pack_documents, explode_pieces
from kinerank.llm.secrets import RANDOM_KIND, with_secrets
from kinerank.llm.substrings import remove_repeats
from kinerank.llm.support.columns import words
from kinerank.operators.ordering import with_positions
from kinerank.scratch import materialize_as_parquet


def read_table(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    """Read the Parquet file or dataset ``<name>.parquet`` from the ``tables`` directory."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def reference_sql(name: str) -> str:
    """Load the DuckDB SQL reference implementation used to test the named query."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text()


def cycling_weights(documents: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1 to ``period`` round-robin to sources sorted by name, nulls last."""
    sources_df = with_positions(documents.select("source").distinct(), [], "source")
    return sources_df.select("source", (F.col("position") % period + 1).alias("weight"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized source mix of up to three epochs."""
    documents = read_table(spark, tables)
    return mix_sources(
        documents, cycling_weights(documents), tokens=words("text")
    ).usage()


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    cleaned_df = drop_boilerplate(read_table(spark, tables), host="source")
    return cleaned_df.select("doc_id", "source", "n_lines", "n_dropped", "text")


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 20-word spans seen earlier; return word counts and a hash of each remaining text."""
    deduped_df = remove_repeats(
        read_table(spark, tables).select("doc_id", "text"), window=20
    )
    text_hash = F.sha2(F.array_join(words("text"), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def ngram_jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join(read_table(spark, tables))


def sampled_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes to the original text."""
    encoded_df = pieces.encode(read_table(spark, tables))
    return encoded_df.select("doc_id", "n_pieces", "lossless", "piece_ids")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the documents."""
    features_df = quality.with_quality_features(read_table(spark, tables))
    features_df = materialize_as_parquet(features_df.select("doc_id", "features"))
    is_held_out = _in_fold(2, of=4)
    labels_df = read_table(spark, tables, "labels").filter(~is_held_out)
    mean_labels_df = labels_df.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    model = quality.train_quality_model(features_df.join(mean_labels_df, "doc_id"))
    return quality.with_quality_scores(features_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def embedding_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate vectors within each label using a cosine similarity threshold of 0.93."""
    return near_duplicate_vectors(
        read_table(spark, tables, "embeddings"), threshold=0.93
    )


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = read_table(spark, tables)
    is_held_out = _in_fold(1, of=3)
    predictions_df = train_language_model(documents.filter(~is_held_out)).predict(
        documents
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a hash of known-format spans, and all spans."""

    def count_secrets(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span.kind == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    known_format_spans = F.filter("secrets", lambda span: span.kind != RANDOM_KIND)
    return with_secrets(read_table(spark, tables)).select(
        "doc_id",
        count_secrets("assign"),
        count_secrets("access"),
        count_secrets("hex"),
        F.sha2(format_spans(known_format_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words that occur at least 100 times."""
    return collocations(read_table(spark, tables), top=2000, min_count=100, max_words=5)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces_df = explode_pieces(
        pack_documents(read_table(spark, tables), capacity=2048, end_id=1)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
