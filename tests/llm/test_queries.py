"""Tests for the built-in corpus queries and the pipeline, on sample and empty tables."""

import hashlib
import random
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kinerank.llm import pieces, queries
from kinerank.llm.boilerplate import drop_boilerplate
from kinerank.llm.fingerprints import fit_lexicon, with_fingerprints
from kinerank.llm.secrets import with_secrets
from kinerank.llm.substrings import remove_repeats
from kinerank.scratch import materialize_as_parquet, scratch_folder
from kinerank.tasks import create_local_dataframe
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm import corpus

TABLES = ("documents", "embeddings", "labels")
QUERIES_WITH_SQL = (
    "line_dedup",
    "substring_dedup",
    "ngram_jaccard_join",
    "embedding_dedup",
    "phrase_collocations",
)
QUERIES_WITHOUT_SQL = (
    "source_mix",
    "sampled_pieces",
    "quality_scores",
    "language_id",
    "secret_scan",
    "packed_sequences",
)


def fingerprints(spark, tables):
    documents = queries.read_table(spark, tables)
    return with_fingerprints(documents, fit_lexicon(documents))


def read_table(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, cohort_tables, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.register(table, read_table(cohort_tables, table))
        expected = connection.sql(queries.reference_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, cohort_tables), expected)


def test_empty_tables_return_no_rows(spark, cohort_tables, tmp_path):
    for table in TABLES:
        pq.write_table(
            read_table(cohort_tables, table)[:0], tmp_path / f"{table}.parquet"
        )
    jobs = [corpus_pipeline.run, fingerprints]
    jobs += [getattr(queries, name) for name in QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))


@pytest.mark.parametrize("query", [queries.line_dedup, fingerprints])
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, cohort_tables, capsys, query
):
    query(spark, cohort_tables).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def in_fold(df, fold, of):
    return df.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % of == fold)


def test_quality_training_excludes_held_out_labels(spark, cohort_tables, tmp_path):
    labels = read_table(cohort_tables, "labels").to_pandas()
    corrupted_labels = labels.quality.mask(in_fold(labels, 2, of=4), 1 - labels.quality)
    labels.assign(quality=corrupted_labels).to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        read_table(cohort_tables, "documents"), tmp_path / "documents.parquet"
    )
    scores = queries.quality_scores(spark, str(tmp_path)).toPandas()
    assert scores.held_out.equals(in_fold(scores, 2, of=4))
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_language_id_training_excludes_held_out_documents(
    spark, cohort_tables, tmp_path
):
    documents = read_table(cohort_tables, "documents").to_pandas()
    corrupted_labels = documents.lang.mask(in_fold(documents, 1, of=3), "held out")
    documents.assign(lang=corrupted_labels).to_parquet(tmp_path / "documents.parquet")
    predictions = queries.language_id(spark, str(tmp_path)).toPandas()
    assert predictions.held_out.equals(in_fold(predictions, 1, of=3))
    assert set(predictions.lang_pred) <= {*documents.lang, "und"}
    held_out = predictions[predictions.held_out].merge(documents)
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_secret_scan_returns_spans_and_digest(spark, tmp_path):
    # These credentials are fake.
    texts = ["token=" + "0f" * 8 + " q8Zr2LxV0pN7wKd4TfY1bHs6", None]
    corpus.create_documents_df(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    known_spans = "assign:0:22,hex:6:22"
    assert collect_sorted_tuples(queries.secret_scan(spark, str(tmp_path))) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(known_spans.encode()).hexdigest(),
            f"{known_spans},random:23:47",
            1,
        ),
        (1, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
    ]


def test_pipeline_keeps_one_intact_copy_of_heavily_duplicated_document(
    spark, cohort_tables
):
    rng = random.Random(0)
    texts = [" ".join(corpus.generate_text(rng, 80).split()) for _ in range(10)]
    with_duplicates = texts + texts[:1] * 30
    rows = [
        (doc_id, f"menu\n{text}", "ka", "site")
        for doc_id, text in enumerate(with_duplicates)
    ]
    docs = create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA)
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.keep_one_of_each_group,
    ):
        docs = materialize_as_parquet(stage(spark, docs, cohort_tables))
    assert collect_sorted_tuples(docs, "doc_id", "text") == list(enumerate(texts))


def test_every_pipeline_stage_takes_effect(spark, cohort_tables):
    documents = queries.read_table(spark, cohort_tables)
    edge_cases = corpus.create_documents_df(spark, corpus.EDGE_CASE_TEXTS)
    edge_cases = edge_cases.selectExpr("nullif(-doc_id, 0) AS doc_id", "text")
    docs = documents.unionByName(edge_cases, allowMissingColumns=True).union(
        documents.where("doc_id < 9")
    )
    snapshots = [docs.toPandas()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents.dtypes
        docs = materialize_as_parquet(
            stage(spark, corpus.with_clashing_columns(docs), cohort_tables)
        )
        snapshots.append(docs.toPandas())
    raw, labeled, cleaned, deduped, mixed, encoded = snapshots
    assert len(raw) * 0.97 < len(labeled) <= len(raw) - 4 and labeled.lang.notna().all()
    assert sorted(cleaned.doc_id) == sorted(labeled.doc_id)
    assert cleaned.n_chars.sum() < labeled.n_chars.sum()
    assert len(deduped) < len(cleaned) and deduped.text[deduped.n_chars > 0].is_unique
    assert (
        set(mixed.doc_id) < set(deduped.doc_id)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert encoded.lossless.all()
    assert collect_sorted_tuples(pieces.decode(docs), "doc_id", "text") == sorted(
        zip(mixed.doc_id, mixed.text)
    )


def test_pipeline_keeps_very_long_text_and_removes_near_duplicates(spark, tmp_path):
    rng = random.Random(0)
    long_text, duplicated_text = (
        " ".join(corpus.generate_text(rng, n).split()) for n in (200_000, 300)
    )
    texts = [long_text, *(f"{duplicated_text}\nviewed {n} times" for n in range(30))]
    texts += [" ".join(corpus.generate_text(rng, 80).split()) for _ in range(60)]
    rows = [
        (doc_id, f"menu\n{text}", "ka", "site") for doc_id, text in enumerate(texts)
    ]
    create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scratch = Path(urlsplit(scratch_folder(spark, "any")).path).parent
    before = set(scratch.iterdir())
    decoded = pieces.decode(corpus_pipeline.run(spark, str(tmp_path)))
    expected = [
        (doc_id, text) for doc_id, text in enumerate(texts) if not 1 < doc_id <= 30
    ]
    assert collect_sorted_tuples(decoded, "doc_id", "text") == expected
    remaining = [
        path.name.partition("-")[0] for path in set(scratch.iterdir()) - before
    ]
    assert [name for name in remaining if name != "rdd"] == ["source_mix"]


@pytest.mark.parametrize(
    "operator", [drop_boilerplate, remove_repeats, with_secrets, pieces.encode]
)
def test_output_columns_overwrite_input_columns_with_same_name(spark, operator):
    documents = corpus.create_documents_df(spark, ["a b\nc", None]).withColumn(
        "source", F.lit("site")
    )
    expected = operator(documents)
    clashing = documents.withColumns(
        {name: F.lit("old") for name in expected.columns[3:]}
    )
    assert collect_sorted_tuples(
        operator(clashing), *expected.columns
    ) == collect_sorted_tuples(expected)
