"""Test sequence packing against a first-fit reference and by reconstructing every document."""

import json
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinerank.llm.packing import first_fit_decreasing, pack_documents, explode_pieces
from kinerank.llm.queries import packed_sequences
from kinerank.llm.support.vocabularies import vocabulary_file
from kinerank.llm.token_ids import TOKENIZER_FILE, Encoder
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus


def encode_reference(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(tokenizer_file)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def encode_to_lists(texts, tokenizer_file=TOKENIZER_FILE):
    ids, offsets = Encoder(tokenizer_file).encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [], {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_loads.append(0)
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


@pytest.mark.parametrize("tokenizer", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_distinct_word_encoding_matches_full_text_encoding(tokenizer):
    rng = random.Random(0)
    fragments = [
        *"    \n\n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}.,!'sa1é梦😀\x00"
    ]
    fragments += ["ll", "the", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += corpus.EDGE_CASE_TEXTS
    assert encode_to_lists(texts, tokenizer) == encode_reference(texts, tokenizer)
    assert encode_to_lists([None, ""], tokenizer) == [[], []]


@pytest.mark.parametrize("memory", [0, 50, 10_000])
def test_cached_words_keep_their_token_ids_across_batches(memory):
    rng = random.Random(0)
    encoder = Encoder(memory=memory)
    first_batch, second_batch = (
        [corpus.generate_text(rng, 90, lang) for _ in range(5)] for lang in ("ka", "zü")
    )
    for texts in (
        first_batch,
        first_batch,
        second_batch + first_batch,
        corpus.EDGE_CASE_TEXTS,
        second_batch,
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == encode_reference(texts)


def test_tokenizer_truncation_config_is_ignored(tmp_path):
    config = json.loads(vocabulary_file(TOKENIZER_FILE).read_text("utf-8"))
    truncation = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "short.json").write_text(
        json.dumps(config | {"truncation": truncation})
    )
    assert encode_to_lists(
        ["a b c d"], str(tmp_path / "short.json")
    ) == encode_reference(["a b c d"])


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    texts = [corpus.generate_text(rng, rng.choice([1, 5, 20, 60])) for _ in range(400)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        corpus.generate_text(rng, 100_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id"), (None, "no id either")]
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def test_packs_each_token_once_and_splits_only_long_documents(documents):
    with_clashes = corpus.with_clashing_columns(documents).selectExpr(
        "*", "0 AS pieces"
    )
    sequences = pack_documents(
        with_clashes, capacity=64, end_id=7, pad_id=9, group_bytes=200_000
    )
    input_rows = documents.collect()
    expected = Counter()
    for row, ids in zip(input_rows, encode_reference([row.text for row in input_rows])):
        ids.append(7)
        for start in range(0, len(ids), 64):
            expected[row.doc_id, start, len(ids), tuple(ids[start : start + 64])] += 1
    assert expected == Counter(
        (
            piece.doc_id,
            piece.start,
            piece.doc_tokens,
            tuple(np.frombuffer(piece.token_ids, "<u4")),
        )
        for piece in explode_pieces(sequences).collect()
    )
    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        expected_offsets = np.cumsum(
            [0, *(piece.length for piece in row.pieces)]
        ).tolist()
        assert [
            *(piece.offset for piece in row.pieces),
            row.n_tokens,
        ] == expected_offsets
        n_pads = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert (
            np.frombuffer(row.token_ids, "<u4")[row.n_tokens :].tolist() == [9] * n_pads
        )


def test_packing_depends_on_seed_but_not_row_order(documents):
    def pack_and_collect(df, seed):
        return collect_sorted_tuples(
            pack_documents(df, 64, seed=seed), "sequence_id", "token_ids"
        )

    assert (
        pack_and_collect(documents, 0)
        == pack_and_collect(documents.repartition(5), 0)
        != pack_and_collect(documents, 1)
    )


def test_power_of_two_length_is_not_padded_and_invalid_utf8_is_replaced(spark):
    # The invalid UTF-8 text is synthetic.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'FF' AS string) AS text")
    [sequence] = pack_documents(malformed_df).collect()
    [replacement_ids] = encode_reference(["\N{REPLACEMENT CHARACTER}"])
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [*replacement_ids, 1]
    assert pack_documents(malformed_df.limit(0)).collect() == []


def test_sample_dataset_is_packed_with_minimal_padding(spark, cohort_tables):
    table = pq.read_table(f"{cohort_tables}/documents.parquet").to_pydict()
    ids_by_doc = dict(zip(table["doc_id"], encode_reference(table["text"])))
    pieces = packed_sequences(spark, cohort_tables).toPandas()
    assert pieces.length.sum() == sum(len(ids) + 1 for ids in ids_by_doc.values())
    for piece in pieces.itertuples():
        expected_ids = np.array([*ids_by_doc[piece.doc_id], 1], "<u4")[
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.99 * 2048
