"""Test that sampled segmentations follow the model's exact distribution and decode losslessly."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from kinerank.llm import pieces
from kinerank.llm.lattice import Vocabulary
from kinerank.llm.support.vocabularies import vocabulary_file
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(vocabulary_file(pieces.MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_file(pieces.MODEL_FILE))
    )


def sample(vocabulary, texts, alpha=0.5):
    seeds = np.arange(len(texts), dtype=np.uint64)
    return pieces.sample_pieces(pa.array(texts, pa.string()), seeds, vocabulary, alpha)


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:end]):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize(
    "text, alpha", [("there", 0.0), ("a  thé", 0.2), ("thinner", 0.5)]
)
def test_segmentation_frequencies_match_exact_probabilities(
    vocabulary, library, text, alpha
):
    segmentations = list(enumerate_segmentations(library, f" {text}".replace(" ", "▁")))
    weights = np.exp(
        [
            alpha * vocabulary.log_probabilities[list(segmentation)].sum()
            for segmentation in segmentations
        ]
    )
    sample_counts = Counter(
        map(tuple, sample(vocabulary, [text] * 40_000, alpha).to_pylist())
    )
    assert set(sample_counts) <= set(segmentations) and len(sample_counts) > 5
    frequencies = [
        sample_counts[segmentation] / 40_000 for segmentation in segmentations
    ]
    assert frequencies == pytest.approx(weights / weights.sum(), abs=0.008)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" ▁\r\n;eth")),
        max_size=6,
    )
)
def test_any_text_round_trips_through_our_decoder_and_sentencepiece(
    vocabulary, library, texts
):
    ids = sample(vocabulary, texts)
    assert pieces.spell(ids, vocabulary).to_pylist() == [
        text.encode() for text in texts
    ]
    assert [
        library.decode(piece_ids) if piece_ids else "" for piece_ids in ids.to_pylist()
    ] == texts


def test_sampling_is_deterministic_given_row_key_and_seed(spark):
    rng = random.Random(0)
    texts = [corpus.generate_text(rng, 80)] * 2
    texts += [corpus.generate_text(rng, 200_000), "ab" * 3000, "<s> </s> <unk>"]
    documents = corpus.with_clashing_columns(
        corpus.create_documents_df(spark, texts + corpus.EDGE_CASE_TEXTS)
    )
    encoded = pieces.encode(documents)
    rows = sorted(encoded.collect())
    assert (
        sorted(pieces.encode(documents.union(documents).repartition(3)).collect())[::2]
        == rows
    )
    assert rows[0].piece_ids != rows[1].piece_ids
    assert (
        pieces.encode(documents.limit(1), seed=1).first().piece_ids != rows[0].piece_ids
    )
    assert [row.piece_ids for row in rows[5:7]] == [None, []]
    assert all(row.lossless for row in rows) and corpus.preserves_clashing_columns(rows)
    decoded = pieces.decode(encoded.drop("text"))
    assert collect_sorted_tuples(decoded, "doc_id", "text") == collect_sorted_tuples(
        documents, "doc_id", "text"
    )


def test_decode_skips_special_and_invalid_ids_and_replaces_invalid_utf8(
    spark, vocabulary
):
    ids = [[1, None, -5, 10**6, 2], [int(vocabulary.byte_ids[0xFF])]]
    decoded = pieces.decode(
        create_local_dataframe(spark, zip(ids), "piece_ids array<int>")
    )
    assert collect_sorted_tuples(decoded, "text") == [("",), ("�",)]
