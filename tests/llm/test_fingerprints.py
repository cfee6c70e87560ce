"""Test the I-Match lexicon against brute force, and which text changes affect a fingerprint."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kinerank.llm import fingerprints
from kinerank.llm.fingerprints import fit_lexicon, estimate_jaccard, with_fingerprints
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus

IDF_BOUNDS = {"min_idf": 1.0, "max_idf": 4.0}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [corpus.generate_text(rng, 300) for _ in range(150)] + corpus.EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def idfs(texts):
    term_sets = (set(re.findall(r"\w+", (text or "").lower())) for text in texts)
    doc_frequencies = Counter(term for doc_terms in term_sets for term in doc_terms)
    return {term: math.log(len(texts) / n) for term, n in doc_frequencies.items()}


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return fit_lexicon(corpus.create_documents_df(spark, texts), **IDF_BOUNDS)


def compute_similarities(spark, lexicon, reference, *candidates):
    fingerprinted = with_fingerprints(
        corpus.create_documents_df(spark, [reference, *candidates]), lexicon
    ).collect()
    doc_fingerprints = [row.fingerprint for row in sorted(fingerprinted)]
    rows = [(doc_fingerprints[0], candidate) for candidate in doc_fingerprints[1:]]
    pairs = create_local_dataframe(spark, rows, "a array<long>, b array<long>")
    return [value for (value,) in pairs.select(estimate_jaccard("a", "b")).collect()]


def test_lexicon_contains_terms_within_idf_bounds(lexicon, idfs):
    expected = sorted(idf for idf in idfs.values() if 1 <= idf <= 4)
    assert [idf for (idf,) in collect_sorted_tuples(lexicon, "idf")] == pytest.approx(
        expected
    )


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon, texts, idfs):
    terms = re.findall(r"\w+", texts[0])
    lexicon_terms = sorted({term for term in terms if 1 <= idfs[term] <= 4})
    reordered = " ".join(lexicon_terms[::-1] * 2).upper()
    noisy = f"{texts[0]} ka unheard"
    one_removed = " ".join(lexicon_terms[1:])
    half_removed = " ".join(lexicon_terms[::2])
    similarities = compute_similarities(
        spark, lexicon, texts[0], reordered, noisy, one_removed, half_removed, texts[1]
    )
    assert (
        1
        == similarities[0]
        == similarities[1]
        > similarities[2]
        > 0.6
        > similarities[3]
        > similarities[4]
    )


def test_jaccard_estimate_is_accurate_for_short_and_long_texts(spark):
    def build_text(pair_id, start, n_terms):
        return " ".join(
            f"p{pair_id}n{n_terms}t{term}" for term in range(start, start + n_terms)
        )

    shifts = {0.0: 1, 0.5: 1 / 3, 0.8: 1 / 9}
    rows = [
        (
            n_terms,
            similarity,
            build_text(pair_id, 0, n_terms),
            build_text(pair_id, round(shift * n_terms), n_terms),
        )
        for n_terms in (27, 540)
        for similarity, shift in shifts.items()
        for pair_id in range(60)
    ]
    pairs = create_local_dataframe(
        spark, rows, "n_terms int, similarity double, text string, other string"
    )
    lexicon = fit_lexicon(pairs.select("text").union(pairs.select("other")))
    fingerprinted = with_fingerprints(
        with_fingerprints(pairs, lexicon), lexicon, "other", "other"
    )
    means = fingerprinted.groupBy("n_terms", "similarity").agg(
        F.avg(estimate_jaccard("fingerprint", "other"))
    )
    assert [mean for *_, mean in collect_sorted_tuples(means)] == pytest.approx(
        [*shifts] * 2, abs=0.08
    )


def test_exact_duplicates_do_not_change_lexicon(spark, lexicon, texts):
    with_duplicates = corpus.create_documents_df(
        spark, texts + texts[:1] * (len(texts) // 2)
    )
    assert collect_sorted_tuples(
        fit_lexicon(with_duplicates, **IDF_BOUNDS)
    ) == collect_sorted_tuples(lexicon)


@pytest.mark.parametrize("n_edits", [0, 1, 5])
def test_detects_duplicates_that_make_up_a_third_of_the_corpus(spark, texts, n_edits):
    # The duplicates and edits are synthetic.
    rng, words = random.Random(1), texts[0].split()
    duplicates = [
        corpus.apply_random_edits(rng, texts[0], n_edits)
        for _ in range(len(texts) // 2)
    ]
    lexicon = fit_lexicon(corpus.create_documents_df(spark, texts + duplicates))
    one_changed = " ".join(["unheard", *words[1:]])
    third_changed = " ".join(words[:200] + texts[1].split()[:100])
    similarities = compute_similarities(
        spark, lexicon, texts[0], one_changed, third_changed, texts[2], *duplicates
    )
    assert (
        min(similarities[0], *similarities[3:]) > 0.7
        and similarities[1] > 0.3 > similarities[2]
    )


def test_texts_without_lexicon_terms_fall_back_to_all_terms(spark, lexicon):
    words = [f"unheard{n}" for n in range(400)]
    variants = (words[:200], words[1:201], words[200:])
    one_changed, unrelated = compute_similarities(
        spark, lexicon, *map(" ".join, variants)
    )
    assert 0.8 < one_changed < 1 and unrelated == 0


def test_out_of_lexicon_terms_do_not_change_signatures(spark, lexicon):
    lexicon_terms = [term for (term,) in collect_sorted_tuples(lexicon, "term")[:20]]
    variants = [
        lexicon_terms + [f"unheard{n}" for n in range(size)]
        for size in (0, 180, 181, 5_000)
    ]
    assert compute_similarities(spark, lexicon, *map(" ".join, variants)) == [1, 1, 1]


def test_signatures_match_iff_term_subsets_match(spark, lexicon, texts):
    hashes = lexicon.select("term", F.xxhash64("term")).collect()
    codes = {term: term_hash % 2**64 >> 2 | 1 for term, term_hash in hashes}
    rng = random.Random(2)
    variants = [
        corpus.apply_random_edits(rng, text, n)
        for text in texts[:6]
        for n in (0, 1, 5, 40)
    ]
    fingerprinted = sorted(
        with_fingerprints(
            corpus.create_documents_df(spark, variants), lexicon
        ).collect()
    )
    for k, (low, high) in enumerate(fingerprints._subset_bounds()):
        term_lists = (re.findall(r"\w+", text) for text in variants)
        subsets = [
            frozenset(t for t in doc_terms if low < codes.get(t, -1) < high)
            for doc_terms in term_lists
        ]
        signatures = [row.fingerprint[k] for row in fingerprinted]
        assert [signature is None for signature in signatures] == [
            not subset for subset in subsets
        ]
        assert (
            len(set(zip(subsets, signatures)))
            == len(set(subsets))
            == len(set(signatures))
        )


def test_texts_without_terms_match_only_their_duplicates(spark, lexicon):
    assert compute_similarities(
        spark, lexicon, None, "", "unheard", "z" * 2_000_000
    ) == [1, 0, 0]


def test_equal_texts_get_equal_fingerprints_and_input_columns_are_preserved(
    spark, lexicon, texts
):
    documents = corpus.create_documents_df(spark, texts[-20:] * 2).withColumn(
        "doc_id", F.lit(None)
    )
    fingerprinted = with_fingerprints(corpus.with_clashing_columns(documents), lexicon)
    rows = fingerprinted.orderBy("text").collect()
    assert rows[::2] == rows[1::2] and len(rows) == 40
    assert corpus.preserves_clashing_columns(rows)
