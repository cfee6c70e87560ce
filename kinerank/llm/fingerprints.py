"""I-Match fingerprints with randomised lexicons, with built-in functions only.

Very common terms say little about a text and very rare ones are often noise. I-Match hashes the
sorted, distinct terms in between, so edits to the others leave the signature as it is (Chowdhury et
al., 2002). Signatures under random subsets of that lexicon also survive edits to the terms that
they leave out (Kolcz et al., 2004). Here the subsets shrink by a constant factor, from the whole
lexicon to one term in 4,700. The first signatures match near copies only, later ones also looser
relatives, and a text meets as many telling subsets whether it is short or long. A subset is the
terms whose hashes fall in a random range, so in a text's sorted hashes it is one slice.

Copies must not make a text's own terms look common, or the most copied text would have none left
to be recognised by. So exact copies count once, and near copies share one vote on what is common.

The band bounds the lexicon. Each of its terms is in at least ``exp(-max_idf)`` of the distinct
texts, so it has at most ``exp(max_idf)`` times an average text's terms, however large the corpus.
It therefore goes to every task, and fingerprinting needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.names import unique_column_name
from kinerank.llm.support.columns import digest
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize_as_parquet

N_SUBSETS = 48
DECAY = 0.18
"""Subset ``k`` keeps a random share of ``exp(-DECAY * k)`` of the lexicon."""

_SHINGLE_TERMS = 5
# A term's code is an odd hash of this many bits, and the bounds of the subsets are even.
_CODE_BITS = 62


def fit_lexicon(
    documents: DataFrame, min_idf: float = 2.0, max_idf: float = 7.0
) -> DataFrame:
    """Each ``term`` whose inverse document frequency is in a band, with its ``idf``.

    Terms are runs of letters, marks and digits, in lower case. The ``idf`` is the natural logarithm
    of all distinct texts over those that hold the term; the null text is one of them.

    A term below ``min_idf`` stays if it is common only through near copies, that is, if it reaches
    ``min_idf`` once the texts of each family weigh one in all. A family is the texts with the same
    least hash of five consecutive terms, which near copies mostly share.
    """
    texts = documents.select(digest("text").alias("key"), "text")
    members = with_computed_columns(texts, runs=_tokenize("text")).select(
        "key", _family_key("runs")
    )
    members = materialize_as_parquet(members.distinct())
    families = members.groupBy("family").agg(F.count("*").alias("size"))
    n_texts, n_families = families.agg(
        F.zeroifnull(F.sum("size")), F.count("*")
    ).first()
    related = skew_safe_join(members, families.filter("size > 1"), ["family"])
    frequencies = (
        texts.dropDuplicates(["key"])
        .join(related.hint("merge"), "key", "left")
        .select(
            F.expr("1 / ifnull(size, 1) AS weight"),
            F.explode(_distinct_terms("text")).alias("term"),
        )
        .groupBy("term")
        .agg(
            F.log(F.lit(n_texts) / F.count("*")).alias("idf"),
            F.log(F.lit(n_families) / F.sum("weight")).alias("family_idf"),
        )
    )
    in_band = (F.greatest("idf", "family_idf") >= min_idf) & (F.col("idf") <= max_idf)
    return materialize_as_parquet(frequencies.filter(in_band).select("term", "idf"))


def with_fingerprints(
    documents: DataFrame,
    lexicon: DataFrame,
    text: str = "text",
    result: str = "fingerprint",
) -> DataFrame:
    """Add as ``result`` an array with one signature of the ``text`` for each subset of the lexicon.

    A signature is null if the text has no term of its subset, and terms outside the lexicon never
    change one. A text without any lexicon term has none of these signatures. It gets as many more,
    in positions of their own, from the same subsets of all its terms. If it has no term at all, the
    first of them is its hash, so that it resembles only its copies.

    A text of any length is read whole, and a null one counts as empty. Every row is returned, and
    equal texts have equal fingerprints. Other columns are kept, but one named as ``result`` is
    replaced. An empty table stays empty, and has an empty lexicon.
    """
    names = ("table", "terms", "known", "codes", "ranks")
    table, terms, known, codes, ranks = (
        unique_column_name(name, documents) for name in names
    )
    whole = F.coalesce(text, F.lit(""))
    n_slots = lexicon.count() // 2 + 1
    bounds = sorted(bound for subset in _subset_bounds() for bound in subset)
    subsets = F.lit(
        [[bounds.index(bound) for bound in subset] for subset in _subset_bounds()]
    )

    def code(term: Column) -> Column:
        return F.try_element_at(F.get(table, _slot(term, n_slots)), term)

    def signature(subset: Column, k: Column) -> Column:
        first = F.get(ranks, subset[0])
        beyond = F.get(ranks, subset[1])
        hashed = F.xxhash64(k, F.slice(codes, first + 1, beyond - first))
        return F.when(beyond > first, hashed).when(k == 0, F.xxhash64(whole))

    coded = (
        with_computed_columns(documents, **{terms: _distinct_terms(whole)})
        .withColumn(table, _build_hash_table(lexicon, n_slots))
        .withColumn(known, F.array_compact(F.transform(terms, code)))
        .drop(table)
    )
    is_covered = F.array_size(known) > 0
    in_order = F.sort_array(
        F.when(is_covered, F.col(known)).otherwise(F.transform(terms, _term_code))
    )
    skipped = F.array_repeat(F.lit(None), F.when(is_covered, 0).otherwise(N_SUBSETS))
    signatures = F.concat(skipped, F.transform(subsets, signature))
    steps = {
        known: known,
        codes: in_order,
        ranks: _ranks(bounds, codes),
        result: signatures,
    }
    return with_computed_columns(coded, **steps).drop(terms, known, codes, ranks)


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' signed terms from their fingerprints.

    A signature matches if its subset has a term of both texts and none of only one. At a similarity
    of ``s``, the number of matches is nearly Poisson with the mean ``-log(1 - s) / DECAY``. The
    result is 1 only for equal sets of terms, and 0 if no term is shared. It is off by about 0.15 in
    the middle of that range, and too low for texts with thousands of distinct lexicon terms.
    """
    agree = F.zip_with(first, second, lambda ours, theirs: ours == theirs)
    n_matches = F.array_size(F.filter(agree, lambda matches: matches))
    return F.when(F.equal_null(first, second), 1.0).otherwise(
        1 - (1 - DECAY) ** n_matches
    )


def format_fingerprint(fingerprint: Column | str) -> Column:
    """A fingerprint as its hexadecimal signatures, joined by colons."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda part: F.hex(part)), ":", "")
    )


def _tokenize(text: Column | str) -> Column:
    # Naming a-z first spares most characters the lookup of their category.
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)


def _distinct_terms(text: Column | str) -> Column:
    return F.array_distinct(_tokenize(text))


def _family_key(runs: str) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.array_size(runs) - _SHINGLE_TERMS + 1, F.lit(1))
    )
    shingles = F.transform(
        starts, lambda start: F.xxhash64(F.slice(runs, start, _SHINGLE_TERMS))
    )
    return F.array_min(shingles).alias("family")


def _term_code(term: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(term), 64 - _CODE_BITS).bitwiseOR(1)


def _subset_bounds() -> Iterator[tuple[int, int]]:
    """The bounds between which each subset's codes lie."""
    generator = Random(0)
    n_codes = 2 ** (_CODE_BITS - 1)
    for k in range(N_SUBSETS):
        width = round(n_codes * exp(-DECAY * k))
        start = int((n_codes - width) * generator.random())
        yield 2 * start, 2 * (start + width)


def _ranks(bounds: list[int], codes: str) -> Column:
    """For each of the ascending bounds, the number of codes below it."""
    merged = F.sort_array(F.concat(codes, F.lit(bounds)))
    places = F.transform(
        merged, lambda value, place: F.when(value % 2 == 0, place).otherwise(-1)
    )
    return F.transform(
        F.array_remove(places, -1), lambda place, n_bounds: place - n_bounds
    )


def _slot(term: Column | str, n_slots: int) -> Column:
    return F.pmod(F.hash(term), F.lit(n_slots))


def _build_hash_table(lexicon: DataFrame, n_slots: int) -> Column:
    """The lexicon as one value: for each slot, a small map from its terms to their codes."""
    code = _term_code(F.col("term"))
    entries = lexicon.select(_slot("term", n_slots), F.struct("term", code)).toDF(
        "id", "entry"
    )
    slots = (
        entries.unionByName(
            lexicon.sparkSession.range(n_slots), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.collect_list("entry").alias("entries"))
    )
    in_order = F.sort_array(F.collect_list(F.struct("id", "entries")))
    return slots.agg(
        F.transform(in_order, lambda slot: F.map_from_entries(slot.entries))
    ).scalar()
