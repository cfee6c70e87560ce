"""Rank collocations, such as proper names and fixed expressions.

A phrase is scored by lift: its observed frequency over the frequency expected if its two parts were
independent. The minimum over all two-way splits is used, so a strong collocation does not inflate
the score of a phrase that merely adds an adjacent word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.llm.phrases import frequent_phrases
from kinerank.operators.ordering import with_positions
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize_as_parquet

_PHRASE_KEY = ["lang", "phrase"]


def collocations(
    documents: DataFrame, top: int = 2000, covered_percent: int = 100, **mining_options
) -> DataFrame:
    """Return the ``top`` multi-word phrases per ``lang``, selected from ``frequent_phrases``.

    ``a`` is the count of ``phrase``, ``l`` and ``r`` are the counts of its two parts, and ``n`` is
    the language's word count. ``score`` is ``1000 * a * n / (l * r)``, rounded down and exact at
    any size. If several splits tie for the lowest score, the first is used. A phrase is excluded if
    a single longer frequent phrase accounts for at least ``covered_percent`` of its occurrences.
    ``rank`` orders by score descending, then ``a`` descending, then the phrase's bytes.

    ``mining_options`` is passed to ``frequent_phrases``; see that function for how edge-case rows
    and extra columns are handled.
    """
    splits = materialize_as_parquet(
        _split_phrases(frequent_phrases(documents, **mining_options))
    )
    # Extending a phrase never increases its count, so comparing it with its own parts is enough.
    covered = (
        splits.selectExpr("lang", "a", "stack(2, head, l, tail, r) AS (phrase, count)")
        .filter(100 * F.col("a") >= covered_percent * F.col("count"))
        .select(*_PHRASE_KEY)
        .distinct()
    )
    a, n, left, right = (f"CAST({count_col} AS decimal(38))" for count_col in "anlr")
    score_sql = f"(1000 * {a} * {n}) DIV ({left} * {right})"
    scored = (
        splits.groupBy(*_PHRASE_KEY, "a", "n")
        .agg(F.expr(f"min(struct({score_sql} AS score, k, l, r)) AS weakest"))
        .join(covered, _PHRASE_KEY, "left_anti")
        .select(*_PHRASE_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )
    return _rank_top_phrases(scored, top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _split_phrases(phrases: DataFrame) -> DataFrame:
    """Split each phrase at every word boundary ``k`` and join the ``head`` and ``tail`` counts."""
    splits = (
        phrases.filter("n_words > 1")
        .select(
            *_PHRASE_KEY,
            "n_words",
            F.col("count").alias("a"),
            F.expr("explode(sequence(1, int(n_words) - 1)) AS k"),
        )
        .withColumns(
            {
                "head": F.expr("substring_index(phrase, ' ', k)"),
                "tail": F.expr("substring_index(phrase, ' ', k - int(n_words))"),
            }
        )
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        counts = phrases.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        splits = skew_safe_join(splits, counts, ["lang", part_col])
    totals = phrases.filter("n_words = 0").selectExpr("lang", "count AS n")
    return skew_safe_join(splits, totals, ["lang"])


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank the ``top`` phrases with a range-partitioned sort, so no task ranks a whole language."""
    keyed = scored.withColumns({"weakness": -F.col("score"), "rarity": -F.col("a")})
    ranked = with_positions(keyed, ["lang"], "weakness", "rarity", "phrase")
    return ranked.filter(F.col("position") < top).withColumn(
        "rank", F.col("position") + 1
    )
