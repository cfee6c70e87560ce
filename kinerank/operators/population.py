"""Population-level ranking statistics by setting, site and attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions.numbers import EPSILON, is_finite
from kinerank.keys import SETTING_KEY, UNIT_KEY
from kinerank.operators.ordering import quantile, with_positions
from kinerank.operators.summary import explode_conditions
from kinerank.scratch import materialize

UNKNOWN_SITE = "unknown"


def with_site(df: DataFrame, folders: DataFrame) -> DataFrame:
    """Add the patient's ``site_code`` from ``folders``, defaulting to ``UNKNOWN_SITE``."""
    sites = folders.select("patient_id", "site_code")
    return df.join(sites, "patient_id", "left").fillna(UNKNOWN_SITE, "site_code")


def setting_win_rates(ranking: DataFrame) -> DataFrame:
    """Compute each setting's tested, scored and best counts, win rate and mean and median score."""
    keys = ("hand", "condition")
    scores = materialize(ranking.select(*SETTING_KEY, "score", "rank"))
    win_count_sql = "count_if(rank = 1 AND score IS NOT NULL)"
    return (
        with_positions(scores, keys, "score", "patient_id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_tested"),
            F.count("score").alias("n_scored"),
            F.expr(f"{win_count_sql} AS n_best"),
            F.expr(f"try_divide({win_count_sql}, count(score)) AS win_rate"),
            F.avg("score").alias("mean_score"),
            quantile("score", 0.5).alias("median_score"),
        )
    )


def site_rollup(best_settings: DataFrame, folders: DataFrame) -> DataFrame:
    """Aggregate best-setting scores by site and hand; ``ALL`` marks subtotals and the total."""
    keys = ("grain", "site_code", "hand")
    grains_sql = """stack(4, 'site_hand', site_code, hand, 'site', site_code, 'ALL',
                         'hand', 'ALL', hand, 'total', 'ALL', 'ALL') AS (grain, site_code, hand)"""
    units = materialize(with_site(best_settings.select(*UNIT_KEY, "score"), folders))
    return (
        with_positions(
            units.selectExpr("patient_id", "score", grains_sql),
            keys,
            "score",
            "patient_id",
        )
        .groupBy(*keys)
        .agg(
            F.count_distinct("patient_id").alias("n_patients"),
            F.count("*").alias("n_units"),
            F.count("score").alias("n_scored"),
            F.count_if(F.col("score") > EPSILON).alias("n_improved"),
            F.avg("score").alias("mean_score"),
            quantile("score", 0.5).alias("median_score"),
        )
    )


def attribute_correlations(units: DataFrame, catalog: Catalog) -> DataFrame:
    """Correlate improvements for each pair of known attributes, over settings with both finite.

    Pairs come from the catalog and are aggregated map-side, so each task emits one row per
    attribute pair regardless of the number of settings.
    """
    names = catalog.name_array()
    pairs = (
        explode_conditions(units, gains="improvements")
        .select("gains", F.posexplode(catalog.known_part("gains")).alias("b", "y"))
        .selectExpr("b", "y", "posexplode(slice(gains, 1, b)) AS (a, x)")
        .filter(is_finite("x") & is_finite("y"))
    )
    correlation_sql = f"""IF(least(stddev(x), stddev(y)) > {EPSILON},
                         covar_samp(x, y) / stddev(x) / stddev(y), NULL)"""
    return (
        pairs.groupBy("a", "b")
        .agg(
            F.count("*").alias("n_pairs"), F.expr(correlation_sql).alias("correlation")
        )
        .select(
            F.least(F.get(names, "a"), F.get(names, "b")).alias("attribute_a"),
            F.greatest(F.get(names, "a"), F.get(names, "b")).alias("attribute_b"),
            "n_pairs",
            "correlation",
        )
    )
