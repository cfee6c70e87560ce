"""Data quality checks for input issues that the analysis would otherwise silently ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions import labels
from kinerank.functions.labels import DEFAULT_BASELINE
from kinerank.functions.numbers import EPSILON, finite
from kinerank.keys import CELL_KEY, SETTING_KEY, TRIAL_KEY, UNIT_KEY
from kinerank.operators.cohort import with_fences
from kinerank.operators.combining import pre_aggregate, with_distinct_lines
from kinerank.operators.measurements import label_settings, parse_measurements
from kinerank.operators.skew import skew_safe_join
from kinerank.operators.tallies import tally, build_trial_vectors
from kinerank.scratch import materialize, materialize_as_parquet

MIN_VALUES_FOR_FENCES = 5


def file_name_audit(trials: DataFrame, baseline: str = DEFAULT_BASELINE) -> DataFrame:
    """Return one row per labelled trial and ``issue`` found in its file name.

    ``in_baseline`` flags trials that are averaged into the baseline despite the issue.
    """
    file_name = F.col("file_name")
    checks = {
        "no_med_state": ~file_name.rlike(r"(?i)med[_\s]*(?:on|off)"),
        "no_dbs_state": ~file_name.rlike(r"(?i)dbs[_\s]*(?:on|off)"),
        "no_hand": F.isnull("hand"),
        "both_hands": file_name.rlike("(?i)left") & file_name.rlike("(?i)right"),
        "several_programs": F.regexp_count(file_name, F.lit(labels.PROGRAM)) > 1,
        "program_while_off": F.expr("program IS NOT NULL AND dbs_state = 'DBS Off'"),
    }
    issues = F.array_compact(
        F.array(*(F.when(check, issue) for issue, check in checks.items()))
    )
    return trials.select(
        *TRIAL_KEY,
        F.explode(issues).alias("issue"),
        "condition",
        "hand",
        (F.isnotnull("hand") & (F.col("condition") == baseline)).alias("in_baseline"),
    )


def condition_spelling_variants(trials: DataFrame) -> DataFrame:
    """Find each patient's condition labels that are different spellings of the same setting."""
    spellings = (
        trials.filter("hand IS NOT NULL AND program IS NOT NULL")
        .groupBy("patient_id", "condition")
        .agg(F.count("*").alias("n_trials"))
        .withColumn("standard_condition", labels.normalize_condition("condition"))
    )
    n_spellings = F.count("*").over(
        Window.partitionBy("patient_id", "standard_condition")
    )
    return (
        spellings.select("patient_id", "condition", "standard_condition", "n_trials")
        .withColumn("n_spellings", n_spellings)
        .filter("n_spellings > 1")
    )


def unreadable_values(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Count non-numeric raw values by attribute and ``problem``, with an ``example`` of each.

    These values are treated as missing. A ``decimal_comma`` or ``trailing_text`` (such as a unit)
    indicates an export problem that can be fixed upstream.
    """
    raw_value = F.col("value_raw")
    problem = (
        F.when(raw_value.isNull() | raw_value.rlike(r"\A\s*+\z"), "empty")
        .when(raw_value.rlike(r"\A\s*+[+-]?\d++,\d++\s*+\z"), "decimal_comma")
        .when(raw_value.rlike(r"\A\s*+[+-]?\.?\d"), "trailing_text")
        .otherwise("text")
    )
    unparsed = parse_measurements(rows, catalog).filter("value IS NULL")
    return unparsed.groupBy("attribute", problem.alias("problem")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.min("value_raw").alias("example"),
    )


def empty_conditions(matrices: DataFrame) -> DataFrame:
    """Return recorded settings excluded from a hand's analysis because they have no values."""
    dropped = F.explode(F.array_except("tried", "conditions")).alias("condition")
    return matrices.select(*UNIT_KEY, "baseline", dropped).selectExpr(
        *SETTING_KEY, "condition <=> baseline AS is_baseline"
    )


def unscored_settings(grid: DataFrame) -> DataFrame:
    """Return the ``absent`` or ``no_value`` cells that prevent a candidate from being scored."""
    return grid.filter(
        "is_candidate AND weight IS NOT NULL AND improvement IS NULL"
    ).selectExpr(
        *CELL_KEY, "IF(n_values IS NULL, 'absent', 'no_value') AS reason", "weight"
    )


def outlier_measurements(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return measurements in raw trial rows that fall outside their cell's Tukey fences.

    Rows delivered more than once are deduplicated.
    """
    line_key = ("upload_id", "line_no")
    lines = _high_repeat_uploads(rows, catalog).select(
        "upload_id", *SETTING_KEY, F.inline("lines")
    )
    values = lines.select(*line_key, *CELL_KEY, finite("value").alias("value"))
    return (
        with_fences(values, CELL_KEY, line_key)
        .filter(f"side IS NOT NULL AND n_values >= {MIN_VALUES_FOR_FENCES}")
        .select(*line_key, *CELL_KEY, "value", "fence_low", "fence_high")
    )


def _high_repeat_uploads(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per upload of ``_high_repeat_trials``, with deduplicated ``lines``."""
    list_aggs = {name: (name, "list") for name in ("line_no", "attribute", "value")}
    parts = pre_aggregate(
        parse_measurements(rows, catalog), ("upload_id", *TRIAL_KEY), **list_aggs
    )
    matched = skew_safe_join(parts, _high_repeat_trials(rows, catalog), TRIAL_KEY)
    lines = F.flatten(F.collect_list(F.arrays_zip(*list_aggs))).alias("lines")
    return materialize(
        with_distinct_lines(matched.groupBy("upload_id", *SETTING_KEY).agg(lines))
    )


def _high_repeat_trials(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return trials whose setting may have enough values for fences. Most settings have too few."""
    tallies = label_settings(
        tally(parse_measurements(rows, catalog), TRIAL_KEY, catalog)
    )
    max_count = "array_max(counts) AS n"
    trials = materialize(
        tallies.selectExpr(*SETTING_KEY, "file_name", "other", max_count)
    )
    upper_bounds = trials.groupBy(*SETTING_KEY, "other").agg(
        F.sum("n").alias("n_at_most")
    )
    eligible_settings = upper_bounds.filter(F.col("n_at_most") >= MIN_VALUES_FOR_FENCES)
    eligible_trials = skew_safe_join(
        trials, eligible_settings, SETTING_KEY, "left_semi"
    )
    return materialize_as_parquet(
        eligible_trials.select(*SETTING_KEY, "file_name").distinct()
    )


def trial_repeatability(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute within-setting standard deviation and intraclass correlation per catalog attribute.

    Uses the one-way random-effects ICC for groups of unequal size, with trials grouped by setting.
    """
    moments = "struct(count(means[{0}]) AS n, avg(means[{0}]) AS mean, variance(means[{0}]) AS var)"
    by_setting = build_trial_vectors(rows, catalog).groupBy(*SETTING_KEY)
    setting_stats = by_setting.agg(catalog.for_each(moments.format).alias("cells"))
    cells = (
        materialize(setting_stats.filter("array_max(cells.n) > 1").select("cells"))
        .select(
            F.inline(F.arrays_zip(catalog.name_array(), "cells")).alias(
                "attribute", "cell"
            )
        )
        .select("attribute", "cell.*")
        .filter("n > 1")
    )
    # Small enough to broadcast: one row per catalog attribute.
    grand_means = cells.groupBy("attribute").agg(
        F.expr("sum(n * mean) / sum(n) AS overall")
    )
    attribute_stats = (
        cells.join(F.broadcast(grand_means), "attribute")
        .groupBy("attribute")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("n").alias("n_trials"),
            F.expr("sum(var * (n - 1)) / sum(n - 1) AS within"),
            F.expr(
                "try_divide(sum(n * pow(mean - overall, 2)), count(*) - 1) AS between"
            ),
            F.expr(
                "try_divide(sum(n) - sum(pow(n, 2)) / sum(n), count(*) - 1) AS typical_size"
            ),
        )
        .filter("n_cells > 1")
        .withColumn("total", F.expr("between + (typical_size - 1) * within"))
    )
    return attribute_stats.selectExpr(
        "attribute",
        "n_cells",
        "n_trials",
        "sqrt(within) AS within_sd",
        f"IF(total < {EPSILON**2}, NULL, (between - within) / total) AS icc",
    )
