"""Survival analysis of programmed settings, treating those still active as right-censored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions.labels import DEFAULT_BASELINE
from kinerank.keys import UNIT_KEY
from kinerank.operators.decisions import decision_audit, therapy_periods
from kinerank.scratch import materialize

_MICROS_PER_DAY = 24 * 3600 * 10**6


def setting_retention(
    decisions: DataFrame,
    trial_rows: DataFrame,
    catalog: Catalog,
    baseline: str = DEFAULT_BASELINE,
) -> DataFrame:
    """Compute ``kaplan_meier`` curves of therapy periods, grouped by their initial ``verdict``.

    Durations are measured in whole 24-hour days. Open periods are censored at the latest timestamp
    in the entire decision log. Only decisions that start a period are audited.
    """
    periods = materialize(therapy_periods(decisions))
    start_decisions = periods.selectExpr(
        "decision_id", *UNIT_KEY, "setting", "valid_from AS programmed_at"
    )
    verdicts = decision_audit(start_decisions, trial_rows, catalog, baseline)[
        "decision_id", "hand", "verdict"
    ]
    end_time = F.coalesce("valid_to", decisions.agg(F.max("programmed_at")).scalar())
    elapsed_micros = F.unix_micros(end_time) - F.unix_micros("valid_from")
    durations = periods.withColumn("elapsed", elapsed_micros).join(
        verdicts, ["decision_id", "hand"]
    )
    return kaplan_meier(
        durations.selectExpr(
            "verdict",
            f"elapsed DIV {_MICROS_PER_DAY} AS n_days",
            "isnotnull(valid_to) AS changed",
        ),
        "verdict",
    )


def kaplan_meier(durations: DataFrame, *group_cols: str) -> DataFrame:
    """Estimate each group's ``retention`` from the duration ``n_days`` and event flag ``changed``.

    Returns one row per group and distinct duration, with ``n_at_risk`` (rows lasting at least that
    long), ``n_changed``, ``n_censored`` and Greenwood's ``std_error``, which is null once retention
    reaches zero. Rows are pre-aggregated by duration, so the windows process at most one row per
    day regardless of group size.
    """
    counts = durations.groupBy(*group_cols, "n_days").agg(
        F.count_if("changed").alias("n_changed"),
        F.count_if(~F.col("changed")).alias("n_censored"),
    )
    group_window = Window.partitionBy(*group_cols)
    at_risk_window = group_window.orderBy(F.desc("n_days"))
    running_window = group_window.orderBy("n_days")
    at_risk = counts.withColumn(
        "n_at_risk", F.expr("sum(n_changed + n_censored)").over(at_risk_window)
    )
    retention = F.product(F.expr("1 - n_changed / n_at_risk")).over(running_window)
    greenwood_sum = F.expr(
        "sum(try_divide(n_changed / n_at_risk, n_at_risk - n_changed))"
    )
    std_error = retention * F.sqrt(greenwood_sum.over(running_window))
    return at_risk.select(
        *group_cols,
        *("n_days", "n_at_risk", "n_changed", "n_censored"),
        retention.alias("retention"),
        F.when(F.expr("n_changed < n_at_risk"), std_error).alias("std_error"),
    )
