"""Check trial files and turn the sound ones into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions import csv_text, labels
from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.numbers import is_number, parse_number
from kinerank.keys import TRIAL_KEY
from kinerank.operators.measurements import label_settings, parse_measurements
from kinerank.operators.tallies import tally

INACCESSIBLE = "inaccessible"
"""The verdict on a listed file that could not be opened, which may be different next time."""

VERDICTS = (
    "accepted",
    "unreadable",
    "missing_columns",
    "malformed",
    "bad_attributes",
    INACCESSIBLE,
)
"""All that can be said of a trial file."""


def validate_trials(files: DataFrame) -> DataFrame:
    """Replace each file's ``csv_text`` by a ``verdict`` and its ``lines``, without a shuffle.

    The verdict is the first of these that applies:

    - ``ignored``: the name is not that of a trial file;
    - ``unreadable``: there is no text, or no header;
    - ``missing_columns``: the header lacks ``Attribute`` or ``Value``;
    - ``malformed``: a quote is not closed, or a record is longer than the header;
    - ``bad_attributes``: there are records, but none has a name in its ``Attribute`` cell;
    - ``accepted``.

    ``lines`` holds the ``attribute_raw`` and ``value_raw`` of every data record, found by the
    file's own header and null where empty.
    """
    kept = [name for name in files.columns if name != "csv_text"]
    wanted = labels.is_trial_file(F.col("file_name"))
    header = F.get("table", 0)
    split = with_computed_columns(
        files,
        records=F.when(wanted, csv_text.split_records("csv_text")),
        table=F.transform("records", csv_text.fields),
        header=F.struct(
            F.array_size(header).alias("width"),
            (F.array_position(header, "Attribute").cast("int") - 1).alias(
                "attribute_at"
            ),
            (F.array_position(header, "Value").cast("int") - 1).alias("value_at"),
        ),
    ).select("*", "header.*")
    unclosed = csv_text.has_unclosed_quote(F.try_element_at("records", F.lit(-1)))
    data = F.slice("table", 2, F.array_size("table"))
    too_long = F.exists("table", lambda record: F.array_size(record) > F.col("width"))
    named = F.exists(
        data, lambda record: _is_attribute_name(_get_field(record, "attribute_at"))
    )
    verdict = (
        F.when(~wanted, "ignored")
        .when(F.col("width").isNull(), "unreadable")
        .when(F.least("attribute_at", "value_at") < 0, "missing_columns")
        .when(unclosed | too_long, "malformed")
        .when((F.array_size("table") > 1) & ~named, "bad_attributes")
        .otherwise("accepted")
    )
    lines = F.transform(
        data,
        lambda record: F.struct(
            _get_field(record, "attribute_at").alias("attribute_raw"),
            _get_field(record, "value_at").alias("value_raw"),
        ),
    )
    return with_computed_columns(split, verdict=verdict).select(
        *kept, "verdict", lines.alias("lines")
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """The files that can be read."""
    return validated.filter("verdict = 'accepted'")


def rejected(validated: DataFrame) -> DataFrame:
    """The trial files that are set aside, with the ``verdict`` that says why."""
    return validated.filter("verdict NOT IN ('accepted', 'ignored')").drop("lines")


def read_trials(validated: DataFrame) -> DataFrame:
    """One row per data record of each accepted file, numbered by ``line_no`` from 1."""
    kept = [name for name in validated.columns if name not in ("verdict", "lines")]
    # Exploding adds a filter on the array's size, which would build the lines a second time.
    sound = with_computed_columns(filter_accepted(validated), lines="lines")
    lines = sound.select(*kept, F.posexplode("lines").alias("index", "line"))
    return lines.select(*kept, (F.col("index") + 1).alias("line_no"), "line.*")


def extract_file_measurements(validated: DataFrame, catalog: Catalog) -> DataFrame:
    """The labelled and typed rows of the accepted files; each name is read once, not per row."""
    return parse_measurements(read_trials(label_settings(validated)), catalog)


def aggregate_files(validated: DataFrame, catalog: Catalog) -> DataFrame:
    """In one pass, the tallies of all trial files, each with the index of its ``first_line``.

    A file that is rejected or has no measurement gets one empty tally, without a first line.
    """
    named = F.filter("lines", lambda line: line.attribute_raw != "")
    lines = F.posexplode_outer(F.when(F.col("verdict") == "accepted", named))
    values = (
        validated.filter("verdict != 'ignored'")
        .select(*TRIAL_KEY, "verdict", lines.alias("index", "line"))
        .withColumn("attribute", catalog.standard_name("line.attribute_raw"))
        .withColumn("value", parse_number("line.value_raw"))
    )
    return tally(
        values, (*TRIAL_KEY, "verdict"), catalog, F.min("index").alias("first_line")
    )


def observe_verdicts(tallied: DataFrame, observation: Observation) -> DataFrame:
    """Count the files of ``file_tallies`` by verdict while they pass, without a job of its own."""
    opens_file = F.zeroifnull("first_line") == 0
    counts = (
        F.count_if(opens_file & (F.col("verdict") == name)).alias(name)
        for name in VERDICTS
    )
    return tallied.observe(observation, *counts)


def summarize_ingest(validated: DataFrame, patients: DataFrame) -> DataFrame:
    """Count each patient's trial files and list the conditions they name, in logical order."""
    condition = F.when(F.col("verdict") == "accepted", labels.condition("file_name"))
    files = validated.select(
        "patient_id",
        "verdict",
        condition.alias("condition"),
        labels.hand("file_name").alias("hand"),
    )
    by_condition = (
        files.unionByName(patients.select("patient_id"), allowMissingColumns=True)
        .groupBy("patient_id", "condition")
        .agg(
            F.expr("count_if(verdict != 'ignored') AS n_csv"),
            F.expr("count_if(verdict = 'accepted') AS n_accepted"),
            F.expr("count_if(verdict = 'accepted' AND hand IS NULL) AS n_no_hand"),
        )
    )
    keyed = F.struct(labels.condition_sort_key("condition"), "condition")
    in_order = F.sort_array(
        F.collect_list(F.when(F.col("condition").isNotNull(), keyed))
    )
    return by_condition.groupBy("patient_id").agg(
        *(F.sum(count).alias(count) for count in ("n_csv", "n_accepted", "n_no_hand")),
        F.array_join(in_order["condition"], ", ").alias("conditions"),
    )


def _get_field(record: Column, position: str) -> Column:
    text = F.get(record, F.col(position))
    return F.when(text != "", text)


def _is_attribute_name(cell: Column) -> Column:
    return cell.isNotNull() & ~is_number(cell)
