"""Small test tables with many edge cases. All patients and files are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kinerank import STANDARD_CATALOG
from kinerank.sources.tables import SCHEMAS

START = datetime(2024, 12, 30, 22, tzinfo=UTC)

PATIENTS = [
    "001",
    "1",
    "P 01",
    "a+b%20",
    "arm=B #2",
    "Prüfling",
    "_under",
    "～",
    "😀",
    'q"r,s',
]
PATIENTS += [f"p{index}" for index in range(50)]

# A short catalog, so that complete profiles are common.
CATALOG = [STANDARD_CATALOG.attributes[position] for position in (0, 1, 2, 13, 14, 19)]

SETTINGS = [
    "Med_On_DBS_Off",
    "Med_Off_DBS_On",
    "Med_Off_DBS_On_Pr2",
    "Med_Off_DBS_On_Pr10",
    "medoff_dbson_pr02",
    "Med Off DBS On Level 1",
    "Med_Off_DBS_On_Level_2",
    "Med_Off_DBS_On_LEVEL02",
    "Med_Off_DBS_On_Level7",
    "Med_On_DBS_On_Pr000",
    "Med_Off_DBS_Off_Pr4",
    "DBS\tOn_Apr99999999999999999999_Pr1",
]
OTHER_ATTRIBUTES = [
    "frequency",
    " rate",
    "Öffnung",
    'say "a,b"',
    "two\nlines",
    "7",
    "",
    None,
]
EDGE_CASE_VALUES = [
    None,
    "",
    "NaN",
    "inf",
    "-Infinity",
    " +.5e1\t",
    "2d",
    "0x1p2",
    "1,5",
    "-0",
    "5.",
]

MALFORMED_FILES = [
    None,
    "",
    "\n\r\n",
    "\ufeff",
    "Attribute,Value\n",
    "attribute,value\nrate,1\n",
    "Attribute, Value\nrate,1\n",
    "Attribute;Value\nrate;1\n",
    "Attribute,Value\nrate,1\nrate,2,\n",
    'Attribute,Value\nrate,"1\nmeanspeed,2\n',
    '"Attribute,Value\nrate,1\n',
    "Attribute,Value\n1,2\n,3\n inf ,4\n",
    "Value,Attribute,Value\n1,rate,2\n3\n",
    '\ufeff\r\n"Attribute","Value"\r\n"ra"te,1\r\n\r\n""\r\nx"y,"2"',
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the test rows, keyed by table name."""
    rng = random.Random(seed)

    def generate_timestamp() -> datetime:
        return START + timedelta(
            hours=rng.randrange(0, 72, 2), microseconds=rng.random() < 0.3
        )

    trials = [
        trial for patient in PATIENTS[:-2] for trial in _generate_trials(rng, patient)
    ]
    uploads = trials + [
        (*trial[:2], _generate_csv_rows(rng, 0.1)) for trial in rng.sample(trials, 40)
    ]
    raw_rows = []
    for upload_id, (patient, file_name, lines) in enumerate(
        rng.sample(uploads, len(uploads))
    ):
        recorded_at = generate_timestamp() if rng.random() < 0.9 else None
        uploaded_at = generate_timestamp()
        for line_no, line in enumerate(lines, start=1):
            ingested_at = uploaded_at if rng.random() < 0.9 else generate_timestamp()
            raw_rows.append(
                (
                    upload_id,
                    line_no,
                    patient,
                    file_name,
                    *line,
                    recorded_at,
                    ingested_at,
                )
            )

    csv_files = {
        trial[:2]: _render_csv(rng, trial[2]) for trial in trials if rng.random() < 0.9
    }
    for index, (_, _, lines) in enumerate(rng.choices(trials[::40], k=30)):
        csv_files[rng.choice(PATIENTS[:-1]), f"copy {index}.csv"] = _render_csv(
            rng, lines[::-1]
        )
    for index, text in enumerate(MALFORMED_FILES):
        csv_files[rng.choice(trials)[:2]] = csv_files[
            PATIENTS[-2], f"odd_left_{index}.csv"
        ] = text
    for file_name in (
        "UP_left.CSV",
        "sub/deep_left.csv",
        ".hidden_left.csv",
        "_x:[1]*_left.csv",
    ):
        csv_files[PATIENTS[0], file_name] = "Attribute,Value\nrate,3\n"

    labels = [
        None,
        "",
        "Med On - DBS Off",
        "Med On - DBS Off",
        "Med Off - DBS Off",
        "med on",
    ]
    sites = ["A", "A", "B", "unknown", None]
    skip_flags = [None, False, False, True]
    elements = [0.0, 0.0, 1.0, -2.0, 3.5] * 4 + [None, math.nan, math.inf]
    vectors = [None, [], [0.0, 0.0]] + [rng.choices(elements, k=2) for _ in range(9)]
    return {
        "trials_raw": raw_rows + rng.sample(raw_rows, 200),
        "trial_files": [
            (i, *path, text, generate_timestamp())
            for i, (path, text) in enumerate(csv_files.items())
        ],
        "patient_folders": [
            (patient, rng.choice(sites), START) for patient in PATIENTS[2:]
        ],
        "processed_patients": [
            (patient, generate_timestamp()) for patient in [*PATIENTS[::2], "gone"]
        ],
        "baseline_overrides": [
            (
                i,
                rng.choice(PATIENTS),
                rng.choice(labels),
                rng.choice(skip_flags),
                timestamp,
            )
            for i, timestamp in enumerate(
                rng.choices([START, START + timedelta(1)], k=40)
            )
        ],
        "cohort_metrics": [
            (
                rng.choice(PATIENTS),
                rng.choice(["Left", "Right", None]),
                rng.choices(["common", "rare"], [50, 1])[0],
                rng.choice(["A", "B", "b"]),
                rng.choice([*elements, 1e6, rng.gauss(0, 9), rng.gauss(0, 9)]),
            )
            for _ in range(600)
        ],
        "vector_pairs": [
            (i, rng.choice(vectors), rng.choice(vectors)) for i in range(80)
        ],
        "followup_trials": [
            (
                len(uploads) + 1000 * day + index,
                line_no,
                patient,
                file_name,
                *line,
                timestamp,
                timestamp,
            )
            for day in (1, 30, 31, 200)
            for index, (patient, file_name, _) in enumerate(trials[:300])
            if rng.random() < 0.8
            for timestamp in [
                START + timedelta(day, hours=rng.choice([0, 0, 0, 1, 3, 5.5]))
            ]
            for line_no, line in enumerate(_generate_csv_rows(rng, 0.03), start=1)
        ],
        "programmed_settings": [
            (
                decision_id,
                rng.choice([*PATIENTS[:14], "mistyped"]),
                rng.choice(["Left", "Right", "left", None]),
                rng.choice(
                    [*labels, *["Med Off - DBS On", "Med Off - DBS On - Pr2"] * 3]
                ),
                START + timedelta(rng.choice([0, 1, 2, 3, 30, 31, 199, 200, 201])),
            )
            for decision_id in rng.sample(range(150), 150)
        ],
    }


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write the catalog and the given tables as Parquet; all other tables are written empty."""
    catalog_rows = [
        (*attribute, position) for position, attribute in enumerate(CATALOG, start=1)
    ]
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "boolean": pa.bool_(),
        "double": pa.float64(),
        "timestamp": pa.timestamp("us", "UTC"),
        "array<double>": pa.list_(pa.float64()),
    }
    for table, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema((name, arrow_types[data_type]) for name, data_type in fields)
        rows = (
            catalog_rows
            if table == "attribute_catalog"
            else rows_by_table.get(table, [])
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def _generate_trials(rng: random.Random, patient: str) -> list[tuple]:
    trials = []
    corruption_rate = rng.choice([0, 0, 0.03, 0.3])
    for hand in (
        ["Left", "right"] if rng.random() < 0.9 else ["Right_then_Left", "no_side"]
    ):
        settings = rng.sample(SETTINGS, rng.choice([0, 1, 2, 5, 8, 10]))
        if rng.random() < 0.9:
            settings.append(rng.choice(["Med_Off_DBS_Off", "Med-On_DBS-On"]))
        for setting in settings:
            is_blank = rng.random() < 0.06
            for run in range(rng.choice([1, 1, 1, 2, 6])):
                lines = (
                    [("rate", "n/a"), ("OnlyHere", "")]
                    if is_blank
                    else _generate_csv_rows(rng, corruption_rate)
                )
                if trials and rng.random() < 0.15:
                    lines = trials[-1][2]
                trials.append((patient, f"{setting}_{hand}_{run}.csv", lines))
    return trials


def _generate_csv_rows(rng: random.Random, corruption_rate: float) -> list[tuple]:
    names = [
        rng.choice([attribute.alias.upper(), attribute.name]) for attribute in CATALOG
    ]
    names = [name for name in names if rng.random() >= corruption_rate / 2]
    names += [
        name for name in [*OTHER_ATTRIBUTES, "rate"] if rng.random() < corruption_rate
    ]
    lines = [
        (
            name,
            (
                rng.choice(EDGE_CASE_VALUES)
                if rng.random() < corruption_rate
                else str(rng.randrange(1, 9))
            ),
        )
        for name in names
    ]
    return [*lines, ("FrameRate", "0.1")]


def _render_csv(rng: random.Random, lines: list[tuple]) -> str:
    column_order = rng.sample(range(3), 3)
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    for record in [("Attribute", "Value"), *lines]:
        writer.writerow([(*record, "")[column] for column in column_order])
    return rng.choice(["", "", "\ufeff", "\n"]) + buffer.getvalue()
