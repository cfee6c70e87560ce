"""On-disk batch tests with synthetic trials: initial runs, reruns, overwrites and interruptions."""

import itertools
import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kinerank.cli import main
from kinerank.plans.batch import Batch, run_batch
from kinerank.plans.output import RESULT_SCHEMA, BatchOutput
from kinerank.reports.heatmaps import (
    NO_REPORT_MESSAGE,
    NOT_DRAWN_MESSAGE,
    draw_placeholder_page,
)
from kinerank.sources.folders import FolderTree
from kinerank.sources.partitioned import RunTable
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples

VALUES_BY_CONDITION = {
    "DBS_Off": 10,
    "DBS_On_Pr1": 12,
    "DBS_On_Pr2": 16,
    "Med_On_DBS_Off": 11,
}
ODD_ID, ODD_ATTRIBUTE = "Prüf +%20 #1", ' say "a,b"'


def write_trial_files(
    root: Path, patient: str, trials: dict, hand: str = "Right"
) -> str:
    (root / patient).mkdir(parents=True, exist_ok=True)
    for condition, value in trials.items():
        text = f'Value,Attribute\n{value},meanamplitude\n1," say ""a,b"""\n'
        (root / patient / f"{condition}_{hand}.csv").write_text(text)
    return str(root)


def snapshot_files(folder: Path) -> dict:
    files = (path for path in folder.rglob("*") if path.is_file())
    return {
        f.relative_to(folder): (f.read_bytes(), f.stat().st_mtime_ns) for f in files
    }


def read_file_contents(folder: Path) -> dict:
    return {path: content for path, (content, _) in snapshot_files(folder).items()}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("data")
    write_trial_files(root, "001", VALUES_BY_CONDITION)
    write_trial_files(root, "001", VALUES_BY_CONDITION, "Left")
    write_trial_files(root, ODD_ID, VALUES_BY_CONDITION)
    write_trial_files(root, "no baseline", {"DBS_On_Pr1": 1})
    (root / "001" / "broken_Left.csv").write_text("foo,bar\n1,2\n")
    return write_trial_files(root, "no files", {})


@pytest.fixture(scope="module")
def unbroken(spark, data, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("unbroken")
    run_batch(spark, data, str(folder), export_files=True)
    return folder


def test_exports_files_for_each_ranked_hand(unbroken):
    assert sorted(path.name for path in (unbroken / "patients").iterdir()) == [
        "001",
        ODD_ID,
    ]
    assert sorted(path.name for path in (unbroken / "patients" / ODD_ID).iterdir()) == [
        "baseline_values_right.csv",
        "optimal_effect_vs_baseline_right.csv",
        f"report_{ODD_ID}_engineering_vs_clinical.pdf",
        "report_cells.csv",
        "responsiveness_scores_right.csv",
    ]


def test_results_round_trip_through_each_reader(spark, unbroken):
    output = BatchOutput(spark, str(unbroken))
    expected = [
        (ODD_ID, "Right", "optimal_effect", ODD_ATTRIBUTE, 0),
        (ODD_ID, "Right", "optimal_effect", "MeanAmplitude", 6),
    ]
    path = unbroken / "patients" / ODD_ID / "optimal_effect_vs_baseline_right.csv"
    assert (
        collect_sorted_tuples(
            output.results(ODD_ID).where("output_name = 'optimal_effect'")
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            spark.read.csv(str(path), RESULT_SCHEMA, header=True, escape='"')
        )
        == expected
    )
    assert list(pd.read_csv(path).itertuples(index=False)) == expected
    assert set(
        collect_sorted_tuples(output.results("001", "Left"), "patient_id", "hand")
    ) == {("001", "Left")}
    cells = output.report_cells("001").groupBy("view_name").count()
    assert collect_sorted_tuples(cells) == [("clinical", 3), ("engineering", 6)]


def test_records_all_patient_outcomes_and_rejected_files(spark, unbroken):
    output = BatchOutput(spark, str(unbroken))
    assert collect_sorted_tuples(
        output.outcomes().where("hand = 'Left'"), "patient_id", "status"
    ) == [
        ("001", "ok"),
        (ODD_ID, "no_hand_data"),
        ("no baseline", "baseline_not_found"),
        ("no files", "no_valid_data"),
    ]
    assert collect_sorted_tuples(output.rejected()) == [
        ("001", "broken_Left.csv", "missing_columns")
    ]


def test_rerun_writes_nothing(spark, data, unbroken):
    before = snapshot_files(unbroken)
    assert (
        Batch(FolderTree(spark, data), BatchOutput(spark, str(unbroken)))
        .run()
        .n_patients
        == 0
    )
    assert snapshot_files(unbroken) == before


def inject_failure(
    monkeypatch, target_class: type, method_name: str, fail_on_call: int
) -> None:
    """Patch a method to raise KeyboardInterrupt instead of running on call number `fail_on_call`."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == fail_on_call:
            raise KeyboardInterrupt
        return original(*args, **kwargs)

    monkeypatch.setattr(target_class, method_name, wrapper)


def read_stored_records(folder: Path) -> list[bytes]:
    """Return all records in the table files, including those the ledger does not reference."""
    files = folder.glob("*/run=*/bucket=*/*.csv")
    return sorted(line for file in files for line in file.read_bytes().splitlines()[1:])


@pytest.mark.parametrize(
    ("owner", "step", "fatal_call"),
    [(RunTable, "add", 2), (BatchOutput, "record", 1), (BatchOutput, "record", 2)],
    ids=["between two tables", "after the files", "before the last record"],
)
def test_rerun_completes_interrupted_run(
    spark, data, unbroken, tmp_path, monkeypatch, owner, step, fatal_call
):
    inject_failure(monkeypatch, owner, step, fatal_call)
    with pytest.raises(KeyboardInterrupt):
        run_batch(spark, data, str(tmp_path), export_files=True, n_waves=3)
    output = run_batch(spark, data, str(tmp_path), export_files=True)
    expected = BatchOutput(spark, str(unbroken))
    assert read_file_contents(tmp_path / "patients") == read_file_contents(
        unbroken / "patients"
    )
    assert read_stored_records(tmp_path) == read_stored_records(unbroken)
    assert collect_sorted_tuples(output.rejected()) == collect_sorted_tuples(
        expected.rejected()
    )
    assert collect_sorted_tuples(output.results()) == collect_sorted_tuples(
        expected.results()
    )
    assert collect_sorted_tuples(output.report_cells()) == collect_sorted_tuples(
        expected.report_cells()
    )
    outcomes = [
        result.outcomes().drop("processed_at", "run") for result in (output, expected)
    ]
    assert collect_sorted_tuples(outcomes[0]) == collect_sorted_tuples(outcomes[1])


def test_overwrite_removes_stale_patient_results(spark, data, tmp_path):
    out = tmp_path / "out"
    run_batch(spark, data, str(out), export_files=True)
    (out / "patients" / "001" / "notes.txt").write_text("kept")
    other_patient_files = snapshot_files(out / "patients" / ODD_ID)
    reduced_data = write_trial_files(tmp_path / "shrunk", "001", {"DBS_Off": 10})
    output = run_batch(spark, reduced_data, str(out), overwrite=True)
    assert collect_sorted_tuples(output.results().select("patient_id").distinct()) == [
        (ODD_ID,)
    ]
    tables = [pd.read_csv(file) for file in out.glob("*/run=*/**/*.csv")]
    assert {patient for table in tables for patient in table.patient_id} == {ODD_ID}
    assert output.rejected().isEmpty()
    assert snapshot_files(out / "patients" / ODD_ID) == other_patient_files
    remaining = {
        path.name: content
        for path, content in read_file_contents(out / "patients" / "001").items()
    }
    assert remaining.pop("notes.txt") == b"kept"
    assert remaining.pop(
        "report_001_engineering_vs_clinical.pdf"
    ) == draw_placeholder_page(NO_REPORT_MESSAGE)
    assert [content.count(b"\n") for content in remaining.values()] == [1] * 7


def test_report_is_drawn_by_default_and_marked_not_drawn_when_disabled(spark, tmp_path):
    data = write_trial_files(tmp_path / "data", "p", VALUES_BY_CONDITION)
    out = tmp_path / "out"
    run_batch(spark, data, str(out))
    [report] = (out / "patients" / "p").iterdir()
    assert report.name == "report_p_engineering_vs_clinical.pdf"
    output = run_batch(spark, data, str(out), overwrite=True, draw_reports=False)
    assert report.read_bytes() == draw_placeholder_page(NOT_DRAWN_MESSAGE)
    assert output.results().count() == 5


def test_file_table_is_parsed_once_across_waves(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string", useArrow=False)
    def build_csv_text(value):
        reads.add(1)
        return f"Attribute,Value\nrate,{value}\n"

    trials = [
        (f"p{n}", f"{name}_left.csv", x)
        for n in range(4)
        for name, x in VALUES_BY_CONDITION.items()
    ]
    table = create_local_dataframe(
        spark, trials, "patient_id string, file_name string, value int"
    )
    files_df = table.withColumn(
        "csv_text", build_csv_text.asNondeterministic()("value")
    )
    output = run_batch(spark, files_df, str(tmp_path), n_waves=2)
    assert output.outcomes().select("run").distinct().count() == 2
    assert reads.value == len(trials)


def test_edge_case_ids_and_attribute_names_round_trip(spark, tmp_path):
    names = [
        "",
        " ",
        "#",
        "a\r",
        "a\r\nb",
        '"',
        "\\",
        "\x00",
        "\ufeffé",
        "a/b",
        "x" * 300,
    ]
    trials = [
        (
            name,
            f"{condition}_right.csv",
            'Value,Attribute\n%d,"%s."' % (x, name.replace('"', '""')),
        )
        for name in names
        for condition, x in VALUES_BY_CONDITION.items()
    ]
    files_df = create_local_dataframe(
        spark, trials, "patient_id string, file_name string, csv_text string"
    )
    run_batch(spark, files_df, str(tmp_path))
    stored_bytes = sum(
        len(path.read_bytes().partition(b"\n")[2]) for path in tmp_path.rglob("*.csv")
    )
    rerun_df = files_df.where("patient_id != '#'")
    output = run_batch(spark, rerun_df, str(tmp_path), overwrite=True)
    assert stored_bytes == sum(
        len(f.read_bytes().partition(b"\n")[2]) for f in tmp_path.rglob("*.csv")
    )
    for table in (output.results(), output.report_cells()):
        assert set(collect_sorted_tuples(table, "patient_id", "attribute")) == {
            (n, f"{n}.") for n in names
        }
    folders = {
        folder for (folder,) in collect_sorted_tuples(output.outcomes(), "folder")
    }
    assert {path.parent.name for path in tmp_path.rglob("*.pdf")} == folders


@pytest.mark.parametrize("table", ["results", "report_cells"])
@pytest.mark.parametrize("n_kept", [0, 2], ids=["a lost file", "a shortened file"])
def test_missing_rows_raise_on_read(spark, unbroken, tmp_path, table, n_kept):
    file = next(
        f for f in (unbroken / table).rglob("*.csv") if b"\n001," in f.read_bytes()
    )
    ignore_file = shutil.ignore_patterns(f"*{file.name}*")
    copy = shutil.copytree(unbroken, tmp_path / "copy", ignore=ignore_file)
    if n_kept:
        lines = file.read_bytes().splitlines(keepends=True)
        (copy / file.relative_to(unbroken)).write_bytes(b"".join(lines[:n_kept]))
    read = getattr(BatchOutput(spark, str(copy)), table)
    for df in (read(), read("001")):
        with pytest.raises(
            Exception, match=f"Rows lost from .*{table}/run=1/{file.parent.name}"
        ):
            df.count()


def test_repair_reprocesses_only_patients_with_missing_rows(
    spark, data, unbroken, tmp_path
):
    copy = shutil.copytree(
        unbroken, tmp_path / "copy", ignore=shutil.ignore_patterns("rejected")
    )
    batch = Batch(FolderTree(spark, data), BatchOutput(spark, str(copy)), repair=True)
    assert collect_sorted_tuples(batch.output.damaged()) == [("001",)]
    assert batch.run() == (1, {"accepted": 8, "missing_columns": 1})
    assert read_stored_records(copy) == read_stored_records(unbroken)


def test_interrupted_overwrite_resumes_without_stale_or_duplicate_rows(
    spark, data, tmp_path, monkeypatch
):
    out = tmp_path / "out"
    fresh = tmp_path / "fresh"
    baseline = "Med On - DBS Off"
    run_batch(spark, data, str(out))
    inject_failure(monkeypatch, RunTable, "rewrite_without", 2)
    with pytest.raises(KeyboardInterrupt):
        run_batch(spark, data, str(out), baseline, overwrite=True)
    assert BatchOutput(spark, str(out)).report_cells().isEmpty()
    for folder in (out, fresh):
        run_batch(spark, data, str(folder), baseline)
    assert read_stored_records(out) == read_stored_records(fresh)
    assert read_file_contents(out / "patients") == read_file_contents(
        fresh / "patients"
    )


def test_counts_files_by_status_during_parsing(spark, tmp_path, monkeypatch):
    texts = {
        "left.csv": "Attribute,Value\n,1\nrate,1\nTremor,2\nSway,3\n",
        "unknown_left.csv": "Attribute,Value\nTremor,2\nSway,3\n",
        "no_hand.csv": "Attribute,Value\nrate,1\n",
        "header_left.csv": "Attribute,Value\n",
        "long_left.csv": "Attribute,Value\nrate,1,2\n",
        "empty_left.csv": "",
        "other_left.csv": None,
        "notes.txt": "",
    }
    rows = [(patient, *file) for patient in ("p", "done") for file in texts.items()]
    table = create_local_dataframe(
        spark, rows, "patient_id string, file_name string, csv_text string"
    )
    batch = Batch(table, BatchOutput(spark, str(tmp_path)), n_waves=3)
    batch.output.adopt(spark.sql("SELECT 'done' AS patient_id, now() AS processed_at"))
    monkeypatch.setattr("kinerank.plans.batch._HASH_VALUES", 1)
    for action in ("collect", "count", "first"):
        monkeypatch.setattr(type(table), action, None)
    intake = batch.take_in()
    assert [wave.size for wave in intake.waves] == [1]
    assert intake.n_files == {"accepted": 4, "unreadable": 2, "malformed": 1}


def test_run_without_trial_files_records_patients(spark, tmp_path):
    data = FolderTree(spark, write_trial_files(tmp_path / "data", "no files", {}))
    output = BatchOutput(spark, str(tmp_path / "out"))
    assert Batch(data, output).run() == (1, {})
    assert (
        collect_sorted_tuples(output.outcomes(), "status") == [("no_valid_data",)] * 2
    )
    assert output.results().isEmpty() and output.results("no files").isEmpty()


def test_patient_with_inaccessible_file_is_retried(spark, tmp_path, monkeypatch):
    data = FolderTree(
        spark, write_trial_files(tmp_path / "data", "p", VALUES_BY_CONDITION)
    )
    batch = Batch(data, BatchOutput(spark, str(tmp_path / "out")))
    missing_df = create_local_dataframe(
        spark, [("p", "gone_left.csv")], "patient_id string, file_name string"
    )
    with monkeypatch.context() as patch:
        listing_df = data.reader.list_files(data.patients()).union(missing_df)
        patch.setattr(data.reader, "list_files", lambda patients: listing_df)
        batch.run()
    assert collect_sorted_tuples(batch.output.rejected()) == [
        ("p", "gone_left.csv", "inaccessible")
    ]
    assert (batch.run().n_patients, batch.run().n_patients) == (1, 0)


def test_publish_lists_outputs_in_manifest(spark, data, tmp_path):
    assert main(["publish", data, str(tmp_path)], spark) == 0
    manifest = pd.read_parquet(tmp_path / "manifest")
    assert all(Path(path).exists() for path in manifest.path)
    items = manifest.set_index(["kind", "subject", "hand"]).n_items
    assert len(items) == 3 * 3 + 2 + 3 * 2 * 2
    assert items["report", ODD_ID, "Right"] == 3 * 2 + 3
    assert items["optimal_effect", "001", "Left"] == 2
    assert items["box_plot", "optimal_effect", "Left"] == 2


def test_cli_accepts_choices_file(spark, data, tmp_path, capsys):
    choices = tmp_path / "choices.csv"
    lines = ["true,001,", ",001,Med On - DBS Off", f"true,{ODD_ID},"]
    choices.write_text(
        "\n".join(["skip_patient,patient_id,baseline", *lines]), encoding="utf-8"
    )
    out = tmp_path / "out"
    assert main(["batch", data, str(out), "--choices", str(choices)], spark) == 0
    assert "broken_Left.csv" in capsys.readouterr().out
    outcomes = BatchOutput(spark, str(out)).outcomes().where("hand = 'Right'")
    assert collect_sorted_tuples(outcomes, "patient_id", "baseline", "status", "score")[
        :2
    ] == [
        ("001", "Med On - DBS Off", "ok", pytest.approx(5)),
        (ODD_ID, None, "skipped", None),
    ]
    assert [path.name for path in (out / "patients").iterdir()] == ["001"]


def test_adopted_patients_are_not_reprocessed(spark, data, tmp_path):
    (tmp_path / "earlier" / "001").mkdir(parents=True)
    out = tmp_path / "out"
    assert (
        main(["batch", data, str(out), "--adopt", str(tmp_path / "earlier")], spark)
        == 0
    )
    outcomes = BatchOutput(spark, str(out)).outcomes().where("patient_id = '001'")
    assert collect_sorted_tuples(outcomes, "status") == [("already_processed",)] * 2
    assert [path.name for path in (out / "patients").iterdir()] == [ODD_ID]


def test_cohort_command_writes_statistics_and_charts(spark, unbroken, tmp_path):
    assert main(["cohort", str(unbroken), str(tmp_path)], spark) == 0
    statistics = pd.read_parquet(tmp_path / "statistics")
    effect = statistics.set_index(["metric_name", "hand", "attribute_name"]).loc[
        ("optimal_effect", "Right", "MeanAmplitude")
    ]
    assert (effect.n_patients, effect.mean_value, effect["median"]) == (2, 6, 6)
    assert len(list((tmp_path / "charts").rglob("*.pdf"))) == 3 * 2 * 2


def test_cli_fails_without_patient_folders(spark, tmp_path, capsys):
    assert main(["batch", str(tmp_path / "missing"), str(tmp_path / "out")], spark) == 1
    assert "no patient folder" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_conditions_ingest_and_query_commands(
    spark, data, awkward_tables, tmp_path, capsys
):
    assert main(["conditions", data, "--patient", "001"], spark) == 0
    stdout = capsys.readouterr().out
    assert (
        stdout.index("DBS On - Pr1")
        < stdout.index("DBS On - Pr2")
        < stdout.index("4 rows in all")
    )
    assert main(["ingest", data, str(tmp_path / "table")], spark) == 0
    assert "26 measurements; set 1 files aside" in capsys.readouterr().out
    query = ["query", "tucker_congruence", awkward_tables]
    assert main([*query, "--save", str(tmp_path / "q")], spark) == 0
    assert len(pd.read_parquet(tmp_path / "q")) == 80
    assert main([*query, "--out", str(tmp_path)], spark) == 1
    assert main(["query", "run_batch", awkward_tables], spark) == 1
    assert "say where with --out" in capsys.readouterr().err
