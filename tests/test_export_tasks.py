"""Test that exports scale by adding tasks while keeping task size bounded."""

from kinerank import analyze
from kinerank.plans import export
from tests.helpers import create_trials_df, collect_sorted_tuples


def test_every_matrix_is_pivoted_with_bounded_task_size(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(export, "TALLIES_PER_TASK", 30, raising=False)
    trials = {"left": 1, "dbson_pr1_left": 2, "dbson_pr2_left": 4}
    trials_df = create_trials_df(spark, {f"p{n}": trials for n in range(80)})
    cells = export.export_matrices(analyze(trials_df), str(tmp_path)).cells()
    sizes = {
        "improvement": 160,
        "optimal_effect": 80,
        "responsiveness": 80,
        "summary": 240,
    }
    assert dict(collect_sorted_tuples(cells.groupBy("matrix").count())) == sizes
    for name, size in sizes.items():
        files = tmp_path.glob(f"{name}/values/*.csv")
        assert max(len(file.read_text().splitlines()) for file in files) < size / 3
