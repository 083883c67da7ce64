from datetime import date, datetime
from pathlib import Path

import pytest

from tests.rows import deliver, load, values, write_file
from tillhouse.cli import DRY_RUNS, REPORTS, main
from tillhouse.streaming.stock import latest_stock_table


@pytest.fixture
def run(spark, warehouse):
    return lambda *args, root=warehouse.root: main([*args, "--root", root], spark)


def test_failed_job_returns_exit_code_one(warehouse, run):
    assert run("fallback", "--landing", f"{warehouse.root}/unreachable") == 1
    assert run("repair-dimensions", "2026-03-02") == 1


def test_report_accepts_date_parameters_from_command_line(run, odd_extract, capsys):
    assert (
        run(
            "report",
            "landing_delivery_check",
            "--set",
            "last_day",
            "2026-03-09",
            root=odd_extract,
        )
        == 0
    )
    assert "2026-03-09/Store/Store_20260309.csv" in capsys.readouterr().out
    assert (
        run(
            "report",
            "landing_delivery_check",
            "--set",
            "unknown",
            "2026-03-09",
            root=odd_extract,
        )
        == 1
    )


def test_delivery_report_reads_external_landing_dir_and_defaults_to_today(
    spark, warehouse, run, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.layers.utc_now", lambda: datetime(2031, 7, 9, 20))
    landing_dir = str(tmp_path / "outside")
    output_dir = str(tmp_path / "output")
    write_file(
        landing_dir,
        "2031-07-10/Store/Store_20310710.csv",
        ["header", "one"],
        datetime(2031, 7, 9, 19),
    )
    assert (
        run(
            "report",
            "landing_delivery_check",
            "--landing",
            landing_dir,
            "--output",
            output_dir,
        )
        == 0
    )
    report_df = spark.read.parquet(output_dir)
    assert set(values(report_df, "file_date")) == {
        date(2031, 7, day_num) for day_num in range(6, 11)
    }
    assert values(report_df.filter("data_lines > 0"), "file_date", "delivery") == [
        (date(2031, 7, 10), "PRIMARY")
    ]


def test_readme_lists_all_reports_and_dry_runs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in REPORTS | DRY_RUNS if f"`{name}`" not in readme] == []
