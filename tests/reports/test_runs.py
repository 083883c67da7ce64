"""Tests for the run and task reports, using small inputs with hand-computed expected results."""

from datetime import datetime, timedelta

from tests.rows import fallback_run_time, day, make_df, primary_run_time, values
from tillhouse.datasets import RUN_LOG_SCHEMA
from tillhouse.plans.alerts import get_outbox_table
from tillhouse.reports import queries


def run_log_row(
    run_id, run_time, run_type="PRIMARY", status="SUCCESS", products=100, error=None
):
    return run_id, run_time, run_type, status, 0, 0, products, 10, error


def timestamp_at(hour, seconds=0.0):
    return datetime(2026, 3, 1, hour) + timedelta(seconds=seconds)


RUN_LOG = [
    run_log_row(1, primary_run_time(1)),
    run_log_row(2, primary_run_time(2), status="FAILED"),
    run_log_row(3, fallback_run_time(2), "FALLBACK"),
    run_log_row(
        4, primary_run_time(4) + timedelta(microseconds=999_900), status="FAILED"
    ),
    run_log_row(6, fallback_run_time(4), "FALLBACK", "FAILED", error="two\nlines"),
    run_log_row(5, fallback_run_time(4), status="success", error=""),
]
MERGE_TASK = "TASK_SILVER_INVENTORY"
TASK_RUNS = [
    (MERGE_TASK, "SUCCEEDED", timestamp_at(8, -1), timestamp_at(8, 8), None),
    (MERGE_TASK, "FAILED", timestamp_at(8), timestamp_at(8, 30), "lost"),
    (MERGE_TASK, "SUCCEEDED", timestamp_at(9, 0.9), timestamp_at(9, 1.1), None),
    (MERGE_TASK, "EXECUTING", timestamp_at(10), None, None),
    ("OTHER", "SKIPPED", timestamp_at(12), timestamp_at(12), None),
]


def test_freshness_shows_latest_run_regardless_of_status(answer):
    assert answer(queries.dash_freshness, run_log=RUN_LOG) == [
        (day(4), "FALLBACK", "FAILED", fallback_run_time(2))
    ]


def test_recent_runs_returns_latest_five_and_breaks_ties_by_id(answer):
    assert [row[:2] for row in answer(queries.recent_runs, run_log=RUN_LOG)] == [
        (1, 6),
        (2, 5),
        (3, 4),
        (4, 3),
        (5, 2),
    ]


def test_run_conditions_include_days_without_runs(answer):
    assert answer(queries.run_gates, run_log=RUN_LOG) == [
        (day(1), 1, False, False, False),
        (day(2), 2, True, True, False),
        (day(3), 0, True, False, True),
        (day(4), 3, True, False, True),
    ]


def test_alerts_summarize_daily_runs_and_are_written_to_outbox_once(spark, warehouse):
    summary = (
        "Run type: PRIMARY | Status: FAILED | Error: No new files found in GCS | Time: 2026-03-04 07:00:00.999\n"
        "Run type: PRIMARY | Status: success | Error:  | Time: 2026-03-04 10:30:00.000\n"
        "Run type: FALLBACK | Status: FAILED | Error: two\nlines | Time: 2026-03-04 10:30:00.000"
    )
    warehouse.run_log().append(make_df(spark, RUN_LOG_SCHEMA, RUN_LOG))
    for _ in range(2):
        assert values(queries.failure_alerts(spark, warehouse.root)) == [
            (day(3), 0, ""),
            (day(4), 3, summary),
        ]
    messages = values(get_outbox_table(warehouse).read(), "subject", "body")
    assert [subject[-10:] for subject, _ in messages] == [
        "2026-03-03",
        "2026-03-04",
    ] and summary in messages[1][1]


def test_dimension_growth_is_flagged_above_150_percent_of_30_run_minimum(answer):
    sizes = [100, *[150] * 29, 151, 151]
    run_log = [
        run_log_row(run_id, primary_run_time(1), products=size)
        for run_id, size in enumerate(sizes)
    ]
    growth = answer(
        queries.dimension_growth_check,
        run_log=[
            *run_log,
            run_log_row(-1, primary_run_time(1), status="FAILED", products=1),
        ],
    )
    assert [row[0] for row in growth if row[-1]] == [30]
    assert [row[4:6] for row in growth[:3]] == [(None, None), (50, 0), (0, 0)]


def test_task_duration_stats_include_only_successful_runs(answer):
    assert answer(queries.dash_task_states, task_runs=TASK_RUNS) == [
        ("OTHER", "SKIPPED", timestamp_at(12), 1, 0, 1, None, None),
        (MERGE_TASK, "EXECUTING", timestamp_at(10), 4, 1, 0, 5.0, 9),
    ]
