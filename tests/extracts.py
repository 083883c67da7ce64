"""Generators for complete synthetic test extracts.

The edge-case extract samples from a small set of keys and values, including corrupted text, so that nulls, ties,
duplicates and store code collisions are common.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import arrow_table, file_lines
from tillhouse.datasets import (
    DATASETS,
    INVENTORY,
    PRODUCT,
    RUN_LOG_SCHEMA,
    STORE,
    TASK_RUNS_SCHEMA,
    TRANSACTIONS,
)
from tillhouse.functions.clock import days_between
from tillhouse.sources.layout import daily_path

SCHEMAS = {f"bronze_{dataset.name}": dataset.bronze_schema for dataset in DATASETS} | {
    "landing_files": "file_path string, arrived_at timestamp_ntz",
    "landing_lines": "file_path string, line_no bigint, line_text string",
    "run_log": RUN_LOG_SCHEMA,
    "task_runs": TASK_RUNS_SCHEMA,
}

_SATURDAYS = days_between(date(2025, 12, 20), date(2026, 2, 14))[::7]
_DAYS = _SATURDAYS + days_between(date(2026, 2, 20), date(2026, 2, 28))
_LOAD_DAYS = [
    date(2026, 1, 5),
    date(2026, 2, 1),
    date(2026, 2, 26),
    date(2026, 2, 27),
    date(2026, 3, 1),
]
_STORE_CODES = ["007", "007", "007", "7", "027", "123", "1239", "900", "555", ""]
_TIMESTAMPS = [
    "2025-11-03-14.05.09.120000",
    "2025 11 03 14.05.09.1",
    "2025-02-30-00.00.00.0",
    "2025-11-03 14:05",
    "?",
]
_CHOICES = {
    "string": ["a", "A", "a ", "é", "é", 'x|"y"', "\\", "\U0001f45f", "Ａ"],
    "bigint": [0, 0, 1, 1, 2, 4, 5, 9, -1],
    "double": [0.0, 1.25, 7.5, 19.75, 40.0, 40.0, 300.5, -2.5],
    "date": _DAYS,
    "channel_id": ["1", "1", "1", "2"],
    "transaction_id": [f"R{number}" for number in range(90)],
    "line_id": [1, 2, 3, 4, 5, 6],
    "sku_id": ["01", "1", "01 ", "02", "03", "04", "05", "06", ""],
    "store_id": [7, 7, 27, 123, 1234, 1235, 900],
    "store_id_origin": _STORE_CODES,
    "store_id_fullfilled": _STORE_CODES,
    "like_store_id": ["7", "027", "123", "900", "404", " 7", "x"],
    "store_name": ["Centro"],
    "city": ["Alba"],
    "region": ["North"],
    "country": ["IT"],
    "store_type": ["Mall"],
    "store_status": ["Aperto", "Aperto", "APERTO", "Chiuso"],
    "perimeter": ["LFL", "LFL", "2025-11-03-14.05.09.120000"],
    "product_status": ["ACTIVE", "ACTIVE", "BLOCKED"],
    "style_id": ["S1", "S1", "S2", "s1", "S\U0001f45f", "SＡ"],
    "color_id": ["1"],
    "department_code": ["D1", "D2", "D3"],
    "created_timestamp": _TIMESTAMPS,
    "updated_timestamp": _TIMESTAMPS,
}
_EDGE_CASE_FIELDS = [
    "NULL",
    "null",
    "Null",
    "2.5",
    "-2.5",
    "n/a",
    "1,5",
    "NaN",
    "2026-02-30",
    "2026-2-1",
]


def write_extract(folder: Path, **tables: list) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    row_counts = {TRANSACTIONS: 900, INVENTORY: 1500, PRODUCT: 30, STORE: 30}
    tables = {
        f"bronze_{dataset.name}": _random_bronze_rows(rng, dataset, count)
        for dataset, count in row_counts.items()
    }
    return tables | _random_landing_tables(rng) | _random_run_history(rng)


def _random_row(rng: random.Random, dataset) -> dict:
    return {
        name: (
            None
            if rng.random() < 0.07
            else rng.choice(_CHOICES.get(name) or _CHOICES[data_type])
        )
        for name, data_type in dataset.types.items()
    }


def _random_bronze_rows(rng: random.Random, dataset, row_count: int) -> list[dict]:
    rows = []
    for _ in range(row_count):
        load_day = rng.choice(_LOAD_DAYS)
        source_file = daily_path(
            dataset, load_day - timedelta(days=rng.choice([0, 0, 0, 1]))
        )
        rows.append(
            _random_row(rng, dataset)
            | {
                "_source_file": source_file,
                "_loaded_at": datetime.combine(load_day, time(19)),
            }
        )
    return rows + rng.sample(rows, row_count // 10)


def _random_file_lines(rng: random.Random, dataset) -> list[str]:
    rows = [_random_row(rng, dataset) for _ in range(12)]
    for row in rows[:6]:
        row[rng.choice(dataset.columns)] = rng.choice(_EDGE_CASE_FIELDS)
    header, *records = file_lines(dataset, *rows)
    header = rng.choice(
        [
            header,
            header.lower(),
            header.replace("|PERIMETER", ""),
            f'"CITY"|{header}|"A|B"',
        ]
    )
    records += ["", "1|short", records[-1], records[-2] + "|long|er"]
    return rng.choice([[], [header], *[[header, *records]] * 8])


def _random_landing_tables(rng: random.Random) -> dict[str, list]:
    arrivals = {}
    for dataset in DATASETS:
        for day in days_between(date(2026, 3, 1), date(2026, 3, 6)):
            delay = timedelta(hours=rng.choice([-1, -1, -1, 0, 3.5, 13, 30]))
            if rng.random() < 0.9:
                arrivals[daily_path(dataset, day)] = (
                    datetime.combine(day, time(7)) + delay
                )
        valid_path = daily_path(dataset, date(2026, 3, 2))
        historical_paths = [
            f"historic_data/2025-09-{day}/{dataset.label}_{part}.csv"
            for day, part in ((26, 1), (31, 20))
        ]
        nonstandard_paths = [
            valid_path.replace(".csv", " (2)+[x]%20.csv"),
            f"{valid_path}.tmp",
            valid_path.lower(),
            f"old/{valid_path}",
        ]
        arrivals |= dict.fromkeys(
            [*historical_paths, f"old/{historical_paths[0]}", *nonstandard_paths],
            datetime(2026, 3, 2),
        )
    lines = []
    for path in [*arrivals, "2026-03-02/Inventory/Inventory_unlisted.csv"]:
        dataset = next(
            candidate for candidate in DATASETS if candidate.name in path.lower()
        )
        lines += [
            (path, 5 + 3 * index, text)
            for index, text in enumerate(_random_file_lines(rng, dataset))
        ]
    rng.shuffle(lines)
    return {"landing_files": list(arrivals.items()), "landing_lines": lines}


def _random_run_history(rng: random.Random) -> dict[str, list]:
    def random_timestamp() -> datetime:
        return datetime.combine(
            rng.choice(_DAYS[-11:]), rng.choice([time(7), time(10, 30, 0, 999_600)])
        )

    runs, tasks = [], set()
    for run_id in range(1, 60, 3):
        run_type = rng.choice(["PRIMARY", "FALLBACK"])
        status = rng.choice(["SUCCESS", "FAILED", "success"])
        row_counts = [rng.choice([0, 100, 150, 151]) for _ in DATASETS]
        runs.append(
            (
                run_id,
                random_timestamp(),
                run_type,
                status,
                *row_counts,
                rng.choice([None, "", "100%s\nfull"]),
            )
        )
    for _ in range(60):
        name = rng.choice(["TASK_SILVER_INVENTORY", "TASK_GOLD_REFRESH"])
        start = random_timestamp()
        end = rng.choice([None, start, start + timedelta(seconds=61.0005)])
        tasks.add(
            (
                name,
                rng.choice(["SUCCEEDED", "FAILED", "SKIPPED", "EXECUTING"]),
                start,
                end,
                None,
            )
        )
    return {"run_log": runs, "task_runs": sorted(tasks, key=str)}
