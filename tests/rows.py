"""Builders for synthetic test rows and files. Each takes the columns under test and uses defaults for the rest."""

import csv
import io
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.sources.layout import daily_path
from tillhouse.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_number: int) -> date:
    """Return the given day of March 2026."""
    return date(2026, 3, day_number)


def february(day_number: int) -> date:
    return date(2026, 2, day_number)


def primary_run_time(day_number: int) -> datetime:
    """Return the UTC time of the primary run on the given day."""
    return datetime.combine(day(day_number), time(7))


def fallback_run_time(day_number: int) -> datetime:
    return datetime.combine(day(day_number), time(10, 30))


def _lineage(load: int) -> dict:
    return {
        "_source_file": f"{day(load)}/file.csv",
        "_loaded_at": primary_run_time(load),
    }


def transaction_row(
    receipt_id: str | None = "R1",
    on: int | None = 1,
    amount: float | None = 10.0,
    load: int = 2,
    **values,
) -> dict:
    row = {
        "transaction_id": receipt_id,
        "line_id": 1,
        "transaction_date": on and day(on),
        "channel_id": "1",
    }
    sale = {
        "sku_id": "A",
        "store_id_origin": "007",
        "store_id_fullfilled": "007",
        "quantity_sold": 1,
    }
    return (
        row
        | sale
        | {"total_extended_line_amount": amount, "total_cost": 4.0}
        | _lineage(load)
        | values
    )


def inventory_row(
    sku: str | None = "A",
    on: int | None = 1,
    onhand: int | None = 5,
    load: int = 2,
    **values,
) -> dict:
    row = {
        "channel_id": "1",
        "sku_id": sku,
        "store_id": 7,
        "inventory_date": on and day(on),
    }
    return (
        row
        | {"onhand_qty": onhand, "intransit_qty": 0, "onorder_qty": 0}
        | _lineage(load)
        | values
    )


def product_row(sku: str | None = "A", load: int = 2, **values) -> dict:
    row = {
        "sku_id": sku,
        "style_id": f"S{sku}",
        "brand": "Acme",
        "product_status": "ACTIVE",
        "unit_retail_price": 10.0,
    }
    return row | _lineage(load) | values


def store_row(store_number: int | None = 7, load: int = 2, **values) -> dict:
    row = {
        "store_id": store_number,
        "store_name": f"Store {store_number}",
        "store_status": "Aperto",
        "store_open_date": day(1),
    }
    return row | _lineage(load) | values


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def bronze(spark: SparkSession, dataset: Dataset, *rows: dict) -> DataFrame:
    return make_df(spark, dataset.bronze_schema, rows).coalesce(2)


def load(warehouse: Warehouse, dataset: Dataset, *rows: dict) -> None:
    """Append rows directly to Bronze, bypassing file ingestion."""
    warehouse.bronze(dataset).append(bronze(warehouse.spark, dataset, *rows))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values, nulls first: scalars if one column is given, otherwise tuples."""
    sorted_rows = sorted(
        collect_multiset(df, *columns).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def evaluate(
    spark: SparkSession, expression: Column, inputs: Iterable, data_type: str = "string"
) -> dict:
    """Evaluate an expression over the ``value`` column and map each input to its result."""
    df = make_df(
        spark, f"value {data_type}", [(value,) for value in inputs]
    ).repartition(1)
    return dict(map(tuple, df.select("value", expression).collect()))


def inject_task_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Add an assertion that fails any Spark task processing a row that matches the condition."""
    return df.repartition(2).filter(F.assert_true(~condition | (F.rand() < 0)).isNull())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def join_fields(fields: Sequence) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|", lineterminator="").writerow(fields)
    return buffer.getvalue()


def file_lines(dataset: Dataset, *rows: dict | str) -> list[str]:
    """Return a header and one delimited line per row. String rows are passed through unchanged."""
    records = [
        row if isinstance(row, str) else join_fields([*map(row.get, dataset.columns)])
        for row in rows
    ]
    return ["|".join(dataset.columns).upper(), *records]


def write_file(
    root: Path | str,
    path: str,
    lines: Iterable[str],
    arrived_at: datetime = datetime(2026, 3, 1),
) -> None:
    file = Path(root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    os.utime(file, (arrived_at.replace(tzinfo=UTC).timestamp(),) * 2)


def deliver(
    warehouse: Warehouse,
    dataset: Dataset,
    day_number: int,
    *rows: dict | str,
    at: datetime | None = None,
) -> None:
    """Write a daily file to the landing folder. The arrival time defaults to that day's primary run time."""
    path = daily_path(dataset, day(day_number))
    write_file(
        f"{warehouse.root}/landing",
        path,
        file_lines(dataset, *rows),
        at or primary_run_time(day_number),
    )
