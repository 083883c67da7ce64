"""A common read interface to the medallion layers, whether stored in a warehouse or derived from an extract."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    DATASETS,
    INVENTORY,
    PRODUCT,
    FULFILMENT_KEY,
    TRANSACTIONS,
    Dataset,
)
from tillhouse.defaults import EXTRACT_DAY, FIRST_DAY, LAST_DAY
from tillhouse.functions.clock import business_day, utc_now
from tillhouse.functions.retail import any_null, is_valid_sale, store_code
from tillhouse.operators.dedup import latest_per_key_clustered
from tillhouse.plans.bronze import infer_load_history
from tillhouse.plans.gold import get_gold_table, broadcast_small_dimensions, stage_mart
from tillhouse.plans.marts import Mart
from tillhouse.plans.silver import STAGED_AT, to_silver, to_silver_by_date
from tillhouse.session import checkpoint, new_scratch_path
from tillhouse.sources.extract import ParquetExtract
from tillhouse.sources.folder import Folder
from tillhouse.sources.landing import Landing, LandingFolder
from tillhouse.sources.layout import daily_pattern, history_pattern
from tillhouse.warehouse import Warehouse

_SALE_FLAGS = ("dq_transaction_id", "dq_quantity", "dq_amount")
_SALE_COLUMNS = ("transaction_id", "transaction_date", "channel_id", "sku_id")
_SALE_MEASURES = {"quantity_sold": "units", "total_extended_line_amount": "revenue"}
_SALE_STORES = {
    "store_id_origin": "store_code",
    "store_id_fullfilled": "fulfilling_code",
}
_STOCK_COLUMNS = (*INVENTORY.key, "onhand_qty")


class Layers(ABC):
    """Read access to the layers. Reports that persist their own tables write them to ``warehouse``."""

    warehouse: Warehouse

    @abstractmethod
    def today(self) -> date:
        """Return the business day that default report dates are relative to."""

    def delivery_days(self) -> tuple[date, date]:
        """Return the inclusive bounds of the default five-day window for delivery checks."""
        return self.today() - timedelta(days=4), self.today()

    def last_training_day(self) -> date:
        """Return the default training cutoff. Facts run through yesterday, leaving a full week as the test set."""
        return self.today() - timedelta(days=8)

    @abstractmethod
    def landing(self) -> Landing:
        """Return the landing zone containing the delivered files."""

    def landing_folder(self) -> Landing:
        """Return a file-backed landing zone, for reports that must read files the same way ingestion does."""
        return self.landing()

    @abstractmethod
    def run_log(self) -> DataFrame:
        """Return the run log, with one row per Bronze load."""

    @abstractmethod
    def task_runs(self) -> DataFrame:
        """Return the task history, with one row per task in a daily run."""

    @abstractmethod
    def bronze(self, dataset: Dataset) -> DataFrame:
        """Return all ingested rows for the dataset."""

    @abstractmethod
    def silver(self, dataset: Dataset, *columns: str) -> DataFrame:
        """Return the current rows with the given columns, or all columns if none are given."""

    @abstractmethod
    def gold(self, mart: Mart) -> DataFrame:
        """Return the materialised mart."""

    def load_history(self, dataset: Dataset) -> dict:
        """Return the load metadata used to determine which files are due for ingestion."""
        return self.warehouse.bronze(dataset).manifest().notes

    def figures(self, mart: Mart) -> DataFrame:
        """Return a mart's rows without requiring it to be materialised."""
        return self.gold(mart)

    def dates(self, fact: Dataset) -> DataFrame:
        """Return the distinct non-null dates in a Silver fact table."""
        return self.silver(fact, fact.date_column).dropna().distinct()

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the warehouse table ``name`` with a report's rows and read them back."""
        table = self.warehouse.table(name)
        table.replace(df)
        return table.read()

    def catalog(self, *attributes: str) -> DataFrame:
        """Return the ``sku_id`` and given attributes of each current product."""
        return self.silver(PRODUCT, "sku_id", *attributes)

    def sale_lines(self, *extra_cols: str) -> DataFrame:
        """Return the current valid sale lines, plus any Silver columns in ``extra_cols``.

        Each line has a transaction ID, date, channel, SKU, ``units`` and ``revenue``, along with the selling
        store's ``store_code`` and the fulfilling store's ``fulfilling_code``.
        """
        lines_df = self.silver(
            TRANSACTIONS,
            *_SALE_FLAGS,
            *_SALE_COLUMNS,
            *_SALE_MEASURES,
            *_SALE_STORES,
            *extra_cols,
        )
        return lines_df.filter(is_valid_sale()).select(
            *_SALE_COLUMNS,
            *[F.col(source).alias(name) for source, name in _SALE_MEASURES.items()],
            *[store_code(source).alias(name) for source, name in _SALE_STORES.items()],
            *extra_cols,
        )

    def stock_rows(self, *extra_cols: str) -> DataFrame:
        """Return the current inventory rows whose key columns and ``onhand_qty`` are non-null."""
        return self.silver(INVENTORY, *_STOCK_COLUMNS, *extra_cols).filter(
            ~any_null(*_STOCK_COLUMNS)
        )

    def stock_on(self, days: list[date], *extra_cols: str) -> DataFrame:
        """Return the stock rows for the given dates without scanning other dates."""
        return self.stock_rows(*extra_cols).filter(F.col("inventory_date").isin(days))

    def stock_by_position(self, *extra_cols: str) -> DataFrame:
        """Return the stock rows with ``fulfilling_code``, partitioned by the sales join key."""
        return (
            self.stock_rows(*extra_cols)
            .withColumn("fulfilling_code", store_code("store_id"))
            .repartition(*FULFILMENT_KEY)
        )

    def closing_dates(
        self, period: Callable[[str], Column] | None = None
    ) -> list[date]:
        """Return the latest stock date per period (e.g. ``week_start``), or overall if no period is given.

        Filtering on these dates lets a report skip the rest of the largest table. Candidates come from its distinct
        dates and are then verified; a full scan is needed only if a candidate has no valid rows.
        """
        group_cols = [period("inventory_date")] if period else []

        def get_latest_dates(df: DataFrame) -> list[date]:
            latest_df = df.groupBy(*group_cols).agg(
                F.max("inventory_date").alias("day")
            )
            return sorted(row.day for row in latest_df.dropna().collect())

        candidate_dates = get_latest_dates(self.dates(INVENTORY))
        confirmed_dates = get_latest_dates(self.stock_on(candidate_dates))
        return (
            candidate_dates
            if confirmed_dates == candidate_dates
            else get_latest_dates(self.stock_rows())
        )

    def closing_stock(
        self, period: Callable[[str], Column] | None = None, *extra_cols: str
    ) -> DataFrame:
        """Return the stock rows for the closing dates."""
        return self.stock_on(self.closing_dates(period), *extra_cols)

    def latest_stock_date(self) -> date | None:
        return max(self.closing_dates(), default=None)


class StoredLayers(Layers):
    """Layers backed by the tables of a live warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def today(self) -> date:
        return business_day(utc_now())

    def landing(self) -> Landing:
        return self.warehouse.landing.listed()

    def run_log(self) -> DataFrame:
        return self.warehouse.run_log().read()

    def task_runs(self) -> DataFrame:
        return self.warehouse.task_runs().read()

    def bronze(self, dataset: Dataset) -> DataFrame:
        return self.warehouse.bronze(dataset).read()

    def silver(self, dataset: Dataset, *columns: str) -> DataFrame:
        df = self.warehouse.silver(dataset).read()
        return df.select(*columns) if columns else df.drop(STAGED_AT)

    def gold(self, mart: Mart) -> DataFrame:
        return get_gold_table(self.warehouse, mart).read()

    def dates(self, fact: Dataset) -> DataFrame:
        """Return the fact table's dates from partition metadata, without scanning any rows."""
        partitions = F.lit(
            sorted(self.warehouse.silver(fact).manifest().dates - {None})
        ).cast("array<date>")
        return self.warehouse.spark.tvf.explode(partitions).toDF(fact.date_column)


class ExtractLayers(Layers):
    """Layers derived from an extract's Bronze data. Materialised tables are written to a scratch warehouse."""

    def __init__(self, extract: ParquetExtract):
        self.extract = extract

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.scratch(self.extract.spark)

    def today(self) -> date:
        return EXTRACT_DAY

    def delivery_days(self) -> tuple[date, date]:
        return FIRST_DAY, LAST_DAY

    def landing(self) -> Landing:
        return self.extract.landing()

    def landing_folder(self) -> Landing:
        patterns = [*map(daily_pattern, DATASETS), *map(history_pattern, DATASETS)]
        return self.extract.deliver(new_scratch_path(self.extract.spark), patterns)

    def run_log(self) -> DataFrame:
        return self.extract.run_log()

    def task_runs(self) -> DataFrame:
        return self.extract.task_runs()

    def bronze(self, dataset: Dataset) -> DataFrame:
        return self.extract.bronze(dataset)

    def load_history(self, dataset: Dataset) -> dict:
        return infer_load_history(self.bronze(dataset), dataset)

    def silver(self, dataset: Dataset, *columns: str) -> DataFrame:
        return to_silver(self.bronze(dataset), dataset, columns)

    def dates(self, fact: Dataset) -> DataFrame:
        """Return the distinct dates. Skip deduplication if the date is part of the key, since duplicates share it."""
        if fact.date_column in fact.key:
            return self.bronze(fact).select(fact.date_column).dropna().distinct()
        return super().dates(fact)

    def stock_on(self, days: list[date], *extra_cols: str) -> DataFrame:
        bronze_df = self.bronze(INVENTORY).filter(F.col("inventory_date").isin(days))
        return to_silver(bronze_df, INVENTORY, (*_STOCK_COLUMNS, *extra_cols)).filter(
            ~any_null(*_STOCK_COLUMNS)
        )

    def stock_by_position(self, *extra_cols: str) -> DataFrame:
        """Deduplicate the stock rows and partition them by the sales join key in a single shuffle."""
        columns = ("onhand_qty", *extra_cols)
        bronze_df = (
            self.bronze(INVENTORY)
            .dropna(subset=INVENTORY.key)
            .withColumn("fulfilling_code", store_code("store_id"))
        )
        key = [*FULFILMENT_KEY, "store_id", "inventory_date"]
        latest_df = latest_per_key_clustered(
            bronze_df, key, INVENTORY.precedence_for(columns), by=FULFILMENT_KEY
        )
        return latest_df.dropna(subset="onhand_qty").select(
            *INVENTORY.key, *columns, "fulfilling_code"
        )

    def gold(self, mart: Mart) -> DataFrame:
        table = get_gold_table(self.warehouse, mart)
        if table.version == 0:
            if mart.aggregates:
                fact_df = self.silver(mart.fact, *mart.fact_columns)
            else:
                fact_df = to_silver_by_date(self.bronze(mart.fact), mart.fact)
            table.replace(stage_mart(table, mart, fact_df, self.dimensions(mart)))
        return table.read()

    def figures(self, mart: Mart) -> DataFrame:
        """Build the mart. Row-level marts broadcast small dimensions, so facts are shuffled only to join large ones."""
        dimensions = self.dimensions(mart)
        if not mart.aggregates:
            dimensions, _ = broadcast_small_dimensions(
                mart, self.bronze(mart.fact), dimensions, checkpoint
            )
        return mart.build(self.silver(mart.fact, *mart.fact_columns), *dimensions)

    def dimensions(self, mart: Mart) -> list[DataFrame]:
        """Return the Silver dimension tables used by a mart's lookups."""
        return [
            self.silver(lookup.dimension, *lookup.columns) for lookup in mart.lookups
        ]


def open_layers(
    spark: SparkSession, root: str, landing_path: str | None = None
) -> Layers:
    """Open the extract or warehouse at ``root``. A warehouse may use a separate ``landing_path``."""
    if landing_path:
        return StoredLayers(Warehouse(spark, root, LandingFolder(spark, landing_path)))
    if {"bronze", "landing"} & set(Folder(spark, str(root)).names()):
        return StoredLayers(Warehouse(spark, root))
    return ExtractLayers(ParquetExtract(spark, root))
