"""Warehouse storage layout and table accessors."""

from pyspark.sql import SparkSession

from tillhouse.datasets import (
    DATASETS,
    FACTS,
    RUN_LOG_SCHEMA,
    TASK_RUNS_SCHEMA,
    Dataset,
)
from tillhouse.session import new_scratch_path, with_bounded_tasks
from tillhouse.sources.folder import Folder
from tillhouse.sources.landing import Landing, LandingFolder
from tillhouse.sources.table import COMMIT_COLUMN, Table
from tillhouse.streaming.feed import ChangeFeed


class Warehouse:
    """The tables under one data root. Files are expected in ``<root>/landing`` unless ``landing`` is given."""

    def __init__(self, spark: SparkSession, root: str, landing: Landing | None = None):
        self.root = str(root).rstrip("/")
        max_fact_size = max(
            Table(spark, f"{self.root}/bronze/{fact.name}").size() for fact in FACTS
        )
        self.spark = with_bounded_tasks(spark, max_fact_size)
        self.landing = landing or LandingFolder(spark, f"{self.root}/landing")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def create(self) -> None:
        """Create the typed Bronze tables and the run log if they do not exist."""
        for dataset in DATASETS:
            self.bronze(dataset).create()
        self.run_log().create()

    def table(
        self, name: str, schema: str | None = None, date_column: str | None = None
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, date_column)

    def tables(self) -> list[Table]:
        """List all tables written under the root, including report and streaming tables."""
        commit_paths = Folder(self.spark, self.root).glob(f"*/*/{COMMIT_COLUMN}=*")
        return [
            self.table(name)
            for name in sorted({path.rpartition("/")[0] for path in commit_paths})
        ]

    def bronze(self, dataset: Dataset) -> Table:
        return self.table(f"bronze/{dataset.name}", dataset.bronze_schema)

    def silver(self, dataset: Dataset) -> Table:
        """Return the Silver table. Fact files are sorted by key, so they are a third smaller and key lookups can skip pages."""
        path = f"{self.root}/silver/{dataset.name}"
        return Table(
            self.spark,
            path,
            dataset.silver_schema,
            dataset.date_column,
            sorted_by=dataset.key,
        )

    def run_log(self) -> Table:
        return self.table("operations/run_log", RUN_LOG_SCHEMA)

    def task_runs(self) -> Table:
        return self.table("operations/task_runs", TASK_RUNS_SCHEMA)

    def withdrawn_files(self) -> Table:
        return self.table("operations/withdrawn_files", "file_path string")

    def feed(self, fact: Dataset, consumer: str = "silver") -> ChangeFeed:
        """Return the change feed of rows appended to a Bronze fact table. Each consumer tracks its own offset."""
        return ChangeFeed(
            self.bronze(fact), f"{self.root}/feeds/{fact.name}/{consumer}"
        )
