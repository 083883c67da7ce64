"""Read an extract: a single folder of Parquet exports of Bronze, the run history and the landing folder."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import FACTS, RUN_LOG_SCHEMA, TASK_RUNS_SCHEMA, Dataset
from tillhouse.session import with_bounded_tasks
from tillhouse.sources.folder import Folder
from tillhouse.sources.landing import LandingArchive, LandingFolder


class ParquetExtract:
    """Read-only access to the ``<name>.parquet`` exports under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self.spark = with_bounded_tasks(
            spark, max(Folder(spark, self.bronze_path(fact)).size("") for fact in FACTS)
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def bronze_path(self, dataset: Dataset) -> str:
        return self.path(f"bronze_{dataset.name}")

    def bronze(self, dataset: Dataset) -> DataFrame:
        return self.spark.read.schema(dataset.bronze_schema).parquet(
            self.bronze_path(dataset)
        )

    def run_log(self) -> DataFrame:
        return self._read("run_log", RUN_LOG_SCHEMA)

    def task_runs(self) -> DataFrame:
        """Read the scheduler's history, with one row per task run."""
        return self._read("task_runs", TASK_RUNS_SCHEMA)

    def landing(self) -> LandingArchive:
        return LandingArchive(
            self._read("landing_files", "file_path string, arrived_at timestamp_ntz"),
            self._read(
                "landing_lines", "file_path string, line_no bigint, line_text string"
            ),
        )

    def deliver(
        self, folder: str, patterns: Iterable[str], arrived_by: datetime = datetime.max
    ) -> LandingFolder:
        """Restore the archived files that match any of the patterns to a landing folder."""
        archive = self.landing()
        return archive.restore(folder, archive.find("|".join(patterns), arrived_by))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
