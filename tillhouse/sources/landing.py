"""Access to landing files, stored either in a folder or in two archive tables."""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.functions.clock import to_utc
from tillhouse.session import clone_session
from tillhouse.sources.delimited import parse_fields_by_position
from tillhouse.sources.folder import Folder, escape_glob

# A large file may arrive as a folder of the same name containing part files, each with its own header.
_PART_SUFFIX_PATTERN = r"(?<=\.csv)(?:/part[-=][^/]*)+$"
LINES_PER_PART = 500_000
# monotonically_increasing_id() starts each task's row IDs at a multiple of this value.
_IDS_PER_TASK = 1 << 33


class Landing(ABC):
    """Source files, identified by their path relative to the landing folder.

    Lines are returned as rows with the columns ``file_path`` and ``line_text``.
    """

    spark: SparkSession

    @abstractmethod
    def arrivals(self) -> Mapping[str, datetime]:
        """Return the UTC time at which each file became visible."""

    @abstractmethod
    def lines(self, paths: Collection[str]) -> DataFrame:
        """Return all lines of the given files."""

    @abstractmethod
    def headers(self, paths: Collection[str]) -> DataFrame:
        """Return the first line of each non-empty file."""

    @abstractmethod
    def records(self, paths: Collection[str]) -> DataFrame:
        """Return the data lines, excluding headers and empty lines."""

    def fields(self, paths: Collection[str], dataset: Dataset) -> DataFrame:
        """Parse records by position into the dataset's columns as strings, keeping ``file_path``."""
        return parse_fields_by_position(self.records(paths), dataset).drop("line_text")

    def listed(self) -> "Landing":
        """Snapshot the file listing, so that a job lists files once and all its steps see the same set."""
        return self

    def find(self, pattern: str, arrived_by: datetime = datetime.max) -> list[str]:
        """Return the file paths that fully match ``pattern`` and arrived at or before ``arrived_by``."""
        cutoff = to_utc(arrived_by)
        return sorted(
            path
            for path, arrival in self.arrivals().items()
            if arrival <= cutoff and re.fullmatch(pattern, path)
        )

    def files(self) -> DataFrame:
        """Return the file listing as a DataFrame with ``file_path`` and ``arrived_at`` columns."""
        arrivals = self.arrivals()
        listing = {
            "file_path": pa.array(arrivals.keys(), pa.string()),
            "arrived_at": pa.array(arrivals.values(), pa.timestamp("us")),
        }
        return self.spark.createDataFrame(
            pa.table(listing), "file_path string, arrived_at timestamp_ntz"
        )


class LandingFolder(Landing):
    """A landing folder on a file system. Arrival times are file modification times unless ``arrivals`` is given."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        arrivals: Mapping[str, datetime] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._arrivals = arrivals

    def arrivals(self) -> Mapping[str, datetime]:
        if self._arrivals is not None:
            return self._arrivals
        if not self.folder.exists():
            raise FileNotFoundError(
                f"The landing folder {self.folder.path} does not exist"
            )
        files_by_mtime = sorted(self.folder.walk(), key=lambda file: file[1])
        return {
            re.sub(_PART_SUFFIX_PATTERN, "", path): modified_at
            for path, modified_at in files_by_mtime
        }

    def listed(self) -> Landing:
        return LandingFolder(self.spark, self.folder.path, self.arrivals())

    def lines(self, paths: Collection[str]) -> DataFrame:
        return self.headers(paths).union(self._after_headers(paths))

    def headers(self, paths: Collection[str]) -> DataFrame:
        part_headers_df = self._scan(paths).filter("is_first")
        return part_headers_df.groupBy("file_path").agg(
            F.min_by("line_text", "part").alias("line_text")
        )

    def records(self, paths: Collection[str]) -> DataFrame:
        return self._after_headers(paths).filter(F.col("line_text") != "")

    def _after_headers(self, paths: Collection[str]) -> DataFrame:
        return (
            self._scan(paths)
            .filter(~F.col("is_first"))
            .select("file_path", "line_text")
        )

    def _scan(self, paths: Collection[str]) -> DataFrame:
        """Read all lines, flagging the first line of each physical file with ``is_first``.

        Files are read as text because Spark's CSV reader drops blank lines and treats the first non-blank line as
        the header. With one split per task, a header is the first row of a task that starts at byte 0.
        """
        escaped_paths = [escape_glob(f"{self.folder.path}/{path}") for path in paths]
        reader = self._one_split_per_task(paths).read
        lines_df = reader.load(
            escaped_paths, "text", "line_text string", recursiveFileLookup=True
        )
        is_first_in_task = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
        is_first = (
            is_first_in_task & (F.col("_metadata.file_block_start") == 0)
        ).alias("is_first")
        flagged_df = lines_df.select(
            self._file_path(),
            "line_text",
            is_first,
            F.col("_metadata.file_path").alias("part"),
        )
        # A union inherits the session of its left side, so the cloned session's settings apply only to the scan.
        return (
            self.spark.range(0)
            .limit(0)
            .select()
            .unionByName(flagged_df, allowMissingColumns=True)
        )

    def _one_split_per_task(self, paths: Collection[str]) -> SparkSession:
        """Return a session that uses Spark's usual split size for these files but assigns one split per task."""
        conf = self.spark._jconf
        bytes_per_core = (
            sum(map(self.folder.size, paths))
            // self.spark.sparkContext.defaultParallelism
        )
        split_bytes = min(
            conf.filesMaxPartitionBytes(),
            max(conf.filesOpenCostInBytes(), bytes_per_core, 1),
        )
        limits = {
            "maxPartitionBytes": split_bytes,
            "openCostInBytes": split_bytes,
            "maxPartitionNum": 2**31 - 1,
        }
        return clone_session(
            self.spark,
            {f"spark.sql.files.{name}": value for name, value in limits.items()},
        )

    def _file_path(self) -> Column:
        # Spark reports a URI in which "+" is literal, so escape it to stop url_decode from turning it into a space.
        abs_path = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        rel_path = F.substr(abs_path, F.lit(len(self.folder.path) + 2))
        return F.regexp_replace(rel_path, _PART_SUFFIX_PATTERN, "").alias("file_path")


class LandingArchive(Landing):
    """A landing folder archived as two tables: ``files`` (file_path, arrived_at) and their numbered ``lines``."""

    def __init__(self, files: DataFrame, lines: DataFrame):
        self.spark = files.sparkSession
        self._files = files
        self._lines = lines

    @cached_property
    def _listing(self) -> dict[str, datetime]:
        return {row.file_path: row.arrived_at for row in self._files.collect()}

    def arrivals(self) -> Mapping[str, datetime]:
        return self._listing

    def files(self) -> DataFrame:
        return self._files

    def lines(self, paths: Collection[str]) -> DataFrame:
        return self._numbered(paths).drop("line_no")

    def headers(self, paths: Collection[str]) -> DataFrame:
        return (
            self._measured(paths)
            .filter(F.col("offset") == 0)
            .select("file_path", "line_text")
        )

    def records(self, paths: Collection[str]) -> DataFrame:
        is_record = (F.col("offset") > 0) & (F.col("line_text") != "")
        return self._measured(paths).filter(is_record).select("file_path", "line_text")

    def restore(
        self, root: str, paths: Collection[str], lines_per_part: int = LINES_PER_PART
    ) -> LandingFolder:
        """Write the given files under ``root``. Large files are split into part files that are written in parallel."""
        folder = Folder(self.spark, root)
        parts_df = self._in_parts(paths, lines_per_part).repartition("file", "part")
        sorted_df = parts_df.sortWithinPartitions("file", "part", "offset").drop(
            "offset"
        )
        sorted_df.write.partitionBy("file", "part").text(f"{folder.path}/_parts")
        for path in paths:
            staging_path = f"_parts/file={hashlib.sha256(path.encode()).hexdigest()}"
            match folder.names(staging_path):
                case []:
                    folder.write_text(path, "")
                case [only_part]:
                    folder.rename(
                        *folder.glob(f"{staging_path}/{only_part}/part-*"), path
                    )
                case _:
                    folder.rename(staging_path, path)
        return LandingFolder(
            self.spark, root, {path: self._listing[path] for path in paths}
        )

    def _numbered(self, paths: Collection[str]) -> DataFrame:
        return self._lines.filter(F.col("file_path").isin(list(paths)))

    def _measured(self, paths: Collection[str]) -> DataFrame:
        """Return each line with its ``offset`` from the header and its file's ``line_count`` and line number ``span``."""
        lines_df = self._numbered(paths)
        line_no = F.col("line_no")
        file_stats_df = lines_df.groupBy("file_path").agg(
            F.min(line_no).alias("first"),
            F.max(line_no).alias("last"),
            F.count("*").alias("line_count"),
        )
        # Safe to broadcast: one row per path, and the caller already holds the paths in memory.
        return lines_df.join(F.broadcast(file_stats_df), "file_path").withColumns(
            {
                "offset": line_no - F.col("first"),
                "span": F.col("last") - F.col("first") + 1,
            }
        )

    def _in_parts(self, paths: Collection[str], lines_per_part: int) -> DataFrame:
        """Assign each line to a ``file`` and ``part``, repeating the header at the start of every part."""
        num_parts = F.ceil(F.col("line_count") / lines_per_part)
        part_index = F.floor(F.col("offset") / F.col("span") * num_parts)
        part = F.explode(
            F.when(F.col("offset") == 0, F.sequence(F.lit(0), num_parts - 1)).otherwise(
                F.array(part_index)
            )
        )
        return self._measured(paths).select(
            F.sha2("file_path", 256).alias("file"),
            part.alias("part"),
            "offset",
            "line_text",
        )
