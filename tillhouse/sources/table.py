"""Versioned Parquet tables with atomic commits.

Spark cannot atomically overwrite a Parquet table or several of its partitions. Each write therefore goes to a
hidden staging folder along with a manifest listing the folders of the new version, and a single rename to
``commit=<version>`` publishes both. Committed data is never modified or deleted, so a failure at any point leaves
the latest version intact and concurrent readers are unaffected.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.combine import union_all
from tillhouse.sources.folder import Folder

COMMIT_COLUMN = "commit"
_STAGING_PREFIX = "_staging-"
_MANIFEST_FILE = "_manifest.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Superseded versions stay on disk, so every partition rewrite adds to storage usage.
_COMPRESSION = "zstd"

# Partitions are identified by ISO date; None is the partition for rows with a null date.
PartitionDates = Collection[str | None]


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after this one read it. The job is safe to retry."""


@dataclass(frozen=True)
class Manifest:
    """A single table version. ``notes`` holds job metadata that is committed together with the data."""

    version: int
    schema: str | None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    @property
    def dates(self) -> set[str | None]:
        """The partition dates of a date-partitioned table."""
        return set(map(_parse_partition_date, self.folders))

    @property
    def replaced_through(self) -> int:
        """The version through which all commits are superseded; zero if the first commit is still referenced."""
        commit_versions = [
            _parse_commit_version(name)
            for name in self.folders
            if _is_commit_folder(name)
        ]
        return min(commit_versions, default=self.version + 1) - 1


@dataclass(frozen=True)
class StagedWrite:
    """Data written to the hidden staging folder ``name`` but not yet committed."""

    name: str
    schema: str
    subfolders: list[str] = field(default_factory=list)


class Table:
    """A stored table, optionally partitioned by ``date_column`` and sorted within partitions by ``sorted_by``.

    With a declared ``schema``, it reads as empty until the first write. Read-modify-write jobs pass the manifest
    they read as ``base`` for optimistic concurrency control, so they fail instead of overwriting a concurrent commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        date_column: str | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.date_column = date_column
        self._declared_schema = schema
        self._sorted_by = sorted_by

    @property
    def version(self) -> int:
        """The latest commit version, or zero if there are no commits."""
        return max(
            map(_parse_commit_version, filter(_is_commit_folder, self.folder.names())),
            default=0,
        )

    def has_version(self, version: int) -> bool:
        """Return whether a version is still available. A retention policy may have removed its folder."""
        return version == 0 or self.folder.exists(
            f"{_commit_folder(version)}/{_MANIFEST_FILE}"
        )

    def manifest(self, version: int | None = None) -> Manifest:
        version = self.version if version is None else version
        if version == 0:
            return Manifest(0, self._declared_schema)
        return Manifest(
            **json.loads(
                self.folder.read_text(f"{_commit_folder(version)}/{_MANIFEST_FILE}")
            )
        )

    def read(
        self, manifest: Manifest | None = None, dates: PartitionDates | None = None
    ) -> DataFrame:
        """Read a version, by default the latest. With ``dates``, other partitions are pruned before file listing."""
        manifest = manifest or self.manifest()
        return self._scan(
            manifest,
            [
                name
                for name in manifest.folders
                if dates is None or _parse_partition_date(name) in dates
            ],
        )

    def size(self) -> int:
        """Return the size in bytes of the latest version, including both managed and external files."""
        names = self.manifest().folders
        return sum(
            (
                self.folder.size(name)
                if _is_commit_folder(name)
                else Folder(self.spark, name).size("")
            )
            for name in names
        )

    def added_since(self, version: int) -> DataFrame:
        """Return the rows written after ``version`` that are still in the table."""
        head = self.manifest()
        return self._scan(
            head,
            [
                name
                for name in head.folders
                if _is_commit_folder(name) and _parse_commit_version(name) > version
            ],
        )

    def dates_changed(self, since: int, until: Manifest) -> set[str | None]:
        """Return the dates of the partitions written or removed between two versions."""
        return {
            _parse_partition_date(name)
            for name in set(self.manifest(since).folders) ^ set(until.folders)
        }

    def unused_folders(self) -> list[str]:
        """List the superseded and uncommitted folders that the latest version does not need. Nothing is deleted."""
        head = self.manifest()
        live_commits = {name.partition("/")[0] for name in head.folders} | {
            _commit_folder(head.version)
        }
        unreferenced = {
            name
            for name in self.folder.names()
            if _is_commit_folder(name) or name.startswith(_STAGING_PREFIX)
        } - live_commits
        partitions = {
            name
            for name in self.folder.glob(f"{COMMIT_COLUMN}=*/*=*")
            if name.partition("/")[0] in live_commits
        }
        return sorted(unreferenced | (partitions - set(head.folders)))

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not already exist."""
        head = self.manifest()
        if head.version == 0:
            self._publish(head, StagedWrite(_staging_name(), head.schema), [], {})

    def adopt(self, parquet_path: str, notes: dict | None = None) -> None:
        """Register external Parquet data as the table's contents. The data is never copied or modified."""
        head = self.manifest()
        self._publish(
            head,
            StagedWrite(_staging_name(), head.schema),
            [Folder(self.spark, parquet_path).path],
            notes or {},
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by date, so a small partition goes to one task and a large one is split across several."""
        return df.hint("rebalance", self.date_column)

    def stage(self, df: DataFrame, clustered: bool = False) -> StagedWrite:
        """Write ``df`` to a hidden staging folder. Set ``clustered`` if each task already holds only a few dates."""
        name = _staging_name()
        schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        if self.date_column is None:
            df.write.parquet(f"{self.folder.path}/{name}", compression=_COMPRESSION)
            return StagedWrite(name, schema, [""])
        clustered_df = df if clustered else self.cluster(df)
        if self._sorted_by:
            clustered_df = clustered_df.sortWithinPartitions(
                *dict.fromkeys([self.date_column, *self._sorted_by])
            )
        clustered_df.write.partitionBy(self.date_column).parquet(
            f"{self.folder.path}/{name}", compression=_COMPRESSION
        )
        partitions = [
            entry
            for entry in self.folder.names(name)
            if entry.startswith(f"{self.date_column}=")
        ]
        return StagedWrite(name, schema, [f"/{partition}" for partition in partitions])

    def has_rows(self, staged: StagedWrite) -> bool:
        if self.date_column is not None:
            return bool(staged.subfolders)
        files = [
            f"{self.folder.path}/{name}"
            for name in self.folder.glob(f"{staged.name}/part-*")
        ]
        return not self.spark.read.schema(staged.schema).parquet(*files).isEmpty()

    def append(
        self,
        data: DataFrame | StagedWrite,
        notes: dict | None = None,
        base: Manifest | None = None,
    ) -> None:
        """Append rows and merge ``notes`` into the existing notes."""
        base = base or self.manifest()
        self._publish(base, data, base.folders, base.notes | (notes or {}))

    def annotate(self, notes: dict, base: Manifest) -> None:
        """Merge ``notes`` into the existing notes in a metadata-only commit."""
        self._publish(
            base,
            StagedWrite(_staging_name(), base.schema),
            base.folders,
            base.notes | notes,
        )

    def replace(
        self,
        data: DataFrame | StagedWrite,
        notes: dict | None = None,
        base: Manifest | None = None,
    ) -> None:
        """Overwrite all rows and notes."""
        self._publish(base or self.manifest(), data, [], notes or {})

    def replace_dates(
        self,
        data: DataFrame | StagedWrite,
        dates: PartitionDates,
        notes: dict | None = None,
        base: Manifest | None = None,
    ) -> None:
        """Overwrite the given partitions, which must cover all of ``data``. Any that receive no rows are dropped."""
        base = base or self.manifest()
        staged = self._staged(data)
        if unexpected_dates := set(map(_parse_partition_date, staged.subfolders)) - set(
            dates
        ):
            raise ValueError(
                f"Rows of {unexpected_dates} would be added beside the stored ones instead of replacing them"
            )
        retained_folders = [
            name for name in base.folders if _parse_partition_date(name) not in dates
        ]
        self._publish(base, staged, retained_folders, base.notes | (notes or {}))

    def _staged(self, data: DataFrame | StagedWrite) -> StagedWrite:
        return data if isinstance(data, StagedWrite) else self.stage(data)

    def _scan(self, manifest: Manifest, folders: list[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.folder.path}")
        managed_paths = [
            f"{self.folder.path}/{name}" for name in folders if _is_commit_folder(name)
        ]
        external_paths = [name for name in folders if not _is_commit_folder(name)]
        scans = []
        if managed_paths:
            reader = self.spark.read.schema(manifest.schema).option(
                "basePath", self.folder.path
            )
            scans.append(
                reader.parquet(*managed_paths).selectExpr(
                    *StructType.fromDDL(manifest.schema).names
                )
            )
        if external_paths or not managed_paths:
            scans.append(
                self.spark.read.schema(manifest.schema).parquet(*external_paths)
            )
        return union_all(scans)

    def _publish(
        self,
        base: Manifest,
        data: DataFrame | StagedWrite,
        retained_folders: list[str],
        notes: dict,
    ) -> None:
        staged = self._staged(data)
        commit = _commit_folder(base.version + 1)
        manifest = Manifest(
            base.version + 1,
            staged.schema,
            retained_folders + [commit + sub for sub in staged.subfolders],
            notes,
        )
        self.folder.write_text(
            f"{staged.name}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )
        try:
            self.folder.rename(staged.name, commit)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder.path} is no longer at version {base.version}"
            ) from error


def distinct_dates(df: DataFrame, date_column: str) -> set[str | None]:
    """Collect the distinct partition dates in ``df``. The result is bounded by the date range, not the row count."""
    return {
        row[0]
        for row in df.select(date_column)
        .distinct()
        .select(F.col(date_column).cast("string"))
        .collect()
    }


def in_date_partitions(date_column: str, dates: PartitionDates) -> Column:
    """Return a predicate that matches rows in the given partitions and never evaluates to null."""
    partition_date = F.col(date_column)
    in_dates = partition_date.isin(
        [date.fromisoformat(iso_date) for iso_date in dates if iso_date is not None]
    )
    return (
        in_dates | partition_date.isNull()
        if None in dates
        else in_dates & partition_date.isNotNull()
    )


def _staging_name() -> str:
    return _STAGING_PREFIX + uuid.uuid4().hex


def _commit_folder(version: int) -> str:
    return f"{COMMIT_COLUMN}={version:08d}"


def _is_commit_folder(folder: str) -> bool:
    return folder.startswith(f"{COMMIT_COLUMN}=")


def _parse_commit_version(folder: str) -> int:
    return int(folder.removeprefix(f"{COMMIT_COLUMN}=").partition("/")[0])


def _parse_partition_date(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value
