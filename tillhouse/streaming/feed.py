"""The change feed of an append-only table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import clone_session
from tillhouse.sources.folder import Folder
from tillhouse.sources.table import COMMIT_COLUMN, Table

# Each micro-batch commits one state store per shuffle partition. Per-file or per-load aggregates need very few.
_STREAM_SHUFFLE_CONF = {"spark.sql.shuffle.partitions": 8}


class ChangeFeed:
    """A single consumer's feed of the rows appended to ``table``, with its offset stored under ``path``.

    Rows are read by a file stream over the table's commits. Commits are atomic, so a batch always contains
    complete loads. The checkpoint advances only after the consumer returns and failed batches are replayed
    (at-least-once delivery), so consumers must be idempotent. If the table is reloaded, the feed restarts
    from the reloaded rows.
    """

    def __init__(self, table: Table, path: str):
        self.table = table
        self._state = Folder(table.spark, path)

    @property
    def position(self) -> int:
        """The table version up to which all rows have been consumed or skipped."""
        return max(self._last("reset"), self._last("consumed"))

    def pending(self) -> DataFrame:
        """Return the unconsumed rows without advancing the offset."""
        return self.table.added_since(self.position)

    def has_data(self) -> bool:
        return self.table.version > self.position and not self.pending().isEmpty()

    def reset(self, version: int | None = None) -> None:
        """Skip the backlog up to a table version, by default the latest. The table is not modified."""
        self._state.make(f"reset/{self.table.version if version is None else version}")

    def drain(
        self,
        process_batch: Callable[[DataFrame, str], object],
        aggregate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> bool:
        """Process all pending commits and stop. Return whether there were any; if not, no stream is started.

        ``process_batch`` receives each batch and an ID that is stable across replays. With ``aggregate``, the
        stream runs that stateful aggregation in update mode, so each batch contains only the changed groups.
        """
        head = self.table.manifest()
        start_version = max(self._last("reset"), head.replaced_through)
        if head.version <= max(start_version, self.position):
            return False
        spark = (
            clone_session(self.table.spark, _STREAM_SHUFFLE_CONF)
            if aggregate
            else self.table.spark
        )
        commits_df = spark.readStream.schema(
            f"{head.schema}, {COMMIT_COLUMN} bigint"
        ).parquet(self.table.folder.path)
        appended_df = commits_df.filter(F.col(COMMIT_COLUMN) > start_version).drop(
            COMMIT_COLUMN
        )
        writer = (
            aggregate(appended_df).writeStream.outputMode("update")
            if aggregate
            else appended_df.writeStream
        )
        query = (
            writer.foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    batch_df, f"{start_version}/{batch_id}"
                )
            )
            .option(
                "checkpointLocation", f"{self._state.path}/checkpoint/{start_version}"
            )
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self._state.make(f"consumed/{head.version}")
        return True

    def _last(self, marker: str) -> int:
        return max(map(int, self._state.names(marker)), default=0)
