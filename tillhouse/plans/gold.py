"""Gold layer: build the mart tables and keep them in sync with Silver."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    fits_broadcast,
)
from tillhouse.plans.marts import DimensionLookup, Mart
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.table import (
    PartitionDates,
    Manifest,
    StagedWrite,
    Table,
    distinct_dates,
    in_date_partitions,
)
from tillhouse.warehouse import Warehouse

# Key in the manifest notes that records the version of each source table a mart was built from.
_SOURCE_VERSIONS_KEY = "built_from"
# Approximate number of dates sampled across the history to estimate whether a dimension change affects most dates.
NUM_SAMPLED_DATES = 6
# Marts are built concurrently, so an unfiltered dimension may use only half the broadcast limit.
_WHOLE_DIMENSION_BYTES = BROADCAST_LIMIT_BYTES // 2


def get_gold_table(warehouse: Warehouse, mart: Mart) -> Table:
    return warehouse.table(
        f"gold/{mart.name}",
        date_column=mart.fact.date_column if mart.partitioned else None,
    )


def broadcast_small_dimensions(
    mart: Mart,
    fact_df: DataFrame,
    dimension_dfs: Sequence[DataFrame],
    cache_fn: Callable[[DataFrame], DataFrame],
) -> tuple[list[DataFrame], bool]:
    """Return the mart's dimensions, with a broadcast hint on those small enough, and whether all of them are.

    Large dimensions are first filtered to the keys present in ``fact_df``. ``cache_fn`` avoids recomputing a
    dimension after its size is measured.
    """

    def prepare_dimension(
        lookup: DimensionLookup, df: DataFrame
    ) -> tuple[DataFrame, bool]:
        df = cache_fn(df)
        if fits_broadcast(df, _WHOLE_DIMENSION_BYTES):
            return df, True
        df = cache_fn(lookup.named_by(fact_df, df))
        return df, fits_broadcast(df)

    prepared = run_concurrently(
        fact_df.sparkSession,
        [
            partial(prepare_dimension, *pair)
            for pair in zip(mart.lookups, dimension_dfs)
        ],
    )
    return [F.broadcast(df) if fits else df for df, fits in prepared], all(
        fits for _, fits in prepared
    )


def stage_mart(
    target: Table, mart: Mart, fact_df: DataFrame, dimension_dfs: Sequence[DataFrame]
) -> StagedWrite:
    """Build a mart and stage its files without committing them.

    A row-level mart is much wider than its facts, so ``fact_df`` must already be clustered by date (a few dates per
    task). No shuffle is then needed if all dimensions can be broadcast. Larger dimensions use a shuffle join, where
    Spark splits skewed keys. A partitioned aggregate mart uses one shuffle for both aggregation and file layout.
    """
    lookup_dfs = [
        dimension_df.select(*lookup.columns)
        for lookup, dimension_df in zip(mart.lookups, dimension_dfs)
    ]
    if not mart.partitioned:
        return target.stage(mart.build(fact_df, *lookup_dfs))
    with ExitStack() as stack:
        lookup_dfs, all_broadcast = broadcast_small_dimensions(
            mart, fact_df, lookup_dfs, lambda df: stack.enter_context(cached(df))
        )
        grain = [
            mart.fact.date_column,
            *[lookup.fact_column for lookup in mart.lookups],
        ]
        clustered_df = (
            fact_df.repartitionByRange(*grain) if mart.aggregates else fact_df
        )
        return target.stage(
            mart.build(clustered_df, *lookup_dfs), clustered=all_broadcast
        )


class MartJob:
    """A single update of a mart table, with source table versions pinned when the job is created.

    Reads from Silver and writes to the mart's Gold table, unless overridden by ``fact_table`` or ``target``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        mart: Mart,
        fact_table: Table | None = None,
        target: Table | None = None,
    ):
        self.mart = mart
        self.target = target or get_gold_table(warehouse, mart)
        self._base = self.target.manifest()
        self._facts = fact_table or warehouse.silver(mart.fact)
        self._dimensions = {
            lookup: warehouse.silver(lookup.dimension) for lookup in mart.lookups
        }
        self._heads = {
            table: table.manifest()
            for table in (self._facts, *self._dimensions.values())
        }
        self._versions = {
            table.folder.path: manifest.version
            for table, manifest in self._heads.items()
        }

    def rebuild(self) -> None:
        """Recompute and overwrite the entire mart."""
        self.target.replace(
            self._stage(), {_SOURCE_VERSIONS_KEY: self._versions}, self._base
        )

    def refresh(self, search_all: bool = False) -> None:
        """Refresh the mart incrementally, producing the same result as ``rebuild``.

        Recomputes only the dates whose facts, or the store or product attributes of those facts, changed since the
        last build. Falls back to a full rebuild if there is no usable previous build. If attribute changes affect
        most dates, all dates are recomputed, since finding the few unaffected ones would cost more than it saves.
        Set ``search_all`` to check every date anyway and leave the unaffected ones untouched.
        """
        previous_versions = self._base.notes.get(_SOURCE_VERSIONS_KEY, {})
        if not self._can_start_from(previous_versions):
            self.rebuild()
        elif previous_versions != self._versions:
            manifest = self._heads[self._facts]
            changed_dates = self._facts.dates_changed(
                previous_versions[self._facts.folder.path], manifest
            )
            self._restate(
                changed_dates
                | self._dates_described_differently(
                    previous_versions, manifest.dates - changed_dates, search_all
                )
            )

    def _can_start_from(self, previous_versions: dict[str, int]) -> bool:
        same_tables = previous_versions.keys() == self._versions.keys()
        return same_tables and all(
            table.has_version(previous_versions[table.folder.path])
            for table in self._heads
        )

    def _restate(self, dates: PartitionDates) -> None:
        notes = {_SOURCE_VERSIONS_KEY: self._versions}
        if not dates:
            self.target.annotate(notes, self._base)
        elif self.target.date_column:
            self.target.replace_dates(self._stage(dates), dates, notes, self._base)
        else:
            unchanged_df = self.target.read(self._base).filter(
                ~in_date_partitions(self._facts.date_column, dates)
            )
            recomputed_df = self.mart.build(
                self._read(self._facts, dates),
                *map(self._read, self._dimensions.values()),
            )
            self.target.replace(
                unchanged_df.unionByName(recomputed_df).hint("rebalance"),
                notes,
                self._base,
            )

    def _dates_described_differently(
        self, previous_versions: dict[str, int], dates: set, search_all: bool
    ) -> set:
        """Return the ``dates`` affected by dimension changes, or all of them if most sampled dates are affected."""
        with ExitStack() as stack:
            changed_keys = {}
            for lookup, table in self._dimensions.items():
                previous_manifest = table.manifest(previous_versions[table.folder.path])
                if dates and previous_manifest.version != self._heads[table].version:
                    keys_df = stack.enter_context(
                        cached(
                            lookup.changed_keys(
                                table.read(previous_manifest), self._read(table)
                            )
                        )
                    )
                    if not keys_df.isEmpty():
                        changed_keys[lookup] = broadcast_if_small(keys_df)
            sampled_dates = (
                dates
                if search_all
                else set(
                    sorted(dates, key=str)[:: max(len(dates) // NUM_SAMPLED_DATES, 1)]
                )
            )
            affected_dates = self._dates_showing(changed_keys, sampled_dates)
            if sampled_dates != dates and 2 * len(affected_dates) > len(sampled_dates):
                return dates
            return affected_dates | self._dates_showing(
                changed_keys, dates - sampled_dates
            )

    def _dates_showing(
        self, changed_keys: Mapping[DimensionLookup, DataFrame], dates: PartitionDates
    ) -> set[str | None]:
        """Return the ``dates`` whose facts reference any changed dimension key, scanning the key columns once."""
        if not changed_keys or not dates:
            return set()
        fact_df = self._read(self._facts, dates)
        flag_columns = [f"_{lookup.dimension.name}_changed" for lookup in changed_keys]
        for flag_column, (lookup, keys_df) in zip(flag_columns, changed_keys.items()):
            fact_df = lookup.join(fact_df, keys_df.withColumn(flag_column, F.lit(True)))
        return distinct_dates(
            fact_df.filter(F.coalesce(*flag_columns) & self.mart.takes()),
            self._facts.date_column,
        )

    def _stage(self, dates: PartitionDates | None = None) -> StagedWrite:
        dimension_dfs = [self._read(table) for table in self._dimensions.values()]
        return stage_mart(
            self.target, self.mart, self._read(self._facts, dates), dimension_dfs
        )

    def _read(self, table: Table, dates: PartitionDates | None = None) -> DataFrame:
        return table.read(self._heads[table], dates)
