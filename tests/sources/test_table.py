import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import day, inject_task_failure, make_df, values
from tillhouse.sources.table import (
    ConcurrentWriteError,
    Table,
    distinct_dates,
    in_date_partitions,
)

SCHEMA = "day date, name string"


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, SCHEMA, [(day_num and day(day_num), name) for day_num, name in pairs]
    )


@pytest.fixture(params=[None, "day"], ids=["flat", "partitioned"])
def table(request, spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, request.param)


@pytest.fixture
def dated(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "dated"), SCHEMA, "day")
    table.replace(rows((1, "a"), (2, "b"), (3, "c"), (None, "d")))
    return table


def test_unwritten_table_reads_empty_with_schema_and_raises_without(spark, table):
    assert table.read().dtypes == [("day", "date"), ("name", "string")]
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, table.folder.path).read()


def test_append_commits_rows_and_manifest_notes_together(table, rows):
    table.append(rows((1, "a")), {"files": ["x"], "owner": "loader"})
    table.append(rows((1, "a"), (None, "b")), {"files": ["x", "y"]})
    table.create()
    assert values(table.read()) == [(None, "b"), (day(1), "a"), (day(1), "a")]
    assert values(table.added_since(1), "name") == ["a", "b"]
    assert table.manifest().notes == {"files": ["x", "y"], "owner": "loader"}


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((1, "old")))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION|TASK_WRITE_FAILED"):
        table.replace(
            inject_task_failure(
                rows((1, "new"), (2, "new"), (3, "bad")), F.col("name") == "bad"
            )
        )
    assert (table.version, values(table.read(), "name")) == (1, ["old"])


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    table.replace(rows((1, "old")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("name", F.lit("new")))
    assert (values(snapshot_df, "name"), values(table.read(), "name")) == (
        ["old"],
        ["new"],
    )


def test_concurrent_write_raises_and_preserves_first_commit(table, rows):
    base_manifest = table.manifest()
    table.append(rows((1, "first")), base=base_manifest)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows((1, "second")), base=base_manifest)
    assert values(table.read(), "name") == ["first"]


def test_staged_rows_are_not_visible_until_committed(table, rows):
    staged = table.stage(rows((1, "a")))
    assert table.has_rows(staged) and table.read().isEmpty()
    assert not table.has_rows(table.stage(rows()))
    table.replace(staged)
    assert values(table.read(), "name") == ["a"]


def test_replace_dates_clears_target_partitions_without_new_rows(dated, rows):
    dated.replace_dates(rows((2, "B"), (4, "E")), {"2026-03-02", "2026-03-04", None})
    assert values(dated.read(), "name") == ["B", "E", "a", "c"]
    assert dated.dates_changed(1, dated.manifest()) == {
        "2026-03-02",
        "2026-03-04",
        None,
    }


def test_replace_dates_rejects_rows_outside_target_partitions(dated, rows):
    with pytest.raises(ValueError, match="2026-03-01"):
        dated.replace_dates(rows((1, "A"), (2, "B")), {"2026-03-02"})
    assert dated.version == 1


def test_read_with_dates_prunes_other_partitions(dated):
    pruned_df = dated.read(dates={"2026-03-02", None})
    assert (values(pruned_df, "name"), len(pruned_df.inputFiles())) == (["b", "d"], 2)


def test_unused_folders_are_listed_but_not_deleted(dated, rows):
    dated.replace_dates(rows((2, "B")), {"2026-03-02"})
    uncommitted = dated.stage(rows((1, "x")))
    assert dated.unused_folders() == [
        uncommitted.name,
        "commit=00000001/day=2026-03-02",
    ]
    assert values(dated.read(dated.manifest(1)), "name") == ["a", "b", "c", "d"]


def test_adopt_reads_external_files_in_place_without_modifying_them(
    spark, tmp_path, rows
):
    source_dir = tmp_path / "export"
    rows((1, "a")).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    table.adopt(str(source_dir))
    assert table.unused_folders() == []
    table.append(rows((2, "b")))
    assert values(table.read(), "name") == ["a", "b"]
    table.replace(rows((3, "c")))
    assert (
        values(table.read(), "name") == ["c"]
        and sorted(source_dir.iterdir()) == original_files
    )


@pytest.mark.parametrize("dates", [set(), {"2026-03-01"}, {None, "2026-03-03"}])
def test_date_filter_and_its_negation_are_complementary(dated, dates):
    date_filter = in_date_partitions("day", dates)
    assert distinct_dates(dated.read().filter(date_filter), "day") == dates
    assert dated.read().filter(~date_filter).count() == 4 - len(dates)


def test_files_are_compressed_with_zstandard(table, rows, tmp_path):
    table.replace(rows((1, "a"), (2, "b")).coalesce(1))
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("part-*.parquet")
    }
    assert codecs == {"ZSTD"} and values(table.read(), "name") == ["a", "b"]
