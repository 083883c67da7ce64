from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.extracts import SCHEMAS
from tests.rows import (
    collect_multiset,
    day,
    make_df,
    primary_run_time,
    values,
    write_file,
)
from tillhouse.sources.landing import LandingArchive, LandingFolder
from tillhouse.sources.layout import classify_files

FILES = {
    "a/plain.csv": ["H1|H2", "1|x", "", "1|x", '"2|3"|\\', "#4", "H1|H2"],
    "a/odd [1] {2} 100%+*.csv": ["h", "é"],
    "a/blanks.csv": ["H", "1", "  ", "\t", "2"],
    "a/empty_header.csv": ["", "1", "2"],
    "b/long.csv": ["H", *map(str, range(1000)), *[" ", "H", ""] * 400],
    "b/header_only.csv": ["H"],
    "b/empty.csv": [],
}
RECORDS = Counter(
    (path, text) for path, lines in FILES.items() for text in lines[1:] if text
)
HEADERS = Counter((path, lines[0]) for path, lines in FILES.items() if lines)


@pytest.fixture
def archive(spark):
    line_rows = [
        (path, 10 + i**2, text)
        for path, lines in FILES.items()
        for i, text in enumerate(lines)
    ]
    return LandingArchive(
        make_df(
            spark,
            SCHEMAS["landing_files"],
            [(path, primary_run_time(2)) for path in FILES],
        ),
        make_df(
            spark,
            SCHEMAS["landing_lines"],
            [*reversed(line_rows), ("unlisted.csv", 1, "H")],
        ),
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Return an on-disk landing folder whose session reads the long file in multiple input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    session.conf.set("spark.sql.files.maxPartitionNum", 2)
    for path, lines in FILES.items():
        write_file(tmp_path, path, lines, primary_run_time(2))
    return LandingFolder(session, str(tmp_path))


@pytest.fixture
def restored_in_parts(archive, tmp_path):
    return archive.restore(str(tmp_path), FILES, lines_per_part=300)


@pytest.mark.parametrize("kind", ["archive", "folder", "restored_in_parts"])
def test_all_landing_sources_return_same_lines(request, kind):
    landing = request.getfixturevalue(kind)
    assert values(landing.files()) == [
        (path, primary_run_time(2)) for path in sorted(FILES)
    ]
    assert collect_multiset(landing.headers(FILES)) == HEADERS
    assert collect_multiset(landing.records(FILES)) == RECORDS
    assert collect_multiset(landing.lines(FILES)) == Counter(
        (path, text) for path, lines in FILES.items() for text in lines
    )
    assert landing.records([]).isEmpty()


def test_large_file_is_read_in_multiple_partitions(folder):
    records_df = folder.records(["b/long.csv"])
    assert (
        records_df.select(F.spark_partition_id()).distinct().count() > 3
        and records_df.sparkSession is folder.spark
    )


def test_restore_preserves_line_order(archive, tmp_path):
    archive.restore(str(tmp_path), FILES)
    assert {
        path: (tmp_path / path).read_text(encoding="utf-8").splitlines()
        for path in FILES
    } == FILES


def test_multipart_file_is_listed_once(spark, restored_in_parts):
    assert LandingFolder(spark, restored_in_parts.folder.path).find(
        r"[ab]/.*"
    ) == sorted(FILES)


def test_find_matches_full_path_and_filters_by_arrival_time(folder):
    assert folder.find(r"a/p.*\.csv", primary_run_time(2)) == ["a/plain.csv"]
    assert (
        folder.find(r"a/p.*\.csv", primary_run_time(1))
        == folder.find("a/plain")
        == folder.find(r"A/.*")
        == []
    )


def test_missing_landing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingFolder(spark, str(tmp_path / "nowhere")).arrivals()


def test_paths_not_matching_naming_convention_are_ignored(spark):
    ignored = ("ignored", None, None)
    expected = {
        "2026-03-02/Store/Store_20260302.csv": ("daily", "Store", day(2)),
        "2026-03-02/Inventory/Inventory_20260302_2.csv": ("daily", "Inventory", day(2)),
        "old/historic_data/2026-02-30/Product_12.csv": ("history", "Product", None),
        "2026-03-02/Store/Store_20260303.csv": ignored,
        "2026-03-02/Store/Store_20260302_copy.csv": ignored,
        "2026-03-02/inventory/inventory_20260302.csv": ignored,
        "2026-03-02/Inventory/Inventory_20260302.csv.tmp": ignored,
        "archive/2026-03-02/Inventory/Inventory_20260302.csv": ignored,
        "historic_data/2026-03-02/Product_old.csv": ignored,
    }
    classified_df = classify_files(
        make_df(spark, "file_path string", [(path,) for path in expected])
    )
    assert {row[0]: row[1:] for row in values(classified_df)} == expected
