"""Path conventions that map landing files to datasets and load types."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, DIMENSIONS, FACTS, Dataset
from tillhouse.functions.text import ISO_DATE, full_match, parse_date

DAILY = "daily"
HISTORY = "history"
IGNORED = "ignored"


def daily_path(dataset: Dataset, day: date) -> str:
    """Return the expected path of the regular daily file. Dimensions are read only from this path."""
    return f"{day:%Y-%m-%d}/{dataset.label}/{dataset.label}_{day:%Y%m%d}.csv"


def daily_pattern(dataset: Dataset) -> str:
    """Return a regex for the dataset's daily files. Facts load every match, including extra files for the same day."""
    return rf"20[0-9][0-9]-.*/{dataset.label}/{dataset.label}_.*\.csv"


def history_pattern(dataset: Dataset) -> str:
    """Return a regex for the numbered files of the history export."""
    return rf".*historic_data/{ISO_DATE}/{dataset.label}_[0-9]+\.csv"


def classify_files(files_df: DataFrame) -> DataFrame:
    """Add ``layout``, ``dataset`` and ``file_date`` columns derived from ``file_path``."""
    path = F.col("file_path")
    file_date = parse_date(F.regexp_extract(path, ISO_DATE, 0))

    def is_snapshot(dimension: Dataset) -> Column:
        folder = file_date.cast("string")
        file_name = F.concat(
            F.lit(f"{dimension.label}_"), F.replace(folder, F.lit("-")), F.lit(".csv")
        )
        return path == F.concat(folder, F.lit(f"/{dimension.label}/"), file_name)

    history_label = F.coalesce(
        *[
            F.when(full_match(path, history_pattern(dataset)), dataset.label)
            for dataset in DATASETS
        ]
    )
    daily_label = F.coalesce(
        *[F.when(full_match(path, daily_pattern(fact)), fact.label) for fact in FACTS],
        *[F.when(is_snapshot(dimension), dimension.label) for dimension in DIMENSIONS],
    )
    dataset_label = F.coalesce(history_label, daily_label)
    return files_df.withColumns(
        {
            "layout": F.when(history_label.isNotNull(), HISTORY)
            .when(daily_label.isNotNull(), DAILY)
            .otherwise(IGNORED),
            "dataset": dataset_label,
            "file_date": F.when(dataset_label.isNotNull(), file_date),
        }
    )
