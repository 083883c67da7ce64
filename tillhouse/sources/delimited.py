"""Parse pipe-delimited text into typed rows. A malformed line never fails the rest of its file.

Fields are read as strings and cast afterwards. Spark's typed CSV reader supports only one null token, rejects
fractional values in integer columns, and cannot distinguish a short line, which should load, from a malformed one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.functions.text import PARSERS, split_fields

# Source file format: pipe-delimited, with optional double quotes and three null tokens.
CSV_OPTIONS = {"sep": "|", "quote": '"', "escape": '"'}
NULL_TOKENS = ["", "NULL", "null"]


def build_string_schema(dataset: Dataset) -> str:
    """Build a DDL schema that types each of the dataset's file columns as a string."""
    return ", ".join(f"{name} string" for name in dataset.columns)


def parse_header_names(headers_df: DataFrame) -> DataFrame:
    """Parse each file's header into ``names``, an array of lowercase column names."""
    return headers_df.select(
        "file_path", split_fields(F.lower("line_text")).alias("names")
    )


def parse_fields_by_position(records_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the n-th field of ``line_text`` as the n-th column. Missing fields are null; extra ones are ignored."""
    fields = F.from_csv("line_text", build_string_schema(dataset), CSV_OPTIONS)
    return records_df.withColumn("fields", fields).select(
        *records_df.columns, "fields.*"
    )


def parse_fields_by_header(
    records_df: DataFrame, headers_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Like ``parse_fields_by_position``, but map each column to the first matching name in its file's header."""
    positions = F.transform(
        F.lit(dataset.columns),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    positions_df = parse_header_names(headers_df).select(
        "file_path", positions.alias("places")
    )
    columns = [
        F.get("fields", F.col("places")[index]).alias(name)
        for index, name in enumerate(dataset.columns)
    ]
    # Safe to broadcast: one fixed-size row per file, and the job already holds the file list in memory.
    joined_df = records_df.join(F.broadcast(positions_df), "file_path").withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    return joined_df.select(*records_df.columns, *columns)


def cast_fields(fields_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast the string columns and add ``unreadable_column``: the first numeric or date column that fails to parse."""
    parsed_columns = {
        name: PARSERS[dtype](F.col(name))
        for name, dtype in dataset.types.items()
        if dtype in PARSERS
    }
    not_null_flags = {
        f"_has_{name}": F.col(name).isNotNull() for name in parsed_columns
    }
    typed_df = fields_df.replace(NULL_TOKENS, None, dataset.columns).withColumns(
        parsed_columns | not_null_flags
    )
    invalid_column = F.coalesce(
        *[
            F.when(F.col(f"_has_{name}") & F.col(name).isNull(), name)
            for name in parsed_columns
        ]
    )
    # The explode blocks predicate pushdown on this column, which would otherwise parse every value twice.
    return typed_df.withColumn(
        "unreadable_column", F.explode(F.array(invalid_column))
    ).drop(*not_null_flags)


def select_valid_rows(fields_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the successfully parsed lines as typed dataset rows, each with its ``_source_file``."""
    valid_df = cast_fields(fields_df, dataset).filter(
        F.col("unreadable_column").isNull()
    )
    return valid_df.withColumnRenamed("file_path", "_source_file").selectExpr(
        *dataset.columns, "_source_file"
    )
