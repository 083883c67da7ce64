"""Parsers for raw source text. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AND_PIPE = rf"({_QUOTED}|[^|]*+)\|"

_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Source system timestamp format, e.g. 2025-11-03-14.05.09.120000. Spaces are accepted in place of hyphens.
_SOURCE_TIMESTAMP = (
    r"[0-9]{4}[- ][0-9]{2}[- ][0-9]{2}[- ][0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}"
)
_NOT_YEAR_ZERO = r"(?!0000)"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a pipe-delimited line into unquoted fields. Quoted fields may contain pipes and doubled-quote escapes."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit("|")), F.lit(_FIELD_AND_PIPE), 1)
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, r"\|")
    )


def count_fields(line: Column) -> Column:
    """Count the fields that ``split_fields`` would return, without splitting the line."""
    prefixed = F.concat(F.lit("|"), line)
    stripped = F.when(
        line.contains('"'), F.regexp_replace(prefixed, rf"\|{_QUOTED}(?=\||\z)", "|")
    ).otherwise(prefixed)
    return F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit("|")))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double. The regex rejects special values that a cast accepts, such as NaN."""
    return F.when(full_match(text, _DECIMAL), text.try_cast("double"))


def parse_bigint(text: Column) -> Column:
    """Parse a plain decimal string as a bigint, rounding half away from zero."""
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    return F.when(full_match(text, "-?[0-9]+"), text.try_cast("bigint")).when(
        full_match(text, _DECIMAL), rounded
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(full_match(text, _NOT_YEAR_ZERO + ISO_DATE), text.try_cast("date"))


def parse_source_timestamp(text: Column) -> Column:
    """Parse a valid source system timestamp as ``timestamp_ntz`` with microsecond precision."""
    date_part = F.concat_ws(
        "-", text.substr(1, 4), text.substr(6, 2), text.substr(9, 2)
    )
    time_part = F.concat_ws(
        ":", text.substr(12, 2), text.substr(15, 2), text.substr(18, 9)
    )
    iso_timestamp = F.concat_ws(" ", date_part, time_part)
    return F.when(
        full_match(text, _NOT_YEAR_ZERO + _SOURCE_TIMESTAMP),
        iso_timestamp.try_cast("timestamp_ntz"),
    )


PARSERS = {"bigint": parse_bigint, "double": parse_decimal, "date": parse_date}
