"""Business rules shared by the marts, streams and reports."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.datasets import PASS
from tillhouse.functions.text import parse_date

STORE_CODE_WIDTH = 3

# Stock status labels and the low-stock threshold (exclusive).
OUT_OF_STOCK = "OUT OF STOCK"
LOW_STOCK = "LOW STOCK"
IN_STOCK = "IN STOCK"
LOW_STOCK_LIMIT = 5


def store_code(store_id: str) -> Column:
    """Build the join key from sales to the store dimension: the ID zero-padded or truncated to three characters."""
    return F.lpad(F.col(store_id).cast("string"), STORE_CODE_WIDTH, "0")


def any_null(*columns: str) -> Column:
    """Check whether any of the given columns is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns))


def passes_checks(*flags: str) -> Column:
    """Check whether a Silver row passed all the given data quality checks."""
    return reduce(and_, (F.col(flag) == PASS for flag in flags))


def has_valid_units() -> Column:
    """Check whether a Silver transaction line has a transaction ID and a valid quantity, regardless of amount."""
    return passes_checks("dq_transaction_id", "dq_quantity")


def is_valid_sale() -> Column:
    """Check whether a Silver transaction line has a valid transaction ID, quantity and amount. Excludes returns."""
    return has_valid_units() & passes_checks("dq_amount")


def total_available() -> Column:
    """Return the sum of on-hand, in-transit and on-order quantities, or null if any of them is null."""
    return F.col("onhand_qty") + F.col("intransit_qty") + F.col("onorder_qty")


def stock_status() -> Column:
    """The status of the stock on hand. Negative stock reads as low and unknown stock as in stock."""
    onhand_qty = F.col("onhand_qty")
    return (
        F.when(onhand_qty == 0, OUT_OF_STOCK)
        .when(onhand_qty < LOW_STOCK_LIMIT, LOW_STOCK)
        .otherwise(IN_STOCK)
    )


def snapshot_date() -> Column:
    """Parse the date from a Bronze row's source path, returning null if the file is not in a daily folder."""
    return parse_date(F.substring("_source_file", 1, 10))
