"""Schemas, natural keys and data quality checks for the four source datasets."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS, FAIL = "PASS", "FAIL"
LINEAGE_SCHEMA = "_source_file string, _loaded_at timestamp_ntz"
SOURCE_TIMESTAMPS = ("created_timestamp", "updated_timestamp")

# An inventory position is one SKU in one store on one sales channel: the grain of the daily stock count.
POSITION_KEY = ("channel_id", "sku_id", "store_id")
# Join key from a sale to the inventory of its fulfilling store, which is identified by store code.
FULFILMENT_KEY = ["sku_id", "fulfilling_code", "channel_id"]


@dataclass(frozen=True)
class QualityCheck:
    """A data quality rule on one column. Silver stores the result in the column named by ``flag``."""

    flag: str
    column: str
    allow_null: bool = False
    allow_negative: bool = True

    def fails(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate the rule."""
        value = F.col(self.column)
        if self.allow_negative:
            return F.lit(False) if self.allow_null else value.isNull()
        return (
            value.isNotNull() & (value < 0)
            if self.allow_null
            else value.isNull() | (value < 0)
        )

    def outcome(self) -> Column:
        return F.when(self.fails(), FAIL).otherwise(PASS)


@dataclass(frozen=True)
class Dataset:
    """A source dataset. Facts have a ``date_column`` and load incrementally; dimensions arrive as snapshots."""

    name: str
    file_schema: str
    key: tuple[str, ...]
    checks: tuple[QualityCheck, ...]
    date_column: str | None = None

    @property
    def label(self) -> str:
        """The dataset name as it appears in file paths."""
        return self.name.capitalize()

    @cached_property
    def types(self) -> dict[str, str]:
        """The Spark type of each file column, in file order."""
        return dict(field.split() for field in self.file_schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def flags(self) -> list[str]:
        return [check.flag for check in self.checks]

    @property
    def timestamp_columns(self) -> list[str]:
        return [name for name in SOURCE_TIMESTAMPS if name in self.types]

    @property
    def bronze_schema(self) -> str:
        return f"{self.file_schema}, {LINEAGE_SCHEMA}"

    @property
    def silver_schema(self) -> str:
        column_types = self.types | dict.fromkeys(
            self.timestamp_columns, "timestamp_ntz"
        )
        fields = [f"{name} {data_type}" for name, data_type in column_types.items()]
        flag_fields = [f"{flag} string" for flag in self.flags]
        return ", ".join(
            [*fields, LINEAGE_SCHEMA, *flag_fields, "_staged_at timestamp_ntz"]
        )

    @property
    def precedence(self) -> list[str]:
        """The sort columns for deduplication: latest load first, then deterministic tie-breakers."""
        return ["_loaded_at", "_source_file", *self.columns]

    def precedence_for(self, columns: Iterable[str]) -> list[str]:
        """Return the prefix of ``precedence`` needed to deduplicate the given Silver columns deterministically.

        Duplicates that tie on this prefix have the same values in all requested columns, so any of them can be
        kept, and the remaining columns do not need to be read, sorted or shuffled.
        """
        flag_to_column = {check.flag: check.column for check in self.checks}
        required_columns = {flag_to_column.get(name, name) for name in columns} - set(
            self.key
        )
        return self.precedence[
            : 1 + max(map(self.precedence.index, required_columns), default=0)
        ]


# The schemas below are the source system's file layouts. Files are read by position, so order matters.

TRANSACTIONS = Dataset(
    name="transactions",
    file_schema="""
        channel_id string, channel_desc string, transaction_id string, transaction_date date,
        transaction_type string, line_id bigint, sku_id string, store_id_origin string,
        store_id_fullfilled string, order_fulfillment_method string, quantity_sold bigint,
        current_msrp double, unit_retail_price double, discount_amount double, unit_net_selling_price double,
        total_extended_line_amount double, unit_cost double, total_cost double, price_status string,
        clearance_indicator string, launch_date date, launch_price double,
        created_timestamp string, updated_timestamp string
    """,
    key=("transaction_id", "line_id"),
    checks=(
        QualityCheck("dq_transaction_id", "transaction_id"),
        QualityCheck("dq_sku_id", "sku_id"),
        QualityCheck("dq_store_id", "store_id_origin"),
        QualityCheck("dq_quantity", "quantity_sold", allow_negative=False),
        QualityCheck("dq_amount", "total_extended_line_amount", allow_negative=False),
    ),
    date_column="transaction_date",
)

INVENTORY = Dataset(
    name="inventory",
    file_schema="""
        channel_id string, channel_desc string, sku_id string, store_id bigint, inventory_date date,
        onhand_qty bigint, intransit_qty bigint, onorder_qty bigint, receipts_qty bigint, drop_ship_qty bigint
    """,
    key=(*POSITION_KEY, "inventory_date"),
    checks=(
        QualityCheck("dq_sku_id", "sku_id"),
        QualityCheck("dq_store_id", "store_id"),
        QualityCheck("dq_inventory_date", "inventory_date"),
        QualityCheck(
            "dq_onhand_qty", "onhand_qty", allow_null=True, allow_negative=False
        ),
    ),
    date_column="inventory_date",
)

PRODUCT = Dataset(
    name="product",
    file_schema="""
        division_code string, division_desc string, department_code string, department_desc string,
        class_code string, class_desc string, subclass_code string, subclass_desc string,
        vendor_id string, vendor_name string, style_id string, style_desc string,
        color_id string, color_desc string, color_family_desc string, size string, sku_id string,
        product_status string, unit_retail_price double, unit_launch_price double, current_msrp double,
        unit_cost double, launch_date date, season_code string, season_code_desc string, fashion_grade string,
        ean string, carryover string, collection string, price_status string, exit_date date, brand string,
        material string, product_life_cycle string, created_timestamp string, updated_timestamp string
    """,
    key=("sku_id",),
    checks=(
        QualityCheck("dq_sku_id", "sku_id"),
        QualityCheck("dq_product_status", "product_status"),
        QualityCheck("dq_price", "unit_retail_price", allow_negative=False),
    ),
)

STORE = Dataset(
    name="store",
    file_schema="""
        channel_desc string, channel_id string, store_id bigint, store_name string, store_status string,
        store_open_date date, store_close_date date, store_type string, longitude double, latitude double,
        country string, district string, region string, city string, state string, zipcode string,
        location_type string, climate string, total_store_area bigint, store_selling_area bigint,
        traffic bigint, like_store_id string, store_tier_grade string, comp_date date, comp_status string,
        perimeter string, created_timestamp string, updated_timestamp string
    """,
    key=("store_id",),
    checks=(
        QualityCheck("dq_store_id", "store_id"),
        QualityCheck("dq_store_name", "store_name"),
        QualityCheck("dq_store_status", "store_status"),
        QualityCheck("dq_open_date", "store_open_date"),
    ),
)

FACTS = (TRANSACTIONS, INVENTORY)
DIMENSIONS = (PRODUCT, STORE)
DATASETS = FACTS + DIMENSIONS

# Source system values for store status, the like-for-like perimeter and active product status.
STORE_OPEN, STORE_CLOSED = "Aperto", "Chiuso"
LIKE_FOR_LIKE = "LFL"
PRODUCT_ACTIVE = "ACTIVE"

RUN_LOG_SCHEMA = """
    run_id bigint, run_timestamp timestamp_ntz, run_type string, status string, transactions_rows bigint,
    inventory_rows bigint, product_rows bigint, store_rows bigint, error_message string
"""

TASK_RUNS_SCHEMA = """
    task_name string, task_state string, scheduled_time timestamp_ntz, completed_time timestamp_ntz,
    error_message string
"""
