"""Declared description of the warehouse tables.

Every table is described once here: its columns and types, its key, the
columns that may never be null, the references it makes to other tables and
the value rules it must obey.  Loading, validation, change handling and the
data quality checks are all driven from this description.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Quantities, stored totals and unit weights are exact decimals.
QTY = "DECIMAL(18,3)"

# Units of measure an item may be stocked in.
STOCK_UNITS = ("PCS", "KG", "MTR", "LTR", "BOX")
# Movement types: receipt into stock, transfer between bins, shipment out.
MOVEMENT_TYPES = ("IN", "OUT", "MOVE")
# Values an active flag may take (1 = active, 0 = soft-deleted).
FLAG_VALUES = (0, 1)
# Default unit for a new item whose unit was omitted.
DEFAULT_STOCK_UM = "PCS"
# Shortest acceptable contact phone number, in characters.
MIN_PHONE_LENGTH = 10


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child points at ``parent.id``."""

    column: str
    parent: str


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    unique_name: bool = False
    has_flag: bool = False
    lookup: tuple[str, ...] = field(default=())

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


CUSTOMERS = Table(
    "customers",
    (
        ("id", "BIGINT"),
        ("name", "STRING"),
        ("contact_first_name", "STRING"),
        ("contact_last_name", "STRING"),
        ("contact_phone_number", "STRING"),
        ("address", "STRING"),
        ("create_date", "TIMESTAMP_NTZ"),
        ("active_flag", "INT"),
    ),
    key=("id",),
    required=("name", "contact_phone_number", "address", "create_date", "active_flag"),
    unique_name=True,
    has_flag=True,
    lookup=("name",),
)

EMPLOYEES = Table(
    "employees",
    (
        ("id", "BIGINT"),
        ("first_name", "STRING"),
        ("last_name", "STRING"),
        ("job_title", "STRING"),
        ("create_date", "TIMESTAMP_NTZ"),
        ("active_flag", "INT"),
    ),
    key=("id",),
    required=("first_name", "last_name", "job_title", "create_date", "active_flag"),
    has_flag=True,
    lookup=("last_name", "first_name"),
)

LOCATIONS = Table(
    "locations",
    (
        ("id", "BIGINT"),
        ("name", "STRING"),
        ("description", "STRING"),
        ("create_date", "TIMESTAMP_NTZ"),
        ("active_flag", "INT"),
    ),
    key=("id",),
    required=("name", "create_date", "active_flag"),
    unique_name=True,
    has_flag=True,
    lookup=("name",),
)

GOODS = Table(
    "goods",
    (
        ("id", "BIGINT"),
        ("customer_id", "BIGINT"),
        ("name", "STRING"),
        ("description", "STRING"),
        ("total_quantity", QTY),
        ("stock_um", "STRING"),
        ("weight", QTY),
        ("create_date", "TIMESTAMP_NTZ"),
        ("modify_date", "TIMESTAMP_NTZ"),
        ("active_flag", "INT"),
    ),
    key=("id",),
    required=(
        "customer_id",
        "name",
        "total_quantity",
        "stock_um",
        "weight",
        "create_date",
        "modify_date",
        "active_flag",
    ),
    references=(Reference("customer_id", "customers"),),
    unique_name=True,
    has_flag=True,
    lookup=("name",),
)

GOODS_LOCATIONS = Table(
    "goods_locations",
    (("location_id", "BIGINT"), ("goods_id", "BIGINT"), ("quantity", QTY)),
    key=("location_id", "goods_id"),
    required=("location_id", "goods_id", "quantity"),
    references=(Reference("location_id", "locations"), Reference("goods_id", "goods")),
)

GOODS_RECEIPTS = Table(
    "goods_receipts",
    (
        ("id", "BIGINT"),
        ("customer_id", "BIGINT"),
        ("inspector_id", "BIGINT"),
        ("pallet_count", "BIGINT"),
        ("receive_date", "TIMESTAMP_NTZ"),
        ("comment", "STRING"),
    ),
    key=("id",),
    required=("customer_id", "inspector_id", "pallet_count", "receive_date"),
    references=(Reference("customer_id", "customers"), Reference("inspector_id", "employees")),
)

PACKING_LISTS = Table(
    "packing_lists",
    (
        ("id", "BIGINT"),
        ("customer_id", "BIGINT"),
        ("pallet_count", "BIGINT"),
        ("ship_date", "TIMESTAMP_NTZ"),
        ("comment", "STRING"),
    ),
    key=("id",),
    required=("customer_id", "pallet_count", "ship_date"),
    references=(Reference("customer_id", "customers"),),
)

INVENTORY_TRANSACTIONS = Table(
    "inventory_transactions",
    (
        ("id", "BIGINT"),
        ("type", "STRING"),
        ("goods_receipt_id", "BIGINT"),
        ("packing_list_id", "BIGINT"),
        ("goods_id", "BIGINT"),
        ("employee_id", "BIGINT"),
        ("from_location_id", "BIGINT"),
        ("to_location_id", "BIGINT"),
        ("quantity", QTY),
        ("comment", "STRING"),
        ("transaction_datetime", "TIMESTAMP_NTZ"),
    ),
    key=("id",),
    required=("type", "goods_id", "employee_id", "quantity", "transaction_datetime"),
    references=(
        Reference("goods_receipt_id", "goods_receipts"),
        Reference("packing_list_id", "packing_lists"),
        Reference("goods_id", "goods"),
        Reference("employee_id", "employees"),
        Reference("from_location_id", "locations"),
        Reference("to_location_id", "locations"),
    ),
)

# Change feeds that drive master-data upkeep.
CUSTOMER_UPDATES = Table(
    "customer_updates",
    (
        ("change_id", "BIGINT"),
        ("name", "STRING"),
        ("contact_first_name", "STRING"),
        ("contact_last_name", "STRING"),
        ("contact_phone_number", "STRING"),
        ("address", "STRING"),
        ("active_flag", "INT"),
        ("changed_at", "TIMESTAMP_NTZ"),
    ),
    key=("change_id",),
)

GOODS_UPDATES = Table(
    "goods_updates",
    (
        ("change_id", "BIGINT"),
        ("goods_id", "BIGINT"),
        ("name", "STRING"),
        ("description", "STRING"),
        ("stock_um", "STRING"),
        ("weight", QTY),
        ("changed_at", "TIMESTAMP_NTZ"),
    ),
    key=("change_id",),
)

DELETE_REQUESTS = Table(
    "delete_requests",
    (
        ("request_id", "BIGINT"),
        ("table_name", "STRING"),
        ("row_id", "BIGINT"),
        ("mode", "STRING"),
        ("requested_at", "TIMESTAMP_NTZ"),
    ),
    key=("request_id",),
)

NEW_CUSTOMERS = Table(
    "new_customers",
    (
        ("line_id", "BIGINT"),
        ("name", "STRING"),
        ("contact_first_name", "STRING"),
        ("contact_last_name", "STRING"),
        ("contact_phone_number", "STRING"),
        ("address", "STRING"),
        ("active_flag", "INT"),
    ),
    key=("line_id",),
)

GOODS_EDITS = Table(
    "goods_edits",
    (
        ("edit_id", "BIGINT"),
        ("goods_id", "BIGINT"),
        ("set_columns", "ARRAY<STRING>"),
        ("name", "STRING"),
        ("description", "STRING"),
        ("stock_um", "STRING"),
        ("weight", QTY),
        ("edited_at", "TIMESTAMP_NTZ"),
    ),
    key=("edit_id",),
)

# Physical checks of one item in one bin; they share the movement feed's order of ids.
STOCK_COUNTS = Table(
    "stock_counts",
    (
        ("id", "BIGINT"),
        ("location_id", "BIGINT"),
        ("goods_id", "BIGINT"),
        ("employee_id", "BIGINT"),
        ("quantity", QTY),
        ("comment", "STRING"),
        ("counted_at", "TIMESTAMP_NTZ"),
    ),
    key=("id",),
    required=("location_id", "goods_id", "employee_id", "quantity"),
    references=(Reference("location_id", "locations"), Reference("goods_id", "goods"), Reference("employee_id", "employees")),
)

# The eight warehouse tables, in dependency order (parents first).
WAREHOUSE_TABLES = (
    CUSTOMERS,
    EMPLOYEES,
    LOCATIONS,
    GOODS,
    GOODS_LOCATIONS,
    GOODS_RECEIPTS,
    PACKING_LISTS,
    INVENTORY_TRANSACTIONS,
)
CHANGE_FEEDS = (CUSTOMER_UPDATES, GOODS_UPDATES, DELETE_REQUESTS, NEW_CUSTOMERS, GOODS_EDITS, STOCK_COUNTS)
TABLES = {t.name: t for t in WAREHOUSE_TABLES + CHANGE_FEEDS}

# Master tables that support soft delete through their active flag.
MASTER_TABLES = ("customers", "employees", "locations", "goods")


def references_to(parent: str) -> list[tuple[str, str]]:
    """Every (child table, column) pair that points at ``parent``."""
    return [
        (t.name, r.column)
        for t in WAREHOUSE_TABLES
        for r in t.references
        if r.parent == parent
    ]
