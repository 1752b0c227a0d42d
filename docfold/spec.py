"""Table specs of the shop schema: columns, keys, lengths and defaults.

The operators are generic over parent/child tables; this module is the one
instance they are used with.  Values mirror the source DDL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

LIFECYCLE = ("created_at", "updated_at", "deleted_at")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    # (column, longest length in code points) of VARCHAR columns
    lengths: tuple[tuple[str, int], ...] = ()
    not_null: tuple[str, ...] = ()
    # NUMERIC(10,2) columns: absolute value must stay below 10**8
    money: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    # insert defaults for omitted columns; "$run_ts" means the run time
    defaults: tuple[tuple[str, object], ...] = ()
    # payload keys a write request may carry, with their JSON kind
    payload: tuple[tuple[str, str], ...] = ()
    required: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


_TIMES = (("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"),
          ("deleted_at", "timestamp_ntz"))

CUSTOMERS = TableSpec(
    name="customers",
    columns=(("id", "bigint"), ("name", "string"), ("email", "string")) + _TIMES,
    key=("id",),
    lengths=(("name", 100), ("email", 150)),
    not_null=("name", "email"),
    unique=("email",),
    defaults=(("created_at", "$run_ts"), ("updated_at", "$run_ts")),
    payload=(("name", "text"), ("email", "text")),
    required=("name", "email"),
)

ORDERS = TableSpec(
    name="customer_orders",
    columns=(("id", "bigint"), ("customer_id", "bigint"), ("status", "string")) + _TIMES,
    key=("id",),
    lengths=(("status", 50),),
    defaults=(("status", "pending"), ("created_at", "$run_ts"), ("updated_at", "$run_ts")),
    payload=(("customer_id", "integer"), ("status", "text")),
    required=("customer_id",),
)

PRODUCTS = TableSpec(
    name="products",
    columns=(("id", "bigint"), ("name", "string"), ("price", "decimal(12,2)"),
             ("description", "string")) + _TIMES,
    key=("id",),
    lengths=(("name", 200),),
    not_null=("name", "price"),
    money=("price",),
    defaults=(("created_at", "$run_ts"), ("updated_at", "$run_ts")),
    payload=(("name", "text"), ("price", "money"), ("description", "text")),
)

LINES = TableSpec(
    name="order_products",
    columns=(("order_id", "bigint"), ("product_id", "bigint"), ("quantity", "int"),
             ("price_at_time", "decimal(12,2)")),
    key=("order_id", "product_id"),
    not_null=("quantity", "price_at_time"),
    money=("price_at_time",),
    defaults=(("quantity", 1),),
    payload=(("order_id", "integer"), ("product_id", "integer"), ("quantity", "integer"),
             ("price_at_time", "money")),
    required=("order_id", "product_id"),
)

def added_columns(columns: list[str], table: TableSpec) -> list[str]:
    """Those of ``columns`` that the source table has gained, which documents pass on."""
    return [c for c in columns if c not in table.column_names and not c.startswith("_")]


SOURCE_TABLES = {t.name: t for t in (CUSTOMERS, ORDERS, PRODUCTS, LINES)}

# The stored replica: one document per customer.  Order elements come in two
# shapes: order_id set, or id and customer_id set instead.
STORED_PRODUCT = ("struct<product_id:bigint,name:string,price:double,quantity:int,"
                  "price_at_time:double>")
STORED_ORDER = ("struct<order_id:bigint,id:bigint,customer_id:bigint,status:string,"
                "created_at:string,updated_at:string,deleted_at:string,"
                f"products:array<{STORED_PRODUCT}>>")
REPLICA_COLUMNS = (("_id", "bigint"), ("id", "bigint"), ("name", "string"),
                   ("email", "string"), ("created_at", "string"), ("updated_at", "string"),
                   ("deleted_at", "string"), ("orders", f"array<{STORED_ORDER}>"),
                   ("_hash", "string"), ("synced_at", "string"), ("segment", "string"))
REPLICA_DDL = ", ".join(f"{c} {t}" for c, t in REPLICA_COLUMNS)

# Typed documents as built from the tables.
TYPED_PRODUCT = ("struct<product_id:bigint,name:string,price:decimal(12,2),quantity:int,"
                 "price_at_time:decimal(12,2)>")
TYPED_ORDER = ("struct<order_id:bigint,status:string,created_at:string,updated_at:string,"
               f"deleted_at:string,products:array<{TYPED_PRODUCT}>>")
DOCUMENT_DDL = ("_id bigint, id bigint, name string, email string, created_at string, "
                "updated_at string, deleted_at string, "
                f"orders array<{TYPED_ORDER}>, _hash string, synced_at string")

FEED_DDL = ("seq bigint, table_name string, row_id bigint, op string, "
            "changed_at timestamp_ntz, received_at timestamp_ntz")
RUNS_DDL = ("run_id bigint, started_at timestamp_ntz, mark timestamp_ntz, "
            "finished_at timestamp_ntz, status string, docs_written bigint")
REQUESTS_DDL = ("request_id bigint, table_name string, action string, row_id bigint, "
                "payload string, requested_at timestamp_ntz")
