"""Small shop tables built for the tests, with the odd rows real extracts
have: exact copies, null fields, unknown keys, orders without lines and
repeated line pairs.  All names and emails are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from docfold.sources.tables import ShopTables, customers_set, lines_set, orders_set, products_set
from docfold.spec import CUSTOMERS, LINES, ORDERS, PRODUCTS

W = "2025-12-01 00:00:00"
RUN = "2026-01-01 00:00:00"
OLD = dt.datetime(2025, 6, 1)
MID = dt.datetime(2025, 11, 1, 8, 30)
MARK = dt.datetime(2025, 12, 1)
NEW = dt.datetime(2025, 12, 20, 12, 0, 0, 250000)

CUSTOMER_ROWS = [
    (1, "Ann", "ann@example.test", OLD, NEW, None),          # updated
    (1, "Ann", "ann@example.test", OLD, NEW, None),          # exact copy
    (2, "Борис \"Б\"\n", "b@example.test", OLD, MID, None),  # unchanged, odd text
    (3, "Cy", "c@example.test", OLD, NEW, NEW),              # newly deleted
    (4, "Di", "d@example.test", OLD, MID, MID),              # old tombstone
    (5, "Ed", "e@example.test", NEW, None, None),            # created after the mark only
    (6, "Fa", "f@example.test", OLD, MARK, None),            # stamped exactly at the mark
    (7, None, None, None, None, None),                       # nulls everywhere
]
ORDER_ROWS = [
    (10, 1, "pending", OLD, MID, None),
    (11, 1, "completed", OLD, NEW, None),
    (11, 1, "completed", OLD, NEW, None),      # exact copy
    (20, 2, "processing", OLD, NEW, None),     # changed order of an unchanged customer
    (21, 2, "cancelled", OLD, MID, NEW),       # newly deleted
    (30, 3, "pending", OLD, MID, None),
    (40, 4, None, OLD, NEW, None),             # null status
    (60, 6, "pending", OLD, MID, MID),         # old tombstone
    (90, None, "pending", OLD, NEW, None),     # no owner
    (91, 99, "pending", OLD, NEW, None),       # unknown owner
    (92, 5, "pending", NEW, None, None),       # created after the mark, no update stamp
]
PRODUCT_ROWS = [
    (7, "Widget", D("10.50"), "x", OLD, NEW, None),
    (8, "Гайка", D("100000000.00"), None, OLD, MID, NEW),
    (9, None, None, None, OLD, MID, None),
]
LINE_ROWS = [
    (10, 7, 2, D("10.00")), (10, 8, 1, D("99.00")),
    (11, 7, 1, D("9.00")), (11, 7, 2, D("9.50")),            # repeated pair
    (11, 7, 1, D("9.00")),                                  # exact copy
    (20, 9, None, None),                                    # nulls
    (20, 77, 1, D("1.00")),                                 # unknown product
    (55, 7, 1, D("1.00")),                                  # unknown order
    (60, 7, 3, D("3.00")),
]


def raw_frames(spark):
    return {
        "customers": spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS.ddl),
        "customer_orders": spark.createDataFrame(ORDER_ROWS, ORDERS.ddl),
        "products": spark.createDataFrame(PRODUCT_ROWS, PRODUCTS.ddl),
        "order_products": spark.createDataFrame(LINE_ROWS, LINES.ddl),
    }


def shop_tables(spark) -> ShopTables:
    f = raw_frames(spark)
    return ShopTables(customers_set(f["customers"]), orders_set(f["customer_orders"]),
                      products_set(f["products"]), lines_set(f["order_products"]))
