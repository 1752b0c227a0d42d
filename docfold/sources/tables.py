"""Loading the shop tables, the stored replica and the run bookkeeping.

Source extracts may repeat rows, so every table is read as a set: the rows
are hash-partitioned by their key and made distinct on all columns.  Because
the distinct groups by every column, Catalyst pushes a later change filter
below it and into the Parquet scan, and the partitioning by key is reused by
later joins and aggregates on that key without another shuffle.

That one partitioning carries several aggregates, sorts and joins in the same task, so
large tables are dealt over as many partitions as their size asks for.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import spec
from docfold.functions.sizing import estimated_bytes

# Bytes of Parquet files whose rows share one partition.  Folded, nested and rendered as
# text, they take some twenty times as much.
PARTITION_BYTES = 4 * 1024 * 1024
# Estimates from here on stand for an unknown size, such as that of a database table.
UNKNOWN_BYTES = 1 << 60


def _typed(df: DataFrame, ddl_columns: tuple[tuple[str, str], ...] | str,
           added: bool = False) -> DataFrame:
    """The named columns with their types, and with ``added`` also all others."""
    if isinstance(ddl_columns, str):
        cols = [c.strip().split(" ", 1) for c in _split_ddl(ddl_columns)]
    else:
        cols = [list(c) for c in ddl_columns]
    more = [c for c in df.columns if c not in [name for name, _ in cols]] if added else []
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols], *more)


def _split_ddl(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return [c.strip() for c in out if c.strip()]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` as stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def partitions_for(*tables: DataFrame) -> int | None:
    """How many partitions tables of this size need.  None when the session's cores ask for
    as many anyway, or when the size is unknown: then adaptive execution decides."""
    size = sum(map(estimated_bytes, tables))
    needed = -(-size // PARTITION_BYTES)
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return needed if needed > cores and size < UNKNOWN_BYTES else None


def _set(df: DataFrame, key: str, partitions: int | None) -> DataFrame:
    return (df.repartition(partitions, key) if partitions else df.repartition(key)).distinct()


@dataclass
class ShopTables:
    """The source tables of one run, each read as a set and typed."""

    customers: DataFrame
    orders: DataFrame
    products: DataFrame
    lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ShopTables":
        customers, orders, products, lines = (
            read_table(spark, folder, t.name)
            for t in (spec.CUSTOMERS, spec.ORDERS, spec.PRODUCTS, spec.LINES))
        # The same number for all, so that joins on the keys need no other shuffle.
        n = partitions_for(customers, orders, lines)
        return cls(customers_set(customers, n), orders_set(orders, n), products_set(products),
                   lines_set(lines, n))

    @classmethod
    def load_rows(cls, spark: SparkSession, folder: str) -> "ShopTables":
        """The tables as stored, for reports on keys in which a repeated row makes no
        difference.  Only the columns that a report uses are read, and no rows move."""
        return cls(*(_typed(read_table(spark, folder, t.name), t.columns)
                     for t in (spec.CUSTOMERS, spec.ORDERS, spec.PRODUCTS, spec.LINES)))

    def replace(self, **changes: DataFrame) -> "ShopTables":
        values = {k: getattr(self, k) for k in ("customers", "orders", "products", "lines")}
        values.update(changes)
        return ShopTables(**values)


def customers_set(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Customers, one row per id (rows sharing an id are copies), with any columns that the
    table has gained."""
    return _set(_typed(df, spec.CUSTOMERS.columns, added=True), "id", partitions)


def orders_set(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Orders, one row per id (rows sharing an id are copies), with any columns that the
    table has gained."""
    return _set(_typed(df, spec.ORDERS.columns, added=True), "id", partitions)


def products_set(df: DataFrame) -> DataFrame:
    """Products; the id is unique, so unused columns such as the long descriptions are
    never read."""
    return _typed(df, spec.PRODUCTS.columns)


def lines_set(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Order lines as a set.  Repartitioned by ``order_id`` once, so making
    them distinct, folding repeated pairs and nesting them per order all run
    on the same partitioning."""
    return _set(_typed(df, spec.LINES.columns), "order_id", partitions)


def replica_raw(spark: SparkSession, folder: str, name: str = "replica_docs") -> DataFrame:
    """The stored replica as stored (both order shapes), typed."""
    return _typed(read_table(spark, folder, name), spec.REPLICA_COLUMNS)


def feed_raw(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(read_table(spark, folder, "change_feed"), spec.FEED_DDL)


def feed_set(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages, once per ``seq`` (redeliveries are exact copies)."""
    return feed_raw(spark, folder).dropDuplicates(["seq"])


def runs_table(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(read_table(spark, folder, "sync_runs"), spec.RUNS_DDL)


def requests_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write requests, once per ``request_id`` (repeats are exact copies)."""
    return _typed(read_table(spark, folder, "dml_requests"), spec.REQUESTS_DDL).dropDuplicates(
        ["request_id"]
    )


@dataclass
class Workspace:
    """All inputs of a run from one folder, loaded lazily."""

    spark: SparkSession
    folder: str

    @cached_property
    def tables(self) -> ShopTables:
        return ShopTables.load(self.spark, self.folder)

    @cached_property
    def replica(self) -> DataFrame:
        return replica_raw(self.spark, self.folder)

    @cached_property
    def feed(self) -> DataFrame:
        return feed_set(self.spark, self.folder)

    @cached_property
    def runs(self) -> DataFrame:
        return runs_table(self.spark, self.folder)

    @cached_property
    def requests(self) -> DataFrame:
        return requests_set(self.spark, self.folder)
