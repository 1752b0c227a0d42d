"""Jobs over a folder of shop tables, one per report or run.

Each job takes ``(spark, folder)``, reads the tables it needs from
``{folder}/{table}.parquet`` and returns a DataFrame.  The runs use the high
water mark ``MARK`` (the last committed run's start) and the run time
``RUN_TS``; both are parameters of the operators, which never read the clock.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.times import iso_text
from docfold import spec
from docfold.operators import audit, checks, extract, feed, nest, runs
from docfold.operators import requests as Q
from docfold.operators import replica as R
from docfold.plans import differences, loading, sync
from docfold.plans import store as store_mod
from docfold.plans.store import ReplicaStore
from docfold.sources import documents as docio
from docfold.sources import jdbc
from docfold.streaming import feed as streams
from docfold.session import materialize, work_folder
from docfold.sources.tables import ShopTables, Workspace, feed_raw, read_table

MARK = "2025-12-01 00:00:00"
RUN_TS = "2026-01-01 00:00:00"

CUSTOMER_COLUMNS = ["id", "name", "email", "created_at", "updated_at", "deleted_at"]
ORDER_COLUMNS = ["id", "customer_id", "status", "created_at", "updated_at", "deleted_at"]


def _ws(spark: SparkSession, folder: str) -> Workspace:
    return Workspace(spark, folder)


# -- change extraction ------------------------------------------------------

def changed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers created or updated after the mark, plus every tombstone."""
    t = _ws(spark, folder).tables
    return extract.changed_customers(t.customers, MARK).select(*CUSTOMER_COLUMNS)


def embeddable_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders updated after the mark, plus every tombstone."""
    t = _ws(spark, folder).tables
    return extract.embeddable_orders(t.orders, MARK).select(*ORDER_COLUMNS)


def changed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders updated or deleted after the mark."""
    t = _ws(spark, folder).tables
    return extract.changed_orders(t.orders, MARK).select(*ORDER_COLUMNS)


def deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of customers deleted after the mark."""
    return extract.deleted_customers(_ws(spark, folder).tables.customers, MARK)


def deleted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and owners of orders deleted after the mark."""
    return extract.deleted_orders(_ws(spark, folder).tables.orders, MARK)


def customer_changed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Changed customers paired with their embeddable orders."""
    t = _ws(spark, folder).tables
    return extract.customer_changed_orders(t.customers, t.orders, MARK)


def orders_of_unchanged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Changed orders whose owner was neither updated nor deleted after the mark."""
    t = _ws(spark, folder).tables
    return extract.orders_of_unchanged_customers(t.customers, t.orders, MARK).select(
        *ORDER_COLUMNS)


def backfill_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Owners of those orders that the customer selection missed."""
    t = _ws(spark, folder).tables
    return extract.backfill_parents(t.customers, t.orders, MARK).select(*CUSTOMER_COLUMNS)


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the four change sets of one run."""
    t = _ws(spark, folder).tables
    return extract.change_counts(t.customers, t.orders, MARK)


def affected_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the documents that changes since the mark make stale."""
    ws = _ws(spark, folder)
    t = ShopTables.load_rows(spark, folder)
    return extract.affected_customers(t.customers, t.orders, t.lines, t.products,
                                      ws.replica, MARK)


def repriced_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose documents embed a product changed since the mark."""
    t = ShopTables.load_rows(spark, folder)
    return extract.repriced_product_buyers(t.products, t.lines, t.orders, MARK)


# -- lines and nesting ------------------------------------------------------

def fold_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One line per order and product from the raw order lines."""
    return nest.fold_order_lines(_ws(spark, folder).tables.lines)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Folded lines joined to their products."""
    t = _ws(spark, folder).tables
    return nest.order_lines(nest.fold_order_lines(t.lines), t.products)


def order_lines_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its lines and products, keeping orders without lines."""
    t = _ws(spark, folder).tables
    return nest.order_lines_outer(t.orders, nest.fold_order_lines(t.lines), t.products)


def nest_products_nullable(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its lines; null when it has none."""
    t = _ws(spark, folder).tables
    return nest.nest_products(t.orders, nest.fold_order_lines(t.lines), t.products,
                              empty_as_null=True)


def nest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its lines; empty when it has none."""
    t = _ws(spark, folder).tables
    return nest.nest_products(t.orders, nest.fold_order_lines(t.lines), t.products)


def _doc_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*CUSTOMER_COLUMNS, nest.order_ids(F.col("orders")).alias("order_ids"),
                       "_hash")


def nest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The main extract: the document of every customer changed since the mark."""
    t = _ws(spark, folder).tables
    return _doc_columns(nest.nest_orders(t.customers, t.orders, t.lines, t.products, MARK))


def merge_order_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Changed customers' documents merged with the other changed orders."""
    t = _ws(spark, folder).tables
    return _doc_columns(nest.merge_order_deltas(t.customers, t.orders, t.lines, t.products,
                                                MARK))


def iso_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The changed-customer documents with every time rendered as ISO text."""
    t = _ws(spark, folder).tables
    docs = nest.nest_orders(t.customers, t.orders, t.lines, t.products, MARK)
    return docs.select(
        "id", "name", "email",
        iso_text("created_at").alias("created_at"),
        iso_text("updated_at").alias("updated_at"),
        iso_text("deleted_at").alias("deleted_at"),
        F.transform("orders", lambda o: F.struct(
            o["order_id"].alias("order_id"), o["created_at"].alias("created_at"),
            o["updated_at"].alias("updated_at"), o["deleted_at"].alias("deleted_at"),
        )).alias("order_times"),
    )


def stamp_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replica key and sync time of each changed-customer document."""
    t = _ws(spark, folder).tables
    return nest.stamp_documents(
        extract.changed_customers(t.customers, MARK).select("id"), RUN_TS
    ).select("_id", "id", "synced_at")


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Full-load documents (typed orders kept)."""
    t = _ws(spark, folder).tables
    return nest.snapshot_documents(t.customers, t.orders, t.lines, t.products, RUN_TS)


def _stored_columns(docs: DataFrame) -> DataFrame:
    return docs.select("_id", "id", "name", "email", "created_at", "updated_at", "deleted_at",
                       nest.order_ids(F.col("orders")).alias("order_ids"), "_hash",
                       "synced_at")


def snapshot_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Full load: one document per customer with all its live orders."""
    return _stored_columns(snapshot(spark, folder))


def document_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Content hash of each full-load document."""
    return snapshot(spark, folder).select("_id", "_hash")


def document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and lines of every full-load document."""
    t = ShopTables.load_rows(spark, folder)
    return nest.document_sizes(t.customers, t.orders, t.lines, t.products)


# -- replica maintenance ----------------------------------------------------

def _stored_output(replica: DataFrame) -> DataFrame:
    return replica.select("_id", "name", "email", "deleted_at",
                          R.stored_order_ids(F.col("orders")).alias("order_ids"),
                          "_hash", "synced_at", "segment")


def _incoming_nest_orders(t) -> DataFrame:
    docs = nest.nest_orders(t.customers, t.orders, t.lines, t.products, MARK)
    return sync.incoming_documents(docs, RUN_TS)


def normalize_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The stored replica in the typed document shape."""
    docs = R.normalize_replica(_ws(spark, folder).replica)
    return docs.select(
        "_id", "id", "name", "email", "created_at", "updated_at", "deleted_at",
        nest.order_ids(F.col("orders")).alias("order_ids"),
        R.normalized_lines(F.col("orders")).alias("lines"), "_hash", "synced_at", "segment")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders with null arrays defaulted and null elements dropped."""
    docs = R.clean_orders(_ws(spark, folder).replica)
    return docs.select(
        "_id", R.stored_order_ids(F.col("orders")).alias("order_ids"),
        F.transform("orders", lambda o: F.when(o["products"].isNull(), F.lit(None).cast("int"))
                    .otherwise(F.size(o["products"]))).alias("line_counts"),
    )


def flatten_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored replica as one row per document, order and line."""
    return R.flatten_documents(R.normalize_replica(_ws(spark, folder).replica))


def upsert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Changed-customer documents upserted into the stored replica."""
    ws = _ws(spark, folder)
    incoming = R.to_stored(_incoming_nest_orders(ws.tables))
    return _stored_output(R.upsert_documents(ws.replica, incoming))


def tombstone_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents of customers deleted after the mark, stamped."""
    ws = _ws(spark, folder)
    out = R.tombstone_documents(ws.replica,
                                extract.deleted_customers(ws.tables.customers, MARK), RUN_TS)
    return out.select("_id", "deleted_at")


def pull_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders deleted after the mark pulled from their owners' documents."""
    ws = _ws(spark, folder)
    out = R.pull_orders(ws.replica, extract.deleted_orders(ws.tables.orders, MARK))
    return out.select("_id", R.stored_order_ids(F.col("orders")).alias("order_ids"))


def quarantine_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the unique-email rule on the changed-customer documents."""
    ws = _ws(spark, folder)
    return R.quarantine_unique(ws.replica, _incoming_nest_orders(ws.tables)).select(
        "_id", "email", "verdict")


def write_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Matched, modified and inserted counts of a delta run's upserts."""
    ws = _ws(spark, folder)
    t = ws.tables
    docs = sync.incoming_documents(
        nest.merge_order_deltas(t.customers, t.orders, t.lines, t.products, MARK), RUN_TS)
    return R.write_metrics(ws.replica, docs)


def write_operations(spark: SparkSession, folder: str) -> DataFrame:
    """The operations a delta run sends, as one feed."""
    t = _ws(spark, folder).tables
    docs = nest.merge_order_deltas(t.customers, t.orders, t.lines, t.products, MARK)
    return R.write_operations(docs.select("id"), extract.deleted_customers(t.customers, MARK),
                              extract.deleted_orders(t.orders, MARK))


# -- audits -----------------------------------------------------------------

def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows per source table and documents of the replica."""
    ws = _ws(spark, folder)
    t = ws.tables
    return audit.table_counts(t.customers, t.orders, t.lines, ws.replica)


def _typed_snapshot(ws: Workspace) -> DataFrame:
    t = ws.tables
    return nest.snapshot_documents(t.customers, t.orders, t.lines, t.products, RUN_TS)


def replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The stored replica compared with a fresh full load by content hash."""
    ws = _ws(spark, folder)
    return audit.replay_audit(R.normalize_replica(ws.replica), _typed_snapshot(ws))


def replica_field_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of stored documents that differ from a fresh full load."""
    ws = _ws(spark, folder)
    return audit.replica_field_diff(R.normalize_replica(ws.replica), _typed_snapshot(ws))


def replica_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Structural problems of the stored replica."""
    ws = _ws(spark, folder)
    return audit.replica_integrity(ws.replica, ws.tables.customers)


def moved_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders filed under a customer that no longer owns them."""
    ws = _ws(spark, folder)
    return audit.moved_orders(ws.replica, ws.tables.orders)


def replica_missing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders missing from their owner's stored document."""
    ws = _ws(spark, folder)
    return audit.replica_missing_orders(ws.replica, ws.tables.orders, MARK)


# -- sync runs --------------------------------------------------------------

def _published(spark: SparkSession, ws: Workspace, result: sync.RunResult) -> DataFrame:
    """The replica after ``result`` is committed as its new version, with the documents
    held back stored beside it."""
    store = _store(spark, ws)
    store.commit(MARK, RUN_TS, store.write_version(result, RUN_TS))
    return _stored_output(store.current())


def sync_delta(spark: SparkSession, folder: str) -> DataFrame:
    """One run with the original semantics over the stored replica, published."""
    ws = _ws(spark, folder)
    return _published(spark, ws, sync.delta_run(ws.tables, ws.replica, MARK, RUN_TS))


def sync_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The default run: affected documents rebuilt whole, published."""
    ws = _ws(spark, folder)
    return _published(spark, ws, sync.rebuild_run(ws.tables, ws.replica, MARK, RUN_TS))


def rerun_idempotency(spark: SparkSession, folder: str) -> DataFrame:
    """A second rebuild with the same mark, compared with the first."""
    ws = _ws(spark, folder)
    return sync.rerun_comparison(ws.tables, ws.replica, MARK, RUN_TS)


def replay_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds of the rebuild until nothing changes, and the final size."""
    ws = _ws(spark, folder)
    rounds, final = sync.replay_until_stable(ws.tables, ws.replica, MARK, RUN_TS)
    return final.select(F.lit(rounds).cast("int").alias("rounds"),
                        F.count(F.lit(1)).alias("documents"))


# -- constraint checks ------------------------------------------------------

def _source_sets(ws: Workspace) -> dict[str, DataFrame]:
    t = ws.tables
    return {"customers": t.customers, "customer_orders": t.orders,
            "products": t.products, "order_products": t.lines}


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary, composite and unique keys."""
    return checks.check_keys(_source_sets(_ws(spark, folder)))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null, length and numeric range violations."""
    return checks.check_columns(_source_sets(_ws(spark, folder)))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose parent does not exist."""
    t = ShopTables.load_rows(spark, folder)
    return checks.check_foreign_keys(t.customers, t.orders, t.products, t.lines)


# -- write requests ---------------------------------------------------------

def parse_dml_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write requests validated against the table schemas."""
    return Q.parse_requests(_ws(spark, folder).requests).select(
        "request_id", "table_name", "action", "valid")


def insert_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """New order rows with the table defaults filled in."""
    return Q.insert_with_defaults(_ws(spark, folder).requests, RUN_TS)


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New keys for customer and order insert requests."""
    ws = _ws(spark, folder)
    t = ws.tables
    return Q.assign_keys(Q.key_requests(ws.requests), t.customers, t.orders).select(
        "request_id", "table_name", "id")


def capture_price(spark: SparkSession, folder: str) -> DataFrame:
    """New order lines with the product's current price captured."""
    ws = _ws(spark, folder)
    return Q.capture_price(ws.requests, ws.tables.products, RUN_TS)


def update_and_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders after the status updates, every matched row stamped."""
    ws = _ws(spark, folder)
    return Q.apply_updates(ws.tables.orders, ws.requests, spec.ORDERS, RUN_TS, ["status"])


def soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Orders after delete requests turned into tombstones."""
    ws = _ws(spark, folder)
    return Q.soft_delete(ws.tables.orders, ws.requests, spec.ORDERS, RUN_TS)


def cascade_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by purges of customers and products."""
    ws = _ws(spark, folder)
    t = ws.tables
    return Q.cascade_purge(t.customers, t.orders, t.products, t.lines, ws.requests)


def load_insert_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts and new keys of insert requests; accepted rows published."""
    ws = _ws(spark, folder)
    return loading.load_inserts(ws.tables, ws.requests, RUN_TS, work_folder(spark, "load"))


def apply_change_requests(spark: SparkSession, folder: str) -> DataFrame:
    """A batch of write requests applied to the four tables, in order."""
    ws = _ws(spark, folder)
    return loading.apply_changes(ws.tables, ws.requests, RUN_TS, work_folder(spark, "apply"))


# -- run log and feed -------------------------------------------------------

def last_committed_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The mark the next run starts from."""
    return runs.last_committed(_ws(spark, folder).runs)


def mark_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that did not start from the previous committed run's start."""
    return runs.mark_chain_audit(_ws(spark, folder).runs)


def change_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """The run that picked up each source change, and the changes that runs missed."""
    ws = _ws(spark, folder)
    return runs.change_pickup(ws.feed, ws.runs)


def feed_affected_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer documents the change feed's messages make stale."""
    ws = _ws(spark, folder)
    t = ShopTables.load_rows(spark, folder)
    return feed.feed_affected_customers(ws.feed, t.orders, t.lines, ws.replica)


def changed_keys_per_hour_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct changed keys per table and hour."""
    return feed.changed_keys_per_hour_approx(feed_raw(spark, folder))


# -- persistence and connectors ---------------------------------------------

def _store(spark: SparkSession, ws: Workspace, with_history: bool = True) -> ReplicaStore:
    return ReplicaStore(spark, work_folder(spark, "replica"),
                        base_runs=ws.runs if with_history else None,
                        base_replica=ws.replica if with_history else None)


def sync_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental run from the last committed mark; returns its run record."""
    ws = _ws(spark, folder)
    return store_mod.run_once(_store(spark, ws), ws.tables, RUN_TS, mode="rebuild")


def scheduled_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Three runs five minutes apart, each from the last committed one; the second fails
    just before its commit."""
    starts = ["2026-01-01 00:00:00", "2026-01-01 00:05:00", "2026-01-01 00:10:00"]
    return store_mod.run_schedule(_store(spark, _ws(spark, folder)),
                                  lambda: _ws(spark, folder).tables, starts,
                                  fails=lambda run_ts: run_ts == starts[1])


def held_back_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that the default run could not write, and who holds their email."""
    ws = _ws(spark, folder)
    store = _store(spark, ws)
    result = sync.rebuild_run(ws.tables, ws.replica, MARK, RUN_TS)
    store.commit(MARK, RUN_TS, store.write_version(result, RUN_TS))
    return store.held_back()


def sync_from_database(spark: SparkSession, folder: str) -> DataFrame:
    """The default run with all four source tables read from an in-process database."""
    ws = _ws(spark, folder)
    url = jdbc.derby_memory_url(f"shop_{uuid.uuid4().hex}")
    for table in spec.SOURCE_TABLES.values():
        rows = read_table(spark, folder, table.name).select(*table.column_names)
        jdbc.append_rows(rows, url, table.name)
    source = jdbc.shop_tables(spark, url)
    return _published(spark, ws, sync.rebuild_run(source, ws.replica, MARK, RUN_TS))


def sync_changed_only(spark: SparkSession, folder: str) -> DataFrame:
    """The default run, sending only documents whose content changed; returns what it sent."""
    ws = _ws(spark, folder)
    target = differences.KeyedReplica(spark, work_folder(spark, "keyed-replica"), ws.replica)
    operations, held = differences.send_changes(target, ws.tables, MARK, RUN_TS)
    held.write.parquet(f"{target.root}/held-back")
    return operations


def replica_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Every difference between replica and source mended; returns the action per document."""
    ws = _ws(spark, folder)
    store = _store(spark, ws)
    result, actions = differences.repair(ws.tables, ws.replica, RUN_TS)
    store.commit(None, RUN_TS, store.write_version(result, RUN_TS))
    return actions


def sync_delta_job(spark: SparkSession, folder: str) -> DataFrame:
    """The original scheduled run end to end; returns its run record."""
    ws = _ws(spark, folder)
    return store_mod.run_once(_store(spark, ws), ws.tables, RUN_TS, mode="delta")


def initial_replica_load(spark: SparkSession, folder: str) -> DataFrame:
    """First load of an empty replica; returns the documents written."""
    ws = _ws(spark, folder)
    store = _store(spark, ws, with_history=False)
    store_mod.run_once(store, ws.tables, RUN_TS)
    return store.current().select(
        "_id", "id", "name", "email", "created_at", "updated_at", "deleted_at",
        R.stored_order_ids(F.col("orders")).alias("order_ids"), "_hash", "synced_at")


def write_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Full-load documents written to a new folder and read back."""
    path = work_folder(spark, "documents")
    docio.write_documents(snapshot(spark, folder), path)
    back = docio.read_documents(spark, path)
    return back.select(
        "_id", "id", "name", "email", "created_at", "updated_at", "deleted_at",
        nest.order_ids(F.col("orders")).alias("order_ids"), "_hash", "synced_at",
        R.typed_hash(back).alias("check_hash"))


def bulk_write_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A delta run's operations sent to a document store in bulk batches;
    returns the outcome of every operation."""
    t = _ws(spark, folder).tables
    docs = sync.incoming_documents(
        nest.merge_order_deltas(t.customers, t.orders, t.lines, t.products, MARK), RUN_TS)
    ops = R.write_operations(docs.select("id"), extract.deleted_customers(t.customers, MARK),
                             extract.deleted_orders(t.orders, MARK))
    target = work_folder(spark, "store")
    outcomes = docio.bulk_write(docio.operation_documents(ops, docs, RUN_TS),
                                partial(docio.FolderClient, target))
    path = work_folder(spark, "outcomes")
    outcomes.write.parquet(path)
    return spark.read.schema(docio.OUTCOME_SCHEMA).parquet(path)


_CUSTOMER_SCHEMA = ("id BIGINT, name STRING, email STRING, created_at TIMESTAMP_NTZ, "
                    "updated_at TIMESTAMP_NTZ, deleted_at TIMESTAMP_NTZ")


def _load_customers_jdbc(spark: SparkSession, ws: Workspace) -> str:
    url = jdbc.derby_memory_url(f"shop_{uuid.uuid4().hex}")
    jdbc.append_rows(ws.tables.customers.select(*CUSTOMER_COLUMNS), url, "customers",
                     batch_size=1000)
    return url


def scan_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Customers loaded into an in-process database and read back over JDBC
    with the change filter evaluated by the database."""
    ws = _ws(spark, folder)
    url = _load_customers_jdbc(spark, ws)
    return materialize(jdbc.scan_changed(spark, url, "customers", _CUSTOMER_SCHEMA, MARK))


def append_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Customers appended to an in-process database in batches and read back."""
    ws = _ws(spark, folder)
    url = _load_customers_jdbc(spark, ws)
    return materialize(jdbc.read_table(spark, url, "customers", _CUSTOMER_SCHEMA,
                                       partition_column="id",
                                       bounds=jdbc.id_bounds(spark, url, "customers")))


# -- streams ----------------------------------------------------------------

FEED = "change_feed.parquet"


def feed_messages_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed read as a stream, each message kept once."""
    root = work_folder(spark, "feed-dedupe")
    source, name = streams.feed_files(spark, folder, FEED)
    return streams.dedupe_feed(spark, source, f"{root}/out", f"{root}/checkpoint",
                               file_filter=name)


def feed_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of distinct messages per table and operation."""
    root = work_folder(spark, "feed-counts")
    source, name = streams.feed_files(spark, folder, FEED)
    return streams.count_feed(spark, source, f"{root}/out", f"{root}/checkpoint",
                              file_filter=name)


def sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The replica kept current from the change feed read as a stream."""
    ws = _ws(spark, folder)
    store = _store(spark, ws)
    root = work_folder(spark, "feed-sync")
    source, name = streams.feed_files(spark, folder, FEED)
    out = streams.sync_feed(spark, source, lambda: _ws(spark, folder).tables, store,
                            f"{root}/checkpoint", file_filter=name)
    return _stored_output(out)
