"""Structured Streaming over the change feed.

The feed is delivered at least once and out of order.  Every job here keeps
its progress in a checkpoint folder, so a stop and restart resumes without
losing or repeating batches:

* ``dedupe_feed`` keeps each message once by ``seq`` in the state store (no
  watermark: late messages are never dropped for their age) and writes them
  to a file sink, whose log makes the output exactly once.
* ``count_feed`` keeps running counts of distinct messages per table and
  operation; each batch writes the complete, small result under its batch id,
  so a replayed batch overwrites its own output.
* ``sync_feed`` rebuilds the documents each batch's messages name, through
  ``foreachBatch``; a batch that this checkpoint has already committed in the
  replica store is skipped, which makes replays harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docfold.operators.feed import feed_affected_customers
from docfold.plans import sync
from docfold.plans.store import ReplicaStore
from docfold.sources.tables import ShopTables
from docfold.spec import FEED_DDL


def read_feed(spark: SparkSession, path: str, files_per_batch: int | None = None,
              file_filter: str | None = None) -> DataFrame:
    """The feed as a stream of the Parquet files in folder ``path`` (only
    those whose name matches ``file_filter``, when given)."""
    reader = spark.readStream.schema(FEED_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(path)


def feed_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where to read the feed table ``name`` of ``folder`` from, and the file filter:
    a table of part files is a folder of its own, a single file is picked by name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return f"{folder}/{name}", None
    return folder, name


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedupe_feed(spark: SparkSession, source: str, out: str, checkpoint: str,
                files_per_batch: int | None = None, file_filter: str | None = None) -> DataFrame:
    """Consume everything available and return the deduplicated messages."""
    stream = read_feed(spark, source, files_per_batch, file_filter).dropDuplicates(["seq"])
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _finish(q)
    return spark.read.schema(FEED_DDL).parquet(out)


def count_feed(spark: SparkSession, source: str, out: str, checkpoint: str,
               files_per_batch: int | None = None, file_filter: str | None = None) -> DataFrame:
    """Consume everything available and return the latest running counts
    (table_name, op, n) of distinct messages."""
    counts = (read_feed(spark, source, files_per_batch, file_filter).dropDuplicates(["seq"])
              .groupBy("table_name", "op").agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = (counts.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _finish(q)
    written = spark.read.parquet(out)
    last = written.agg(F.max("batch").alias("batch"))
    return written.join(last, "batch", "left_semi").select(
        "table_name", "op", F.col("n").cast("bigint").alias("n"))


def sync_feed(spark: SparkSession, source: str, load_tables: Callable[[], ShopTables],
              store: ReplicaStore, checkpoint: str, files_per_batch: int | None = None,
              file_filter: str | None = None, interval: str | None = None) -> DataFrame:
    """Keep the store's replica current from the feed: each batch rebuilds
    the documents its messages name from the current tables, and tries those again that
    the unique-email rule held back before.  Every batch
    reads the source tables anew through ``load_tables``.  The run time of a batch is the
    latest receive time among its messages.  Returns the current replica after
    everything available is consumed; with an ``interval`` such as ``5 minutes`` the
    stream goes on with a batch at each of them until it is stopped."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.batch_committed(batch_id, checkpoint):
            return
        messages = batch.dropDuplicates(["seq"])
        run_ts_row = messages.agg(F.max("received_at").alias("t")).collect()[0]
        if run_ts_row["t"] is None:
            return
        run_ts = run_ts_row["t"]
        replica, tables = store.current(), load_tables()
        affected = feed_affected_customers(messages, tables.orders, tables.lines, replica)
        result = sync.rebuild_run(tables, replica, None, run_ts, affected=affected,
                                  retry=store.held_back())
        store.commit(None, run_ts, store.write_version(result, run_ts), batch_id=batch_id,
                     stream=checkpoint)

    due = {"processingTime": interval} if interval else {"availableNow": True}
    q = (read_feed(spark, source, files_per_batch, file_filter).writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(**due).start())
    _finish(q)
    return store.current()
