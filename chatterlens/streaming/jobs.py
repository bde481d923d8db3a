"""Continuous versions of ingest and the running counts.

Each job reads its table folder as a file stream, keeps its progress and
state in a checkpoint, and writes through ``foreachBatch`` so that a batch
replayed after a failure rewrites exactly the same output (the batch id
names what it writes).  ``trigger(availableNow=True)`` processes what is
there and stops; a scheduler or a long-running trigger keeps it current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.expressions import utc_date
from chatterlens.operators import ingest as ing
from chatterlens.operators.dimensions import without_message_bodies
from chatterlens.operators.signals import signal_aggs
from chatterlens.sources.store import KeyedStore

MESSAGE_SCHEMA = ("account_id string, message_id string, ts timestamp, contents string, "
                  "attachments string, channel_name string")
ENTRY_SCHEMA = ("upload_id bigint, entry_no int, account_id string, path string, kind string, "
                "body string")


def file_stream(spark: SparkSession, folder: str, table: str, schema: str,
                max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one table below ``folder``."""
    reader = (spark.readStream.schema(schema)
              .option("pathGlobFilter", f"{table}*.parquet"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# Running totals per key.  In update mode, a batch brings the new totals of the
# keys it touched, and only those are written.

def _keep_current(counts: DataFrame, store: KeyedStore, checkpoint: str) -> DataFrame:
    def write(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        store.replace(updates, updates, batch_id)
        updates.unpersist()

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return store.read()


def stream_account_day_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files: int | None = None) -> DataFrame:
    """Per account and UTC date message counts, kept current as rows arrive.

    No watermark: late rows for old dates still update their count, and the
    state (one entry per account and active date) lives in the checkpoint.
    """
    rows = file_stream(spark, source, "chat_messages", MESSAGE_SCHEMA, max_files)
    counts = (rows.groupBy("account_id", utc_date("ts").alias("date"))
              .agg(F.count(F.lit(1)).alias("message_count")))
    return _keep_current(counts, KeyedStore(spark, out, ["account_id", "date"], counts.schema), checkpoint)


def stream_signal_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Per account message totals and the thirteen signal counts, kept current."""
    rows = file_stream(spark, source, "chat_messages", MESSAGE_SCHEMA, max_files)
    counts = rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("total_messages"),
                                            *signal_aggs())
    return _keep_current(counts, KeyedStore(spark, out, ["account_id"], counts.schema), checkpoint)


# Continuous archive ingest.

def _land(out: str):
    """foreachBatch sink: append the batch's messages by UTC year, and the files that names come from.

    What a channel is called can depend on files that arrive later, so labels are
    joined when the table is read, and no message is ever written again.  A batch
    replayed after a failure rewrites its own folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        elements = ing.staged_elements(batch).where(F.col("ts").isNotNull()).withColumn("year", F.year(utc_date("ts")))
        elements.write.mode("overwrite").partitionBy("year").parquet(f"{out}/messages/batch={batch_id:012d}")
        without_message_bodies(batch).write.mode("overwrite").parquet(f"{out}/names/batch={batch_id:012d}")
    return write


def stream_ingest_entries(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Ingest archive entries as they arrive; returns the current message table."""
    entries = file_stream(spark, source, "archive_entries", ENTRY_SCHEMA, max_files)
    # An empty batch before the first, so that the table can be read when nothing has arrived.
    _land(out)(spark.createDataFrame([], ENTRY_SCHEMA), -1)
    _run(entries.writeStream.foreachBatch(_land(out)), checkpoint)
    return read_ingested(spark, out)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The messages that have arrived, with the labels that follow from all files so far."""
    schema = ing.staged_elements(spark.createDataFrame([], ENTRY_SCHEMA)).withColumn("year", F.lit(0)).schema
    messages, names = spark.read.schema(schema).parquet(f"{out}/messages"), spark.read.schema(ENTRY_SCHEMA).parquet(f"{out}/names")
    return ing.loaded_messages(ing.labelled(messages, names))
