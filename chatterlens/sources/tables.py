"""Readers for the stored tables.

Each table is one Parquet data set below a root folder.  Readers return
lazy DataFrames: column selection and time filters applied later reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_COLUMNS = ("account_id", "message_id", "ts", "contents",
                   "attachments", "channel_name")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def chat_messages(spark: SparkSession, root: str) -> DataFrame:
    """The converted message store, one row per message."""
    return read_table(spark, root, "chat_messages").select(*MESSAGE_COLUMNS)


def uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "uploads")


def archive_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_entries")


def recap_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recap_requests")
