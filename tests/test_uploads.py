"""Jobs that follow uploads, against the plain recaps and merges they stand for."""

import json
import os

import pytest
from pyspark.sql import functions as F

from chatterlens import jobs
from chatterlens.plans.recap import RECAP_FIELDS, recap_all_time, recap_every_year
from chatterlens.plans.uploads import ready_recaps, recap_uploads
from chatterlens.sources import tables
from helpers import assert_same, norm, rows_of


def test_first_recap_of_an_upload(spark):
    messages = spark.createDataFrame(
        [(1, "a", "1", "2024-05-01 10:00:00", "hi"), (1, "a", "2", "2025-01-05 10:00:00", "hi"), (2, "a", "3", "2026-01-01 00:00:00", "x"),
         (3, "b", "4", "2026-02-01 00:00:00", "x"), (3, "b", "4", "2023-02-01 00:00:00", "x")],
        "upload_id long, account_id string, message_id string, ts string, contents string").withColumns(
        {"ts": F.to_timestamp("ts"), "attachments": F.lit(None).cast("string"), "channel_name": F.lit("c")})
    audit = spark.createDataFrame([(1, "a", "ok"), (2, "a", "ok"), (3, "b", "ok"), (4, "b", "corrupt_archive")],
                                  "upload_id long, account_id string, status string")
    # The third upload came early in its newest year, but the year before has no messages.
    uploads = audit.select("upload_id", F.to_timestamp(F.when(F.col("upload_id") == 3, "2026-02-02 00:00:00").otherwise(
        "2025-02-10 00:00:00")).alias("uploaded_at"))
    rows = {r.upload_id: r for r in recap_uploads(uploads, audit, messages).collect()}
    assert {i: (r.year, r.available_years, r.total_messages) for i, r in rows.items()} == {
        1: ("2024", [2025, 2024], 1), 2: ("2026", [2026], 1), 3: ("2026", [2026, 2023], 1), 4: (None, None, None)}
    assert rows[4].status == "corrupt_archive" and all(rows[4][name] is None for name in RECAP_FIELDS)


def test_ready_recaps_share_counts(spark, sf0001, capsys):
    messages = tables.chat_messages(spark, sf0001)
    recaps = ready_recaps(messages)
    assert_same(rows_of(recaps), rows_of(recap_all_time(messages).unionByName(recap_every_year(messages))))
    recaps.explain()
    # Two reads fewer than without shared counts, which take nine.
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan parquet") == 7


def test_recaps_of_uploads_are_those_of_their_messages(spark, sf0001):
    got = jobs.recap_uploads(spark, sf0001).where("status = 'ok'")
    messages = jobs.ingest_archives(spark, sf0001).withColumn("account_id", F.col("upload_id").cast("string"))
    expected = ready_recaps(messages).withColumn("upload_id", F.col("account_id").cast("long")).join(
        got.select("upload_id", "year"), ["upload_id", "year"])
    columns = ["upload_id", *RECAP_FIELDS]
    assert_same(rows_of(got.select(columns)), rows_of(expected.select(columns)))


def test_merged_uploads_and_their_recaps(spark, sf0001):
    merged = jobs.upsert_reuploads(spark, sf0001)
    audit, fresh = jobs.ingest_audit(spark, sf0001), jobs.ingest_archives(spark, sf0001)
    newest = {}
    for r in tables.uploads(spark, sf0001).join(audit.where("status = 'ok'").select("upload_id"), "upload_id").collect():
        newest[r.account_id] = max(newest.get(r.account_id, ()), (r.uploaded_at, r.upload_id))
    stored = tables.chat_messages(spark, sf0001)
    expected = stored.where(~F.col("account_id").isin(*newest)).unionByName(
        fresh.where(F.col("upload_id").isin(*(i for _, i in newest.values()))).drop("upload_id"))
    assert_same(rows_of(merged), rows_of(expected.select(merged.columns)))
    store = jobs.refresh_recap_store(spark, sf0001)
    recaps = rows_of(ready_recaps(expected))
    assert_same(rows_of(store), recaps)
    assert_same(rows_of(jobs.refresh_recap_store(spark, sf0001)), recaps)


def test_documents_hold_the_recaps(spark, sf0001):
    documents = jobs.publish_recap_documents(spark, sf0001)
    recaps = {(r.account_id, r.year): r for r in ready_recaps(tables.chat_messages(spark, sf0001)).collect()}
    found = {(r.account_id, r.year): json.loads(r.document) for r in documents.collect()}
    assert found.keys() == recaps.keys()
    for key, document in found.items():
        recap = recaps[key].asDict(recursive=True)
        assert len(document) == len(RECAP_FIELDS) and document["year"] == (key[1] if key[1] == "all" else int(key[1]))
        assert document["firstMessageDate"] == str(recap["first_message_date"])
        assert document["topEmojis"] == [{"isAnimated" if k == "is_animated" else k: v for k, v in e.items()} for e in recap["top_emojis"]]
        for name, member in (("total_words", "totalWords"), ("hourly_distribution", "hourlyDistribution"),
                             ("top_channels", "topChannels"), ("avg_message_length", "avgMessageLength")):
            assert norm(document[member]) == norm(recap[name])


def test_server_activity_adds_up(spark, sf0001):
    rows = jobs.server_activity(spark, sf0001)
    totals = {r.upload_id: r.messages for r in rows.groupBy("upload_id").agg(F.sum("messages").alias("messages")).collect()}
    assert totals == {r.upload_id: r.messages for r in jobs.ingest_audit(spark, sf0001).collect() if r.messages}
    assert all((r.server_name is not None) == (r.place == "server") for r in rows.collect())


def test_requests_are_stored(spark, sf0001):
    rows = jobs.recap_by_request(spark, sf0001)
    assert rows.count() == tables.recap_requests(spark, sf0001).count() and rows.inputFiles()


@pytest.mark.parametrize("name", ["convert_message_files", "archive_available_years"])
def test_other_ingest_jobs(spark, sf0001, name):
    rows, messages = getattr(jobs, name)(spark, sf0001), jobs.ingest_archives(spark, sf0001)
    if name == "archive_available_years":
        expected = messages.groupBy("upload_id", "account_id", F.year("ts").cast("long").alias("year")).count()
        assert_same(rows_of(rows), rows_of(expected))
    else:
        assert rows.where("ts IS NOT NULL").count() <= messages.count() <= rows.count() * 2
        assert os.path.isdir(rows.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0])
