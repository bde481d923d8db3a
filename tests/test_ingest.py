"""Archive ingest on small archives made up for the tests, with expected rows worked out by hand."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from chatterlens.functions.expressions import clean_name
from chatterlens.operators import dimensions as dim

ENTRY_SCHEMA = "upload_id bigint, entry_no int, account_id string, path string, kind string, body string"


def entries_df(spark, files, upload_id=1, account="acct"):
    rows = [(upload_id, i, account, p, "file" if b is not None else "dir", b) for i, (p, b) in enumerate(files)]
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def msg(ts_key="Timestamp", ts="2025-03-01 10:00:00", **kw):
    return {"ID": "1", ts_key: ts, "Contents": "hi", **kw}


GUILD_INDEX = json.dumps([{"id": "9", "name": "Old"}])
GUILD_DETAIL = json.dumps({"id": "9", "name": "New"})


@pytest.mark.parametrize("channel,others,expected", [
    ({"name": "general", "guild_id": "9"}, [("guilds/index.json", GUILD_INDEX), ("guilds/9/guild.json", GUILD_DETAIL)], "New • general"),
    ({"name": "dev", "guild": {"name": "Lab"}}, [], "Lab • dev"),
    ({"guild": "Lab"}, [], "Lab"),
    ({"id": "7", "guild": "Lab"}, [], "Lab • 7"),
    ({"name": "x", "recipients": [], "guild": "Lab"}, [], "x"),
    ({"recipients": ["1", "2"]}, [("messages/index.json", json.dumps({"7": "Direct Message with sam#0"}))], "sam"),
    ({"recipients": [{"username": "a", "discriminator": 0}, {"username": "b", "discriminator": None}]}, [], "a#0, b"),
    (None, [("messages/index.json", json.dumps({"7": {"name": "Group Message with a, b"}}))], "a, b"),
    ("{not json", [], "Unknown"),
    ({"name": "Sam's"}, [], "Sam's"),
])
def test_label_cases(spark, channel, others, expected):
    files = [("messages/c7/messages.json", json.dumps([msg()]))]
    if channel is not None:
        files.append(("messages/c7/channel.json", channel if isinstance(channel, str) else json.dumps(channel)))
    files += others
    labels = dim.file_labels(entries_df(spark, files)).collect()
    assert [r.channel_name for r in labels] == [expected]


@pytest.mark.parametrize("raw,cleaned", [
    ("Direct Message with sam#0", "sam#0"),
    (" dev#0 ", "dev"),
    ("group message with  a, b ", "a, b"),
    ("plain", "plain"),
    ("\tpadded ", "padded"),
    ("", ""),
    (None, ""),
])
def test_clean_names(spark, raw, cleaned):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(clean_name(F.col("raw")).alias("c")).first().c == cleaned
