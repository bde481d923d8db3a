"""Streams and stores: final results equal the batch jobs, restarts lose nothing."""

import os

import pyarrow.parquet as pq
import pytest

from chatterlens.operators import calendar as cal
from chatterlens.operators import signals as sig
from chatterlens.operators import volume as vol
from chatterlens.sources import tables
from chatterlens.streaming import jobs as streams
from helpers import assert_same, rows_of


def split_table(src_root, table, dest, parts=3):
    """Copy one table into ``parts`` Parquet files, rows dealt round-robin."""
    t = pq.read_table(f"{src_root}/{table}.parquet")
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"{table}-{i}.parquet")
        pq.write_table(t.take(list(range(i, t.num_rows, parts))), path)
        files.append(path)
    return files


def test_day_counts_survive_restart(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    files = split_table(sf001, "chat_messages", src)
    held = files[-1] + ".held"
    os.rename(files[-1], held)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    streams.stream_account_day_counts(spark, src, out, ckpt, max_files=1)
    os.rename(held, files[-1])
    got = streams.stream_account_day_counts(spark, src, out, ckpt, max_files=1)
    expected = cal.active_dates(tables.chat_messages(spark, sf001))
    assert_same(rows_of(got), rows_of(expected.select(*got.columns)))


def test_signal_stream_equals_batch(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    split_table(sf001, "chat_messages", src)
    got = streams.stream_signal_counts(spark, src, os.path.join(scratch_dir, "out"),
                                       os.path.join(scratch_dir, "ckpt"), max_files=1)
    m = tables.chat_messages(spark, sf001)
    expected = vol.total_messages(m).join(sig.signal_counts(m), "account_id")
    assert_same(rows_of(got), rows_of(expected.select(*got.columns)))
