"""Ready-to-run jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the tables
(``chat_messages.parquet``, ``uploads.parquet``, ``archive_entries.parquet``,
``recap_requests.parquet``) and returns a lazy DataFrame.  They fix the
parameters a scheduled report uses; the operators they call take the
parameters as arguments for other uses.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.expressions import utc_date
from chatterlens.operators import approx
from chatterlens.operators import calendar as cal
from chatterlens.operators import dimensions as dim
from chatterlens.operators import ingest as ing
from chatterlens.operators import rankings as rk
from chatterlens.operators import scope as sc
from chatterlens.operators import sequences as seq
from chatterlens.operators import signals as sig
from chatterlens.operators import volume as vol
from chatterlens.plans import deck, recap, uploads
from chatterlens.plans.requests import recap_by_request as _recap_by_request
from chatterlens.session import checkpoint_root
from chatterlens.sources import archives, sinks, tables
from chatterlens.sources.store import KeyedStore
from chatterlens.streaming import jobs as streams

FLAGSHIP_YEAR = 2024
LEGACY_YEAR = 2025
SCOPE_AS_OF = date(2026, 2, 15)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return tables.chat_messages(spark, root)


# Volume and dates.
def total_messages(spark, root): return vol.total_messages(_messages(spark, root))
def text_stats(spark, root): return vol.text_stats(_messages(spark, root))
def date_stats(spark, root): return vol.date_stats(_messages(spark, root))
def ghosting_days(spark, root): return vol.ghosting_days(_messages(spark, root))


# Calendar.
def hourly_distribution(spark, root): return cal.hourly_distribution(_messages(spark, root))
def weekday_distribution(spark, root): return cal.weekday_distribution(_messages(spark, root))
def monthly_distribution(spark, root): return cal.monthly_distribution(_messages(spark, root))
def active_dates(spark, root): return cal.active_dates(_messages(spark, root))
def calendar_counts(spark, root): return cal.calendar_counts(_messages(spark, root))
def peak_hour(spark, root): return cal.peak_hour(_messages(spark, root))
def peak_day(spark, root): return cal.peak_day(_messages(spark, root))
def busiest_day(spark, root): return cal.busiest_day(_messages(spark, root))
def most_active_month(spark, root): return cal.most_active_month(_messages(spark, root))


def yearly_distribution(spark, root): return cal.yearly_distribution(_messages(spark, root))
def weekly_activity(spark, root): return cal.weekly_activity(_messages(spark, root))


# Sequences.
def longest_streak(spark, root): return seq.longest_streak(_messages(spark, root))
def burst_sequences(spark, root): return seq.burst_sequences(_messages(spark, root))
def conversation_starters(spark, root): return seq.conversation_starters(_messages(spark, root))


def channel_recap(spark, root): return seq.channel_recap(_messages(spark, root))


# Signals.
def signal_counts(spark, root): return sig.signal_counts(_messages(spark, root))
def signal_counts_legacy(spark, root): return sig.signal_counts_legacy(_messages(spark, root))


# Rankings.
def top_channels(spark, root): return rk.top_channels(_messages(spark, root))


def top_channels_2024(spark, root):
    """The flagship report: each account's ten busiest channels of 2024."""
    return rk.top_channels(_messages(spark, root), year=FLAGSHIP_YEAR)


def top_channels_by_year(spark, root): return rk.top_channels_by_year(_messages(spark, root))
def top_words(spark, root): return rk.top_words(_messages(spark, root))
def top_emojis(spark, root): return rk.top_emojis(_messages(spark, root))
def top_emoji_names(spark, root): return rk.top_emoji_names(_messages(spark, root))
def total_emojis(spark, root): return rk.total_emojis(_messages(spark, root))
def longest_message(spark, root): return rk.longest_message(_messages(spark, root))


# Scope.
def messages_in_year(spark, root):
    return sc.messages_in_year(_messages(spark, root), FLAGSHIP_YEAR)


def available_years(spark, root): return sc.available_years(_messages(spark, root))


def default_year(spark, root):
    return sc.default_year(tables.recap_requests(spark, root), _messages(spark, root))


def scope_to_default_year(spark, root):
    return sc.scope_to_default_year(_messages(spark, root), SCOPE_AS_OF)


def read_messages_range(spark, root):
    start = datetime(LEGACY_YEAR, 1, 1, tzinfo=timezone.utc)
    end = datetime(LEGACY_YEAR + 1, 1, 1, tzinfo=timezone.utc)
    return sc.read_range(_messages(spark, root), start, end)


def fleet_year_totals(spark, root): return sc.fleet_year_totals(_messages(spark, root))


# Recaps and deck tables.
def recap_all_time(spark, root): return recap.recap_all_time(_messages(spark, root))
def recap_every_year(spark, root): return recap.recap_every_year(_messages(spark, root))
def recap_legacy_2025(spark, root): return recap.recap_legacy_year(_messages(spark, root), LEGACY_YEAR)


def recap_by_request(spark, root):
    return sinks.stored_dataset(_recap_by_request(tables.recap_requests(spark, root), _messages(spark, root)),
                                _run_folder(spark, "recap_by_request", root))


def engagement_rates(spark, root): return deck.engagement_rates(recap_all_time(spark, root))
def chronotypes(spark, root): return deck.chronotypes(recap_all_time(spark, root))
def deck_highlights(spark, root): return deck.deck_highlights(recap_all_time(spark, root))
def recap_summary(spark, root): return deck.recap_summary(recap_all_time(spark, root))
def chronotype_segments(spark, root): return deck.chronotype_segments(recap_all_time(spark, root))


# Archive ingest.  Parsing tolerates repeated JSON keys (the last wins).
def _entries(spark: SparkSession, root: str) -> DataFrame:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return tables.archive_entries(spark, root)


def clean_names(spark, root): return dim.clean_names(_messages(spark, root))
def channel_ids(spark, root): return dim.channel_ids(_entries(spark, root))
def channel_index(spark, root): return dim.channel_index(_entries(spark, root))
def guild_index(spark, root): return dim.guild_index(_entries(spark, root))
def guild_details(spark, root): return dim.guild_details(_entries(spark, root))


def merge_guilds(spark, root):
    e = _entries(spark, root)
    return dim.merge_guilds(dim.guild_index(e), dim.guild_details(e))


def recipient_labels(spark, root): return dim.recipient_labels(_entries(spark, root))
def channel_metadata(spark, root): return dim.channel_metadata(_entries(spark, root))


def resolve_channels(spark, root):
    e = _entries(spark, root)
    r = dim.resolve_channels(dim.channel_metadata(e), dim.channel_ids(e), dim.channel_index(e))
    return r.select("upload_id", "path", "channel_name", "is_dm")


def label_channels(spark, root): return dim.file_labels(_entries(spark, root))
def explode_message_files(spark, root): return ing.explode_message_files(_entries(spark, root))
def conform_fields(spark, root): return ing.conform_fields(_entries(spark, root))
def normalize_timestamps(spark, root): return ing.normalize_timestamps(_entries(spark, root))


class _Ingested:
    """Archive entries ingested once: elements and audit, both stored below ``folder``.

    The entries are read twice: for the files that names come from, and for the messages.
    """

    def __init__(self, uploads: DataFrame, entries: DataFrame, folder: str):
        names = sinks.stored_dataset(dim.without_message_bodies(entries), f"{folder}/names")
        elements = ing.labelled(ing.staged_elements(entries), names).withColumn("year", F.year(utc_date("ts")))
        #: Messages by UTC year; what was left out has no year.
        self.elements = sinks.stored_dataset(elements, f"{folder}/elements", "year")
        self.messages, self.uploads = ing.loaded_messages(self.elements), uploads
        self.audit = sinks.stored_dataset(ing.ingest_audit(uploads, names, self.elements), f"{folder}/audit")


def _ingested(spark: SparkSession, root: str, folder: str) -> _Ingested:
    return _Ingested(tables.uploads(spark, root), _entries(spark, root), folder)


def ingest_archives(spark, root):
    """Labelled messages of all archives; stored by year, with an audit of every upload beside them."""
    return _ingested(spark, root, _run_folder(spark, "ingest_archives", root)).messages


def ingest_landed_archives(landed: DataFrame, root: str, folder: str) -> DataFrame:
    """The same from the archives themselves, which lie below ``root``.

    ``landed`` has a row per upload: ``upload_id``, ``account_id``, ``archive_path`` (below
    ``root``) and ``is_folder``.  Messages by year, audit and the archives that can't be
    opened are stored below ``folder``.
    """
    spark = landed.sparkSession
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    scan = archives.ArchiveScan(landed, root, f"{folder}/splits")
    sinks.stored_dataset(scan.unreadable(), f"{folder}/unreadable")
    entries = scan.entries().join(landed.select("upload_id", "account_id", "archive_path"), "archive_path").drop("archive_path")
    # Unpacked once, as the archives are slower to read than a table.
    return _Ingested(landed, sinks.stored_dataset(entries, f"{folder}/entries"), folder).messages


def ingest_rejects(spark, root):
    """Every message file and element that ingest leaves out, stored with the reason."""
    folder = _run_folder(spark, "ingest_rejects", root)
    return sinks.stored_dataset(ing.ingest_rejects(ing.staged_elements(_entries(spark, root))), folder)


def ingest_audit(spark, root):
    return ing.ingest_audit(tables.uploads(spark, root), _entries(spark, root))


def archive_available_years(spark, root):
    return ing.archive_available_years(ing.loaded_messages(
        ing.staged_elements(_entries(spark, root)).withColumn("channel_name", F.lit(None))))


def recap_uploads(spark, root):
    """Every upload's first recap, or the reason why there is none."""
    found = _ingested(spark, root, _run_folder(spark, "recap_uploads", root))
    return uploads.recap_uploads(found.uploads, found.audit, found.messages)


def server_activity(spark, root):
    """Where people talk: messages per server of each upload, and in direct conversations."""
    entries = _entries(spark, root)
    return ing.server_activity(ing.labelled(ing.staged_elements(entries), entries))


def publish_recap_documents(spark, root):
    """Every recap as a JSON document, to be found by account and year."""
    return sinks.stored_for_lookup(recap.recap_documents(uploads.ready_recaps(_messages(spark, root))),
                                   _run_folder(spark, "publish_recap_documents", root), ["account_id", "year"])


def convert_message_files(spark, root):
    return sinks.stored_dataset(ing.convert_message_files(_entries(spark, root)),
                                _run_folder(spark, "convert_message_files", root))


def convert_export_folders(spark, root):
    return sinks.stored_dataset(ing.convert_export_folders(tables.uploads(spark, root), _entries(spark, root)),
                                _run_folder(spark, "convert_export_folders", root))


def upsert_reuploads(spark, root):
    """The message store after each account's latest good upload has replaced its messages, all in one commit."""
    folder = _run_folder(spark, "upsert_reuploads", root)
    found, stored = _ingested(spark, root, folder), _messages(spark, root)
    latest = ing.latest_ok_uploads(found.uploads, found.audit)
    store = KeyedStore(spark, f"{folder}/messages", ["account_id"], stored.schema)
    store.overwrite(stored)
    store.replace(ing.latest_messages(found.messages, latest).select(stored.columns), latest)
    return store.read()


def refresh_recap_store(spark, root):
    """The store of ready recaps after uploads: only accounts with a good one are computed anew."""
    folder = _run_folder(spark, "refresh_recap_store", root)
    found, before = _ingested(spark, root, folder), uploads.ready_recaps(_messages(spark, root))
    latest = ing.latest_ok_uploads(found.uploads, found.audit)
    store = KeyedStore(spark, f"{folder}/recaps", ["account_id"], before.schema)
    store.overwrite(before)
    store.replace(uploads.ready_recaps(ing.latest_messages(found.messages, latest)), latest)
    return store.read()


# Stores and streams.  Their output lives below the session's shared
# checkpoint folder, in a run folder named after the source, so a rerun
# over the same tables resumes (and finds nothing new) or overwrites.
def _run_folder(spark: SparkSession, name: str, source: str) -> str:
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/chatterlens/{name}/{digest}"


def write_messages_by_year(spark, root):
    out = _run_folder(spark, "write_messages_by_year", root) + "/messages"
    sinks.write_messages_by_year(_messages(spark, root), out)
    return sinks.read_messages(spark, out)


def stream_account_day_counts(spark, root):
    run = _run_folder(spark, "stream_account_day_counts", root)
    return streams.stream_account_day_counts(spark, root, f"{run}/out", f"{run}/checkpoint")


def stream_signal_counts(spark, root):
    run = _run_folder(spark, "stream_signal_counts", root)
    return streams.stream_signal_counts(spark, root, f"{run}/out", f"{run}/checkpoint")


def stream_ingest_entries(spark, root):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    run = _run_folder(spark, "stream_ingest_entries", root)
    return streams.stream_ingest_entries(spark, root, f"{run}/out", f"{run}/checkpoint")


def approx_top_words(spark, root): return approx.approx_top_words(_messages(spark, root))
