"""Naming dimensions read from archive entries: channels, guilds, labels.

An archive (one upload) holds message files ``.../c<id>/messages.json``,
a ``channel.json`` beside each, a channel index ``messages/index.json``
and guild files ``guilds/index.json`` and ``guilds/<id>/guild.json``.
Each dimension here is a small table keyed by upload; message rows are
labelled by joining them, never by per-row lookups.  Every join key
includes the upload, so one archive's names never label another's
messages, and a malformed file only loses itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions import json as J
from chatterlens.functions.expressions import clean_name, unicode_trim

UNKNOWN = "Unknown"
GUILD_SEPARATOR = " • "


def clean_names(messages: DataFrame, column: str = "channel_name") -> DataFrame:
    """Each distinct non-null raw label with its cleaned form."""
    raw = messages.select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", clean_name(F.col("raw")).alias("cleaned"))


def is_message_file(path: Column, kind: Column) -> Column:
    """A message file: a file whose path contains 'messages' and ends 'messages.json'."""
    return (kind == "file") & path.contains("messages") & path.endswith("messages.json")


def message_files(entries: DataFrame) -> DataFrame:
    return entries.where(is_message_file(F.col("path"), F.col("kind")))


def without_message_bodies(entries: DataFrame) -> DataFrame:
    """All entries, with the text of those files only that names are read from.

    Stored, it serves every table of this module without reading the messages again.
    """
    names = F.col("path").rlike(r"(?i)(messages|guilds)/index\.json\z|guild\.json\z") | F.col("path").contains("channel.json")
    return entries.withColumn("body", F.when(names, F.col("body")))


def folder_of(path: Column) -> Column:
    """The path segment before the file name; '' without a '/'."""
    parts = F.split(path, "/", -1)
    return F.when(F.size(parts) > 1, F.element_at(parts, -2)).otherwise(F.lit(""))


def channel_id_of(path: Column) -> Column:
    folder = folder_of(path)
    return F.when(folder.startswith("c"), F.substring(folder, 2, 1 << 30)).otherwise(folder)


def channel_ids(entries: DataFrame) -> DataFrame:
    """Each message file's channel id: its folder minus one leading 'c'."""
    return message_files(entries).select("upload_id", "path",
                                         channel_id_of(F.col("path")).alias("channel_id"))


def _files_ending(entries: DataFrame, suffix_regex: str) -> DataFrame:
    return entries.where((F.col("kind") == "file") & F.col("path").rlike(suffix_regex))


def _is_named(name: Column) -> Column:
    """A registrable name: a string that is not blank."""
    return name.isNotNull() & (unicode_trim(name) != "")


def _latest(df: DataFrame, keys, value: str, order: Column) -> DataFrame:
    """One row per key: the value of the greatest ``order``."""
    return df.groupBy(*keys).agg(F.max_by(value, order).alias(value))


def channel_index(entries: DataFrame) -> DataFrame:
    """Channel id to cleaned index name, from ``messages/index.json`` (any case).

    A value is a string or an object whose ``name`` is a string.  Empty
    cleaned names are dropped; the latest index file wins.
    """
    files = _files_ending(entries, r"(?i)messages/index\.json\z")
    members = files.select("upload_id", "entry_no", F.posexplode(
        J.as_object(J.parse(F.col("body")))).alias("pos", "channel_id", "value"))
    raw = F.coalesce(J.string_or_null(F.col("value")),
                     J.string_or_null(J.member(F.col("value"), "name")))
    named = (members.select("upload_id", "entry_no", "pos", "channel_id", raw.alias("_raw"))
             .where(F.col("_raw").isNotNull())
             .select("upload_id", "entry_no", "pos", "channel_id",
                     clean_name(F.col("_raw")).alias("index_name"))
             .where(F.col("index_name") != ""))
    return _latest(named, ["upload_id", "channel_id"], "index_name",
                   F.struct("entry_no", "pos"))


def guild_index(entries: DataFrame) -> DataFrame:
    """Guild id to name, from ``guilds/index.json`` as an array or an object."""
    files = _files_ending(entries, r"(?i)guilds/index\.json\z")
    doc = J.parse(F.col("body"))
    first_named = ("name", "label", "value")
    arr = files.select("upload_id", "entry_no", F.posexplode(J.as_array(doc)).alias("pos", "e"))
    from_array = arr.select(
        "upload_id", "entry_no", "pos",
        J.string_or_null(J.member(F.col("e"), "id")).alias("guild_id"),
        J.string_or_null(J.first_present(F.col("e"), first_named)).alias("raw"))
    obj = files.select("upload_id", "entry_no",
                       F.posexplode(J.as_object(doc)).alias("pos", "guild_id", "e"))
    from_object = obj.select(
        "upload_id", "entry_no", "pos", "guild_id",
        F.coalesce(J.string_or_null(F.col("e")),
                   J.string_or_null(J.first_present(F.col("e"), first_named))).alias("raw"))
    both = from_array.unionByName(from_object)
    named = (both.where(_is_named(F.col("raw")))
             .select("upload_id", "entry_no", "pos", "guild_id",
                     clean_name(F.col("raw")).alias("guild_name"))
             .where((F.col("guild_id") != "") & (F.col("guild_name") != "")))
    return _latest(named, ["upload_id", "guild_id"], "guild_name", F.struct("entry_no", "pos"))


GUILD_DETAIL_PATH = r"(?i)guilds/([A-Za-z0-9_-]+)/guild\.json\z"


def _detail_id(doc: Column) -> Column:
    return F.coalesce(J.string_or_null(J.member(doc, "id")),
                      F.regexp_extract("path", GUILD_DETAIL_PATH, 1))


def _detail_name(doc: Column) -> Column:
    return J.string_or_null(J.first_present(doc, ("name", "label")))


def guild_details(entries: DataFrame) -> DataFrame:
    """Guild id to name from ``guilds/<folder>/guild.json``; latest entry wins."""
    files = _files_ending(entries, GUILD_DETAIL_PATH)
    doc = J.parse(F.col("body"))
    named = (files.select("upload_id", "entry_no", "path", doc.alias("_doc"))
             .where(F.col("_doc").isNotNull())
             .select("upload_id", "entry_no", _detail_id(F.col("_doc")).alias("guild_id"),
                     _detail_name(F.col("_doc")).alias("raw"))
             .where(_is_named(F.col("raw")))
             .select("upload_id", "entry_no", "guild_id", clean_name(F.col("raw")).alias("guild_name"))
             .where((F.col("guild_id") != "") & (F.col("guild_name") != "")))
    return _latest(named, ["upload_id", "guild_id"], "guild_name", F.col("entry_no"))


def merge_guilds(index: DataFrame, details: DataFrame) -> DataFrame:
    """One name per guild; a detail file overrides the index."""
    both = (index.withColumn("_prio", F.lit(0))
            .unionByName(details.withColumn("_prio", F.lit(1))))
    return _latest(both, ["upload_id", "guild_id"], "guild_name", F.col("_prio"))


def channel_json_path(message_path: Column) -> Column:
    """The message path with its first 'messages.json' replaced by 'channel.json'."""
    return F.regexp_replace(message_path, r"^(.*?)messages\.json", "$1channel.json")


def recipient_label_expr(meta: Column) -> Column:
    """'user#disc' (or 'user') per recipient object, joined by ', '; NULL if none."""
    recipients = F.try_variant_get(meta, "$.recipients", "array<variant>")

    def label(e: Column) -> Column:
        user = J.string_or_null(J.member(e, "username"))
        disc = J.non_null(J.member(e, "discriminator"))
        text = F.when(disc.isNotNull(), F.concat(user, F.lit("#"), J.as_text(disc))).otherwise(user)
        return F.when(user.isNotNull() & (user != ""), text)

    labels = F.filter(F.transform(recipients, label), lambda x: x.isNotNull())
    return F.when(F.size(labels) > 0, F.array_join(labels, ", "))


def channel_metadata(entries: DataFrame) -> DataFrame:
    """Each message file's ``channel.json`` projected to the naming fields."""
    files = message_files(entries).select("upload_id", "path",
                                          channel_json_path(F.col("path")).alias("_meta_path"))
    metas = entries.where((F.col("kind") == "file")
                          & F.col("path").contains("channel.json")).select(
        "upload_id", F.col("path").alias("_meta_path"), F.col("body").alias("_meta_body"))
    joined = files.join(metas, ["upload_id", "_meta_path"], "left")
    doc = J.parse(F.col("_meta_body"))
    found = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    meta = F.when(found, doc)
    guild = J.member(meta, "guild")
    inline = F.coalesce(J.string_or_null(guild), J.string_or_null(J.member(guild, "name")))
    is_dm = F.coalesce(F.try_variant_get(meta, "$.recipients", "array<variant>").isNotNull(),
                       F.lit(False))
    return joined.select(
        "upload_id", "path", found.alias("meta_found"),
        J.string_or_null(J.member(meta, "id")).alias("meta_id"),
        J.string_or_null(J.member(meta, "name")).alias("meta_name"),
        is_dm.alias("is_dm"),
        recipient_label_expr(meta).alias("recipient_label"),
        J.string_or_null(J.member(meta, "guild_id")).alias("guild_id"),
        inline.alias("inline_guild"))


def recipient_labels(entries: DataFrame) -> DataFrame:
    """Participant labels of conversations whose channel.json has a recipients array."""
    return (channel_metadata(entries).where(F.col("is_dm"))
            .select("upload_id", "path", "recipient_label"))


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def resolve_channels(metadata: DataFrame, ids: DataFrame, index: DataFrame) -> DataFrame:
    """Channel name from metadata name, participants, the index and the id."""
    m = (metadata.join(ids, ["upload_id", "path"], "left")
         .join(index, ["upload_id", "channel_id"], "left"))
    m = m.select("upload_id", "path", "is_dm", "guild_id", "inline_guild", "meta_found",
                 "index_name",
                 clean_name(F.col("meta_name")).alias("_c_name"),
                 clean_name(F.col("recipient_label")).alias("_c_recipients"),
                 clean_name(F.col("index_name")).alias("_c_index"),
                 clean_name(F.col("meta_id")).alias("_c_id"))
    chosen = F.when(F.col("meta_found"), F.coalesce(
        *[_nonempty(F.col(c)) for c in ("_c_name", "_c_recipients", "_c_index", "_c_id")]))
    m = m.withColumn("_name", F.coalesce(chosen, F.col("index_name"), F.lit("")))
    m = m.withColumn("_cleaned", clean_name(F.col("_name")))
    final = F.coalesce(_nonempty(F.col("_cleaned")), _nonempty(F.col("_c_index")), F.lit(UNKNOWN))
    return m.select("upload_id", "path", final.alias("channel_name"), "is_dm",
                    "guild_id", "inline_guild")


def placed_channels(resolved: DataFrame, guilds: DataFrame) -> DataFrame:
    """Each message file's display label, and where it belongs.

    The label is 'guild • channel' for guild channels, else the channel's name.
    ``place`` is 'direct' for conversations between people, 'server' for channels of a
    named guild (``server_name``), else 'other'.
    """
    g = guilds.select("upload_id", "guild_id", F.col("guild_name").alias("_guild"))
    m = resolved.join(g, ["upload_id", "guild_id"], "left")
    m = m.withColumn("_guild_raw", F.coalesce(_nonempty(F.col("_guild")), F.col("inline_guild")))
    m = m.withColumn("_guild_clean", clean_name(F.col("_guild_raw")))
    guild, name = F.col("_guild_clean"), F.col("channel_name")
    composed = F.when(name == UNKNOWN, guild).otherwise(
        F.concat(unicode_trim(guild), F.lit(GUILD_SEPARATOR), unicode_trim(name)))
    place = F.when(F.col("is_dm"), "direct").when(guild != "", "server").otherwise("other")
    return m.select("upload_id", "path", F.when(place == "server", composed).otherwise(name).alias("channel_name"),
                    place.alias("place"), F.when(place == "server", guild).alias("server_name"))


def file_places(entries: DataFrame) -> DataFrame:
    """(upload_id, path, channel_name, place, server_name) for every message file of every upload."""
    guilds = merge_guilds(guild_index(entries), guild_details(entries))
    resolved = resolve_channels(channel_metadata(entries), channel_ids(entries),
                                channel_index(entries))
    return placed_channels(resolved, guilds)


def file_labels(entries: DataFrame) -> DataFrame:
    """(upload_id, path, channel_name) for every message file of every upload."""
    return file_places(entries).select("upload_id", "path", "channel_name")
