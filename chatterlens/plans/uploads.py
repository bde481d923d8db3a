"""Recaps that follow uploads: one for each upload, and a store of ready recaps kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.expressions import utc_date
from chatterlens.operators.scope import PREFERRED_YEAR, default_year_expr, with_year
from chatterlens.plans.recap import RECAP_FIELDS, recap_all_time, recap_every_year, recap_fields, recap_table

RECAP_KEYS = ["upload_id"]


def recap_uploads(uploads: DataFrame, audit: DataFrame, messages: DataFrame, preferred: int = PREFERRED_YEAR) -> DataFrame:
    """Each upload's first recap, over its own messages of the automatically chosen year.

    The day of the upload counts as the day the recap is asked for.  Uploads without a
    message have their audit status and no recap.
    """
    dated = with_year(messages)
    years = dated.groupBy("upload_id").agg(F.array_sort(F.collect_set("year")).alias("years"))
    chosen = uploads.select("upload_id", "uploaded_at").join(years, "upload_id").select(
        "upload_id", "years", default_year_expr(F.col("years"), utc_date("uploaded_at"), preferred).alias("year"))
    scoped = dated.join(chosen.select("upload_id", "year"), ["upload_id", "year"], "left_semi")
    recaps = recap_table(scoped, RECAP_KEYS).joined.join(chosen, "upload_id")
    fields = recap_fields(F.lit(False), F.col("year").cast("string"), F.reverse("years"))
    recaps = recaps.select("upload_id", *(fields[name].alias(name) for name in RECAP_FIELDS))
    return audit.select("upload_id", "account_id", "status").join(recaps, "upload_id", "left").select(
        "upload_id", "account_id", "status", *RECAP_FIELDS)


def ready_recaps(messages: DataFrame) -> DataFrame:
    """Every account's recaps: one for all time, and one for each year with messages.

    Both kinds share the signals and the calendar, counted by year.
    """
    return recap_all_time(with_year(messages), within=["year"]).unionByName(recap_every_year(messages))
