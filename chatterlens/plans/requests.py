"""Answering recap requests: one recap row per request, by its scope and profile.

A request names an account, a year, 'all', or nothing (the automatically
chosen year for its ``as_of`` day), and a profile.  Requests are reduced
to their distinct (account, scope) pairs, the messages are attached to
those scopes with equi-joins, and one recap plan computes every scope at
once.  Each request then reads its scope's row and applies its profile as
a column, so mixing current and legacy requests does not repeat work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.scope import default_year_expr, with_year, year_sets
from chatterlens.plans.recap import RECAP_FIELDS, recap_fields, recap_table

SCOPE_KEYS = ["account_id", "scope"]


def resolve_request_scopes(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Each request with its profile, scope text ('all' or a year) and the account's years."""
    ys = year_sets(messages)
    r = requests.join(ys, "account_id", "left")
    auto = default_year_expr(F.col("years"), F.col("as_of")).cast("string")
    scope = F.when(F.col("requested_year").isNull(), auto).otherwise(F.col("requested_year"))
    return r.select("request_id", "account_id",
                    F.coalesce("profile", F.lit("current")).alias("profile"),
                    scope.alias("scope"), "years")


def scoped_messages(messages: DataFrame, scopes: DataFrame) -> DataFrame:
    """Messages attached to every distinct (account, scope) they fall in.

    Year scopes join on (account, year), so each message meets at most one
    of them; 'all' scopes join on the account.  The scope tables hold one
    row per distinct requested scope, so they grow with requests, not with
    messages; AQE broadcasts them when small and splits skewed accounts
    otherwise.
    """
    distinct = scopes.select("account_id", "scope").where(F.col("scope").isNotNull()).distinct()
    year_scopes = (distinct.where(F.col("scope") != "all")
                   .select("account_id", "scope", F.col("scope").try_cast("bigint").alias("year"))
                   .where(F.col("year").isNotNull()))
    all_scopes = distinct.where(F.col("scope") == "all").select("account_id", "scope")
    by_year = with_year(messages).join(year_scopes, ["account_id", "year"], "inner").drop("year")
    by_all = messages.join(all_scopes, "account_id", "inner")
    return by_year.unionByName(by_all)


def recap_by_request(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """One recap row per request, with status 'ok' or 'no_messages'."""
    scopes = resolve_request_scopes(requests, messages)
    table = recap_table(scoped_messages(messages, scopes), SCOPE_KEYS)
    joined = scopes.join(table.joined, SCOPE_KEYS, "left")
    legacy = F.col("profile") == "legacy"
    all_years = F.reverse(F.col("years"))
    avail = F.when(legacy, F.col("scoped_years")).otherwise(all_years)
    fields = recap_fields(legacy, F.col("scope"), avail)
    ok = F.col("total_messages").isNotNull()
    return joined.select(
        "request_id", "account_id", "profile",
        F.when(ok, F.lit("ok")).otherwise(F.lit("no_messages")).alias("status"),
        F.col("scope").alias("year"),
        *[F.when(ok, fields[f]).alias(f) for f in RECAP_FIELDS if f != "year"])
