"""Loading and incremental maintenance of stored tables.

All tables are kept by reporting date with :mod:`adlens.plans.versions`: each
merge writes new files and then commits them, so a stopped merge is redone and
never harms what was stored before.

* :func:`load_event_logs` lands the raw exports, checked against their declared
  schemas; loading a corrected export again replaces the changed dates only.
* :func:`merge_distinct` merges a delivery into a table holding each distinct
  row once.  Only the delivered dates are read, merged and rewritten.
* :func:`upsert_exposure` and :func:`refresh_journey` keep derived tables current
  date by date.  A date whose log rows changed is made again, all others are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from adlens.config import Study
from adlens.functions.columns import identified
from adlens.operators import journey as jr
from adlens.operators import overlap as ov
from adlens.operators.common import in_scope
from adlens.plans.versions import UNDATED, day_name, latest, merge_delivery, on, replace_dates, stored_rows
from adlens.sources import schemas
from adlens.sources.tables import Tables, read_named


# --- loading ------------------------------------------------------------------------

def merge_logs(logs: dict[str, DataFrame], root: str) -> DataFrame:
    """Make the stored logs equal to a new delivery; what changed per ``log`` and date.

    See :func:`adlens.plans.versions.merge_delivery`.
    """
    return reduce(DataFrame.unionByName, [
        merge_delivery(rows, f"{root}/{name}", "rows").select(F.lit(name).alias("log"), "*") for name, rows in logs.items()])


def stored_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    return stored_rows(spark, f"{root}/{name}", "rows", schemas.EVENT_LOGS[name])


def load_event_logs(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Land the three exports below ``out`` by reporting date; rows stored per log and date.

    Each export is checked against its declared schema first, so a missing or
    mistyped column fails the load.  The returned counts are read back from
    the stored tables.
    """
    merge_logs({name: read_named(spark, data_dir, name, validate=True) for name in schemas.EVENT_LOGS}, out)
    return reduce(DataFrame.unionByName, [
        stored_log(spark, out, name).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("log"), "event_date", "rows") for name in schemas.EVENT_LOGS])


def merge_distinct(batch: DataFrame, target: str) -> None:
    """Merge ``batch`` into the table at ``target`` so that it holds each distinct row once.

    Rows are equal when every column is equal, nulls included.  Only the dates of
    the batch take part: their stored rows are read, united with the batch and
    written anew.
    """
    spark = batch.sparkSession
    _, done = latest(spark, target)
    days = {r["day"] for r in batch.select(day_name().alias("day")).distinct().collect()}
    current = stored_rows(spark, target, "rows", batch.schema, {day: part for day, part in done.items() if day in days})
    if days:
        replace_dates({"rows": current.unionByName(batch).distinct()}, target, dict.fromkeys(days, ""))


def _merge_dates(spark: SparkSession, now: dict[str, str], dates: list, root: str,
                 parts: Callable[[Column], dict[str, DataFrame]]) -> None:
    """Store ``parts`` of those dates that are new or have other rows than when they were merged.

    ``now`` has the digest of each date's log rows.  ``parts`` gets the condition
    that selects the dates and returns the tables to store, each with an
    ``event_date``; a date is replaced as a whole, and one that lost all its rows
    is forgotten.
    """
    _, done = latest(spark, root)
    days = {day.isoformat() if day else UNDATED for day in dates}
    changed = {day: now[day] for day in days & now.keys() if day not in done or done[day].digest != now[day]}
    gone = (days - now.keys()) & done.keys()
    if changed or gone:
        replace_dates(parts(on(changed)), root, changed, gone)


# --- per-user exposure upsert -----------------------------------------------------------

EXPOSURE_KEYS = ["user_id", *ov.SEGMENT]
EXPOSURE = StructType([*(StructField(c, StringType()) for c in EXPOSURE_KEYS), StructField("impressions", LongType())])


def upsert_exposure(t: Tables, study: Study, dates: list, root: str, now: dict[str, str]) -> None:
    """Merge the impressions of ``dates`` into the stored per-user segment counts; ``now`` has the digests of all dates."""
    def parts(chosen: Column) -> dict[str, DataFrame]:
        day = replace(t, impressions=t.impressions.where(chosen))
        return {"exposure": ov.daily_exposure(ov.enriched_impressions(day, study), study)}

    _merge_dates(t.impressions.sparkSession, now, dates, root, parts)


def current_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Impressions per user and segment over all merged dates."""
    return stored_rows(spark, root, "exposure", EXPOSURE).groupBy(*EXPOSURE_KEYS).agg(
        F.sum("impressions").alias("impressions"))


# --- incremental journey -----------------------------------------------------------------

STEPS = StructType([StructField("user_id", StringType()), StructField("activity", StringType()),
                    StructField("event_time", schemas.TS)])
FLAG_PARTS = StructType([
    StructField("user_id", StringType()), StructField("has_login", BooleanType()),
    StructField("has_approval", BooleanType()), StructField("first_login", LongType()),
    StructField("last_approval", LongType()), StructField("has_conversion", BooleanType()),
])


def refresh_journey(t: Tables, study: Study, dates: list, root: str, now: dict[str, str]) -> None:
    """Store the journey rows, exposed users and flag parts that ``dates`` bring.

    Activities of users not exposed yet are stored too: they join the journey
    once an ad reaches the user, on whatever date that is delivered.
    """
    def parts(chosen: Column) -> dict[str, DataFrame]:
        day = replace(t, impressions=t.impressions.where(chosen), clicks=t.clicks.where(chosen),
                      activities=t.activities.where(chosen))
        keep = ("event_date",)
        known = day.activities.where(identified("user_id", study.anonymous_user))
        exposed = [in_scope(log, study).where(identified("user_id", study.anonymous_user))
                   .select("user_id", "event_date").distinct() for log in (day.impressions, day.clicks)]
        return {
            "media": reduce(DataFrame.unionByName, [
                jr.search_click_touches(day, study, keep), jr.display_click_touches(day, study, keep),
                jr.display_impression_touches(day, study, keep)]),
            "activities": jr.labelled_activities(known, day, study, keep),
            "exposed": exposed[0].unionByName(exposed[1]).distinct(),
            "flags": jr.flag_aggregates(day, study, ("user_id", "event_date")),
        }

    _merge_dates(t.impressions.sparkSession, now, dates, root, parts)


def current_journey(spark: SparkSession, root: str) -> DataFrame:
    """The journey over all merged dates, each row with its user's flags over all of them.

    A user's exposure and flags come from one grouping, so all steps meet their users in
    a single join.  It leaves out activities of users never exposed; media always has one.
    """
    _, parts = latest(spark, root)
    exposed = stored_rows(spark, root, "exposed", StructType(STEPS.fields[:1]), parts).withColumn("exposed", F.lit(True))
    facts = stored_rows(spark, root, "flags", FLAG_PARTS, parts)
    users = jr.combined_flags(facts.unionByName(exposed, allowMissingColumns=True), "exposed")
    steps = [stored_rows(spark, root, name, STEPS, parts) for name in ("media", "activities")]
    return jr.with_flags(steps[0].unionByName(steps[1]), users, "exposed").where("exposed").drop("exposed")
