"""Streaming jobs over the event logs as they arrive.

Each job has the signature ``job(spark, data_dir, study=BANK_STUDY, out=None)``:
it watches the exports of ``data_dir``, processes every file that has arrived
(``availableNow``), keeps its progress in a checkpoint, and returns its stored
result.  Starting it again later processes only new files; stopping it at any
point and restarting neither loses nor repeats input.

Counts and flags are stored tables with one current row per key, into which each
micro-batch is merged (see :func:`adlens.streaming.sources.keep_current`).
De-duplication keeps its state in Structured Streaming, with no watermark, because
no row may be dropped for arriving late.  Where a result has to combine two streams
in any arrival order, each micro-batch is reduced and stored idempotently (see
:func:`adlens.streaming.sources.write_partials`), and the result is evaluated over
the stored partials with the batch operators.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import BANK_STUDY, Study
from adlens.functions.columns import zone_date
from adlens.operators import attribution as at
from adlens.operators import journey as jr
from adlens.operators import overlap as ov
from adlens.operators.common import with_roles
from adlens.sources import schemas
from adlens.sources.tables import load_tables, table_path
from adlens.streaming.sources import (
    BATCH_COLUMN,
    keep_current,
    read_log_stream,
    read_partials,
    run_available,
    stream_home,
    write_partials,
)


def _sums(keys: list[str], values: list[str]):
    """Combines rows into one per key, adding up the values."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def _schema_of(df: DataFrame):
    return df.schema


# --- landing and cleaning ---------------------------------------------------------------

def streaming_impression_ingest(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                                out: str | None = None) -> DataFrame:
    """Land impression files in a table partitioned by reporting date, each row exactly once.

    The file sink records each committed micro-batch in its own log, and
    readers of the table see only committed files, so a restart after a stop
    neither loses nor doubles rows.  Rows of a date are brought together first: a
    writing task sorts its rows by date, and so holds a part of a good size.
    """
    home = stream_home(spark, "impression_ingest", table_path(data_dir, "ad_impressions"), out)
    stream = read_log_stream(spark, data_dir, "ad_impressions").hint("rebalance", "event_date")
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{home}/_checkpoints/ingest")
        .partitionBy("event_date")
        .trigger(availableNow=True)
        .start(f"{home}/table")
    )
    run_available(q)
    cols = schemas.IMPRESSIONS.fieldNames()
    return spark.read.schema(schemas.IMPRESSIONS).parquet(f"{home}/table").select(*cols)


def streaming_redelivery_dedup(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                               out: str | None = None) -> DataFrame:
    """Drop verbatim re-delivered activity rows, keeping the first copy, however late the copy.

    The state store holds one entry per distinct row; there is no watermark
    because copies may arrive arbitrarily far apart.
    """
    home = stream_home(spark, "redelivery_dedup", table_path(data_dir, "site_activities"), out)
    stream = read_log_stream(spark, data_dir, "site_activities").dropDuplicates()
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{home}/_checkpoints/dedup")
        .trigger(availableNow=True)
        .start(f"{home}/table")
    )
    run_available(q)
    return spark.read.schema(schemas.ACTIVITIES).parquet(f"{home}/table").select(*schemas.ACTIVITIES.fieldNames())


# --- running aggregates ---------------------------------------------------------------------

def _one(name: str) -> Column:
    return F.lit(1).cast("long").alias(name)


def streaming_daily_delivery(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                             out: str | None = None) -> DataFrame:
    """Per reporting date, advertiser and campaign: impressions, viewability and distinct users.

    Stored are the counts per user, which keep the number of users exact, and the
    result itself.  Late rows change their own reporting date only.
    """
    key = ["event_date", "advertiser_id", "campaign_id"]
    home = stream_home(spark, "current_daily_delivery", table_path(data_dir, "ad_impressions"), out, study)
    rows = read_log_stream(spark, data_dir, "ad_impressions").select(
        *key, "user_id", _one("impressions"), F.col("measurable_imps").alias("measurable"),
        F.col("viewable_imps").alias("viewable"))

    def delivery(users: DataFrame) -> DataFrame:
        return users.groupBy(*key).agg(
            F.sum("impressions").alias("impressions"),
            *[F.coalesce(F.sum(v), F.lit(0).cast("long")).alias(v) for v in ("measurable", "viewable")],
            F.count("user_id").alias("users"))

    return keep_current(rows, home, _sums([*key, "user_id"], ["impressions", "measurable", "viewable"]), delivery)


def streaming_heavy_cookie_alerts(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                                  out: str | None = None, threshold: int = 200) -> DataFrame:
    """Cookies whose impressions on one reporting date reach ``threshold``, and in how many campaigns."""
    key = ["user_id", "event_date"]
    home = stream_home(spark, "current_heavy_cookies", table_path(data_dir, "ad_impressions"), out, study)
    rows = read_log_stream(spark, data_dir, "ad_impressions").where(F.col("user_id").isNotNull()).select(
        *key, "campaign_id", _one("impressions"))
    cookies = keep_current(
        rows, home, _sums([*key, "campaign_id"], ["impressions"]),
        lambda r: r.groupBy(*key).agg(F.sum("impressions").alias("impressions"), F.count("campaign_id").alias("campaigns")))
    return cookies.where(F.col("impressions") >= threshold)


def streaming_hourly_clicks(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                            out: str | None = None) -> DataFrame:
    """Clicks per campaign in one-hour event-time windows; late clicks still count."""
    home = stream_home(spark, "current_hourly_clicks", table_path(data_dir, "ad_clicks"), out, study)
    rows = read_log_stream(spark, data_dir, "ad_clicks").select(
        zone_date("event_time", 0).alias("event_date"), F.window("event_time", "1 hour")["start"].alias("window_start"),
        "campaign_id", _one("clicks"), F.col("keyword_id").isNotNull().cast("long").alias("search_clicks"))
    return keep_current(rows, home, _sums(["event_date", "window_start", "campaign_id"], ["clicks", "search_clicks"])).drop(
        "event_date")


# --- flags and conversions ----------------------------------------------------------------

def streaming_user_flags(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                         out: str | None = None) -> DataFrame:
    """Existing-customer and converter flags, one current row per user after each delivery.

    Kept per user are the kinds of tags seen, the earliest login and the latest
    approval, so activities may arrive in any order.
    """
    t = load_tables(spark, data_dir)
    home = stream_home(spark, "current_user_flags", table_path(data_dir, "site_activities"), out, study)
    acts = with_roles(read_log_stream(spark, data_dir, "site_activities"), t, study).where(F.col("user_id").isNotNull())
    undated = F.lit(None).cast("date").alias("event_date")  # a user's row belongs to no single date
    return keep_current(
        jr.flag_facts(acts, "user_id", undated), home, lambda rows: jr.merged_facts(rows, "user_id", "event_date"),
        lambda users: jr.flags_of(users, "event_date")).drop("event_date")


def streaming_post_view_converters(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                                   out: str | None = None) -> DataFrame:
    """Users converting within the post-view window of an audience impression, any arrival order.

    Impression batches are reduced to exposure cells (user, segment, bucket,
    count, first and last second) and activity batches to their conversion
    rows; both are stored per batch, and detection runs over the stored rows,
    so an impression arriving after its conversion still counts.
    """
    t = load_tables(spark, data_dir)
    home = stream_home(spark, "post_view_converters", data_dir, out, study)

    def cells(b: DataFrame) -> DataFrame:
        return ov.exposure_cells(ov.enriched_impressions(replace(t, impressions=b), study), study)

    def conversions(b: DataFrame) -> DataFrame:
        return with_roles(b, t, study).where("is_conversion").select(
            "user_id", "activity_id", "event_time", "event_date")

    run_available(write_partials(read_log_stream(spark, data_dir, "ad_impressions"), cells, home, "cells"))
    run_available(write_partials(read_log_stream(spark, data_dir, "site_activities"), conversions, home,
                                 "conversions"))
    empty_imps = spark.createDataFrame([], schemas.IMPRESSIONS)
    empty_acts = spark.createDataFrame([], schemas.ACTIVITIES)
    c = read_partials(spark, home, "cells", _schema_of(cells(empty_imps))).drop(BATCH_COLUMN)
    v = read_partials(spark, home, "conversions", _schema_of(conversions(empty_acts))).drop(BATCH_COLUMN)
    return ov.detections_from_cells(c, v, t, study)


def streaming_last_touch_attribution(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                                     out: str | None = None) -> DataFrame:
    """Last-touch credit for streamed conversions, touches arriving in any order.

    Conversion and touch batches are reduced to their attribution columns and
    stored per batch; the windowed last-touch model then runs over what has
    been stored, so a touch that arrives after its conversion still counts.
    """
    t = load_tables(spark, data_dir)
    home = stream_home(spark, "last_touch_attribution", data_dir, out, study)
    empty_imps = spark.createDataFrame([], schemas.IMPRESSIONS)
    empty_clicks = spark.createDataFrame([], schemas.CLICKS)

    def conversions(b: DataFrame) -> DataFrame:
        return at.credited_conversions(replace(t, activities=b), study)

    def impression_touches(b: DataFrame) -> DataFrame:
        return at.touch_rows(replace(t, impressions=b, clicks=empty_clicks), study)

    def click_touches(b: DataFrame) -> DataFrame:
        return at.touch_rows(replace(t, impressions=empty_imps, clicks=b), study)

    run_available(write_partials(read_log_stream(spark, data_dir, "site_activities"), conversions, home,
                                 "conversions"))
    run_available(write_partials(read_log_stream(spark, data_dir, "ad_impressions"), impression_touches, home,
                                 "impression_touches"))
    run_available(write_partials(read_log_stream(spark, data_dir, "ad_clicks"), click_touches, home,
                                 "click_touches"))
    touch_schema = impression_touches(empty_imps).schema
    conv = read_partials(spark, home, "conversions",
                         conversions(spark.createDataFrame([], schemas.ACTIVITIES)).schema).drop(BATCH_COLUMN)
    touches = (
        read_partials(spark, home, "impression_touches", touch_schema).drop(BATCH_COLUMN)
        .unionByName(read_partials(spark, home, "click_touches", touch_schema).drop(BATCH_COLUMN))
    )
    return at.last_touch_attribution(conv, touches, study)
