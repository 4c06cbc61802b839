"""Stored tables by reporting date, replaced date by date without ever losing the earlier state.

Every write gets a folder of its own below ``<root>/<table>``, and no file is
changed afterwards.  A small commit record then says which write holds each date.
Readers take the latest record, so a write that was stopped is never seen, a date
left without rows has none, and the earlier rows stay until the new ones are whole.

The record also keeps a digest of the rows that each date was made from.  It does
not depend on their order, and tells changed rows even if their number stays.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, MapType, StringType, StructField, StructType

from adlens.plans.storage import read_stored, write_table


class Part(NamedTuple):
    """Where one date's rows are, and the digest of what they were made from."""

    write: str
    digest: str


PART = StructType([StructField("write", StringType()), StructField("digest", StringType())])
COMMIT = StructType([StructField("version", LongType()), StructField("dates", MapType(StringType(), PART))])
# Partition columns of the stored tables; the names must not clash with those of the rows.
WRITE, DATE = "stored_write", "stored_date"
UNDATED = ""


def on(days: Iterable[str], column: str = "event_date") -> Column:
    """The row's date is one of ``days``, written as in a commit; rows without a date have the day ``UNDATED``."""
    days = set(days)
    dated = F.col(column).isin([dt.date.fromisoformat(day) for day in sorted(days - {UNDATED})])
    return (F.coalesce(dated, F.lit(False)) | F.col(column).isNull()) if UNDATED in days else dated


def day_name(column: str = "event_date") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(UNDATED))


def digests(*logs: DataFrame) -> dict[str, str]:
    """For every date in the logs, a digest of its rows: their number and two sums of row hashes."""
    rows = []
    for number, log in enumerate(logs):
        # A missing value changes no hash, so its place is hashed too.
        values = [c for name in log.columns for c in (F.col(name), F.col(name).isNull())]
        rows.append(log.select(day_name().alias("day"), *[
            F.xxhash64(F.lit(2 * number + seed), *values).cast("decimal(38,0)").alias(f"h{seed}") for seed in (0, 1)]))
    found = reduce(DataFrame.union, rows).groupBy("day").agg(
        F.concat_ws(":", F.count("*"), F.sum("h0"), F.sum("h1")).alias("digest"))
    return {r["day"]: r["digest"] for r in found.collect()}


def latest(spark: SparkSession, root: str) -> tuple[int, dict[str, Part]]:
    """The latest commit: its version, and the part of each date."""
    commits = read_stored(spark, f"{root}/_log/*", COMMIT, "json")
    last = commits and commits.orderBy(F.desc("version")).first()
    return (last["version"], {day: Part(*part) for day, part in last["dates"].items()}) if last else (0, {})


def replace_dates(tables: dict[str, DataFrame], root: str, days: dict[str, str], gone: Iterable[str] = ()) -> None:
    """Store the rows of ``days`` (each with its digest) in all tables, and forget the dates in ``gone``.

    Every table has an ``event_date``.  Nothing changes for readers until all are written.
    """
    spark, write = next(iter(tables.values())).sparkSession, f"w{uuid.uuid4().hex}"
    for name, rows in tables.items():
        if days:
            write_table(rows.withColumn(DATE, F.col("event_date")), f"{root}/{name}/{WRITE}={write}", [DATE])
    version, done = latest(spark, root)
    done = {day: part for day, part in done.items() if day not in set(gone)} | {
        day: Part(write, digest) for day, digest in days.items()}
    commit = spark.createDataFrame([(version + 1, done)], COMMIT)
    commit.coalesce(1).write.json(f"{root}/_log/{uuid.uuid4().hex}")


def stored_rows(spark: SparkSession, root: str, name: str, schema: StructType,
                parts: dict[str, Part] | None = None) -> DataFrame:
    """The rows of a stored table, by the latest commit or the given ``parts`` of one."""
    parts = latest(spark, root)[1] if parts is None else parts
    full = StructType([*schema.fields, StructField(WRITE, StringType()), StructField(DATE, DateType())])
    rows = read_stored(spark, f"{root}/{name}", full) if parts else None
    if rows is None:
        return spark.createDataFrame([], schema)
    writes: dict[str, list[str]] = {}
    for day, part in parts.items():
        writes.setdefault(part.write, []).append(day)
    return rows.where(reduce(or_, [(F.col(WRITE) == write) & on(days, DATE) for write, days in writes.items()])).select(
        *schema.fieldNames())


def merge_delivery(delivery: DataFrame, root: str, name: str) -> DataFrame:
    """Make the stored log equal to a whole new delivery, replacing changed dates only.

    Returns one row per date in either: ``event_date``, ``rows_before``,
    ``rows_after``, ``removed_rows`` and ``added_rows`` (rows without a counterpart
    equal in every column on the other side) and ``changed``.
    """
    spark, schema = delivery.sparkSession, delivery.schema
    _, before = latest(spark, root)
    after = digests(delivery)
    changed = {day for day in before.keys() | after.keys() if day not in before or before[day].digest != after.get(day)}
    if changed:
        replace_dates({name: delivery.where(on(changed))}, root, {day: after[day] for day in changed & after.keys()},
                      changed - after.keys())
    _, now = latest(spark, root)
    # Both sides are read from stored files, which later merges leave as they are.
    sides = [stored_rows(spark, root, name, schema, {day: part for day, part in parts.items() if day in changed})
             .select("*", F.lit(b).alias("b"), F.lit(1 - b).alias("a")) for parts, b in ((before, 1), (now, 0))]
    rows = sides[0].union(sides[1]).groupBy(*schema.fieldNames()).agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    differing = rows.groupBy(day_name().alias("day")).agg(
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("added"))
    count = lambda digest: int(digest.split(":")[0]) if digest else 0
    dates = spark.createDataFrame(
        [(day, count(before[day].digest) if day in before else 0, count(after.get(day))) for day in before.keys() | after.keys()],
        "day string, rows_before long, rows_after long")
    added, removed = (F.coalesce(name, F.lit(0)) for name in ("added", "removed"))
    return dates.join(differing, "day", "left").select(
        F.when(F.col("day") != UNDATED, F.col("day")).cast("date").alias("event_date"), "rows_before", "rows_after",
        removed.alias("removed_rows"), added.alias("added_rows"), (added + removed > 0).alias("changed"))
