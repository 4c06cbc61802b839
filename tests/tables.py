"""Build small in-memory tables with the export schemas, for hand-made test cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from adlens.sources import schemas
from adlens.sources.tables import Tables

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0, month: int = 1) -> dt.datetime:
    """A January 2024 instant in UTC."""
    return dt.datetime(2024, month, day, hour, minute, second, micro, tzinfo=UTC)


def _frame(spark: SparkSession, schema, rows: list[dict]):
    names = schema.fieldNames()
    data = []
    for r in rows:
        row = dict(r)
        if "event_time" in names and "event_date" not in row and row.get("event_time") is not None:
            row["event_date"] = row["event_time"].date()
        data.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(data, schema)


def make_tables(spark: SparkSession, impressions=(), clicks=(), activities=(), campaigns=(), placements=(),
                keywords=(), activity_names=()) -> Tables:
    return Tables(
        impressions=_frame(spark, schemas.IMPRESSIONS, list(impressions)),
        clicks=_frame(spark, schemas.CLICKS, list(clicks)),
        activities=_frame(spark, schemas.ACTIVITIES, list(activities)),
        campaigns_raw=_frame(spark, schemas.CAMPAIGNS, list(campaigns)),
        placements_raw=_frame(spark, schemas.PLACEMENTS, list(placements)),
        keywords_raw=_frame(spark, schemas.KEYWORDS, list(keywords)),
        activity_names_raw=_frame(spark, schemas.ACTIVITY_NAMES, list(activity_names)),
    )
