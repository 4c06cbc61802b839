"""Declared schemas of the ad-server exports and their lookups.

Identifiers are strings (cookie ids are not numeric, and other ids must keep
leading zeros and never be compared as numbers).  Event times are UTC
instants with microsecond precision; ``event_date`` is the advertiser's
reporting date and the natural partition column of every event log.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, TS, D, L = StringType(), TimestampType(), DateType(), LongType()

IMPRESSIONS = _schema(
    ("user_id", S), ("advertiser_id", S), ("campaign_id", S), ("ad_id", S),
    ("placement_id", S), ("site_id", S), ("event_time", TS), ("event_date", D),
    ("event_sub_type", S), ("measurable_imps", L), ("viewable_imps", L),
)

CLICKS = _schema(
    ("user_id", S), ("advertiser_id", S), ("campaign_id", S), ("placement_id", S),
    ("site_id", S), ("keyword_id", S), ("event_time", TS), ("event_date", D),
    ("event_sub_type", S),
)

ACTIVITIES = _schema(
    ("user_id", S), ("activity_id", S), ("advertiser_id", S), ("campaign_id", S),
    ("placement_id", S), ("site_id", S), ("event_time", TS), ("event_date", D),
    ("event_sub_type", S), ("custom_var", S),
)

CAMPAIGNS = _schema(("campaign_id", S), ("campaign", S), ("advertiser_id", S))
PLACEMENTS = _schema(("placement_id", S), ("placement", S), ("campaign_id", S))
KEYWORDS = _schema(("keyword_id", S), ("ad_group", S))
ACTIVITY_NAMES = _schema(("activity_id", S), ("activity", S))

# Table name -> declared schema.  The names are those of the export files.
EVENT_LOGS = {
    "ad_impressions": IMPRESSIONS,
    "ad_clicks": CLICKS,
    "site_activities": ACTIVITIES,
}
LOOKUPS = {
    "campaign_lookup": CAMPAIGNS,
    "placement_lookup": PLACEMENTS,
    "keyword_lookup": KEYWORDS,
    "activity_lookup": ACTIVITY_NAMES,
}
ALL_TABLES = {**EVENT_LOGS, **LOOKUPS}

# Key column of each lookup.
LOOKUP_KEYS = {
    "campaign_lookup": "campaign_id",
    "placement_lookup": "placement_id",
    "keyword_lookup": "keyword_id",
    "activity_lookup": "activity_id",
}
