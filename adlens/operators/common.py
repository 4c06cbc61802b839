"""Building blocks shared by every analysis: scoping, lookup enrichment, tag roles."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import Study, Tags
from adlens.functions.columns import (
    contains,
    identified,
    in_dates,
    name_token,
    starts_with_any,
    tier,
)
from adlens.sources.tables import Tables


def delivered(log: DataFrame, study: Study) -> DataFrame:
    """Impressions or clicks of any advertiser inside the study's reporting dates and campaigns.

    The conditions reach the Parquet scan as pushed filters, and the date
    bounds prune ``event_date`` partitions of tables written by the loaders.
    """
    rows = log.where(in_dates("event_date", study.start_date, study.end_date))
    return rows.where(F.col("campaign_id").isin(list(study.campaign_ids))) if study.campaign_ids else rows


def of_advertisers(study: Study) -> Column:
    return F.col("advertiser_id").isin(list(study.advertiser_ids))


def in_scope(log: DataFrame, study: Study) -> DataFrame:
    """Impressions or clicks of the study's advertisers inside its reporting dates and campaigns."""
    return delivered(log, study).where(of_advertisers(study))


def on_dates_of(tags: Tags, study: Study) -> Column:
    """The activity's reporting date is one on which tags of a kind count."""
    return in_dates("event_date", *(tags.dates or (study.start_date, study.end_date)))


def known_users(log: DataFrame, study: Study) -> DataFrame:
    return log.where(identified("user_id", study.anonymous_user))


def campaign_names(t: Tables) -> DataFrame:
    return t.campaigns.select("campaign_id", "campaign")


def campaign_classes(t: Tables, study: Study) -> DataFrame:
    """Per campaign id: name, whether it is paid search, and its tier."""
    return t.campaigns.select(
        "campaign_id",
        "campaign",
        F.coalesce(contains("campaign", study.search_marker), F.lit(False)).alias("is_search"),
        tier("campaign", study.tier_rules, study.default_tier).alias("tier"),
    )


def placement_names(t: Tables) -> DataFrame:
    return t.placements.select("placement_id", "placement")


def with_campaign(df: DataFrame, t: Tables, name: str = "campaign") -> DataFrame:
    """Left-join the campaign name; null when the id is null or unknown."""
    return df.join(campaign_names(t).withColumnRenamed("campaign", name), "campaign_id", "left")


def with_partner(df: DataFrame, t: Tables, study: Study, name: str = "partner") -> DataFrame:
    """Left-join the placement name and keep its partner token."""
    pl = placement_names(t).select(
        "placement_id",
        name_token("placement", study.taxonomy.partner, study.taxonomy.delimiter).alias(name),
    )
    return df.join(pl, "placement_id", "left")


def with_tags(activities: DataFrame, t: Tables) -> DataFrame:
    """Activities with their tag's name in ``tag``; null when the tag is unknown."""
    return activities.join(t.activity_names.select("activity_id", F.col("activity").alias("tag")), "activity_id", "left")


def is_one_of(tags: Tags) -> Column:
    """The row's ``tag`` or ``activity_id`` belongs to a kind of tags."""
    named = starts_with_any("tag", tags.prefixes)
    return named | F.coalesce(F.col("activity_id").isin(list(tags.ids)), F.lit(False)) if tags.ids else named


def with_roles(activities: DataFrame, t: Tables, study: Study) -> DataFrame:
    """Activities with their tag's name and, for each role, whether they play it on their date.

    Activities on dates on which no role counts are left out; unknown tags play
    no role unless the study names their ids.
    """
    roles = {"is_conversion": study.conversions, "is_login": study.logins, "is_approval": study.approvals,
             "is_target": study.targets, "is_start": study.starts}
    rows = activities.where(reduce(or_, [on_dates_of(tags, study) for tags in roles.values()]))
    return with_tags(rows, t).withColumns({
        name: F.coalesce(is_one_of(tags) & on_dates_of(tags, study), F.lit(False)) for name, tags in roles.items()})
