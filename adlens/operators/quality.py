"""Data-quality reports: re-delivered rows, late reporting dates, lookup keys and orphans.

The exports are known to be dirty: files are re-delivered, reporting dates lag,
lookups repeat keys and event logs reference ids the lookups lack.  These
reports measure each problem so that analyses can be trusted, and they
describe the lookups as the analyses read them (placement names parsed,
campaigns classified).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import Study
from adlens.functions.columns import name_token, token_count, zone_date
from adlens.operators.common import campaign_classes
from adlens.sources.tables import Tables


def _logs(t: Tables) -> dict[str, DataFrame]:
    return {"ad_impressions": t.impressions, "ad_clicks": t.clicks, "site_activities": t.activities}


def _lookups(t: Tables) -> dict[str, tuple[DataFrame, str]]:
    return {
        "campaign_lookup": (t.campaigns_raw, "campaign_id"),
        "placement_lookup": (t.placements_raw, "placement_id"),
        "keyword_lookup": (t.keywords_raw, "keyword_id"),
        "activity_lookup": (t.activity_names_raw, "activity_id"),
    }


def row_copies(log: DataFrame) -> DataFrame:
    """Per reporting date: ``rows`` and ``distinct_rows``, nulls equal to nulls.

    Equal rows have equal hashes, so a row whose hash occurs once on its date has no
    copy.  Only the others are compared in full: a task counts small keys, not
    whole rows.
    """
    hashed = log.withColumn("row_hash", F.xxhash64(*log.columns))
    found = hashed.groupBy("event_date", "row_hash").agg(F.count(F.lit(1)).alias("n"))
    repeated = found.where(F.col("n") > 1).select(F.col("event_date").alias("on_date"), F.col("row_hash").alias("hash"))
    same = (F.col("row_hash") == F.col("hash")) & F.col("event_date").eqNullSafe(F.col("on_date"))
    compared = hashed.join(repeated, same, "left_semi").groupBy(*log.columns).agg(F.count(F.lit(1)).alias("n"))
    alone = found.where(F.col("n") == 1)
    return alone.select("event_date", "n").unionByName(compared.select("event_date", "n")).groupBy("event_date").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def redelivered_rows_report(t: Tables) -> DataFrame:
    """Per log and reporting date: rows, distinct rows and the share of verbatim repeats."""
    out = reduce(DataFrame.unionByName, [
        row_copies(log).select(F.lit(name).alias("log"), "event_date", "rows", "distinct_rows")
        for name, log in _logs(t).items()])
    repeated = F.col("rows") - F.col("distinct_rows")
    return out.select("log", "event_date", F.col("rows").cast("long").alias("rows"), "distinct_rows",
                      repeated.cast("long").alias("repeated_rows"), (repeated / F.col("rows")).alias("repeat_share"))


def late_arrival_report(t: Tables, study: Study) -> DataFrame:
    """Rows per log by days between the reporting date and the zone-local date of the event."""
    parts = []
    for name, log in _logs(t).items():
        lag = F.datediff("event_date", zone_date("event_time", study.zone_offset_hours)).cast("long")
        parts.append(log.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("log"), "lag_days", "rows"))
    return reduce(DataFrame.unionByName, parts)


def lookup_key_audit(t: Tables) -> DataFrame:
    """Lookup keys present more than once, with how many copies and how many variants."""
    parts = []
    for name, (df, key) in _lookups(t).items():
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = rows.groupBy(key).agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
        parts.append(per_key.where(F.col("copies") > 1).select(
            F.lit(name).alias("lookup"), F.col(key).alias("key"),
            F.col("copies").cast("long").alias("copies"), "variants"))
    return reduce(DataFrame.unionByName, parts)


def orphan_reference_report(t: Tables) -> DataFrame:
    """Per log and id column: checked rows, rows whose id the lookup lacks, and distinct such ids.

    Ids are first counted per value (partial aggregation), and only the
    distinct values meet the lookup keys.
    """
    keys = {name: df.select(F.col(key).alias("value")).distinct() for name, (df, key) in _lookups(t).items()}
    checks = [
        ("ad_impressions", "campaign_id", "campaign_lookup"),
        ("ad_impressions", "placement_id", "placement_lookup"),
        ("ad_clicks", "campaign_id", "campaign_lookup"),
        ("ad_clicks", "placement_id", "placement_lookup"),
        ("ad_clicks", "keyword_id", "keyword_lookup"),
        ("site_activities", "campaign_id", "campaign_lookup"),
        ("site_activities", "placement_id", "placement_lookup"),
        ("site_activities", "activity_id", "activity_lookup"),
    ]
    logs = _logs(t)
    parts = []
    for log_name, column, lookup in checks:
        v = F.col(column)
        values = (
            logs[log_name].where(v.isNotNull() & (v != F.lit("0")))
            .groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        )
        known = keys[lookup].withColumn("known", F.lit(True))
        marked = values.join(F.broadcast(known), "value", "left")
        orphan = F.col("known").isNull()
        parts.append(marked.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.when(orphan, 1)).alias("orphan_values"),
        ).select(F.lit(log_name).alias("log"), F.lit(column).alias("column"),
                 "rows", "orphan_rows", "orphan_values"))
    return reduce(DataFrame.unionByName, parts)


def placement_taxonomy(t: Tables, study: Study) -> DataFrame:
    """Every placement name parsed into audience, tactic, size, product and partner."""
    tax = study.taxonomy
    pl = t.placements.select("placement_id", "placement")

    def tok(i: int) -> F.Column:
        return name_token("placement", i, tax.delimiter)

    n = token_count("placement", tax.delimiter)
    return pl.select(
        "placement_id",
        tok(tax.audience).alias("audience"),
        tok(tax.tactic).alias("tactic"),
        tok(tax.size).alias("size"),
        tok(tax.product).alias("product"),
        tok(tax.partner).alias("partner"),
        n.cast("long").alias("tokens"),
        (n >= F.lit(tax.min_tokens)).alias("parsable"),
    )


def campaign_tier_map(t: Tables, study: Study) -> DataFrame:
    """Per campaign: whether it is paid search, and its tier from the ordered name rules."""
    return campaign_classes(t, study).select("campaign_id", "is_search", "tier")
