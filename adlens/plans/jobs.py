"""Jobs: each reads a data folder, runs one analysis and returns its result.

Every job has the signature ``job(spark, data_dir, study=BANK_STUDY)``.  The
data folder holds the exports as ``<name>.parquet``.  Jobs whose result is a
kept table (the three whole reports, the loaders and the incremental jobs)
write it under the session's shared working folder and return the stored
table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import BANK_STUDY, Study
from adlens.operators import attribution as at
from adlens.operators import channels as ch
from adlens.operators import combinations as cb
from adlens.operators import delivery as dl
from adlens.operators import intervals as iv
from adlens.operators import journey as jr
from adlens.operators import modeling as md
from adlens.operators import overlap as ov
from adlens.operators import quality as qa
from adlens.operators import sequences as sq
from adlens.plans import incremental as inc
from adlens.plans.storage import replace_table, table_location, work_dir
from adlens.plans.versions import digests, latest, stored_rows
from adlens.sources import schemas
from adlens.sources.tables import load_tables, read_named


# --- overlap -----------------------------------------------------------------

def enriched_impressions(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ov.enriched_impressions(t, study)


def user_exposure(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ov.user_exposure(ov.enriched_impressions(t, study), study)


def _overlap_inputs(spark: SparkSession, data_dir: str, study: Study):
    work_dir(spark)  # pair reports keep the exposure there
    t = load_tables(spark, data_dir)
    enriched, _, exposure, converters = ov.audience_inputs(t, study)
    return t, enriched, exposure, converters


def post_view_converters(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    _, _, _, converters = _overlap_inputs(spark, data_dir, study)
    return converters


def segment_converter_volume(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    t = load_tables(spark, data_dir)
    _, cells, _, converters = ov.audience_inputs(t, study)
    return ov.segment_converter_volume_from_cells(cells, converters, study)


def segment_pair_overlap(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    _, _, exposure, converters = _overlap_inputs(spark, data_dir, study)
    return ov.segment_pair_overlap(exposure, converters)


def reach_frequency(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    _, _, exposure, converters = _overlap_inputs(spark, data_dir, study)
    return ov.reach_frequency(exposure, converters)


def overlap_report(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                   out: str | None = None) -> DataFrame:
    """Compute the overlap report and store it as a table, replacing any earlier run."""
    work_dir(spark)
    t = load_tables(spark, data_dir)
    report = ov.overlap_report(t, study)
    return replace_table(report, table_location(spark, f"overlap_report/{_source_key(data_dir, study)}", out))


def partner_overlap_matrix(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    _, _, exposure, _ = _overlap_inputs(spark, data_dir, study)
    return ov.partner_overlap_matrix(exposure)


def partner_incrementality(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    """Converters among each partner's users against equally exposed users it never reached."""
    return ov.partner_incrementality(load_tables(spark, data_dir), study)


def partner_lift_intervals(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    """Each partner's lift with the interval that chance leaves open."""
    work_dir(spark)
    return iv.partner_lift_intervals(load_tables(spark, data_dir), study)


def frequency_distribution(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    _, _, exposure, converters = _overlap_inputs(spark, data_dir, study)
    return ov.frequency_distribution(exposure, converters)


def approx_reach_by_segment(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ov.approx_reach_by_segment(ov.enriched_impressions(t, study), study)


def weekly_reach_trend(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ov.weekly_reach_trend(ov.enriched_impressions(t, study), study)


def frequency_cap_outcomes(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    t = load_tables(spark, data_dir)
    enriched = ov.enriched_impressions(t, study)
    return ov.frequency_cap_outcomes(enriched, ov.post_view_detections(enriched, t.activities, t, study), study)


def approx_pair_overlap(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    _, _, exposure, _ = _overlap_inputs(spark, data_dir, study)
    return ov.approx_pair_overlap(exposure)


def approx_frequency_quantiles(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    _, _, exposure, _ = _overlap_inputs(spark, data_dir, study)
    return ov.approx_frequency_quantiles(exposure)


# --- journey -------------------------------------------------------------------

def _journey_job(fn):
    def job(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
        return fn(load_tables(spark, data_dir), study)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


search_click_touches = _journey_job(jr.search_click_touches)
display_click_touches = _journey_job(jr.display_click_touches)
display_impression_touches = _journey_job(jr.display_impression_touches)
exposed_users = _journey_job(jr.exposed_users)
site_activity_steps = _journey_job(jr.site_activity_steps)
existing_customer_flag = _journey_job(jr.existing_customer_flag)
converter_flag = _journey_job(jr.converter_flag)
channel_mix_conversion = _journey_job(jr.channel_mix_conversion)
path_to_conversion_top = _journey_job(jr.path_to_conversion_top)
existing_customer_media = _journey_job(jr.existing_customer_media)


def frequent_conversion_sequences(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    """Short step sequences many converters share; steps and counts are checkpointed in the working folder."""
    work_dir(spark)
    return sq.frequent_conversion_sequences(load_tables(spark, data_dir), study)


def abandoned_application_audience(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                                   out: str | None = None) -> DataFrame:
    """Store the list of users with an unfinished application, replacing any earlier list."""
    audience = jr.abandoned_application_audience(load_tables(spark, data_dir), study)
    return replace_table(audience, table_location(spark, f"abandoned_applications/{_source_key(data_dir, study)}", out))


def journey_report(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                   out: str | None = None) -> DataFrame:
    """Compute the journey and store it partitioned by reporting date, replacing earlier runs.

    The stored table keeps ``event_date``, the log's reporting date, as its
    partition column; the returned DataFrame has the report's five columns.
    """
    t = load_tables(spark, data_dir)
    stored = replace_table(
        jr.journey_report(t, study, keep=("event_date",)),
        table_location(spark, f"journey_report/{_source_key(data_dir, study)}", out),
        partition_by=["event_date"],
    )
    return stored.select(*jr.JOURNEY_COLUMNS, "ecm", "convertors")


def _journey(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return jr.journey_report(load_tables(spark, data_dir), study)


def user_paths(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    return jr.user_paths(_journey(spark, data_dir, study))


def path_frequency(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    return jr.path_frequency(jr.user_paths(_journey(spark, data_dir, study)))


def path_length_distribution(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    return jr.path_length_distribution(jr.user_paths(_journey(spark, data_dir, study)))


def path_transition_counts(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    return jr.path_transition_counts(_journey(spark, data_dir, study))


def journey_sessions(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    return jr.journey_sessions(_journey(spark, data_dir, study))


# --- attribution -----------------------------------------------------------------

def _attribution_inputs(spark: SparkSession, data_dir: str, study: Study):
    t = load_tables(spark, data_dir)
    conversions = at.credited_conversions(t, study)
    interactions = at.touches_of(t, study, conversions)
    return t, conversions, interactions


def credited_conversions(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    return at.credited_conversions(load_tables(spark, data_dir), study)


def converter_interactions(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    _, _, interactions = _attribution_inputs(spark, data_dir, study)
    return interactions.select(*at.TOUCH_COLUMNS)


def competing_touches(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    _, conversions, interactions = _attribution_inputs(spark, data_dir, study)
    return at.competing_touches(interactions, conversions, study)


def displaced_attribution(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                          out: str | None = None) -> DataFrame:
    """Run the displaced-attribution audit and store it, replacing any earlier run.

    Converters' touches are checkpointed, so each log is read once, not for every part of the scan.
    """
    work_dir(spark)
    _, conversions, interactions = _attribution_inputs(spark, data_dir, study)
    conversions = conversions.checkpoint()
    result = at.displaced_attribution_windowed(conversions, interactions.checkpoint(), study)
    return replace_table(result, table_location(spark, f"displaced_attribution/{_source_key(data_dir, study)}", out))


def displaced_attribution_summary(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    _, conversions, interactions = _attribution_inputs(spark, data_dir, study)
    return at.displaced_attribution_summary(at.displaced_attribution_windowed(conversions, interactions, study))


def _model_job(model):
    """A model of credit or a ranking.  Converters' touches are checkpointed, so each log is read once, not for every scan."""
    def job(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
        work_dir(spark)
        _, conversions, interactions = _attribution_inputs(spark, data_dir, study)
        return model(conversions.checkpoint(), interactions.checkpoint(), study)
    job.__name__ = model.__name__
    job.__doc__ = model.__doc__
    return job


last_touch_attribution = _model_job(at.last_touch_attribution)
first_touch_attribution = _model_job(at.first_touch_attribution)
linear_attribution = _model_job(at.linear_attribution)
time_decay_attribution = _model_job(at.time_decay_attribution)
position_based_attribution = _model_job(at.position_based_attribution)
partner_credit_models = _model_job(at.partner_credit_models)
ranked_touches = _model_job(at.ranked_touches)


def conversion_lag_distribution(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    _, conversions, interactions = _attribution_inputs(spark, data_dir, study)
    return at.conversion_lag_distribution(conversions, interactions)


def credit_reconciliation(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    """Conversions by credited campaign and by campaign of the last eligible touch."""
    return at.credit_reconciliation(load_tables(spark, data_dir), study)


# --- delivery and performance -----------------------------------------------------

def _tables_job(fn, with_study: bool = True):
    def job(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
        t = load_tables(spark, data_dir)
        return fn(t, study) if with_study else fn(t)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


campaign_daily_delivery = _tables_job(dl.campaign_daily_delivery)
viewability_by_partner_tactic = _tables_job(dl.viewability_by_partner_tactic)
click_through_by_placement = _tables_job(dl.click_through_by_placement)
cumulative_reach_curve = _tables_job(dl.cumulative_reach_curve)
unidentified_traffic_share = _tables_job(dl.unidentified_traffic_share)
heavy_cookies = _tables_job(dl.heavy_cookies)
application_funnel = _tables_job(dl.application_funnel)
search_keyword_performance = _tables_job(dl.search_keyword_performance)
site_performance = _tables_job(dl.site_performance)
time_to_first_conversion = _tables_job(dl.time_to_first_conversion)
conversion_time_curves = _tables_job(dl.conversion_time_curves)
approx_daily_unique_users = _tables_job(dl.approx_daily_unique_users)


# --- partners side by side -----------------------------------------------------------

partner_reach_order = _tables_job(cb.partner_reach_order)


def partner_combination_reach(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
    """Reach of every combination of partners; the combinations are checkpointed in the working folder."""
    work_dir(spark)
    return cb.partner_combination_reach(load_tables(spark, data_dir), study)


# --- data quality and lookups --------------------------------------------------------

redelivered_rows_report = _tables_job(qa.redelivered_rows_report, with_study=False)
late_arrival_report = _tables_job(qa.late_arrival_report)
lookup_key_audit = _tables_job(qa.lookup_key_audit, with_study=False)
orphan_reference_report = _tables_job(qa.orphan_reference_report, with_study=False)
placement_taxonomy = _tables_job(qa.placement_taxonomy)
campaign_tier_map = _tables_job(qa.campaign_tier_map)


# --- data-driven attribution and models ----------------------------------------------

markov_removal_attribution = _tables_job(ch.markov_removal_attribution)
shapley_channel_attribution = _tables_job(ch.shapley_channel_attribution)
def _stored_features_job(fn):
    """A model job; its per-user features are checkpointed in the session's working folder."""
    def job(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY) -> DataFrame:
        work_dir(spark)
        return fn(load_tables(spark, data_dir), study)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


user_segment_clustering = _stored_features_job(md.user_segment_clustering)
converter_propensity_model = _stored_features_job(md.converter_propensity_model)


# --- loading and incremental maintenance -----------------------------------------------

def _source_key(data_dir: str, study: Study) -> str:
    """A short stable name for an input folder and a study, so what different ones store never mixes."""
    return hashlib.sha1(f"{data_dir.rstrip('/')} {study}".encode()).hexdigest()[:12]


def _dates(*logs: DataFrame) -> list:
    """Reporting dates present in the logs, ascending (one row per day reaches the driver)."""
    days = reduce(DataFrame.unionByName, [log.select("event_date") for log in logs]).distinct()
    return sorted(r["event_date"] for r in days.where(F.col("event_date").isNotNull()).collect())


def _dates_to_merge(root: str, *logs: DataFrame) -> list:
    """Reporting dates in the logs or in the stored table, ascending: a date may have lost all its rows."""
    stored = {dt.date.fromisoformat(day) for day in latest(logs[0].sparkSession, root)[1] if day}
    return sorted(stored.union(_dates(*logs)))


def _dated(spark: SparkSession, days: Iterable[str]) -> DataFrame:
    """One row per reporting date among the days of digests, so the logs are not read again for their dates."""
    return spark.createDataFrame([(dt.date.fromisoformat(day),) for day in days if day], "event_date date")


def _chunks(items: list, size: int) -> list[list]:
    return [items[i:i + size] for i in range(0, len(items), size)]


def event_log_load(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                   out: str | None = None) -> DataFrame:
    """Load the three exports into date-partitioned tables; rows loaded per log and date."""
    root = table_location(spark, f"event_logs/{_source_key(data_dir, study)}", out)
    return inc.load_event_logs(spark, data_dir, root)


def impression_dedup_merge(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                           out: str | None = None, deliveries: int = 3) -> DataFrame:
    """Merge the impression export, delivered as consecutive date ranges and rows without a date, into a distinct-row table."""
    root = table_location(spark, f"impressions_distinct/{_source_key(data_dir, study)}", out)
    imps = read_named(spark, data_dir, "ad_impressions")
    dates = _dates(imps)
    size = max(1, -(-len(dates) // deliveries))
    for chunk in _chunks(dates, size):
        inc.merge_distinct(imps.where(F.col("event_date").isin(chunk)), root)
    undated = imps.where(F.col("event_date").isNull())
    if not undated.isEmpty():
        inc.merge_distinct(undated, root)
    return stored_rows(spark, root, "rows", schemas.IMPRESSIONS)


def user_exposure_upsert(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                         out: str | None = None, dates_per_merge: int = 14) -> DataFrame:
    """Merge the impressions into the stored per-user segment counts, a few dates per merge."""
    root = table_location(spark, f"user_exposure/{_source_key(data_dir, study)}", out)
    t = load_tables(spark, data_dir)
    now = digests(t.impressions)
    for chunk in _chunks(_dates_to_merge(root, _dated(spark, now)), dates_per_merge):
        inc.upsert_exposure(t, study, chunk, root, now)
    return inc.current_exposure(spark, root)


def journey_incremental_refresh(spark: SparkSession, data_dir: str, study: Study = BANK_STUDY,
                                out: str | None = None, dates_per_batch: int = 14) -> DataFrame:
    """Build the stored journey date by date, refreshing flags as activities arrive."""
    root = table_location(spark, f"journey/{_source_key(data_dir, study)}", out)
    t = load_tables(spark, data_dir)
    now = digests(t.impressions, t.clicks, t.activities)
    for chunk in _chunks(_dates_to_merge(root, _dated(spark, now)), dates_per_batch):
        inc.refresh_journey(t, study, chunk, root, now)
    return inc.current_journey(spark, root)
