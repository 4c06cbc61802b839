"""Audience overlap, reach and frequency by campaign / partner / tactic segment.

A *segment* is ``(campaign_id, campaign, partner, tactic)`` of an impression
whose placement name puts it in the study's audience.  The overlap report
answers, for every ordered pair of segments, how many users both reached,
how often, and how many of those users converted after a view.

Plan shape, chosen for very large logs:

* impressions are filtered (advertiser, identified user) in the Parquet scan
  and enriched by broadcast joins against the size-checked lookups;
* everything per user is first reduced to one row per (user, segment) by a
  partially aggregated ``groupBy``, so a heavy cookie costs one row per
  segment it saw, never one row per impression, before any user-keyed join;
* the pair matrix gathers each user's (segment, count) rows and generates half of
  the ordered pairs, in chunks that spread over tasks (:func:`pair_totals`);
  their number is bounded by the segment domain, not by the user's impressions,
  and the pair totals are aggregated map-side first;
* post-view converters are found with a time-bucketed equi-join on
  pre-aggregated (user, 14-day bucket) bounds (:func:`post_view_detections`),
  so there is no per-user band join whose cost grows with impressions times
  conversions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import Study
from adlens.functions.columns import identified, name_token, whole_seconds
from adlens.operators.common import campaign_classes, campaign_names, in_scope, placement_names, with_roles
from adlens.sources.tables import Tables

SEGMENT = ["campaign_id", "campaign", "partner", "tactic"]


def segment_key_equal(left: DataFrame, right: DataFrame, left_prefix: str = "", right_prefix: str = ""):
    """Null-safe equality on the four segment columns (a null part is a value)."""
    cond = None
    for c in SEGMENT:
        e = left[f"{left_prefix}{c}"].eqNullSafe(right[f"{right_prefix}{c}"])
        cond = e if cond is None else cond & e
    return cond


# --- exposure ----------------------------------------------------------------

def enriched_impressions(t: Tables, study: Study) -> DataFrame:
    """In-scope impressions of identified users in the study's audience.

    Impressions whose placement is unknown are dropped (the audience token is
    read from the placement name); an unknown campaign keeps a null name.
    One row per impression row: repeated rows stay repeated.
    """
    tax = study.taxonomy
    imps = in_scope(t.impressions, study).where(identified("user_id", study.anonymous_user))
    pl = placement_names(t).where(
        name_token("placement", tax.audience, tax.delimiter) == F.lit(study.audience)
    )
    df = imps.join(pl, "placement_id", "inner").join(campaign_names(t), "campaign_id", "left")
    return df.select(
        "user_id",
        "campaign_id",
        "campaign",
        "placement_id",
        "ad_id",
        name_token("placement", tax.tactic, tax.delimiter).alias("tactic"),
        name_token("placement", tax.partner, tax.delimiter).alias("partner"),
        "event_time",
        "event_date",
    )


def segment_user_counts(enriched: DataFrame) -> DataFrame:
    """Impressions per (user, segment), partner not yet filtered."""
    return enriched.groupBy("user_id", *SEGMENT).agg(F.count(F.lit(1)).alias("impressions"))


def has_partner(study: Study):
    return F.col("partner").isNotNull() & (F.col("partner") != F.lit(study.missing_partner))


def daily_exposure(enriched: DataFrame, study: Study) -> DataFrame:
    """Impressions per reporting date, user and segment; summed over the dates they are ``user_exposure``."""
    return enriched.where(has_partner(study)).groupBy("event_date", "user_id", *SEGMENT).agg(
        F.count(F.lit(1)).alias("impressions"))


def user_exposure(enriched: DataFrame, study: Study) -> DataFrame:
    """Impressions per user and segment, impressions without a partner left out."""
    return segment_user_counts(enriched.where(has_partner(study))).select(
        "user_id", *SEGMENT, "impressions"
    )


# --- converters ----------------------------------------------------------------

def exposure_cells(enriched: DataFrame, study: Study) -> DataFrame:
    """One row per (user, segment, post-view bucket): impressions and first / last whole second.

    This is the single pass over impressions that the overlap report derives
    everything from: per-user segment counts (summing over buckets) and the
    post-view bounds (per user and bucket).  Both read the same shuffle
    output, so impressions are scanned and shuffled once, already combined
    map-side.
    """
    w = study.post_view_seconds
    sec = whole_seconds("event_time")
    return enriched.groupBy("user_id", *SEGMENT, F.floor(sec / F.lit(w)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.min(sec).alias("first_sec"), F.max(sec).alias("last_sec"))


def exposure_from_cells(cells: DataFrame, study: Study, partner_required: bool = True) -> DataFrame:
    """Impressions per (user, segment) from :func:`exposure_cells`."""
    rows = cells.where(has_partner(study)) if partner_required else cells
    return rows.groupBy("user_id", *SEGMENT).agg(F.sum("n").cast("long").alias("impressions"))


def detections_from_cells(cells: DataFrame, activities: DataFrame, t: Tables, study: Study,
                          by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Per audience user (or ``by`` more columns of ``cells``), the earliest conversion 0..``post_view_seconds`` after an exposure.

    Both times are cut to whole seconds.  With ``W = post_view_seconds`` and
    bucket ``b = floor(second / W)``, a conversion in bucket ``k`` follows an
    exposure by at most ``W`` exactly when

    * an exposure of bucket ``k`` is at or before it: ``min exposure(k) <= c``; or
    * an exposure of bucket ``k - 1`` is within ``W``: ``c - max exposure(k-1) <= W``.

    So exposures are reduced to two bounds per (user, bucket) by a partial
    aggregation, and each conversion meets at most two of those rows in an
    equi-join on (user, bucket).  Cost is linear in rows however many
    impressions a cookie has.  Columns: ``user_id``, ``detected_time``.
    """
    w = study.post_view_seconds
    exp = cells.groupBy(*by, "bucket").agg(
        F.min("first_sec").alias("first_sec"), F.max("last_sec").alias("last_sec"))
    # Each (user, bucket) row serves conversions of its own bucket and of the next.
    bounds = exp.select(*by, "bucket", "first_sec", "last_sec", F.lit(True).alias("same")).unionByName(
        exp.select(*by, (F.col("bucket") + 1).alias("bucket"), "first_sec", "last_sec",
                   F.lit(False).alias("same"))
    )
    conv = (
        with_roles(activities, t, study)
        .where(F.col("is_conversion") & identified("user_id", study.anonymous_user))
        .select("user_id", "event_time", whole_seconds("event_time").alias("sec"))
        .withColumn("bucket", F.floor(F.col("sec") / F.lit(w)))
    )
    hit = conv.join(bounds, ["user_id", "bucket"], "inner").where(
        F.when(F.col("same"), F.col("first_sec") <= F.col("sec"))
        .otherwise(F.col("sec") - F.col("last_sec") <= F.lit(w))
    )
    return hit.groupBy(*by).agg(F.min("event_time").alias("detected_time"))


def post_view_detections(enriched: DataFrame, activities: DataFrame, t: Tables,
                         study: Study) -> DataFrame:
    """Per audience user, the earliest conversion within the post-view window of an exposure."""
    return detections_from_cells(exposure_cells(enriched, study), activities, t, study)


def post_view_converters(enriched: DataFrame, activities: DataFrame, t: Tables,
                         study: Study) -> DataFrame:
    """Audience users who converted within the post-view window of an exposure."""
    return post_view_detections(enriched, activities, t, study).select("user_id")


def _flagged(counts: DataFrame, converters: DataFrame) -> DataFrame:
    """Attach ``converter`` (1/0) to per-user rows."""
    conv = converters.select("user_id", F.lit(1).alias("converter"))
    return counts.join(conv, "user_id", "left").fillna(0, subset=["converter"])


# --- per-segment and per-pair reports ---------------------------------------------

def segment_converter_volume(enriched: DataFrame, converters: DataFrame) -> DataFrame:
    """Per segment (partner not filtered), impressions served to converters."""
    per_user = _flagged(segment_user_counts(enriched), converters)
    return per_user.groupBy(*SEGMENT).agg(
        F.sum(F.col("impressions") * F.col("converter")).cast("long").alias("converter_impressions")
    )


def segment_converter_volume_from_cells(cells: DataFrame, converters: DataFrame, study: Study) -> DataFrame:
    """:func:`segment_converter_volume` from the exposure cells of the same pass."""
    per_user = _flagged(exposure_from_cells(cells, study, partner_required=False), converters)
    return per_user.groupBy(*SEGMENT).agg(
        F.sum(F.col("impressions") * F.col("converter")).cast("long").alias("converter_impressions")
    )


def reach_frequency(exposure: DataFrame, converters: DataFrame, unique_converters: bool = False) -> DataFrame:
    """Per segment: unique reach, impressions, mean frequency, impressions to converters.

    ``exposure`` has one row per (user, segment), so reach is a row count and
    needs no distinct aggregation.  ``overall_convertor`` counts impressions,
    not users, so it may exceed ``unique_reach``.  With ``unique_converters`` a
    column of that name tells how many of the users converted.
    """
    return _reach_report(_flagged(exposure, converters), unique_converters)


def _reach_report(per_user: DataFrame, unique_converters: bool = False) -> DataFrame:
    out = per_user.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("unique_reach"),
        F.sum("impressions").alias("total_impressions"),
        F.sum(F.col("impressions") * F.col("converter")).cast("double").alias("overall_convertor"),
        F.sum("converter").cast("long").alias("unique_converters"),
    )
    return out.select(
        *SEGMENT,
        "unique_reach",
        "total_impressions",
        (F.col("total_impressions") / F.col("unique_reach")).alias("frequency"),
        "overall_convertor",
        *(["unique_converters"] if unique_converters else []),
    )


PAIR_CHUNK = 32


def pair_totals(per_user: DataFrame, keys: list[str]) -> DataFrame:
    """Per ordered pair (a, b) of groups that share users, the diagonal included: what those users saw.

    ``per_user`` has one row per (user, group) with its ``impressions`` and the
    user's ``converter`` flag.  Returns ``a_<key>``, ``b_<key>``, ``users``,
    ``a_impressions``, ``b_impressions`` and ``converters`` (null if none).

    Groups are numbered, so a pair is two small numbers until its totals are
    known.  Only pairs with a <= b are generated; the others have the same totals
    with the sides exchanged.  A user's groups are gathered (the campaign and
    placement dimensions bound them, not the user's impressions) and dealt out
    again in chunks of ``PAIR_CHUNK`` left sides, so no task makes all pairs of a
    user that saw very many groups.
    """
    per_user = per_user.select("user_id", *keys, "impressions", "converter").checkpoint()
    # One row per group reaches the single task of this window.
    numbers = per_user.select(*keys).distinct().withColumn("group", F.row_number().over(Window.orderBy(*keys)))
    numbers = numbers.withColumnsRenamed({k: f"group_{k}" for k in keys}).checkpoint()
    same = reduce(and_, [per_user[k].eqNullSafe(numbers[f"group_{k}"]) for k in keys])
    entry = F.struct("group", F.col("impressions").alias("n"))
    users = per_user.join(numbers, same).groupBy("user_id").agg(
        F.max("converter").alias("converter"), F.sort_array(F.collect_list(entry)).alias("groups"))
    last = F.floor((F.size("groups") - 1) / PAIR_CHUNK).cast("int")
    width = int(per_user.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = users.withColumn("chunk", F.explode(F.sequence(F.lit(0), last))).repartition(width, "user_id", "chunk")
    left = chunks.select("converter", "groups", F.col("chunk") * PAIR_CHUNK + 1, F.posexplode(
        F.slice("groups", F.col("chunk") * PAIR_CHUNK + 1, PAIR_CHUNK))).toDF("converter", "groups", "from", "at", "a")
    pairs = left.select("converter", "a", F.explode(
        F.slice("groups", F.col("from") + F.col("at"), F.size("groups"))).alias("b"))
    half = pairs.groupBy(F.col("a.group").alias("a"), F.col("b.group").alias("b")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("a.n").alias("a_impressions"), F.sum("b.n").alias("b_impressions"),
        F.sum(F.when(F.col("converter") == 1, F.lit(1))).cast("long").alias("converters"))
    one = F.struct("a", "b", "a_impressions", "b_impressions")
    other = F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("b_impressions").alias("a_impressions"),
                     F.col("a_impressions").alias("b_impressions"))
    sides = F.when(F.col("a") == F.col("b"), F.array(one)).otherwise(F.array(one, other))
    out = half.select("users", "converters", F.explode(sides).alias("p")).select("p.*", "users", "converters")
    for side in ("a", "b"):
        names = numbers.select(F.col("group").alias(side), *[F.col(f"group_{k}").alias(f"{side}_{k}") for k in keys])
        out = out.join(names, side)
    return out.drop("a", "b")


def segment_pair_overlap(exposure: DataFrame, converters: DataFrame) -> DataFrame:
    """Per ordered pair of segments sharing users: shared reach, impressions, converters.

    The diagonal (A, A) is included and its combined impressions are doubled.
    ``overlap_conversions`` is null, not 0, when no shared user converted.
    """
    return _pair_report(_flagged(exposure, converters))


def _pair_report(per_user: DataFrame) -> DataFrame:
    total = (F.col("a_impressions") + F.col("b_impressions")).cast("double")
    return pair_totals(per_user, SEGMENT).select(
        *[f"{side}_{c}" for side in "ab" for c in SEGMENT],
        F.col("users").alias("reach_overlap"),
        total.alias("sum_impression_overlap"),
        F.col("a_impressions").alias("sum_a_impressions"),
        F.col("b_impressions").alias("sum_b_impressions"),
        (total / F.col("users")).alias("overlap_frequency"),
        F.col("converters").alias("overlap_conversions"),
    )


OVERLAP_REPORT_COLUMNS = [
    "a_campaign_id", "b_campaign_id", "a_campaign", "b_campaign", "a_partner", "b_partner",
    "a_tactic", "b_tactic", "reach_overlap", "sum_impression_overlap", "sum_a_impressions",
    "sum_b_impressions", "overlap_frequency", "overlap_conversions", "unique_reach",
    "total_impressions", "frequency", "overall_convertor",
]


def audience_inputs(t: Tables, study: Study):
    """Enriched impressions, their cells, per-user exposure and post-view converters.

    Exposure and converters both derive from the one cell aggregation.
    """
    enriched = enriched_impressions(t, study)
    cells = exposure_cells(enriched, study)
    exposure = exposure_from_cells(cells, study)
    converters = detections_from_cells(cells, t.activities, t, study).select("user_id")
    return enriched, cells, exposure, converters


def overlap_report(t: Tables, study: Study, unique_converters: bool = False) -> DataFrame:
    """The whole overlap job: the pair matrix with the first segment's totals.

    With ``unique_converters`` these include how many users of the first segment converted.

    The per-segment totals are joined on the full segment, nulls matching
    nulls; the segment table is small and AQE broadcasts it once its real size
    is known.
    """
    _, cells, exposure, converters = audience_inputs(t, study)
    per_user = _flagged(exposure, converters).checkpoint()
    pairs = _pair_report(per_user)
    totals = _reach_report(per_user, unique_converters)
    joined = pairs.join(totals, segment_key_equal(pairs, totals, "a_", ""), "left")
    return joined.select(*OVERLAP_REPORT_COLUMNS, *(["unique_converters"] if unique_converters else []))


# --- further overlap views ---------------------------------------------------------

def partner_overlap_matrix(exposure: DataFrame) -> DataFrame:
    """Shared users between partners regardless of campaign and tactic."""
    per_user = exposure.groupBy("user_id", "partner").agg(F.sum("impressions").alias("impressions"))
    pairs = pair_totals(per_user.withColumn("converter", F.lit(0)), ["partner"]).withColumnRenamed("users", "shared_users")
    reach = per_user.groupBy(F.col("partner").alias("a_partner")).agg(F.count(F.lit(1)).alias("a_reach"))
    out = pairs.join(reach, pairs["a_partner"].eqNullSafe(reach["a_partner"]), "left").drop(reach["a_partner"])
    return out.select(
        "a_partner", "b_partner", "shared_users", "a_impressions", "b_impressions", "a_reach",
        (F.col("shared_users") / F.col("a_reach")).alias("share_of_a"),
    )


def frequency_distribution(exposure: DataFrame, converters: DataFrame) -> DataFrame:
    """Per segment and impression count k: users who saw it exactly k times, and converters."""
    per_user = _flagged(exposure, converters)
    out = per_user.groupBy(*SEGMENT, F.col("impressions").alias("k")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("converter").cast("long").alias("converters"),
    )
    return out.withColumn("conversion_rate", F.col("converters") / F.col("users"))


# --- approximate views for very large spans ------------------------------------------

def approx_reach_by_segment(enriched: DataFrame, study: Study, lg_config_k: int = 14) -> DataFrame:
    """Segment reach from mergeable HLL sketches, in one aggregation over impressions.

    No (user, segment) shuffle is needed: each task builds a sketch per
    segment and the sketches are merged.  ``lg_config_k = 14`` gives a
    relative standard error under 1%.
    """
    out = enriched.where(has_partner(study)).groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("total_impressions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_reach"),
    )
    return out.withColumn("approx_frequency", F.col("total_impressions") / F.col("approx_reach"))


def approx_frequency_quantiles(exposure: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of impressions per user in each segment.

    ``percentile_approx`` returns observed values with rank error about
    ``1 / accuracy``.
    """
    q = F.percentile_approx("impressions", [0.5, 0.9, 0.99], accuracy)
    out = exposure.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
    return out.select(
        *SEGMENT, "users",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_pair_overlap(exposure: DataFrame) -> DataFrame:
    """Shared reach of every ordered pair of segments that share users.

    Finding those pairs already passes every shared user, so they are counted
    there: the value is exact, whatever the size of the segments.
    """
    keys = [f"{side}_{c}" for side in "ab" for c in SEGMENT]
    pairs = pair_totals(exposure.withColumn("converter", F.lit(0)), SEGMENT).select(
        *keys, F.col("users").cast("double").alias("approx_reach_overlap"))
    reach = exposure.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("reach"))
    a = reach.select(*[F.col(c).alias(f"sa_{c}") for c in SEGMENT], F.col("reach").alias("a_reach"))
    b = reach.select(*[F.col(c).alias(f"sb_{c}") for c in SEGMENT], F.col("reach").alias("b_reach"))
    joined = pairs.join(a, segment_key_equal(pairs, a, "a_", "sa_")).join(b, segment_key_equal(pairs, b, "b_", "sb_"))
    return joined.select(*keys, "a_reach", "b_reach", "approx_reach_overlap")


def weekly_reach_trend(enriched: DataFrame, study: Study) -> DataFrame:
    """Per segment and week (Monday start): reach, impressions, frequency, new and cumulative reach.

    Impressions reduce to one row per (segment, week, user); each user's first
    week per segment gives the new users, and the cumulative reach is a
    running sum over a segment's weeks, one row per week.
    """
    week = F.to_date(F.date_trunc("week", F.col("event_date")))
    rows = enriched.where(has_partner(study)).select("user_id", *SEGMENT, week.alias("week_start"))
    per_user = rows.groupBy(*SEGMENT, "week_start", "user_id").agg(F.count(F.lit(1)).alias("n"))
    weekly = per_user.groupBy(*SEGMENT, "week_start").agg(
        F.count(F.lit(1)).alias("reach"), F.sum("n").alias("impressions"))
    first = (
        per_user.groupBy(*SEGMENT, "user_id").agg(F.min("week_start").alias("week_start"))
        .groupBy(*SEGMENT, "week_start").agg(F.count(F.lit(1)).alias("new_users"))
    )
    joined = weekly.join(first, [weekly[c].eqNullSafe(first[c]) for c in SEGMENT + ["week_start"]], "left")
    out = joined.select(*[weekly[c] for c in SEGMENT], weekly["week_start"], "reach", "impressions",
                        F.coalesce(F.col("new_users"), F.lit(0)).alias("new_users"))
    so_far = Window.partitionBy(*SEGMENT).orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        *SEGMENT, "week_start", "reach", "impressions",
        (F.col("impressions") / F.col("reach")).alias("frequency"),
        "new_users", F.sum("new_users").over(so_far).alias("cumulative_reach"),
    )


FREQUENCY_BANDS = ((1, 1, "1"), (2, 3, "2-3"), (4, 7, "4-7"), (8, None, "8+"))


def frequency_cap_outcomes(enriched: DataFrame, detections: DataFrame, study: Study) -> DataFrame:
    """Per segment and impression-frequency band: users, post-view converters and conversion rate.

    Impressions after a user's conversion could not bring it about and do not count.
    """
    n = F.col("impressions")
    band = None
    for lo, hi, label in FREQUENCY_BANDS:
        cond = (n >= lo) if hi is None else ((n >= lo) & (n <= hi))
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    before = F.coalesce(F.col("event_time") <= F.col("detected_time"), F.lit(True))
    per_user = enriched.where(has_partner(study)).join(detections, "user_id", "left").where(before).groupBy(
        "user_id", *SEGMENT).agg(F.count("*").alias("impressions"), F.max(F.col("detected_time").isNotNull().cast("long")).alias("converter"))
    out = per_user.groupBy(*SEGMENT, band.alias("frequency_band")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("converter").cast("long").alias("converters"))
    return out.withColumn("conversion_rate", F.col("converters") / F.col("users"))


# --- added conversions ---------------------------------------------------------------------

def tier_audience(t: Tables, study: Study) -> DataFrame:
    """Per user and campaign tier: display ``ads`` seen, the set of ``partners`` that served them, ``converter`` 1 or 0."""
    tax, w, sec = study.taxonomy, study.post_view_seconds, whole_seconds("event_time")
    classes = campaign_classes(t, study).select("campaign_id", "is_search", "tier")
    rows = in_scope(t.impressions, study).where(
        identified("user_id", study.anonymous_user) & F.col("campaign_id").isNotNull()
    ).join(classes, "campaign_id", "left").where(~F.coalesce("is_search", F.lit(False))).join(
        placement_names(t), "placement_id", "left")
    cells = rows.groupBy(
        "user_id", F.coalesce("tier", F.lit(study.default_tier)).alias("tier"),
        name_token("placement", tax.partner, tax.delimiter).alias("partner"), F.floor(sec / F.lit(w)).alias("bucket"),
    ).agg(F.count(F.lit(1)).alias("n"), F.min(sec).alias("first_sec"), F.max(sec).alias("last_sec"))
    converters = detections_from_cells(cells, t.activities, t, study, ("user_id", "tier"))
    return cells.groupBy("user_id", "tier").agg(
        F.sum("n").alias("ads"), F.collect_set(F.when(has_partner(study), F.col("partner"))).alias("partners"),
    ).join(converters, ["user_id", "tier"], "left").withColumn(
        "converter", F.col("detected_time").isNotNull().cast("long"))


def partner_incrementality(t: Tables, study: Study) -> DataFrame:
    """Whether a partner adds conversions: its users against others with as many ads in the campaign tier.

    Per tier and partner, exposed users are matched with users of the tier that
    the partner never reached and that saw equally many of its display
    impressions.  ``expected_converters`` is what the matched users would be at
    their controls' rates.  Controls are never listed: they are what remains of a
    tier's users with some number of impressions without the exposed ones.
    """
    return partner_lift(tier_audience(t, study))


def lift_levels(users: DataFrame) -> DataFrame:
    """Per tier, partner and number of ads: its ``exposed`` users and those ``converted``, of all ``users`` and ``converters``."""
    size = [F.count(F.lit(1)), F.sum("converter")]
    alike = users.groupBy("tier", "ads").agg(size[0].alias("users"), size[1].alias("converters"))
    exposed = users.withColumn("partner", F.explode("partners")).groupBy("tier", "partner", "ads").agg(
        size[0].alias("exposed"), size[1].alias("converted"))
    return exposed.join(alike, ["tier", "ads"])


def partner_lift(users: DataFrame) -> DataFrame:
    """:func:`partner_incrementality` of a :func:`tier_audience`."""
    controls = F.col("users") - F.col("exposed")
    matched = controls > 0
    out = lift_levels(users).groupBy("tier", "partner").agg(
        F.sum("exposed").alias("exposed_users"),
        F.sum(F.when(matched, F.col("exposed")).otherwise(0)).alias("matched_users"),
        F.sum(controls).alias("control_users"),
        F.sum(F.when(matched, F.col("converted")).otherwise(0)).alias("matched_converters"),
        F.sum(F.when(matched, F.col("exposed") * (F.col("converters") - F.col("converted")) / controls).otherwise(0.0))
        .alias("expected_converters"))
    return out.withColumn("lift", F.when(F.col("expected_converters") > 0,
                                         F.col("matched_converters") / F.col("expected_converters")))
