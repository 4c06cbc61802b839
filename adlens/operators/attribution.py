"""Attribution: who gets credit for a conversion, and who lost it.

Conversions are activity rows of the study's target tags, credited by the ad
server to a campaign, site and placement (:func:`credited_conversions`).
Touches are the converting users' impressions and clicks in one schema
(:func:`converter_interactions`).

The *displaced attribution* audit asks, for each conversion credited to an
upper-funnel ("ATL") campaign, which other campaign's touch would have won
under last-touch rules had that campaign not taken the credit.  Its ranks and
candidate counts are defined over every earlier competing touch, expired or
not.  The pair tables (:func:`competing_touches`, :func:`ranked_touches`)
list every such (conversion, touch) pair, as they are defined to, and compute
ranks without sorting the pairs; the audit itself (:func:`displaced_attribution_windowed`) derives the same ranks and
counts from as-of scans without pairing.

The attribution models (last, first, linear, time-decay, position-based)
only look back ``window_days``.  Touches and conversions are merged into one
time-ordered sequence per user, ordered within one-minute buckets and linked
across buckets, and scanned (:func:`_scan_to_probes`): last and first touch
take the latest touch before the conversion or the earliest after the
window's start; the others, and the comparison of all models by partner, need
only totals of each campaign's or partner's touches inside the window
(:func:`window_totals`).  No conversion meets the other touches of its window,
so a heavy cookie costs one row per (conversion, campaign).
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import Study
from adlens.functions.columns import (
    MICROS_PER_DAY,
    contains,
    contains_none,
    floor_div,
    identified,
    micros,
    order_bucket,
    whole_days,
)
from adlens.operators.common import in_scope, of_advertisers, with_campaign, with_partner, with_roles
from adlens.sources.tables import Tables

TOUCH_COLUMNS = [
    "user_id", "interaction_time", "interaction_type", "interaction_campaign",
    "interaction_site", "interaction_partner", "measurable_imps", "viewable_imps",
]
CONVERSION_COLUMNS = [
    "user_id", "conversion_time", "conversion_type", "conversion_campaign",
    "conversion_site", "conversion_partner",
]
PAIR_COLUMNS = TOUCH_COLUMNS + CONVERSION_COLUMNS[1:]
HALF_LIFE_DAYS = 7.0


# --- inputs ---------------------------------------------------------------------

def credited_conversions(t: Tables, study: Study) -> DataFrame:
    """Target-tag conversions of identified users with a usable sub-type, and their credit."""
    sub = F.col("event_sub_type")
    acts = (
        with_roles(t.activities.where(of_advertisers(study)), t, study)
        .where(F.col("is_target") & identified("user_id", study.anonymous_user) & sub.isNotNull()
               & (sub != F.lit(study.unusable_sub_type)))
    )
    out = with_partner(with_campaign(acts, t, "conversion_campaign"), t, study, "conversion_partner")
    return out.select(
        "user_id",
        F.col("event_time").alias("conversion_time"),
        F.col("event_sub_type").alias("conversion_type"),
        "conversion_campaign",
        F.col("site_id").alias("conversion_site"),
        "conversion_partner",
    )


def touch_rows(t: Tables, study: Study) -> DataFrame:
    """The advertiser's impressions and clicks in one touch schema, ``is_click`` telling them apart."""
    common = ["user_id", "event_time", "event_sub_type", "campaign_id", "placement_id", "site_id"]
    imps = in_scope(t.impressions, study).select(
        *common, "measurable_imps", "viewable_imps", F.lit(False).alias("is_click"))
    one = F.lit(1).cast("long")
    clicks = in_scope(t.clicks, study).select(
        *common, one.alias("measurable_imps"), one.alias("viewable_imps"), F.lit(True).alias("is_click"))
    touches = imps.unionByName(clicks)
    out = with_partner(with_campaign(touches, t, "interaction_campaign"), t, study, "interaction_partner")
    return out.select(
        "user_id",
        F.col("event_time").alias("interaction_time"),
        F.col("event_sub_type").alias("interaction_type"),
        "interaction_campaign",
        F.col("site_id").alias("interaction_site"),
        "interaction_partner",
        "measurable_imps",
        "viewable_imps",
        "is_click",
    )


def touches_of(t: Tables, study: Study, conversions: DataFrame) -> DataFrame:
    """Touch rows of converting users only; the semi-join is applied to each log before the lookups."""
    users = conversions.select("user_id").distinct()
    only = replace(t, impressions=t.impressions.join(users, "user_id", "left_semi"),
                   clicks=t.clicks.join(users, "user_id", "left_semi"))
    return touch_rows(only, study)


def converter_interactions(t: Tables, study: Study, conversions: DataFrame) -> DataFrame:
    """Impressions and clicks of converting users; a click counts as one viewable impression."""
    return touches_of(t, study, conversions).select(*TOUCH_COLUMNS)


# --- displaced attribution ----------------------------------------------------------

def competing_touches(interactions: DataFrame, conversions: DataFrame, study: Study,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """(touch, conversion) pairs: ATL-credited conversion, strictly earlier non-ATL, non-house touch.

    ``keep`` names further columns of either side to carry along.
    """
    conv = conversions.where(contains("conversion_campaign", study.credited_marker))
    touch = interactions.where(contains_none("interaction_campaign", study.excluded_markers))
    pairs = touch.join(conv, "user_id", "inner").where(F.col("interaction_time") < F.col("conversion_time"))
    return pairs.select(*PAIR_COLUMNS, *keep)


def _rank_order() -> list[Column]:
    """Touch type (nulls first), then most recent, then every other column ascending."""
    rest = [c for c in PAIR_COLUMNS if c not in ("user_id", "interaction_time", "interaction_type",
                                                   "conversion_time")]
    return ([F.col("interaction_type").asc_nulls_first(), F.col("interaction_time").desc()]
            + [F.col(c).asc_nulls_first() for c in rest])


def _ranked(pairs: DataFrame) -> DataFrame:
    part = Window.partitionBy("user_id", "conversion_time")
    return pairs.select(
        *PAIR_COLUMNS,
        F.row_number().over(part.orderBy(*_rank_order())).cast("long").alias("attribution"),
        F.count(F.lit(1)).over(part).alias("max_interactions"),
        whole_days("conversion_time", "interaction_time").alias("attribution_window"),
    )


def ranked_touches(conversions: DataFrame, interactions: DataFrame, study: Study) -> DataFrame:
    """Every competing pair with its rank, the candidate count and whole days to conversion.

    Pairs are many more than touches, so they are never sorted or gathered.  A pair's
    rank follows from numbers that its two sides bring along: the touch's place among
    the user's touches of its type, oldest first, and how many touches of each type
    precede the conversion (:func:`counts_before`).  Equal touches are numbered, too:
    with ``m`` conversion rows at one instant, ``c`` copies of a touch after ``r``
    better touches take the ranks from ``m * r + 1`` to ``m * (r + c)``.
    """
    touch = interactions.where(contains_none("interaction_campaign", study.excluded_markers))
    touch = touch.groupBy(*TOUCH_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).withColumns(
        {"cls": _null_first_class("interaction_type"), "bucket": order_bucket("interaction_time")})
    rest = [c for c in TOUCH_COLUMNS if c not in ("user_id", "interaction_time", "interaction_type")]
    # From the touch that ranks last to the one that ranks first, in each bucket and over the buckets before it.
    inside = Window.partitionBy("user_id", "cls", "bucket").orderBy(
        "interaction_time", *[F.col(c).desc_nulls_last() for c in rest])
    earlier = Window.partitionBy("user_id", "cls").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = touch.groupBy("user_id", "cls", "bucket").agg(F.sum("copies").alias("n")).select(
        "user_id", "cls", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = touch.withColumn("place", F.sum("copies").over(inside)).join(buckets, ["user_id", "cls", "bucket"]).select(
        *TOUCH_COLUMNS, "cls", "copies", (F.col("place") + F.col("before")).alias("place"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))

    credited = conversions.where(contains("conversion_campaign", study.credited_marker))
    events = touch.select("user_id", "cls", F.col("interaction_time").alias("event_time"), F.col("copies").alias("n"))
    probes = distinct_conversions(credited).select(
        "user_id", F.col("conversion_time").alias("probe_time"), F.lit(False).alias("inclusive"))
    counts = _scan_to_probes(events, probes, {"n": "sum"}).withColumnRenamed("probe_time", "conversion_time")
    up_to_type = F.sum("n").over(_per_conversion().orderBy("cls"))
    counts = counts.withColumn("up_to", up_to_type).groupBy("user_id", "conversion_time").agg(
        F.map_from_entries(F.collect_list(F.struct("cls", "up_to"))).alias("up_to"), F.sum("n").alias("touches"))
    order = _per_conversion().orderBy(*[F.col(c).asc_nulls_first() for c in CONVERSION_COLUMNS[2:]])
    numbered = credited.withColumns({
        "row": F.row_number().over(order) - 1, "rows": F.count(F.lit(1)).over(_per_conversion())})
    pairs = competing_touches(placed, numbered.join(counts, ["user_id", "conversion_time"]), study,
                              ("cls", "copies", "copy", "place", "row", "rows", "up_to", "touches"))
    better = F.element_at("up_to", F.col("cls")) - F.col("place")
    return pairs.select(
        "user_id", "interaction_time", "interaction_type", "interaction_campaign",
        "conversion_time", "conversion_campaign",
        (F.col("rows") * better + F.col("row") * F.col("copies") + F.col("copy") + 1).alias("attribution"),
        (F.col("rows") * F.col("touches")).alias("max_interactions"),
        whole_days("conversion_time", "interaction_time").alias("attribution_window"),
    )


def displaced_attribution(pairs: DataFrame, study: Study) -> DataFrame:
    """Per (user, conversion time), the best-ranked competing touch still inside the window.

    Rank and count are taken before the window filter, so the winner's rank
    may exceed 1 and the count includes expired touches.  The rank, count and
    minimum share one partitioning by (user, conversion time).
    """
    ranked = _ranked(pairs).where(F.col("attribution_window") <= F.lit(study.window_days))
    part = Window.partitionBy("user_id", "conversion_time")
    best = ranked.withColumn("last_int", F.min("attribution").over(part))
    return best.where(F.col("attribution") == F.col("last_int"))


def displaced_attribution_summary(displaced: DataFrame) -> DataFrame:
    """Displaced conversions per credited campaign, winning campaign and touch type."""
    return displaced.groupBy("conversion_campaign", "interaction_campaign", "interaction_type").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.countDistinct("user_id").alias("users"),
        F.avg("attribution_window").alias("mean_days"),
    )


# --- windowed attribution models --------------------------------------------------------

def distinct_conversions(conversions: DataFrame) -> DataFrame:
    """One row per (user, conversion time)."""
    return conversions.select("user_id", "conversion_time").distinct()


def _first_null(c: str) -> Column:
    """Sort key putting nulls before every value when compared ascending."""
    return F.struct(F.col(c).isNotNull().alias("present"), F.col(c).alias("value"))


def _touch_winner(best: DataFrame) -> DataFrame:
    """The smallest key per conversion over its classes' best touches, as the model's output row."""
    won = best.groupBy("user_id", "conversion_time").agg(F.min("k").alias("w"))
    return won.select(
        "user_id",
        "conversion_time",
        F.col("w.interaction_campaign").alias("campaign"),
        F.col("w.interaction_type").alias("touch_type"),
        F.col("w.interaction_time").alias("touch_time"),
        whole_days("conversion_time", "w.interaction_time").alias("days"),
    )


def last_touch_attribution(conversions: DataFrame, interactions: DataFrame, study: Study) -> DataFrame:
    """Latest eligible click, else latest eligible impression; ties by campaign, nulls first.

    ``interactions`` must carry ``is_click`` (see :func:`touches_of`): a touch
    is a click when it comes from the click log, whatever its sub-type text.

    The latest click and the latest impression before each conversion come
    from an as-of scan (:func:`best_touch_per_class`), so a conversion never
    meets the other touches of its window.
    """
    key = F.struct(
        (~F.col("is_click")).alias("view"),
        (-micros("interaction_time")).alias("recency"),
        _first_null("interaction_campaign").alias("campaign"),
        "interaction_campaign", "interaction_type", "interaction_time",
    )
    best = best_touch_per_class(distinct_conversions(conversions), interactions, ~F.col("is_click"), key,
                                study.window_days)
    return _touch_winner(best)


def first_touch_attribution(conversions: DataFrame, interactions: DataFrame, study: Study) -> DataFrame:
    """Earliest eligible touch; ties by touch type, then campaign, nulls first."""
    key = F.struct(
        micros("interaction_time").alias("t"),
        _first_null("interaction_type").alias("type"),
        _first_null("interaction_campaign").alias("campaign"),
        "interaction_campaign", "interaction_type", "interaction_time",
    )
    best = best_touch_per_class(distinct_conversions(conversions), interactions, F.lit(0), key,
                                study.window_days, earliest=True)
    return _touch_winner(best)


def _per_conversion() -> Window:
    return Window.partitionBy("user_id", "conversion_time")


def _null_first_class(c: str) -> Column:
    """A non-null class key for a nullable string: '0' for null, '1' + value otherwise."""
    return F.when(F.col(c).isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col(c)))


def _class_value(c: str) -> Column:
    """The value a :func:`_null_first_class` key stands for."""
    return F.when(F.col(c) == "0", F.lit(None).cast("string")).otherwise(F.expr(f"substring({c}, 2)"))


def window_totals(conversions: DataFrame, touches: DataFrame, cls: str, values: dict[str, tuple[Column, str]],
                  window_days: int, half_life_days: float | None = None) -> DataFrame:
    """Per conversion and value of the text column ``cls``, totals of the touches inside the window.

    ``values`` maps an output column to an expression over touches and ``"sum"``,
    ``"min"`` or ``"max"``.  ``n`` counts the touches and, with ``half_life_days``,
    ``weight`` adds up ``2^(-age / half life)``.

    Time is cut into periods as long as the window.  A window then is the part of
    the conversion's own period before it and the part of the previous period after
    the window's start; both are running totals from the period's edge
    (:func:`_scan_to_probes`), so nothing pairs conversions with touches and nothing
    is subtracted.  Touches in a user's periods that no window reaches are left out first.  Ages count from the start of the touch's period, so weights stay
    small over any span of years.  Columns: user_id, conversion_time, cls, n, and
    the values; ``cls`` is encoded (see :func:`_class_value`).
    """
    span = (window_days + 1) * MICROS_PER_DAY

    def in_period(time: str) -> Column:
        return F.struct("user_id", floor_div(micros(time), span).alias("period")).alias("user_id")

    totals = {"n": (F.lit(1).cast("long"), "sum"), **values}
    if half_life_days:
        half_life = F.lit(half_life_days * MICROS_PER_DAY)
        totals["weight"] = (F.pow(F.lit(2.0), F.pmod(micros("interaction_time"), F.lit(span)) / half_life), "sum")
    how = {name: h for name, (_, h) in totals.items()}
    events = touches.select(in_period("interaction_time"), _null_first_class(cls).alias("cls"),
                            F.col("interaction_time").alias("event_time"), *[c.alias(v) for v, (c, _) in totals.items()])
    parts = []
    for back, after in ((0, False), (span, True)):
        probes = conversions.select("user_id", F.timestamp_micros(micros("conversion_time") - F.lit(back)).alias(
            "probe_time")).select(in_period("probe_time"), "probe_time", F.lit(False).alias("inclusive"))
        near = events.join(probes.select("user_id").distinct(), "user_id", "left_semi")
        part = _scan_to_probes(near, probes, how, after=after).where(F.col("n") > 0)
        end = micros("probe_time") + F.lit(back)
        if half_life_days:
            age = end - F.col("user_id.period") * F.lit(span)
            part = part.withColumn("weight", F.col("weight") * F.pow(F.lit(2.0), -age / half_life))
        parts.append(part.select(F.col("user_id.user_id").alias("user_id"),
                                 F.timestamp_micros(end).alias("conversion_time"), "cls", *how))
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    return parts[0].unionByName(parts[1]).groupBy("user_id", "conversion_time", "cls").agg(
        *[merge[h](v).alias(v) for v, h in how.items()])


def linear_attribution(conversions: DataFrame, interactions: DataFrame, study: Study) -> DataFrame:
    """Each conversion shared equally among its eligible touches, totalled per campaign."""
    rows = window_totals(distinct_conversions(conversions), interactions, "interaction_campaign", {}, study.window_days)
    return rows.withColumn("k", F.sum("n").over(_per_conversion())).groupBy(_class_value("cls").alias("campaign")).agg(
        F.sum(F.col("n") / F.col("k")).alias("credit"),
        F.sum("n").alias("touches"),
        F.count(F.lit(1)).alias("conversions"),
    )


def time_decay_attribution(conversions: DataFrame, interactions: DataFrame, study: Study,
                           half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Credit by weight ``2^(-gap / half_life)``, normalised per conversion, totalled per campaign."""
    rows = window_totals(distinct_conversions(conversions), interactions, "interaction_campaign", {},
                         study.window_days, half_life_days)
    shares = rows.withColumn("credit", F.col("weight") / F.sum("weight").over(_per_conversion()))
    return shares.groupBy(_class_value("cls").alias("campaign")).agg(F.sum("credit").alias("credit"))


def _touch_order(*names: str) -> Column:
    """Touches by time, then by the named columns, nulls first."""
    return F.struct(micros("interaction_time").alias("t"), *[_first_null(c).alias(c) for c in names])


def _position_credit(first_share: float, last_share: float) -> Column:
    """A class's part of a conversion, from its touches ``n`` of ``k`` and whether it has the first or last one."""
    ends = F.col("is_first") + F.col("is_last")
    middle = 1.0 - first_share - last_share
    return (
        F.when(F.col("k") <= 2, F.col("n") / F.col("k"))
        .otherwise(F.col("is_first") * F.lit(first_share) + F.col("is_last") * F.lit(last_share)
                   + (F.col("n") - ends) * F.lit(middle) / (F.col("k") - 2))
    )


def _with_ends(rows: DataFrame) -> DataFrame:
    """Adds the conversion's touches ``k`` and, as 1/0, whether the row's class has its first and last touch."""
    per_conv = _per_conversion()
    return rows.withColumns({
        "k": F.sum("n").over(per_conv),
        "is_first": (F.col("first_k") == F.min("first_k").over(per_conv)).cast("long"),
        "is_last": (F.col("last_k") == F.max("last_k").over(per_conv)).cast("long"),
    })


def position_based_attribution(conversions: DataFrame, interactions: DataFrame, study: Study,
                               first_share: float = 0.4, last_share: float = 0.4) -> DataFrame:
    """40% to the first touch, 40% to the last, 20% spread over the middle ones.

    Touches of a window are ordered by (time, type, campaign), nulls first.
    A conversion with one eligible touch gives it all the credit, with two
    half each.
    """
    order = _touch_order("interaction_type", "interaction_campaign")
    rows = window_totals(distinct_conversions(conversions), interactions, "interaction_campaign",
                         {"first_k": (order, "min"), "last_k": (order, "max")}, study.window_days)
    return _with_ends(rows).groupBy(_class_value("cls").alias("campaign")).agg(
        F.sum(_position_credit(first_share, last_share)).alias("credit"))


def partner_credit_models(conversions: DataFrame, interactions: DataFrame, study: Study,
                          half_life_days: float = HALF_LIFE_DAYS, first_share: float = 0.4,
                          last_share: float = 0.4) -> DataFrame:
    """Conversions per partner as the ad server credited them and under five rules, side by side.

    Only conversions with an eligible touch count, and each gives one credit in every
    column, so the columns have equal sums.  The server's credit for a conversion
    logged in several rows is split among them.  Touches that a rule treats alike are
    ordered by partner, nulls first.  All rules share one set of totals per
    (conversion, partner).
    """
    order = _touch_order("interaction_type", "interaction_campaign", "interaction_partner")
    recent_click = F.struct(
        (~F.col("is_click")).alias("view"), (-micros("interaction_time")).alias("recency"),
        _first_null("interaction_campaign").alias("campaign"), _first_null("interaction_partner").alias("partner"))
    rows = window_totals(
        distinct_conversions(conversions), interactions, "interaction_partner",
        {"first_k": (order, "min"), "last_k": (order, "max"), "best_k": (recent_click, "min")},
        study.window_days, half_life_days)
    served = conversions.groupBy("user_id", "conversion_time", _null_first_class("conversion_partner").alias("cls")).agg(
        F.count(F.lit(1)).alias("served"))
    # Both kinds of rows meet in one window, so the totals are computed once; each leaves the other's columns null.
    per_conv = _per_conversion()
    credits = _with_ends(rows.unionByName(served, allowMissingColumns=True)).select(
        "cls", "k",
        (F.col("served") / F.sum("served").over(per_conv)).alias("server_credit"),
        (F.col("best_k") == F.min("best_k").over(per_conv)).cast("double").alias("last_touch"),
        F.col("is_first").cast("double").alias("first_touch"),
        (F.col("n") / F.col("k")).alias("linear"),
        (F.col("weight") / F.sum("weight").over(per_conv)).alias("time_decay"),
        _position_credit(first_share, last_share).alias("position_based"))
    return credits.where(F.col("k").isNotNull()).groupBy(_class_value("cls").alias("partner")).agg(
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in credits.columns[2:]])


# --- lag to conversion ---------------------------------------------------------------------

def latest_touch_before(conversions: DataFrame, touches: DataFrame) -> DataFrame:
    """For each (user, conversion_time), the latest touch time strictly before it, any age.

    An as-of lookup that never pairs conversions with touches: both are
    merged into one time-ordered sequence per user.

    * Within each (user, ordering bucket), a running maximum of touch times
      reaches every conversion; conversions sort before touches of the same
      instant, so only strictly earlier touches count.
    * For older touches, each (user, bucket) is reduced to its latest touch,
      and a running maximum over the user's buckets (one row per active
      bucket) gives the latest touch of any earlier bucket.
    """
    conv = conversions.select("user_id", F.col("conversion_time").alias("t"),
                              F.lit(None).cast("timestamp").alias("touch"), F.lit(0).alias("kind"))
    tch = touches.select("user_id", F.col("interaction_time").alias("t"),
                         F.col("interaction_time").alias("touch"), F.lit(1).alias("kind"))
    rows = conv.unionByName(tch).withColumn("bucket", order_bucket("t"))
    within = (Window.partitionBy("user_id", "bucket").orderBy("t", "kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = rows.withColumn("in_bucket", F.max("touch").over(within)).where(F.col("kind") == 0)
    before = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        rows.groupBy("user_id", "bucket").agg(F.max("touch").alias("latest"))
        .select("user_id", "bucket", F.max("latest").over(before).alias("earlier"))
    )
    return scanned.join(earlier, ["user_id", "bucket"]).select(
        "user_id", F.col("t").alias("conversion_time"),
        F.coalesce("in_bucket", "earlier").alias("touch_time"))


def conversion_lag_distribution(conversions: DataFrame, interactions: DataFrame) -> DataFrame:
    """Conversions per whole days since the latest earlier touch; no touch gives a null lag."""
    latest = latest_touch_before(distinct_conversions(conversions), interactions)
    lag = whole_days("conversion_time", "touch_time")
    return latest.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("conversions"))


# --- displaced attribution without pairing whole histories ---------------------------------

def _nulls_first_key(*cols: str) -> Column:
    return F.struct(*[_first_null(c).alias(c) for c in cols])


def _scan_to_probes(events: DataFrame, probes: DataFrame, values: dict[str, str],
                    after: bool = False) -> DataFrame:
    """Per probe and event class, aggregates of the user's events of that class
    before the probe time (after it when ``after``).

    ``events`` has (user_id, cls, event_time) and the ``values`` columns, with
    a non-null ``cls``; ``values`` maps each column to ``"sum"``, ``"min"`` or
    ``"max"``.
    ``probes`` has (user_id, probe_time, inclusive): an inclusive probe also
    counts events at its own instant.  Probes, one per class the user has,
    and events are merged into one time-ordered sequence per (user, class)
    and scanned without pairing them: running aggregates within each (user,
    class, ordering bucket), combined with running aggregates over one row
    per earlier (later) bucket.  Every aggregate shares one sort.  Columns:
    user_id, probe_time, inclusive, cls and the values (a sum is 0 and a
    minimum or maximum null when no event qualifies).
    """
    aggs = {v: {"sum": F.sum, "min": F.min, "max": F.max}[how] for v, how in values.items()}
    types = {v: events.schema[v].dataType for v in values}
    ev = events.select("user_id", "cls", F.col("event_time").alias("t"), F.lit(1).alias("rank"),
                       F.lit(None).cast("boolean").alias("inclusive"), *values)
    classes = events.select("user_id", "cls").distinct()
    # At one instant a strict probe (rank 0) meets the probe before the events
    # (rank 1), an inclusive one (rank 2) after them.
    pr = (
        probes.select("user_id", F.col("probe_time").alias("t"), "inclusive").distinct().join(classes, "user_id")
        .select("user_id", "cls", "t", F.when(F.col("inclusive"), 2).otherwise(0).alias("rank"), "inclusive",
                *[F.lit(None).cast(types[v]).alias(v) for v in values])
    )
    rows = ev.unionByName(pr).withColumn("bucket", order_bucket("t"))
    time_order = F.col("t").desc() if after else F.col("t").asc()
    bucket_order = F.col("bucket").desc() if after else F.col("bucket").asc()
    within = (Window.partitionBy("user_id", "cls", "bucket").orderBy(time_order, F.col("rank"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = rows.select("user_id", "cls", "bucket", "t", "rank", "inclusive",
                          *[agg(v).over(within).alias(f"{v}_in") for v, agg in aggs.items()])
    scanned = scanned.where(F.col("rank") != 1)
    others = (Window.partitionBy("user_id", "cls").orderBy(bucket_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    linked = (
        rows.groupBy("user_id", "cls", "bucket").agg(*[agg(v).alias(v) for v, agg in aggs.items()])
        .select("user_id", "cls", "bucket", *[agg(v).over(others).alias(f"{v}_out") for v, agg in aggs.items()])
    )
    combined = []
    for v, how in values.items():
        if how == "sum":
            c = F.coalesce(F.col(f"{v}_out"), F.lit(0)) + F.coalesce(F.col(f"{v}_in"), F.lit(0))
        elif how == "min":
            c = F.least(f"{v}_out", f"{v}_in")
        else:
            c = F.greatest(f"{v}_out", f"{v}_in")
        combined.append(c.alias(v))
    return scanned.join(linked, ["user_id", "cls", "bucket"]).select(
        "user_id", F.col("t").alias("probe_time"), "inclusive", "cls", *combined)


def counts_before(events: DataFrame, probes: DataFrame, inclusive: bool) -> DataFrame:
    """Per probe and event class: events of the probe's user before (or at) the probe time.

    ``events`` has (user_id, event_time, cls) with a non-null ``cls``;
    ``probes`` has (user_id, probe_time).  Counted by a scan, never by pairing
    probes with events (see :func:`_scan_to_probes`).  Columns: user_id,
    probe_time, cls, n.
    """
    ones = events.select("user_id", "cls", "event_time", F.lit(1).cast("long").alias("n"))
    marked = probes.select("user_id", "probe_time", F.lit(inclusive).alias("inclusive"))
    return _scan_to_probes(ones, marked, {"n": "sum"}).drop("inclusive")


def _in_window(conversion_time: Column, touch_time: Column, window_days: int) -> Column:
    return (touch_time < conversion_time) & (whole_days(conversion_time, touch_time) <= F.lit(window_days))


def best_touch_per_class(conversions: DataFrame, touches: DataFrame, cls: Column, key: Column,
                         window_days: int, earliest: bool = False) -> DataFrame:
    """Per conversion and touch class, the touch with the smallest ``key`` inside the window.

    ``key`` is a struct over touch columns that must order a class's touches
    from latest to earliest (or, with ``earliest``, from earliest to latest)
    before any tie-break, and must carry ``interaction_time``.  The latest
    touch strictly before the conversion is inside the window exactly when
    the class has an eligible touch, and then it is the best one; likewise
    the earliest touch after the window's start.  Both are found by an as-of
    scan, so a conversion never meets the other touches of its window.
    Columns: user_id, conversion_time, cls, k.
    """
    events = touches.select("user_id", cls.alias("cls"), F.col("interaction_time").alias("event_time"),
                            key.alias("k"))
    conv = conversions.select("user_id", "conversion_time")
    if earliest:
        span = F.lit((window_days + 1) * MICROS_PER_DAY)
        probes = conv.select("user_id", F.timestamp_micros(micros("conversion_time") - span).alias("probe_time"),
                             F.lit(False).alias("inclusive"))
        found = _scan_to_probes(events, probes, {"k": "min"}, after=True).select(
            "user_id", F.timestamp_micros(micros("probe_time") + span).alias("conversion_time"), "cls", "k")
    else:
        probes = conv.select("user_id", F.col("conversion_time").alias("probe_time"), F.lit(False).alias("inclusive"))
        found = _scan_to_probes(events, probes, {"k": "min"}).select(
            "user_id", F.col("probe_time").alias("conversion_time"), "cls", "k")
    return found.where(_in_window(F.col("conversion_time"), F.col("k.interaction_time"), window_days))


def displaced_attribution_windowed(conversions: DataFrame, interactions: DataFrame, study: Study) -> DataFrame:
    """The displaced-attribution audit without pairing conversions with whole histories.

    For one (user, conversion time) with ``m`` ATL-credited conversion rows:

    * the winner is the best competing touch inside the window (type, then
      latest, then the other columns): per type, the latest touch before the
      conversion when it lies inside the window (an as-of scan,
      :func:`best_touch_per_class`); and the conversion row with the smallest
      columns;
    * every pair ranked before the winner is an expired touch of a lower type
      (a touch inside the window cannot beat the winner, and an older touch of
      the same type ranks after it), times ``m`` conversion rows, so
      ``attribution = 1 + m * (expired earlier touches of a lower type)``;
    * ``max_interactions = m * (competing touches strictly before)``.

    The counts come from :func:`counts_before`.  Both are scans over one
    time-ordered sequence of touches and conversions per user, so nothing
    pairs a conversion with touches and a heavy cookie's history is never
    multiplied by its conversions.  Same rows as
    :func:`displaced_attribution` over :func:`competing_touches`.
    """
    w = study.window_days
    conv = conversions.where(contains("conversion_campaign", study.credited_marker))
    touch = interactions.where(contains_none("interaction_campaign", study.excluded_markers)).select(*TOUCH_COLUMNS)
    conv_cols = CONVERSION_COLUMNS[2:]
    groups = conv.groupBy("user_id", "conversion_time").agg(
        F.count(F.lit(1)).alias("m"),
        F.min(F.struct(_nulls_first_key(*conv_cols).alias("k"), *[F.col(c) for c in conv_cols])).alias("r"),
    )
    rest = TOUCH_COLUMNS[3:]
    key = F.struct(_first_null("interaction_type").alias("type"), (-micros("interaction_time")).alias("recency"),
                   *[_first_null(c).alias(c) for c in rest])
    # One scan gives, per type class, the best touch and the count of touches
    # strictly before each conversion, and the count up to its expiry.
    events = touch.select(
        "user_id", _null_first_class("interaction_type").alias("cls"), F.col("interaction_time").alias("event_time"),
        F.lit(1).cast("long").alias("n"), key.alias("k"))
    span = F.lit((w + 1) * MICROS_PER_DAY)
    expiry = F.timestamp_micros(micros("conversion_time") - span)
    probes = groups.select("user_id", F.col("conversion_time").alias("probe_time"), F.lit(False).alias("inclusive"))
    probes = probes.unionByName(
        groups.select("user_id", expiry.alias("probe_time"), F.lit(True).alias("inclusive")))
    scan = _scan_to_probes(events, probes, {"n": "sum", "k": "min"})
    # Both probes of a conversion meet in one window, so the scan runs once.
    is_expiry, touch_time = F.col("inclusive"), F.timestamp_micros(-F.col("k.recency"))
    scan = scan.withColumn("conversion_time", F.when(
        is_expiry, F.timestamp_micros(micros("probe_time") + span)).otherwise(F.col("probe_time")))
    eligible = ~is_expiry & _in_window(F.col("conversion_time"), touch_time, w)
    won = scan.withColumn("t", F.min(F.when(eligible, F.col("k"))).over(_per_conversion())).where(F.col("t").isNotNull())
    lower = is_expiry & (F.col("cls") < _null_first_class("t.type.value"))
    totals = won.groupBy("user_id", "conversion_time").agg(
        F.min("t").alias("t"), F.sum(F.when(is_expiry, 0).otherwise(F.col("n"))).alias("earlier"),
        F.sum(F.when(lower, F.col("n")).otherwise(0)).alias("lower"))
    rank = (F.lit(1) + F.col("m") * F.col("lower")).cast("long")
    out = groups.join(totals, ["user_id", "conversion_time"]).withColumn(
        "interaction_time", F.timestamp_micros(-F.col("t.recency")))
    return out.select(
        "user_id",
        "interaction_time",
        F.col("t.type.value").alias("interaction_type"),
        *[F.col(f"t.{c}.value").alias(c) for c in rest],
        "conversion_time",
        *[F.col(f"r.{c}").alias(c) for c in conv_cols],
        rank.alias("attribution"),
        (F.col("m") * F.col("earlier")).cast("long").alias("max_interactions"),
        whole_days("conversion_time", "interaction_time").alias("attribution_window"),
        rank.alias("last_int"),
    )


# --- check of recorded credit ---------------------------------------------------------

def credit_reconciliation(t: Tables, study: Study) -> DataFrame:
    """Conversions by the campaign the ad server credited and the campaign of the last eligible touch.

    Every target-tag conversion of an identified user counts, credited or not;
    rows equal in every column count once.  The last touch is the latest click of
    the attribution window, else its latest impression; ``touch_type`` is 'none'
    without one.  Ids are compared, so campaigns missing from the lookup stay apart.
    """
    known = identified("user_id", study.anonymous_user)
    rows = t.activities.where(of_advertisers(study) & known).distinct()
    conversions = with_roles(rows, t, study).where("is_target").select(
        "user_id", F.col("event_time").alias("conversion_time"), F.col("campaign_id").alias("credited_campaign_id"))
    instants = conversions.select("user_id", "conversion_time").distinct()
    users = instants.select("user_id").distinct()
    touches = reduce(DataFrame.unionByName, [
        in_scope(log, study).join(users, "user_id", "left_semi").select(
            "user_id", F.col("event_time").alias("interaction_time"), "campaign_id", F.lit(kind).alias("kind"))
        for log, kind in ((t.clicks, "click"), (t.impressions, "impression"))])
    # 'click' sorts before 'impression'.
    key = F.struct("kind", (-micros("interaction_time")).alias("recency"), _first_null("campaign_id").alias("campaign"),
                   "interaction_time")
    last = best_touch_per_class(instants, touches, F.col("kind"), key, study.window_days).groupBy(
        "user_id", "conversion_time").agg(F.min("k").alias("last"))
    return conversions.join(last, ["user_id", "conversion_time"], "left").groupBy(
        "credited_campaign_id", F.coalesce("last.kind", F.lit("none")).alias("touch_type"),
        F.col("last.campaign.value").alias("touch_campaign_id"),
    ).agg(F.count(F.lit(1)).alias("conversions"), F.countDistinct("user_id").alias("users"))
