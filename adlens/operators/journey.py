"""Cross-channel user journeys: labelled media touches and site activities per user.

The journey report is the bag union of four branches, each row labelled:

* ``[S]<ad group>``: paid-search clicks;
* ``[DClk]<tier>|<product>|<partner>``: other clicks;
* ``[DImp]<tier>|<product>|<partner>``: other impressions;
* ``[A]<tag name> | <custom variable>``: site activities of exposed users.

Each row carries two per-user flags: ``ecm`` (an existing customer: logged in
and never approved, or logged in before some approval) and ``convertors``
(fired any converter tag).  Both flags come from one partially aggregated
``groupBy(user_id)`` over the activity log (:func:`user_flags`), instead of
several scans and a login-by-approval join: some login precedes some approval
exactly when the earliest login precedes the latest approval.

Transitions order steps within (user, minute) and link minutes through a window
over one row per active minute; sessions need only one row per user and half hour.
So neither a heavy cookie's history nor one of its busy days is sorted in one task;
a user's path is one row by definition.  The unidentified
cookie never reaches the journey, and the lookups are broadcast only after
their size is checked.
"""

from __future__ import annotations

import re
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import Study
from adlens.functions.columns import (
    MICROS_PER_SECOND,
    floor_div,
    identified,
    micros,
    name_token,
    order_bucket,
    whole_seconds,
)
from adlens.operators.common import (
    campaign_classes,
    campaign_names,
    in_scope,
    is_one_of,
    on_dates_of,
    placement_names,
    with_roles,
    with_tags,
)
from adlens.sources.tables import Tables

JOURNEY_COLUMNS = ["user_id", "activity", "event_time"]
UNKNOWN_STEP = "[?]"
MEDIA_PREFIXES = ("[S]", "[DClk]", "[DImp]")
ACTIVITY_PREFIX = "[A]"


def _media(log: DataFrame, study: Study) -> DataFrame:
    return in_scope(log, study).where(identified("user_id", study.anonymous_user))


def search_click_touches(t: Tables, study: Study, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clicks in paid-search campaigns, labelled with the keyword's ad group."""
    search = campaign_classes(t, study).where("is_search").select("campaign_id")
    clicks = _media(t.clicks, study).join(search, "campaign_id", "left_semi")
    kw = t.keywords.select("keyword_id", "ad_group")
    out = clicks.join(kw, "keyword_id", "left")
    return out.select("user_id", F.concat(F.lit("[S]"), F.col("ad_group")).alias("activity"), "event_time", *keep)


def _display_touches(log: DataFrame, t: Tables, study: Study, prefix: str, keep: tuple[str, ...]) -> DataFrame:
    tax = study.taxonomy
    classes = campaign_classes(t, study).select("campaign_id", "is_search", "tier")
    rows = (
        _media(log, study)
        .where(F.col("campaign_id").isNotNull())
        .join(classes, "campaign_id", "left")
        .where(~F.coalesce(F.col("is_search"), F.lit(False)))
        .join(placement_names(t), "placement_id", "left")
    )
    label = F.concat(
        F.lit(prefix),
        F.coalesce(F.col("tier"), F.lit(study.default_tier)),
        F.lit("|"),
        name_token("placement", tax.product, tax.delimiter),
        F.lit("|"),
        name_token("placement", tax.partner, tax.delimiter),
    )
    return rows.select("user_id", label.alias("activity"), "event_time", *keep)


def display_click_touches(t: Tables, study: Study, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-search clicks labelled ``[DClk]tier|product|partner``; null when the name is short."""
    return _display_touches(t.clicks, t, study, "[DClk]", keep)


def display_impression_touches(t: Tables, study: Study, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-search impressions labelled ``[DImp]tier|product|partner``."""
    return _display_touches(t.impressions, t, study, "[DImp]", keep)


def exposed_users(t: Tables, study: Study) -> DataFrame:
    """Identified users with any click or impression of the advertiser, any campaign.

    Each log is de-duplicated map-side before the union is.
    """
    users = [_media(log, study).select("user_id").distinct() for log in (t.impressions, t.clicks)]
    return users[0].unionByName(users[1]).distinct()


def labelled_activities(activities: DataFrame, t: Tables, study: Study, keep: tuple[str, ...] = ()) -> DataFrame:
    """Activities of any users whose tags are journey steps, labelled ``[A]<tag> | <custom variable>``."""
    out = with_tags(activities.where(on_dates_of(study.steps, study)), t)
    if study.steps.prefixes or study.steps.ids:
        out = out.where(is_one_of(study.steps))
    label = F.concat(F.lit("[A]"), F.col("tag"), F.lit(" | "), F.coalesce(F.col("custom_var"), F.lit("")))
    return out.select("user_id", label.alias("activity"), "event_time", *keep)


def site_activity_steps(t: Tables, study: Study, exposed: DataFrame | None = None,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Activities of exposed users, labelled ``[A]<tag> | <custom variable>``."""
    exposed = exposed_users(t, study) if exposed is None else exposed
    return labelled_activities(t.activities.join(exposed, "user_id", "left_semi"), t, study, keep)


# --- per-user flags ---------------------------------------------------------------

FACTS = {"has_login": F.max, "has_approval": F.max, "first_login": F.min, "last_approval": F.max, "has_conversion": F.max}


def flag_facts(acts: DataFrame, *by: str | Column) -> DataFrame:
    """What each activity says about its user's flags; ``acts`` has the roles of the tags."""
    sec = whole_seconds("event_time")
    return acts.select(
        *by, F.col("is_login").alias("has_login"), F.col("is_approval").alias("has_approval"),
        F.when(F.col("is_login"), sec).alias("first_login"), F.when(F.col("is_approval"), sec).alias("last_approval"),
        F.col("is_conversion").alias("has_conversion"))


def merged_facts(facts: DataFrame, *by: str, marks: tuple[str, ...] = ()) -> DataFrame:
    """One row of facts per key; merged facts may be merged again.  ``marks`` are further columns, true if any row's is."""
    return facts.groupBy(*by).agg(*[merge(c).alias(c) for c, merge in (FACTS | dict.fromkeys(marks, F.max)).items()])


def flag_aggregates(t: Tables, study: Study, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """What a user's flags follow from; parts over different dates combine by :func:`combined_flags`."""
    acts = with_roles(t.activities, t, study).where(F.col("user_id").isNotNull())
    return merged_facts(flag_facts(acts, *by), *by)


def _ecm() -> Column:
    logged_in_first = F.coalesce(F.col("first_login") < F.col("last_approval"), F.lit(False))
    return (F.col("has_login") & (~F.col("has_approval") | logged_in_first)).cast("long")


def flags_of(facts: DataFrame, *keep: str) -> DataFrame:
    """``ecm`` and ``convertors`` as 1/0 from merged facts."""
    return facts.select("user_id", _ecm().alias("ecm"), F.col("has_conversion").cast("long").alias("convertors"), *keep)


def combined_flags(parts: DataFrame, *marks: str) -> DataFrame:
    """Per user, the flags from the parts of ``flag_aggregates``, and whether any part has each of ``marks``."""
    return flags_of(merged_facts(parts, "user_id", marks=marks), *marks)


def user_flags(t: Tables, study: Study) -> DataFrame:
    """Per user with any activity: ``ecm`` and ``convertors`` as 1/0."""
    return flags_of(flag_aggregates(t, study))


def existing_customer_flag(t: Tables, study: Study) -> DataFrame:
    """Per user with a login or approval tag: 1 if an existing customer, else 0."""
    agg = flag_aggregates(t, study).where(F.col("has_login") | F.col("has_approval"))
    return agg.select("user_id", _ecm().alias("ecm"))


def converter_flag(t: Tables, study: Study) -> DataFrame:
    """Per user with any activity: 1 if they fired a converter tag, else 0."""
    return user_flags(t, study).select("user_id", "convertors")


# --- the report ---------------------------------------------------------------------

def journey_steps(t: Tables, study: Study, keep: tuple[str, ...] = ()) -> DataFrame:
    """The four labelled branches as one bag of (user_id, activity, event_time)."""
    parts = [
        search_click_touches(t, study, keep),
        display_click_touches(t, study, keep),
        display_impression_touches(t, study, keep),
        site_activity_steps(t, study, keep=keep),
    ]
    return reduce(DataFrame.unionByName, parts)


def with_flags(steps: DataFrame, flags: DataFrame, *keep: str) -> DataFrame:
    """Each step with its user's flags, 0 if there are none, and the columns ``keep`` of ``flags``."""
    out = steps.join(flags, "user_id", "left")
    return out.select(
        *steps.columns,
        F.coalesce(F.col("ecm"), F.lit(0)).cast("long").alias("ecm"),
        F.coalesce(F.col("convertors"), F.lit(0)).cast("long").alias("convertors"),
        *keep,
    )


def journey_report(t: Tables, study: Study, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every labelled step of exposed users with the users' two flags."""
    return with_flags(journey_steps(t, study, keep), user_flags(t, study))


# --- paths built from the report -------------------------------------------------------

def _step_label() -> F.Column:
    return F.coalesce(F.col("activity"), F.lit(UNKNOWN_STEP))


def user_paths(journey: DataFrame) -> DataFrame:
    """Per user, the labels in (time, label) order joined by `` > ``, with the flags.

    Labels are sorted within each (user, ordering bucket) and each bucket
    becomes one piece of the path; a user's path then joins one piece per
    active bucket in bucket order, so the event-level sort never runs over a
    whole history, or a whole heavy day, in one task.  The path itself is one
    row per user, as long as the journey.
    """
    steps = journey.select("user_id", "event_time", _step_label().alias("label"), "ecm", "convertors",
                           order_bucket("event_time").alias("bucket"))
    per_bucket = steps.groupBy("user_id", "bucket").agg(
        F.sort_array(F.collect_list(F.struct("event_time", "label"))).alias("s"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.max("ecm").alias("ecm"),
        F.max("convertors").alias("convertors"),
    ).select(
        "user_id", "bucket", "first_time", "last_time", "ecm", "convertors",
        F.array_join(F.transform("s", lambda x: x["label"]), " > ").alias("piece"),
        F.size("s").alias("n"),
    )
    per_user = per_bucket.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "piece"))).alias("pieces"),
        F.sum("n").cast("long").alias("steps"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max("ecm").alias("ecm"),
        F.max("convertors").alias("convertors"),
    )
    return per_user.select(
        "user_id",
        F.array_join(F.transform("pieces", lambda x: x["piece"]), " > ").alias("path"),
        "steps", "first_time", "last_time", "ecm", "convertors",
    )


def path_frequency(paths: DataFrame) -> DataFrame:
    """Users per exact path and flag combination; every path is listed."""
    return paths.groupBy("path", "ecm", "convertors").agg(F.count(F.lit(1)).alias("users"))


def path_length_distribution(paths: DataFrame) -> DataFrame:
    """Users per journey length and flag combination."""
    return paths.groupBy("steps", "ecm", "convertors").agg(F.count(F.lit(1)).alias("users"))


def step_moves(steps: DataFrame, label: str, start: str) -> DataFrame:
    """Every move from one step to the next of the same user, with its multiplicity.

    ``steps`` has (user_id, event_time, ``label``); steps are ordered by
    (time, label), and a user's first step is a move from ``start``.  Copies
    of one (user, time, label) collapse first into one row with a count (they
    follow each other, adding count - 1 moves from the label to itself).
    The rest are ordered within each (user, ordering bucket), which gives the
    moves inside a bucket; a window over one row per (user, bucket) adds the move
    from the previous active bucket's last step.  The rows stay dealt out by user,
    so counting moves per user needs no further shuffle.  Columns: user_id,
    from_label, to_label, n.
    """
    def move(source: Column, target: Column, n: Column) -> Column:
        return F.struct(source.alias("from_label"), target.alias("to_label"), n.cast("long").alias("n"))

    distinct = steps.groupBy("user_id", "event_time", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("copies"))
    s, one = F.col("steps"), F.lit(1)
    buckets = distinct.groupBy("user_id", order_bucket("event_time").alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("event_time", "label", "copies"))).alias("steps"))
    buckets = buckets.select(
        "user_id", "bucket", s[0]["label"].alias("first"), F.element_at(s, -1)["label"].alias("last"),
        F.concat(
            F.transform(F.slice(s, 2, F.size(s)), lambda x, i: move(s[i]["label"], x["label"], one)),
            F.transform(F.filter(s, lambda x: x["copies"] > 1), lambda x: move(x["label"], x["label"], x["copies"] - 1)),
        ).alias("inside"))
    previous = F.lag("last").over(Window.partitionBy("user_id").orderBy("bucket"))
    entered = F.array(move(F.coalesce(previous, F.lit(start)), F.col("first"), one))
    return buckets.select("user_id", "inside", entered.alias("entered")).select(
        "user_id", F.inline(F.concat("entered", "inside")))


def path_transition_counts(journey: DataFrame) -> DataFrame:
    """How often one step label directly follows another, over all users.

    Each user's first step counts as a transition from ``(start)``; steps are
    ordered by (time, label) (see :func:`step_moves`).
    """
    steps = journey.select("user_id", "event_time", _step_label().alias("label"))
    moves = step_moves(steps, "label", "(start)")
    per_user = moves.groupBy("from_label", "to_label", "user_id").agg(F.sum("n").alias("n"))
    return per_user.groupBy("from_label", "to_label").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users")
    )


def journey_sessions(journey: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each user's journey where more than ``gap_seconds`` pass between steps.

    Time is cut into stretches of ``gap_seconds``.  Steps of one stretch are never
    further apart, so they share a session, and each (user, stretch) becomes one
    row at once.  The window that compares a stretch with the one before runs over
    those rows: their number follows from the time covered, not from the steps of a
    heavy cookie.
    """
    label = F.col("activity")
    is_media = F.lit(False)
    for p in MEDIA_PREFIXES:
        is_media = is_media | F.coalesce(label.startswith(p), F.lit(False))
    is_activity = F.coalesce(label.startswith(ACTIVITY_PREFIX), F.lit(False))
    gap = gap_seconds * MICROS_PER_SECOND
    stretches = journey.groupBy("user_id", floor_div(micros("event_time"), max(gap, 1)).alias("stretch")).agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("steps"),
        F.count(F.when(is_media, 1)).alias("media_steps"),
        F.count(F.when(is_activity, 1)).alias("activity_steps"),
    )
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    pause = micros("start_time") - micros(F.lag("end_time").over(in_order))
    starts = stretches.withColumn("starts", F.coalesce(pause > F.lit(gap), F.lit(True)).cast("long"))
    return starts.withColumn("session", F.sum("starts").over(in_order)).groupBy("user_id", "session").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        *[F.sum(c).alias(c) for c in ("steps", "media_steps", "activity_steps")],
    )


# --- exposure mix ----------------------------------------------------------------------

def channel_mix_conversion(t: Tables, study: Study) -> DataFrame:
    """Conversion rate of exposed users by the media kinds they were exposed to."""
    classes = campaign_classes(t, study).select("campaign_id", "is_search")
    search = F.coalesce(F.col("is_search"), F.lit(False))
    display = F.col("campaign_id").isNotNull() & ~search
    clicks = _media(t.clicks, study).join(classes, "campaign_id", "left").select(
        "user_id", search.alias("s"), display.alias("dc"), F.lit(False).alias("dv"))
    imps = _media(t.impressions, study).join(classes, "campaign_id", "left").select(
        "user_id", F.lit(False).alias("s"), F.lit(False).alias("dc"), display.alias("dv"))
    kinds = clicks.unionByName(imps).groupBy("user_id").agg(
        F.max("s").alias("has_search"), F.max("dc").alias("has_display_click"),
        F.max("dv").alias("has_display_view"))
    converters = (
        with_roles(t.activities, t, study).where("is_conversion")
        .select("user_id").distinct().withColumn("converter", F.lit(1))
    )
    out = kinds.join(converters, "user_id", "left").groupBy(
        "has_search", "has_display_click", "has_display_view"
    ).agg(F.count(F.lit(1)).alias("users"), F.count("converter").alias("converters"))
    return out.withColumn("rate", F.col("converters") / F.col("users"))


def media_steps(t: Tables, study: Study) -> DataFrame:
    """Every labelled media touch, without site activities."""
    return reduce(DataFrame.unionByName, [
        f(t, study) for f in (search_click_touches, display_click_touches, display_impression_touches)])


def first_conversions(media: DataFrame, t: Tables, study: Study) -> DataFrame:
    """Per user, the time of their first conversion after the first of their ``media`` steps."""
    first = media.groupBy("user_id").agg(F.min("event_time").alias("first_step"))
    conversions = with_roles(t.activities, t, study).where("is_conversion").join(first, "user_id")
    return conversions.where(F.col("event_time") > F.col("first_step")).groupBy("user_id").agg(
        F.min("event_time").alias("conversion_time"))


def path_to_conversion_top(t: Tables, study: Study, k: int = 100) -> DataFrame:
    """The ``k`` most common media paths that end in an on-site conversion.

    A user's path holds their media steps before their first conversion after
    the first of those steps.  Earlier conversions neither count nor exclude
    the user.  ``share`` is the path's part of all users with a path; ties go to
    the path that sorts first.
    """
    media = media_steps(t, study)
    ends = first_conversions(media, t, study)
    steps = media.join(ends, "user_id").where(F.col("event_time") < F.col("conversion_time"))
    paths = user_paths(with_flags(steps.select(*JOURNEY_COLUMNS), user_flags(t, study)))
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("users"), F.sum("ecm").alias("existing_customers"))
    top = counts.orderBy(F.desc("users"), "path").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("users"), "path")).cast("long")  # over k rows
    return top.select(rank.alias("rank"), "path", "users", "existing_customers",
                      (F.col("users") / F.lit(ends.count())).alias("share"))


# --- audiences by customer status ---------------------------------------------------------

DAYS_TO_CONVERT = 15


def existing_customer_media(t: Tables, study: Study) -> DataFrame:
    """Per month and campaign: media, the part that went to existing customers, and new converters.

    A user is an existing customer of a month by that month's activities alone.
    New converters are the others with a conversion between the month's first day
    and ``DAYS_TO_CONVERT`` days after its last.
    """
    month = F.trunc("event_date", "month").alias("month")
    zero, one = (F.lit(n).cast("long") for n in (0, 1))
    media = reduce(DataFrame.unionByName, [
        _media(log, study).where(F.col("campaign_id").isNotNull()).select(
            month, "campaign_id", "user_id", i.alias("impressions"), c.alias("clicks"))
        for log, i, c in ((t.impressions, one, zero), (t.clicks, zero, one))])
    media = media.groupBy("month", "campaign_id", "user_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    dated = replace(t, activities=t.activities.withColumn("month", month))
    existing = flag_aggregates(dated, study, ("user_id", "month")).where(_ecm() == 1).select(
        "user_id", "month", F.lit(True).alias("existing"))
    # A conversion early in a month counts for the month before, too.
    months = F.array_distinct(F.array(month, F.trunc(F.date_sub("event_date", DAYS_TO_CONVERT), "month")))
    converted = with_roles(t.activities, t, study).where("is_conversion").select(
        "user_id", F.explode(months).alias("month")).distinct().withColumn("converted", F.lit(True))
    rows = media.join(existing, ["user_id", "month"], "left").join(converted, ["user_id", "month"], "left")
    old = F.col("existing").isNotNull()
    out = rows.groupBy("month", "campaign_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("users"),
        F.count_if(old).alias("existing_users"),
        F.sum(F.when(old, F.col("impressions")).otherwise(0)).alias("existing_impressions"),
        F.sum(F.when(old, F.col("clicks")).otherwise(0)).alias("existing_clicks"),
        F.count_if(~old & F.col("converted").isNotNull()).alias("new_converters"))
    return out.join(campaign_names(t), "campaign_id", "left").select(
        "month", "campaign_id", "campaign", "impressions", "clicks", "users", "existing_users", "existing_impressions",
        "existing_clicks", "new_converters")


def abandoned_application_audience(t: Tables, study: Study) -> DataFrame:
    """Users who started an application for a product and neither submitted it nor were approved since.

    The product is the word after ``<role> - `` in the tag name.  ``reachable``
    tells whether any ad reached the user.
    """
    roles = "|".join(re.escape(p) for tags in (study.starts, study.targets, study.approvals) for p in tags.prefixes)
    pattern = f"^(?:{roles}) - ([^ ]*)"
    known = t.activities.where(identified("user_id", study.anonymous_user))
    steps = with_roles(known, t, study).where(F.col("tag").rlike(pattern))
    start = F.when(F.col("is_start"), F.col("event_time"))
    done = F.when(F.col("is_target") | F.col("is_approval"), F.col("event_time"))
    users = steps.groupBy("user_id", F.regexp_extract("tag", pattern, 1).alias("product")).agg(
        F.min(start).alias("first_start"), F.max(start).alias("last_start"), F.max(done).alias("last_done"))
    open_ones = users.where(F.col("last_start").isNotNull()
                            & (F.col("last_done").isNull() | (F.col("last_done") < F.col("last_start"))))
    reached = exposed_users(t, study).withColumn("reached", F.lit(True))
    return open_ones.join(reached, "user_id", "left").select(
        "user_id", "product", "first_start", "last_start", F.col("reached").isNotNull().alias("reachable"))
