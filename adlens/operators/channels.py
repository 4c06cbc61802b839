"""Data-driven channel attribution over users' media paths.

A *channel* is the medium of a media touch: ``Search`` for a paid-search
click, otherwise the partner token of the placement (``Unknown`` when the
placement has none).  A user's path is their media touches in time order, up
to their first converter activity; the path *converts* when such an activity
follows its first touch.

* :func:`markov_removal_attribution` fits a first-order Markov chain to all
  paths (``(start)`` -> channels -> ``(conversion)`` or ``(null)``) and
  credits each channel by its *removal effect*: the relative drop in the
  probability of reaching ``(conversion)`` from ``(start)`` when the channel
  is removed (its inbound transitions lead to ``(null)``).
* :func:`shapley_channel_attribution` credits conversions by Shapley values
  of the coverage game ``v(S)`` = conversions of users whose channel set is
  contained in ``S``.  That game is a sum of unanimity games, one per
  converting channel set ``T``, so each channel of ``T`` receives
  ``1 / |T|`` of every conversion with set ``T``: exact, with no enumeration
  of coalitions.

Paths, transitions and channel sets are computed and aggregated in Spark;
only the transition matrix (channels x channels, bounded by the partner
dimension) is solved in one pandas task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import Study
from adlens.functions.columns import identified, name_token
from adlens.operators.common import campaign_classes, in_scope, placement_names, with_roles
from adlens.operators.journey import step_moves
from adlens.sources.tables import Tables

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"
SEARCH_CHANNEL, UNKNOWN_CHANNEL = "Search", "Unknown"


def media_touches(t: Tables, study: Study) -> DataFrame:
    """(user_id, event_time, channel) for every media touch of identified users."""
    tax = study.taxonomy
    classes = campaign_classes(t, study).select("campaign_id", "is_search")
    parts = []
    for log, is_click in ((t.clicks, True), (t.impressions, False)):
        rows = (
            in_scope(log, study).where(identified("user_id", study.anonymous_user))
            .join(classes, "campaign_id", "left").join(placement_names(t), "placement_id", "left")
        )
        search = F.coalesce(F.col("is_search"), F.lit(False)) & F.lit(is_click)
        partner = F.coalesce(name_token("placement", tax.partner, tax.delimiter), F.lit(UNKNOWN_CHANNEL))
        channel = F.when(search, F.lit(SEARCH_CHANNEL)).otherwise(partner)
        keep = F.lit(True) if is_click else ~F.coalesce(F.col("is_search"), F.lit(False))
        parts.append(rows.where(keep).select("user_id", "event_time", channel.alias("channel")))
    return reduce(DataFrame.unionByName, parts)


def conversion_paths(t: Tables, study: Study) -> DataFrame:
    """Touches up to each user's first conversion after a touch, with ``converted`` per user."""
    touches = media_touches(t, study)
    first_touch = touches.groupBy("user_id").agg(F.min("event_time").alias("first_touch"))
    first_conv = (
        with_roles(t.activities, t, study).where(F.col("is_conversion")).join(first_touch, "user_id")
        .where(F.col("event_time") > F.col("first_touch"))
        .groupBy("user_id").agg(F.min("event_time").alias("first_conversion"))
    )
    users = first_touch.join(first_conv, "user_id", "left").select(
        "user_id",
        F.col("first_conversion").isNotNull().alias("converted"),
        F.col("first_conversion"),
    )
    rows = touches.join(users, "user_id", "inner")
    kept = rows.where(~F.col("converted") | (F.col("event_time") < F.col("first_conversion")))
    return kept.select("user_id", "event_time", "channel", "converted")


def transition_counts(paths: DataFrame) -> DataFrame:
    """(from, to, n) over all paths, with start and absorbing end states.

    Moves between consecutive steps, ordered by (time, channel), come from
    :func:`step_moves`, so no window spans a user's whole history or a heavy
    cookie's busy day; each path's end comes from a per-user aggregate.
    """
    steps = paths.select("user_id", "event_time", "channel", "converted")
    moves = step_moves(steps, "channel", START).select(
        F.col("from_label").alias("from_state"), F.col("to_label").alias("to_state"), "n")
    ends = steps.groupBy("user_id").agg(
        F.max(F.struct("event_time", "channel")).alias("last"), F.max("converted").alias("converted"),
    ).select(
        F.col("last.channel").alias("from_state"),
        F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("to_state"),
        F.lit(1).cast("long").alias("n"),
    )
    return moves.unionByName(ends).groupBy("from_state", "to_state").agg(F.sum("n").alias("n"))


def conversion_probability(trans: pd.DataFrame, removed: str | None = None) -> float:
    """P(reach conversion from start) of the absorbing chain, optionally with a channel removed."""
    states = sorted(set(trans["from_state"]) | set(trans["to_state"]) - {CONVERSION, NULL})
    if START not in states:
        return 0.0
    index = {s: i for i, s in enumerate(states)}
    n = len(states)
    q = np.zeros((n, n))
    r = np.zeros(n)
    totals = trans.groupby("from_state")["n"].sum()
    for row in trans.itertuples(index=False):
        if row.from_state == removed or row.from_state not in index:
            continue
        p = row.n / totals[row.from_state]
        if row.to_state == CONVERSION:
            r[index[row.from_state]] += p
        elif row.to_state == NULL or row.to_state == removed:
            continue
        else:
            q[index[row.from_state], index[row.to_state]] += p
    x = np.linalg.solve(np.eye(n) - q, r)
    return float(x[index[START]])


def removal_effects(trans: pd.DataFrame, conversions: float) -> pd.DataFrame:
    """Per channel: removal effect and the conversions it is credited with."""
    channels = sorted(set(trans["from_state"]) - {START})
    base = conversion_probability(trans)
    effects = {c: (1.0 - conversion_probability(trans, c) / base) if base > 0 else 0.0 for c in channels}
    total = sum(effects.values())
    return pd.DataFrame({
        "channel": channels,
        "removal_effect": [effects[c] for c in channels],
        "credit": [conversions * effects[c] / total if total > 0 else 0.0 for c in channels],
        "share": [effects[c] / total if total > 0 else 0.0 for c in channels],
    })


def markov_removal_attribution(t: Tables, study: Study) -> DataFrame:
    """Channel credit by removal effect in a first-order Markov model of the paths."""
    return markov_from_paths(conversion_paths(t, study))


def markov_from_paths(paths: DataFrame) -> DataFrame:
    """Removal effects and credit from (user_id, event_time, channel, converted) paths."""
    trans = transition_counts(paths)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        conversions = float(pdf.loc[pdf["to_state"] == CONVERSION, "n"].sum())
        return removal_effects(pdf[["from_state", "to_state", "n"]], conversions)

    # One group holding the aggregated transitions: at most (channels + 1)^2 rows.
    schema = "channel string, removal_effect double, credit double, share double"
    return trans.groupBy(F.lit(0).alias("g")).applyInPandas(lambda key, pdf: solve(pdf), schema)


def shapley_channel_attribution(t: Tables, study: Study) -> DataFrame:
    """Conversions credited to channels by Shapley values of the channel-set coverage game."""
    return shapley_from_paths(conversion_paths(t, study))


def shapley_from_paths(paths: DataFrame) -> DataFrame:
    """Shapley credit from (user_id, event_time, channel, converted) paths."""
    sets = paths.groupBy("user_id").agg(
        F.array_sort(F.collect_set("channel")).alias("channels"), F.max("converted").alias("converted"))
    per_set = sets.groupBy("channels").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("converted"), 1)).alias("conversions"),
    )
    credit = per_set.select(
        F.explode("channels").alias("channel"),
        (F.col("conversions") / F.size("channels")).alias("credit"),
        F.col("users"),
        F.col("conversions"),
    )
    out = credit.groupBy("channel").agg(
        F.sum("credit").alias("shapley_value"),
        F.sum("users").alias("users"),
        F.sum("conversions").alias("converters"),
    )
    total = F.sum("shapley_value").over(Window.partitionBy(F.lit(0)))
    return out.select("channel", "shapley_value", (F.col("shapley_value") / total).alias("share"),
                      "users", "converters",
                      (F.col("converters") / F.col("users")).alias("conversion_rate"))
