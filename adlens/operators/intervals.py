"""How far a measured lift could be due to chance: a Poisson bootstrap of users.

In a resample every user counts a random number of times, drawn from the Poisson
distribution with mean 1.  A lift only needs sums over users with equally many ads:
those whom the partner reached and the others, converted or not.  Users of one such
kind add up to one Poisson number, with their count as its mean.  So a resample needs
four draws for each partner and number of ads, however many users there are.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import Study
from adlens.operators.overlap import lift_levels, partner_lift, tier_audience
from adlens.sources.tables import Tables

RESAMPLES = 2000


def resampled_lifts(users: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """The lift of every partner in each resample of a tier audience: ``tier``, ``partner`` and ``lift``.

    A lift is a ratio of two sums over the numbers of ads, added up one number at a
    time.  The draws follow from the tier, the partner and the number of ads alone: a
    task that runs again gives the same.
    """
    def draw(levels: pd.DataFrame) -> pd.DataFrame:
        tier, partner = levels["tier"].iloc[0], levels["partner"].iloc[0]
        converted, expected = np.zeros(resamples), np.zeros(resamples)
        for level in levels.sort_values("ads").itertuples():
            means = [level.exposed - level.converted, level.converted,
                     level.users - level.exposed - level.converters + level.converted, level.converters - level.converted]
            rng = np.random.default_rng([crc32(tier.encode()), crc32(partner.encode()), level.ads])
            missed, won, controls_missed, controls_won = rng.poisson(means, (resamples, 4)).T
            controls = controls_missed + controls_won
            converted += np.where(controls > 0, won, 0)
            expected += (missed + won) * (controls_won / np.maximum(controls, 1))
        return pd.DataFrame({"tier": tier, "partner": partner, "lift": converted / np.where(expected > 0, expected, np.nan)})

    # Without controls a number of ads counts in no resample.
    levels = lift_levels(users).where(F.col("users") > F.col("exposed"))
    return levels.groupBy("tier", "partner").applyInPandas(draw, "tier string, partner string, lift double").where(
        F.col("lift").isNotNull() & ~F.isnan("lift"))


def lift_intervals(users: DataFrame) -> DataFrame:
    """The lift of every partner in a tier audience, with the limits of its 95 % interval."""
    limits = resampled_lifts(users).groupBy("tier", "partner").agg(F.percentile("lift", [0.025, 0.975]).alias("limits"))
    limit = lambda i: F.when(F.col("lift").isNotNull(), F.coalesce(F.get("limits", F.lit(i)), "lift"))
    return partner_lift(users).join(limits, ["tier", "partner"], "left").select(
        "tier", "partner", "matched_users", "matched_converters", "expected_converters", "lift",
        limit(0).alias("lift_low"), limit(1).alias("lift_high"))


def partner_lift_intervals(t: Tables, study: Study) -> DataFrame:
    """Whether a partner's lift is more than chance: :func:`adlens.operators.overlap.partner_incrementality` with limits."""
    return lift_intervals(tier_audience(t, study).checkpoint())
