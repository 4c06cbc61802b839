"""Which partners reach the same people in a campaign, and which the campaign could drop.

Users are first reduced to one row per campaign and combination of partners that
reached them.  That table grows with the partner sets that occur, not with the
users, and holds all that the reports need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import Study
from adlens.operators.common import campaign_names
from adlens.operators.overlap import detections_from_cells, enriched_impressions, exposure_cells, has_partner
from adlens.sources.tables import Tables


def partner_combinations(t: Tables, study: Study) -> DataFrame:
    """Per campaign and exact set of ``partners`` that reached a user: ``users``, ``impressions`` and ``converters``.

    Converters have a conversion tag within the post-view window of any
    impression of the same campaign in the audience, whoever served it.
    """
    enriched = enriched_impressions(t, study).where(F.col("campaign_id").isNotNull())
    cells = exposure_cells(enriched, study)
    converters = detections_from_cells(cells, t.activities, t, study, ("user_id", "campaign_id"))
    users = cells.where(has_partner(study)).groupBy("campaign_id", "user_id").agg(
        F.sort_array(F.collect_set("partner")).alias("partners"), F.sum("n").alias("impressions"))
    return users.join(converters, ["campaign_id", "user_id"], "left").groupBy("campaign_id", "partners").agg(
        F.count("*").alias("users"), F.sum("impressions").alias("impressions"),
        F.count("detected_time").alias("converters"))


def partner_combination_reach(t: Tables, study: Study) -> DataFrame:
    """For every combination of partners that reached a user of a campaign, the users it reached exactly, jointly and at all.

    ``exact_users`` saw these partners and no other, ``all_users`` each of them and
    perhaps more, ``any_users`` at least one of them.
    """
    found = partner_combinations(t, study).checkpoint()
    others = found.select("campaign_id", F.col("partners").alias("other"), F.col("users").alias("other_users"))
    reach = found.join(others, "campaign_id").groupBy("campaign_id", "partners").agg(
        F.sum(F.when(F.size(F.array_except("partners", "other")) == 0, F.col("other_users")).otherwise(0)).alias("all_users"),
        F.sum(F.when(F.arrays_overlap("partners", "other"), F.col("other_users")).otherwise(0)).alias("any_users"))
    return found.join(reach, ["campaign_id", "partners"]).join(campaign_names(t), "campaign_id", "left").select(
        "campaign_id", "campaign", F.array_join("partners", study.taxonomy.delimiter).alias("partners"),
        F.size("partners").cast("long").alias("partner_count"), F.col("users").alias("exact_users"), "impressions",
        "converters", "all_users", "any_users")


def order_by_added_reach(partners: list[list[str]], users: np.ndarray, converters: np.ndarray) -> Iterator[tuple]:
    """Partners in the order in which each adds most users to those before it; ties go to the first name.

    Yields the partner, its reach, the users and converters it adds, the users
    reached so far and the users of this partner alone.
    """
    names = sorted({name for group in partners for name in group}, key=str.encode)
    has = np.array([[name in group for name in names] for group in partners])
    reach, alone = users @ has, users @ (has & (has.sum(axis=1, keepdims=True) == 1))
    left, open_names, total = np.ones(len(users), bool), np.ones(len(names), bool), 0
    for _ in names:
        added = np.where(open_names, (users * left) @ has, -1)
        best = int(added.argmax())  # the first of equals
        total += int(added[best])
        yield names[best], int(reach[best]), int(added[best]), int((converters * left) @ has[:, best]), total, int(alone[best])
        open_names[best] = False
        left &= ~has[:, best]


def partner_reach_order(t: Tables, study: Study) -> DataFrame:
    """Per campaign, its partners in the order in which each adds most new users.

    The ones at the end with no ``added_reach`` could be dropped without losing
    anyone.  A task holds the partner combinations of one campaign, no users.
    """
    columns = ["partner", "reach", "added_reach", "added_converters", "cumulative_reach", "exclusive_reach"]

    def order(campaign: pd.DataFrame) -> pd.DataFrame:
        rows = order_by_added_reach([list(p) for p in campaign["partners"]], campaign["users"].to_numpy(),
                                    campaign["converters"].to_numpy())
        found = pd.DataFrame(rows, columns=columns)
        return found.assign(campaign_id=campaign["campaign_id"].iloc[0], position=range(1, len(found) + 1))

    found = partner_combinations(t, study).groupBy("campaign_id").applyInPandas(
        order, "campaign_id string, position long, partner string, reach long, added_reach long, cumulative_reach long, "
               "exclusive_reach long, added_converters long")
    return found.join(campaign_names(t), "campaign_id", "left").select(
        "campaign_id", "campaign", "position", "partner", "reach", "added_reach", "cumulative_reach", "exclusive_reach",
        "added_converters")
