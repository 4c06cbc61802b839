"""Short sequences of media steps shared by users who converted.

Whole paths rarely repeat; short sequences inside them do.  A user has a sequence
if its labels occur in this order at different steps, other steps allowed between.
A sequence can only be common if every shorter one inside it is, so lengths are
counted one after another, and only common sequences are made longer.

Nothing lists a user's subsequences or sorts a history.  Whether a user has one
follows from two steps: the earliest at which its front part can end and the latest
at which its back part can begin.  Those are minima and maxima per user and pair of
labels, so partial aggregation shrinks a heavy cookie before any shuffle of pairs.
Both meet where the user's rows are, and only counts of sequences leave that place.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import Study
from adlens.operators.common import in_scope, known_users
from adlens.operators.journey import UNKNOWN_STEP, media_steps, first_conversions
from adlens.sources.tables import Tables

LONGEST = 4
USER = ["user_id", "converted"]


def media_positions(t: Tables, study: Study) -> DataFrame:
    """Media steps of every user, those of converters up to their conversion, each with its place in the path.

    Log rows equal in every column count once.  ``at`` orders a user's steps by
    (time, label); of steps equal in both, as many stay as a sequence can use.
    """
    once = replace(t, impressions=known_users(in_scope(t.impressions, study), study).distinct(),
                   clicks=known_users(in_scope(t.clicks, study), study).distinct())
    media = media_steps(once, study)
    steps = media.join(first_conversions(media, t, study), "user_id", "left")
    steps = steps.where(F.col("conversion_time").isNull() | (F.col("event_time") < F.col("conversion_time")))
    label = F.coalesce("activity", F.lit(UNKNOWN_STEP)).alias("label")
    copies = steps.groupBy("user_id", F.col("conversion_time").isNotNull().alias("converted"), label, "event_time").agg(
        F.least(F.count(F.lit(1)), F.lit(LONGEST)).alias("copies"))
    return copies.select(*USER, "label", "event_time", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select(
        *USER, "label", F.struct("event_time", "label", "copy").alias("at"))


def frequent_conversion_sequences(t: Tables, study: Study, min_users: int = 2, one_in: int = 20) -> DataFrame:
    """Sequences of two to four labels had by ``min_users`` converters and one converter in ``one_in``.

    Returns how many converters and how many other users have each.  Common labels,
    pairs and triples are checkpointed, as each decides what the next length counts.
    """
    steps = media_positions(t, study).checkpoint()
    total = steps.where("converted").select("user_id").distinct().count()

    def common(found: DataFrame, *labels: str) -> DataFrame:
        """The sequences of these labels that enough converters have; ``found`` has one row per user and sequence."""
        counts = found.groupBy(*labels).agg(F.count_if("converted").alias("converters"),
                                            F.count_if(~F.col("converted")).alias("others"))
        enough = (F.col("converters") >= min_users) & (F.col("converters") * one_in >= total)
        return counts.where(enough).checkpoint()

    def named(df: DataFrame, **names: str) -> DataFrame:
        return df.select(*USER, *[F.col(old).alias(new) for new, old in names.items()])

    spans = steps.groupBy(*USER, "label").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    labels = common(spans, "label").select("label")
    spans = spans.join(labels, "label", "left_semi").checkpoint()
    first, last = named(spans, a="label", first="first"), named(spans, b="label", last="last")
    pairs = common(first.join(last, USER).where("first < last"), "a", "b")

    # A common sequence takes a twentieth of the converters, so how many there are depends on how
    # varied paths are, not on the number of users: they can be broadcast, and rows stay where their user is.
    def only(found: DataFrame, kept: DataFrame, *labels: str) -> DataFrame:
        """The rows of ``found`` whose ``labels`` are, in this order, a common sequence of ``kept``."""
        return found.join(F.broadcast(kept.select(*"abc"[:len(labels)]).toDF(*labels)), [*labels], "left_semi")

    # Per user and common pair they have: where it can end at the earliest, and begin at the latest.
    held = only(first.join(last, USER).where("first < last"), pairs, "a", "b")
    ends = held.join(named(steps, b="label", at="at"), [*USER, "b"]).where("at > first").groupBy(
        *USER, "a", "b").agg(F.min("at").alias("end")).checkpoint()
    begins = held.join(named(steps, a="label", at="at"), [*USER, "a"]).where("at < last").groupBy(
        *USER, "a", "b").agg(F.max("at").alias("begin")).select(*USER, F.col("a").alias("c"), F.col("b").alias("d"), "begin")

    longer = ends.join(named(spans, c="label", last="last"), USER).where("end < last")
    triples = common(only(longer, pairs, "b", "c"), "a", "b", "c")
    longer = ends.join(begins, USER).where("end < begin")
    fours = common(only(only(longer, triples, "a", "b", "c"), triples, "b", "c", "d"), "a", "b", "c", "d")

    def listed(found: DataFrame, *labels: str) -> DataFrame:
        return found.select(F.concat_ws(" > ", *labels).alias("sequence"), F.lit(len(labels)).cast("long").alias("steps"),
                            "converters", "others")

    rate: Column = F.col("converters") / (F.col("converters") + F.col("others"))
    out = reduce(DataFrame.unionByName, [listed(pairs, *"ab"), listed(triples, *"abc"), listed(fours, *"abcd")])
    return out.select("*", (F.col("converters") / F.lit(total)).alias("support"), rate.alias("conversion_rate"))
