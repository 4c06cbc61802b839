"""adlens: advertising reach, journey and attribution analytics on Spark.

The library reads ad-server event logs (impressions, clicks, on-site activity
tags) and their lookup tables, and computes:

* audience overlap between campaign / partner / tactic segments, with reach,
  frequency and post-view converters (:mod:`adlens.operators.overlap`);
* labelled cross-channel user journeys with existing-customer and converter
  flags, and the paths built from them (:mod:`adlens.operators.journey`);
* last-touch audits and multi-touch attribution models
  (:mod:`adlens.operators.attribution`);
* delivery, data-quality and modelling reports over the same logs.

Every analysis is a lazy function from DataFrames to a DataFrame, built from
Spark's own operators so that Catalyst plans it and it scales with the
cluster.  :mod:`adlens.plans.jobs` wraps each one as a job that reads a data
folder and, where the job keeps state, writes tables.
"""

from adlens.config import Study, BANK_STUDY

__all__ = ["Study", "BANK_STUDY"]
