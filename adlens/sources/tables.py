"""Reading the exports with their declared schemas.

Each table of a data folder is stored as ``<folder>/<name>.parquet`` (a file or
a folder of part files).  Tables are read with the declared schema so that
Parquet scans prune columns and push filters down; :func:`check_schema`
compares the files' own schema against it first and fails on a missing or
mistyped column instead of silently reading nulls.

Lookup tables are small dimension tables.  :class:`Tables` checks their row
counts once, in one job, and only hints a broadcast for a lookup whose count
is under ``broadcast_rows``; a larger lookup is joined with an ordinary
shuffle join, which is correct at any size.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlens.sources import schemas

# Largest lookup (in rows) that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


class SchemaMismatch(ValueError):
    """A table's files lack a declared column or store it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    found = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        got = found.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got != f.dataType:
            problems.append(f"{f.name} is {got.simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, declared: StructType, name: str,
               validate: bool = True) -> DataFrame:
    """Read one table with its declared schema, in declared column order."""
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())


def read_named(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), schemas.ALL_TABLES[name], name, validate)


@dataclass
class Tables:
    """The three event logs and four lookups of one data folder."""

    impressions: DataFrame
    clicks: DataFrame
    activities: DataFrame
    campaigns_raw: DataFrame
    placements_raw: DataFrame
    keywords_raw: DataFrame
    activity_names_raw: DataFrame
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    _sizes: dict | None = field(default=None, repr=False)

    # Lookups, each with one row per key.  Placement names may be delivered
    # more than once as verbatim copies, so that lookup is de-duplicated; the
    # others are promised unique.
    @property
    def campaigns(self) -> DataFrame:
        return self._bounded("campaigns", self.campaigns_raw)

    @property
    def placements(self) -> DataFrame:
        return self._bounded("placements", self.placements_raw.dropDuplicates())

    @property
    def keywords(self) -> DataFrame:
        return self._bounded("keywords", self.keywords_raw)

    @property
    def activity_names(self) -> DataFrame:
        return self._bounded("activity_names", self.activity_names_raw)

    def _bounded(self, name: str, df: DataFrame) -> DataFrame:
        if self._sizes is None:
            self._sizes = lookup_sizes({
                "campaigns": self.campaigns_raw,
                "placements": self.placements_raw,
                "keywords": self.keywords_raw,
                "activity_names": self.activity_names_raw,
            })
        return F.broadcast(df) if self._sizes[name] <= self.broadcast_rows else df


def lookup_sizes(lookups: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several small tables, computed in a single job."""
    parts = [df.select(F.lit(name).alias("t")) for name, df in lookups.items()]
    rows = reduce(DataFrame.unionByName, parts).groupBy("t").count().collect()
    sizes = {name: 0 for name in lookups}
    sizes.update({r["t"]: r["count"] for r in rows})
    return sizes


def load_tables(spark: SparkSession, data_dir: str, validate: bool = True,
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> Tables:
    """Read the seven tables of ``data_dir``.

    The schema checks and the lookup row counts are independent small jobs;
    they are submitted together from a thread pool so that their latencies
    overlap instead of adding up.
    """
    dfs = {name: read_named(spark, data_dir, name, validate=False) for name in schemas.ALL_TABLES}
    lookups = {
        "campaigns": dfs["campaign_lookup"],
        "placements": dfs["placement_lookup"],
        "keywords": dfs["keyword_lookup"],
        "activity_names": dfs["activity_lookup"],
    }
    with ThreadPoolExecutor(max_workers=len(schemas.ALL_TABLES) + 1) as pool:
        sizes = pool.submit(lookup_sizes, lookups)
        checks = []
        if validate:
            for name, declared in schemas.ALL_TABLES.items():
                path = table_path(data_dir, name)
                checks.append(pool.submit(
                    lambda p=path, d=declared, n=name: check_schema(spark.read.parquet(p).schema, d, n)))
        for c in checks:
            c.result()
        sized = sizes.result()
    return Tables(
        impressions=dfs["ad_impressions"],
        clicks=dfs["ad_clicks"],
        activities=dfs["site_activities"],
        campaigns_raw=dfs["campaign_lookup"],
        placements_raw=dfs["placement_lookup"],
        keywords_raw=dfs["keyword_lookup"],
        activity_names_raw=dfs["activity_lookup"],
        broadcast_rows=broadcast_rows,
        _sizes=sized,
    )
