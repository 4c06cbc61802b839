"""Stream sources and sinks shared by the streaming jobs.

Sources are file streams read with the declared schema, so a file with a
missing or mistyped column fails instead of producing nulls.  Queries run
with ``availableNow``: each start processes every file that has arrived and
stops, which gives scheduled incremental runs with the same exactly-once
bookkeeping as a continuously running query.

Three sink patterns are used:

* the file sink, whose commit log makes appends exactly-once across restarts;
* ``foreachBatch`` writing each micro-batch's (reduced) rows into a partition
  named after the batch id with dynamic overwrite, so a batch replayed after a
  failure replaces its own partition rather than adding to it.  Results are
  read from those partitions;
* ``foreachBatch`` merging each micro-batch into a stored table with one current
  row per key, of which only the dates in the batch are written anew
  (:func:`keep_current`).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from adlens.config import Study
from adlens.plans.storage import read_stored, work_dir
from adlens.plans.versions import day_name, latest, replace_dates, stored_rows
from adlens.sources import schemas

BATCH_COLUMN = "batch_id"


def stream_path(path: str) -> str:
    """A path a file stream can watch.

    A folder is watched as is.  A single file is watched through a glob that
    matches exactly that file, since file streams list folders.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Keep exactly the declared columns: a landing folder laid out in
    # key=value subfolders would otherwise add an inferred partition column.
    return reader.parquet(stream_path(path)).select(*schema.fieldNames())


def read_log_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """One of the exported event logs of ``data_dir`` as a stream."""
    return read_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet", schemas.EVENT_LOGS[name], max_files)


def stream_home(spark: SparkSession, name: str, source: str, out: str | None = None,
                study: Study | None = None) -> str:
    """Folder of one streaming job over one source: its checkpoints and its data.

    The folder is keyed by the source and the study, so jobs over different
    inputs or with different rules never share progress.
    """
    if out:
        return out.rstrip("/")
    key = hashlib.sha1(f"{source} {study}".encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/adlens/streams/{name}/{key}"


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_partials(stream: DataFrame, reduce_batch: Callable[[DataFrame], DataFrame], home: str,
                   name: str) -> StreamingQuery:
    """Start a query that stores ``reduce_batch(batch)`` of each micro-batch under ``home/name``.

    The output of batch ``n`` is the partition ``batch_id=n``; replaying a
    batch overwrites just that partition, so the stored partials hold every
    batch exactly once.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        part = reduce_batch(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(f"{home}/{name}"))

    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{home}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )


def read_partials(spark: SparkSession, home: str, name: str, schema: StructType) -> DataFrame:
    """The stored partials of ``write_partials``; empty with ``schema`` when none were written."""
    full = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    stored = read_stored(spark, f"{home}/{name}", full)
    return spark.createDataFrame([], full) if stored is None else stored


def keep_current(stream: DataFrame, home: str, combine: Callable[[DataFrame], DataFrame],
                 result: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Merge all that has arrived into the table at ``home`` and return its current rows.

    ``combine`` makes one row per key of many, and may be applied again to its own
    output; ``result`` turns the combined rows of whole dates into the rows to read.
    Both keep an ``event_date``, by which the tables are stored; rows without one are
    a part of their own.  The tables and the batch's number are committed together,
    so a batch replayed after a stop is not merged twice.
    """
    spark = stream.sparkSession
    schema = combine(spark.createDataFrame([], stream.schema)).schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        _, done = latest(spark, home)
        if any(part.digest == str(batch_id) for part in done.values()):
            return
        new = combine(batch).persist()
        days = {r["day"] for r in new.select(day_name().alias("day")).distinct().collect()}
        before = stored_rows(spark, home, "state", schema, {day: part for day, part in done.items() if day in days})
        state = combine(before.unionByName(new)).persist()
        replace_dates({"state": state, "result": result(state)}, home, dict.fromkeys(days, str(batch_id)))
        state.unpersist()
        new.unpersist()

    run_available(stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{home}/_checkpoints/current")
                  .trigger(availableNow=True).start())
    return stored_rows(spark, home, "result", result(spark.createDataFrame([], schema)).schema)
