"""Shared steps of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.plans.storage import work_dir


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Two columns, the row id and the text; a missing text becomes the empty text."""
    return df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))


def scan_texts(df: DataFrame, id_col: str, text_col: str, scan: Callable[[str], tuple], schema: str) -> DataFrame:
    """The row id and the fields that ``scan`` finds in each text.

    ``schema`` declares the fields in the order of the tuple.  The texts pass
    through Python in Arrow batches, where they lie; nothing is shuffled.
    """
    rows = id_and_text(df, id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    names = [id_col, *(field.split()[0] for field in schema.split(", "))]

    def scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [scan(text) for text in batch[text_col]]
            columns = zip(*found) if found else [[]] * (len(names) - 1)
            yield pd.DataFrame({id_col: batch[id_col], **{
                name: pd.Series(list(values), index=batch.index, dtype=object)
                for name, values in zip(names[1:], columns)}})

    return rows.mapInPandas(scan_batches, f"{id_col} {kind}, {schema}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Later steps then read files that every executor sees, instead of running
    the steps before them again.  Each call has a folder of its own.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """Every row of ``df`` as ``doc``, with a number of its own, ``row``.

    The numbers are stored with the rows, so they stay the same however often they are read.
    """
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder below the session's shared folder."""
    return f"{work_dir(spark)}/adlens/llm/{name}-{uuid4().hex}"
