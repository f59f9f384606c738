"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from price_warehouse.plans.tables import new_location


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    This cuts the lineage: later steps read the files, also after an executor is lost.
    ``options`` are those of Spark's Parquet writer.
    """
    path = new_location(df.sparkSession, f"llm/{name}")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
