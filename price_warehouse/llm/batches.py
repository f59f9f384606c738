"""Arrow batches inside tasks: in small parts, by runs of equal values, and mapped to a column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_small_batches(df: DataFrame) -> DataFrame:
    """The same rows; the session from now on hands tasks few rows at a time.

    The default of ten thousand long texts at once would fill a Python worker's memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    return df


def with_mapped(df: DataFrame, column: str, kind: str, arrow: pa.DataType, compute: Callable, *inputs: str) -> DataFrame:
    """Set ``column`` to what ``compute`` makes of a row's ``inputs``.

    Unlike a pandas function, it never holds the values of more than a few hundred rows, which
    matters for long texts. ``kind`` and ``arrow`` are the column's type for Spark and Arrow.
    """
    names = [*df.columns, *([] if column in df.columns else [column])]
    schema = T.StructType([T.StructField(n, T.StructType.fromDDL(f"x {kind}")["x"].dataType if n == column else df.schema[n].dataType) for n in names])

    def batches(parts):
        for part in small(parts):
            columns = dict(zip(part.schema.names, part.columns, strict=True))
            columns[column] = pa.array(map(compute, *(columns[i].to_pylist() for i in inputs)), arrow)
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    return with_small_batches(df).mapInArrow(batches, schema)


def text_apart(df: DataFrame, text: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The text as ``_text`` beside one struct ``_row`` of all other columns, and a function that undoes this.

    Steps in between can add columns of any other name, whatever the caller's are called.
    """
    names = df.columns
    apart = df.select(F.struct(*[F.col(f"`{c}`") for c in names if c != text]).alias("_row"), F.col(f"`{text}`").alias("_text"))

    def together(rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col("_text" if c == text else f"_row.`{c}`").alias(c) for c in names])

    return apart, together


def small(parts: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task derives from long texts stays small."""
    for part in parts:
        for start in range(0, len(part), rows):
            yield part.slice(start, rows)


def runs(parts: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows with the same value of an integer column that stand together, as one table each."""
    held: list[pa.Table] = []
    for part in parts:
        table = pa.Table.from_batches([part])
        if not len(table):
            continue
        values = table[column].to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if held and held[-1][column][0].as_py() != values[0]:
            yield pa.concat_tables(held).combine_chunks()
            held = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            held.append(table.slice(start, end - start))
            if end < len(values):
                yield pa.concat_tables(held).combine_chunks()
                held = []
    if held:
        yield pa.concat_tables(held).combine_chunks()
