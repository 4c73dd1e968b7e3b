"""Running a function over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kelp.sources.outputs import fresh_dir

ROWS_PER_CALL = 256


def whole_text(column: str) -> Column:
    """The text of a column as valid UTF-8; null counts as empty."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows``, written to the shared folder and read again.

    For steps that build on each other many times: Spark knows the size of a
    written table, while for a checkpoint it keeps the estimate of its plan,
    which every join multiplies.
    """
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def map_texts(
    rows: DataFrame,
    id_col: str,
    text_col: str,
    columns: str,
    start: Callable[[], Callable[[list[str]], list[list]]],
) -> DataFrame:
    """``id_col`` and new columns computed from each row's whole text.

    ``start`` runs once per task and returns a function from a list of texts
    to one list per column of ``columns`` (a DDL string). Only the two named
    columns are read, so other columns of ``rows`` cannot clash with the new
    ones; a null text is passed as an empty one. Rows are never reordered,
    merged or dropped.
    """
    given = rows.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    added = T.StructType.fromDDL(columns).fields
    schema = T.StructType([T.StructField(id_col, given.schema["id"].dataType), *added])
    arrow = to_arrow_schema(schema)

    def run(batches):
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_CALL):
                part = batch.slice(at, ROWS_PER_CALL)
                made = work(part.column(1).to_pylist())
                arrays = [pa.array(x, f.type) for x, f in zip(made, list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow[0].type), *arrays], schema=arrow)

    return given.mapInArrow(run, schema)
