"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import checkpoint_root


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet and read it.

    Cuts the lineage with files that outlive any executor, and gives the
    planner the true size of what follows.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession) -> str:
    """A path under the shared checkpoint folder that nothing uses yet."""
    return os.path.join(checkpoint_root(spark), "adpulse", "llm",
                        uuid.uuid4().hex)


def map_arrow(df: DataFrame, function: Callable[..., dict[str, list]],
              schema: str) -> DataFrame:
    """Apply ``function(**columns as lists) -> columns as lists`` by batch.

    Batches are cut by bytes as well as by rows, so a run of very long texts
    does not add up in a task's memory.
    """
    target = arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = function(**{
                    name: part.column(i).to_pylist()
                    for i, name in enumerate(part.schema.names)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[field.name], field.type)
                     for field in target], schema=target)

    return df.mapInArrow(run, schema)


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    return to_arrow_schema(StructType.fromDDL(schema))


def slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20
           ) -> Iterator[pa.RecordBatch]:
    """Zero-copy slices of ``batch`` of about ``most_bytes`` each."""
    if not batch.num_rows:
        return
    rows = max(1, int(batch.num_rows * most_bytes / max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def remainder_of_id(column: str, modulus: int) -> F.Column:
    """``crc32`` of the id written as text, modulo ``modulus``; a NULL id
    counts as the empty text."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % modulus
