"""Intermediate tables of one run, written to the shared checkpoint folder.

A written table cuts the lineage (a lost executor costs only the stage at
work) and lets adaptive execution see the true sizes of both sides of a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewatch.session import run_folder


class Scratch:
    """Tables of one run of `job`, each in a folder of its own."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` and return the frame that reads it back."""
        self._written += 1
        path = f"{self.folder}/{self._written:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


Columns = dict[str, np.ndarray]


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 300) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that stay small also where texts are long."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[Columns]:
    """The columns of each run of equal `key` values in a sorted stream of batches.

    Only one group and one batch are held at a time, and many small groups
    cost no call into Spark each.
    """
    held: list[Columns] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {name: column.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch)}
        keys = columns[key]
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0][key][0] != keys[start]:
                yield _joined(held)
                held = []
            held.append({name: column[start:end] for name, column in columns.items()})
    if held:
        yield _joined(held)


def _joined(parts: list[Columns]) -> Columns:
    return parts[0] if len(parts) == 1 else {n: np.concatenate([p[n] for p in parts]) for n in parts[0]}


def map_groups(df: DataFrame, key: str, function: Callable[[Columns], tuple[np.ndarray, ...]],
               schema: str) -> DataFrame:
    """Apply `function` to the columns of each group of `key`; every group must fit in one task.

    `function` returns one array per field of `schema`.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def batch(results: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(column), field.type) for column, field in zip(zip(*results), arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, rows = [], 0
        for group in sorted_groups(batches, key):
            results.append(function(group))
            rows += 1 + len(results[-1][0])
            if rows >= 10_000:
                yield batch(results)
                results, rows = [], 0
        if results:
            yield batch(results)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
