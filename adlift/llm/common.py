"""Reading the corpus tables, and running a function over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_SPACED = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def normalise(text: str | None) -> bytes:
    """Lower-case UTF-8 in which ASCII punctuation and white space are single spaces."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_SPACED).split())


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key's decimal text falls in the fold; false for NULL."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def map_texts(
    df: DataFrame, schema: str, fn: Callable[[pa.RecordBatch], Iterator[dict] | dict]
) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``; it returns the output columns by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = fn(batch)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def keep_rows(df: DataFrame, text: str, wanted: Callable[[list], list]) -> DataFrame:
    """The rows whose text ``wanted`` accepts, all columns as they are and without a shuffle."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(wanted(batch.column(at).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
