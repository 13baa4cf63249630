"""Shared helpers for corpus operators: row keys, Arrow UDFs and materialization of intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hoopworth.scratch import materialize_and_count

ROW_KEY = ["tag", "id"]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def decode_utf8(text: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return text.decode("utf-8", "replace")


def with_row_key(docs_df: DataFrame) -> DataFrame:
    """Add a row key and nest the input columns in a ``document`` struct to avoid column name collisions.

    The key consists of ``id`` (0 for null) and ``tag``, a hash of the id and text. Results are joined back
    on this key, so rows remain distinct even when ``doc_id`` is null or shared by different texts.
    """
    doc_id = col("doc_id").cast("bigint")
    row_hash = xxhash64(doc_id.isNull(), doc_id, to_utf8_bytes("text"))
    return docs_df.select(
        row_hash.alias("tag"),
        coalesce(doc_id, lit(0)).alias("id"),
        struct("*").alias("document"),
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the row key and ``text`` as bytes."""
    return with_row_key(docs_df).select(
        *ROW_KEY, to_utf8_bytes("document.text").alias("text")
    )


def make_arrow_udf(
    func_factory: Callable[[], Callable[[Any], Any]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF. Each task calls ``func_factory`` once to build the function applied to each value."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_type)

    return arrow_udf(apply, spark_type)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup, so Spark deletes each write's shuffle files as soon as it commits."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` to the shared directory, clean up its shuffle files, and return it re-read with its row count."""
    with freeing_shuffles(df.sparkSession):
        return materialize_and_count(df)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`materialize_with_count`, returning only the DataFrame."""
    return materialize_with_count(df)[0]
