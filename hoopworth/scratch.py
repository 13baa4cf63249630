"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from hoopworth.storage import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hoopworth-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the block on exit, so long-running jobs do not accumulate files."""
    temp_dir = TemporaryFolder(spark, get_shared_dir(spark))
    token = _scoped_scratch_dir.set(temp_dir.location)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        temp_dir.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory. Its files are deleted with the other intermediate results."""
    return f"{_get_scratch_dir(spark)}/{uuid4().hex}"


def write_and_count(
    rows: DataFrame, location: str, partition_columns: Sequence[str] = ()
) -> int:
    """Write Parquet files to a new directory, counting the rows in the same pass."""
    observation = Observation()
    rows.observe(observation, expr("count(1) AS n_rows")).write.parquet(
        location, partitionBy=list(partition_columns)
    )
    return observation.get["n_rows"]


def materialize_and_count(
    rows: DataFrame, reader: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    spark = reader or rows.sparkSession
    location = new_scratch_path(spark)
    n_rows = write_and_count(rows, location)
    return spark.read.schema(rows.schema).parquet(location), n_rows


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a scan of the result.

    Unlike a cache or an RDD checkpoint, Parquet files allow downstream column pruning and
    give the optimizer accurate size statistics.
    """
    return materialize_and_count(rows)[0]


def _get_scratch_dir(spark: SparkSession) -> str:
    if scoped_dir := _scoped_scratch_dir.get():
        return scoped_dir
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_scratch_dirs:
        _application_scratch_dirs[cache_key] = TemporaryFolder(
            spark, shared_dir
        ).location
    return _application_scratch_dirs[cache_key]
