"""Read input tables with explicit schemas. Each table is a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hoopworth.schemas import INPUT_SCHEMAS
from hoopworth.storage import Folder

STORED_SOURCES = ("stored_advanced", "stored_salaries", "stored_minutes")


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists."""
    return Folder(spark, data_dir).contains(f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream, processing files as they arrive."""
    # Raise maxFileAge: by default, a stream skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file stream source rejects a path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
