"""Pipeline from raw documents to training batches: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output, and the input directory, which also
contains the labels and the benchmark. Every stage except the last preserves its input columns,
whatever the schema. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from hoopworth.llm.decontamination import drop_contaminated
from hoopworth.llm.documents import materialize
from hoopworth.llm.jobs import build_quality_model, read_documents, read_table
from hoopworth.llm.packing import plan_batches
from hoopworth.llm.quality import drop_low_quality
from hoopworth.llm.simhash import drop_near_duplicates
from hoopworth.llm.substring_dedup import drop_repeated_passages
from hoopworth.llm.tokens import Tokenizer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return drop_low_quality(docs, build_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur in a document with a smaller id; drop documents this empties."""
    return drop_repeated_passages(docs, window_words=50)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all tokens to batches, one row per sequence. A text with no tokens yields a row with no batch."""
    return plan_batches(docs, Tokenizer(spark))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
