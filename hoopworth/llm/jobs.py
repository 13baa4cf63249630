"""Corpus jobs. Each applies one operator to a full table in the input directory and returns row-level results."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size

from hoopworth.llm import warc
from hoopworth.llm.boosting import BoostedTrees
from hoopworth.llm.decontamination import find_benchmark_matches
from hoopworth.llm.documents import make_arrow_udf, to_utf8_bytes
from hoopworth.llm.labels import assign_fold
from hoopworth.llm.language_id import identify_language, train_language_profiles
from hoopworth.llm.packing import plan_batches
from hoopworth.llm.quality import quality_score, train_quality_model
from hoopworth.llm.simhash import find_near_duplicate_groups
from hoopworth.llm.substring_dedup import remove_duplicate_spans
from hoopworth.llm.suffix_dedup import remove_repeated_bytes
from hoopworth.llm.tokens import Tokenizer
from hoopworth.llm.top_k import quantize_vector, top_inner_products
from hoopworth.llm.toxicity import (
    find_abusive_clauses,
    toxicity_score,
    train_toxicity_model,
)
from hoopworth.llm.windows import total_span_length
from hoopworth.scratch import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if there are too few partitions to use every core."""
    documents = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(n_cores)
        if documents.rdd.getNumPartitions() < n_cores
        else documents
    )


def warc_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back, and return each record's payload metadata and referenced page."""
    archive_path = archive_dir or new_scratch_path(spark)
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_path)
    return warc.read_archive(spark, archive_path).select(
        warc.extract_header_field("record", warc.PAGE_ID)
        .cast("bigint")
        .alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        warc.extract_header_field("record", "WARC-Type").alias("record_type"),
        warc.extract_header_field("record", warc.REFERS_TO_PAGE_ID)
        .cast("bigint")
        .alias("refers_to"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three of four folds."""
    documents = read_documents(spark, data_dir)
    is_holdout = assign_fold(4) == 2
    profiles = train_language_profiles(documents.filter(~is_holdout))
    return documents.select(
        "doc_id", identify_language("text", profiles).alias("found")
    ).select(
        "doc_id",
        _holdout_flag(is_holdout),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, error_rate: float = 0.08
) -> DataFrame:
    """Flag documents that contain benchmark items, and report the match count and closest match."""
    matches = find_benchmark_matches(
        "text", read_table(spark, data_dir, "benchmark"), error_rate
    )
    return (
        read_documents(spark, data_dir)
        .select("doc_id", matches.alias("matches"))
        .selectExpr(
            "doc_id",
            "size(matches) > 0 AS contaminated",
            "size(matches) AS n_items",
            "get(matches, 0).item_id AS item_id",
            "get(matches, 0).edit_distance AS edit_distance",
        )
    )


def length_bucket_packing(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign every document's tokens to padded training batches."""
    return plan_batches(read_documents(spark, data_dir), Tokenizer(spark, vocabulary))


def exact_top_k(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` integer inner products for each embedding whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding").alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on labels from two of three folds."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return train_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def quality_classifier(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document for quality."""
    score = quality_score("text", build_quality_model(spark, data_dir))
    return _build_predictions(
        read_documents(spark, data_dir), score, _is_quality_holdout(), threshold
    )


def toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document for toxicity, using a grammar fitted to labels from three of four folds."""
    is_holdout = assign_fold(4) == 2
    train_labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    model = train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)
    clauses = read_documents(spark, data_dir).select(
        "doc_id", find_abusive_clauses("text", model).alias("clauses")
    )
    return _build_predictions(
        clauses, toxicity_score("clauses", model), is_holdout, threshold
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, window_words: int = 50
) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the remaining words."""

    def count_and_hash_words(text: bytes) -> tuple[int, str]:
        words = text.split()
        return len(words), sha256(b" ".join(words)).hexdigest()

    summary_udf = make_arrow_udf(
        lambda: count_and_hash_words, "n_words bigint, sha256 string"
    )
    return (
        remove_duplicate_spans(read_documents(spark, data_dir), window_words)
        .select(
            "document.doc_id",
            total_span_length("spans").alias("n_removed"),
            summary_udf(to_utf8_bytes("kept")).alias("kept"),
        )
        .selectExpr(
            "doc_id",
            "kept.n_words + n_removed AS n_words",
            "n_removed",
            "kept.sha256 AS kept_sha256",
        )
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Count each document's bytes that fall in long repeated substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes).select(
        "document.doc_id",
        length(to_utf8_bytes("document.text")).cast("bigint").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _is_quality_holdout() -> Column:
    return assign_fold(3) == 1


def _holdout_flag(is_holdout: Column) -> Column:
    """Build the ``held_out`` column. Rows with a null id have no fold, so are neither trained on nor held out."""
    return coalesce(is_holdout, lit(False)).alias("held_out")


def _build_predictions(
    documents: DataFrame, score: Column, is_holdout: Column, threshold: float
) -> DataFrame:
    scored = documents.select("doc_id", _holdout_flag(is_holdout), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
