"""Sample labelled documents for training and assign folds for holdout splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, lit, pmod, xxhash64

from hoopworth.llm.documents import materialize_with_count, to_utf8_bytes
from hoopworth.operators.relational import first_row_per_key


def assign_fold(n_folds: int) -> Column:
    """Return the fold index: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``. Null ids return null."""
    return crc32(col("doc_id").cast("string")) % n_folds


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, binary ``text`` and ``label``.

    Null ids and labels other than 0 and 1 are ignored. Multiple labels for the same id are averaged.
    If an id has multiple texts, the one with the lowest hash is kept.
    """
    valid_labels = labels.filter(col(label_col).cast("double").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    mean_labels, n_labelled = materialize_with_count(
        valid_labels.groupBy("doc_id").agg(
            avg(col(label_col).cast("double")).alias("label")
        )
    )
    sample_key = pmod(xxhash64("doc_id"), lit(max(n_labelled, 1)))
    sampled_labels = (
        mean_labels.filter(sample_key < max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    labelled_texts = documents.select(
        "doc_id", to_utf8_bytes("text").alias("text")
    ).join(broadcast(sampled_labels), "doc_id")
    return first_row_per_key(labelled_texts, ["doc_id"], [xxhash64("text")])
