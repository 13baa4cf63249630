"""Fuzzy player name matching with a classifier trained on reviewed name pairs."""

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_distinct,
    exp,
    expr,
    lit,
    regexp_extract_all,
    translate,
)

from hoopworth.functions.names import name_key
from hoopworth.models.linear import LinearModel, save_named_values
from hoopworth.scratch import materialize
from hoopworth.sources.inputs import read_input
from hoopworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TABLE = "name_match_model"
EVALUATION_TABLE = "name_match_evaluation"

# Larger edit distances all count as dissimilar. The cap keeps long names cheap to compare.
_EDIT_DISTANCE_CAP = 6
_FEATURE_EXPRESSIONS = {
    "same_key": "stats_key = contract_key",
    "same_words": "sort_array(stats_words) = sort_array(contract_words)",
    "same_letters": "edits = 0",
    "one_edit": "edits <= 1",
    "two_edits": "edits <= 2",
    "closeness": f"1 - edits / {_EDIT_DISTANCE_CAP}",
    "same_first_word": "get(stats_words, 0) = get(contract_words, 0)",
    "same_last_word": "try_element_at(stats_words, -1) = try_element_at(contract_words, -1)",
    "same_initial_and_last_word": """
        left(stats_letters, 1) = left(contract_letters, 1)
        AND try_element_at(stats_words, -1) = try_element_at(contract_words, -1)""",
    "words_contained": """
        stats_letters != '' AND contract_letters != ''
        AND (size(array_except(stats_words, contract_words)) = 0
             OR size(array_except(contract_words, stats_words)) = 0)""",
    "empty_keys_differ": "stats_key = '' AND contract_key = '' AND lower(stats_name) != lower(contract_name)",
}
# Fallback until the training data contains both classes: equal name keys score 0.9, all other pairs 0.1.
_DEFAULT_MODEL = LinearModel(-math.log(9), {"same_key": 2 * math.log(9)})


def with_features(pairs: DataFrame) -> DataFrame:
    """Add numeric similarity features derived only from ``stats_name`` and ``contract_name``."""
    df = pairs
    for side in ("stats", "contract"):
        df = (
            df.withColumn(f"{side}_key", name_key(col(f"{side}_name")))
            .withColumn(
                f"{side}_words",
                regexp_extract_all(
                    translate(f"{side}_key", ".'", ""), lit("[a-z0-9]+"), 0
                ),
            )
            .withColumn(f"{side}_letters", array_join(f"{side}_words", ""))
        )
    edit_distance = expr(
        f"coalesce(nullif(levenshtein(stats_letters, contract_letters, {_EDIT_DISTANCE_CAP}), -1), {_EDIT_DISTANCE_CAP})"
    )
    features = (
        f"coalesce(double({expression}), 0) AS {name}"
        for name, expression in _FEATURE_EXPRESSIONS.items()
    )
    return df.withColumn("edits", edit_distance).selectExpr(*pairs.columns, *features)


def fit_matcher(labeled_pairs: DataFrame) -> LinearModel:
    """Fit a logistic regression of ``same_player`` on the features. The returned model predicts log odds."""
    if labeled_pairs.agg(count_distinct("same_player")).first()[0] < 2:
        return _DEFAULT_MODEL
    examples = labeled_pairs.groupBy(
        *_FEATURE_EXPRESSIONS, col("same_player").cast("double").alias("label")
    ).count()
    vectors = VectorAssembler(
        inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"
    ).transform(examples)
    lr_model = LogisticRegression(
        weightCol="count", regParam=0.003, maxIter=25, tol=1e-4
    ).fit(vectors)
    return LinearModel(
        lr_model.intercept,
        dict(zip(_FEATURE_EXPRESSIONS, lr_model.coefficients.toArray().tolist())),
    )


def score_pairs(pairs: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``score`` (the match probability) and ``predicted_same`` to pairs that already have feature columns."""
    scored = pairs.withColumn("score", 1 / (1 + exp(-model.predict())))
    return scored.withColumn("predicted_same", col("score") >= 0.5)


def name_match_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on earlier seasons' labels, evaluate on the latest season, and score all pairs, reviewed or not."""
    reviews = read_input(spark, data_dir, "match_reviews")
    latest_season = reviews.agg(F.max("season")).first()[0] or 0
    split_sql = f"CASE WHEN same_player IS NULL THEN 'unreviewed' WHEN season = {latest_season} THEN 'test' ELSE 'train' END"
    pairs = materialize(with_features(reviews.withColumn("split", expr(split_sql))))
    model = fit_matcher(pairs.filter("split = 'train'"))
    scored = score_pairs(pairs, model)

    metrics = (
        scored.filter("split = 'test'")
        .selectExpr(
            "double(count(*)) AS test_rows",
            "avg(double(predicted_same = same_player)) AS model_accuracy",
            "avg(double((same_key = 1) = same_player)) AS equal_key_accuracy",
        )
        .first()
    )
    log.info("name matching: %s", metrics.asDict())
    warehouse = Warehouse(spark, warehouse_dir)
    model.save(warehouse, MODEL_TABLE)
    save_named_values(warehouse, EVALUATION_TABLE, metrics.asDict())
    return scored.select("review_id", "split", "score", "predicted_same")
