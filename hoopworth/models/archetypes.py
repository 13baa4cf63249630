"""Player archetypes from k-means clustering of per-36 profiles."""

from functools import partial
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, expr

from hoopworth.operators.profiles import (
    ScalingParams,
    fit_scaling,
    build_style_profiles,
)
from hoopworth.schemas import PLAYER_KEYS
from hoopworth.session import run_in_parallel
from hoopworth.sources.stored import read_stored_table_with_ids
from hoopworth.sources.tables import BOX_STATS
from hoopworth.sources.warehouse import TableSpec, Warehouse

ARCHETYPE_MODEL = TableSpec(
    "archetype_model",
    "medians array<double>, spreads array<double>, centres array<array<double>>",
)
# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)
# The fit has converged when at most this fraction of profiles would be reassigned.
CONVERGENCE_TOLERANCE = 0.01


class ArchetypeModel(NamedTuple):
    """Feature scaling parameters and each archetype's centroid in the scaled space."""

    scaling: ScalingParams
    centres: list[list[float]]

    @classmethod
    def fit(cls, profiles: DataFrame, k: int) -> Self:
        """Cluster all profiles. Fewer than ``k`` distinct profiles yield fewer than ``k`` archetypes."""
        scaling = fit_scaling(profiles)
        if not any(scaling.spreads):
            return cls(scaling, [[0.0] * len(scaling.spreads)])
        vectors = profiles.select(array_to_vector(scaling.vector()).alias("features"))
        fit_tasks = (
            partial(KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit, vectors)
            for seed in SEEDS
        )
        best_model = min(
            run_in_parallel(profiles.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        if len(best_model.clusterCenters()) < k:
            # With very few distinct profiles, the default two initialization steps can miss some of them.
            best_model = KMeans(k=k, seed=SEEDS[0], initSteps=2 * k).fit(vectors)
        return cls(
            scaling, sorted(centre.tolist() for centre in best_model.clusterCenters())
        ).settled(profiles)

    def settled(self, profiles: DataFrame) -> Self:
        """Run Lloyd iterations until the assignments converge, however small the distances between profiles."""
        model, previous_model = self, None
        means = array(
            *(
                avg(self.scaling.vector()[axis])
                for axis in range(len(self.scaling.spreads))
            )
        )
        while True:
            previous_assignments = (
                (previous_model or model)
                .assign(profiles)
                .withColumnRenamed("archetype", "before")
            )
            aggregates = (
                means,
                count("*"),
                count_if(col("archetype") != col("before")),
            )
            cluster_ids, centres, sizes, reassigned_counts = zip(
                *model.assign(previous_assignments)
                .groupBy("archetype")
                .agg(*aggregates)
                .collect()
            )
            if previous_model and sum(reassigned_counts) <= CONVERGENCE_TOLERANCE * sum(
                sizes
            ):
                return previous_model
            updated_centres = dict(enumerate(model.centres)) | dict(
                zip(cluster_ids, centres)
            )
            model, previous_model = (
                model._replace(centres=list(updated_centres.values())),
                model,
            )

    @classmethod
    def load(cls, warehouse: Warehouse) -> Self:
        """Load the saved model from the warehouse."""
        row = warehouse[ARCHETYPE_MODEL].read().first()
        return cls(ScalingParams(row.medians, row.spreads), row.centres)

    def save(self, warehouse: Warehouse) -> None:
        """Save the model as a single-row table."""
        vector_type = pa.list_(pa.float64())
        schema = pa.schema(
            {
                "medians": vector_type,
                "spreads": vector_type,
                "centres": pa.list_(vector_type),
            }
        )
        table = pa.Table.from_pylist(
            [{**self.scaling._asdict(), "centres": self.centres}], schema
        )
        warehouse[ARCHETYPE_MODEL].overwrite(warehouse.spark.createDataFrame(table))

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add ``archetype``, the index of the nearest centroid."""

        def squared_distance_sql(centre: list[float]) -> str:
            return " + ".join(
                f"pow(vector[{axis}] - ({value!r}D), 2)"
                for axis, value in enumerate(centre)
            )

        distances_sql = ", ".join(map(squared_distance_sql, self.centres))
        return (
            profiles.withColumn("vector", self.scaling.vector())
            .withColumn("squares", expr(f"array({distances_sql})"))
            .withColumn(
                "archetype",
                expr("int(array_position(squares, array_min(squares))) - 1"),
            )
            .drop("vector", "squares")
        )


def player_archetypes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Cluster players across all leagues by playing style, to provide peer groups beyond minutes played."""
    profiles = build_style_profiles(
        read_stored_table_with_ids(spark, data_dir, warehouse_dir, BOX_STATS)
    )
    model = ArchetypeModel.fit(profiles, k)
    model.save(Warehouse(spark, warehouse_dir))
    return model.assign(profiles).select("id", *PLAYER_KEYS, "archetype")
