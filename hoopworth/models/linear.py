"""Lightweight linear models that are fitted in one pass, scored as a column expression and saved as a table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hoopworth.sources.warehouse import TableSpec, Warehouse

_INTERCEPT = "(intercept)"
# Any double scaled by this factor can be squared without overflow.
_DOWNSCALE_FACTOR = 2.0**-600


def save_named_values(
    warehouse: Warehouse, name: str, values: dict[str, float | None]
) -> None:
    """Overwrite the table ``name`` with a small set of name-value pairs."""
    table = pa.table(
        {"name": list(values), "value": pa.array(values.values(), pa.float64())}
    )
    warehouse[_named_values_spec(name)].overwrite(
        warehouse.spark.createDataFrame(table).coalesce(1)
    )


def load_named_values(warehouse: Warehouse, name: str) -> dict[str, float | None]:
    """Load the name-value pairs written by :func:`save_named_values`."""
    return dict(
        warehouse[_named_values_spec(name)].read().select("name", "value").collect()
    )


def _named_values_spec(name: str) -> TableSpec:
    return TableSpec(name, "name string, value double")


def _solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    # Normalize to a correlation matrix so the rcond cutoff does not discard small-scale features as noise.
    scales = np.sqrt(xtx.diagonal())
    scales[scales == 0] = 1.0
    return (
        np.linalg.lstsq(xtx / np.outer(scales, scales), xty / scales, rcond=1e-12)[0]
        / scales
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def least_squares(cls, df: DataFrame, features: Sequence[str], label: str) -> Self:
        """Fit exact, unregularized least squares from means and covariances computed in one aggregation.

        Values must be finite. Collinear features share their weight, and empty input yields an all-zero model.
        """
        columns = [*features, label]
        means, covariances = df.selectExpr(
            f"array({', '.join(f'avg({name})' for name in columns)})",
            f"array({', '.join(f'covar_pop({left}, {right})' for left in features for right in columns)})",
        ).first()
        if means[-1] is None:
            return cls(0.0, dict.fromkeys(features, 0.0))
        matrix = np.reshape(covariances, (len(features), len(columns)))
        if overflowing := [
            name
            for name, variance in zip(features, matrix.diagonal())
            if not np.isfinite(variance)
        ]:
            scaled_df = df.withColumns(
                {name: col(name) * _DOWNSCALE_FACTOR for name in overflowing}
            )
            model = cls.least_squares(scaled_df, features, label)
            return cls(
                model.intercept,
                model.weights
                | {
                    name: model.weights[name] * _DOWNSCALE_FACTOR
                    for name in overflowing
                },
            )
        weights = _solve_normal_equations(matrix[:, :-1], matrix[:, -1])
        return cls(
            float(means[-1] - weights @ means[:-1]),
            dict(zip(features, weights.tolist())),
        )

    @classmethod
    def damped_least_squares(
        cls, df: DataFrame, features: Sequence[str], label: str, damping: Column
    ) -> Self | None:
        """Fit weighted least squares, scaling each row's equation by ``damping``. Return None if no fit is possible.

        A damping factor that decreases as a row's values grow bounds the influence of any single row.
        """
        terms = [damping, *(damping * col(name) for name in [*features, label])]
        sums = df.agg(
            *(F.sum(left * right) for left in terms[:-1] for right in terms)
        ).first()
        if not sums[0] or not np.isfinite(sums).all():
            return None
        matrix = np.reshape(sums, (-1, len(terms)))
        intercept, *weights = _solve_normal_equations(
            matrix[:, :-1], matrix[:, -1]
        ).tolist()
        return cls(intercept, dict(zip(features, weights)))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Self:
        """Load a model from the table ``name``."""
        weights = load_named_values(warehouse, name)
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the model to the table ``name``."""
        save_named_values(warehouse, name, {_INTERCEPT: self.intercept, **self.weights})

    def predict(self) -> Column:
        """Return the prediction as a column expression."""
        return sum(
            (col(name) * weight for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )
