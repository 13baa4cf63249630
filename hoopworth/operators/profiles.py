"""Playing style feature vectors: five per-36 statistics, standardized so that each has equal weight."""

from math import frexp, ldexp
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, percentile_approx, stddev_pop

from hoopworth.functions.numbers import is_finite
from hoopworth.schemas import SUMMARY_ROW_NAME

PROFILE_FEATURES = ("pts", "reb", "ast", "fg2_pct", "ft_pct")


class ScalingParams(NamedTuple):
    """The median and population standard deviation of each profile feature.

    Features are centred on the median because one extreme outlier could shift the mean so far that
    subtracting it would round all other values to the same number.
    """

    medians: list[float]
    spreads: list[float]

    def vector(self) -> Column:
        """Return the standardized feature vector. Zero-variance features are set to 0."""
        return array(
            *(
                col(name) / stddev - median / stddev + 0.0 if stddev else lit(0.0)
                for name, median, stddev in zip(
                    PROFILE_FEATURES, self.medians, self.spreads
                )
            )
        )


def build_style_profiles(box_scores: DataFrame) -> DataFrame:
    """Return the per-36 player rows in which all five features are finite."""
    profiles = box_scores.filter(f"mode = 'per_36' AND player != '{SUMMARY_ROW_NAME}'")
    for name in PROFILE_FEATURES:
        profiles = profiles.filter(is_finite(col(name)))
    return profiles


def fit_scaling(profiles: DataFrame) -> ScalingParams:
    """Compute the scaling parameters over all profiles.

    To avoid overflow in the standard deviation, each feature is first divided by a power of two
    close to its maximum absolute value.
    """
    features = [col(name) for name in PROFILE_FEATURES]
    medians, max_abs_values = profiles.select(
        array(*(percentile_approx(feature, 0.5, 100) for feature in features)),
        array(*(F.max(F.abs(feature)) for feature in features)),
    ).first()
    scales = [ldexp(0.5, frexp(value or 1.0)[1]) for value in max_abs_values]
    stddevs = profiles.select(
        *(
            stddev_pop(feature / scale) * scale
            for feature, scale in zip(features, scales)
        )
    ).first()
    return ScalingParams(medians, [stddev or 0.0 for stddev in stddevs])
