"""Fixed-size sketches of a distribution."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_POINTS = 500
RANK_ACCURACY = 10_000


def quantile_sketch(value: Column) -> Column:
    """Aggregate the non-null values into evenly spaced approximate quantiles.

    The CDF of the sketch is within 0.5 / SKETCH_POINTS + 1 / RANK_ACCURACY of the empirical CDF at every point,
    regardless of ties and outliers.
    """
    probabilities = ",".join(
        str((i + 0.5) / SKETCH_POINTS) for i in range(SKETCH_POINTS)
    )
    return F.percentile_approx(
        value, F.split(F.lit(probabilities), ",").cast("array<double>"), RANK_ACCURACY
    )
