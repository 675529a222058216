"""Column expressions for an article's topic weights."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

N_TOPICS = 5


def is_valid_weights(weights: Column | str, n_topics: int = N_TOPICS) -> Column:
    """Check that there is one weight in [0, 1] per topic and that not all are zero. Never returns null."""
    in_range = F.forall(weights, lambda weight: weight.between(0, 1))
    is_valid = (F.size(weights) == n_topics) & in_range & (F.array_max(weights) > 0)
    return F.coalesce(is_valid, F.lit(False))


def dominant_topic(weights: Column | str) -> Column:
    """Return the zero-based index of the largest weight (the first on ties), or null if all are zero."""
    max_weight = F.array_max(weights)
    return F.when(max_weight > 0, F.array_position(weights, max_weight) - 1).cast("int")


def lead_margin(weights: Column | str) -> Column:
    """Return the difference between the two largest weights."""
    return F.array_max(weights) - F.get(F.sort_array(weights, asc=False), 1)


def vector_values(vector: Column) -> Column:
    """Convert an ML vector to an array of doubles. Null input yields an empty array."""
    return F.when(vector.isNotNull(), vector_to_array(vector)).otherwise(F.array())
