"""Shared column expressions for tables with ``vec_id`` and ``embedding`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, transform


def vec_id() -> Column:
    return col("vec_id").cast("long").alias("vec_id")


def is_finite() -> Column:
    """Check that the embedding is not null and has no null, infinite or NaN components."""
    return forall("embedding", lambda x: F.abs(x) < float("inf"))


def quantise_embedding(scale: int) -> Column:
    """Quantise the embedding to an integer ``vector`` using ``floor(component * scale)``."""
    return transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
        "vector"
    )
