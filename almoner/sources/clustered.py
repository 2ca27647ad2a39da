"""Clustering keys that define the layout of the clustered register and enable file skipping on read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLUSTERED = "register_clustered"
KEYS_SCHEMA = "district_key string, status_key string"


def status_key(status: Column) -> Column:
    """Return a filesystem-safe partition value for a status. Only case variants of a status share a value."""
    lower = F.lower(status)
    is_path_safe = lower.rlike(r"\A[a-z][a-z0-9 ]{0,63}\z")
    return F.when(is_path_safe, F.translate(lower, " ", "_")).otherwise(
        F.concat(F.lit("sha256-"), F.sha2(lower, 256))
    )


def with_clustering_keys(register: DataFrame) -> DataFrame:
    """Add the ``district_key`` and ``status_key`` columns."""
    keys = {
        "district_key": F.lower("district"),
        "status_key": status_key(F.col("application_status")),
    }
    return register.withColumns(keys)


def filter_by_clustering_keys(
    df: DataFrame, statuses: Sequence[str], districts: Sequence[str]
) -> DataFrame:
    """Filter by status and district, ignoring case, and drop the key columns. An empty list applies no filter."""
    if statuses:
        df = df.where(
            F.col("status_key").isin(
                *[status_key(F.lit(status)) for status in statuses]
            )
        )
    if districts:
        df = df.where(
            F.col("district_key").isin(
                *[F.lower(F.lit(district)) for district in districts]
            )
        )
    return df.drop("district_key", "status_key")
