"""Feature hashing for models. No vocabulary is stored, and null and unseen values need no special handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def categorical_features(*columns: str) -> list[Column]:
    """Return one hashed feature per column, treating null as its own category."""
    return [F.hash(F.lit(name), name) for name in columns]


def magnitude_features(*columns: str) -> list[Column]:
    """Return one hashed feature per amount column, using signed log2 buckets."""

    def log_bucket(amount: Column) -> Column:
        return F.signum(amount) * F.ceil(F.log2(F.abs(amount) + 1))

    return [
        F.hash(F.lit(name), log_bucket(F.col(name).cast("double"))) for name in columns
    ]


def word_features(text_col: str) -> Column:
    """Return an array with one hashed feature per distinct word in the full text."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )
    return F.array_distinct(
        F.transform(words, lambda word: F.hash(F.lit(text_col), word))
    )
