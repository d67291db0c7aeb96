"""Fuzzy join of strings within edit distance 1, without comparing all pairs (Bocek et al., 2007)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match_within_one_edit(
    left: DataFrame, right: DataFrame, shortest: int = 1
) -> DataFrame:
    """Match the distinct strings of two single-column DataFrames, and add their edit `distance`, 0 or 1.

    Strings under `shortest` code points only match exactly. Two strings within one edit become equal when
    at most one character is deleted from each, so they are joined on those deletion variants. The alphabet and
    the length bound how many distinct strings share a variant, so no join key is hot.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    left_variants = left.distinct().withColumn(
        "form", F.explode(_deletion_variant_hashes(F.col(left_col), shortest))
    )
    right_variants = right.distinct().withColumn(
        "form", F.explode(_deletion_variant_hashes(F.col(right_col), shortest))
    )
    candidates = (
        left_variants.join(right_variants, "form")
        .select(left_col, right_col)
        .distinct()
    )
    meets_min_length = F.least(F.length(left_col), F.length(right_col)) >= shortest
    with_distance = candidates.withColumn(
        "distance", F.levenshtein(left_col, right_col, 1)
    )
    return with_distance.filter(
        (F.col("distance") == 0) | ((F.col("distance") == 1) & meets_min_length)
    )


def _deletion_variant_hashes(text: Column, shortest: int) -> Column:
    """Return hashes of `text` and, if its length is at least `shortest`, of each single-character deletion."""
    past_end = F.length(text) + 1
    positions = F.sequence(
        F.when(F.length(text) >= shortest, 1).otherwise(past_end), past_end
    )
    return F.array_distinct(
        F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(text, F.lit(""), pos, 1))
        )
    )
