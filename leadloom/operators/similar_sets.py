"""An exact Jaccard similarity join by prefix filtering (Bayardo et al., 2007; Xiao et al., 2008).

Items are ordered by ascending frequency. Two sets that must share n items share one that is followed by at
least n - 1 more in both. So only each set's *prefix* of rare items is joined. Its *suffix* of frequent items,
such as viral posts or very active people, generates no candidates and is only probed for pairs that can still qualify.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin


@dataclass(frozen=True)
class _SimilarityThreshold:
    """Minimum similarity and overlap. Uses integer arithmetic, so a pair exactly at the threshold qualifies."""

    jaccard: Fraction
    shared: int

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator = self.jaccard.numerator
        denominator = self.jaccard.denominator
        return (overlap >= self.shared) & (
            overlap * (numerator + denominator) >= (size + other_size) * numerator
        )

    def is_met_by_pair(self, overlap: Column) -> Column:
        return self.is_met(overlap, F.col("small_size"), F.col("large_size"))

    def in_head(self) -> dict[str, Column]:
        """Return whether a ranked item is in its set's prefix, for each role in a pair ('small' or 'large')."""
        size, remaining = F.col("size"), F.col("onward")
        # At best, the smaller set matches one of equal size, and the larger set one with only the shared items.
        return {
            "small": self.is_met(remaining, size, size),
            "large": self.is_met(remaining, size, remaining),
        }


def find_similar_sets(
    members: DataFrame, min_jaccard: Fraction, min_overlap: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least `min_overlap` shared items and a similarity of at least `min_jaccard`.

    `members` holds distinct rows of `owner` and `item`. If it also has a boolean `side`, only owners of
    opposite sides are paired. Each pair appears once, as `small` and `large`, with `small_size`,
    `large_size`, `shared` and `jaccard`, and with `small_side` if there are sides.
    """
    threshold = _SimilarityThreshold(min_jaccard, min_overlap)
    is_bipartite = "side" in members.columns
    ranked_items = _rank_items_by_frequency(
        members if is_bipartite else members.withColumn("side", F.lit(True)), threshold
    )
    candidates = pin(_find_candidate_pairs(ranked_items, threshold, is_bipartite))

    small_size = F.col("small_size")
    large_size = F.col("large_size")
    overlap = F.col("shared")
    pairs = pin(
        candidates.join(
            _count_suffix_overlap(candidates, ranked_items, threshold),
            ["small", "large"],
            "left",
        )
        .withColumn("shared", overlap + F.coalesce("count", F.lit(0)))
        .filter(threshold.is_met_by_pair(overlap))
    )
    jaccard = (overlap / (small_size + large_size - overlap)).alias("jaccard")
    named_pairs = _with_owner_names(pairs, ranked_items)
    return named_pairs.select(
        "small",
        "large",
        small_size,
        large_size,
        overlap,
        jaccard,
        *(["small_side"] if is_bipartite else []),
    )


def _find_candidate_pairs(
    ranked_items: DataFrame, threshold: _SimilarityThreshold, is_bipartite: bool
) -> DataFrame:
    """Find pairs whose prefixes overlap and that can still qualify, with the prefix overlap in `shared`.

    `role` identifies the set whose prefix ends first. Any further shared items are in that set's suffix.
    """

    def select_prefix(role: str, side: Column) -> DataFrame:
        size_cols = [F.col(name).alias(f"{role}_{name}") for name in ("size", "onward")]
        return ranked_items.filter(threshold.in_head()[role]).select(
            "item",
            side.alias("side"),
            F.col("owner").alias(role),
            *size_cols,
            f"{role}_end",
            f"{role}_tail",
        )

    side = F.col("side")
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    small_ends_first = F.col("small_end") <= F.col("large_end")
    prefixes = select_prefix("small", side), select_prefix(
        "large", ~side if is_bipartite else side
    )
    return (
        skew_join(*prefixes, ["item", "side"], "inner", many=True)
        .filter(
            (small_size < large_size)
            | ((small_size == large_size) & (F.col("small") < F.col("large")))
        )
        .filter(threshold.is_met_by_pair(small_size))
        .groupBy(
            "small",
            "large",
            small_size,
            large_size,
            side.alias("small_side"),
            F.when(small_ends_first, "small").otherwise("large").alias("role"),
            F.when(small_ends_first, F.col("small_tail"))
            .otherwise(F.col("large_tail"))
            .alias("tail"),
        )
        .agg(
            F.count("*").alias("shared"),
            F.max(F.least("small_onward", "large_onward")).alias("room"),
        )
        .filter(
            threshold.is_met_by_pair(F.least(F.col("shared") + F.col("tail"), "room"))
        )
    )


def _count_suffix_overlap(
    candidates: DataFrame, ranked_items: DataFrame, threshold: _SimilarityThreshold
) -> DataFrame:
    """For each candidate pair, return the `count` of items in one set's suffix that are also in the other set."""
    roles = F.array_compact(
        F.array(
            *(
                F.when(~in_prefix, role)
                for role, in_prefix in threshold.in_head().items()
            )
        )
    )
    suffixes = ranked_items.select("owner", "item", F.explode(roles).alias("role"))
    is_small = F.col("role") == "small"
    pairs_to_verify = candidates.select(
        "small",
        "large",
        "role",
        F.when(is_small, F.col("small")).otherwise(F.col("large")).alias("owner"),
        F.when(is_small, F.col("large")).otherwise(F.col("small")).alias("partner"),
    )
    probes = skew_join(pairs_to_verify, suffixes, ["owner", "role"], "inner", many=True)
    matches = skew_join(
        probes,
        ranked_items.select(F.col("owner").alias("partner"), "item"),
        ["partner", "item"],
        "left_semi",
    )
    return matches.groupBy("small", "large").count()


def _rank_items_by_frequency(
    members: DataFrame, threshold: _SimilarityThreshold
) -> DataFrame:
    """Add the set's `size`, the count `onward` of its items that are at least as frequent, and its prefix bounds.

    Items of equal frequency share a rank. That keeps the window small: n rows allow only about sqrt(2n)
    distinct frequencies, however large a set is.

    To keep the pair rows narrow, each `owner` and `item` is replaced by a surrogate key, its minimum `member` id.
    The original owner value is kept in `name`.
    """
    indexed = pin(members.withColumn("member", F.monotonically_increasing_id()))
    with_frequency = with_group_aggregates(
        indexed,
        ["item"],
        drawn_from=indexed,
        frequency=F.count("*"),
        item_id=F.min("member"),
    )
    with_frequency = pin(with_frequency.drop("item"))

    owner_window = Window.partitionBy("owner")
    ranks = (
        with_frequency.groupBy("owner", "frequency")
        .agg(F.count("*").alias("count"), F.min("member").alias("owner_id"))
        .withColumn("owner_id", F.min("owner_id").over(owner_window))
        .withColumn("size", F.sum("count").over(owner_window))
        .withColumn(
            "onward", F.sum("count").over(owner_window.orderBy(F.desc("frequency")))
        )
    )
    prefix_bounds = {}
    for role, in_prefix in threshold.in_head().items():
        prefix_bounds[f"{role}_end"] = F.max(
            F.when(in_prefix, F.col("frequency"))
        ).over(owner_window)
        prefix_bounds[f"{role}_tail"] = F.sum(
            F.when(in_prefix, 0).otherwise(F.col("count"))
        ).over(owner_window)
    ranked_items = skew_join(
        with_frequency,
        ranks.withColumns(prefix_bounds).drop("count"),
        ["owner", "frequency"],
        "inner",
    )
    return pin(
        ranked_items.withColumnRenamed("owner", "name").withColumnsRenamed(
            {"owner_id": "owner", "item_id": "item"}
        )
    )


def _with_owner_names(pairs: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Map the surrogate keys in `small` and `large` back to the original owner values."""
    owner_names = ranked_items.filter(F.col("member") == F.col("owner")).select(
        "owner", "name"
    )
    named_pairs = pairs
    for role in ("small", "large"):
        named_pairs = skew_join(
            named_pairs, owner_names.toDF(role, "name"), [role], drawn_from=pairs
        )
        named_pairs = named_pairs.drop(role).withColumnRenamed("name", role)
    return named_pairs
