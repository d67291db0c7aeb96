"""Mix sources to target weights by upsampling or downsampling their documents.

There can be as many sources as web domains, so the per-source table stays distributed and only totals are collected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.training import deterministic_uniform
from leadloom.operators import ordered
from leadloom.operators.joins import skew_join
from leadloom.scratch import checkpoint_and_aggregate

Weights = Mapping[str | None, float] | Sequence[float]

SOURCE_PLAN_COLUMNS = ["source_size", "target", "rate"]


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def plan_mix(
    doc_sizes: DataFrame, weights: Weights, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Compute `source_size`, `target` and the sampling `rate` for each `source` in `doc_sizes`, including null.

    `weights` is either a mapping, where unlisted sources get weight 0, or a sequence cycled over the sources in code
    point order, nulls last. A budget of `share` times the total `size` is allocated by weight. Each target is capped at
    `max_repeats` times its source's size, and the excess is redistributed to the rest. Sources of size 0 get rate 0.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    )
    weight = F.col("weight")
    size = F.col("source_size")
    sources, (total,) = checkpoint_and_aggregate(
        _with_weight(sources, weights), F.sum(size)
    )
    cap = size * float(max_repeats)

    # Water-filling: raise the target per unit of weight on each pass until no more sources reach their cap.
    target_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap < weight * target_per_weight
        capped_count, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        target_per_weight = (
            share * total - max_repeats * capped_size
        ) / uncapped_weight
        prev_capped_count = capped_count

    target = F.least(weight * target_per_weight, cap)
    rate = F.when(
        size > 0, F.least(target / size, F.lit(float(max_repeats)))
    ).otherwise(0.0)
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))


def with_copy_counts(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add the source's plan columns and `copies`, its sampling rate stochastically rounded to an integer.

    Rounding uses a hash of `seed` and `doc_id`, so it is deterministic, and rows with equal or null ids get the same
    random draw. Sources missing from `plan` get 0 copies. The plan is broadcast if small; otherwise hot keys are salted.
    """
    join_key = _source_key().alias("key")
    keyed_docs = docs.drop(*SOURCE_PLAN_COLUMNS, "copies").select(
        join_key, "doc_id", F.struct("*").alias("row")
    )
    joined = skew_join(
        keyed_docs, plan.select(join_key, *SOURCE_PLAN_COLUMNS), ["key"]
    ).select("row.*", *SOURCE_PLAN_COLUMNS)
    rate = F.coalesce("rate", F.lit(0.0))
    has_extra_copy = deterministic_uniform(
        F.lit(seed), F.col("doc_id").cast("long")
    ) < rate - F.floor(rate)
    return joined.withColumn(
        "copies", F.floor(rate).cast("int") + has_extra_copy.cast("int")
    )


def explode_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return docs.withColumn("copy", F.explode(copy_indices))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0
) -> DataFrame:
    """Resample the corpus to `weights` by word count, adding the columns of `with_copy_counts` and `explode_copies`.

    These overwrite input columns with the same names; all others pass through. A null source is treated as its own
    source. Null or blank texts have size 0 and are sampled at their source's rate. Duplicate rows are each counted and
    copied. Empty input gives empty output.
    """
    plan = plan_mix(
        docs.select("source", word_count("text").alias("size")),
        weights,
        share,
        max_repeats,
    )
    return explode_copies(with_copy_counts(docs, plan, seed))


def _source_key() -> Column:
    """Build a non-null key that sorts in `source` order with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    partitioned = ordered.range_partition_hot_keys(
        sources.withColumn("key", _source_key()), [], ["key"]
    )
    numbered = ordered.with_running_values(
        partitioned, [], ["key"], number=ordered.total(F.lit(1))
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[((F.col("number") - 1) % len(weights)).cast("int")]
    )
