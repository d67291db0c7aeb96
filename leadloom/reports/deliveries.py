"""Reports on the log of attempts to create CRM contacts. Rows that share an `attempt_id` count as one attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.times import seconds_between, week_start
from leadloom.leads.delivery import HTTP_CREATED
from leadloom.leads.reactions import (
    TOUCHPOINT_KEY,
    filter_not_null,
    filter_person_reactions,
)
from leadloom.operators import ordered
from leadloom.operators.hashing import aggregate_with_key_hash
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin


def is_transient_failure(status: Column) -> Column:
    """Return whether the status indicates a transient CRM failure: no response, throttling or a server error."""
    return status.isNull() | (status == 429) | (status >= 500)


def get_accepted_attempts(delivery_log: DataFrame) -> DataFrame:
    """Return `attempt_id`, `profile_link` and `sent_at` for each attempt that created a contact."""
    return (
        delivery_log.filter(F.col("status") == HTTP_CREATED)
        .select("attempt_id", "profile_link", "sent_at")
        .distinct()
    )


def summarize_daily_outcomes(delivery_log: DataFrame) -> DataFrame:
    """Return attempt counts by outcome and the most common failure status for each day."""
    status = F.col("status")
    is_created = status.eqNullSafe(HTTP_CREATED)
    attempts = delivery_log.select(
        "attempt_id",
        F.col("sent_at").cast("date").alias("sent_date"),
        status,
        "profile_link",
    ).distinct()
    status_counts = attempts.groupBy("sent_date", status).agg(
        F.count("*").alias("count"),
        F.count_distinct(F.when(is_created, F.col("profile_link"))).alias("leads"),
    )

    def count_attempts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return status_counts.groupBy("sent_date").agg(
        F.sum("count").alias("attempts"),
        count_attempts(is_created).alias("succeeded"),
        count_attempts(~is_created).alias("failed"),
        count_attempts(status.isNull()).alias("unanswered"),
        F.sum("leads").alias("leads_created"),
        F.min(F.when(status != HTTP_CREATED, F.struct(-F.col("count"), status)))[
            "status"
        ].alias("top_failure_status"),
    )


def build_retry_queue(delivery_log: DataFrame) -> DataFrame:
    """Return leads that were never accepted, with `action` set to 'retry' or 'review' based on the latest status."""
    leads = aggregate_with_key_hash(
        filter_not_null(delivery_log, "profile_link").distinct(),
        ["profile_link"],
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == HTTP_CREATED).alias("accepted"),
        F.max(F.struct("sent_at", "attempt_id", "status", "response")).alias("last"),
    )
    return leads.filter(F.col("accepted") == 0).select(
        "profile_link",
        "attempts",
        *(
            F.col("last")[name].alias(f"last_{name}")
            for name in ("sent_at", "status", "response")
        ),
        F.when(is_transient_failure(F.col("last.status")), "retry")
        .otherwise("review")
        .alias("action"),
    )


def detect_outages(delivery_log: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of at least `min_failures` consecutive transient failures across the whole log in time order.

    Uses gaps and islands: transient failures are grouped by the running count of all other attempts.
    """
    order_cols = ["sent_at", "attempt_id"]
    attempts = delivery_log.select(
        *order_cols,
        "profile_link",
        is_transient_failure(F.col("status")).alias("blocked"),
    ).distinct()
    unblocked_count = ordered.total((~F.col("blocked")).cast("int"))
    with_run_ids = ordered.with_running_values(
        ordered.range_partition_hot_keys(attempts, [], order_cols),
        [],
        order_cols,
        run=unblocked_count,
    )
    failure_runs = (
        with_run_ids.filter("blocked")
        .groupBy("run")
        .agg(
            F.min(F.struct(*order_cols))["attempt_id"].alias("first_attempt_id"),
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            F.count("*").alias("attempts"),
            F.count_distinct("profile_link").alias("leads"),
        )
    )
    return failure_runs.filter(F.col("attempts") >= min_failures).drop("run")


def get_last_touch_before_delivery(
    delivery_log: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return the lead's latest reaction and distinct post count as of each accepted attempt.

    This as-of join unions reactions and attempts into one timeline per lead to avoid a many-to-many join.
    """
    attempts = get_accepted_attempts(delivery_log)
    valid_reactions = filter_not_null(reactions, *TOUCHPOINT_KEY, "scraped_at").select(
        *TOUCHPOINT_KEY, "reaction_type", "scraped_at", "row_seq"
    )
    lead_reactions = pin(
        skew_join(
            valid_reactions,
            attempts.select("profile_link").distinct(),
            ["profile_link"],
            "left_semi",
        )
    )

    def to_events(
        df: DataFrame, time_col: str, kind: int, sequence_col: str, *extra_cols: Column
    ) -> DataFrame:
        sort_keys = [
            F.col(time_col).alias("time"),
            F.lit(kind).alias("kind"),
            F.col(sequence_col).alias("number"),
        ]
        return df.select("profile_link", *sort_keys, *extra_cols)

    # Event kinds break timestamp ties in this order, so an attempt includes reactions with the same timestamp.
    reaction_kind, first_reaction_kind, delivery_kind = range(3)
    first_reactions = lead_reactions.groupBy(TOUCHPOINT_KEY).agg(
        F.min("scraped_at").alias("scraped_at"), F.min("row_seq").alias("row_seq")
    )
    reaction = F.struct("post_url", "reaction_type", "scraped_at").alias("reaction")
    timeline = (
        to_events(lead_reactions, "scraped_at", reaction_kind, "row_seq", reaction)
        .unionByName(
            to_events(first_reactions, "scraped_at", first_reaction_kind, "row_seq"),
            allowMissingColumns=True,
        )
        .unionByName(
            to_events(attempts, "sent_at", delivery_kind, "attempt_id"),
            allowMissingColumns=True,
        )
    )
    partition_cols = ["profile_link"]
    order_cols = ["time", "kind", "number"]
    running_values = ordered.with_running_values(
        ordered.range_partition_hot_keys(timeline, partition_cols, order_cols),
        partition_cols,
        order_cols,
        last=ordered.last_non_null(F.col("reaction")),
        posts_before=ordered.total((F.col("kind") == first_reaction_kind).cast("int")),
    )
    return running_values.filter(F.col("kind") == delivery_kind).select(
        F.col("number").alias("attempt_id"),
        "profile_link",
        F.col("time").alias("sent_at"),
        "last.*",
        "posts_before",
    )


def compute_delivery_latency(
    reactions: DataFrame, delivery_log: DataFrame
) -> DataFrame:
    """Compute the exact median and p90 latency from first reaction to CRM creation, by week of first reaction."""
    valid_reactions = filter_not_null(filter_person_reactions(reactions), "scraped_at")
    first_reactions = valid_reactions.groupBy("profile_link").agg(
        F.min("scraped_at").alias("first_seen")
    )
    accepted_attempts = delivery_log.filter(F.col("status") == HTTP_CREATED)
    people = first_reactions.join(
        accepted_attempts.groupBy("profile_link").agg(
            F.min("sent_at").alias("created")
        ),
        "profile_link",
        "left",
    )

    first_seen = F.col("first_seen")
    created_at = F.col("created")
    count = F.col("count")
    latency = F.col("wait")
    histogram = people.groupBy(
        week_start(first_seen).alias("week_start"),
        F.when(created_at >= first_seen, seconds_between(first_seen, created_at)).alias(
            "wait"
        ),
    ).agg(
        F.count("*").alias("count"), F.count_if(created_at < first_seen).alias("early")
    )
    histogram = ordered.range_partition_hot_keys(histogram, ["week_start"], ["wait"])

    weekly_totals = histogram.groupBy("week_start").agg(
        F.sum(count).alias("people"),
        F.sum("early").alias("already_created"),
        F.sum(F.when(latency.isNotNull(), count).otherwise(0)).alias("delivered"),
    )
    delivered_count = ordered.total(F.when(latency.isNotNull(), count).otherwise(0))
    cumulative_counts = ordered.with_running_values(
        histogram, ["week_start"], ["wait"], so_far=delivered_count
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("delivered") * percent, latency)
        )

    # Safe to broadcast: there is only one row per calendar week.
    return (
        cumulative_counts.join(F.broadcast(weekly_totals), "week_start")
        .groupBy(weekly_totals.columns)
        .agg(
            percentile(50).alias("median_seconds"), percentile(90).alias("p90_seconds")
        )
    )
