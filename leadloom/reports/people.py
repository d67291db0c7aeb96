"""Person-level reports: cohort retention, occupation history and returning leads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.crm import pages as crm
from leadloom.functions.text import strip
from leadloom.functions.times import week_start
from leadloom.leads.reactions import (
    filter_not_null,
    filter_person_reactions,
    aggregate_touchpoints,
)
from leadloom.operators import ordered
from leadloom.operators.dedupe import deduplicate_by_key
from leadloom.operators.hashing import aggregate_with_key_hash
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin

# Values the platform shows when a profile has no headline.
OCCUPATION_PLACEHOLDERS = ["", "--"]


def compute_cohort_retention(reactions: DataFrame) -> DataFrame:
    """Return the share of each weekly first-seen cohort that reacts to another post in each later week."""
    touchpoints = aggregate_touchpoints(
        filter_not_null(reactions, "scraped_at"), week=week_start(F.min("scraped_at"))
    )
    # The number of calendar weeks bounds both the collected set and each window partition below.
    weeks_per_person = aggregate_with_key_hash(
        touchpoints, ["profile_link"], F.collect_set("week").alias("weeks")
    )
    cohort_activity = (
        weeks_per_person.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_people"))
    )
    cohorts = cohort_activity.withColumn(
        "cohort_people", F.max("active_people").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_people") / F.col("cohort_people")
    )


def occupation_history(reactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's headline. `valid_to` is exclusive, and null for the current row."""
    occupation = F.col("occupation")
    occupations = (
        filter_not_null(filter_person_reactions(reactions), "scraped_at")
        .withColumns(
            {"valid_from": F.col("scraped_at"), "occupation": strip(occupation)}
        )
        .select("profile_link", "valid_from", occupation, "row_seq")
        .filter(~occupation.isin(OCCUPATION_PLACEHOLDERS))
    )
    keys, order_by = ["profile_link"], ["valid_from"]
    snapshots = deduplicate_by_key(
        occupations, keys + order_by, [F.desc("row_seq")]
    ).drop("row_seq")
    snapshots = ordered.range_partition_hot_keys(
        snapshots, keys, order_by, drawn_from=filter_person_reactions(reactions)
    )
    with_previous = ordered.with_running_values(
        snapshots, keys, order_by, before=ordered.lag_value(occupation)
    )
    history = ordered.with_running_values(
        with_previous.filter(~occupation.eqNullSafe(F.col("before"))),
        keys,
        order_by,
        version=ordered.total(F.lit(1)),
        valid_to=ordered.lead_value(F.col("valid_from")),
    )
    return history.select(
        "profile_link",
        F.col("version").cast("int"),
        occupation,
        "valid_from",
        "valid_to",
    )


def find_returning_lost_leads(pages: DataFrame, reactions: DataFrame) -> DataFrame:
    """Find lost contacts who have since reacted to new posts and may be worth contacting again.

    `lost_since` is the first snapshot date of the contact's current period in the 'lost' stage. `posts_since` counts
    the posts they first reacted to after that date, and `last_reacted_at` is the latest of those first reactions.
    """
    touchpoints = aggregate_touchpoints(
        filter_not_null(reactions, "scraped_at"), time=F.min("scraped_at")
    )
    # Pre-aggregate to limit the join fan-out to one row per contact and day.
    daily_activity = touchpoints.groupBy(
        "profile_link", F.col("time").cast("date").alias("day")
    ).agg(F.count("*").alias("posts"), F.max("time").alias("time"))
    return (
        skew_join(
            pin(_get_lost_contacts(pages)), daily_activity, ["profile_link"], "inner"
        )
        .filter(F.col("day") > F.col("lost_since"))
        .groupBy("vid", "profile_link", "lost_since")
        .agg(
            F.sum("posts").alias("posts_since"), F.max("time").alias("last_reacted_at")
        )
    )


def _get_lost_contacts(pages: DataFrame) -> DataFrame:
    """Return currently lost contacts with `lost_since`. The windows run over one row per contact and snapshot date."""
    snapshots = crm.get_latest_entries(
        crm.entries(pages, [crm.LINK_PROPERTY, "lead_stage"]), "snapshot_date"
    )
    day = F.col("snapshot_date")
    stage = F.col("lead_stage")
    window = Window.partitionBy("vid")
    is_reopened = (
        F.count_if(~stage.isin("", crm.LOST)).over(window.orderBy(day.desc())) > 0
    )
    history = snapshots.withColumn(
        "stays_lost", (stage == crm.LOST) & ~is_reopened
    ).withColumns(
        {
            "lost_since": F.min(F.when(F.col("stays_lost"), day)).over(window),
            "last_day": F.max(day).over(window),
        }
    )
    currently_lost = history.filter((day == F.col("last_day")) & F.col("stays_lost"))
    return currently_lost.select(
        "vid", strip(crm.LINK_PROPERTY).alias("profile_link"), "lost_since"
    )
