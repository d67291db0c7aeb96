"""Change tracking for CRM contacts across snapshots.

Windows operate on one row per contact and snapshot date, so their size is bounded by the number of snapshots.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.crm import pages as crm
from leadloom.crm.listings import report_coverage
from leadloom.scratch import pin

TRACKED_PROPERTIES = ["email", crm.LINK_PROPERTY, "jobtitle", "lead_stage"]


def snapshot_dates(pages: DataFrame) -> list[datetime.date]:
    """Return the distinct snapshot dates in ascending order."""
    return sorted(day for (day,) in pages.select("snapshot_date").distinct().collect())


def snapshot_changes(pages: DataFrame, list_id: str = crm.LEAD_LIST) -> DataFrame:
    """Build a list's change feed: contacts 'added', 'removed' or 'edited' since the previous snapshot.

    Contacts on a missing or unreadable page appear as removed, so incomplete listings are logged.
    """
    list_pages = crm.filter_by_list(pages, list_id)
    dates = F.lit(snapshot_dates(list_pages)).cast("array<date>")
    decoded = pin(crm.decode_pages(list_pages, TRACKED_PROPERTIES))
    report_coverage(decoded)

    # Each observation is the "after" state of its own snapshot and the "before" state of the next one.
    observations = crm.get_latest_entries(
        crm.explode_entries(decoded, TRACKED_PROPERTIES), "snapshot_date"
    ).select(
        "vid",
        F.array_position(dates, F.col("snapshot_date")).cast("int").alias("number"),
        F.struct(*TRACKED_PROPERTIES).alias("state"),
        F.explode(F.lit([0, 1])).alias("ahead"),
    )
    state_pairs = (
        observations.withColumn("number", F.col("number") + F.col("ahead"))
        .filter(F.col("number").between(2, F.size(dates)))
        .groupBy("number", "vid")
        .agg(
            F.max(F.when(F.col("ahead") == 1, F.col("state"))).alias("before"),
            F.max(F.when(F.col("ahead") == 0, F.col("state"))).alias("after"),
        )
    )
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("edited")
    )
    changed_properties = [
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in TRACKED_PROPERTIES
    ]
    return state_pairs.filter(~before.eqNullSafe(after)).select(
        F.element_at(dates, F.col("number")).alias("snapshot_date"),
        "vid",
        change_type.alias("change"),
        F.when(change_type == "edited", F.concat_ws(",", *changed_properties)).alias(
            "changed_properties"
        ),
        before["lead_stage"].alias("old_stage"),
        after["lead_stage"].alias("new_stage"),
    )


def stage_observations(pages: DataFrame) -> DataFrame:
    """Return each contact's sales stage per snapshot, excluding null and empty stages."""
    latest_entries = crm.get_latest_entries(
        crm.entries(pages, ["lead_stage"]), "snapshot_date"
    )
    return latest_entries.filter(F.col("lead_stage") != "").select(
        "vid", "snapshot_date", "lead_stage"
    )


def stage_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of sales stages. `valid_to` is exclusive, and null for the current stage."""
    contact_window = Window.partitionBy("vid")
    ordered_window = contact_window.orderBy("snapshot_date")
    numbered = stage_observations(pages).withColumns(
        {
            "number": F.row_number().over(ordered_window),
            "past_end": F.count("*").over(contact_window) + 1,
            "stays": F.lag("lead_stage")
            .over(ordered_window)
            .eqNullSafe(F.col("lead_stage")),
        }
    )
    return numbered.filter(~F.col("stays")).select(
        "vid",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(ordered_window).alias("valid_to"),
        "lead_stage",
        (
            F.coalesce(F.lead("number").over(ordered_window), "past_end")
            - F.col("number")
        ).alias("observations"),
    )
