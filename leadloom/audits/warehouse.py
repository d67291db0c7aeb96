"""Warehouse integrity checks and reconciliation with the CRM."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.crm import pages as crm
from leadloom.functions.text import strip
from leadloom.leads.delivery import HTTP_CREATED
from leadloom.leads.reactions import filter_not_null
from leadloom.sources.warehouse import TABLE_KEYS


def audit_integrity(
    contacts: DataFrame, companies: DataFrame, posts: DataFrame
) -> DataFrame:
    """Report null keys, duplicate keys, and contact post ids that match no post or multiple post names."""

    def select_violations(
        counts: DataFrame, target: str, value_col: str, issue: Column
    ) -> DataFrame:
        return counts.filter(issue.isNotNull()).select(
            F.lit(target).alias("target"),
            issue.alias("issue"),
            F.col(value_col).alias("offending_value"),
            F.col("count").alias("affected_rows"),
        )

    violations = []
    for (target, key), table in zip(TABLE_KEYS.items(), (contacts, companies, posts)):
        issue = F.when(F.col(key).isNull(), "null_key").when(
            F.col("count") > 1, "repeated_key"
        )
        violations.append(
            select_violations(table.groupBy(key).count(), target, key, issue)
        )

    name_counts = posts.groupBy("post_id").agg(
        F.count_distinct("post_name").alias("names")
    )
    post_references = (
        filter_not_null(contacts, "post_id")
        .groupBy("post_id")
        .count()
        .join(name_counts, "post_id", "left")
    )
    issue = F.when(F.col("names").isNull(), "unknown_post").when(
        F.col("names") > 1, "ambiguous_post"
    )
    violations.append(select_violations(post_references, "contacts", "post_id", issue))
    return reduce(DataFrame.unionByName, violations)


def reconcile_with_crm(
    contacts: DataFrame,
    delivery_log: DataFrame,
    pages: DataFrame,
    list_id: str = crm.LEAD_LIST,
) -> DataFrame:
    """Reconcile the warehouse, delivery log and a CRM list, returning counts and a `verdict` per profile link."""
    entries = crm.entries(crm.latest_snapshot(pages, list_id), [crm.LINK_PROPERTY])
    created = delivery_log.filter(F.col("status") == HTTP_CREATED)
    # Deduplicate by link, source and source-specific identifier. Warehouse rows have no identifier, so all are counted.
    source_records = (
        entries.select(strip(crm.LINK_PROPERTY), F.lit("crm"), "vid")
        .union(created.select("profile_link", F.lit("log"), "attempt_id"))
        .union(contacts.select("profile_link", F.lit("warehouse"), F.lit(None)))
        .toDF("profile_link", "source", "identifier")
        .filter(F.col("profile_link") != "")
        .groupBy("profile_link", "source", "identifier")
        .count()
    )
    source = F.col("source")
    link_counts = source_records.groupBy("profile_link").agg(
        F.sum(F.when(source == "warehouse", F.col("count")).otherwise(0)).alias(
            "stored_rows"
        ),
        F.count_if(source == "log").alias("times_created"),
        F.count_if(source == "crm").alias("crm_records"),
    )
    verdict = (
        F.when(F.greatest("crm_records", "times_created") > 1, "duplicated")
        .when(F.col("stored_rows") == 0, "not_stored")
        .when(F.col("crm_records") == 1, "in_sync")
        .when(F.col("times_created") == 1, "created_not_listed")
        .otherwise("pending")
    )
    return link_counts.withColumn("verdict", verdict)
