"""Data-quality checks on the manually maintained post sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.leads.reactions import filter_not_null
from leadloom.operators.groups import with_group_aggregates


def audit_post_sheet(post_links: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return one row per link and issue that drops or misattributes leads, with the affected reaction count.

    Issues are 'unlisted' (not in the sheet), 'repeated_link' (duplicate rows), 'conflicting_link' (rows that
    disagree), 'blank_id' and 'shared_id' (id also used by another link).
    """
    versions = (
        post_links.filter(F.col("link") != "").groupBy("link", "post", "id").count()
    )
    sheet_stats = (
        with_group_aggregates(
            versions, ["id"], lowest_link=F.min("link"), highest_link=F.max("link")
        )
        .groupBy("link")
        .agg(
            F.sum("count").alias("sheet_rows"),
            F.count("*").alias("versions"),
            F.bool_or(F.col("id") == "").alias("blank"),
            F.bool_or(
                (F.col("id") != "") & (F.col("lowest_link") != F.col("highest_link"))
            ).alias("shared"),
        )
    )
    reaction_counts = (
        filter_not_null(reactions, "post_url")
        .groupBy(F.col("post_url").alias("link"))
        .agg(F.count("*").alias("reaction_rows"))
    )
    checks = {
        "unlisted": F.col("sheet_rows") == 0,
        "repeated_link": (F.col("sheet_rows") > 1) & (F.col("versions") == 1),
        "conflicting_link": F.col("versions") > 1,
        "blank_id": F.col("blank"),
        "shared_id": F.col("shared"),
    }
    issues = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    links = sheet_stats.join(reaction_counts, "link", "full").fillna(
        0, ["sheet_rows", "reaction_rows"]
    )
    return links.select(
        "link", F.explode(issues).alias("issue"), "sheet_rows", "reaction_rows"
    )
