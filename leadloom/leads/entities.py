"""Extract contacts, companies and posts from reactions.

"First" always means the lowest `row_seq`, a unique column of any sortable type that holds the export's row
order. The post sheet is ordered by `link_seq` in the same way.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.functions.text import slugify
from leadloom.leads.reactions import filter_not_null, is_company_reaction
from leadloom.operators.dedupe import deduplicate_by_key
from leadloom.operators.joins import skew_join
from leadloom.operators.sizing import with_join_hint

PLATFORM = "LinkedIn"


def normalize_post_sheet(post_links: DataFrame) -> DataFrame:
    """Rename the post sheet's columns to match the warehouse schema."""
    return post_links.withColumnsRenamed(
        {"link": "post_url", "post": "post_name", "id": "post_id"}
    )


def deduplicate_post_sheet(post_links: DataFrame) -> DataFrame:
    """Return `post_id` and `post_name` from the first sheet row for each `post_url`."""
    return deduplicate_by_key(
        normalize_post_sheet(post_links), ["post_url"], ["link_seq"]
    ).select("post_url", "post_id", "post_name")


def get_referenced_posts(reactions: DataFrame, post_links: DataFrame) -> DataFrame:
    """Return the first sheet row for each post in `reactions`. Ingesting them needs no other sheet rows."""
    links = with_join_hint(reactions.select(F.col("post_url").alias("link")).distinct())
    return deduplicate_by_key(post_links, ["link"], ["link_seq"]).join(
        links, "link", "left_semi"
    )


def with_post(
    df: DataFrame, post_links: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Add `post_id` and `post_name` by joining on `post_url`; both are null for posts missing from the sheet."""
    return skew_join(
        df,
        deduplicate_post_sheet(post_links),
        ["post_url"],
        per_batch=True,
        drawn_from=drawn_from,
    )


def attach_posts(
    reactions: DataFrame, post_links: DataFrame, platform: str = PLATFORM
) -> DataFrame:
    """Left-join each reaction to every sheet row for its post. Unmatched reactions get null post columns."""
    joined = skew_join(
        reactions, normalize_post_sheet(post_links), ["post_url"], many=True
    )
    return joined.withColumn("platform", F.lit(platform))


def select_company_rows(reactions: DataFrame) -> DataFrame:
    """Return the first reaction with a company name and follower count for each company URL."""
    company_columns = ["company_name", "company_url", "followers_count"]
    return deduplicate_by_key(
        filter_not_null(reactions, *company_columns).select(
            "row_seq", "profile_link", *company_columns
        ),
        ["company_url"],
        ["row_seq"],
    )


def select_contact_rows(
    reactions: DataFrame,
    strict: bool = False,
    unless_in: DataFrame | None = None,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Return the first reaction for each profile link not in `unless_in`, unless it is a company reaction.

    By default only rows from `select_company_rows` count as company reactions, so a page whose first reaction has
    a null company column is treated as a person. With `strict`, any company name or URL excludes the row.
    Pass `companies` to reuse a precomputed result of `select_company_rows`.
    """
    if strict:
        return deduplicate_by_key(
            reactions, ["profile_link"], ["row_seq"], unless_in
        ).filter(~is_company_reaction())
    # A flagged copy of each company row sorts just before the original, which avoids a join on `row_seq`.
    flagged_companies = (
        select_company_rows(reactions) if companies is None else companies
    ).withColumn("_is_person", F.lit(False))
    candidates = reactions.withColumn("_is_person", F.lit(True)).unionByName(
        flagged_companies, allowMissingColumns=True
    )
    first_reactions = deduplicate_by_key(
        candidates, ["profile_link"], ["row_seq", "_is_person"], unless_in
    )
    return first_reactions.filter("_is_person").drop("_is_person")


def as_contacts(contact_rows: DataFrame, platform: str = PLATFORM) -> DataFrame:
    """Project selected reactions, which must include `post_id`, to the contact schema plus `row_seq`."""
    contacts = contact_rows.withColumns(
        {"platform": F.lit(platform), "company_id": F.lit(None).cast("string")}
    )
    return contacts.select(*schemas.CONTACTS.names, "row_seq")


def build_contacts(
    reactions: DataFrame,
    post_links: DataFrame,
    *,
    strict: bool = False,
    platform: str = PLATFORM,
    unless_in: DataFrame | None = None,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Build contacts from `select_contact_rows`, attributing each to the post of their first reaction."""
    contact_rows = select_contact_rows(reactions, strict, unless_in, companies).drop(
        "company_name", "followers_count"
    )
    return as_contacts(
        with_post(contact_rows, post_links, drawn_from=reactions), platform
    )


def as_companies(company_rows: DataFrame) -> DataFrame:
    """Project the result of `select_company_rows` to the company schema plus `row_seq`."""
    return company_rows.withColumn("company_id", slugify("company_name")).select(
        *schemas.COMPANIES.names, "row_seq"
    )


def build_companies(reactions: DataFrame) -> DataFrame:
    """Build one row per company page that reacted. Pages whose names have the same slug share a `company_id`."""
    return as_companies(select_company_rows(reactions))


def build_posts(
    reactions: DataFrame, post_links: DataFrame, platform: str = PLATFORM
) -> DataFrame:
    """Build one row per post with a reaction, including posts missing from the sheet."""
    post_lookup = with_join_hint(deduplicate_post_sheet(post_links))
    posts = (
        reactions.select("post_url").distinct().join(post_lookup, "post_url", "left")
    )
    return posts.withColumn("platform", F.lit(platform)).select(schemas.POSTS.names)
