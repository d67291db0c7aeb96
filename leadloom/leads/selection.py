"""Select the contacts that are not yet in the CRM."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.functions.text import first_name, last_name
from leadloom.leads import entities
from leadloom.leads.reactions import TOUCHPOINT_KEY, filter_not_null
from leadloom.operators.dedupe import deduplicate_by_key, nulls_last
from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.joins import skew_join


def deduplicate_by_link(
    contacts: DataFrame, unless_in: DataFrame | None = None
) -> DataFrame:
    """Keep the first row per profile link, ordering by post id and then the other columns for determinism."""
    tiebreakers = [
        name
        for name in schemas.CONTACTS.names
        if name not in ("profile_link", "post_id")
    ]
    return deduplicate_by_key(
        contacts, ["profile_link"], nulls_last("post_id", *tiebreakers), unless_in
    )


def new_leads(contacts: DataFrame, posts: DataFrame, crm_links: DataFrame) -> DataFrame:
    """Return one lead, with its `post_name`, per stored profile link that is not in `crm_links`."""
    leads = skew_join(
        deduplicate_by_link(contacts, crm_links),
        _post_names(posts),
        ["post_id"],
        drawn_from=contacts,
    )
    return leads.select(*contacts.columns, "post_name")


def preview_new_leads(
    reactions: DataFrame, post_links: DataFrame, crm_links: DataFrame
) -> DataFrame:
    """Return the leads a sync would send after an ingest into an empty warehouse, without running either job."""
    posts = filter_not_null(entities.build_posts(reactions, post_links), "post_id")
    post_lookup = with_group_aggregates(
        posts, ["post_id"], lowest_name=F.min("post_name")
    )
    leads = skew_join(
        entities.select_contact_rows(reactions, unless_in=crm_links).select(
            *TOUCHPOINT_KEY, "name", "occupation", "reaction_type"
        ),
        post_lookup.select(
            "post_url", "post_id", F.col("lowest_name").alias("post_name")
        ),
        ["post_url"],
        drawn_from=reactions,
    )
    return leads.select(
        "profile_link",
        first_name("name").alias("firstname"),
        last_name("name").alias("lastname"),
        F.col("occupation").alias("jobtitle"),
        "reaction_type",
        "post_id",
        "post_name",
    )


def _post_names(posts: DataFrame) -> DataFrame:
    """Return the minimum name per post id. Reposts share an id and would otherwise fan out the contact join."""
    return posts.groupBy("post_id").agg(F.min("post_name").alias("post_name"))
