"""Identity resolution for CRM contacts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.crm.pages import ENTRY_ORDER, LINK_PROPERTY, LOST, WON, current_contacts
from leadloom.functions.text import blank_to_null, strip
from leadloom.operators.components import connected_components
from leadloom.operators.groups import with_group_aggregates
from leadloom.scratch import pin

# Values shared by more than this many contacts, such as none@example.com, are ignored as placeholders.
PLACEHOLDER_THRESHOLD = 10

MERGED_PROPERTIES = ["firstname", "lastname", "jobtitle", "email", LINK_PROPERTY]
# Sales stages, ordered from least to most advanced.
STAGES = ["new", "contacted", "replied", "meeting", LOST, WON]


def build_identity_clusters(
    pages: DataFrame, placeholder_threshold: int = PLACEHOLDER_THRESHOLD
) -> DataFrame:
    """Cluster current contacts that are transitively connected by shared profile links or email addresses.

    Returns each contact with its `cluster_vid` (the lowest id in the cluster) and `cluster_size`.
    """
    clustered = _with_cluster_id(
        current_contacts(pages, [LINK_PROPERTY, "email"]), placeholder_threshold
    )
    return with_group_aggregates(
        clustered.select("vid", "cluster_vid"),
        ["cluster_vid"],
        cluster_size=F.count("*"),
    )


def merge_duplicate_contacts(
    pages: DataFrame, placeholder_threshold: int = PLACEHOLDER_THRESHOLD
) -> DataFrame:
    """Return one merged record, keyed by `cluster_vid`, for each cluster with multiple contacts.

    Each property takes its latest non-blank value. The most advanced stage is kept, so that a
    customer is not contacted again through a duplicate.
    """
    clustered = _with_cluster_id(
        current_contacts(pages, [*MERGED_PROPERTIES, "lead_stage"]),
        placeholder_threshold,
    )

    def get_latest_non_blank(col_name: str) -> Column:
        value = blank_to_null(strip(col_name))
        return F.max_by(value, F.when(value.isNotNull(), F.struct(*ENTRY_ORDER))).alias(
            col_name
        )

    stage_rank = F.nullifzero(F.array_position(F.lit(STAGES), F.col("lead_stage")))
    merged = clustered.groupBy("cluster_vid").agg(
        F.count("*").alias("records"),
        *map(get_latest_non_blank, MERGED_PROPERTIES),
        F.max_by("lead_stage", stage_rank).alias("lead_stage"),
    )
    return merged.filter(F.col("records") > 1)


def _with_cluster_id(contacts: DataFrame, placeholder_threshold: int) -> DataFrame:
    contacts = pin(contacts)
    identifiers = contacts.select(
        "vid",
        strip(LINK_PROPERTY).alias("link"),
        F.lower(strip("email")).alias("email"),
    )
    unpivoted = identifiers.unpivot("vid", ["link", "email"], "kind", "value").filter(
        F.col("value") != ""
    )
    identifier_stats = with_group_aggregates(
        unpivoted, ["kind", "value"], holders=F.count("*"), first_holder=F.min("vid")
    )
    edges = identifier_stats.filter(F.col("holders") <= placeholder_threshold).select(
        "vid", "first_holder"
    )
    clustered = contacts.join(
        connected_components(edges).toDF("vid", "cluster_vid"), "vid", "left"
    )
    return clustered.withColumn("cluster_vid", F.coalesce("cluster_vid", "vid"))
