"""Match company pages to their employees and to the organization directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.enrichment.organizations import known_organizations
from leadloom.functions.text import extract_employer, slugify
from leadloom.leads.reactions import filter_not_null
from leadloom.operators.joins import skew_join
from leadloom.operators.spelling import match_within_one_edit
from leadloom.scratch import pin


def link_contacts_to_employers(contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """Extract the `employer` from each stored headline and join it to the stored companies on its slug."""
    headlines = filter_not_null(contacts, "profile_link").select(
        "profile_link", "occupation"
    )
    employer_cols = {
        "employer": extract_employer("occupation"),
        "slug": slugify(extract_employer("occupation")),
    }
    page_counts = companies.groupBy("company_id").agg(
        F.count_distinct("company_url").alias("company_pages")
    )
    joined = skew_join(
        headlines.distinct().withColumns(employer_cols),
        page_counts.withColumn("slug", F.col("company_id")),
        ["slug"],
        drawn_from=headlines.withColumns(employer_cols),
    )
    return joined.fillna(0, ["company_pages"]).select(
        *headlines.columns, "employer", "company_id", "company_pages"
    )


def match_companies_to_organizations(
    companies: DataFrame, profiles: DataFrame, min_fuzzy_length: int = 6
) -> DataFrame:
    """Return every pair of stored company and organization whose slugs are within an edit distance of 1.

    Slugs shorter than `min_fuzzy_length` must match exactly, because at that length one edit gives a different name.
    """
    organizations = pin(
        known_organizations(profiles, ["company_name"])
        .select(
            "domain",
            F.col("company_name").alias("organization_name"),
            slugify("company_name").alias("org_slug"),
        )
        .filter(F.col("org_slug") != "")
    )
    company_ids = companies.select("company_id").filter(F.col("company_id") != "")
    slug_pairs = pin(
        match_within_one_edit(
            company_ids, organizations.select("org_slug"), min_fuzzy_length
        )
    )
    matches = skew_join(organizations, slug_pairs, ["org_slug"], "inner")
    return matches.select(
        "company_id", "domain", "organization_name", "org_slug", "distance"
    )
