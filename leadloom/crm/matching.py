"""Record linkage between social profiles and CRM contacts that have no profile link.

Pairwise scoring is quadratic in the number of people who share a name. Instead, both sides derive a few
*match keys* from name, job title and employer, and candidates are aggregated per key. Each contact is
linked through its highest-scoring matching key, provided that key identifies exactly one person.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.crm import pages as crm
from leadloom.functions.text import (
    blank_to_null,
    canonical_link,
    extract_employer,
    fold_accents,
    extract_role,
    strip,
    extract_words,
)
from leadloom.leads.reactions import filter_not_null, filter_person_reactions
from leadloom.operators.dedupe import deduplicate_by_key
from leadloom.operators.hashing import aggregate_with_key_hash
from leadloom.operators.joins import skew_join
from leadloom.operators.spelling import match_within_one_edit
from leadloom.scratch import pin

# Tokens ignored in matching because they vary between mentions of the same person, job or company.
HONORIFICS = ["dr", "mr", "mrs", "ms", "mx", "prof"]
TITLE_STOPWORDS = ["and", "junior", "of", "senior", "the"]
LEGAL_FORMS = ["ag", "co", "corp", "gmbh", "inc", "llc", "ltd", "plc"]

# Names below this length must match exactly; others may match at edit distance 1, with a score penalty.
MIN_FUZZY_NAME_LENGTH = 8
TYPO_PENALTY = 0.25
MIN_MATCH_SCORE = 0.5


class MatchKey(NamedTuple):
    """Fields that must all match, and the confidence score of that match."""

    facts: tuple[str, ...]
    score: float


MATCH_KEYS = [
    MatchKey(("name", "title", "employer"), 1.0),
    MatchKey(("name", "employer"), 0.95),
    MatchKey(("name", "title"), 0.9),
    MatchKey(("initials", "title", "employer"), 0.8),
    MatchKey(("name",), 0.6),
]


def match_people_without_links(pages: DataFrame, reactions: DataFrame) -> DataFrame:
    """Run `match_people` on the current CRM contacts whose profile link is null or blank."""
    contacts = crm.current_contacts(
        pages, [crm.LINK_PROPERTY, "firstname", "lastname", "jobtitle", "company"]
    )
    unlinked = contacts.filter(blank_to_null(strip(crm.LINK_PROPERTY)).isNull())
    name = F.concat_ws(" ", "firstname", "lastname").alias("contact_name")
    return match_people(unlinked.select("vid", name, "jobtitle", "company"), reactions)


def match_people(contacts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Match contacts (`vid`, `contact_name`, `jobtitle`, `company`) to profiles, returning one `outcome` each.

    A 'matched' contact gets a `profile_link` and `person_name`. A contact that has a job title but matches on
    name alone is 'doubtful': this is often a false positive, so the link is only returned as `candidate_link`.
    Tied candidates give 'ambiguous', and no candidates give 'unmatched'. `matched_on` and `score` report the
    match key and its confidence.
    """
    contacts = pin(contacts)
    profile_counts = (
        filter_not_null(filter_person_reactions(reactions), "name")
        .groupBy("profile_link", "name", "occupation")
        .count()
    )
    profiles = pin(
        profile_counts.select(
            canonical_link("profile_link").alias("person"),
            F.struct(
                -F.col("count"), "profile_link", F.col("name").alias("person_name")
            ).alias("shown"),
            *_normalize_match_fields(
                F.col("name"), F.col("occupation"), extract_employer("occupation")
            ),
        )
    )
    profile_keys = aggregate_with_key_hash(
        _explode_match_keys(profiles),
        ["matched_on", "key"],
        *_candidate_aggregates("person", "person"),
    )

    employers = F.explode(
        F.array_distinct(F.array(extract_employer("jobtitle"), "company"))
    )
    normalized_contacts = contacts.withColumn("workplace", employers).select(
        "vid",
        *_normalize_match_fields(
            F.col("contact_name"), F.col("jobtitle"), F.col("workplace")
        ),
    )
    normalized_contacts = pin(normalized_contacts).withColumn(
        "has_title", F.col("title").isNotNull()
    )
    contact_keys = _explode_match_keys(
        _with_fuzzy_name_matches(normalized_contacts, profiles)
    )
    contact_keys = contact_keys.withColumn(
        "score", F.col("score") - TYPO_PENALTY * F.col("distance")
    )
    candidates = (
        skew_join(
            contact_keys.filter(F.col("score") >= MIN_MATCH_SCORE),
            profile_keys,
            ["matched_on", "key"],
            "inner",
        )
        .groupBy("vid", "has_title", "matched_on", "score")
        .agg(*_candidate_aggregates("lowest", "highest"))
    )
    return _build_match_results(
        contacts.join(
            deduplicate_by_key(candidates, ["vid"], [F.desc("score"), "matched_on"]),
            "vid",
            "left",
        )
    )


def _build_match_results(best_matches: DataFrame) -> DataFrame:
    """Build the output columns from each contact's highest-scoring match key."""
    is_unique = F.col("lowest") == F.col("highest")
    person = F.col("shown")
    outcome = (
        F.when(is_unique.isNull(), "unmatched")
        .when(~is_unique, "ambiguous")
        .when(F.col("has_title") & (F.col("matched_on") == "name"), "doubtful")
        .otherwise("matched")
    )
    return best_matches.select(
        "vid",
        "contact_name",
        outcome.alias("outcome"),
        F.when(outcome == "matched", person["profile_link"]).alias("profile_link"),
        F.when(outcome == "doubtful", person["profile_link"]).alias("candidate_link"),
        F.when(is_unique, person["person_name"]).alias("person_name"),
        "matched_on",
        "score",
    )


def _candidate_aggregates(min_col: str, max_col: str) -> list[Column]:
    """Build aggregates for a group's min and max person (equal if unique) and its most frequent link and name."""
    return [
        F.min(min_col).alias("lowest"),
        F.max(max_col).alias("highest"),
        F.min("shown").alias("shown"),
    ]


def _normalize_match_fields(
    name: Column, headline: Column, employer: Column
) -> list[Column]:
    """Normalize case and remove accents, punctuation, honorifics, degrees, middle names and legal forms."""

    def tokenize(text: Column, stopwords: list[str]) -> Column:
        return F.array_except(extract_words(fold_accents(text)), F.lit(stopwords))

    name_tokens = tokenize(F.substring_index(name, ",", 1), HONORIFICS)
    full_name = F.regexp_replace(F.array_join(name_tokens, " "), " .* ", " ")
    title_tokens = F.array_sort(
        tokenize(
            F.regexp_extract(extract_role(headline), r"[^|\t\n]*", 0), TITLE_STOPWORDS
        )
    )
    return [
        blank_to_null(full_name).alias("name"),
        blank_to_null(F.array_join(title_tokens, " ")).alias("title"),
        blank_to_null(F.array_join(tokenize(employer, LEGAL_FORMS), "")).alias(
            "employer"
        ),
    ]


def _with_fuzzy_name_matches(contacts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each contact row at `distance` 0, plus a copy at `distance` 1 for each profile name one edit away."""
    profile_names = profiles.select(F.col("name").alias("spelling"))
    name_pairs = match_within_one_edit(
        contacts.select("name").dropna(), profile_names.dropna(), MIN_FUZZY_NAME_LENGTH
    )
    fuzzy_matches = skew_join(
        contacts, pin(name_pairs.filter(F.col("distance") == 1)), ["name"], "inner"
    )
    return contacts.withColumn("distance", F.lit(0)).unionByName(
        fuzzy_matches.drop("name").withColumnRenamed("spelling", "name")
    )


def _explode_match_keys(df: DataFrame) -> DataFrame:
    """Explode each record into one row per match key, skipping keys with a null field."""
    keys = [
        F.struct(
            F.lit("+".join(key.facts)).alias("matched_on"),
            F.concat(*(F.concat(field, F.lit("|")) for field in key.facts)).alias(
                "key"
            ),
            F.lit(key.score).alias("score"),
        )
        for key in MATCH_KEYS
    ]
    initials = blank_to_null(F.regexp_extract("name", r"\A\S+ \S", 0))
    exploded = df.withColumn("initials", initials).select("*", F.inline(F.array(*keys)))
    return exploded.filter(F.col("key").isNotNull()).drop(
        "name", "initials", "title", "employer"
    )
