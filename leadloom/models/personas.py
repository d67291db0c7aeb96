"""Buyer personas: cluster people by the field of work in their headline.

Field words in the job title have the highest weight. Seniority words and the interests listed after the title share a
small fixed weight, regardless of headline length. Within each part, words are weighted by inverse document frequency
(IDF). Words too rare to describe a cluster are dropped.
"""

import itertools
import logging
import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import extract_role, strip, extract_words
from leadloom.leads.reactions import last_non_null, filter_person_reactions
from leadloom.models.cross_fitting import MAX_ITERATIONS, Predictions, fit
from leadloom.operators.dedupe import top_n_per_key
from leadloom.operators.hashing import aggregate_with_key_hash
from leadloom.scratch import pin, checkpoint_and_count
from leadloom.session import map_concurrently

log = logging.getLogger(__name__)

NUM_LABEL_WORDS = 3
# K-means with a small k often puts two fields in one cluster, so over-cluster first and merge afterwards.
MICROCLUSTERS_PER_PERSONA = 3
HEADLINE_PART_WEIGHTS = {"field": 1.0, "rest": 0.35}
# Minimum length-normalized document frequency: each person contributes a weight of 1, split across their words, and a
# word needs this fraction of the total. This caps the vocabulary size at 1 / MIN_DOC_FREQUENCY.
MIN_DOC_FREQUENCY = 0.0005

# Connecting words that carry no information about the job.
STOP_WORDS = ["a", "an", "and", "at", "for", "in", "of", "on", "the", "to", "with"]
# Words that indicate seniority or role type and occur in every field.
SENIORITY_WORDS = (
    "analyst assistant associate chief consultant coordinator director founder head intern junior lead manager officer "
    "owner partner president principal senior specialist team trainee vice vp"
).split()


def build_occupation_personas(
    reactions: DataFrame, sizes: Sequence[int] = range(6, 13), seed: int = 1
) -> Predictions:
    """Return one row per person with their latest `occupation` containing words, their `persona` and its summary.

    Tries each cluster count in `sizes` and keeps the one with the best silhouette score. A persona's summary has a
    `label` of its most distinctive words, its `typical_title` and its number of `people`. Personas are numbered from 1,
    largest first. People whose headline has no words get a null persona.
    """
    valid_occupation = F.when(
        F.col("occupation").rlike(r"[\p{L}\p{N}]"), F.col("occupation")
    )
    person_reactions = filter_person_reactions(reactions).withColumn(
        "occupation", valid_occupation
    )
    headline = extract_role("occupation")
    has_words = F.size("words") > 0
    people, num_headlines = checkpoint_and_count(
        aggregate_with_key_hash(
            person_reactions,
            ["profile_link"],
            last_non_null("occupation").alias("occupation"),
        )
        .withColumn("title", strip(F.regexp_extract(headline, r"[^|\t\n]*", 0)))
        .withColumn("words", _remove_words(extract_words(headline), STOP_WORDS))
        .withColumn(
            "field", _remove_words(extract_words("title"), STOP_WORDS + SENIORITY_WORDS)
        )
        .withColumn("rest", F.array_except("words", "field")),
        has_words,
    )
    clustered, silhouette = _cluster_people(people, num_headlines, sizes, seed) or (
        people.withColumn("cluster", F.lit(0)),
        None,
    )
    clustered = pin(
        clustered.select(
            *people.columns, F.when(has_words, F.col("cluster")).alias("cluster")
        )
    )

    # Safe to broadcast: the summary has only one row per persona.
    labeled = clustered.join(
        F.broadcast(_describe_clusters(clustered.filter(F.col("cluster").isNotNull()))),
        "cluster",
        "left",
    )
    predictions = labeled.select(
        "profile_link", "occupation", "persona", "label", "typical_title", "people"
    )
    log.info("The personas have a silhouette of %s", silhouette)
    return Predictions(predictions, {"silhouette": silhouette})


def _remove_words(words: Column, excluded_words: list[str]) -> Column:
    return F.array_sort(F.array_except(words, F.lit(excluded_words)))


def _cluster_people(
    people: DataFrame, num_headlines: int, sizes: Sequence[int], seed: int
) -> tuple[DataFrame, float] | None:
    """Return `people` with a `cluster` column and the silhouette score, or None if headlines are indistinguishable."""
    encoder = _fit_encoder(people, num_headlines)
    if encoder is None:
        return None
    headline_counts = (
        people.filter(F.size("words") > 0).groupBy(*HEADLINE_PART_WEIGHTS).count()
    )
    weighted_vectors, num_vectors = checkpoint_and_count(
        encoder.transform(headline_counts)
        .groupBy("features")
        .agg(F.sum("count").alias("people"))
    )
    if num_vectors < 2:
        return None
    estimator = KMeans(
        k=min(MICROCLUSTERS_PER_PERSONA * max(sizes), num_vectors),
        seed=seed,
        initSteps=5,
        maxIter=MAX_ITERATIONS,
    )
    model = fit(
        estimator.setWeightCol("people").setPredictionCol("cell"), weighted_vectors
    )
    assignments = pin(model.transform(weighted_vectors))
    cluster_exprs = _merge_centroids(model.clusterCenters(), sizes)
    scores = map_concurrently(
        people.sparkSession,
        lambda cluster_expr: _compute_silhouette(assignments, cluster_expr),
        cluster_exprs,
    )
    return model.transform(encoder.transform(people)).withColumn(
        "cluster", cluster_exprs[np.argmax(scores)]
    ), max(scores)


def _fit_encoder(people: DataFrame, num_headlines: int) -> PipelineModel | None:
    """Fit a TF-IDF pipeline that encodes headline parts as `features`. Return None if no word is frequent enough."""
    grouped_words = people.select(
        F.explode("words").alias("word"), F.size("words").alias("size")
    ).groupBy("word")
    word_stats = grouped_words.agg(
        F.count("*").alias("people"), F.sum(1 / F.col("size")).alias("votes")
    )
    doc_frequencies = dict(
        sorted(
            word_stats.filter(F.col("votes") >= MIN_DOC_FREQUENCY * num_headlines)
            .drop("votes")
            .collect()
        )
    )
    if not doc_frequencies:
        return None
    idf_weights = [
        math.log(1 + num_headlines / frequency)
        for frequency in doc_frequencies.values()
    ]
    stages = []
    for part, weight in HEADLINE_PART_WEIGHTS.items():
        tf_col, tfidf_col, normalized_col, scaled_col = (
            f"{part}_{step}" for step in ("held", "weighed", "unit", "scaled")
        )
        stages += [
            CountVectorizerModel.from_vocabulary(list(doc_frequencies), part, tf_col),
            ElementwiseProduct(
                scalingVec=idf_weights, inputCol=tf_col, outputCol=tfidf_col
            ),
            Normalizer(inputCol=tfidf_col, outputCol=normalized_col),
            ElementwiseProduct(
                scalingVec=[weight] * len(doc_frequencies),
                inputCol=normalized_col,
                outputCol=scaled_col,
            ),
        ]
    assembler = VectorAssembler(
        inputCols=[f"{part}_scaled" for part in HEADLINE_PART_WEIGHTS],
        outputCol="features",
    )
    return PipelineModel([*stages, assembler])


def _merge_centroids(centroids: list[np.ndarray], sizes: Sequence[int]) -> list[Column]:
    """Merge the closest centroid groups down to each size and return one `cell`-to-cluster expression per size."""
    cluster_ids = np.arange(len(centroids))
    cluster_exprs = []
    for size in sorted(sizes, reverse=True):
        while (
            len(
                means := {
                    cluster_id: np.array(centroids)[cluster_ids == cluster_id].mean(
                        axis=0
                    )
                    for cluster_id in set(cluster_ids)
                }
            )
            > size
        ):
            pairs = itertools.combinations(sorted(means), 2)
            target_id, source_id = min(
                pairs, key=lambda pair: np.linalg.norm(means[pair[0]] - means[pair[1]])
            )
            cluster_ids[cluster_ids == source_id] = target_id
        cluster_exprs.append(F.lit(cluster_ids.tolist())[F.col("cell")])
    return cluster_exprs


def _compute_silhouette(assignments: DataFrame, cluster_expr: Column) -> float:
    clustered = assignments.withColumn("cluster", cluster_expr)
    if clustered.select("cluster").distinct().count() < 2:
        return 0.0
    return ClusteringEvaluator(predictionCol="cluster", weightCol="people").evaluate(
        clustered
    )


def _describe_clusters(members: DataFrame) -> DataFrame:
    word_counts = (
        members.withColumn("word", F.explode(F.array_distinct("words")))
        .groupBy("cluster", "word")
        .count()
    )
    word_totals = word_counts.groupBy("word").agg(F.sum("count").alias("overall"))
    # A word is distinctive if it is frequent within the cluster and rare outside it.
    distinctiveness = F.col("count") * (F.col("count") / F.col("overall"))
    top_words = top_n_per_key(
        word_counts.join(word_totals, "word"),
        ["cluster"],
        [distinctiveness.desc(), "word"],
        NUM_LABEL_WORDS,
    )
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], ", "
    )

    title_counts = members.groupBy("cluster", "title").count()
    clusters = title_counts.groupBy("cluster").agg(
        F.sum("count").alias("people"),
        F.min(F.struct(-F.col("count"), "title"))["title"].alias("typical_title"),
    )
    sorted_by_size = F.sort_array(
        F.collect_list(F.struct("people", "typical_title", "cluster")), asc=False
    )
    ranked = clusters.agg(sorted_by_size.alias("all")).select(
        F.posexplode("all").alias("index", "row")
    )
    personas = ranked.select((F.col("index") + 1).alias("persona"), "row.*")
    return personas.join(
        top_words.groupBy("cluster").agg(label.alias("label")), "cluster"
    )
