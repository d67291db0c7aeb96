"""Queries that run the corpus operators with production parameters on full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm import (
    language,
    licenses,
    mixing,
    packing,
    quality,
    search,
    toxicity,
    urls,
)
from leadloom.llm.exact_copies import find_exact_duplicates
from leadloom.llm.near_copies import SimilarityConfig, find_near_duplicates
from leadloom.llm.tokenizing import Vocabulary, tokenize_into_pieces
from leadloom.operators.sizing import ensure_parallelism
from leadloom.scratch import pin
from leadloom.sources.datasets import get_table_path

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 4096

URL_RULES = [
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
]


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_parallelism(load(spark, data_dir, "documents"), "doc_id")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's `doc_id` is in the given fold, using CRC32 so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, by inner product over all quantised vectors."""
    vectors = search.quantise(load(spark, data_dir, "embeddings"), scale=64)
    return search.search_top_k(
        vectors.filter(F.col("vec_id") % 20 == 0), search.build_forest(vectors), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on an 80% split."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def classify_pages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a model trained on the `labelled` URLs."""
    model = urls.fit_url_model(labelled)
    return urls.classify_urls(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words taken from each document when the sources are mixed with weights 1, 2 and 3."""
    sizes = pin(
        read_documents(spark, data_dir).select(
            "doc_id", "source", mixing.word_count("text").alias("size")
        )
    )
    allocations = mixing.with_copy_counts(sizes, mixing.plan_mix(sizes, SOURCE_WEIGHTS))
    keys = ["doc_id", "size", "source_size", "target"]
    copies = mixing.explode_copies(allocations).select(
        *keys, F.col("size").alias("taken")
    )
    return (
        copies.union(allocations.select(*keys, F.lit(0)))
        .groupBy(keys)
        .agg(F.sum("taken").alias("taken"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained on a 75% split, using only positive labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    trusted = load(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    model = quality.fit_quality_model(docs.filter(~held_out), trusted)
    return _predictions(quality.with_quality(docs, model), held_out, 0.7)


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, at 85% Jaccard similarity over five-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document with a model trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(toxicity.with_toxicity(docs, model), held_out, 0.5)


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_documents(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, load_word_vocabulary(), SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_pieces(
        pieces.drop("ids"), SEQUENCE_TOKENS, packing.estimate_shard_count(docs)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all license notices in the documents."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one retained from its group of exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates_within(load(spark, data_dir, "documents"))


def find_exact_duplicates_within(docs: DataFrame) -> DataFrame:
    """Run `find_exact_duplicates` on a single table, using the lower half of the id range as the history.

    Ids are assumed to increase in crawl order.
    """
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    is_history = F.col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2
    return find_exact_duplicates(
        docs.filter(~is_history | F.col("doc_id").isNull()), docs.filter(is_history)
    )


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the lowercasing word tokenizer from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
        by_word=True,
    )


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
