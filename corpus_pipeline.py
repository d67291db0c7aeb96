"""Preprocessing pipeline that turns crawled documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results are checkpointed
as Parquet on shared storage, so losing an executor only recomputes part of one stage. All stages except the last
preserve their input columns. Nulls, duplicate rows and empty tables are handled as in the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm import queries
from leadloom.llm.mixing import mix_sources
from leadloom.llm.near_copies import SimilarityConfig, find_near_duplicates
from leadloom.llm.packing import pack_pieces, estimate_shard_count
from leadloom.llm.selection import filter_kept_documents
from leadloom.llm.tokenizing import tokenize_into_pieces
from leadloom.llm.toxicity import drop_toxic, fit_toxicity_model
from leadloom.scratch import pin


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Texts without words are kept."""
    model = fit_toxicity_model(
        queries.load(spark, sf_dir, "documents"), queries.load(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace. Null and blank texts form a single duplicate group."""
    return filter_kept_documents(docs, queries.find_exact_duplicates_within(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate group (80% five-word shingle similarity). Texts without words are kept."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, SimilarityConfig(percent=80, width=5))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Upsampled rows are exact copies with the same id."""
    nested_docs = docs.select(
        "doc_id", "source", "text", F.struct("*").alias("document")
    )
    return mix_sources(nested_docs, queries.SOURCE_WEIGHTS).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and return each piece's token ids and position in the training sequences."""
    pieces = tokenize_into_pieces(
        docs, queries.load_word_vocabulary(), queries.SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, queries.SEQUENCE_TOKENS, estimate_shard_count(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs
