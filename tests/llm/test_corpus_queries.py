"""Tests for the corpus queries on sample data and for the corpus pipeline."""

import random
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadloom.llm import queries, statements
from leadloom.scratch import pin
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_corpus,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, collect_values


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.exact_copy_groups, statements.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.near_copy_classes, statements.NEAR_DUPLICATE_CLUSTERS_SQL),
    ],
    ids=["search", "exact copies", "near copies"],
)
def test_exact_query_matches_reference_sql(spark, medium_sample, query, statement):
    conn = duckdb.connect()
    result_df = query(spark, medium_sample)
    for name in ("documents", "embeddings"):
        conn.read_parquet(f"{medium_sample}/{name}.parquet").create_view(name)
    expected = conn.sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "table", "is_right", "folds", "fold"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 5, 0),
        (queries.quality_scores, "labels", "predicted = quality", 4, 2),
        (queries.toxicity_scores, "labels", "predicted = toxic", 5, 0),
    ],
)
def test_classifier_is_accurate_on_held_out_rows(
    spark, medium_sample, query, table, is_right, folds, fold
):
    joined_df = query(spark, medium_sample).join(
        queries.load(spark, medium_sample, table), "doc_id", "left"
    )
    rows = collect_rows(joined_df, "doc_id", "held_out", F.expr(is_right))
    assert len(rows) == queries.read_documents(spark, medium_sample).count()
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, held_out, _ in rows
    )
    outcomes = Counter(is_correct for _, held_out, is_correct in rows if held_out)
    assert outcomes[True] >= 0.95 * (outcomes[True] + outcomes[False])


def test_source_mix_is_within_tolerance_of_targets(spark, medium_sample):
    mix_df = pin(queries.source_mix(spark, medium_sample))
    whole_copies_df = mix_df.filter("taken IN (0, size, 2 * size, 3 * size)")
    assert (
        whole_copies_df.count() == queries.read_documents(spark, medium_sample).count()
    )
    # Allow four standard deviations at the worst-case Bernoulli variance (p = 0.5).
    tolerance_col = 2 * F.sqrt(F.sum(F.col("size") ** 2))
    sources = (
        mix_df.groupBy("source_size", "target")
        .agg(F.sum("taken"), tolerance_col)
        .collect()
    )
    assert all(
        abs(sampled_size - target) <= tolerance
        for _, target, sampled_size, tolerance in sources
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.source_size for row in sources)
    )


def test_sequences_are_nearly_full(spark, medium_sample):
    layout_df = queries.sequence_layout(spark, medium_sample)
    sequences = collect_rows(
        layout_df.groupBy("sequence_id").agg(
            F.sum("length"), F.max(F.col("offset") + F.col("length"))
        )
    )
    assert all(tokens == end <= queries.SEQUENCE_TOKENS for _, tokens, end in sequences)
    assert (
        sum(tokens for _, tokens, _ in sequences)
        >= 0.99 * len(sequences) * queries.SEQUENCE_TOKENS
    )


def test_confirms_every_license_notice_in_sample(spark, medium_sample):
    expected_df = queries.read_documents(spark, medium_sample).filter(
        F.col("text").rlike("(?i)licen[sc]e|rights reserved")
    )
    confirmed_df = queries.license_notices(spark, medium_sample).filter("confirmed")
    assert set(collect_values(confirmed_df, "doc_id")) == set(
        collect_values(expected_df, "doc_id")
    )


def test_pipeline_applies_each_stage_to_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    # "grawlix" is a placeholder for a toxic word.
    rows = [
        (
            doc_id,
            random_text(rng, 80) + " grawlix" * (doc_id % 4 == 0),
            "aa",
            "xy"[doc_id % 2],
        )
        for doc_id in range(200)
    ]
    duplicates = [
        (200, rows[1][1].replace(" ", "")),
        (201, f"{rows[2][1]} "),
        (202, f"{rows[3][1]} the end"),
        rows[5],
    ]
    edge_cases = [
        (203, None),
        (204, " "),
        (None, "nameless"),
        (205, random_text(rng, 20_000)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows + duplicates + edge_cases),
        "score",
        "kept",
        "copy",
        "document",
        "ids",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)],
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = pin(stage(spark, docs, str(tmp_path)))
    id_counts = {
        name: Counter(collect_values(df, "doc_id")) for name, df in results.items()
    }
    assert id_counts["input"] - id_counts["toxicity"] == Counter(range(0, 200, 4))
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter([200, 2, 5, 203])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([202])
    assert (
        id_counts["mixing"].keys() <= id_counts["near_dedup"].keys()
        and max(id_counts["mixing"].values()) == 2
    )
    assert (
        Counter(collect_values(docs.filter("piece = 0"), "doc_id"))
        == id_counts["mixing"]
    )
    assert results["mixing"].columns == results["input"].columns
    assert_conflicting_columns_preserved(results["mixing"])


def test_pipeline_handles_empty_tables(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
