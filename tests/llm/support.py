"""Helpers for building small test corpora. All texts, words and addresses are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "the an in on re ed th ing ly ou sh".split(),
    "bb": "sch ung keit ä ö ver ge ß ein ie pf".split(),
    "cc": "ка ми то ра ны ще ль во".split(),
}


def random_text(rng, num_words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_texts():
    """Return null, empty, whitespace-only, very short, special-character and very long texts."""
    long_text = random_text(random.Random(0), 220_000)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "12 !?",
        "\x00 🌱\u00a0İ e\u0301 `",
        "y" * 30_000,
        long_text,
    ]


def make_corpus(spark, texts):
    """Build a documents DataFrame with `doc_id` starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df, *extra_names):
    """Add columns that collide with an operator's internal columns or are hard to reference, hash or compare."""
    conflicting_cols = [
        F.lit("mine").alias(name)
        for name in ("row", "key", "_key_hash", "_salt", "a.b", *extra_names)
    ]
    return df.select(
        "*", *conflicting_cols, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def assert_conflicting_columns_preserved(df):
    assert {
        tuple(row)
        for row in df.select(
            "row", "key", "_key_hash", "_salt", "`a.b`", "tags.k"
        ).collect()
    } == {(*["mine"] * 5, 1)}
