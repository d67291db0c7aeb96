"""Language identification that assigns each text the language whose model compresses it best."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from leadloom.llm.texts import iter_chunks, apply_text_udf, prepare_workers
from leadloom.scratch import pin, checkpoint_and_count

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Each task merges and flushes its partial counts once it has buffered this many rows.
COUNTS_PER_MERGE = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (rows) under each language (columns)."""
        ngrams, offsets = extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy().astype(np.int64)
        codes = encoded.indices.to_numpy().astype(np.intp)
        # Binary searches are several times faster for sorted keys.
        sort_order = np.argsort(distinct)
        costs = np.empty(len(distinct))
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        lengths = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            costs[sort_order] = tree.bits(distinct[sort_order])
            lengths[nonempty_rows, column] = np.add.reduceat(
                costs.take(codes), offsets[nonempty_rows]
            )
        return lengths

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (`lang_pred`) and its `score` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.trees:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            lengths = self.code_lengths(texts)[has_letter]
            labels[has_letter] = np.array(list(self.trees), object)[
                lengths.argmin(axis=1)
            ]
            scores[has_letter] = 1 / np.exp2(
                lengths.min(axis=1, keepdims=True) - lengths
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    training_docs: DataFrame, order: int = 3, grams_per_order: int = 200_000
) -> LanguageModel:
    """Fit a model with contexts of up to `order` bytes on all rows with non-null `text` and `lang`.

    Duplicate rows are all counted. Each language's tree keeps only the n-grams whose count is at least
    1 / `grams_per_order` of that language's byte count. It is therefore deep only where the data supports it, and has
    at most `grams_per_order` n-grams per order regardless of corpus size.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    prepare_workers(training_docs.sparkSession)
    texts = (
        training_docs.select("lang", "text")
        .dropna()
        .withColumn("text", F.make_valid_utf8("text"))
    )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, count long"
    )
    max_order_counts = pin(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals, language_count = checkpoint_and_count(
        max_order_counts.groupBy("lang").agg(F.sum("count").alias("total"))
    )
    if language_count > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {language_count} different values, so it cannot be a column of languages"
        )

    suffixes = F.array(
        *(
            F.col("gram").bitwiseAND((1 << 8 * length) - 1)
            for length in range(1, order + 2)
        )
    )
    ngrams = (
        max_order_counts.select(
            "lang", F.posexplode(suffixes).alias("order", "gram"), "count"
        )
        .groupBy("lang", "order", "gram")
        .agg(F.sum("count").alias("count"))
        .join(F.broadcast(totals), "lang")
        .where(F.col("count") >= F.col("total") / grams_per_order)
    )
    ngrams_pdf = ngrams.drop("total").toArrow().to_pandas().sort_values("gram")
    trees = {
        lang: ContextTree(
            [
                (level["gram"].to_numpy(), level["count"].to_numpy())
                for _, level in rows.groupby("order")
            ]
        )
        for lang, rows in ngrams_pdf.groupby("lang")
    }
    return LanguageModel(order, trees)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, its probability under a uniform prior, based only on each row's full text.

    Ties are broken by language name. Null texts and texts without letters get `und` and 0, as do all texts if the
    model has no languages. Duplicate rows are preserved, and empty input gives empty output. Existing `lang_pred` and
    `score` columns are overwritten; other columns pass through.
    """
    prediction = apply_text_udf(
        docs, model.identify, "struct<lang_pred string, score double>"
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    partial_counts = []
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                ngrams, counts = np.unique(
                    extract_ngrams(chunk, order)[0], return_counts=True
                )
                columns = {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams.astype(np.int64),
                    "count": counts,
                }
                partial_counts.append(pa.table(columns))
        if sum(map(len, partial_counts)) >= COUNTS_PER_MERGE:
            yield from _merge_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from _merge_counts(partial_counts)


def _merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(partial_counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"}).to_batches()
