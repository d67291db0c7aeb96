"""URL filtering: fixed rules first, then logistic regression on hashed character n-grams of host and path.

Features, loss, gradient and scores are all column expressions. Only the `BUCKETS` weights are held on the driver.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.quasi_newton import minimise
from leadloom.scratch import checkpoint_and_count

BUCKETS = 1 << 14
NGRAM_LENGTHS = (3, 4, 5)
EXAMPLES_PER_TASK = 5000
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path in one, as in `example.org/es/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket, followed by the bias."""

    weights: Sequence[float]

    def margin(self, features: Column) -> Column:
        """Return the log odds that a URL with these features should be blocked."""

        def dot_product(weights: Column) -> Column:
            return F.aggregate(
                features,
                F.lit(0.0),
                lambda acc, feature: acc
                + weights[feature["bucket"]] * feature["value"],
            )

        # Pass the weights as one JSON literal, which needs a single JVM call and is constant-folded by the optimizer.
        return F.transform(
            F.from_json(
                F.lit(json.dumps([list(self.weights)])), "array<array<double>>"
            ),
            dot_product,
        )[0]


def parse_host_and_path(url: Column | str) -> dict[str, Column]:
    """Extract the lowercased host and the path after the first `://`, excluding the query and fragment.

    Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return {"host": F.translate(host, UPPER_CASE, UPPER_CASE.lower()), "path": path}


def fit_url_model(
    labelled: DataFrame, penalty: float = 1e-3, tolerance: float = 1e-4
) -> UrlModel:
    """Fit a model by minimizing mean log loss plus an L2 `penalty` over all rows with a `url` and a boolean `blocked`.

    Rows are not deduplicated. Empty input gives all-zero weights, so the model blocks nothing.
    """
    parsed = (
        labelled.select("url", "blocked")
        .dropna()
        .withColumns(parse_host_and_path("url"))
    )
    examples, num_examples = checkpoint_and_count(
        parsed.select(
            _hashed_features().alias("terms"),
            F.col("blocked").cast("int").alias("label"),
        )
    )
    examples = examples.coalesce(num_examples // EXAMPLES_PER_TASK + 1)
    margin, label = F.col("margin"), F.col("label")
    loss = (
        F.greatest(margin, F.lit(0)) + F.log1p(F.exp(-F.abs(margin))) - margin * label
    )

    def loss_and_gradient(weights: Sequence[float]) -> tuple[float, list[float]]:
        scored = examples.withColumn("margin", UrlModel(weights).margin(F.col("terms")))
        residuals = scored.select(
            "terms", loss.alias("loss"), (_sigmoid(margin) - label).alias("error")
        )
        by_bucket = residuals.select(F.inline("terms"), "loss", "error").groupBy(
            "bucket"
        )
        total_loss = penalty / 2 * sum(weight * weight for weight in weights)
        gradient = [penalty * weight for weight in weights]
        for bucket, gradient_sum, loss_sum in by_bucket.agg(
            F.sum(F.col("error") * F.col("value")), F.sum("loss")
        ).collect():
            gradient[bucket] += gradient_sum / num_examples
            # Every example has the bias term exactly once, so that bucket sums the loss over all examples.
            total_loss += loss_sum / num_examples if bucket == BUCKETS else 0
        return total_loss, gradient

    return UrlModel(minimise(loss_and_gradient, BUCKETS + 1, tolerance))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_score` columns derived from `url`, without a shuffle.

    The longest matching rule sets the verdict, with ties going to the first one listed. If none matches, `rule` is
    null and the URL is blocked if its score exceeds `threshold`. A null or malformed URL is scored as an empty host
    and path. Duplicate rows are retained, and empty input gives empty output. Existing columns with any of the five
    output names are overwritten; all others pass through.
    """
    rule_name = rule_verdict = F.lit(None).cast("string")
    if rules:
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
        conditions = [
            (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
        ]
        rule_name = F.coalesce(
            *(F.when(matches, rule.name) for matches, rule in conditions)
        )
        rule_verdict = F.coalesce(
            *(F.when(matches, rule.verdict) for matches, rule in conditions)
        )
    scored = pages.withColumns(parse_host_and_path("url")).withColumn(
        "block_score", _sigmoid(model.margin(_hashed_features()))
    )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return scored.withColumns(
        {"rule": rule_name, "verdict": F.coalesce(rule_verdict, model_verdict)}
    )


def _hashed_features() -> Column:
    """Build sparse (`bucket`, `value`) features from the `host` and `path` columns.

    Each n-gram group is L2-normalized separately so that a long path does not outweigh the host.
    """

    def hash_ngrams(col_name: str, length: int) -> Column:
        padded = F.concat(F.lit("^"), F.col(col_name), F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return F.array_distinct(
            F.transform(
                ngrams,
                lambda ngram: F.pmod(F.hash(F.lit(col_name), ngram), F.lit(BUCKETS)),
            )
        )

    def to_unit_vector(buckets: Column) -> Column:
        value = (1 / F.sqrt(F.size(buckets))).alias("value")
        return F.transform(
            buckets, lambda bucket: F.struct(bucket.alias("bucket"), value)
        )

    bias = F.array(F.lit(BUCKETS))
    groups = F.array(
        bias,
        *(
            hash_ngrams(col_name, length)
            for col_name in ("host", "path")
            for length in NGRAM_LENGTHS
        ),
    )
    return F.flatten(F.transform(groups, to_unit_vector))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
