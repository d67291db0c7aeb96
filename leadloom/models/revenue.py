"""Impute annual revenue missing from the organization directory."""

import sys

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.enrichment.organizations import known_organizations
from leadloom.models import cross_fitting as fitting
from leadloom.scratch import pin

CATEGORICAL_COLUMNS = ["industry", "latest_funding_stage"]
CATEGORY_BUCKETS = 128


def impute_annual_revenue(profiles: DataFrame) -> fitting.Predictions:
    """Predict `estimated_revenue` for every organization with a log-linear model of headcount, funding and industry."""
    organizations = (
        known_organizations(
            profiles,
            ["annual_revenue", "employees", "total_funding", *CATEGORICAL_COLUMNS],
        )
        .withColumn(
            "annual_revenue",
            F.when(F.col("annual_revenue") > 0, F.col("annual_revenue")),
        )
        .withColumn("label", _safe_log("annual_revenue"))
    )
    log_employees = _safe_log("employees")
    log_funding = _safe_log("total_funding")
    # Funding is more predictive of revenue when headcount is missing, so add an interaction term for that case.
    numeric_features = [
        log_employees,
        log_employees.isNull(),
        log_funding,
        log_funding.isNull(),
    ]
    numeric_features += [
        F.when(log_employees.isNull(), log_funding),
        log_employees.isNull() & log_funding.isNull(),
    ]
    hasher = FeatureHasher(
        inputCols=CATEGORICAL_COLUMNS,
        outputCol="categories",
        numFeatures=CATEGORY_BUCKETS,
    )
    examples = pin(
        fitting.with_features(
            hasher.transform(organizations), numeric_features, "categories"
        )
    )
    if fitting.has_enough_labels(examples, classes=False):
        scored = fitting.cross_fit(examples, "domain", fitting.linear(penalty=0.001))
    else:
        scored = fitting.with_null_prediction(examples)

    metrics = scored.agg(
        F.sqrt(F.avg((F.col("estimate") - F.col("label")) ** 2)).alias("log_error"),
        F.stddev_pop("label").alias("log_error_of_mean"),
    )
    predictions = scored.select(
        "domain", "annual_revenue", F.exp("estimate").alias("estimated_revenue")
    )
    return fitting.report_predictions(
        "revenue estimates", predictions, metrics.first().asDict()
    )


def _safe_log(column: str) -> Column:
    """Return the natural log of `column`, or null unless the value is positive and finite."""
    return F.when(F.col(column) <= sys.float_info.max, F.log(column))
