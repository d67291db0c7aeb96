"""Lead scoring: predict each CRM contact's win probability from their job title and reactions."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.crm import pages as crm
from leadloom.functions.text import extract_role, strip, extract_words
from leadloom.leads.reactions import filter_not_null
from leadloom.models import cross_fitting as fitting
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin
from leadloom.session import run_concurrently

TITLE_BUCKETS = 1024

# Reaction types and connection degrees. Each value's share of a person's reactions is a feature.
ENGAGEMENT_CATEGORIES = {
    "reaction_type": [
        "LIKE",
        "PRAISE",
        "EMPATHY",
        "INTEREST",
        "APPRECIATION",
        "ENTERTAINMENT",
    ],
    "degree": ["1ST", "2ND", "3RD"],
}


def train_lead_win_model(
    pages: DataFrame, reactions: DataFrame, model_path: str
) -> fitting.Predictions:
    """Predict `win_probability` for each current contact and save a model trained on all won and lost contacts.

    If either class has too few examples, no model is saved and the probabilities are null. `model_path` must not exist.
    """
    examples = pin(build_contact_features(pages, reactions))
    if not fitting.has_enough_labels(examples, classes=True):
        return fitting.report_predictions(
            "lead scores",
            _select_score_columns(fitting.with_null_prediction(examples)),
            {"area_under_roc": None},
        )

    estimator = fitting.build_logistic_regression(penalty=0.03)
    is_labeled = F.col("label").isNotNull()
    scored, _ = run_concurrently(
        pages.sparkSession,
        lambda: fitting.cross_fit(examples, "vid", estimator),
        lambda: fitting.fit(estimator, examples.filter(is_labeled)).save(model_path),
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="estimate").evaluate(
        scored.filter(is_labeled)
    )
    return fitting.report_predictions(
        "lead scores", _select_score_columns(scored), {"area_under_roc": auc}
    )


def score_contacts(
    pages: DataFrame, reactions: DataFrame, model_path: str
) -> DataFrame:
    """Score the current contacts with a model saved by `train_lead_win_model`."""
    return _select_score_columns(
        fitting.with_prediction(
            LogisticRegressionModel.load(model_path),
            build_contact_features(pages, reactions),
        )
    )


def build_contact_features(pages: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return `vid`, `label` and `features` per current contact. Features exclude fields set by the sales team."""
    stage = F.col("lead_stage")
    contacts = crm.current_contacts(
        pages, [crm.LINK_PROPERTY, "jobtitle", "lead_stage"]
    ).select(
        "vid",
        F.when(stage == crm.WON, 1.0).when(stage == crm.LOST, 0.0).alias("label"),
        strip(crm.LINK_PROPERTY).alias("profile_link"),
        F.array_distinct(extract_words(extract_role("jobtitle"))).alias("title_words"),
    )
    category_shares = {
        f"{name}_{value}": F.avg((F.upper(name) == value).cast("double"))
        for name, values in ENGAGEMENT_CATEGORIES.items()
        for value in values
    }
    activity = (
        filter_not_null(reactions, "profile_link")
        .groupBy("profile_link")
        .agg(
            F.count("*").alias("reactions"),
            *(share.alias(name) for name, share in category_shares.items()),
        )
    )
    enriched_contacts = skew_join(pin(contacts), activity, ["profile_link"])
    encoded_contacts = HashingTF(
        inputCol="title_words", outputCol="title", numFeatures=TITLE_BUCKETS
    ).transform(enriched_contacts)
    numeric_features = [F.log1p("reactions"), *map(F.col, category_shares)]
    return fitting.with_features(encoded_contacts, numeric_features, "title").select(
        "vid", "label", "features"
    )


def _select_score_columns(scored: DataFrame) -> DataFrame:
    return scored.select(
        "vid",
        (F.col("label") == 1).alias("is_won"),
        F.col("estimate").alias("win_probability"),
    )
