"""Scoring, forecasting and clustering queries. Each model's holdout metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.models import forecasts, lead_scores, personas, recommendations, revenue
from leadloom.scratch import new_scratch_path
from leadloom.sources.datasets import load, load_tables


def lead_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the win probability of each CRM contact."""
    pages, reactions = load_tables(spark, data_dir, "crm_pages", "engagements")
    return lead_scores.train_lead_win_model(
        pages, reactions, new_scratch_path(spark, "lead-model")
    ).rows


def return_engagement_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each known person reacts to another post within two weeks."""
    return forecasts.predict_return_probabilities(
        load(spark, data_dir, "engagements")
    ).rows


def post_reach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each post's first-week reach from its first day of activity."""
    return forecasts.forecast_reach(load(spark, data_dir, "engagements")).rows


def impute_annual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each organization's annual revenue from its other attributes."""
    return revenue.impute_annual_revenue(load(spark, data_dir, "org_profiles")).rows


def recommend_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five posts per person, holding out the last touchpoints from training."""
    return recommendations.recommend_with_holdout(
        load(spark, data_dir, "engagements")
    ).rows


def occupation_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's buyer persona and its description."""
    return personas.build_occupation_personas(load(spark, data_dir, "engagements")).rows
