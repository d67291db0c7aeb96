"""Engagement forecasts: return probability per person and first-week reach per post."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.times import DAY_SECONDS, days, seconds_between
from leadloom.leads.reactions import filter_not_null, aggregate_touchpoints
from leadloom.models import cross_fitting as fitting
from leadloom.operators.groups import with_group_aggregates
from leadloom.scratch import pin


def predict_return_probabilities(
    reactions: DataFrame, horizon_days: int = 14
) -> fitting.Predictions:
    """Predict the probability that each person reacts to another post within `horizon_days`.

    Labels come from the last `horizon_days` of exports. Features use only earlier exports to avoid leakage.
    """
    (last_export_date,) = reactions.agg(F.max("export_date")).first()
    cutoff = last_export_date and last_export_date - datetime.timedelta(
        days=horizon_days
    )
    age = F.col("age")
    in_feature_window = age >= 0
    people = (
        aggregate_touchpoints(
            reactions, age=F.datediff(F.lit(cutoff), F.min("export_date"))
        )
        .groupBy("profile_link")
        .agg(
            F.count_if(in_feature_window).alias("earlier_posts"),
            F.bool_or(~in_feature_window).alias("came_back"),
            F.count_if(in_feature_window & (age < horizon_days)).alias("recent_posts"),
            F.min(F.when(in_feature_window, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
        )
        .filter(F.col("earlier_posts") > 0)
        .withColumn("label", F.col("came_back").cast("double"))
    )
    numeric_features = [
        F.log("earlier_posts"),
        F.col("earlier_posts") == 1,
        F.log1p("recent_posts"),
        F.log1p(F.col("idle_days") / horizon_days),
        F.log1p(F.col("known_days") / horizon_days),
    ]
    examples = pin(fitting.with_features(people, numeric_features))
    if fitting.has_enough_labels(examples, classes=True):
        scored = fitting.cross_fit(
            examples, "profile_link", fitting.build_logistic_regression(penalty=0.001)
        )
    else:
        scored = fitting.with_null_prediction(examples)

    metrics = scored.agg(
        F.avg((F.col("estimate") - F.col("label")) ** 2).alias("mean_squared_error"),
        F.var_pop("label").alias("mean_squared_error_of_overall_share"),
    )
    predictions = scored.select(
        "profile_link",
        "earlier_posts",
        "came_back",
        F.col("estimate").alias("return_probability"),
    )
    return fitting.report_predictions(
        "return probabilities", predictions, metrics.first().asDict()
    )


def forecast_reach(reactions: DataFrame) -> fitting.Predictions:
    """Forecast how many people react to each post in its first week, based on its first 24 hours."""
    touchpoints = aggregate_touchpoints(
        filter_not_null(reactions, "scraped_at"), time=F.min("scraped_at")
    ).drop("profile_link")
    elapsed = seconds_between(F.col("start"), F.col("time"))
    hours = [1, 3, 6, 12, 18]
    is_week_complete = (
        F.col("start") + days(7) <= reactions.agg(F.max("scraped_at")).scalar()
    )
    day_reach = F.col("people_day_1")
    week_reach = F.col("people_week_1")
    posts = (
        with_group_aggregates(
            touchpoints, ["post_url"], drawn_from=reactions, start=F.min("time")
        )
        .groupBy("post_url", "start")
        .agg(
            F.count_if(elapsed < DAY_SECONDS).alias("people_day_1"),
            F.count_if(elapsed < 7 * DAY_SECONDS).alias("people_week_1"),
            *(
                F.count_if(elapsed < hour * 3600).alias(f"by_hour_{hour}")
                for hour in hours
            ),
        )
        .withColumn("people_week_1", F.when(is_week_complete, week_reach))
        .withColumn("label", F.log(week_reach / day_reach))
    )
    numeric_features = [
        F.log(day_reach),
        1 / day_reach,
        *(F.col(f"by_hour_{hour}") / day_reach for hour in hours),
    ]
    examples = pin(fitting.with_features(posts, numeric_features))
    if fitting.has_enough_labels(examples, classes=False):
        scored = fitting.cross_fit(examples, "post_url", fitting.linear(penalty=0.001))
    else:
        scored = fitting.with_null_prediction(examples)

    growth_factor = F.when(F.col("estimate") < 0, 1.0).otherwise(F.exp("estimate"))
    predictions = scored.select(
        "post_url", day_reach, week_reach, (day_reach * growth_factor).alias("forecast")
    )
    metrics = predictions.agg(
        _root_mean_squared_log_error(F.col("forecast"), week_reach).alias("log_error"),
        _root_mean_squared_log_error(day_reach, week_reach).alias("log_error_of_day_1"),
    )
    return fitting.report_predictions(
        "reach forecasts", predictions, metrics.first().asDict()
    )


def _root_mean_squared_log_error(predicted: Column, actual: Column) -> Column:
    return F.sqrt(F.avg(F.log(predicted / actual) ** 2))
