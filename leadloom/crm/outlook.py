"""Win and loss probabilities per sales stage, estimated from stage transitions between snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.crm.history import stage_observations
from leadloom.crm.pages import LOST, WON
from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin, release_checkpoints

OUTCOMES = {"win_probability": WON, "loss_probability": LOST}


def stage_win_probability(pages: DataFrame, steps: int = 12) -> DataFrame:
    """Return each sales stage's transition count (`moves`) and win and loss probabilities after `steps` snapshots.

    Transitions form a Markov chain. 'won', 'lost' and stages with no observed outgoing transition are absorbing states.
    """
    stage = F.col("lead_stage")
    next_stage = F.lead(stage).over(Window.partitionBy("vid").orderBy("snapshot_date"))
    transitions = stage_observations(pages).withColumn("next_stage", next_stage)
    counts = pin(
        transitions.groupBy(stage, "next_stage").agg(
            F.count("next_stage").alias("count")
        )
    )
    counts = with_group_aggregates(counts, ["lead_stage"], moves=F.sum("count"))

    is_absorbing = stage.isin(WON, LOST) | (F.col("moves") == 0)
    non_absorbing = counts.filter(~is_absorbing & (F.col("count") > 0)).withColumn(
        "share", F.col("count") / F.col("moves")
    )
    absorbing = counts.filter(is_absorbing).select(
        stage, "moves", stage.alias("next_stage"), F.lit(1.0).alias("share")
    )
    transition_matrix = non_absorbing.drop("count").unionByName(absorbing.distinct())
    return _propagate_probabilities(pin(transition_matrix), steps)


def _propagate_probabilities(transition_matrix: DataFrame, steps: int) -> DataFrame:
    initial_values = {
        name: (F.col("lead_stage") == final_stage).cast("double")
        for name, final_stage in OUTCOMES.items()
    }
    probabilities = (
        transition_matrix.select("lead_stage", "moves")
        .distinct()
        .withColumns(initial_values)
    )
    weighted_sums = [
        F.sum(F.col("share") * F.col(name)).alias(name) for name in OUTCOMES
    ]
    for _ in range(steps):
        next_stage_probs = probabilities.select(
            F.col("lead_stage").alias("next_stage"), *OUTCOMES
        )
        updated = pin(
            skew_join(transition_matrix, next_stage_probs, ["next_stage"])
            .groupBy("lead_stage", "moves")
            .agg(*weighted_sums)
        )
        release_checkpoints(probabilities)
        probabilities = updated
    return probabilities
