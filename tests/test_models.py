"""Model tests: holdout accuracy on the sample data, and behaviour on small edge-case inputs."""

import json
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.models import (
    cross_fitting,
    forecasts,
    lead_scores,
    personas,
    recommendations,
    revenue,
)
from leadloom.sources.datasets import load, load_tables
from tests.support import (
    connect_duckdb,
    make_crm_entry,
    make_df,
    at_hour,
    make_crm_page,
    pages,
    reactions,
    collect_rows,
    make_touch,
    collect_values,
    at_week,
)


@pytest.fixture(scope="module")
def export(spark, medium_sample):
    return load(spark, medium_sample, "engagements")


@pytest.fixture(scope="module")
def exact(medium_sample):
    connection = connect_duckdb(medium_sample)
    connection.execute("""
        CREATE VIEW touches AS
        SELECT profile_link, post_url, min(row_seq) AS place, min(export_date) AS day, min(scraped_at) AS time
        FROM engagements
        WHERE profile_link || post_url IS NOT NULL AND company_name IS NULL AND company_url IS NULL GROUP BY ALL
    """)
    return lambda statement: connection.execute(statement).fetchall()


def root_mean_square(values):
    return math.sqrt(statistics.fmean(value**2 for value in values))


def test_lead_scores_rank_won_above_lost_and_correlate_with_saved_model(
    spark, medium_sample, tmp_path
):
    inputs = load_tables(spark, medium_sample, "crm_pages", "engagements")
    result = lead_scores.train_lead_win_model(*inputs, str(tmp_path / "model"))
    rows = result.rows.collect()
    assert all(0 <= row.win_probability <= 1 for row in rows)
    won_scores, lost_scores = (
        [row.win_probability for row in rows if row.is_won is outcome]
        for outcome in (True, False)
    )
    auc = statistics.fmean(
        (won > lost) + (won == lost) / 2 for won in won_scores for lost in lost_scores
    )
    assert auc >= 0.6 and result.quality["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )

    rescored = dict(
        lead_scores.score_contacts(*inputs, str(tmp_path / "model"))
        .drop("is_won")
        .collect()
    )
    assert len(rescored) == len(rows)
    assert (
        statistics.correlation(
            [row.win_probability for row in rows], [rescored[row.vid] for row in rows]
        )
        > 0.8
    )


def test_contact_label_does_not_leak_into_its_own_score(spark, tmp_path):
    def train_and_score(first_stage):
        stages = [first_stage, *["won", "lost"] * 12, "new", None]
        contacts = [
            make_crm_entry(vid, lead_stage=stage, jobtitle=[None, "Chief"][vid % 2])
            for vid, stage in enumerate(stages)
        ]
        inputs = pages(spark, [make_crm_page(*contacts)]), reactions(spark, [])
        result = lead_scores.train_lead_win_model(*inputs, str(tmp_path / first_stage))
        return [
            score for _, score in collect_rows(result.rows, "vid", "win_probability")
        ]

    scores_if_won = train_and_score("won")
    scores_if_lost = train_and_score("lost")
    assert scores_if_won[0] == pytest.approx(scores_if_lost[0], abs=1e-9)
    assert None not in scores_if_won and scores_if_won != pytest.approx(
        scores_if_lost, abs=1e-3
    )


def test_insufficient_labels_produce_null_predictions(spark, tmp_path):
    contacts = [
        make_crm_entry(vid, lead_stage="won" if vid < 9 else "lost")
        for vid in range(30)
    ]
    result = lead_scores.train_lead_win_model(
        pages(spark, [make_crm_page(*contacts)]),
        reactions(spark, []),
        str(tmp_path / "model"),
    )
    assert collect_values(result.rows, "win_probability") == [None] * 30

    later_touch = make_touch("a", "q", scraped_at=at_hour(400), export_date=at_week(2))
    engagements_df = reactions(
        spark, [make_touch("a", "p", scraped_at=at_hour(0)), later_touch]
    )
    assert collect_rows(
        forecasts.predict_return_probabilities(engagements_df).rows
    ) == [("a", 1, True, None)]
    assert collect_rows(forecasts.forecast_reach(engagements_df).rows) == [
        ("p", 1, 1, None),
        ("q", 1, None, None),
    ]


def test_return_probabilities_outperform_base_rate(export, exact):
    rows = collect_rows(forecasts.predict_return_probabilities(export).rows)
    assert [row[:3] for row in rows] == exact("""
        SELECT profile_link, count(*) FILTER (day <= cutoff) AS earlier, bool_or(day > cutoff)
        FROM touches, (SELECT max(export_date) - 14 AS cutoff FROM engagements)
        GROUP BY ALL HAVING earlier > 0 ORDER BY ALL
    """)
    brier_score = statistics.fmean(
        (probability - returned) ** 2 for _, _, returned, probability in rows
    )
    assert brier_score <= 0.92 * statistics.pvariance([float(row[2]) for row in rows])


def test_reach_forecasts_outperform_first_day_baseline(export, exact):
    rows = collect_rows(forecasts.forecast_reach(export).rows)
    assert [row[:3] for row in rows] == exact("""
        SELECT post_url, count(*) FILTER (time < start + INTERVAL 1 DAY),
            if(start + INTERVAL 7 DAY <= (SELECT max(scraped_at) FROM engagements),
                count(*) FILTER (time < start + INTERVAL 7 DAY), NULL)
        FROM (SELECT *, min(time) OVER (PARTITION BY post_url) AS start FROM touches WHERE time IS NOT NULL)
        GROUP BY post_url, start ORDER BY post_url
    """)
    assert all(forecast >= first_day_reach for _, first_day_reach, _, forecast in rows)
    labeled_rows = [row[1:] for row in rows if row[2] is not None]
    log_rmse = root_mean_square(
        math.log(forecast / actual) for _, actual, forecast in labeled_rows
    )
    assert log_rmse <= 0.7 * root_mean_square(
        math.log(first_day_reach / actual)
        for first_day_reach, actual, _ in labeled_rows
    )


def test_revenue_estimates_outperform_mean_baseline(spark, medium_sample):
    rows = revenue.impute_annual_revenue(
        load(spark, medium_sample, "org_profiles")
    ).rows.collect()
    assert all(row.estimated_revenue > 0 for row in rows)
    labeled_rows = [row[1:] for row in rows if row.annual_revenue is not None]
    log_rmse = root_mean_square(
        math.log(estimate / actual) for actual, estimate in labeled_rows
    )
    assert log_rmse <= 0.8 * statistics.pstdev(
        math.log(actual) for actual, _ in labeled_rows
    )


def test_revenue_imputation_handles_missing_and_invalid_fields(spark):
    organizations = [{"annual_revenue": 500}] * 12 + [
        {},
        {"annual_revenue": 0, "estimated_num_employees": -3},
    ]
    organizations.append(
        {"annual_revenue": "a lot", "total_funding": 1e300, "industry": 7}
    )
    rows = [
        (f"d{i}", at_hour(0), json.dumps({"organization": body}))
        for i, body in enumerate(organizations)
    ]
    result_df = revenue.impute_annual_revenue(
        make_df(spark, schemas.ORG_PROFILES, rows)
    ).rows
    assert collect_values(result_df, "annual_revenue") == [500] * 12 + [None] * 3
    assert collect_values(result_df, "estimated_revenue") == pytest.approx([500] * 15)


def test_recommendations_outperform_popularity_baseline_on_holdout(export, exact):
    train_posts = defaultdict(list)
    for person, post in exact(
        "SELECT profile_link, post_url FROM touches ORDER BY place"
    ):
        train_posts[person].append(post)
    holdout = {
        person: posts.pop() for person, posts in train_posts.items() if len(posts) >= 3
    }
    counts = Counter(post for posts in train_posts.values() for post in posts)
    popular_posts = sorted(counts, key=lambda post: (-counts[post], post))

    result = recommendations.recommend_with_holdout(export)
    recommended = defaultdict(dict)
    for person, rank, post in result.rows.collect():
        recommended[person][post] = rank
    assert recommended.keys() == train_posts.keys()
    for person, posts in recommended.items():
        assert sorted(posts.values()) == [1, 2, 3, 4, 5]
        assert all(post in counts and post not in train_posts[person] for post in posts)

    hits = sum(post in recommended[person] for person, post in holdout.items())
    baseline_posts = {
        person: [post for post in popular_posts if post not in train_posts[person]][:5]
        for person in holdout
    }
    baseline_hits = sum(
        post in baseline_posts[person] for person, post in holdout.items()
    )
    assert hits >= 1.5 * baseline_hits and result.quality["hit_share"] == pytest.approx(
        hits / len(holdout)
    )


def test_returns_fewer_recommendations_when_candidates_are_exhausted(
    spark, large_data_plans
):
    active_user_touches = [make_touch("keen", f"p{i:02d}") for i in range(12)]
    result = recommendations.recommend_with_holdout(
        reactions(
            spark, [*active_user_touches, make_touch("b", "p00"), make_touch("b", "q")]
        )
    )
    assert collect_rows(result.rows) == [
        *(("b", rank, f"p{rank:02d}") for rank in range(1, 6)),
        ("keen", 1, "q"),
    ]


def test_recommend_without_holdout_excludes_engaged_posts(spark):
    engagements_df = reactions(
        spark,
        [
            *(make_touch("a", post) for post in "pqr"),
            make_touch("b", "s"),
            make_touch("b", "p"),
        ],
    )
    assert collect_rows(recommendations.recommend(engagements_df, count=1)) == [
        ("a", 1, "s"),
        ("b", 1, "q"),
    ]


def test_personas_cluster_by_job_title_not_employer(spark):
    job_counts = {
        "Data Engineer": 12,
        "Senior Data Engineer": 8,
        "Sales Manager": 7,
        "Sales Manager | travel": 3,
    }
    rows = [
        make_touch(
            f"{job}{i}",
            "p",
            occupation=job.replace("Manager", f"Manager at Firm{i % 2}"),
        )
        for job, count in job_counts.items()
        for i in range(count)
    ]
    rows += [
        make_touch("silent", "p"),
        make_touch("dashes", "p", occupation="--"),
        make_touch("Data Engineer0", "q", occupation="--"),
    ]
    result_df = personas.build_occupation_personas(
        reactions(spark, rows), sizes=[2]
    ).rows
    assert collect_rows(
        result_df.groupBy("persona", "label", "typical_title", "people").count()
    ) == [
        (1, "data, engineer, senior", "Data Engineer", 20, 20),
        (2, "manager, sales, travel", "Sales Manager", 10, 10),
        (None, None, None, None, 2),
    ]


def test_personas_recover_ten_synthetic_job_families(spark):
    rng = random.Random(1)
    job_families = "Sales Engineering Design Legal Finance Logistics Nursing Security Research Catering".split()
    title_templates = [
        "{} Manager",
        "Head of {}",
        "Senior {} Analyst",
        "{} Consultant at Some Firm",
    ]

    def make_headline(family, i):
        interests = rng.sample(
            "travel audits pricing hiring tooling branding".split(), 2
        )
        noise_tokens = [f"w{rng.randrange(3000)}" for _ in range(800 * (i % 10 == 0))]
        return f"{rng.choice(title_templates).format(family)} | {' '.join(interests + noise_tokens)}"

    rows = [
        make_touch(f"{family}-{i}", "p", occupation=make_headline(family, i))
        for size, family in enumerate(job_families, 2)
        for i in range(15 * size)
    ]
    result = personas.build_occupation_personas(reactions(spark, rows))
    actual = {
        (row.profile_link.split("-")[0], row.persona, row.label.split(",")[0])
        for row in result.rows.collect()
    }
    assert actual == {
        (family, 10 - i, family.lower()) for i, family in enumerate(job_families)
    }
    assert result.quality["silhouette"] > 0.8


def test_transition_rules_include_most_popular_source_post(spark):
    next_posts = [*(f"niche{i}" for i in range(100)), "sequel", "sequel"]
    rows = [
        make_touch(f"u{i}", post)
        for i, next_post in enumerate(next_posts)
        for post in ("viral", next_post)
    ]
    rows += [
        *(make_touch(f"v{i}", "popular") for i in range(9)),
        make_touch("newcomer", "viral"),
    ]
    recommendations_df = recommendations.recommend(reactions(spark, rows), count=1)
    assert collect_values(
        recommendations_df.filter("profile_link = 'newcomer'"), "post_url"
    ) == ["sequel"]


def test_fit_logs_non_convergence(spark, caplog):
    df = spark.range(100).withColumn(
        "label", (F.col("id") % 7 + F.col("id") > 50).cast("double")
    )
    train_df = cross_fitting.with_features(df, [F.col("id"), F.col("id") % 7]).coalesce(
        1
    )
    assert (
        cross_fitting.fit(
            cross_fitting.build_logistic_regression(1e-6), train_df
        ).summary.totalIterations
        > 12
    )
    assert "converge" not in caplog.text
    cross_fitting.fit(
        cross_fitting.build_logistic_regression(1e-6).setMaxIter(2), train_df
    )
    assert "did not converge" in caplog.text
