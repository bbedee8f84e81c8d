"""Validate the ML models against holdout labels and reference solutions."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.learning import jobs, segments, sql
from tallyhouse.models.views import LazyViews
from tallyhouse.reports import revenue
from tallyhouse.sources.feeds import TYPED_FEEDS
from tests.comparison import assert_same_rows, run_sql, values
from tests.feeds import day, create_df, write_feeds
from tests.test_reports_by_hand import make_monthly_usage_events

AUGUST_SCORES_SQL = f"({sql.MONTHS_WITH_NEXT_SCORE}) WHERE month = '2024-08-01'"
CHURN_LABELS_SQL = f"SELECT user_id, next_score < 80 AS churned FROM {AUGUST_SCORES_SQL} AND power_user_score >= 80"
CONVERSION_LABELS_SQL = f"SELECT user_id, next_score >= 80 AS converted FROM {AUGUST_SCORES_SQL} AND power_user_score < 80"


def compute_roc_auc(labels, probabilities):
    ranks = probabilities.rank()[labels]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize("feeds", ["large_feeds", "odd_feeds", "empty_feeds"])
@pytest.mark.parametrize(
    "job, outcomes_sql, least_area",
    [
        pytest.param(jobs.power_user_churn_model, CHURN_LABELS_SQL, 0.62, id="churn"),
        pytest.param(
            jobs.power_user_conversion_model,
            CONVERSION_LABELS_SQL,
            0.75,
            id="conversion",
        ),
    ],
)
def test_probabilities_predict_holdout_month_labels(
    spark, request, feeds, job, outcomes_sql, least_area
):
    input_dir = request.getfixturevalue(feeds)
    predictions = job(spark, input_dir).toArrow()
    assert_same_rows(predictions.select([0, 1]), run_sql(outcomes_sql, input_dir))
    labels = predictions[1].to_pandas()
    probabilities = predictions[2].to_pandas()
    assert probabilities.between(0, 1).all()
    if feeds == "large_feeds":
        assert compute_roc_auc(labels, probabilities) >= least_area
        assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.1)


@pytest.mark.parametrize(
    "job", [jobs.power_user_churn_model, jobs.power_user_conversion_model]
)
def test_future_data_does_not_leak_into_predictions(spark, small_feeds, tmp_path, job):
    for feed in TYPED_FEEDS:
        rows_before_cutoff = run_sql(
            f"FROM {feed.name} WHERE created < '2024-09-01'", small_feeds
        )
        pq.write_table(rows_before_cutoff, feed.path(str(tmp_path)))
    with_future, without_future = (
        job(spark, input_dir).toArrow().select([0, 2])
        for input_dir in (small_feeds, str(tmp_path))
    )
    assert len(without_future[1].unique()) > 1
    assert_same_rows(with_future, without_future)


@pytest.mark.parametrize("converts", [3, 0])
def test_model_fits_with_few_or_no_positive_examples(spark, tmp_path, converts):
    # Users with ten active days in January convert to power users; those with one do not.
    user_months = [
        (month, user, 10 * month) for month in (1, 2) for user in range(converts)
    ]
    user_months += [(1, user, 1) for user in range(10, 16)] + [(2, 20, 10), (2, 21, 1)]
    feeds = write_feeds(
        tmp_path,
        usage_events=[
            row for m in user_months for row in make_monthly_usage_events(*m)
        ],
    )
    predictions_df = jobs.power_user_conversion_model(spark, feeds, day("2024-03-31"))
    (_, high_usage_prob), (_, low_usage_prob) = values(
        predictions_df, "user_id", "conversion_probability"
    )
    assert 0 < low_usage_prob < 0.5
    assert (
        high_usage_prob > low_usage_prob + 0.1
        if converts
        else high_usage_prob == pytest.approx(low_usage_prob, abs=0.01)
    )


@pytest.mark.parametrize("feeds", ["small_feeds", "odd_feeds"])
def test_coefficients_match_numpy_least_squares(spark, request, feeds):
    input_dir = request.getfixturevalue(feeds)
    observations = run_sql(
        f"""SELECT 1, active_days, ln(1 + greatest(total_documents_processed, 0)),
            assistant_queries > 0, vault_queries > 0, workflow_queries > 0, had_low_rating,
            next_score
        FROM ({sql.MONTHS_WITH_NEXT_SCORE}) WHERE month < '2024-09-01'""",
        input_dir,
    )
    matrix = observations.to_pandas().to_numpy(float)
    fitted = jobs.power_score_drivers(spark, input_dir).toPandas()
    assert set(fitted.observations) == {len(matrix)}
    expected = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1], rcond=None)[0]
    np.testing.assert_allclose(fitted.coefficient, expected, rtol=1e-8)


def test_coefficients_are_null_without_observations(spark, empty_feeds):
    rows = jobs.power_score_drivers(spark, empty_feeds).collect()
    assert [(row.coefficient, row.observations) for row in rows] == [(None, 0)] * 7


@pytest.mark.parametrize("feeds", ["large_feeds", "small_feeds", "odd_feeds"])
def test_segments_are_compact_and_deterministic(spark, request, session_setting, feeds):
    input_dir = request.getfixturevalue(feeds)
    result = jobs.user_behavior_segments(spark, input_dir).toArrow()
    assert_same_rows(
        result.drop_columns("segment"), run_sql(sql.FEATURE_MIX, input_dir)
    )

    users = result.to_pandas()
    points = users[list(segments.SHARE_COLUMNS)]
    centroids = points.groupby(users.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()
    )

    session_setting("spark.sql.shuffle.partitions", "3")
    assert_same_rows(jobs.user_behavior_segments(spark, input_dir), result)


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, distinct_points):
    shares = [0.0, 1.0, 0.999, 0.5, 0.5001][:distinct_points]
    rows = [
        (user, share, 1 - share, 0.0)
        for user, share in enumerate(shares + shares[:1] * 500)
    ]
    schema = ", ".join(
        ["user_id int", *(f"{name} double" for name in segments.SHARE_COLUMNS)]
    )
    users = segments.assign(create_df(spark, schema, rows)).toPandas()
    assert users.segment.nunique() == len(
        users.drop(columns="user_id").drop_duplicates()
    )
    assert users.segment.nunique() == distinct_points


def test_value_forecast_is_accurate_in_backtest(spark, large_feeds):
    forecast_df = jobs.lifetime_value_forecast(
        spark, large_feeds, day("2024-05-31"), horizon=4
    )
    holdout_views = LazyViews(spark, large_feeds, day("2024-09-30"))
    actual_value_df = (
        revenue.monthly_user_value(
            holdout_views.events, holdout_views.dim_firm, holdout_views.run_date
        )
        .filter("month >= '2024-06-01'")
        .groupBy("user_id")
        .sum("value")
    )
    users = forecast_df.join(actual_value_df, "user_id", "left").toPandas().fillna(0)
    predicted = users.forecast_value_in_thousands
    actual = users["sum(value)"]
    baseline = 4 * users.monthly_value_in_thousands
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.15)
    assert predicted.rank().corr(actual.rank()) > 0.7
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


@pytest.mark.parametrize("feeds", ["odd_feeds", "empty_feeds"])
def test_value_forecast_covers_last_months_power_users(spark, request, feeds):
    input_dir = request.getfixturevalue(feeds)
    forecast = jobs.lifetime_value_forecast(spark, input_dir).toArrow()
    power_users_sql = f"""SELECT user_id FROM ({sql.MONTHS_WITH_NEXT_SCORE})
        WHERE month = '2024-09-01' AND power_user_score >= 80"""
    assert_same_rows(forecast.select(["user_id"]), run_sql(power_users_sql, input_dir))
    users = forecast.to_pandas()
    assert users.expected_power_months.between(0, 12).all()
    assert users.forecast_value_in_thousands.between(
        0, 12 * users.monthly_value_in_thousands
    ).all()
