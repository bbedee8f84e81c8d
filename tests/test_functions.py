"""Tests for label and score threshold boundaries, exact arithmetic and date helpers."""

import math
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import arithmetic, dates, labels, scoring
from tests.feeds import day, create_df, time


def assert_function_cases(spark, schema, function, cases):
    """Assert that `function` returns the expected result for each `(*args, expected)` case."""
    input_df = create_df(spark, schema, [case[:-1] for case in cases])
    results = input_df.select(*input_df.columns, function(*input_df.columns)).collect()
    assert [tuple(row) for row in results] == list(cases)


@pytest.mark.parametrize(
    "scale, edges",
    [
        (
            labels.QUALITY_LEVEL,
            {
                "Needs Improvement": (None, 2.49),
                "Average Quality": (2.5, 3.49),
                "Good Quality": (3.5, 4.49),
                "High Quality": (4.5, 5),
            },
        ),
        (
            labels.POWER_TIER,
            {
                "Inactive User": (None, 0, 19),
                "Low Value User": (20, 39),
                "Medium Value User": (40, 59),
                "High Value User": (60, 79),
                "Power User": (80, 100),
            },
        ),
        (
            labels.TENURE_BAND,
            {
                "0-1 months": (-1, 1),
                "1-3 months": (2, 3),
                "3-6 months": (4, 6),
                "6-12 months": (7, 12),
                "12+ months": (13, None),
            },
        ),
        (
            labels.FIRM_MATURITY,
            {
                "New Firm": (0, 30),
                "Early Stage": (31, 90),
                "Growing": (91, 180),
                "Established": (181, 365),
                "Mature": (366, None),
            },
        ),
        (
            labels.FIRM_SIZE,
            {
                "Boutique Firm": (None, -1, 24),
                "Small Firm": (25, 99),
                "Medium Firm": (100, 499),
                "Large Firm": (500,),
            },
        ),
        (
            labels.ARR_TIER,
            {
                "Entry Level": (None, 99),
                "Standard Value": (100, 499),
                "Medium Value": (500, 999),
                "High Value": (1000,),
            },
        ),
        (
            labels.ADOPTION_LEVEL,
            {
                "Very Low Adoption": (None, 0.199),
                "Low Adoption": (1 / 5, 0.399),
                "Moderate Adoption": (2 / 5, 0.599),
                "Good Adoption": (3 / 5, 0.799),
                "High Adoption": (4 / 5, 3),
            },
        ),
        (
            labels.USAGE_VOLUME,
            {
                "Minimal Usage": (None, 999),
                "Low Volume": (1000, 4999),
                "Medium Volume": (5000, 9999),
                "High Volume": (10000,),
            },
        ),
        (
            labels.GROWTH_TREND,
            {
                "Critical Decline": (-100, -20.01),
                "Declining": (-20, -5.01),
                "Stable": (-5, 4.99),
                "Growing": (5, 19.99),
                "Strong Growth": (20,),
            },
        ),
    ],
)
def test_scale_boundaries(spark, scale, edges):
    assert_function_cases(
        spark,
        "value double",
        scale.label,
        [(v, label) for label in edges for v in edges[label]],
    )


def test_engagement_level_requires_both_queries_and_days(spark):
    boundaries = {
        "High Frequency User": [(20, 15)],
        "Mid Frequency User": [(19, 15), (20, 14), (10, 8)],
        "Low Frequency User": [(9, 8), (10, 7), (5, 3)],
        "Occasional User": [(4, 3), (500, 2), (1, 1), (1, None)],
        "Inactive User": [(0, 0), (None, 20)],
    }
    cases = [(*pair, label) for label in boundaries for pair in boundaries[label]]
    assert_function_cases(
        spark, "queries int, days int", labels.ENGAGEMENT_LEVEL.label, cases
    )


def test_firm_health_requires_both_feedback_and_usage(spark):
    boundaries = {
        "Excellent Health": [(4.5, 10)],
        "Good Health": [(4.49, 10), (5, 9.99), (4, 5)],
        "Fair Health": [(3.99, 5), (5, 4.99), (3.5, 2)],
        "Needs Attention": [(3.49, 2), (5, 1.99), (3, 0), (5, None)],
        "Critical Issues": [(2.99, 100), (None, 100)],
    }
    cases = [(*pair, label) for label in boundaries for pair in boundaries[label]]
    assert_function_cases(
        spark, "feedback double, per_user double", labels.FIRM_HEALTH.label, cases
    )


def test_contradicts_flags_only_metrics_below_label_thresholds(spark):
    cases = [
        ("High Frequency User", 19, 15, True),
        ("High Frequency User", 20, 14, True),
        ("High Frequency User", 20, 15, False),
        ("Low Frequency User", 99, 30, False),
        ("Occasional User", 0, 0, True),
    ]
    assert_function_cases(
        spark,
        "level string, queries int, days int",
        labels.ENGAGEMENT_LEVEL.contradicts,
        cases,
    )


def test_usage_pattern(spark):
    cases = [
        (2, 1, 1, "Assistant-Focused"),
        (0, 1, 0, "Vault-Focused"),
        (1, 2, 3, "Workflow-Focused"),
        (0, 0, 0, "Balanced Usage"),
        (4, 4, 4, "Balanced Usage"),
        (3, 3, 1, "Mixed Usage"),
        (0, 1, 1, "Mixed Usage"),
        (5, None, 1, "Mixed Usage"),
    ]
    assert_function_cases(spark, "a int, v int, w int", labels.usage_pattern, cases)


def test_alerts_trigger_only_above_threshold(spark):
    cases = [
        (100, 2, 5, None),
        (100, 3, 0, "Warning"),
        (100, 0, 6, "Warning"),
        (100, 5, 10, "Warning"),
        (100, 6, 0, "Critical"),
        (100, 0, 11, "Critical"),
    ]
    assert_function_cases(
        spark, "records int, ids int, scores int", labels.alert_level, cases
    )


@pytest.mark.parametrize(
    "weight, edges",
    [
        (
            scoring.active_days_weight,
            {
                0: (None, 1),
                20: (2, 4),
                40: (5, 9),
                60: (10, 14),
                80: (15, 19),
                100: (20, 31),
            },
        ),
        (
            scoring.document_volume_weight,
            {
                0: (None, -9, 4),
                20: (5, 9),
                40: (10, 24),
                60: (25, 49),
                80: (50, 99),
                100: (100,),
            },
        ),
        (
            scoring.feature_breadth_weight,
            {0: (None, 0, 4), 40: (1,), 70: (2,), 100: (3,)},
        ),
    ],
)
def test_weight_boundaries(spark, weight, edges):
    assert_function_cases(
        spark,
        "value bigint",
        weight,
        [(v, points) for points in edges for v in edges[points]],
    )


def test_every_power_score_is_exact(spark):
    weights = product(range(0, 101, 20), range(0, 101, 20), (0, 40, 70, 100))
    cases = [
        (a, d, b, float(Fraction(4 * a + 3 * d + 3 * b, 10))) for a, d, b in weights
    ]
    assert_function_cases(spark, "a int, d int, b int", scoring.power_score, cases)


def test_functions_accept_compound_expressions(spark):
    assert_function_cases(
        spark,
        "n int",
        lambda n: labels.FIRM_SIZE.label(col(n) * 10),
        [(50, "Large Firm")],
    )


def test_ratios_round_half_away_from_zero(spark):
    def round_ratio_reference(numerator, denominator):
        hundredths = math.floor(
            abs(Fraction(100 * numerator, denominator)) + Fraction(1, 2)
        )
        return math.copysign(hundredths / 100, numerator)

    pairs = [
        *product(range(-120, 121), (1, 3, 8, 40, 200, 201)),
        (10**15 + 1, 8 * 10**12),
    ]
    null_cases = [(1, 0, None), (1, -2, None), (None, 2, None), (1, None, None)]
    cases = [(n, d, round_ratio_reference(n, d)) for n, d in pairs] + null_cases
    assert_function_cases(spark, "n bigint, d bigint", arithmetic.rounded_ratio, cases)


def test_percentages_and_growth(spark):
    percent_cases = [
        (1, 32, 3.13),
        (3, 2, 150.0),
        (1, 0, 0.0),
        (1, -5, 0.0),
        (1, None, 0.0),
    ]
    assert_function_cases(
        spark, "part int, whole int", arithmetic.rounded_percent, percent_cases
    )
    growth_cases = [(31, 32, -3.13), (0, 5, -100.0), (5, 0, None), (5, None, None)]
    assert_function_cases(
        spark, "now int, before int", arithmetic.growth_percent, growth_cases
    )
    boundary_cases = [
        (-100.01, True),
        (-100.0, False),
        (1000.0, False),
        (1000.01, True),
        (None, False),
    ]
    assert_function_cases(
        spark, "growth double", arithmetic.implausible_growth, boundary_cases
    )


def test_month_helpers(spark):
    leap_day = day("2024-02-29")
    assert_function_cases(
        spark,
        "d date",
        dates.month_start,
        [(leap_day, day("2024-02-01")), (None, None)],
    )
    assert_function_cases(
        spark, "d date", dates.month_end, [(day("2024-02-01"), leap_day)]
    )
    assert_function_cases(spark, "d date", dates.date_text, [(leap_day, "2024-02-29")])
    month_diff_cases = [
        (leap_day, day("2024-03-01"), 1),
        (leap_day, day("2023-12-31"), -2),
    ]
    assert_function_cases(
        spark, "a date, b date", dates.month_boundaries, month_diff_cases
    )
    assert (
        dates.last_month_end(leap_day)
        == dates.last_month_end(day("2024-03-30"))
        == leap_day
    )
    assert dates.previous_month_start(day("2024-01-31")) == day("2023-12-01")


def test_timestamp_helpers_ignore_dst_in_session_time_zone(spark):
    dst_gap_time = time("2024-03-10 02:30:00.5")
    assert_function_cases(
        spark,
        "t timestamp_ntz",
        dates.hour_start,
        [(dst_gap_time, time("2024-03-10 02:00"))],
    )
    dst_transition_cases = [
        (time("2024-03-10 01:00"), time("2024-03-10 04:00"), 3 * 3600)
    ]
    assert_function_cases(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        dates.seconds_between,
        dst_transition_cases,
    )
