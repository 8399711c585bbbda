"""Check reports on a small set of synthetic trials and submissions against hand-computed values."""

from datetime import UTC, date, datetime

import pytest

from studymart.audits.staging import column_profile
from studymart.model import Model
from studymart.plans.revisions import status_periods
from studymart.reports import dashboard, sponsors, trends
from tests.helpers import row_multiset, collect_rows, staging_table, table

TRIAL_COLUMNS = ("trial_id", "organization_id", "study_type", "phase", "start_date")
TRIALS = [
    (1, 1, "INTERVENTIONAL", "PHASE1", date(2020, 11, 5)),
    (2, 1, "INTERVENTIONAL", "PHASE2", date(2020, 11, 30)),
    (3, 2, "INTERVENTIONAL", "PHASE1", date(2021, 11, 1)),
    (4, 3, None, None, date(2022, 2, 28)),
    (5, None, "INTERVENTIONAL", "PHASE1", None),
]
TABLES = {
    "organizations": [
        (1, "Acme", "INDUSTRY"),
        (2, "Acme", "OTHER"),
        (3, "Abbey", "OTHER"),
    ],
    "trials": [dict(zip(TRIAL_COLUMNS, trial)) for trial in TRIALS],
    "conditions": [(1, "Flu"), (2, "Flu"), (3, "Gout")],
    "trial_conditions": [
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
        (3, 3),
        (4, 3),
        (5, 3),
    ],
}
# (submission ID, title, day in January, status). Includes one duplicate and one late-arriving row.
VERSIONS = [
    (1, "Alpha", 1, "RECRUITING"),
    (2, "Alpha", 3, "RECRUITING"),
    (2, "Alpha", 3, "RECRUITING"),
    (3, "Alpha", 21, "RECRUITING"),
    (4, "Alpha", 11, "SUSPENDED"),
    (5, "Beta", 1, "RECRUITING"),
    (6, "Beta", 6, "SUSPENDED"),
]


@pytest.fixture(scope="module")
def model(spark):
    return Model(lambda name: table(spark, name, TABLES[name]))


@pytest.fixture(scope="module")
def periods(spark):
    submissions = [
        {
            "submission_id": submission_id,
            "organization_full_name": "Acme",
            "brief_title": title,
            "submitted_at": datetime(2026, 1, day, tzinfo=UTC),
            "overall_status": status,
        }
        for submission_id, title, day, status in VERSIONS
    ]
    return status_periods(table(spark, "staging_feed", submissions))


def test_filter_cube_distinguishes_subtotals_from_null_values(model):
    cells = {row[:5]: row[5:] for row in collect_rows(dashboard.filter_cube(model))}
    assert cells[15, None, None, None, None] == (5, 3, 3)
    assert cells[7, None, None, None, None] == (1, 0, 1)
    assert cells[7, "OTHER", None, None, None] == (2, 2, 2)
    assert cells[13, None, None, "PHASE1", None] == (3, 2, 3)
    assert cells[2, "INDUSTRY", "INTERVENTIONAL", None, 2020] == (2, 1, 2)
    assert sum(trial_count for trial_count, *_ in cells.values()) == 16 * len(TRIALS)


def test_monthly_starts_fill_gaps_and_use_rolling_twelve_month_window(model):
    series = {row[:2]: row[2:] for row in collect_rows(trends.monthly_starts(model))}
    assert len(series) == 13 + 1
    assert series["INTERVENTIONAL", date(2020, 11, 1)] == (2, 2, 2)
    assert series["INTERVENTIONAL", date(2021, 10, 1)] == (0, 2, 2)
    assert series["INTERVENTIONAL", date(2021, 11, 1)] == (1, 1, 3)
    assert series[None, date(2022, 2, 1)] == (1, 1, 1)


def test_forecasts_include_empty_years_and_count_distinct_trials(model):
    # Trial starts per year from 2020 to 2022: 2, 1, 1 for flu and 0, 1, 1 for gout.
    forecasts_df = trends.forecast_condition_starts(model, 2020, 2022, min_trials=2)
    assert row_multiset(forecasts_df) == row_multiset(
        [("Flu", 4, -0.5, 0.333333), ("Gout", 2, 0.5, 1.666667)]
    )


def test_concentration_groups_sponsors_by_name(model):
    expected = [
        ("Flu", 4, 2, "Acme", (9 + 1) / 16, 0.5),
        ("Gout", 2, 2, "Abbey", 0.5, 0.0),
    ]
    assert row_multiset(sponsors.concentration(model)) == row_multiset(expected)


def test_late_arriving_submission_splits_status_period(periods):
    day_exprs = ("day(valid_from)", "day(valid_to)")
    actual_df = periods.selectExpr(
        "brief_title", "period_no", "status", *day_exprs, "submissions"
    )
    assert row_multiset(actual_df) == row_multiset(
        [
            ("Alpha", 1, "RECRUITING", 1, 11, 2),
            ("Alpha", 2, "SUSPENDED", 11, 21, 1),
            ("Alpha", 3, "RECRUITING", 21, None, 1),
            ("Beta", 1, "RECRUITING", 1, 6, 1),
            ("Beta", 2, "SUSPENDED", 6, None, 1),
        ]
    )


def test_status_transitions_report_average_days_in_previous_status(periods):
    expected = [
        ("RECRUITING", "SUSPENDED", 2, 7.5),
        ("SUSPENDED", "RECRUITING", 1, 10.0),
    ]
    assert row_multiset(trends.status_transitions(periods)) == row_multiset(expected)


def test_column_profile_distinguishes_long_values_with_common_prefix(spark):
    prefix = "the same long opening " * 10
    titles = [
        f"{prefix}c",
        f"{prefix}b",
        f"{prefix}c",
        f"{prefix}b",
        f"{prefix}a ",
        "",
        None,
    ]
    profile_df = column_profile(
        staging_table(spark, *({"full_title": title} for title in titles))
    )
    assert ("full_title", 1, 1, 1, 4, len(prefix) + 2, f"{prefix}b", 2) in collect_rows(
        profile_df
    )
