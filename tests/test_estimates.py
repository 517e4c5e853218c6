"""Compare approximate aggregates with exact values and evaluate models on held-out data."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.operators.forecast import forecast_views
from pagejury.operators.learning import flag_scores
from pagejury.operators.themes import build_theme_report
from pagejury.plans import models, texts, traffic, verdicts
from pagejury.plans.inputs_sql import LINES, MEMBERS, VIEWS
from pagejury.plans.models_sql import VOTES
from tests.helpers import (
    assert_rows_equal,
    create_df,
    rows,
    fetch_sql_rows,
    get_test_data_dir,
    verdict,
)


def compute_auc(labels_and_scores):
    labels, scores = map(pd.Series, zip(*labels_and_scores))
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_distinct_page_counts_are_within_tolerance(spark, any_tables):
    statement = f"""
        WITH {LINES}, stamped AS (SELECT *, strftime(ds, '%Y%m') AS stamp FROM lines)
        SELECT coalesce(stamp, '*'), coalesce(project, '*'), count(*), count(DISTINCT page_id)
        FROM stamped GROUP BY CUBE (stamp, project) HAVING count(*) > 0"""
    estimates = rows(traffic.approx_pages_viewed(spark, any_tables))
    for estimate, exact in zip(
        estimates, fetch_sql_rows(any_tables, statement), strict=True
    ):
        assert estimate == (*exact[:3], pytest.approx(exact[3], rel=0.03, abs=1))


def test_approx_percentiles_are_within_rank_tolerance(spark, any_tables):
    statement = f"""
        WITH {VIEWS}, {MEMBERS}
        SELECT ds, list(view_count) FROM monthly JOIN members USING (page_id) GROUP BY ds"""
    views_by_month = dict(fetch_sql_rows(any_tables, statement))
    thresholds = rows(traffic.approx_view_thresholds(spark, any_tables))
    assert len(thresholds) == 5 * len(views_by_month)
    for ds, percentile, size, value in thresholds:
        assert size == len(views_by_month[ds]) and value in views_by_month[ds]
        assert (
            sum(v < value for v in views_by_month[ds])
            <= (percentile / 100 + 0.001) * size + 1
        )
        assert (
            sum(v <= value for v in views_by_month[ds])
            >= (percentile / 100 - 0.001) * size - 1
        )


def test_reliability_weighting_matches_reference_implementation(
    spark, any_tables, warehouse
):
    statement = f"WITH {VOTES} SELECT page_id, dimension, model, is_toxic FROM votes"
    items = defaultdict(dict)
    for page_id, dimension, model, flag in fetch_sql_rows(any_tables, statement):
        items[page_id, dimension][model] = flag
    vote_counts = Counter(model for votes in items.values() for model in votes)
    accuracy, posteriors = dict.fromkeys(vote_counts, 0.7), {}
    for _ in range(10):
        correct_votes = Counter()
        weights = {model: math.log(a / (1 - a)) for model, a in accuracy.items()}
        for item, votes in items.items():
            log_odds = sum(
                weights[model] if flag else -weights[model]
                for model, flag in votes.items()
            )
            posteriors[item] = p = 1 / (1 + math.exp(-log_odds))
            correct_votes.update(
                {model: p if flag else 1 - p for model, flag in votes.items()}
            )
        accuracy = {
            model: (1 + correct_votes[model]) / (2 + vote_counts[model])
            for model in vote_counts
        }

    weighted_df = models.reliability_weighted_verdicts(
        spark, any_tables, warehouse.location
    )
    assert_rows_equal(
        weighted_df, [(*item, len(items[item]), p) for item, p in posteriors.items()]
    )
    accuracy_df = warehouse.read(schemas.MODEL_ACCURACY)
    assert_rows_equal(
        accuracy_df, [(model, vote_counts[model], a) for model, a in accuracy.items()]
    )


@pytest.mark.parametrize(
    ("query", "least_area"),
    [
        (verdicts.learn_flag_from_summary, 0.70),
        (texts.learn_missing_category_members, 0.85),
    ],
)
def test_text_classifiers_meet_minimum_auc_on_held_out_rows(spark, query, least_area):
    scored = rows(query(spark, get_test_data_dir("sf0.01")))
    assert all(0 <= row[-1] <= 1 for row in scored)
    assert compute_auc(row[-2:] for row in scored if row[1] == "test") >= least_area


def test_calibration_improves_brier_score_on_held_out_rows(spark):
    data_dir = get_test_data_dir("sf0.1")
    flags = dict(
        fetch_sql_rows(data_dir, f"WITH {VOTES} SELECT reply_id, is_toxic FROM valid")
    )
    scored = rows(models.learn_calibrated_confidence(spark, data_dir))
    assert sorted(row[0] for row in scored) == sorted(flags)
    held_out = [(flags[row[0]], *row[-2:]) for row in scored if row[2] == "test"]
    raw_error = sum(flag != label for flag, label, _ in held_out)
    assert (
        sum((probability - label) ** 2 for _, label, probability in held_out)
        < raw_error
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    titles = [f"T{i}" for i in range(40)]
    held_out = {
        title: hashlib.md5(title.encode()).hexdigest()[0] in "0123" for title in titles
    }
    bodies_df = create_df(
        spark, "page_title string, page_body string", [(t, t) for t in [*titles, ""]]
    )
    verdicts_df = create_df(
        spark, schemas.VERDICTS, [verdict(t, held_out[t]) for t in titles]
    )
    expected = [
        (t, "test" if is_test else "train", is_test, 0.5)
        for t, is_test in held_out.items()
    ]
    assert_rows_equal(
        flag_scores(bodies_df, verdicts_df), [*expected, ("", "unlabelled", None, 0.5)]
    )


def test_forecast_outperforms_previous_month_baseline(spark):
    forecasts = rows(traffic.forecast_page_views(spark, get_test_data_dir("sf0.01")))

    def squared_log_error(col_index):
        return sum(
            (math.log1p(row[col_index]) - math.log1p(row[3])) ** 2 for row in forecasts
        )

    assert squared_log_error(4) < squared_log_error(2)


@pytest.mark.parametrize("months", [[], [1], [1, 2], [1, 3], [1, 2, 3, 6]])
def test_held_out_month_does_not_leak_into_forecast(spark, months):
    records = [
        (date(2024, month, 1), page, page * month)
        for month in months
        for page in range(9)
    ]
    monthly_df = create_df(spark, schemas.MONTHLY_VIEWS, records)
    latest = max(months, default=1)
    forecasts = rows(forecast_views(monthly_df))
    previous = latest - 1 if latest - 1 in months else 0
    pages = range(9) if len(months) > 1 else []
    expected = [
        (page, date(2024, latest, 1), page * previous, page * latest) for page in pages
    ]
    assert [row[:4] for row in forecasts] == expected
    assert all(0 <= row[4] < math.inf for row in forecasts)

    perturbed_views = F.when(F.month("ds") == latest, 10**9).otherwise(
        F.col("view_count")
    )
    perturbed_df = forecast_views(monthly_df.withColumn("view_count", perturbed_views))
    assert_rows_equal(
        perturbed_df.select("page_id", "predicted_views"),
        [row[::4] for row in forecasts],
    )


def test_early_history_affects_forecast(spark):
    months = [date(2022 + month // 12, month % 12 + 1, 1) for month in range(24)]
    records = [
        (ds, page, page * 9 + ds.month % 5) for ds in months for page in range(9)
    ]
    monthly_df = create_df(spark, schemas.MONTHLY_VIEWS, records)
    perturbed_views = F.when(F.col("ds") == months[2], 10**6).otherwise(
        F.col("view_count")
    )
    perturbed_df = forecast_views(monthly_df.withColumn("view_count", perturbed_views))
    pairs = zip(rows(forecast_views(monthly_df)), rows(perturbed_df), strict=True)
    assert any(abs(before[4] - after[4]) > 0.1 for before, after in pairs)


def test_next_month_forecast_has_null_actual_views(spark):
    monthly_df = create_df(spark, schemas.MONTHLY_VIEWS, [(date(2024, 12, 1), 1, 5)])
    assert_rows_equal(
        forecast_views(monthly_df, hold_out=False),
        [(1, date(2025, 1, 1), 5, None, 5.0)],
    )


def test_themes_separate_unrelated_rationales(spark):
    # Synthetic rationales that do not refer to any real person.
    events = ("ballots were rigged", "funds vanished")
    times = ("today", "twice", "lately")
    rationales = [f"The {event} {when}" for event in events for when in times] * 5 + [
        None,
        "a",
    ]
    records = [verdict(str(i), rationale=text) for i, text in enumerate(rationales)]
    verdicts_df = create_df(
        spark, schemas.VERDICTS, [*records, verdict("clear", False)]
    )
    themes = rows(
        build_theme_report(verdicts_df, themes=2, terms_per_theme=2),
        "top_terms",
        "verdict_count",
    )
    assert_rows_equal(
        themes, [([], 2), (["ballots", "rigged"], 15), (["funds", "vanished"], 15)]
    )


def test_rare_terms_form_separate_theme(spark):
    common_texts = [
        " ".join(map("".join, product(prefix, *["abcdefg"] * 3))) for prefix in "wxyz"
    ]
    rationales = common_texts * 30 + ["quince medlar loquat"] * 20
    records = [verdict(str(i), rationale=text) for i, text in enumerate(rationales)]
    report_df = build_theme_report(create_df(spark, schemas.VERDICTS, records)).where(
        "theme > 0"
    )
    assert rows(report_df, "verdict_count") == [(20,), *[(30,)] * 4]


def test_every_flagged_verdict_has_a_theme(spark, any_tables):
    statement = """
        SELECT coalesce(dimension, 'unknown'), count(*) FROM verdicts WHERE canceled GROUP BY 1"""
    themes_df = verdicts.rationale_themes(spark, any_tables)
    assert_rows_equal(
        themes_df.groupBy("dimension").sum("verdict_count"),
        fetch_sql_rows(any_tables, statement),
    )
