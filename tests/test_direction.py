"""Tests for the next-close direction model: scored examples, AUC, and look-ahead leakage."""

import random

import pandas as pd

from tests.support import (
    assert_same_rows,
    make_daily_series,
    day,
    create_df,
    collect_records,
    run_sql,
    values,
)
from wickline.jobs.forecasts import train_and_score_direction
from wickline.plans.forecasts import forecast_direction
from wickline.plans.shared_sql import CLOSES
from wickline.sources.table import Table

SCORED_EXAMPLES_SQL = f"""
WITH {CLOSES}
SELECT asset_pair, date, lead(price_close) OVER w > price_close AS went_up
FROM closes WINDOW w AS (PARTITION BY asset_pair ORDER BY date)
QUALIFY row_number() OVER w >= 30 AND went_up IS NOT NULL AND date >= max(date) OVER () - 90
"""


def compute_auc(rows):
    scores = pd.DataFrame(rows)
    n_positive = scores.went_up.sum()
    n_negative = (~scores.went_up).sum()
    rank_sum = scores.probability_up.rank()[scores.went_up].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def test_scores_last_90_days_deterministically(spark, awkward_dir):
    scores = forecast_direction(spark, awkward_dir)
    assert_same_rows(
        scores.drop("probability_up"), run_sql(SCORED_EXAMPLES_SQL, awkward_dir)
    )
    assert all(0 < probability < 1 for probability in values(scores, "probability_up"))
    rerun_scores = forecast_direction(spark, awkward_dir)
    assert values(rerun_scores, *rerun_scores.columns) == values(
        scores, *scores.columns
    )


def test_held_out_auc_exceeds_random_baseline(spark, large_dir):
    rows = collect_records(forecast_direction(spark, large_dir))
    assert len(rows) >= 5000
    assert compute_auc(rows) >= 0.57


def test_future_closes_do_not_leak_into_model_or_earlier_scores(spark, tmp_path):
    def train_and_score(closes, name):
        model_table = Table(spark, str(tmp_path / name))
        scores = train_and_score_direction(
            create_df(spark, make_daily_series("A", closes)), model_table
        )
        return collect_records(model_table.read()), dict(
            values(scores, "date", "probability_up")
        )

    rng = random.Random(2)
    closes = [rng.uniform(9, 11) for _ in range(300)]
    model, scores = train_and_score(closes, "original")
    perturbed_model, perturbed_scores = train_and_score(
        closes[:210] + [20 - c for c in closes[210:]], "changed"
    )
    cutoff = day(210).date()
    assert perturbed_model == model
    assert min(scores) == cutoff and perturbed_scores[cutoff] == scores[cutoff]
    assert perturbed_scores != scores


def test_probability_defaults_to_half_without_training_examples(spark, tmp_path):
    bars = create_df(
        spark, make_daily_series("young", [float(i % 5) for i in range(40)])
    )
    scores = train_and_score_direction(bars, Table(spark, str(tmp_path)))
    assert values(scores, "probability_up") == [0.5] * 10
