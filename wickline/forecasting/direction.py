"""Logistic regression, pooled across all pairs, that predicts whether the next close is higher."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.indicators import LONG_WINDOW, LOOKBACK_ROWS, with_indicators
from wickline.operators.keyed import all_not_null
from wickline.operators.series import pair_window, trailing
from wickline.schemas import CLOSE_COL, PAIR_COL

FEATURES = ("last_move", "move_before", "flat_share", "strength", "trend")

_LARGEST_MOVE = 0.1
_MAX_SCORE = 3.0
_REGULARIZATION = 1e-3
# Round stored weights for reproducibility: distributed floating-point sums vary between runs.
_WEIGHT_DECIMALS = 6


def _clip(ratio: Column, limit: float) -> Column:
    return F.greatest(
        F.least(F.coalesce(ratio, F.lit(0.0)), F.lit(limit)), F.lit(-limit)
    )


def direction_examples(closes_df: DataFrame) -> DataFrame:
    """Build a labelled example for each close that has full lookback windows and a next close.

    Features use no future data. They are scale-invariant so that pairs can be pooled, and bounded
    so that bad ticks do not dominate. The ``went_up`` label becomes available on ``known_on``,
    the date of the next close.
    """
    window = pair_window("date")
    lookback_window = trailing(window, LOOKBACK_ROWS)
    relative_change = _clip(
        F.try_divide("change", F.abs(CLOSE_COL) + F.abs("prev_close")), _LARGEST_MOVE
    )
    features_df = with_indicators(closes_df, window).withColumn("move", relative_change)
    features_df = features_df.withColumns(
        {
            "row": F.row_number().over(window),
            "usual_move": F.avg(F.abs("move")).over(lookback_window),
            "previous_move": F.lag("move").over(window),
            "flat_share": F.avg((F.col("move") == 0).cast("double")).over(
                lookback_window
            ),
            "known_on": F.lead("date").over(window),
            "went_up": F.lead(CLOSE_COL).over(window) > F.col(CLOSE_COL),
        }
    )
    trend = F.try_divide(F.col("ma_7_day") - F.col("ma_30_day"), "volatility_30_day")
    return features_df.filter(
        (F.col("row") >= LONG_WINDOW) & all_not_null("known_on")
    ).select(
        PAIR_COL,
        "date",
        "known_on",
        "went_up",
        _clip(F.try_divide("move", "usual_move"), _MAX_SCORE).alias("last_move"),
        _clip(F.try_divide("previous_move", "usual_move"), _MAX_SCORE).alias(
            "move_before"
        ),
        "flat_share",
        (F.col("rsi_14_day") / 50 - 1).alias("strength"),
        _clip(trend, _MAX_SCORE).alias("trend"),
    )


def fit_direction_model(examples_df: DataFrame) -> DataFrame:
    """Fit the model and return a single row with the ``intercept`` and one weight per feature.

    If either class is missing, fall back to an intercept-only model of the Laplace-smoothed base
    rate, which is 0.5 for empty input.
    """
    total_count, up_count = examples_df.agg(F.count("*"), F.count_if("went_up")).first()
    if 0 < up_count < total_count:
        training_df = examples_df.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.col("went_up").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=_REGULARIZATION).fit(training_df)
        weights = [model.intercept, *model.coefficients]
    else:
        weights = [
            math.log((up_count + 1) / (total_count - up_count + 1)),
            *[0.0] * len(FEATURES),
        ]
    weight_cols = [
        F.lit(round(float(weight), _WEIGHT_DECIMALS)).alias(name)
        for name, weight in zip(("intercept", *FEATURES), weights, strict=True)
    ]
    return examples_df.sparkSession.range(1, numPartitions=1).select(*weight_cols)


def score_direction(examples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return each example's actual label and predicted ``probability_up``."""
    weights = model_df.first()
    log_odds = sum(
        (F.col(name) * weights[name] for name in FEATURES), F.lit(weights["intercept"])
    )
    probability = 1 / (1 + F.exp(-log_odds))
    return examples_df.select(
        PAIR_COL, "date", "went_up", probability.alias("probability_up")
    )
