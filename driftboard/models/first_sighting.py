"""Predict a train's delay and non-completion risk when it first appears on an arrival board.

Features cover the initial countdown, time of day and recent line-level behaviour. They only use
predictions made at or before the time the train was first seen.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.measures import has_measured_delay, build_aggregate
from driftboard.functions.times import (
    MINUTE,
    floor_to,
    is_weekend,
    seconds_between,
    utc_hour,
)
from driftboard.models.training import (
    RandomForest,
    report_metrics,
    report_risk_metrics,
    split_by_date,
)
from driftboard.operators.arrivals import arrivals_from_predictions
from driftboard.operators.joins import join_lookup
from driftboard.operators.timeline import with_lag
from driftboard.sources.scratch import materialise

_DRIFT_MINUTES = {"drift_2m": 2, "drift_5m": 5, "drift_15m": 15}
_OBSERVATION_MINUTES = 120
_FEATURES = ("time_to_station", *_DRIFT_MINUTES, "minutes_watched", "weekday_hour")

DELAY_FOREST = RandomForest(_FEATURES, depth=5, min_leaf=200)
INCOMPLETE_FOREST = RandomForest(_FEATURES, depth=5, min_leaf=200)

# The delay target uses an asinh transform that is roughly linear up to this many seconds. This
# stops the long tail from skewing estimates away from the typical delay.
_DELAY_SCALE_S = 30


def build_line_features(predictions: DataFrame) -> DataFrame:
    """Compute rolling features per line and minute, using only data from before that minute.

    Drift is the change in expected arrival time per elapsed second. ``minutes_watched`` measures
    how long collection has been running, a proxy for the risk of it stopping before the train
    arrives.
    """
    lag_cols = ["event_ts", "expected_arrival"]
    lagged_df = with_lag(predictions, rules.STOP_KEY, ["event_ts"], lag_cols)
    elapsed_s = seconds_between("previous_event_ts", "event_ts")
    eta_change_s = seconds_between("previous_expected_arrival", "expected_arrival")
    is_same_trip = (
        elapsed_s <= rules.TRIP_GAP.total_seconds()
    ) & eta_change_s.isNotNull()
    minute_totals = lagged_df.groupBy(
        "line_id", floor_to("event_ts", MINUTE).alias("minute")
    ).agg(
        F.sum(F.when(is_same_trip, eta_change_s)).alias("slipped"),
        F.sum(F.when(is_same_trip, elapsed_s)).alias("passed"),
    )

    def trailing_window(n_minutes: int):
        line_window = Window.partitionBy("line_id").orderBy(F.unix_seconds("minute"))
        return line_window.rangeBetween(-60 * n_minutes, -1)

    return minute_totals.select(
        "line_id",
        "minute",
        *(
            F.try_divide(
                F.sum("slipped").over(trailing_window(n)),
                F.sum("passed").over(trailing_window(n)),
            ).alias(name)
            for name, n in _DRIFT_MINUTES.items()
        ),
        F.count("*")
        .over(trailing_window(_OBSERVATION_MINUTES))
        .alias("minutes_watched"),
    )


def build_first_seen_features(predictions: DataFrame) -> DataFrame:
    """Return each arrival's outcome and its features as of the time it was first seen."""
    first_seen = F.col("first_event_seen")
    time_cols = {
        "minute": floor_to(first_seen, MINUTE),
        "weekday_hour": F.when(~is_weekend(first_seen), utc_hour(first_seen)),
    }
    arrivals = arrivals_from_predictions(predictions, first=("time_to_station",))
    arrivals = arrivals.withColumns(time_cols)
    enriched_arrivals = join_lookup(
        arrivals, build_line_features(predictions), ["line_id", "minute"]
    )
    return enriched_arrivals.select(
        *rules.ARRIVAL_KEY, "completed", "delay_s", *_FEATURES
    )


def forecast_delays(predictions: DataFrame, model_dir: str) -> DataFrame:
    """Train on earlier dates and return held-out delay forecasts with a median baseline."""
    examples = materialise(
        build_first_seen_features(predictions).filter(has_measured_delay()),
        "delay-examples",
    )
    train_df, test_df = split_by_date(examples, "first_event_seen")
    baseline = train_df.agg(build_aggregate("delay_s", "p50")).first()[0] or 0.0
    target = F.asinh(F.col("delay_s") / _DELAY_SCALE_S)
    scored_df = DELAY_FOREST.train_and_score(
        train_df, test_df, target, model_dir
    ).select(
        *rules.ARRIVAL_KEY,
        "delay_s",
        F.lit(baseline).alias("baseline_delay_s"),
        (F.sinh("prediction") * _DELAY_SCALE_S).alias("predicted_delay_s"),
    )
    metrics = scored_df.agg(
        F.count("*").alias("n_examples"),
        F.avg(F.abs(F.col("predicted_delay_s") - F.col("delay_s"))).alias("mae_s"),
        F.avg(F.abs(F.col("baseline_delay_s") - F.col("delay_s"))).alias(
            "baseline_mae_s"
        ),
    )
    report_metrics(scored_df.sparkSession, model_dir, metrics.first().asDict())
    return scored_df


def predict_completion_risk(predictions: DataFrame, model_dir: str) -> DataFrame:
    """Train on earlier dates and return the non-completion risk for each held-out arrival."""
    labelled_arrivals = build_first_seen_features(predictions).filter(
        F.isnotnull("completed")
    )
    examples = materialise(
        labelled_arrivals.withColumn("vanished", ~F.col("completed")), "risk-examples"
    )
    train_df, test_df = split_by_date(examples, "first_event_seen")
    scored_df = INCOMPLETE_FOREST.train_and_score(
        train_df, test_df, F.col("vanished"), model_dir
    ).select(*rules.ARRIVAL_KEY, "vanished", F.col("prediction").alias("risk"))
    report_risk_metrics(scored_df, "vanished", model_dir)
    return scored_df
