"""Predict from the arrival feed whether the operator is about to declare a disruption."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftboard.functions.times import seconds_between
from driftboard.models.training import RandomForest, report_risk_metrics, split_by_date
from driftboard.operators.signals import with_onset_ahead
from driftboard.operators.status import with_status
from driftboard.sources.scratch import materialise

WARNING_HORIZON = timedelta(minutes=15)

# Recovery period after a disruption ends, during which residual delays don't indicate a new one.
_RECOVERY_S = 1800

_FEATURES = ("avg_delay_s", "delay_rise_s", "incomplete_share", "n_total", "settled_s")

FOREST = RandomForest(_FEATURES, depth=4, min_leaf=30)


def build_labelled_windows(
    health_windows: DataFrame, status_periods: DataFrame
) -> DataFrame:
    """Return health windows with no declared disruption, labelled by whether one soon follows.

    Features use no data from after the window ends. Both inputs are read more than once.
    """
    line_window = Window.partitionBy("line_id").orderBy("window_start")
    is_consecutive = F.lag("window_end").over(line_window) == F.col("window_start")
    delay_change = F.col("avg_delay_s") - F.lag("avg_delay_s").over(line_window)
    capped_status_age = F.least(
        seconds_between("status_since", "window_end"), F.lit(_RECOVERY_S)
    )
    undisrupted_windows = (
        with_status(health_windows, status_periods, "window_end")
        .withColumns(
            {
                "delay_rise_s": F.when(is_consecutive, delay_change),
                "incomplete_share": F.col("n_incomplete") / F.col("n_total"),
                "settled_s": capped_status_age,
            }
        )
        .filter(~F.coalesce("disrupted", F.lit(False)))
    )
    return with_onset_ahead(
        undisrupted_windows, status_periods, "window_end", WARNING_HORIZON
    ).select(
        "line_id",
        "window_start",
        "window_end",
        F.col("onset_ahead").alias("label"),
        *_FEATURES
    )


def forecast_declarations(
    health_windows: DataFrame, status_periods: DataFrame, model_dir: str
) -> DataFrame:
    """Train on earlier dates and return the disruption risk for each held-out window."""
    examples = materialise(
        build_labelled_windows(health_windows, status_periods), "warning-examples"
    )
    train_df, test_df = split_by_date(examples, "window_start")
    scored_df = FOREST.train_and_score(
        train_df, test_df, F.col("label"), model_dir
    ).select(
        "line_id",
        "window_start",
        "window_end",
        "label",
        F.col("prediction").alias("risk"),
    )
    report_risk_metrics(scored_df, "label", model_dir)
    return scored_df
