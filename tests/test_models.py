import math

import numpy as np
import pandas as pd
import pytest

from driftboard.models import first_sighting
from driftboard.operators.arrivals import predictions_from_rows
from driftboard.plans import models
from driftboard.sources import schemas
from tests.comparison import collect_records, collect_rows, run_named_query
from tests.feed import DAY_S, at, make_board_row, frame, make_trip


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def area_under_roc(labels, scores):
    is_positive = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def split(examples, time_col):
    days = sorted({getattr(example, time_col).date() for example in examples})
    first_test_day = days[-math.ceil(len(days) / 3)]
    train_rows = [e for e in examples if getattr(e, time_col).date() < first_test_day]
    return train_rows, [
        e for e in examples if getattr(e, time_col).date() >= first_test_day
    ]


def key(arrival):
    return (
        arrival.line_id,
        arrival.vehicle_id,
        arrival.naptan_id,
        arrival.first_event_seen,
    )


def build_predictions_df(spark, rows):
    return predictions_from_rows(frame(spark, rows, schemas.ARRIVAL.fields))


def test_delay_forecast_beats_median_baseline_on_holdout_dates(spark, large_dir):
    arrivals = collect_records(run_named_query(large_dir, "arrivals_batch"))
    labelled_rows = [a for a in arrivals if a.completed and a.delay_s is not None]
    train_rows, test_rows = split(labelled_rows, "first_event_seen")
    scored = collect_records(models.delay_forecast_model(spark, large_dir))

    assert [(key(s), s.delay_s) for s in scored] == [
        (key(a), a.delay_s) for a in test_rows
    ]
    assert {s.baseline_delay_s for s in scored} == {
        np.median([a.delay_s for a in train_rows])
    }
    mae = np.mean([abs(s.predicted_delay_s - s.delay_s) for s in scored])
    assert mae < np.mean([abs(s.baseline_delay_s - s.delay_s) for s in scored])


def test_incomplete_trips_get_higher_risk_scores_on_holdout_dates(spark, large_dir):
    arrivals = collect_records(run_named_query(large_dir, "arrivals_batch"))
    _, test_rows = split(
        [a for a in arrivals if a.completed is not None], "first_event_seen"
    )
    scored = collect_records(models.completion_risk_model(spark, large_dir))

    assert [(key(s), s.vanished) for s in scored] == [
        (key(a), not a.completed) for a in test_rows
    ]
    assert all(0 <= s.risk <= 1 for s in scored)
    assert (
        area_under_roc([s.vanished for s in scored], [s.risk for s in scored]) >= 0.55
    )


def test_first_seen_features_do_not_leak_future_data(spark):
    rows = [
        make_board_row(30 * step, 900 - step * step, vehicle_id="1")
        for step in range(20)
    ]
    rows += [
        make_board_row(seconds, 500, vehicle_id="2") for seconds in (310, 340, 370)
    ]

    def compute_features(input_rows):
        features_df = first_sighting.build_first_seen_features(
            build_predictions_df(spark, input_rows)
        )
        return collect_rows(
            features_df.filter("vehicle_id = '2'").drop("completed", "delay_s")
        )

    assert compute_features(rows) == compute_features(
        [row for row in rows if row["event_ts"] <= at(310)]
    )


@pytest.mark.parametrize("n_days", [1, 2])
def test_risk_model_produces_scores_and_report_with_little_or_no_training_data(
    spark, tmp_path, n_days
):
    rows = [
        row for day in range(n_days) for row in make_trip(day * DAY_S, line_id=None)
    ]
    scored_df = first_sighting.predict_completion_risk(
        build_predictions_df(spark, rows), str(tmp_path)
    )
    assert [row.risk for row in collect_records(scored_df)] == [0.0]
    assert (
        dict(collect_rows(spark.read.parquet(f"{tmp_path}/quality")))["n_examples"] == 1
    )


def test_station_clusters_explain_feature_variance(spark, sample_dir):
    stations_df = models.station_profile_clusters(spark, sample_dir)
    expected = collect_rows(run_named_query(sample_dir, "station_profiles"))
    rows = collect_rows(stations_df)
    assert [row[:2] for row in rows] == [row[:2] for row in expected] and len(
        rows
    ) >= 50

    features = np.array([row[2:5] for row in rows])
    cluster_ids = np.array([row[5] for row in rows])
    assert features == pytest.approx(np.array([row[2:] for row in expected]))
    assert set(cluster_ids) == {0, 1, 2, 3}
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [scaled[cluster_ids == cluster_id] for cluster_id in range(4)]
    within_cluster_sse = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert within_cluster_sse <= 0.6 * (scaled**2).sum()
