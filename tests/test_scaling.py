"""Test that query plans scale to large and skewed data."""

from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.operators import status, timeline, warehouse
from driftboard.operators.arrivals import arrivals_from_rows
from driftboard.operators.joins import upsert
from driftboard.plans import inputs
from driftboard.sources.dataset import Dataset
from driftboard.streaming.dedupe import one_per_prediction
from tests.comparison import collect_rows
from tests.feed import make_board_row, deliver

N_ROWS = 40_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE and auto-broadcast joins disabled to mimic large-table plans."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.adaptive.enabled", False)
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return isolated_session


@pytest.fixture(scope="module")
def dataset(session, odd_dir):
    return Dataset(session, odd_dir)


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_before_first_shuffle(df):
    plan_details = get_query_plan(df).partition("\n(1) ")[2]
    return plan_details.partition(") Exchange")[0]


def build_single_train_df(session):
    """Build a week of rows with a single hot key: one train at one station."""
    return session.range(N_ROWS, numPartitions=4).select(
        *(F.lit("hot").alias(name) for name in rules.STOP_KEY),
        F.timestamp_seconds(F.col("id") * 15).alias("event_ts"),
    )


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_arrivals_prune_columns_and_deduplicate_before_shuffle(dataset):
    map_side_plan = get_plan_before_first_shuffle(
        arrivals_from_rows(dataset.read("board_rows"))
    )
    assert (
        "EqualTo(event_type,arrival)" in map_side_plan
        and "partial_min" in map_side_plan
    )
    assert "current_location" not in map_side_plan and "direction" not in map_side_plan


def test_warehouse_duplicates_are_dropped_before_shuffle(dataset):
    predictions_df = warehouse.predictions(
        warehouse.stage_raw_rows(dataset.read("warehouse_raw"))
    )
    assert "WindowGroupLimit" in get_plan_before_first_shuffle(predictions_df)
    assert get_query_plan(predictions_df).count("from_json(") == 1


def test_hot_key_is_spread_across_partitions(session):
    time_cols = ["event_ts"]
    lagged_df = timeline.with_lag(
        build_single_train_df(session), rules.STOP_KEY, time_cols, time_cols
    )
    assert get_max_partition_rows(lagged_df) < N_ROWS / 4


def test_duplicate_predictions_are_aggregated_map_side(session):
    duplicates_df = build_single_train_df(session).withColumn(
        "event_ts", F.timestamp_seconds(F.lit(0))
    )
    assert "Aggregate" in get_plan_before_first_shuffle(
        one_per_prediction(duplicates_df)
    )


def test_arrivals_shuffle_count_is_independent_of_file_count(session, tmp_path):
    def count_shuffles():
        return get_query_plan(inputs.arrivals(session, str(tmp_path))).count(
            ") Exchange"
        )

    deliver(tmp_path / "board_rows.parquet", [make_board_row(0)])
    single_file_shuffles = count_shuffles()
    for _ in range(20):
        deliver(tmp_path / "board_rows.parquet", [make_board_row(0)])
    assert count_shuffles() == single_file_shuffles


def test_upsert_avoids_broadcast_even_for_small_tables(spark):
    existing_df = spark.sql(
        "SELECT * FROM VALUES (1, 'old'), (2, 'old'), (NULL, 'old') t(key, value)"
    )
    updates_df = spark.sql(
        "SELECT * FROM VALUES (2, 'new'), (3, 'new'), (NULL, 'new') t(key, value)"
    )
    merged_df = upsert(existing_df, updates_df, ["key"])
    assert "Broadcast" not in get_query_plan(merged_df)
    assert collect_rows(merged_df) == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
        (None, "new"),
    ]
