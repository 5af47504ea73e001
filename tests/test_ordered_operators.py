"""Test that operators that bucket each key's history match sequential reference implementations."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from driftboard.operators import timeline
from driftboard.operators.ranking import with_global_rank
from driftboard.sources.schemas import BIGINT, TIMESTAMP, STRING, build_struct
from tests.comparison import assert_same_rows, collect_records, collect_rows
from tests.feed import at, frame

EVENT_SCHEMA = build_struct(key=STRING, time=TIMESTAMP, value=BIGINT)


def generate_events(seed, count):
    """Generate random events on a 30-second grid with long gaps, unique by key and time."""
    rng = Random(seed)
    keys = rng.choices(["a", "a", "b", None], k=count)
    key_time_pairs = {
        (key, 30 * rng.randint(0, 300) + rng.choice([0, 10**5])) for key in keys
    }
    return [
        {"key": key, "time": at(seconds), "value": rng.choice([None, *range(5)])}
        for key, seconds in sorted(key_time_pairs, key=repr)
    ]


def test_with_lag_matches_window_lag(spark):
    events_df = frame(spark, generate_events(1, 400), EVENT_SCHEMA)
    expected_lag = F.lag("value").over(Window.partitionBy("key").orderBy("time"))
    actual_df = timeline.with_lag(events_df, ["key"], ["time"], ["value"])
    assert_same_rows(actual_df, events_df.withColumn("previous_value", expected_lag))


def test_as_of_join_matches_latest_change_at_or_before_each_event(spark):
    events = generate_events(2, 300) * 2
    changes = generate_events(3, 80)
    changes_df = frame(spark, changes, EVENT_SCHEMA).withColumnRenamed("time", "since")
    events_df = frame(spark, events, EVENT_SCHEMA).drop("value")
    actual = collect_records(
        timeline.join_as_of(events_df, changes_df, ["key"], "time", "since")
    )
    assert len(actual) == len(events)
    for row in actual:
        prior_changes = [
            (change["time"], change["value"])
            for change in changes
            if change["key"] == row.key and change["time"] <= row.time
        ]
        assert (row.since, row.value) == max(prior_changes, default=(None, None))


def test_span_sum_includes_start_and_excludes_end(spark):
    span_starts = generate_events(4, 100)
    events = generate_events(5, 500)
    duration = timedelta(minutes=30)
    spans_df = frame(spark, span_starts, EVENT_SCHEMA).withColumnRenamed(
        "time", "span_start"
    )
    totals_df = timeline.sum_events_in_span(
        spans_df, frame(spark, events, EVENT_SCHEMA), ["key"], "time", duration
    )
    actual = collect_rows(totals_df)
    assert len(actual) == len(span_starts)
    for key, start, total in actual:
        span_events = [
            e
            for e in events
            if e["key"] == key and start <= e["time"] < start + duration
        ]
        assert total == sum(event["value"] or 0 for event in span_events)


def test_global_rank_has_no_gaps_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked_df = with_global_rank(session.range(1000), [F.desc("id")], "place")
    assert collect_rows(ranked_df) == [(i, 1000 - i) for i in range(1000)]
