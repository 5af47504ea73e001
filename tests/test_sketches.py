"""Check that approximate aggregates stay within their stated error bounds."""

from collections import defaultdict

from driftboard.plans import profiling, reliability
from tests.comparison import collect_records, collect_rows, run_named_query


def group_by_rollup_levels(rows, time_column):
    groups = defaultdict(list)
    for row in rows:
        if row.line_id is not None:
            groups["line_day", row.line_id, getattr(row, time_column).date()].append(
                row
            )
            groups["line", row.line_id, None].append(row)
            groups["network", None, None].append(row)
    return groups


def assert_ranks_within(tolerance, values, quantiles, estimates):
    assert estimates == sorted(estimates)
    for quantile, estimate in zip(quantiles, estimates, strict=True):
        assert min(values) <= estimate <= max(values)
        assert (
            sum(value < estimate for value in values) / len(values)
            <= quantile + tolerance
        )
        assert (
            sum(value <= estimate for value in values) / len(values)
            >= quantile - tolerance
        )


def test_delay_percentiles_are_within_rank_error_bound(spark, data_dir):
    arrivals = collect_records(run_named_query(data_dir, "arrivals_batch"))
    measured_arrivals = [a for a in arrivals if a.completed and a.delay_s is not None]
    groups = group_by_rollup_levels(measured_arrivals, "last_event_seen")
    actual = collect_rows(reliability.approx_delay_percentiles(spark, data_dir))
    assert len(actual) == len(groups)
    for level, line_id, day, n_measured, *estimates in actual:
        delays = [arrival.delay_s for arrival in groups[level, line_id, day]]
        assert n_measured == len(delays)
        assert_ranks_within(0.01, delays, [0.5, 0.95, 0.99], estimates)


def test_lag_percentiles_are_within_rank_error_bound(spark, data_dir):
    lags_by_day = defaultdict(list)
    for row in collect_records(run_named_query(data_dir, "landed_rows")):
        if row.event_type == "arrival" and row.ingested_at is not None:
            lag = row.ingested_at - row.event_ts
            lags_by_day[row.ingested_at.date()].append(lag // lag.resolution)
    actual = collect_rows(profiling.approx_skew_percentiles(spark, data_dir))
    assert len(actual) == len(lags_by_day)
    for day, n_rows, *estimates, max_lag in actual:
        assert (n_rows, max_lag) == (len(lags_by_day[day]), max(lags_by_day[day]))
        assert_ranks_within(0.0005, lags_by_day[day], [0.5, 0.99, 0.999], estimates)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = group_by_rollup_levels(
        collect_records(run_named_query(data_dir, "kept_rows")), "event_ts"
    )
    actual = collect_rows(profiling.approx_distinct_rollup(spark, data_dir))
    assert len(actual) == len(groups)
    for level, line_id, day, n_rows, *estimates in actual:
        rows = groups[level, line_id, day]
        keys = [
            (row.line_id, row.vehicle_id, row.naptan_id, row.event_ts) for row in rows
        ]
        assert n_rows == len(keys)
        for estimate, exact in zip(
            estimates, [len(set(keys)), len({key[:2] for key in keys})]
        ):
            assert abs(estimate - exact) <= max(3, 0.05 * exact)
