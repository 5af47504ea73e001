import pytest

from driftboard.jobs.conservation import CountMismatchError
from driftboard.jobs.incremental import IncrementalWarehouse
from driftboard.operators import reliability, warehouse
from driftboard.sources import parquet, schemas
from tests.comparison import assert_same_rows, collect_rows
from tests.feed import (
    DAY_S,
    HOUR_S,
    at,
    make_board_row,
    frame,
    make_raw_rows,
    make_trip,
)

MIDNIGHT_S = 12 * HOUR_S
DAY_ONE, DAY_TWO, DAY_THREE = (at(day_offset * DAY_S).date() for day_offset in range(3))

# Two fragments of one trip fall on either side of midnight; a late-arriving row bridges the gap.
TRIP_FRAGMENTS = [
    make_board_row(MIDNIGHT_S - 500, 900),
    make_board_row(MIDNIGHT_S + 500),
]
BRIDGING_ROW = make_board_row(MIDNIGHT_S + 10, 500)
RAW_LOAD_ROWS = [
    *make_raw_rows([*make_trip(-9 * DAY_S), *TRIP_FRAGMENTS], DAY_S),
    *make_raw_rows([BRIDGING_ROW, TRIP_FRAGMENTS[1]], 2 * DAY_S),
]


@pytest.fixture
def tables(spark, tmp_path):
    return IncrementalWarehouse(
        frame(spark, RAW_LOAD_ROWS, schemas.RAW_TEXT_ROW), str(tmp_path)
    )


def assert_matches_full_build(tables):
    arrivals_df = warehouse.arrivals(
        warehouse.predictions(warehouse.stage_raw_rows(tables.raw))
    )
    assert_same_rows(tables.arrivals.read().select(arrivals_df.columns), arrivals_df)
    assert_same_rows(
        tables.daily_mart.read(), reliability.aggregate_by_day(arrivals_df)
    )
    n_loaded = tables.raw.count()
    assert (
        sum(n for (n,) in collect_rows(tables.predictions.read().select("n_copies")))
        == n_loaded
    )


def test_late_row_merges_trip_across_midnight_without_rewriting_other_partitions(
    tables, tmp_path
):
    def list_old_partition_files():
        return sorted(tmp_path.glob(f"*/day={at(-9 * DAY_S).date()}/*.parquet"))

    assert tables.catch_up(DAY_ONE) == []
    assert tables.catch_up(DAY_TWO) == [DAY_TWO]
    assert collect_rows(tables.daily_mart.read().select("day"))[1:] == [
        (DAY_ONE,),
        (DAY_TWO,),
    ]
    files_before = list_old_partition_files()

    assert tables.catch_up() == [DAY_THREE]
    assert tables.catch_up() == []
    assert collect_rows(tables.daily_mart.read().select("day"))[1:] == [(DAY_TWO,)]
    assert collect_rows(tables.arrivals.read().select("complete_on")) == [
        (DAY_TWO,),
        (DAY_THREE,),
    ]
    assert len(files_before) == 3 and list_old_partition_files() == files_before
    assert_matches_full_build(tables)


def test_late_row_extends_multi_day_trip(spark, tmp_path):
    multi_day_trip = [make_board_row(seconds) for seconds in range(0, 3 * DAY_S, 600)]
    late_rows = [make_board_row(-600), make_board_row(0, event_ts=None)]
    raw_rows = make_raw_rows(multi_day_trip, 3 * DAY_S) + make_raw_rows(
        late_rows, 4 * DAY_S
    )
    tables = IncrementalWarehouse(
        frame(spark, raw_rows, schemas.RAW_TEXT_ROW), str(tmp_path)
    )
    tables.catch_up()
    assert collect_rows(tables.arrivals.read().select("n_predictions")) == [
        (len(multi_day_trip) + 1,)
    ]
    assert_matches_full_build(tables)


def test_rerun_recovers_from_failure_between_table_writes(tables, monkeypatch):
    tables.catch_up(DAY_TWO)
    replace_partitions = parquet.replace_partitions

    def fail_after_arrivals_write(rows, path, partition_by):
        replace_partitions(rows, path, partition_by)
        if path == tables.arrivals.path:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(parquet, "replace_partitions", fail_after_arrivals_write)
        tables.catch_up()
    assert tables.applied_dates() == [DAY_TWO]
    assert tables.catch_up() == [DAY_THREE]
    assert_matches_full_build(tables)


def test_late_load_for_applied_date_is_processed_once(spark, tables):
    tables.catch_up()

    def with_extra_raw_rows(rows):
        return IncrementalWarehouse(
            frame(spark, RAW_LOAD_ROWS + rows, schemas.RAW_TEXT_ROW), tables.root
        )

    updated_tables = with_extra_raw_rows(
        make_raw_rows([BRIDGING_ROW, make_board_row(0)], DAY_S + 60)
    )
    assert (updated_tables.catch_up(), updated_tables.catch_up()) == ([DAY_TWO], [])
    assert_matches_full_build(updated_tables)
    with pytest.raises(CountMismatchError):
        with_extra_raw_rows(make_raw_rows([make_board_row(0)], DAY_S)).catch_up()
