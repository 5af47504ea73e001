"""Incrementally update the predictions, arrivals and daily mart tables.

An increment consists of the new loads for one UTC date. All three tables are partitioned by day,
and an increment rewrites only the affected partitions, so the cost of a run does not grow with the
history. An increment is marked as applied only after every table is updated; if a run fails before
then, the increment is safely reapplied.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.times import shift_timestamp, utc_date
from driftboard.jobs.load_ledger import LoadLedger
from driftboard.operators import reliability, warehouse
from driftboard.operators.timeline import collect_distinct_dates
from driftboard.sources import parquet, storage
from driftboard.sources.scratch import new_scratch_path
from driftboard.sources.staged import DAY_COLUMN, NewDays, StagedTable, stored_days

logger = logging.getLogger(__name__)

# Partition value for predictions with a missing or unparseable event time.
_NULL_DATE_SENTINEL = date(1970, 1, 1)

# How far before the last applied date a run checks for late-arriving loads.
RECHECK_LOOKBACK = timedelta(days=7)


class Layer(IntEnum):
    """The highest warehouse layer to update. Each layer depends on those below it."""

    PREDICTIONS = 1
    ARRIVALS = 2
    DAILY_MART = 3


class IncrementalWarehouse:
    """Maintains the tables under ``root``, up to ``top_layer``, from the ``raw`` table."""

    def __init__(self, raw: DataFrame, root: str, top_layer: Layer = Layer.DAILY_MART):
        self.raw = raw
        self.root = root
        self.top = top_layer
        self.spark = raw.sparkSession

        predictions_df = _build_predictions(warehouse.to_prediction_rows(raw))
        arrivals_df = _build_arrivals(predictions_df)
        self.predictions = self._table("predictions", predictions_df)
        self.arrivals = self._table("arrivals", arrivals_df)
        self.daily_mart = self._table(
            "mart_daily", reliability.aggregate_by_day(arrivals_df)
        )

    def applied_dates(self) -> list[date]:
        """Return the load dates already applied to the tables, oldest first."""
        layers = storage.list_dir(self.spark, f"{self.root}/applied")
        if layers and layers != [self.top.name.lower()]:
            raise ValueError(
                f"{self.root} is kept up to {layers[0]}; another layer needs its own"
            )
        return sorted({increment.load_date for increment in self._ledger.applied()})

    def catch_up(
        self, run_date: date | None = None, lookback: timedelta = RECHECK_LOOKBACK
    ) -> list[date]:
        """Apply all new loads up to ``run_date`` and return their load dates.

        Late-committed loads are detected as far back as ``lookback`` before the last applied date.
        """
        applied_dates = self.applied_dates()
        since = applied_dates[-1] - lookback if applied_dates else None
        pending_increments = self._ledger.plan(
            warehouse.filter_by_load_date(self.raw, since, run_date)
        )
        if not pending_increments:
            return []

        load_dates = [increment.load_date for increment in pending_increments]
        loads_df = self._ledger.loads_from(pending_increments[0])
        updates_df = warehouse.to_prediction_rows(
            warehouse.filter_by_load_date(self.raw, min(load_dates), max(load_dates))
        )
        # Parse all increments in one pass, then get their event days from the partition paths.
        scratch_path = new_scratch_path(self.spark, "increments")
        increments_df = updates_df.join(loads_df, "loaded_at").withColumn(
            DAY_COLUMN, _event_day()
        )
        increments_df.write.partitionBy(*LoadLedger.INCREMENT, DAY_COLUMN).parquet(
            scratch_path
        )

        for increment in pending_increments:
            if days := stored_days(
                self.spark, increment_path := f"{scratch_path}/{increment.folder}"
            ):
                self._apply(
                    increment.name,
                    parquet.read(self.spark, increment_path, updates_df.schema),
                    days,
                )
            self._ledger.mark(increment)
        return load_dates

    def _apply(
        self, increment_name: str, updates_df: DataFrame, days: list[date]
    ) -> None:
        self.predictions.rewrite_days(
            increment_name, lambda: self._merged_predictions(updates_df, days)
        )
        logger.info(
            "the loads of %s touch %d days of predictions", increment_name, len(days)
        )

        if self.top >= Layer.ARRIVALS:
            affected_days = self.arrivals.rewrite_days(
                increment_name, lambda: self._merged_arrivals(days)
            )
            if self.top >= Layer.DAILY_MART:
                self.daily_mart.rewrite_days(
                    increment_name, lambda: self._summarised(affected_days)
                )

    def _merged_predictions(self, updates_df: DataFrame, days: list[date]) -> NewDays:
        existing_df = self.predictions.read_days(days).select(*updates_df.columns)
        return _build_predictions(existing_df.unionByName(updates_df)), days

    def _merged_arrivals(self, changed_days: list[date]) -> NewDays:
        """Rebuild arrivals within one trip gap of a changed day, leaving all others unchanged.

        A rebuilt arrival's predictions come from the changed days or from existing arrivals within
        the same gap, so reading the days those span is enough, even for a multi-day arrival.
        """
        is_affected = _is_near_days(changed_days)
        candidates_df = self.arrivals.read_days(
            _candidate_end_dates(changed_days, self.predictions.days())
        )
        spanned_day = F.explode(F.sequence(utc_date("first_event_seen"), DAY_COLUMN))
        days = sorted(
            {
                *changed_days,
                *collect_distinct_dates(candidates_df.filter(is_affected), spanned_day),
            }
        )
        rebuilt_df = _build_arrivals(self.predictions.read_days(days)).filter(
            is_affected
        )
        return (
            self.arrivals.read_days(days).filter(~is_affected).unionByName(rebuilt_df),
            days,
        )

    def _summarised(self, days: list[date]) -> NewDays:
        return reliability.aggregate_by_day(self.arrivals.read_days(days)), days

    def _table(self, name: str, template_df: DataFrame) -> StagedTable:
        path = f"{self.root}/{name}"
        staging_path = f"{self.root}/staging/{name}"
        return StagedTable(self.spark, path, staging_path, template_df.schema)

    @property
    def _ledger(self) -> LoadLedger:
        return LoadLedger(self.spark, f"{self.root}/applied/{self.top.name.lower()}")


def _event_day() -> Column:
    return F.coalesce(utc_date("event_ts"), F.lit(_NULL_DATE_SENTINEL))


def _build_predictions(prediction_rows_df: DataFrame) -> DataFrame:
    return warehouse.merge_predictions(prediction_rows_df).withColumn(
        DAY_COLUMN, _event_day()
    )


def _build_arrivals(predictions_df: DataFrame) -> DataFrame:
    """Build arrivals with ``complete_on``, the load date of each arrival's last new prediction."""
    arrivals_df = warehouse.arrivals(predictions_df, greatest=("first_loaded_at",))
    date_columns = {
        "complete_on": utc_date("first_loaded_at"),
        DAY_COLUMN: utc_date("last_event_seen"),
    }
    return arrivals_df.withColumns(date_columns).drop("first_loaded_at")


def _candidate_end_dates(
    changed_days: Sequence[date], existing_days: Sequence[date]
) -> list[date]:
    """Return possible arrival end dates, from the day before each change to the next empty day."""
    start_ordinals = {
        day.toordinal() - offset for day in changed_days for offset in (0, 1)
    }
    candidate_ordinals: set[int] = set()
    for ordinal in map(date.toordinal, existing_days):
        if ordinal in start_ordinals or ordinal - 1 in candidate_ordinals:
            candidate_ordinals.add(ordinal)
    return [date.fromordinal(ordinal) for ordinal in candidate_ordinals]


def _is_near_days(days: Sequence[date]) -> Column:
    earliest = utc_date(shift_timestamp("first_event_seen", -rules.TRIP_GAP))
    latest = utc_date(shift_timestamp("last_event_seen", rules.TRIP_GAP))
    return F.exists(F.lit(list(days)), lambda day: day.between(earliest, latest))
