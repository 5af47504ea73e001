"""Track which raw table loads have been processed, so that each is applied exactly once.

A load is all rows with the same ``loaded_at``. New loads are first recorded as planned, with one
increment per load date, and each increment is marked once it has been applied. An interrupted
increment is therefore retried with the same loads, and a load that commits after its date was
applied gets a separate increment.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from driftboard.functions.times import utc_date
from driftboard.jobs.conservation import require_equal
from driftboard.sources import parquet, schemas, storage
from driftboard.sources.scratch import materialise
from driftboard.sources.staged import stored_days

_PLANNED_LOAD_SCHEMA = schemas.build_struct(
    loaded_at=schemas.TIMESTAMP,
    n_rows=schemas.BIGINT,
    run=schemas.INT,
    planned_date=DateType(),
)


@dataclass(frozen=True, order=True)
class Increment:
    """The loads that one run discovered for one load date."""

    run: int
    load_date: date

    @property
    def name(self) -> str:
        """The unique name of this increment."""
        return f"{self.load_date}_{self.run}"

    @property
    def folder(self) -> str:
        """The relative partition path in a table partitioned by ``LoadLedger.INCREMENT``."""
        return f"run={self.run}/planned_date={self.load_date}"


@dataclass(frozen=True)
class LoadLedger:
    """Tracks planned and applied increments under ``folder``."""

    INCREMENT = ("run", "planned_date")

    spark: SparkSession
    folder: str

    def applied(self) -> list[Increment]:
        """Return the completed increments in the order they were applied."""
        marker_parts = (
            name.split("_") for name in storage.list_dir(self.spark, self._marks)
        )
        return sorted(
            Increment(int(run), date.fromisoformat(day)) for day, run in marker_parts
        )

    def plan(self, raw_df: DataFrame) -> list[Increment]:
        """Record the new loads in ``raw_df`` and return all pending increments."""
        load_counts_df = raw_df.groupBy("loaded_at").agg(F.count("*").alias("n_rows"))
        known_counts_df = self._planned().select(
            "loaded_at", F.col("n_rows").alias("n_known")
        )
        unmatched_df = load_counts_df.join(known_counts_df, "loaded_at", "left").filter(
            "n_rows IS DISTINCT FROM n_known"
        )
        unmatched_df = materialise(
            unmatched_df.withColumn("planned_date", utc_date("loaded_at")), "loads"
        )
        n_unmatched, n_changed = unmatched_df.agg(
            F.count("*"), F.count("n_known")
        ).first()
        require_equal("loads whose rows changed after they were taken in", 0, n_changed)

        n_runs = len(storage.list_partition_values(self.spark, self._plans, "run"))
        if n_unmatched:
            new_loads_df = unmatched_df.drop("n_known")
            parquet.replace_table(
                new_loads_df, f"{self._plans}/run={n_runs}", ["planned_date"]
            )
        last_applied = max(self.applied(), default=Increment(0, date.min))
        planned_increments = (
            Increment(run, day)
            for run in range(last_applied.run, n_runs + 1)
            for day in stored_days(
                self.spark, f"{self._plans}/run={run}", "planned_date"
            )
        )
        return [
            increment for increment in planned_increments if increment > last_applied
        ]

    def loads_from(self, start: Increment) -> DataFrame:
        """Return ``loaded_at`` and the increment columns for each load from ``start`` onwards."""
        run, day = map(F.col, self.INCREMENT)
        is_pending = (run > start.run) | ((run == start.run) & (day >= start.load_date))
        return self._planned().filter(is_pending).drop("n_rows")

    def mark(self, increment: Increment) -> None:
        """Write a marker file recording that the increment has been applied to all tables."""
        storage.touch(self.spark, f"{self._marks}/{increment.name}")

    def _planned(self) -> DataFrame:
        return parquet.read_or_empty(self.spark, self._plans, _PLANNED_LOAD_SCHEMA)

    @property
    def _plans(self) -> str:
        return f"{self.folder}/planned"

    @property
    def _marks(self) -> str:
        return f"{self.folder}/done"
