"""State persisted between micro-batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftboard.sources import parquet, storage

_STEP_MARKER_PREFIX = "_STEP_"


@dataclass(frozen=True)
class DoubleBufferedState:
    """State stored in two directories that are written alternately.

    Each step reads one directory and writes the other, so a step replayed after a crash starts
    from the same state as its first attempt.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def latest(self) -> DataFrame:
        """Read the latest saved state, or an empty DataFrame if there is none."""
        return self.before(self._next_step())

    def advance(self, df: DataFrame) -> None:
        """Save the state as the next step. Use only for idempotent updates."""
        self.save(self._next_step(), df)

    def before(self, step: int) -> DataFrame:
        """Read the latest state saved before ``step``, or an empty DataFrame if there is none."""
        previous_path = self._folder_before(step)
        if previous_path is None:
            return parquet.create_empty_df(self.spark, self.schema)
        return parquet.read(self.spark, previous_path, self.schema)

    def save(self, step: int, df: DataFrame) -> DataFrame:
        """Save the state for ``step`` and read it back."""
        previous_path = self._folder_before(step)
        target_path = next(path for path in self._sides() if path != previous_path)
        saved_state = parquet.overwrite_table(
            df.select(*self.schema.names), target_path
        )
        storage.touch(self.spark, f"{target_path}/{_STEP_MARKER_PREFIX}{step}")
        return saved_state

    def _next_step(self) -> int:
        return max(self._saved(), default=-1) + 1

    def _sides(self) -> tuple[str, str]:
        return f"{self.folder}/a", f"{self.folder}/b"

    def _saved(self) -> dict[int, str]:
        return {
            int(name.removeprefix(_STEP_MARKER_PREFIX)): path
            for path in self._sides()
            for name in storage.list_dir(self.spark, path)
            if name.startswith(_STEP_MARKER_PREFIX)
        }

    def _folder_before(self, step: int) -> str | None:
        paths_by_step = self._saved()
        return paths_by_step.get(
            max(
                (saved_step for saved_step in paths_by_step if saved_step < step),
                default=None,
            )
        )
