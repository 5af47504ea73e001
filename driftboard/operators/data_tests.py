"""Declarative data quality tests. Each counts failures independently and never drops rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftboard.functions.measures import total
from driftboard.operators.joins import union_by_name

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class DataTest:
    """A named test of one column, with the aggregate that counts its failures.

    The aggregate runs over the table's rows or, if ``per_value``, over the column's distinct
    values with their ``n_rows``. Up to ``tolerated`` failures produce a warning, not an error.
    """

    name: str
    column: str
    failures: Column
    per_value: bool = False
    parent: DataFrame | None = None
    tolerated: int = 0

    def warn_up_to(self, max_failures: int) -> "DataTest":
        """Return a copy of this test that reports an error only above ``max_failures``."""
        return replace(self, tolerated=max_failures)


def expect_no_rows(name: str, column: str, violation: Column) -> DataTest:
    """Build a test that counts the rows matching ``violation``."""
    return DataTest(name, column, F.count_if(violation))


def not_null(column: str) -> DataTest:
    """Build a test that counts null values."""
    return expect_no_rows("not_null", column, F.isnull(column))


def unique(column: str) -> DataTest:
    """Build a test that counts the distinct non-null values that occur more than once."""
    return DataTest("unique", column, F.count_if(F.col("n_rows") > 1), per_value=True)


def accepted_values(column: str, *values: str) -> DataTest:
    """Build a test that counts the distinct non-null values not in ``values``."""
    invalid_value = F.when(~F.col(column).isin(*values), F.col(column))
    return DataTest("accepted_values", column, F.count_distinct(invalid_value))


def relationship(column: str, parent_df: DataFrame) -> DataTest:
    """Build a foreign key test that counts rows whose non-null ``column`` isn't in the parent."""
    match_flag = f"_parent_has_{column}"
    parent_keys = parent_df.select(column, F.lit(True).alias(match_flag)).distinct()
    n_orphans = total(F.when(F.isnull(match_flag), F.col("n_rows")))
    return DataTest(
        "relationships", column, n_orphans, per_value=True, parent=parent_keys
    )


def run_tests(model: str, df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return each test's failure count and status. All row-level tests run in a single pass."""
    row_tests = [test for test in tests if not test.per_value]
    results = [_aggregate_test_results(model, df, row_tests)] if row_tests else []
    for test in tests:
        if test.per_value:
            non_null_df = df.filter(F.isnotnull(test.column))
            value_counts = non_null_df.groupBy(test.column).agg(
                F.count("*").alias("n_rows")
            )
            if test.parent is not None:
                value_counts = value_counts.join(test.parent, test.column, "left")
            results.append(_aggregate_test_results(model, value_counts, [test]))
    return union_by_name(*results)


def _aggregate_test_results(
    model: str, df: DataFrame, tests: Sequence[DataTest]
) -> DataFrame:
    def build_result(test: DataTest) -> Column:
        status = F.when(test.failures == 0, PASS).when(
            test.failures <= test.tolerated, WARN
        )
        return F.struct(
            F.lit(model).alias("model"),
            F.lit(test.name).alias("test"),
            F.lit(test.column).alias("column_name"),
            test.failures.alias("failures"),
            status.otherwise(ERROR).alias("status"),
        )

    return df.agg(F.array(*map(build_result, tests)).alias("outcomes")).select(
        F.inline("outcomes")
    )
