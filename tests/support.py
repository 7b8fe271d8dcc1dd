"""Test helpers for comparing rows and inspecting query plans."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfscan.sources.tables import SCHEMAS
from shelfscan.sources.versions import VersionedTable


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation error."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, list) and isinstance(right, list):
            return len(left) == len(right) and all(map(values_match, left, right))
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(values_match, actual_row, expected_row)
        ):
            raise AssertionError(
                f"{len(actual)} rows for {len(expected)}; first difference:\n{actual_row}\n{expected_row}"
            )
    assert len(actual) == len(expected)


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema. Rows default to index ``shop`` and type ``product``."""
    return spark.createDataFrame(
        [{"index_name": "shop", "index_type": "product"} | row for row in rows],
        SCHEMAS[table],
    )


def make_skewed_store(spark: SparkSession, n_docs: int) -> DataFrame:
    """Create a store with a third of its documents in the ``hot`` collection. Every title contains ``common``."""
    return spark.range(n_docs).selectExpr(
        "if(id % 3 = 0, 'hot', concat('c', id % 500)) AS index_name",
        "'t' AS index_type",
        "lpad(id, 6, '0') AS doc_id",
        "concat('common w', id % 7) AS title",
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().rpartition(
        "== Initial Plan =="
    )[0] or get_initial_plan(df)


def count_table_scans(table: str, df: DataFrame) -> int:
    """Execute the DataFrame and count the scans of the table in its final plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        return get_final_plan(df).count(f"/{table}.parquet")


def get_initial_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started within the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def stopped_at_write(table: str, after: int) -> Iterator[None]:
    """Inject a failure once ``after`` versions of the table are written, and assert that the block raises it."""
    original_add = VersionedTable.add
    written_tables = []

    def add_then_fail(self, *args, **kwargs):
        version = original_add(self, *args, **kwargs)
        written_tables.append(self.root.rpartition("/")[2])
        if written_tables.count(table) == after:
            raise InterruptedError("stopped by the test")
        return version

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionedTable, "add", add_then_fail)
        yield
