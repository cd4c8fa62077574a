"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from panelcast.queries.definitions import load_definition
from panelcast.schema import PANEL_DDL
from tests.awkward_tables import SCHEMAS, monday

# Simulate cluster-scale plans, where no table is small enough to broadcast and groups span many partitions.
CLUSTER_PLAN_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def query_definition_rows(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition against the tables in `data_dir` and return the rows as dicts."""
    result = connect_duckdb(data_dir).sql(load_definition(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def query_definition_pandas(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL definition and return a pandas DataFrame.

    The sine and cosine features are rounded so that symmetric weeks are exactly equal, as in the library.
    """
    return pd.DataFrame(query_definition_rows(name, data_dir)).round(
        {"week_sin": 13, "week_cos": 13}
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point noise does not reorder rows."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance of 1e-9 for doubles."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `result` has the same columns and rows as the output of the named SQL definition."""
    expected = connect_duckdb(data_dir).sql(load_definition(name))
    assert result.columns == expected.columns
    # Compare dates as days since the epoch, because Python cannot represent dates before year 1.
    date_columns = [column for column, dtype in result.dtypes if dtype == "date"]
    select_exprs = (
        f"{column} - DATE '1970-01-01'" if column in date_columns else column
        for column in expected.columns
    )
    normalized_df = result.withColumns(
        {column: unix_date(column) for column in date_columns}
    )
    assert_same_rows(normalized_df, expected.select(", ".join(select_exprs)).fetchall())


def series_rows(
    orders: Iterable, box_type: str = "A", market: int = 1, marketing=(), holidays=()
) -> list[tuple]:
    """Build consecutive weekly panel rows for one series; `marketing` and `holidays` are zero-based week indices."""
    return [
        (
            market,
            monday(week),
            box_type,
            None if count is None else float(count),
            100.0 + week,
            50.0,
        )
        + (week in marketing, week in holidays)
        for week, count in enumerate(orders)
    ]


def make_panel(spark: SparkSession, *series: list[tuple]) -> DataFrame:
    """Create a panel DataFrame from row lists returned by `series_rows`."""
    return spark.createDataFrame([row for rows in series for row in rows], PANEL_DDL)


def column(table: DataFrame, name: str, order_by: str = "week") -> list:
    """Collect the values of column `name`, sorted by column `order_by`."""
    return [row[name] for row in sorted(table.collect(), key=lambda row: row[order_by])]


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]):
    """Override Spark session settings within a `with` block and restore them on exit."""
    original_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(table: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return table._jdf.queryExecution().executedPlan().toString()


def get_final_plan(table: DataFrame) -> str:
    """Execute the DataFrame and return the final plan chosen by adaptive query execution (AQE)."""
    table.collect()
    return physical_plan(table).partition("\n+- == Initial Plan ==")[0]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedJobFailure
