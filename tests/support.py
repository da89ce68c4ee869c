"""Helpers for building inputs and comparing results."""

import os
import tracemalloc
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkmine.sources.tables import SCHEMAS, table_path

# Make small inputs use the same plans as large ones: multiple shuffle partitions and no broadcast joins.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def data_dir(name: str) -> str:
    """Return the directory of a generated dataset, such as "sf0.01"."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema such as ``"id bigint, name string"``."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the plan that was executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_shuffle_bytes(
    spark: SparkSession, func: Callable[[], object]
) -> tuple[object, int]:
    """Call ``func`` and return its result and the shuffle bytes it wrote. Requires a local session."""

    def get_total_shuffle_bytes() -> int:
        sc = spark._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return func(), get_total_shuffle_bytes() - bytes_before


def read_report_text(report_dir: Path | str) -> str:
    """Read a report's part files and concatenate them in filename order."""
    return "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(report_dir).glob("part-*"))
    )


def run_duckdb_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(table_path(tables_dir, name))
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=2e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatches = [
                (a, b) for a, b in row_pairs if a[field.name] != b[field.name]
            ]
            raise AssertionError(
                f"{len(mismatches)} rows differ in {field.name}, first {mismatches[0]}"
            )
