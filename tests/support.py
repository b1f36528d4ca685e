"""Helpers for building small tables and comparing results."""

import math
import shutil
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tonevol import definitions
from tonevol.operators.boosting import Boosting
from tonevol.sources import schemas

# Enough to learn a synthetic effect while training in seconds.
FAST_BOOSTING_SETTINGS = Boosting(trees=8, learning_rate=0.2)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
TABLES = {
    **schemas.TABLES,
    "post_archive": {
        "archive_id": "bigint",
        "created": "string",
        "body": "string",
        "sentiment": "int",
    },
    "forum_posts": {
        "message_id": "bigint",
        "ticker": "string",
        "post_date": "string",
        "message": "string",
    },
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after the start of the study period."""
    return date(2020, 1, 1) + timedelta(days=offset)


def create_arrow_table(rows: Iterable, schema: Mapping[str, str]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable, schema: str | Mapping[str, str]
) -> DataFrame:
    """A DataFrame from rows and a schema such as ``"ticker string, date date"``."""
    if isinstance(schema, str):
        schema = dict(field.split() for field in schema.split(", "))
    return spark.createDataFrame(create_arrow_table(rows, schema))


def append_input_rows(input_dir: Path, table: str, rows: Iterable) -> None:
    """Append rows to a table in ``input_dir`` as a new Parquet part file."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(rows, TABLES[table]),
        table_dir / f"part-{part_number}.parquet",
    )


def copy_tables_except(source: str, target: Path, *excluded_tables: str) -> Path:
    """Copy ``source`` to ``target/input`` without the excluded tables and return the new path."""
    ignore = shutil.ignore_patterns(*[f"{table}.parquet" for table in excluded_tables])
    return shutil.copytree(source, target / "input", ignore=ignore)


def read_text(output_dir: Path) -> str:
    """Read and concatenate the text part files in a Spark output directory."""
    return "".join(
        file.read_text(encoding="utf-8") for file in sorted(output_dir.glob("part-*"))
    )


def fail_once(
    monkeypatch, target: type, method: str, after_running: bool = False, call: int = 1
) -> None:
    """Patch a method to raise once, on call number ``call``, to simulate a node failure."""
    original = getattr(target, method)
    call_counter = count(1)

    def inject_failure(*args):
        if next(call_counter) < call:
            return original(*args)
        monkeypatch.setattr(target, method, original)
        if after_running:
            original(*args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(target, method, inject_failure)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config. A value of None unsets the key."""

    def apply_conf(conf: Mapping[str, object]) -> None:
        for key, value in conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_conf = {key: spark.conf.get(key, None) for key in changes}
    apply_conf(changes)
    try:
        yield
    finally:
        apply_conf(original_conf)


def get_shuffle_partition_sizes(df: DataFrame) -> list[list[int]]:
    """Return the partition sizes in bytes for each shuffle. ``df`` must already have been collected."""
    sizes = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return sizes


def run_sql_definition(name: str, input_dir: str | Path) -> pa.Table:
    """Run a SQL definition in DuckDB against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(definitions.sql(name)).to_arrow_table()


def records(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Convert a result to plain dicts, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return [
        {name: _to_python_value(value) for name, value in row.items()} for row in rows
    ]


def collect_column(
    df: DataFrame, column: str, order_by: str | list[str] = "date"
) -> list:
    """Collect a column's values, sorted by ``order_by``."""
    return [row[column] for row in records(df.orderBy(order_by).select(column))]


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to a pandas DataFrame."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pandas()


def _to_python_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value.item() if hasattr(value, "item") else value


def _sort_key(row: dict) -> tuple:
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, float | None)
    ]
    return exact_values, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(records(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _is_close(actual_row[name], value, tolerance)
        }
        assert (
            not mismatches
        ), f"(actual, expected) {mismatches} in the row {expected_row}"


def assert_rows(
    actual: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame's rows match the expected tuples, ignoring row order."""
    assert_same_rows(
        actual,
        [dict(zip(actual.columns, row, strict=True)) for row in expected],
        tolerance,
    )
