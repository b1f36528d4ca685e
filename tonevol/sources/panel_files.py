"""Read and write panels, reports and result tables.

Each writer outputs to a named subdirectory of the given directory. A rerun overwrites only that
subdirectory.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.runtime import concurrently
from tonevol.sources import schemas

# RFC 4180 quoting, with whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "lineSep": "\n", "nullValue": "", "emptyValue": ""}
CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "enforceSchema": False}
READ_OPTIONS = {"parquet": {}, "csv": CSV_READ_OPTIONS, "json": {}}

# Multiline CSV files are not splittable, so each must be small enough for a single task.
ROWS_PER_CSV_FILE = 500_000


def write_panel(panel: DataFrame, folder: str, fmt: str = "csv") -> str:
    """Write the panel to ``<folder>/saved_panel.<fmt>`` and return that path.

    In CSV, nulls, NaNs and empty strings are all written as empty fields.
    """
    path = f"{folder}/saved_panel.{fmt}"
    options = {}
    if fmt == "csv":
        double_cols = [
            name for name, data_type in panel.dtypes if data_type == "double"
        ]
        panel = panel.withColumns(
            {name: F.nanvl(name, F.lit(None)) for name in double_cols}
        )
        options = {**CSV_WRITE_OPTIONS, "maxRecordsPerFile": ROWS_PER_CSV_FILE}
    panel.write.save(path, fmt, "overwrite", **options)
    return path


def read_panel(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    schema: Mapping[str, str] = schemas.RAW_PANEL,
) -> DataFrame:
    """Read the ``schema`` columns present in a stored panel, ignoring column order and case.

    Parquet columns keep their stored types. In text formats, values that cannot be cast to the
    declared type become null.
    """
    df = spark.read.load(
        path, fmt, stored_schema(spark, path, fmt, schema), **READ_OPTIONS[fmt]
    )
    return select_declared_columns(df, fmt, schema)


def select_declared_columns(
    df: DataFrame, fmt: str, schema: Mapping[str, str] = schemas.RAW_PANEL
) -> DataFrame:
    """Select the ``schema`` columns present in a panel that was read with its ``stored_schema``."""
    existing_cols = {name.lower() for name in df.columns}
    if fmt == "parquet":
        return df.selectExpr(*[name for name in schema if name in existing_cols])
    return df.selectExpr(
        *[
            f"try_cast({name} AS {schema[name]}) AS {name}"
            for name in schema
            if name in existing_cols
        ]
    )


def stored_schema(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: Mapping[str, str] = schemas.RAW_PANEL,
) -> str:
    """Return the DDL schema to use when reading a panel's files."""
    if fmt != "csv":
        return spark.read.load(path, fmt).schema.toDDL()
    header = spark.read.csv(path, **CSV_READ_OPTIONS).columns
    declared_types = {name: schema.get(name.lower(), "string") for name in header}
    # Tools without nullable integers write 53 as 53.0 when a column contains nulls.
    read_schema = {
        name: "decimal(19,0)" if data_type in ("int", "bigint") else data_type
        for name, data_type in declared_types.items()
    }
    return schemas.to_ddl(read_schema)


def write_report(lines: DataFrame, folder: str, name: str) -> str:
    """Write an ordered single-column DataFrame to ``<folder>/<name>`` as UTF-8 text."""
    path = f"{folder}/{name}"
    lines.write.mode("overwrite").text(path)
    return path


def write_table(
    table: DataFrame, folder: str, name: str, mode: str = "overwrite"
) -> DataFrame:
    """Write a result table to ``<folder>/<name>.parquet`` and read it back."""
    path = f"{folder}/{name}.parquet"
    table.write.parquet(path, mode)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write several result tables concurrently and read each one back."""
    write_tasks = {
        name: partial(write_table, table, folder, name)
        for name, table in tables.items()
    }
    return concurrently(spark, write_tasks)
