"""Data quality profiling for a panel: missing values, coverage, cardinality and summary metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.columns import NEWS_TONE
from tonevol.functions.numeric import finite_or_null, percent, threshold_band
from tonevol.operators.frames import (
    columns_of_type,
    melt,
    add_missing_columns,
    add_missing_labels,
)

# Missing-value percentages above which severity is medium and high, respectively.
SEVERITY_THRESHOLDS = (5, 50)
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def get_measure_columns(panel: DataFrame) -> list[str]:
    """Return the numeric columns of an input panel, excluding ``row_id``."""
    return columns_of_type(panel.drop("row_id"), "double", "float", "int", "bigint")


def _aggregate_per_column(
    df: DataFrame, by: Sequence[str], agg_exprs: dict[str, Column]
) -> DataFrame:
    """Evaluate a struct of aggregates for each column, returning one row per group and column."""
    summary = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.array(*agg_exprs.values()).alias("figures")
    )
    exploded_df = summary.select(
        *by, "n_rows", F.posexplode("figures").alias("index", "figure")
    )
    name = F.get(F.lit(list(agg_exprs)), F.col("index"))
    position = F.col("index") + 1
    return exploded_df.select(
        *by, name.alias("column_name"), position.alias("position"), "n_rows", "figure.*"
    )


def profile_completeness(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count present and missing values per group and column, with each column's 1-based ``position``.

    Null and NaN count as missing. All columns are counted in a single pass.
    """
    float_columns = columns_of_type(df, "double", "float")
    value_exprs = {
        name: f"nanvl(`{name}`, NULL)" if name in float_columns else f"`{name}`"
        for name in columns
    }
    count_exprs = {
        name: F.expr(f"struct(count({value}) AS present_n)")
        for name, value in value_exprs.items()
    }
    row_count = F.col("n_rows")
    present_count = F.col("present_n")
    return _aggregate_per_column(df, by, count_exprs).withColumns(
        {
            "present_pct": percent(present_count, row_count),
            "missing_n": row_count - present_count,
            "missing_pct": percent(row_count - present_count, row_count),
        }
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Return the columns with missing values and their severity, ranked by descending missing count."""
    severity = threshold_band(
        F.col("missing_pct"), SEVERITY_THRESHOLDS, ("low", "medium", "high")
    )
    position = F.row_number().over(Window.orderBy(F.desc("missing_n"), "column_name"))
    incomplete_df = profile_completeness(df, df.columns).filter("missing_n > 0")
    return incomplete_df.select(
        "column_name",
        "missing_n",
        "missing_pct",
        severity.alias("severity"),
        position.alias("position"),
    )


def profile_source_coverage(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's coverage per ticker and across the whole panel."""
    ticker_coverage = profile_completeness(panel, columns, by=["ticker"])
    panel_coverage = ticker_coverage.groupBy("column_name").agg(
        percent(F.sum("present_n"), F.sum("n_rows")).alias("panel_pct")
    )
    # The broadcast side has only one row per profiled column.
    return ticker_coverage.join(F.broadcast(panel_coverage), "column_name").select(
        "ticker", "column_name", "n_rows", "present_n", "present_pct", "panel_pct"
    )


def constant_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's distinct count of finite values, its mode and the mode's share of rows.

    A high share indicates a column that is mostly forward-filled.
    """
    value, n = F.col("value"), F.col("count")
    long_df = melt(df, columns, name="column_name").withColumn(
        "value", finite_or_null(value)
    )
    mode = F.min(F.when(value.isNotNull(), F.struct((-n).alias("rarity"), value)))
    profile = (
        long_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.count(value).alias("distinct_n"),
            mode["value"].alias("mode_value"),
            (-mode["rarity"]).alias("mode_n"),
            percent(-mode["rarity"], F.sum(n)).alias("mode_pct"),
        )
    )
    full_profile = add_missing_labels(profile, "column_name", columns)
    return full_profile.fillna(0, ["distinct_n", "mode_n", "mode_pct"])


def profile_approx_cardinality(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the exact count ``n`` of finite values and a ``distinct_estimate`` per group and column."""

    def build_hll_agg(name: str) -> Column:
        hash_expr = f"if(abs(double(`{name}`)) < double('inf'), xxhash64(double(`{name}`) + 0D), NULL)"
        estimate_expr = (
            f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS}))"
        )
        return F.expr(
            f"struct(count({hash_expr}) AS n, {estimate_expr} AS distinct_estimate)"
        )

    profile = _aggregate_per_column(
        df, by, {name: build_hll_agg(name) for name in columns}
    )
    return profile.select(*by, "column_name", "n", "distinct_estimate")


def panel_overview(panel: DataFrame, benchmark: str) -> DataFrame:
    """Return one row with the panel's row counts, date range, tickers and distinct news tone count."""
    ticker, n = F.col("ticker"), F.col("n")
    # Grouping sets aggregate by ticker and by tone in one pass; the tone groups have a null ticker.
    grouped_df = (
        add_missing_columns(panel, [NEWS_TONE])
        .withColumn("tone", finite_or_null(F.col(NEWS_TONE)))
        .groupingSets([["ticker"], ["tone"]], "ticker", "tone")
        .agg(
            F.count("*").alias("n"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
    )
    summary = grouped_df.agg(
        F.sum(F.when(ticker.isNotNull(), n)).alias("n_rows"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.sort_array(F.collect_list(ticker)).alias("tickers"),
        F.count(ticker).alias("n_tickers"),
        F.sum(F.when(ticker == benchmark, n)).alias("benchmark_rows"),
        F.count("tone").alias("distinct_sentiments"),
    )
    return summary.fillna(0, ["n_rows", "benchmark_rows"])
