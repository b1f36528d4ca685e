"""Clean and deduplicate a raw panel for analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tonevol.columns import (
    OHLCV_COLUMNS,
    FORWARD_FILL_COLUMNS,
    KEY_COLUMNS,
    VOLATILITY_COLUMNS,
)
from tonevol.functions.numeric import parse_decimal
from tonevol.operators.frames import (
    filter_tickers,
    nullify_non_finite,
    get_existing_columns,
)
from tonevol.operators.series import (
    forward_fill_columns,
    expanding_window,
    ticker_window,
)

REQUIRED_COLUMNS = (*KEY_COLUMNS, *VOLATILITY_COLUMNS)

# A ticker can only exceed this through duplicate dates, which are pruned before the per-ticker window.
MAX_ROWS_PER_TICKER = 100_000
# Any ticker outside the 1,000 largest holds less than 0.1% of the panel's rows.
MAX_LISTED_TICKERS = 1_000
DROP_METRICS = ("rows_in", "dropped_no_volatility", "dropped_repeats")


def _has_volatility() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in VOLATILITY_COLUMNS))


def with_row_id(panel: DataFrame) -> DataFrame:
    """Add a monotonically increasing ``row_id`` column unless the panel already has one."""
    return (
        panel
        if "row_id" in panel.columns
        else panel.withColumn("row_id", F.monotonically_increasing_id())
    )


def clean_panel(
    panel: DataFrame,
    max_rows_per_ticker: int = MAX_ROWS_PER_TICKER,
    largest: Sequence[Row] | None = None,
) -> DataFrame:
    """Forward-fill nulls, drop rows without volatility, deduplicate by key and parse the OHLCV columns.

    Values are filled per ticker in date and ``row_id`` order, including from rows that are later
    dropped. Optional columns may be absent. Outliers are kept because they are the crises under study.

    Cleaning takes one shuffle and leaves the rows partitioned by ticker and sorted by date for the
    per-ticker analyses. Skewed tickers too large for one task have their duplicates pruned first. They
    are found by counting rows per ticker, unless ``largest`` supplies the tickers and their ``rows_in``.
    """
    missing_cols = set(REQUIRED_COLUMNS) - set(panel.columns)
    if missing_cols:
        raise ValueError(f"the panel lacks the columns {sorted(missing_cols)}")
    panel = with_row_id(panel)
    if largest is None:
        largest = _collect_largest_tickers(
            panel.groupBy("ticker").agg(F.count("*").alias("rows_in"))
        )
    df = nullify_non_finite(panel)
    if skewed_tickers := [
        row.ticker for row in largest if row.rows_in > max_rows_per_ticker
    ]:
        pruned_df = _prune_duplicates(
            filter_tickers(df, include=skewed_tickers), max_rows_per_ticker
        )
        df = filter_tickers(df, exclude=skewed_tickers).unionByName(pruned_df)

    ordered_window = ticker_window().orderBy("date", "row_id")
    valid_date = F.when(_has_volatility(), F.col("date"))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    fill_exprs = forward_fill_columns(
        get_existing_columns(df, FORWARD_FILL_COLUMNS), ordered_window
    )
    deduplicated_df = (
        df.withColumns(
            {**fill_exprs, "_taken": F.max(valid_date).over(preceding_window)}
        )
        .filter(_has_volatility() & F.expr("NOT date <=> _taken"))
        .drop("row_id", "_taken")
    )
    return coerce_bar(deduplicated_df)


def coerce_bar(panel: DataFrame) -> DataFrame:
    """Cast the OHLCV columns to double; strings that are not plain numbers become null."""
    dtypes = dict(panel.dtypes)
    cast_exprs = {
        name: (
            parse_decimal(F.col(name))
            if dtypes[name] == "string"
            else F.col(name).cast("double")
        )
        for name in get_existing_columns(panel, OHLCV_COLUMNS)
    }
    return panel.withColumns(cast_exprs)


def _collect_largest_tickers(counts_df: DataFrame) -> list[Row]:
    return counts_df.orderBy(F.desc("rows_in"), F.asc_nulls_first("ticker")).take(
        MAX_LISTED_TICKERS
    )


def _prune_duplicates(df: DataFrame, block_size: int) -> DataFrame:
    """Reduce each key to at most two rows per block of row ids, without changing the cleaned result.

    Each block keeps its first valid row, which may survive deduplication, and its last row, which
    supplies values for later forward fills. Both are filled from the block's earlier rows. Row ids
    are unique, so no window partition exceeds ``block_size`` rows.
    """
    window = Window.partitionBy(
        *KEY_COLUMNS, F.expr(f"row_id div {block_size}")
    ).orderBy("row_id")
    is_first_valid = _has_volatility() & (
        F.count_if(_has_volatility()).over(expanding_window(window)) == 1
    )
    should_keep = is_first_valid | F.lead("row_id").over(window).isNull()
    filled_df = df.withColumns(
        {
            **forward_fill_columns(
                get_existing_columns(df, FORWARD_FILL_COLUMNS), window
            ),
            "_needed": should_keep,
        }
    )
    return filled_df.filter("_needed").drop("_needed")


def audit_cleaning(panel: DataFrame) -> DataFrame:
    """Count, per ticker, the rows that cleaning drops for missing volatility and as duplicates."""
    df = nullify_non_finite(panel.select(*REQUIRED_COLUMNS))
    epoch_day = F.unix_date("date")
    # Track valid dates in a 64-bit bitmap, so only one row per 64 days is shuffled.
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(epoch_day, F.lit(64))
    )
    bucket_counts_df = df.groupBy("ticker", F.floor(epoch_day / 64)).agg(
        F.count("*").alias("delivered"),
        F.count_if(_has_volatility()).alias("usable"),
        F.bit_count(F.bit_or(F.when(_has_volatility(), day_bit).otherwise(0))).alias(
            "kept"
        ),
    )
    input_count = F.sum("delivered")
    valid_count = F.sum("usable")
    output_count = F.sum("kept")
    return bucket_counts_df.groupBy("ticker").agg(
        input_count.alias("rows_in"),
        (input_count - valid_count).alias("dropped_no_volatility"),
        (valid_count - output_count).alias("dropped_repeats"),
        output_count.alias("rows_out"),
    )


def clean_with_totals(panel: DataFrame) -> tuple[DataFrame, tuple[int, ...]]:
    """Return the cleaned panel and its ``DROP_METRICS`` totals, computed in the pass that finds skewed tickers."""
    sum_exprs = [F.sum(name).alias(name) for name in DROP_METRICS]
    ranked_rows = _collect_largest_tickers(
        audit_cleaning(panel).rollup("ticker").agg(*sum_exprs)
    )
    totals = ranked_rows[0][1:] if ranked_rows else (0,) * len(DROP_METRICS)
    return clean_panel(panel, largest=ranked_rows[1:]), totals
