"""Fit the capital asset pricing model (CAPM) for each ticker against a benchmark.

Only the benchmark's daily rows are broadcast. All other work reuses the clean panel's existing
partitioning by ticker.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS
from tonevol.functions.moments import pearson, sample_std
from tonevol.functions.numeric import threshold_band
from tonevol.operators.frames import filter_tickers, add_missing_columns
from tonevol.operators.ranking import with_position
from tonevol.operators.series import expanding_window, ticker_date_window, ticker_window
from tonevol.settings import BENCHMARK, TRADING_DAYS

INPUT_COLUMNS = ("returns", "treasury_yield")
MIN_PAIRS = 50
# Beta thresholds above which market risk is classified as medium and high, respectively.
BETA_THRESHOLDS = (1.0, 1.5)


def join_market(panel: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Join the non-benchmark returns in a clean panel to the benchmark's returns on date.

    Adds the daily risk-free rate, derived from the benchmark row's yield, and both excess returns.
    """
    panel = add_missing_columns(panel, INPUT_COLUMNS)
    market = filter_tickers(panel, include=[benchmark]).select(
        "date",
        F.col("returns").alias("market_return"),
        (F.col("treasury_yield") / 100 / TRADING_DAYS).alias("rf_daily"),
    )
    stocks = filter_tickers(panel, exclude=[benchmark]).select(*KEY_COLUMNS, "returns")
    excess_returns = {
        "excess_market": F.col("market_return") - F.col("rf_daily"),
        "excess_return": F.col("returns") - F.col("rf_daily"),
    }
    # Safe to broadcast: a clean panel has at most one benchmark row per day.
    return (
        stocks.dropna()
        .join(F.broadcast(market.dropna()), "date")
        .withColumns(excess_returns)
    )


def abnormal_returns(returns_df: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Add the ticker's ``beta`` and the expected, abnormal and cumulative abnormal return.

    The expected return excludes alpha. Tickers with too few paired observations or a constant
    excess market return are dropped.
    """
    x = F.col("excess_market")
    y = F.col("excess_return")
    window = ticker_window()
    can_fit = (F.count(x).over(window) >= min_pairs) & (
        F.min(x).over(window) < F.max(x).over(window)
    )
    return (
        returns_df.withColumn("beta", F.when(can_fit, F.regr_slope(y, x).over(window)))
        .dropna(subset=["beta"])
        .withColumn("expected_return", F.col("rf_daily") + F.col("beta") * x)
        .withColumn("abnormal_return", F.col("returns") - F.col("expected_return"))
        .withColumn(
            "cumulative_ar",
            F.sum("abnormal_return").over(expanding_window(ticker_date_window())),
        )
    )


def capm_fit(returns_df: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Return CAPM estimates and abnormal return statistics per ticker, banded and ranked by beta."""
    abnormal_return = F.col("abnormal_return")
    beta = F.first("beta")
    estimates = (
        abnormal_returns(returns_df, min_pairs)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n"),
            F.avg(abnormal_return).alias("alpha"),
            beta.alias("beta"),
            F.pow(pearson(F.col("excess_market"), F.col("excess_return")), 2).alias(
                "r2"
            ),
            F.avg(abnormal_return).alias("mean_ar"),
            sample_std(abnormal_return).alias("std_ar"),
            threshold_band(beta, BETA_THRESHOLDS, ("low", "medium", "high")).alias(
                "beta_band"
            ),
        )
    )
    return with_position(estimates, F.col("beta"), ["ticker"], "beta_rank")


def rolling_beta(
    returns_df: DataFrame, window_size: int = TRADING_DAYS, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Compute rolling ``beta`` and ``alpha`` over each ticker's last ``n`` rows, up to ``window_size``.

    Spark recomputes a sliding frame for every row. To avoid that, the series is split into blocks of
    ``window_size`` rows, so each window sum is a suffix sum of one block plus a prefix sum of the next.
    The cost is independent of the window size, and no sum includes values from outside its window.
    """
    x = F.col("excess_market")
    y = F.col("excess_return")
    date_window = ticker_date_window()
    terms = {"sx": x, "sy": y, "sxx": x * x, "sxy": x * y}
    row_num, n = F.col("row"), F.col("n")
    block_window = Window.partitionBy("ticker", "block")
    sum_windows = {
        "tail": expanding_window(block_window.orderBy(F.desc("date"))),
        "head": expanding_window(block_window.orderBy("date")),
    }
    suffix_sums = {
        name: F.lag(f"{name}_tail", window_size - 1, 0.0).over(date_window)
        for name in terms
    }
    rolling_sums = {
        name: F.col(f"{name}_head")
        + F.when(row_num % window_size > 0, suffix_sum).otherwise(0.0)
        for name, suffix_sum in suffix_sums.items()
    }
    last_change_row = F.max(F.when(F.col("moved"), row_num)).over(
        expanding_window(date_window)
    )
    rolling_df = (
        returns_df.withColumns(
            {
                "row": F.row_number().over(date_window),
                "moved": x != F.lag(x).over(date_window),
            }
        )
        .withColumn("block", F.ceil(row_num / window_size))
        .withColumns(
            {
                f"{name}_{side}": F.sum(term).over(sum_windows[side])
                for side in sum_windows
                for name, term in terms.items()
            }
        )
        .withColumns(
            {
                "n": F.least(row_num, F.lit(window_size)),
                "last_move": last_change_row,
                **rolling_sums,
            }
        )
    )
    market_varies = F.col("last_move") > row_num - n + 1
    beta = F.when(
        market_varies, F.expr("try_divide(n * sxy - sx * sy, n * sxx - sx * sx)")
    )
    alpha = (F.col("sy") - beta * F.col("sx")) / n
    return rolling_df.filter(n >= min_pairs).select(
        *KEY_COLUMNS, n, beta.alias("beta"), alpha.alias("alpha")
    )
