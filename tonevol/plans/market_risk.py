"""Jobs that measure each ticker's market risk and abnormal returns."""

from pyspark.sql import DataFrame, SparkSession

from tonevol.columns import KEY_COLUMNS
from tonevol.operators import market_model
from tonevol.plans.inputs import load_cleaned_panel
from tonevol.settings import BENCHMARK

PAIR_COLUMNS = (*KEY_COLUMNS, "returns", "market_return", "rf_daily")
ABNORMAL_COLUMNS = (
    *PAIR_COLUMNS,
    "expected_return",
    "abnormal_return",
    "cumulative_ar",
)


def excess_returns(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute daily ticker and benchmark returns, both raw and in excess of the risk-free rate."""
    panel = load_cleaned_panel(spark, data_dir, market_model.INPUT_COLUMNS)
    joined = market_model.join_market(panel, benchmark)
    return joined.select(*PAIR_COLUMNS, "excess_market", "excess_return")


def capm_fit(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Estimate each ticker's CAPM alpha, beta and goodness of fit against the benchmark, ranked by beta."""
    return market_model.capm_fit(excess_returns(spark, data_dir, benchmark))


def abnormal_returns(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each ticker's daily expected, abnormal and cumulative abnormal returns."""
    df = market_model.abnormal_returns(excess_returns(spark, data_dir, benchmark))
    return df.select(*ABNORMAL_COLUMNS)


def rolling_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Estimate each ticker's beta and alpha over a rolling window of one trading year."""
    return market_model.rolling_beta(excess_returns(spark, data_dir, benchmark))
