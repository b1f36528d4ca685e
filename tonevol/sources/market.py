"""Numeric feeds: price bars, index closes, search interest and the Fear & Greed Index."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonevol.columns import OHLCV_COLUMNS, KEY_COLUMNS, OHLC_COLUMNS
from tonevol.functions.labels import fear_greed_band
from tonevol.functions.numeric import finite_or_null, parse_integer
from tonevol.functions.payloads import parse_json_records
from tonevol.functions.times import epoch_to_date
from tonevol.operators.frames import dedup_first, filter_tickers, nullify_non_finite
from tonevol.operators.series import densify_daily, expanding_window
from tonevol.settings import Period
from tonevol.sources import schemas

# Maps each macro series' panel column to its index symbol.
MACRO_SYMBOLS = {"vix": "^VIX", "treasury_yield": "^TNX"}
PEAK_INTEREST = 100


def select_bars(
    bars: DataFrame, period: Period, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Filter bars by period and ticker and set non-finite prices to null. Duplicates are kept."""
    filtered = filter_tickers(bars, include=tickers).filter(period.contains())
    return nullify_non_finite(
        filtered.select(*KEY_COLUMNS, "bar_id", *OHLCV_COLUMNS), OHLC_COLUMNS
    )


def join_macro(
    closes: DataFrame, period: Period, symbols: Mapping[str, str] = MACRO_SYMBOLS
) -> DataFrame:
    """Pivot each symbol's first close into its own column, with one row per date that has a quote."""
    symbol = F.col("symbol")
    close = finite_or_null(F.col("close"))
    first_closes = [
        F.min_by(close, F.when(symbol == index_symbol, F.col("quote_id"))).alias(name)
        for name, index_symbol in symbols.items()
    ]
    quotes = closes.filter(period.contains() & symbol.isin(*symbols.values()))
    return quotes.groupBy("date").agg(*first_closes)


def rescale_trend_chunks(chunks: DataFrame, term: str = "coronavirus") -> DataFrame:
    """Rescale yearly chunks of search interest to a common scale with a weekly maximum of 100.

    The service normalizes each chunk to its own peak, so values are not comparable across years.
    Each chunk is scaled so that its sum over the overlapping weeks matches the previous year's.
    If no overlapping week is positive in both, it reuses the previous year's scale factor.
    """
    points = chunks.select(
        "date", "chunk_year", F.col(term).cast("double").alias("value")
    ).distinct()
    value = F.col("value")
    prev_value = F.col("earlier")
    both_positive = (value > 0) & (prev_value > 0)
    overlap_ratio = F.sum(F.when(both_positive, prev_value)) / F.sum(
        F.when(both_positive, value)
    )
    factors = (
        points.withColumn(
            "earlier",
            F.lag(value).over(Window.partitionBy("date").orderBy("chunk_year")),
        )
        .groupBy("chunk_year")
        .agg(
            F.coalesce(overlap_ratio, F.lit(1.0)).alias("step"),
            F.max(value).alias("peak"),
        )
        .withColumn(
            "factor",
            F.product("step").over(expanding_window(Window.orderBy("chunk_year"))),
        )
    )
    global_peak = F.max(F.col("factor") * F.col("peak")).over(Window.partitionBy())
    scale = F.coalesce(
        F.try_divide(PEAK_INTEREST * F.col("factor"), global_peak), F.lit(1.0)
    )
    joined = points.join(
        F.broadcast(factors.select("chunk_year", scale.alias("scale"))), "chunk_year"
    )
    return joined.select("date", "chunk_year", (value * F.col("scale")).alias(term))


def search_trend(
    chunks: DataFrame, period: Period, term: str = "coronavirus"
) -> DataFrame:
    """Forward-fill weekly search interest to daily rows, using 0 before the first observation.

    Earlier chunks take precedence on overlap. Chunks are not rescaled; see ``rescale_trend_chunks``.
    """
    points = chunks.select(
        "date", "chunk_year", F.col(term).cast("double").alias("covid_trend")
    )
    weekly = dedup_first(points, ["date"], ["chunk_year"]).drop("chunk_year")
    return densify_daily(weekly, period, carry=["covid_trend"], zero=["covid_trend"])


def mood_entries(payloads: DataFrame, period: Period) -> DataFrame:
    """Parse the valid Fear & Greed entries in the period, with their payload ID and position."""
    entries = parse_json_records(F.col("body"), "data", schemas.FEAR_GREED_ENTRY)
    return (
        payloads.select("payload_id", F.posexplode(entries).alias("entry_no", "entry"))
        .select(
            "payload_id",
            "entry_no",
            epoch_to_date(parse_integer(F.col("entry.timestamp"), "bigint")).alias(
                "date"
            ),
            parse_integer(F.col("entry.value"), "int").alias("fear_greed_value"),
            F.lower("entry.value_classification").alias("fear_greed_label"),
        )
        .dropna()
        .filter(period.contains())
    )


def deduplicate_fear_greed_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by date, keeping the first one fetched."""
    return dedup_first(entries, ["date"], ["payload_id", "entry_no"])


def fear_greed_readings(entries: DataFrame) -> DataFrame:
    """Return one reading and its numeric band for each date that has an entry."""
    band = fear_greed_band(F.col("fear_greed_value"))
    return deduplicate_fear_greed_entries(entries).select(
        "date", "fear_greed_value", "fear_greed_label", band.alias("fear_greed_numeric")
    )
