"""Join price features and market-wide series to build the ticker-day panel."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonevol.columns import CORE_COLUMNS, NEWS_ALIASES, PANEL_SCHEMA, PRICE_COLUMNS
from tonevol.functions.labels import missing_flags
from tonevol.operators.frames import union_by_name
from tonevol.settings import Period

NO_FEED = "none"
MARKET_COLUMNS = tuple(
    name
    for name in PANEL_SCHEMA
    if name not in (*PRICE_COLUMNS, *NEWS_ALIASES, "missing_flags")
)


def merge_market_series(series: Iterable[DataFrame], period: Period) -> DataFrame:
    """Merge series that are unique by date into one row per date with all market-wide columns.

    Columns missing from every series are null, except ``twitter_source``, which defaults to 'none'.
    """
    union_df = union_by_name(series).filter(period.on_calendar())
    available = set(union_df.columns)
    agg_exprs = [
        (
            F.max(name) if name in available else F.lit(None).cast(PANEL_SCHEMA[name])
        ).alias(name)
        for name in MARKET_COLUMNS
    ]
    daily_df = union_df.groupBy("date").agg(*agg_exprs)
    return daily_df.fillna(NO_FEED, ["twitter_source"])


def assemble_panel(prices: DataFrame, market: DataFrame) -> DataFrame:
    """Left-join prices to the output of ``merge_market_series`` and flag missing core values.

    ``market`` has only one row per day of the period, so it is broadcast to avoid shuffling ``prices``.
    Columns of ``prices`` that are not in the panel schema come last.
    """
    extra_columns = [name for name in prices.columns if name not in PANEL_SCHEMA]
    return (
        prices.join(F.broadcast(market), "date", "left")
        .withColumns({alias: F.col(name) for alias, name in NEWS_ALIASES.items()})
        .withColumn("missing_flags", missing_flags(CORE_COLUMNS))
        .select(*PANEL_SCHEMA, *extra_columns)
    )
