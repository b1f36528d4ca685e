"""Panel schema, column groups and the category labels used in the analyses."""

# Column names and types, in output order. The _pct columns are fractions from 0 to 1.
PANEL_SCHEMA = {
    "date": "date",
    "ticker": "string",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
    "returns": "double",
    "volatility_21d": "double",
    "parkinson_vol": "double",
    "volume_change": "double",
    "intraday_range": "double",
    "vix": "double",
    "treasury_yield": "double",
    "covid_trend": "double",
    "fear_greed_value": "int",
    "fear_greed_label": "string",
    "fear_greed_numeric": "double",
    "twitter_sentiment_mean": "double",
    "twitter_sentiment_std": "double",
    "twitter_positive_pct": "double",
    "twitter_negative_pct": "double",
    "twitter_tweet_count": "bigint",
    "twitter_source": "string",
    "polygon_sentiment_mean": "double",
    "polygon_positive_pct": "double",
    "polygon_negative_pct": "double",
    "polygon_article_count": "bigint",
    "news_sentiment_mean": "double",
    "news_positive_pct": "double",
    "news_negative_pct": "double",
    "news_count": "bigint",
    "missing_flags": "string",
}

KEY_COLUMNS = ("ticker", "date")
OHLC_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*OHLC_COLUMNS, "volume")
VOLATILITY_COLUMNS = ("volatility_21d", "parkinson_vol")
PRICE_FEATURES = ("returns", *VOLATILITY_COLUMNS, "volume_change", "intraday_range")
PRICE_COLUMNS = ("date", "ticker", *OHLCV_COLUMNS, *PRICE_FEATURES)

# Social post tone is sparse and mostly forward-filled, so the hypothesis tests use news tone.
NEWS_TONE = "polygon_sentiment_mean"
NEWS_MEASURES = (NEWS_TONE, "polygon_positive_pct", "polygon_negative_pct")

# Maps each alias column in the panel to the news column it duplicates.
NEWS_ALIASES = {
    "news_sentiment_mean": "polygon_sentiment_mean",
    "news_positive_pct": "polygon_positive_pct",
    "news_negative_pct": "polygon_negative_pct",
    "news_count": "polygon_article_count",
}

# Columns that ``missing_flags`` checks for nulls, in reporting order.
CORE_COLUMNS = (
    "volatility_21d",
    "parkinson_vol",
    "vix",
    "treasury_yield",
    "fear_greed_value",
    "news_sentiment_mean",
    "twitter_sentiment_mean",
    "polygon_sentiment_mean",
)

# One representative column per source, used for coverage reporting.
SOURCE_INDICATORS = (
    "news_sentiment_mean",
    "twitter_sentiment_mean",
    "polygon_sentiment_mean",
    "fear_greed_value",
    "vix",
)

# Market-wide values that stay valid until the next observation, so cleaning forward-fills them.
FORWARD_FILL_COLUMNS = (
    "vix",
    "treasury_yield",
    "covid_trend",
    "fear_greed_value",
    "fear_greed_numeric",
    *NEWS_MEASURES,
    "news_sentiment_mean",
    "news_positive_pct",
    "news_negative_pct",
)

# Direction model features: model A uses market features only; model B adds sentiment features.
MARKET_FEATURES = (
    "vix",
    "treasury_yield",
    "covid_trend",
    "volatility_21d",
    "parkinson_vol",
    "returns",
    "volume_change",
    "intraday_range",
)
SENTIMENT_FEATURES = (*NEWS_MEASURES, "fear_greed_numeric", "fear_greed_value")
FEATURES = (*MARKET_FEATURES, *SENTIMENT_FEATURES)

LOW_TONE = "Negative (low)"
NEUTRAL_TONE = "Neutral"
HIGH_TONE = "Positive (high)"
STRESS_REGIME = "High VIX (Stress)"
CALM_REGIME = "Low VIX (Calm)"
