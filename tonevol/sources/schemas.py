"""Declared schemas of the input tables."""

from collections.abc import Mapping

from tonevol.columns import OHLCV_COLUMNS, PANEL_SCHEMA

# Externally supplied panels include a row ID and store the OHLCV columns as unparsed strings.
RAW_PANEL = {
    "row_id": "bigint",
    **PANEL_SCHEMA,
    **dict.fromkeys(OHLCV_COLUMNS, "string"),
}

TABLES = {
    "price_bars": {
        "bar_id": "bigint",
        "ticker": "string",
        "date": "date",
        **{name: PANEL_SCHEMA[name] for name in OHLCV_COLUMNS},
        "fetched_at": "timestamp",
    },
    "index_closes": {
        "quote_id": "bigint",
        "symbol": "string",
        "date": "date",
        "close": "double",
    },
    "search_trends": {"date": "date", "chunk_year": "int", "coronavirus": "int"},
    "fear_greed_payloads": {
        "payload_id": "bigint",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "news_pages": {
        "page_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "posts": {
        "post_id": "bigint",
        "ticker": "string",
        "created_at": "string",
        "text": "string",
        "label": "string",
        "fetched_at": "timestamp",
    },
    "lexicon": {"token": "string", "valence": "double"},
    "lexicon_lines": {"line_id": "bigint", "line": "string"},
    "modifier_words": {"token": "string", "kind": "string"},
    "tone_phrases": {"phrase": "string", "kind": "string", "amount": "double"},
    "emoji_names": {"emoji": "string", "description": "string"},
    "crisis_periods": {
        "period_name": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "saved_panel": RAW_PANEL,
}

# Element schemas for the arrays in the JSON response bodies.
ARTICLE = "id: string, published_utc: string, title: string, description: string"
FEAR_GREED_ENTRY = "timestamp: string, value: string, value_classification: string"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
