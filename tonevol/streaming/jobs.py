"""Streaming jobs. Each returns its output table once the stream has caught up.

Articles and posts can arrive months late and must still be counted, so no job sets a watermark.
Aggregation state is one small row per day or ticker-day; only the post job also keeps
deduplication state, with one hash per post.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS, VOLATILITY_COLUMNS
from tonevol.operators import direction, prices, tone
from tonevol.operators.boosting import STUDY_BOOSTING, Boosting, predict_direction
from tonevol.operators.daily_tone import with_tone_metrics, aggregate_tone
from tonevol.operators.frames import union_by_name
from tonevol.plans.incremental import PriceTable
from tonevol.plans.inputs import RawFeeds, load_feature_table, read_panel_stream
from tonevol.runtime import materialize, output_folder
from tonevol.settings import STUDY_PERIOD, Period
from tonevol.sources import market, news, posts
from tonevol.sources.catalog import Catalog
from tonevol.sources.models import ModelStore, load_or_train
from tonevol.sources.storage import Location
from tonevol.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    for_each_batch,
    upsert_streaming_aggregate,
    run,
)

# Posts that match on all of these columns are treated as duplicate deliveries.
POST_DEDUP_KEYS = ("post_id", "ticker", "created_at", "text", "label")


def _stream_scored_articles(catalog: Catalog, pace: Pace) -> DataFrame:
    articles = news.parse_articles(
        catalog.read_stream("news_pages", pace.files_per_batch)
    )
    return tone.score_articles(articles, RawFeeds(catalog).scorer)


def _stream_bars(catalog: Catalog, pace: Pace, period: Period) -> DataFrame:
    return market.select_bars(
        catalog.read_stream("price_bars", pace.files_per_batch), period
    )


def stream_news_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update market-wide daily news sentiment as news pages arrive."""
    totals = aggregate_tone(
        _stream_scored_articles(Catalog(spark, data_dir), pace), ["date"]
    )
    daily_sentiment = with_tone_metrics(totals).selectExpr(
        "date", "n AS article_count", "sentiment_mean", "positive_pct", "negative_pct"
    )
    return upsert_streaming_aggregate(
        daily_sentiment, ["date"], output_folder(spark, output_dir, "news-stream"), pace
    )


def stream_post_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update daily post sentiment per ticker, deduplicating redelivered posts."""
    catalog = Catalog(spark, data_dir)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*POST_DEDUP_KEYS)), 256))
    post_stream = catalog.read_stream("posts", pace.files_per_batch).filter(
        F.isnotnull("ticker")
    )
    normalized = posts.normalize_feed(
        post_stream.withColumn("digest", digest), "posts", keep=["ticker", "digest"]
    )
    # Score first so that the post text is excluded from the deduplication shuffle.
    scored = tone.score_posts(normalized, RawFeeds(catalog).scorer)
    deduplicated = deduplicate_stream(
        scored.select("digest", *KEY_COLUMNS, "score", "is_pos", "is_neg"), "digest"
    )
    daily_sentiment = with_tone_metrics(
        aggregate_tone(deduplicated, KEY_COLUMNS)
    ).selectExpr(
        *KEY_COLUMNS,
        "n AS post_count",
        "sentiment_mean",
        "sentiment_std",
        "positive_pct",
        "negative_pct",
    )
    return upsert_streaming_aggregate(
        daily_sentiment,
        KEY_COLUMNS,
        output_folder(spark, output_dir, "post-stream"),
        pace,
    )


def stream_price_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Update returns and volatilities as bars arrive, recomputing rows affected by late bars."""
    folder = output_folder(spark, output_dir, "price-stream")
    table = PriceTable(spark, folder)

    def upsert_batch(bars: DataFrame) -> None:
        table.upsert(table.receive(bars))

    for_each_batch(
        _stream_bars(Catalog(spark, data_dir), pace, period), upsert_batch, folder, pace
    )
    return table.read().select(*KEY_COLUMNS, "close", "returns", *VOLATILITY_COLUMNS)


def stream_bars_with_news(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Combine intraday range and news sentiment per ticker-day, regardless of arrival order.

    Both streams are unioned into one aggregation. Unlike a stream-stream join, this keeps no
    articles in the state store.
    """
    catalog = Catalog(spark, data_dir)
    combined_stream = union_by_name(
        [_stream_bars(catalog, pace, period), _stream_scored_articles(catalog, pace)]
    )
    intraday_range = prices.intraday_range(F.col("high"), F.col("low"), F.col("close"))
    totals = aggregate_tone(
        combined_stream.filter(period.contains()),
        KEY_COLUMNS,
        F.count("bar_id").alias("bars"),
        F.min_by(intraday_range, "bar_id").alias("intraday_range"),
    )
    bars_with_news = with_tone_metrics(totals.filter("bars > 0")).selectExpr(
        *KEY_COLUMNS,
        "intraday_range",
        "n AS article_count",
        "coalesce(negatives, 0) AS negative_count",
        "sentiment_mean",
    )
    return upsert_streaming_aggregate(
        bars_with_news,
        KEY_COLUMNS,
        output_folder(spark, output_dir, "bar-news-stream"),
        pace,
    )


def stream_direction_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    boosting: Boosting = STUDY_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Append the full model's predictions for all complete panel rows after the training cutoff.

    The first run trains the model on the current panel and saves it with the stream's output. Later
    runs load that model and do not retrain as the panel grows. ``row_id`` is null for panels
    without row IDs, such as the one written by ``build_panel``.
    """
    panel_stream = read_panel_stream(spark, data_dir, pace.files_per_batch)
    if "row_id" not in panel_stream.columns:
        panel_stream = panel_stream.withColumn("row_id", F.lit(None).cast("bigint"))
    folder = output_folder(spark, output_dir, "score-stream")
    store = ModelStore(spark, boosting, model_dir)
    model = load_or_train(
        Location(spark, f"{folder}/model"),
        lambda: _scoring_pipeline(
            materialize(load_feature_table(spark, data_dir)), store
        ),
    )
    scores = predict_direction(model, panel_stream).select(
        "row_id", *KEY_COLUMNS, "prob", "pred"
    )
    run(
        scores.writeStream.format("parquet").option("path", f"{folder}/rows"),
        folder,
        pace,
    )
    return spark.read.schema(scores.schema).parquet(f"{folder}/rows")


def _scoring_pipeline(df: DataFrame, store: ModelStore) -> PipelineModel:
    """Build a pipeline that filters to post-cutoff rows with finite features and applies the full model."""
    cutoff = direction.find_training_cutoff(df) or date.max
    features = direction.get_model_features(df)["B"]
    model = store.model(df.filter(F.col("date") <= cutoff), features)
    conditions = [
        f"date > DATE '{cutoff}'",
        *[f"abs({name}) < double('inf')" for name in features],
    ]
    filter_stage = SQLTransformer(
        statement=f"SELECT * FROM __THIS__ WHERE {' AND '.join(conditions)}"
    )
    return PipelineModel([filter_stage, *model.stages])
