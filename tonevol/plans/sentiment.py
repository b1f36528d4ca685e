"""Jobs that score the tone of texts and aggregate it by date and ticker."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS
from tonevol.functions.labels import tone_class
from tonevol.functions.times import TIME_FORMATS
from tonevol.operators import series, tone
from tonevol.operators.attribution import compute_word_contributions
from tonevol.operators.daily_tone import merge_totals, with_tone_metrics, aggregate_tone
from tonevol.operators.frames import union_by_name
from tonevol.operators.special_cases import CompleteToneScorer
from tonevol.plans.inputs import STUDY_OPTIONS, FeedOptions, raw_feeds
from tonevol.settings import STUDY_PERIOD, Period
from tonevol.sources.posts import FORUM_FEED
from tonevol.sources.word_lists import merge_lines

EVENT_DECIMALS = 9


def score_articles(
    spark: SparkSession, data_dir: str, options: FeedOptions = STUDY_OPTIONS
) -> DataFrame:
    """Score each article's tone from -1 to 1 and flag clearly positive and negative articles."""
    scored_df = raw_feeds(spark, data_dir, options=options).scored_articles()
    return scored_df.select(
        "page_id", "item_no", "ticker", "date", "score", "is_pos", "is_neg"
    )


def score_posts(
    spark: SparkSession, data_dir: str, options: FeedOptions = STUDY_OPTIONS
) -> DataFrame:
    """Score each post's tone from its manual label if recognised, otherwise from its text."""
    feeds = raw_feeds(spark, data_dir, options=options)
    scored_df = tone.score_posts(feeds.posts(), feeds.scorer)
    return scored_df.select(
        "feed", "post_id", "date", "score", "scored_by", "is_pos", "is_neg"
    )


def score_texts_with_special_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the text of every article and post with the full rule set, including idioms and emoji.

    ``source`` is the source table and ``text_id`` the page or post ID; only articles have an ``item_no``.
    """
    feeds = raw_feeds(spark, data_dir, options=FeedOptions(rules=CompleteToneScorer))
    articles = feeds.articles().select(
        F.lit("news_pages").alias("source"),
        F.col("page_id").alias("text_id"),
        "item_no",
        "date",
        tone.article_text().alias("text"),
    )
    posts = feeds.posts().selectExpr(
        "feed AS source", "post_id AS text_id", "date", "text"
    )
    scored_df = feeds.scorer.score(union_by_name([articles, posts]), F.col("text"))
    return tone.add_polarity_flags(scored_df).drop("text")


def score_forum_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dated forum post with the full rule set and the lookup tables in ``data_dir``.

    The lookup tables hold the imported lexicon, the phrases and the emoji descriptions.
    """
    feeds = raw_feeds(
        spark, data_dir, options=FeedOptions(time_forms=tuple(TIME_FORMATS))
    )
    read_table = feeds.catalog.read
    lexicon = merge_lines(read_table("lexicon"), read_table("lexicon_lines"))
    scorer = CompleteToneScorer(
        lexicon,
        read_table("modifier_words"),
        read_table("tone_phrases"),
        read_table("emoji_names"),
    )
    posts = feeds.normalized(
        FORUM_FEED, feeds.catalog.read_as_stored(FORUM_FEED), keep=["ticker"]
    )
    scored_df = tone.add_polarity_flags(scorer.score(posts, F.col("text")))
    return scored_df.select("post_id", *KEY_COLUMNS, "score", "is_pos", "is_neg")


def daily_news_sentiment(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    options: FeedOptions = STUDY_OPTIONS,
) -> DataFrame:
    """Compute market-wide news tone per calendar day, forward-filling days without articles."""
    return raw_feeds(spark, data_dir, period, options).news_series()


def explain_news_tone(
    spark: SparkSession, data_dir: str, options: FeedOptions = STUDY_OPTIONS
) -> DataFrame:
    """Break down daily market-wide news tone into per-word contributions.

    Covers all dates and does not deduplicate stories. Days without a lexicon match have no rows.
    """
    feeds = raw_feeds(spark, data_dir, options=options)
    contributions = compute_word_contributions(
        feeds.articles(), tone.article_text(), feeds.scorer, ["date"]
    )
    return contributions.withColumnRenamed("n_texts", "n_articles")


def daily_post_sentiment(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    options: FeedOptions = STUDY_OPTIONS,
) -> DataFrame:
    """Compute market-wide tone per calendar day from the first usable post feed."""
    return raw_feeds(spark, data_dir, period, options).post_series()


def ticker_news_sentiment(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute each ticker's daily news tone since its first article, forward-filled, with its age in days."""
    daily_tone = with_tone_metrics(raw_feeds(spark, data_dir).news_totals(KEY_COLUMNS))
    article_count = F.when(F.col("age_days") == 0, F.col("n")).otherwise(0)
    return series.forward_fill_daily(daily_tone, period).select(
        *KEY_COLUMNS,
        article_count.alias("article_count"),
        "sentiment_mean",
        "positive_pct",
        "negative_pct",
        "age_days",
    )


def bars_with_fresh_sentiment(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """As-of join each bar to its ticker's latest daily news and post tone within ``max_age_days``."""
    feeds = raw_feeds(spark, data_dir)
    ticker_posts = feeds.posts(["posts"], keep=["ticker"]).filter(F.isnotnull("ticker"))
    totals_by_source = {
        "news": feeds.news_totals(KEY_COLUMNS),
        "post": aggregate_tone(
            tone.score_posts(ticker_posts, feeds.scorer), KEY_COLUMNS
        ),
    }
    tone_by_source = {
        source: with_tone_metrics(daily_totals).select(
            *KEY_COLUMNS, "sentiment_mean", "n"
        )
        for source, daily_totals in totals_by_source.items()
    }
    bars = feeds.price_features().select(*KEY_COLUMNS, "parkinson_vol")
    tone_exprs = [
        expr
        for source in tone_by_source
        for expr in (
            f"{source}.date AS {source}_date",
            f"{source}.sentiment_mean AS {source}_mean",
            f"coalesce({source}.n, 0) AS {source}_count",
        )
    ]
    return series.asof_join(bars, tone_by_source, max_age_days).selectExpr(
        *bars.columns, *tone_exprs
    )


def news_by_trading_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news by ticker and trading session, rolling weekends and holidays forward to the next session."""
    feeds = raw_feeds(spark, data_dir)
    sessions = feeds.bars().select(*KEY_COLUMNS).distinct()
    session_news = series.assign_to_sessions(sessions, feeds.news_totals(KEY_COLUMNS))
    carried_count = F.sum(F.when(F.col("date") < F.col("session"), F.col("n"))).alias(
        "carried"
    )
    return with_tone_metrics(
        merge_totals(session_news, ["ticker", "session"], carried_count)
    ).selectExpr(
        "ticker",
        "session AS date",
        "coalesce(n, 0) AS article_count",
        "coalesce(carried, 0) AS carried_count",
        "sentiment_mean",
        "negative_pct",
    )


def distinct_story_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily news tone before and after deduplicating listings by article ID."""
    # Each listing with a null ID counts as a distinct story, so they can share one group.
    is_missing_id = F.isnull("article_id")
    first_score = F.min_by("score", F.struct("page_id", "item_no"))
    stories = (
        raw_feeds(spark, data_dir)
        .scored_articles()
        .groupBy("date", "article_id")
        .agg(
            F.count("*").alias("listings"),
            F.sum("score").alias("listing_sum"),
            F.when(is_missing_id, F.count("*")).otherwise(1).alias("stories"),
            F.when(is_missing_id, F.sum("score"))
            .otherwise(first_score)
            .alias("story_sum"),
        )
    )
    return stories.groupBy("date").agg(
        F.sum("listings").alias("listing_count"),
        (F.sum("listing_sum") / F.sum("listings")).alias("listing_mean"),
        F.sum("stories").alias("story_count"),
        (F.sum("story_sum") / F.sum("stories")).alias("story_mean"),
    )


def label_score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix per feed of manual labels against the text scorer's predicted classes."""
    feeds = raw_feeds(spark, data_dir)
    labelled_posts = feeds.posts().filter(tone.given_score().isNotNull())
    class_columns = {
        "label_class": tone_class(tone.given_score()),
        "text_class": tone_class(F.col("score")),
    }
    confusion_matrix = (
        feeds.scorer.score(labelled_posts, F.col("text"))
        .withColumns(class_columns)
        .groupBy("feed", *class_columns)
        .agg(F.count("*").alias("n"), F.avg("score").alias("mean_text_score"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("feed", "label_class"))
    return confusion_matrix.select(
        "feed", *class_columns, "n", share.alias("share"), "mean_text_score"
    )


def news_event_study(spark: SparkSession, data_dir: str, reach: int = 5) -> DataFrame:
    """Compute mean return and range by session offset around tickers' negative and positive news days."""
    feeds = raw_feeds(spark, data_dir)
    event_type = tone_class(F.round("sentiment_mean", EVENT_DECIMALS)).alias(
        "event_type"
    )
    news_days = with_tone_metrics(feeds.news_totals(KEY_COLUMNS)).select(
        *KEY_COLUMNS, event_type
    )
    events = {"event": news_days.filter(F.col("event_type") != "neutral")}
    sessions = series.asof_join(feeds.price_features(), events, max_age_days=0)
    outcome = F.struct("returns", "intraday_range")
    return (
        series.with_session_offsets(sessions, outcome, reach, "paired")
        .filter(F.isnotnull("event") & F.isnotnull("paired"))
        .groupBy("event.event_type", "session_offset")
        .agg(
            F.count("*").alias("n"),
            F.avg("paired.returns").alias("mean_return"),
            F.avg(F.abs("paired.returns")).alias("mean_abs_return"),
            F.avg("paired.intraday_range").alias("mean_range"),
        )
    )
