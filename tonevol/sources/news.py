"""Parse and audit news API responses: JSON pages, each listing articles for one requested ticker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.functions.payloads import parse_json_records
from tonevol.functions.times import parse_instant, utc_date
from tonevol.operators.frames import evaluate_once
from tonevol.sources import schemas


def _extract_articles() -> Column:
    return parse_json_records(F.col("body"), "results", schemas.ARTICLE)


def parse_articles(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per article with a valid publication time, skipping invalid pages."""
    empty = F.lit("")
    return (
        pages.select(
            "page_id",
            "ticker",
            F.posexplode(_extract_articles()).alias("item_no", "item"),
        )
        .withColumn(
            "published_at", evaluate_once(parse_instant(F.col("item.published_utc")))
        )
        .select(
            "page_id",
            "item_no",
            "ticker",
            F.nullif("item.id", empty).alias("article_id"),
            "published_at",
            utc_date(F.col("published_at")).alias("date"),
            F.coalesce("item.title", empty).alias("title"),
            F.coalesce("item.description", empty).alias("description"),
        )
        .filter(F.isnotnull("date"))
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Count total, invalid and duplicate pages and listed, kept and dropped articles per ticker."""
    timestamps = F.transform(
        _extract_articles(), lambda article: parse_instant(article["published_utc"])
    )
    is_valid = F.isnotnull("instants")
    # Compare bodies by hash to avoid shuffling the full text.
    page_stats = pages.withColumn("instants", timestamps).select(
        "ticker",
        F.when(is_valid, F.sha2("body", 256)).alias("digest"),
        F.when(is_valid, F.size("instants")).otherwise(0).alias("listed"),
        F.when(is_valid, F.size(F.array_compact("instants")))
        .otherwise(0)
        .alias("kept"),
        F.array_min("instants").alias("earliest"),
        F.array_max("instants").alias("latest"),
    )
    return page_stats.groupBy("ticker").agg(
        F.count("*").alias("pages"),
        F.count_if(F.isnull("digest")).alias("bad_pages"),
        (F.count("digest") - F.count_distinct("digest")).alias("repeated_pages"),
        F.sum("listed").alias("articles_listed"),
        F.sum("kept").alias("articles_kept"),
        (F.sum("listed") - F.sum("kept")).alias("articles_dropped"),
        utc_date(F.min("earliest")).alias("first_date"),
        utc_date(F.max("latest")).alias("last_date"),
    )
