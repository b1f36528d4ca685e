"""Tab-separated lexicon files, where each line has a token, its valence and optional extra fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.functions.numeric import parse_decimal


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single UTF-8 file into one row per ``line``, with a 1-based ``line_id``."""
    content = F.ltrim("value", F.lit("\N{ZERO WIDTH NO-BREAK SPACE}"))
    lines = spark.read.text(str(path), wholetext=True).select(
        F.posexplode(F.split(content, "\n"))
    )
    return lines.selectExpr("pos + 1L AS line_id", "col AS line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return each ``token`` with the ``valence`` and ``line_id`` from its last valid line.

    There is no header, quoting or comment syntax. Lines missing a token or numeric valence are skipped.
    """
    token, valence = (
        F.btrim(F.get(F.split("line", "\t"), i), F.lit(" \r\n")) for i in (0, 1)
    )
    return (
        lines.select(
            "line_id", token.alias("token"), parse_decimal(valence).alias("valence")
        )
        .filter((F.col("token") != "") & F.isnotnull("valence"))
        .groupBy("token")
        .agg(
            F.max_by("valence", "line_id").alias("valence"),
            F.max("line_id").alias("line_id"),
        )
    )


def merge_lines(lexicon: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the parsed lines into the lexicon by token. ``origin`` is "kept", "replaced" or "added"."""
    built_in = lexicon.select("token", F.col("valence").alias("built_in"))
    origin = (
        F.when(F.isnull("line_id"), "kept")
        .when(F.isnull("built_in"), "added")
        .otherwise("replaced")
    )
    return built_in.join(parse_lines(lines), "token", "full").select(
        "token",
        F.coalesce("valence", "built_in").alias("valence"),
        origin.alias("origin"),
        "line_id",
    )
