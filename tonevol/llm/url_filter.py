"""Allow or block URLs by rules on hosts and paths, with built-in functions only.

A URL is expanded into the host suffixes and path prefixes that a rule could name. These are
screened against the first four bytes of the rules' SHA-256 digests, which stay small enough to
broadcast long after the rules themselves have outgrown that, and hits are confirmed by full digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.llm.partitioning import salted_join

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# The memory that a broadcast takes for one short hash, and for one rule apart from its text.
PREFIX_ROW_BYTES, RULE_ROW_BYTES = 32, 160

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to a ``/``, with A to Z lower-cased, and the path after it.

    Both end at a ``?`` or ``#``, and both are empty for a null URL or one without ``://``.
    """
    text = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(text, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def _digest(host: Column, path: Column) -> Column:
    """The digest of an expression. No host or path of a URL contains the separator."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _short_hash() -> Column:
    return (
        F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10)
        .cast("long")
        .alias("short_hash")
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Each usable rule's digest, its shape, and a ``ruling`` that orders rules by precedence."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    labels = F.size(F.split(host, r"\."))
    return rules.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK)).select(
        _digest(host, path).alias("digest"),
        F.array(labels, F.length(path)).alias("shape"),
        F.struct(F.length(name).alias("length"), "verdict", name.alias("rule")).alias(
            "ruling"
        ),
    )


def _generate_lookup_digests(urls: DataFrame, shapes: list[list[int]]) -> DataFrame:
    """A URL's digests: one for each number of host labels and path length that it and some rule have."""
    host, path = F.col("host"), F.col("path")

    def expression(shape: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -shape[0])
        return _digest(suffix, F.left(path, shape[1]))

    def fits(shape: Column) -> Column:
        labels = F.octet_length(host) - F.octet_length(F.replace(host, F.lit("."))) + 1
        return (shape[0] <= labels) & (shape[1] <= F.length(path))

    fitting = F.filter(F.lit(shapes).cast("array<array<int>>"), fits)
    expanded = urls.withColumn("digest", F.explode(F.transform(fitting, expression)))
    return expanded.select("*", _short_hash())


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Each page's ``page_id``, ``host``, ``path``, deciding ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the
    URL's path starts with the rule's. The longest rule wins, and a block wins a tie. A URL that no
    rule fits, such as a null or malformed one, gets the verdict ``default``.

    A rule with a null path fits all paths; one without a host or a known verdict is ignored. Every
    row of ``pages`` gives one row, even if it is repeated, lacks an id or has a very long URL. Other
    columns are ignored, and either table may be empty.
    """
    compiled = _compile_rules(rules)
    count, text_bytes, shapes = compiled.agg(
        F.count("*"), F.sum(F.octet_length("ruling.rule")), F.collect_set("shape")
    ).first()
    rulings = compiled.groupBy("digest").agg(F.max("ruling").alias("ruling"))

    def look_up(
        rows: DataFrame, table: DataFrame, key: str, table_bytes: int, how: str
    ) -> DataFrame:
        if table_bytes <= max_broadcast_bytes:
            return rows.join(F.broadcast(table), key, how)
        return salted_join(rows, table, key, "page_id", how)

    urls = pages.select("page_id", *parse_host_and_path(F.col("url")))
    short_hashes = compiled.select(_short_hash()).distinct()
    hits = look_up(
        _generate_lookup_digests(urls, shapes),
        short_hashes,
        "short_hash",
        count * PREFIX_ROW_BYTES,
        "semi",
    )
    confirmed = look_up(
        hits, rulings, "digest", count * RULE_ROW_BYTES + (text_bytes or 0), "inner"
    )
    page = F.struct(*urls.columns).alias("page")
    winners = confirmed.groupBy(page).agg(F.max("ruling").alias("ruling"))
    judged = urls.select(page).join(winners, "page", "left")
    verdict = F.coalesce("ruling.verdict", F.lit(default))
    return judged.select("page.*", "ruling.rule", verdict.alias("verdict"))
