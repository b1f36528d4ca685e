"""Decompose mean tone scores into per-word contributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.operators.tone import ToneScorer


def compute_word_contributions(
    texts: DataFrame, text: Column, scorer: ToneScorer, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n_matches``, ``n_texts`` (document frequency) and ``contribution`` per group and lexicon ``token``.

    A text's score is allocated to its words in proportion to their values, and a group's contributions
    sum to its mean score over all texts, including those with no matches. Texts are scored once,
    map-side, and only one row per group, word and task is shuffled. The number of rows per group is
    bounded by the lexicon size.
    """

    def flag_first_occurrence(match: Column, index: Column) -> Column:
        previous = F.get("matches", index - 1)
        return match.withField("is_first", ~match.token.eqNullSafe(previous.token))

    matches_df = scorer.explain(texts, text).withColumn(
        "matches", F.sort_array("matches")
    )
    exploded_matches = F.posexplode_outer(
        F.transform("matches", flag_first_occurrence)
    ).alias("place", "match")
    token_stats_df = (
        matches_df.select(*group_cols, exploded_matches)
        .groupBy(*group_cols, "match.token")
        .agg(
            F.count("*").alias("n_matches"),
            F.count_if("match.is_first").alias("n_texts"),
            F.sum("match.share").alias("shares"),
            # Count each text once: under its first token, or under null if it has no matches.
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("texts"),
        )
    )
    contribution = F.col("shares") / F.sum("texts").over(
        Window.partitionBy(*group_cols)
    )
    contributions_df = token_stats_df.select(
        *group_cols, "token", "n_matches", "n_texts", contribution.alias("contribution")
    )
    return contributions_df.filter(F.isnotnull("token"))
