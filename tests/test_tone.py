"""Tests for the tone scorers. All texts are synthetic."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.support import (
    TABLES,
    assert_rows,
    collect_column,
    run_sql_definition,
    create_df,
    append_input_rows,
    to_pandas,
)
from tonevol.operators import vocabulary
from tonevol.operators.attribution import compute_word_contributions
from tonevol.operators.special_cases import CompleteToneScorer
from tonevol.operators.tone import ToneScorer
from tonevol.plans import sentiment

# Expected raw score for each text, before normalization to [-1, 1].
BASIC_CASES = {
    "good": 2,
    "not good": 2 * -0.74,
    "very good": 2.293,
    "very bad": -2.793,
    "barely the good": 2 - 0.293 * 0.95,
    "very the the good": 2 + 0.293 * 0.9,
    "not the the the good": 2,
    "not very good": 2.293 * -0.74,
    "very not good": 2 * -0.74 - 0.293 * 0.95,
    "very barely meh": -0.1 + 0.293 + 0.293 * 0.95,
    "GOOD results": 2.733,
    "GOOD RESULTS": 2,
    "GOOD 42": 2.733,
    "NAÏVE results": -1.833,
    "good, BUT bad but good": 2 * 0.5 + (-2.5 + 2) * 1.5,
    "(good)!!!!!!": 2 + 4 * 0.292,
    "bad?": -2.5,
    "bad???": -2.5 - 3 * 0.18,
    "bad????": -2.5 - 0.96,
    "the results!!": 0,
    "good ok ok naïve bad meh meh!": 0,
    "ok :)": 0.9 + 1.4,
    "ok. :))": 0,
    " very\N{NO-BREAK SPACE}\n good\t": 2.293,
    "the " * 50_000 + "good": 2,
    "": 0,
    None: 0,
}

SPECIAL_CASES = {
    "kind of good": 2 - 0.293,
    "a kind word": 2.4,
    "that is The Bomb!": 3 + 0.292,
    "a bomb": -2.2,
    "a kiss of death": -1.5,
    "no": -1.2,
    "no good": 2 * -0.74,
    "no real good": -1.2 + 2 * -0.74,
    "no gain or good": -1.2 + 2 * -0.74,
    "no gain and good": -1.2 + 2,
    "least good": 2 * -0.74,
    "at least good": 2,
    "never so good": 2 * 1.25,
    "never good": 2 * -0.74,
    "without doubt good": 2,
    "couldn\N{RIGHT SINGLE QUOTATION MARK}t be good": 2 * -0.74,
    "VERY good": 2 + 0.293 + 0.733,
    "results\N{FIRE}\N{FIRE}": 2 * -1.4,
    "not \N{BOMB}\N{VARIATION SELECTOR-16} \N{ROCKET}": -2.2 * -0.74,
}


def create_word_list_dfs(spark):
    lexicon = {
        **made_up.LEXICON,
        "kind": 2.4,
        "bomb": -2.2,
        "no": -1.2,
        "fire": -1.4,
        "kiss": 1.8,
    }
    modifiers = {**made_up.MODIFIERS, "never": "negator", "without": "negator"}
    return (
        create_df(spark, lexicon.items(), TABLES["lexicon"]),
        create_df(spark, modifiers.items(), TABLES["modifier_words"]),
    )


def score_texts(spark, scorer, texts):
    df = create_df(spark, enumerate(texts), "n int, text string").repartition(2)
    return dict(
        zip(
            texts,
            collect_column(scorer.score(df, F.col("text")), "score", "n"),
            strict=True,
        )
    )


def normalize_scores(raw_scores):
    return {
        text: round(score / math.sqrt(score * score + 15), 4)
        for text, score in raw_scores.items()
    }


def test_basic_rules(spark):
    assert score_texts(
        spark, ToneScorer(*create_word_list_dfs(spark)), BASIC_CASES
    ) == normalize_scores(BASIC_CASES)


def test_special_cases_extend_basic_rules(spark):
    cases = {**BASIC_CASES, **SPECIAL_CASES}
    assert score_texts(
        spark, CompleteToneScorer(*create_word_list_dfs(spark)), cases
    ) == normalize_scores(cases)


def test_rejects_oversized_word_list(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_WORDS", 3)
    with pytest.raises(ValueError, match="at most 3"):
        score_texts(spark, ToneScorer(*create_word_list_dfs(spark)), ["good"])
    phrases_df = create_df(
        spark, [(f"a {n}", "idiom", 1.0) for n in range(4)], TABLES["tone_phrases"]
    )
    with pytest.raises(ValueError, match="at most 3"):
        CompleteToneScorer(*create_word_list_dfs(spark), phrases_df)


def test_uses_leftmost_longest_match_with_large_phrase_list(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(150)] + ["a.b", "c+d", "é"]
    bigrams = rng.sample(list(product(words, words)), 10_000)
    long_phrases = [
        (*rng.choice(bigrams), *rng.choices(words, k=rng.randint(1, 2)))
        for _ in range(20_000)
    ]
    idioms = {phrase: rng.randint(-8, 8) / 4 for phrase in bigrams + long_phrases}

    def compute_raw_score(tokens):
        match_length = next(
            (length for length in (4, 3, 2) if tokens[:length] in idioms), 1
        )
        return (
            idioms.get(tokens[:match_length], 0)
            + compute_raw_score(tokens[match_length:])
            if tokens
            else 0
        )

    sequences = [
        (
            *rng.choice(long_phrases)[: rng.randint(1, 4)],
            *rng.choice(long_phrases),
            "w1x",
        )
        for _ in range(300)
    ]
    cases = {" ".join(tokens): compute_raw_score(tokens) for tokens in sequences}
    phrase_rows = [
        (" ".join(phrase), "idiom", valence) for phrase, valence in idioms.items()
    ]
    scorer = CompleteToneScorer(
        *create_word_list_dfs(spark),
        create_df(spark, phrase_rows, TABLES["tone_phrases"]),
    )
    assert score_texts(spark, scorer, cases) == normalize_scores(cases)


def test_word_contributions_are_proportional_and_sum_to_mean_score(spark):
    mixed_text = "Good, good but bad!"
    balanced_text = "good ok ok naïve bad meh meh"
    rows = [
        (1, mixed_text),
        (1, mixed_text),
        (1, "the results"),
        (1, None),
        (2, balanced_text),
        (3, "the results"),
    ]
    texts_df = create_df(spark, rows, "day int, text string").repartition(3)
    result_df = compute_word_contributions(
        texts_df, F.col("text"), ToneScorer(*create_word_list_dfs(spark)), ["day"]
    )
    scale_factor = normalize_scores({mixed_text: -1.75 - 0.292})[mixed_text] / -1.75
    expected = [
        (1, "good", 4, 2, 2 * 2 * scale_factor / 4),
        (1, "bad", 2, 2, 2 * -3.75 * scale_factor / 4),
        *[
            (2, token, balanced_text.count(token), 1, 0.0)
            for token in set(balanced_text.split())
        ],
    ]
    assert_rows(result_df, expected)


def test_explain_treats_idiom_as_single_token(spark):
    texts_df = create_df(spark, [("The Bomb, not good",)], "text string")
    (matches,) = (
        CompleteToneScorer(*create_word_list_dfs(spark))
        .explain(texts_df, F.col("text"))
        .drop("text")
        .first()
    )
    scale_factor = normalize_scores({"": 3 - 1.48})[""] / (3 - 1.48)
    assert dict(matches) == pytest.approx(
        {"the bomb": 3 * scale_factor, "good": -1.48 * scale_factor}
    )


def test_word_can_appear_in_multiple_lists(spark):
    lexicon_df = create_df(
        spark, [("good", 2.0), ("not", -1.0), ("but", 0.5)], TABLES["lexicon"]
    )
    modifiers_df = create_df(spark, [("not", "negator")], TABLES["modifier_words"])
    cases = {"not good": -1 + 2 * -0.74, "good but good": 1 + 0.5 + 3}
    assert score_texts(
        spark, ToneScorer(lexicon_df, modifiers_df), cases
    ) == normalize_scores(cases)


def test_complete_scorer_scores_all_texts_and_differs_only_on_special_cases(
    spark, odd_dir
):
    scored = to_pandas(sentiment.score_texts_with_special_cases(spark, odd_dir))
    posts = to_pandas(run_sql_definition("rated_posts", odd_dir))
    assert (
        len(scored)
        == len(posts) + run_sql_definition("news_articles", odd_dir).num_rows
    )
    joined = posts.merge(
        scored, left_on=["feed", "post_id"], right_on=["source", "text_id"]
    )
    # Uppercase modifiers are the only special case in these texts.
    is_special = joined.text.str.contains("VERY|BARELY", na=False)
    score_differs = joined.by_text != joined.score_y
    assert score_differs[is_special].any()
    assert not score_differs[~is_special].any()


def test_forum_posts_are_scored_with_word_lists_from_data_dir(spark, tmp_path):
    idioms = {
        "good luck": 1.1,
        "good luck selling": -1.7,
        "selling out": -3.0,
        "the bomb": 0.5,
    }
    modifier_rows = [
        ("a bit", "shift", -0.4),
        ("way too", "shift", 0.15),
        ("far from", "factor", -0.9),
    ]
    cases = {
        "(Good \n LUCK)": 1.1,
        "good, luck": 2,
        "good lucky": 2,
        "good luck selling out": -1.7,
        "the bomb": 0.5,
        '"a bit bad"': -2.5 + 0.4,
        "way too the good": 2 + 0.15 * 0.95,
        "far from moonshot": 3 * -0.9,
        "so\N{THUMBS UP SIGN}\N{EMOJI MODIFIER FITZPATRICK TYPE-4}\N{ROCKET}bad": 2.293
        - 2.5
        - 0.293 * 0.9,
        None: 0,
    }
    made_up.write_word_lists(tmp_path)
    append_input_rows(tmp_path, "lexicon_lines", [(1, "moonshot\t3")])
    append_input_rows(
        tmp_path,
        "tone_phrases",
        [
            *modifier_rows,
            *[(phrase, "idiom", valence) for phrase, valence in idioms.items()],
        ],
    )
    append_input_rows(tmp_path, "emoji_names", [("\N{THUMBS UP SIGN}", "very good")])
    append_input_rows(
        tmp_path,
        "forum_posts",
        [(n, "A", "1/2/2020", text) for n, text in enumerate(cases)],
    )
    scores = collect_column(
        sentiment.score_forum_posts(spark, tmp_path), "score", "post_id"
    )
    assert dict(zip(cases, scores, strict=True)) == normalize_scores(cases)
