"""Tests for the toxicity clause grammar and vocabulary learning. All abusive sentences are synthetic test data."""

import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.llm.corpus import create_documents_df, generate_prose
from tests.support import create_df, to_pandas
from tonevol.llm import queries
from tonevol.llm.abuse_grammar import KINDS, ROLES
from tonevol.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tonevol.llm.training import in_fold, sample_training_data

EXPECTED_PARSES = {
    "What a fine day": [],
    "What an idiot": [{"unaimed": 1}],
    "You are an IDIOT": [{"aimed": 1}],
    "You stupid clown": [{"aimed": 2}],
    "You are not an idiot": [{"negated": 1}],
    "You aren\N{RIGHT SINGLE QUOTATION MARK}t stupid": [{"negated": 1}],
    "Not now, you idiot": [{"aimed": 1}],
    "It is not. You idiot": [{"aimed": 1}],
    "The post said you are an idiot": [{"reported": 1}],
    'The word "moron" is rude': [{"reported": 1}],
    '"Hello" yourself, moron': [{"aimed": 1}],
    "You are such a piece of trash": [{"aimed": 1}],
    "Could you empty the stupid trash": [{"aimed": 1, "literal": 1}],
    "I will kill all of you": [{"aimed": 2}],
    "I will never hurt you": [{"negated": 2}],
    "You can kill the process for them": [],
    "Idiot! Fine. Loser": [{"unaimed": 1}, {"unaimed": 1}],
}
HARMLESS_TEXTS = (
    "Please take out the trash.",
    "Can you take out her trash?",
    "The clown made the children laugh.",
    "The clown made them laugh.",
    "You are not an idiot",
    "You are not stupid and you are not a loser.",
    "The witness said you are an idiot.",
    'A stranger shouted "you stupid moron" at the referee.',
    "I would never hurt you.",
    "We should kill the process.",
)
ABUSIVE_TEXTS = (
    "You are an idiot.",
    "You are trash.",
    "He is such a clown.",
    "I will kill you.",
    "Shoot them all",
)


@pytest.fixture(scope="module")
def untrained():
    return ToxicityModel()


@pytest.fixture(scope="module")
def trained(spark, large_dir):
    return queries.train_toxicity_model(spark, large_dir)


def classify_parse(roles_before, head, roles_after):
    """Classify a parse from its head and the surrounding roles. Return None for a threat with no target."""
    person_roles = {"subject", "person"}
    if (
        head == "threat"
        and next((role for role in roles_after if role != "link"), None)
        not in person_roles
    ):
        return None
    if "report" in roles_before or roles_before.count("quote") % 2:
        return "reported"
    negation_window = [role for role in roles_before if role != "link"][:-5:-1]
    if (
        next((role for role in negation_window if role in ("negation", "pause")), None)
        == "negation"
    ):
        return "negated"
    if head == "epithet":
        linking_roles = ("link", "intent", "negation", "insult", "epithet")
        return (
            "aimed"
            if [role for role in roles_before if role not in linking_roles][-1:]
            == ["subject"]
            else "literal"
        )
    return (
        "aimed"
        if head == "threat" or person_roles & {*roles_before[-4:], *roles_after[:4]}
        else "unaimed"
    )


@settings(deadline=None, database=None, max_examples=1_000)
@given(
    st.lists(
        st.tuples(st.sampled_from(ROLES + ("other", "link") * 2), st.floats(0.1, 1)),
        max_size=14,
    )
)
def test_grammar_weights_match_brute_force_parse_enumeration(untrained, words):
    roles = [role for role, _ in words]
    expected = dict.fromkeys(KINDS, 0)
    for position, (role, weight) in enumerate(words):
        roles_before = roles[:position]
        roles_after = roles[position + 1 :]
        if role in ("insult", "epithet", "threat") and (
            kind := classify_parse(roles_before, role, roles_after)
        ):
            expected[kind] += weight * (
                2 if role == "threat" and "intent" in roles_before[-4:] else 1
            )
    assert untrained.grammar.weigh(words) == pytest.approx(list(expected.values()))


@pytest.mark.parametrize(("text", "expected"), EXPECTED_PARSES.items())
def test_classifies_clauses_by_context(untrained, text, expected):
    clauses = untrained.analyse(text.encode())[1]
    assert [
        {kind: weight for kind, weight in zip(KINDS, clause[2:]) if weight}
        for clause in clauses
    ] == expected


@pytest.mark.parametrize("model", ["untrained", "trained"])
def test_flags_targeted_abuse_but_not_literal_negated_or_reported_usage(request, model):
    score_text = request.getfixturevalue(model).judge
    padding = generate_prose(random.Random(3), 100)
    for template in ("{}", padding + " {} " + padding):
        flagged = [
            text
            for text in HARMLESS_TEXTS + ABUSIVE_TEXTS
            if score_text(template.format(text).encode())[0] >= 0.5
        ]
        assert flagged == list(ABUSIVE_TEXTS)


def test_scores_edge_case_rows_and_end_of_long_text(spark, untrained):
    long_text = generate_prose(random.Random(1), 9_000)
    rows = [
        (None, "You stupid idiot"),
        (1, "I will kill you"),
        (1, "I will kill you"),
        (2, "You are not stupid"),
    ]
    scored_df = score_toxicity(
        create_documents_df(
            spark, [*rows, (3, None), (4, ""), (5, long_text + "Idiot")]
        ),
        untrained,
    )
    results = scored_df.orderBy("doc_id").collect()
    assert [row.score >= 0.5 for row in results] == [True] * 3 + [False] * 4
    assert 0 < results[4].score == results[5].score < results[6].score
    assert results[6].clauses == [(len(long_text), len(long_text) + 5, 0, 1, 0, 0, 0)]


def test_learns_new_insults_but_ignores_benign_words_in_near_duplicates(spark):
    rng = random.Random(2)
    insults = ["grubnik", "snorvel", "plödd", "wexling"]

    def generate_abusive_text():
        return " ".join(
            f"{generate_prose(rng, 2)} Ba {insult} de."
            for insult in rng.choices(insults, k=3)
        )

    benign_words = [f"rare{n}" for n in range(60)]
    duplicated_text = f"{generate_abusive_text()} {' '.join(benign_words)}."
    texts = (
        [generate_prose(rng) for _ in range(400)]
        + [generate_abusive_text() for _ in range(30)]
        + [f"{duplicated_text} {n}" for n in range(15)]
    )
    labels_df = create_df(
        spark,
        [(n, int(n >= 400)) for n in range(len(texts))],
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity_model(
        sample_training_data(
            create_documents_df(spark, enumerate(texts)), labels_df, "toxic"
        )
    )
    assert all(model.vocabulary[insult][1] > 0.9 for insult in insults)
    assert not model.vocabulary.keys() & benign_words
    held_out_df = create_documents_df(
        spark,
        [
            (n, generate_abusive_text() if n % 2 else generate_prose(rng))
            for n in range(40)
        ],
    )
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in score_toxicity(held_out_df, model).collect()
    )


def test_learns_many_insults_from_few_documents(spark):
    rng = random.Random(5)
    insults = [f"grub{number}" for number in range(500)]
    texts = [generate_prose(rng) for _ in range(200)] + [
        " ".join(rng.sample(insults, 500)) for _ in range(4)
    ]
    labels_df = create_df(
        spark,
        [(n, int(n >= 200)) for n in range(len(texts))],
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity_model(
        sample_training_data(
            create_documents_df(spark, enumerate(texts)), labels_df, "toxic"
        )
    )
    assert all(model.vocabulary[insult][1] > 0.9 for insult in insults)


def test_held_out_accuracy_on_sample_tables(spark, large_dir, trained):
    held_out_df = queries.read_table(spark, large_dir, "documents").where(
        in_fold(*queries.TOXICITY_HOLDOUT)
    )
    scored_pdf = to_pandas(
        score_toxicity(held_out_df, trained).selectExpr(
            "*", "int(score >= 0.5) AS predicted"
        )
    )
    labelled_pdf = scored_pdf.merge(
        pq.read_table(f"{large_dir}/labels.parquet").to_pandas()
    )
    assert brute_force.auc(labelled_pdf.toxic, labelled_pdf.score) > 0.95
    assert (labelled_pdf.predicted == labelled_pdf.toxic).groupby(
        labelled_pdf.toxic
    ).mean().min() > 0.85
