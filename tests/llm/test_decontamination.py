"""Test pigeonhole search and bit-parallel verification against dynamic programming edit distance."""

import random
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    add_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows, create_df
from tonevol.llm import decontamination
from tonevol.llm.decontamination import closest_occurrence, find_leaks, hash_words

SEQUENCES = st.lists(st.sampled_from(["a", "b", "ab"]), max_size=80)


def reference_substring_match(pattern, text):
    distances = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        previous, distances = distances, [0]
        for i, pattern_word in enumerate(pattern):
            distances.append(
                min(
                    previous[i] + (word != pattern_word),
                    previous[i + 1] + 1,
                    distances[-1] + 1,
                )
            )
        best = min(best, (distances[-1], end))
    return best


def create_benchmark_df(spark, items):
    return add_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abAB_1 ,\néßﬁＡ東京カ\N{ROCKET}\U00020000\U000e0041"))
def test_word_hashes_are_equal_iff_normalized_words_are_equal(text):
    normalized = unicodedata.normalize("NFKC", text).casefold()
    expected = re.findall(r"\w+", re.sub("[東京カ\U00020000]", r" \g<0> ", normalized))
    hashes = list(hash_words(text.encode()))
    assert hashes == [hash_words(word.encode()).item() for word in expected]
    assert len(set(hashes)) == len(set(expected))


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES.filter(bool), SEQUENCES)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert closest_occurrence(pattern, text) == reference_substring_match(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "filter_blocks"), [(0, 2**16), (0.2, 2**16), (0.2, 1), (0.5, 2**16)]
)
def test_find_leaks_matches_reference(spark, monkeypatch, error_rate, filter_blocks):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BLOCKS", filter_blocks)
    rng, alphabet = random.Random(6), ["a", "b", "ab"]
    items = [rng.choices(alphabet, k=length) for length in (*range(1, 25), 40, 70)]

    def generate_noise(max_words):
        return rng.choices(alphabet, k=rng.randint(0, max_words))

    def perturb_item(item):
        edited = (generate_noise(2) if rng.random() < 0.2 else [word] for word in item)
        return sum(edited, generate_noise(9)) * rng.randint(1, 2)

    texts = [[], *items, *map(perturb_item, items * 3)]
    best_matches = [
        (doc_id, item_id, len(item), *reference_substring_match(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(
        docs,
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
        error_rate,
        min_words=1,
    )
    assert_rows(
        leaks.drop("text_hash"),
        [row for row in best_matches if row[3] <= row[2] * error_rate],
    )


def test_unspaced_scripts_are_tokenized_by_character(spark):
    chinese = "下列哪一个城市是这个国家的首都"
    thai = "ดาวเคราะห์ดวงใดใหญ่ที่สุดในระบบสุริยะ"
    texts = [
        f"老师问{chinese}然后下课了。",
        f"请看Q3{chinese.replace('城', '都')}吧",
        chinese[:9],
        f"ครูถามว่า{thai}นะ",
    ]
    leaks = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, [(1, chinese + "？"), (2, thai)]),
    )
    assert_rows(
        leaks.select("doc_id", "item_id", "distance"), [(0, 1, 0), (1, 1, 1), (3, 2, 0)]
    )


def test_short_items_match_only_whole_documents_and_are_reported(spark, caplog):
    min_length_item = "one two three four five six seven eight"
    items = create_benchmark_df(
        spark,
        [
            (1, "Yes"),
            (2, "What is the capital of Atlantis?"),
            (3, min_length_item),
            (4, ""),
        ],
    )
    texts = [
        "He said yes to it",
        "YES!",
        "yes yes",
        "what is the capital of Lemuria",
        f"Say {min_length_item}.",
    ]
    leaks = find_leaks(create_documents_df(spark, enumerate(texts)), items)
    assert_rows(leaks.select("doc_id", "item_id"), [(1, 1), (4, 3)])
    assert_rows(decontamination.find_short_items(items), [(1, 1), (2, 6)])
    assert "2 items have under 8 words" in caplog.text


def test_large_benchmark_uses_single_scan_and_fixed_size_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BLOCKS", 2**17)
    text_expr = (
        "array_join(transform(sequence(1, 12), n -> md5(id || '-' || n)), ' ') AS text"
    )
    items = spark.range(25_000).selectExpr("id AS item_id", text_expr)
    rows_read = spark.sparkContext.accumulator(0)
    broadcast_values = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or broadcast(value),
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = spark.range(24_990, 25_090).selectExpr("id AS doc_id", text_expr)
    leaks = find_leaks(docs.mapInArrow(count_rows, docs.schema), items)
    assert_rows(
        leaks.select("doc_id", "item_id"), [(n, n) for n in range(24_990, 25_000)]
    )
    assert rows_read.value == 100
    assert [value.blocks.nbytes for value in broadcast_values] == [2**20]


def test_finds_leaks_within_max_edit_distance_at_any_position(spark):
    rng = random.Random(8)
    item = generate_words(rng, 20)
    long_item = generate_words(rng, 70)

    def replace_words(positions):
        return " ".join(
            "changed" if i in positions else word for i, word in enumerate(item)
        )

    texts = [
        f"{generate_prose(rng, 5_000)} {' '.join(item)}",
        f"{generate_prose(rng)} {',\n'.join(item).upper()}! {generate_prose(rng)}",
        replace_words({1, 5, 9, 13}),
        " ".join([*item[:7], "extra", *item[7:15], *item[16:], *long_item]),
        replace_words({1, 2, 3, 5, 6}),
        generate_prose(rng),
        "",
        None,
    ]
    docs = create_documents_df(
        spark, [*enumerate(texts), (2, texts[2]), (None, texts[2])]
    )
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, " ".join(long_item)),
        (3, None),
        (4, "?!"),
    ]
    leaks = find_leaks(docs, create_benchmark_df(spark, items))
    assert decontamination.contamination_report(docs, leaks).orderBy(
        "doc_id"
    ).collect() == [
        (None, True, 1, 1, 4),
        (0, True, 1, 1, 0),
        (1, True, 1, 1, 0),
        (2, True, 1, 1, 4),
        (2, True, 1, 1, 4),
        (3, True, 2, None, 0),
        *[(n, False, 0, None, None) for n in range(4, 8)],
    ]
    clean_df = decontamination.drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [4, 5, 6, 7]


def test_keeps_clean_row_with_same_id_as_contaminated_row(spark):
    item = generate_prose(random.Random(1), 2)
    clean_text = generate_prose(random.Random(2))
    docs = create_documents_df(
        spark,
        [(doc_id, text) for doc_id in (None, 1) for text in (item, clean_text, None)],
    )
    leaks = find_leaks(
        docs, create_df(spark, [(1, item)], "item_id bigint, text string")
    )
    clean_df = decontamination.drop_contaminated(docs, leaks).orderBy("doc_id", "text")
    assert [row[:2] for row in clean_df.collect()] == [
        (None, None),
        (None, clean_text),
        (1, None),
        (1, clean_text),
    ]
