"""The benchmark questions here are made up for the tests."""

import random

from assayer.llm.decontamination import drop_contaminated, find_leaks, mark_contaminated
from tests.helpers import NO_BROADCAST_CONF, make_df, collect_sorted_rows, settings
from tests.llm.corpora import documents, generate_text, measure_shuffle_bytes

QUESTION_TEMPLATE = (
    "{a} walks {n} {u} to the market and {b} walks twice as far. If {c} rests after every {m} {v}, how often "
    "does {d} wait for {e} on the way there?"
)


def make_question(a="Alice", b="Bob", n="12", m="3", u="miles", **overrides):
    return QUESTION_TEMPLATE.format(
        **{"a": a, "b": b, "c": a, "d": b, "e": a, "n": n, "m": m, "u": u, "v": u}
        | overrides
    )


def items(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def test_template_match_requires_consistent_substitutions(spark):
    passages = [
        make_question(),
        make_question().upper().replace(" ", " \n"),
        make_question("Mary Ann", "Émile", "1,200.5", "twenty five", "km"),
        make_question("Bob", "Alice", "7", "7", "blocks").replace("blocks", "feet"),
        make_question(
            "Kim", "Lee", "8", "2", "km", c="Sam", d="Max", e="Jo", v="hours"
        ),
        "Alice walks 12 miles to the market and is tired.",
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 5)}"
            for seed, passage in enumerate(passages)
        ],
    )
    assert collect_sorted_rows(
        mark_contaminated(docs, items(spark, [(7, make_question())]))
    ) == [
        (0, True, True, [7]),
        (1, True, True, [7]),
        (2, True, False, [7]),
        (3, True, False, [7]),
        (4, False, False, []),
        (5, False, False, []),
    ]


def test_finds_exact_spans_for_overlaps_of_at_least_13_words(spark):
    rng = random.Random(0)
    benchmark = [generate_text(f"item {i}", 40).split() for i in range(30)]
    texts, expected = [], []
    for doc_id in range(120):
        item_id = rng.randrange(30)
        length = rng.randint(6, 25)
        prefix_length = rng.randrange(20)
        start = rng.randint(0, 40 - length)
        texts.append(
            " ".join(
                ["before"] * prefix_length
                + benchmark[item_id][start : start + length]
                + ["after"] * (doc_id % 2)
            )
        )
        expected += [(doc_id, item_id, prefix_length, prefix_length + length)] * (
            length >= 13
        )
    leaks_df = find_leaks(
        documents(spark, texts), items(spark, list(enumerate(map(" ".join, benchmark))))
    )
    assert (
        collect_sorted_rows(leaks_df.where("NOT templated").drop("templated"))
        == expected
    )


def test_adjacent_questions_are_matched_independently(spark):
    first = make_question("Kim", "Lee", "8", "2", "km")
    second = make_question("Kim", "Lee", "9", "4", "km")
    inconsistent = make_question(
        "Kim", "Lee", "8", "2", "km", c="Sam", d="Max", e="Jo", v="hours"
    )
    docs = documents(
        spark,
        [
            f"{first} {second}",
            f"{inconsistent} {second}",
            f"{inconsistent} {inconsistent}",
        ],
    )
    num_words = len(first.split())
    assert collect_sorted_rows(
        find_leaks(docs, items(spark, [(7, make_question())])),
        "doc_id",
        "first_word",
        "end_word",
    ) == [
        (0, 0, num_words),
        (0, num_words, 2 * num_words),
        (1, num_words, 2 * num_words),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, items(spark, [(7, make_question())])), "doc_id"
    ) == [(2,)]


def test_edited_or_repetitive_match_is_reported_as_one_span(spark):
    head, middle, tail = (
        " ".join(f"{prefix}{letter}" for letter in "abcdefghij")
        for prefix in ("xx", "yy", "zz")
    )
    repetitive_text = " ".join([generate_text("refrain", 9)] * 3)
    texts = [
        f"{head} well then {middle}",
        f"{head} {tail}",
        f"{tail} {head}",
        repetitive_text,
        f"{head} far too long {middle}",
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        items(spark, [(1, f"{head} {middle} {tail}"), (2, repetitive_text)]),
    )
    assert collect_sorted_rows(leaks_df.where("NOT templated").drop("templated")) == [
        (0, 1, 0, 22),
        (1, 1, 0, 20),
        (2, 1, 0, 20),
        (3, 2, 0, 27),
    ]


def test_reports_all_leaked_item_ids(spark):
    item_texts = [generate_text(f"item {i}", 20) for i in range(200)]
    inner = generate_text("inner", 10)
    outer = f"{generate_text('lead', 10)} {inner} {generate_text('rest', 10)}"
    benchmark = [
        *enumerate(item_texts),
        (200, outer),
        (201, inner),
        (202, make_question()),
        (203, make_question("Kim", "Lee")),
    ]
    docs = documents(
        spark, [" ".join(item_texts), inner, outer, make_question("Sam", "Jo")]
    )
    assert collect_sorted_rows(
        mark_contaminated(docs, items(spark, benchmark)), "doc_id", "item_ids"
    ) == [
        (0, list(range(200))),
        (1, [201]),
        (2, [200, 201]),
        (3, [202, 203]),
    ]


def test_short_items_require_full_match_and_minimum_letter_count(spark):
    short_item = "Define oxidative phosphorylation."
    cjk_item = "海边那座古老的灯塔，是什么颜色的？"
    benchmark = items(spark, [(1, short_item), (2, cjk_item), (3, "Is it true?")])
    texts = [
        f"Task: {short_item.upper()} Go on.",
        f"问题：{cjk_item}答案：红色。",
        "Define oxidative stress.",
        "Is it true?",
    ]
    assert collect_sorted_rows(
        mark_contaminated(documents(spark, texts), benchmark)
    ) == [
        (0, True, True, [1]),
        (1, True, True, [2]),
        (2, False, False, []),
        (3, False, False, []),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    short_item = "what colour is the old lighthouse"
    benchmark = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, short_item),
        *[(item_id, make_question()) for item_id in range(5, 60)],
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, f"so, {short_item}?"),
        (5, f"{generate_text(0, 80_000)} {make_question()}"),
    ]
    rows += [
        (6, make_question()),
        (6, make_question()),
        (None, make_question()),
        (7, short_item[:14]),
        (8, short_item[15:]),
    ]
    docs = documents(spark, rows)
    duplicate_item_ids = list(range(5, 60))
    assert collect_sorted_rows(
        mark_contaminated(docs, items(spark, benchmark)).where("contaminated"),
        "doc_id",
        "item_ids",
    ) == [
        (None, duplicate_item_ids),
        (4, [4]),
        (5, duplicate_item_ids),
        (6, duplicate_item_ids),
        (6, duplicate_item_ids),
    ]
    clean_df = drop_contaminated(docs, items(spark, benchmark))
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(1,), (2,), (3,), (7,), (8,)]


def test_dropping_few_leaks_does_not_shuffle_clean_texts(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(400)]
    with settings(spark, NO_BROADCAST_CONF):
        clean_df = drop_contaminated(
            documents(spark, clean_texts + [make_question()] * 10),
            items(spark, [(7, make_question())]),
        )
        assert 0 < measure_shuffle_bytes(clean_df) < 0.1 * sum(map(len, clean_texts))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        documents(spark, clean_texts)
    )


def test_deduplicates_rows_before_shuffle(spark):
    def get_shuffle_bytes(num_duplicates):
        docs = documents(spark, [(1, make_question())] * num_duplicates)
        return measure_shuffle_bytes(
            find_leaks(docs, items(spark, [(7, make_question())]))
        )

    assert get_shuffle_bytes(2_000) <= get_shuffle_bytes(200)


def test_handles_empty_tables(spark):
    assert mark_contaminated(
        documents(spark, []), items(spark, [(1, make_question())])
    ).isEmpty()
    assert collect_sorted_rows(
        mark_contaminated(documents(spark, [make_question()]), items(spark, []))
    ) == [(0, False, False, [])]
