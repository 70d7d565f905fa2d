import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dunlake.llm.decontamination import (
    BenchmarkIndex,
    WinnowingConfig,
    find_contamination,
)
from dunlake.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, sort_rows, rows_of

TEXTS = st.lists(st.lists(st.sampled_from("ab"), max_size=25).map(" ".join), max_size=5)
BOTH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [2**20, 400], ids=["in_place", "by_shuffle"]
)


def tokenize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def expected_overlap(text, items, window_size):
    words, hit_positions, matched_ids, ids_by_ngram = (
        tokenize_words(text),
        set(),
        set(),
        {},
    )
    for item_id, item in items:
        item = tokenize_words(item)
        for start in range(len(item) - min(window_size, len(item)) + bool(item)):
            ids_by_ngram.setdefault(item[start : start + window_size], set()).add(
                item_id
            )
    for length in set(map(len, ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ids_by_ngram:
                hit_positions.update(range(start, start + length))
                matched_ids |= ids_by_ngram[words[start : start + length]]
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, st.integers(1, 9), st.integers(1, 9))
def test_winnowing_finds_exactly_the_shared_windows(texts, items, window, ngram):
    item_ids = pa.array(map(str, range(len(items))), pa.string())
    table = pa.table({"item_id": item_ids, "text": pa.array(items, pa.string())})
    n_words, hits, ids = BenchmarkIndex(table, WinnowingConfig(window, ngram)).match(
        pa.array(texts, pa.string())
    )
    expected = [
        expected_overlap(text, list(enumerate(items)), window) for text in texts
    ]
    assert list(zip(n_words, hits.to_pylist(), ids.to_pylist())) == expected


@BOTH_JOIN_STRATEGIES
def test_edge_cases_match_brute_force(spark, limit):
    rng = random.Random(0)
    items = [(n, generate_text(n, 40, "de")) for n in (9, 10, 100)]
    items += [
        items[0],
        (2, items[1][1]),
        (3, "two, words"),
        (4, None),
        (5, "?!"),
        (None, "here"),
        (6, "a " * 30),
    ]
    quotes = [
        " ".join(rng.choice(items[:3])[1].split()[start : start + 10 + start])
        for start in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 30 * n)}: {quote}. {quotes[-n]}"
            for n, quote in enumerate(quotes)
        ),
    ]
    rows = [
        *enumerate([*texts, f"{generate_text(7, 250_000)} {items[2][1]}"]),
        (4, texts[4]),
        (None, items[0][1]),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "n_hit", "items", "item_id"
    )
    result = find_contamination(
        docs, make_benchmark_df(spark, items), broadcast_bytes=limit
    )
    expected = [
        (doc_id, "clash", *expected_overlap(text, items, 13)) for doc_id, text in rows
    ]
    assert rows_of(
        result, "doc_id", "a.b", "n_words", "hit_words", "item_ids"
    ) == sort_rows(expected)


def test_flags_five_percent_overlap_without_shuffle(spark):
    item = generate_text(1, 13, "fr")
    docs = make_documents_df(
        spark,
        [
            (1, f"{item} {generate_text(2, 247)}"),
            (2, f"{item} {generate_text(2, 248)}"),
            (3, None),
        ],
    )
    result = find_contamination(docs, make_benchmark_df(spark, [(1, item)]))
    assert rows_of(result, "doc_id", "n_hit", "contaminated") == [
        (1, 13, True),
        (2, 13, False),
        (3, 0, False),
    ]
    assert "Exchange" not in executed_plan(result)


@BOTH_JOIN_STRATEGIES
def test_empty_tables(spark, limit):
    items = make_benchmark_df(spark, [(1, generate_text(1, 100))])
    assert (
        rows_of(
            find_contamination(
                make_documents_df(spark, []), items, broadcast_bytes=limit
            )
        )
        == []
    )
    result = find_contamination(
        make_documents_df(spark, [(1, "a b")]),
        make_benchmark_df(spark, []),
        broadcast_bytes=limit,
    )
    assert rows_of(result) == [(1, "a b", 2, [], [], 0, False)]
