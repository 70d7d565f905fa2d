import random
import re

import pytest

from dunlake.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def remove_repeats_reference(rows, window):
    tokenized_rows = [
        (doc_id, tuple(re.findall(r"[^ \t-\r]+", text or ""))) for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, words in sorted(
        (row for row in tokenized_rows if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (words[i : i + window], doc_id) for i in range(len(words) - window + 1)
        )
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        removed_indices = {
            i + j
            for i in starts
            if min_doc_ids[words[i : i + window]] < doc_id
            for j in range(window)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


@pytest.mark.parametrize(
    ("window", "minimiser_words", "part_runs"), [(7, 2, 10**6), (7, 1, 5), (1, 8, 50)]
)
def test_matches_brute_force_on_small_vocabulary(
    spark, window, minimiser_words, part_runs
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-50, 200), " ".join(rng.choices("abcd", k=rng.randrange(90))))
        for _ in range(120)
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows),
        window,
        keep_layout=False,
        minimiser_words=minimiser_words,
        part_runs=part_runs,
    )
    assert rows_of(deduped_df, *COLUMNS) == sort_rows(
        remove_repeats_reference(rows, window)
    )


def test_matches_brute_force_on_edge_cases_and_skewed_passages(spark, spread_out):
    passage = generate_text(1, 70)
    long_text = generate_text(2, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[-900:],
        *[generate_text(3, 49), generate_text(4, 50)] * 2,
    ]
    texts += [passage.upper(), f"{generate_text(5, 60)} {generate_text(5, 60)}"]
    texts += [
        f"{generate_text(100 + n, n % 9)}\n{passage}\t{generate_text(200 + n, n % 4)}"
        for n in range(60)
    ]
    rows = [
        *enumerate(texts),
        (50, texts[50]),
        (50, generate_text(6, 80)),
        (None, passage),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "start", "kept_text"
    )
    deduped_df = remove_repeated_passages(docs_df, keep_layout=False, part_runs=8)
    assert rows_of(deduped_df, *COLUMNS, "a.b") == sort_rows(
        (*row, "clash") for row in remove_repeats_reference(rows, 50)
    )


def test_preserves_whitespace_around_removed_spans(spark):
    rows = [
        (1, " a b\tc\n"),
        (2, "\tx\n\ny a  b c\n z a b c"),
        (3, "a b c"),
        (4, " \n"),
        (5, None),
    ]
    assert rows_of(
        remove_repeated_passages(make_documents_df(spark, rows), 3),
        "doc_id",
        "kept_text",
        "removed_spans",
    ) == [
        (1, " a b\tc\n", []),
        (2, "\tx\n\ny z ", [{"start": 2, "stop": 5}, {"start": 6, "stop": 9}]),
        (3, "", [{"start": 0, "stop": 3}]),
        (4, " \n", []),
        (5, "", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_passages(make_documents_df(spark, []))) == []
