import json

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dunlake.llm.tokenizer import get_tokenizer_path
from dunlake.operators.frames import create_local_df
from dunlake.storage import materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import sort_rows, rows_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_text(1, 30)
PASSAGE = generate_text(2, 60)
ORIGINAL = generate_text(3, 4000)
TEXTS = {
    1: (f" {ORIGINAL}\n", "en"),
    2: (ORIGINAL, "en"),
    3: (f"{ORIGINAL} altered", "en"),
    4: (f"{generate_text(4, 90)}\n\n{PASSAGE}", "en"),
    5: (f"{PASSAGE} {generate_text(5, 80)}\n{generate_text(6, 9)}", None),
    6: (PASSAGE, "en"),
    7: (f"{generate_text(7, 100)} {ITEM}", "en"),
    8: (f"{generate_text(8, 1000)} {ITEM}", "en"),
    9: (generate_text(9, 2000, "fr"), "fr"),
    10: (generate_text(10, 2000, "ru"), "ru"),
    11: (
        " ".join(generate_text(11, 40, language) for language in ("en", "fr", "ru")),
        None,
    ),
    12: ("12 34 !", "en"),
    13: (None, "en"),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, lang, "crawl", text and len(text))
        for doc_id, (text, lang) in TEXTS.items()
    ]
    create_local_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_local_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_changes_only_expected_rows(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    docs_df = with_conflicting_columns(
        docs_df, "score", "n_words", "contaminated", "is_null"
    )
    expected, expected_dtypes = {
        row[0]: row for row in rows_of(docs_df)
    }, docs_df.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{11, 12, 13}, {2, 3}, {6}, {7}]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus))
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        if stage is corpus_pipeline.cut_repeated_passages:
            remaining_text = TEXTS[5][0].removeprefix(f"{PASSAGE} ")
            expected[5] = (
                5,
                remaining_text,
                None,
                "crawl",
                len(remaining_text),
                *expected[5][5:],
            )
        assert docs_df.dtypes == expected_dtypes and rows_of(docs_df) == sort_rows(
            expected.values()
        )


@pytest.mark.parametrize(
    "taught", [[None] * 3, ["a", "b", "c"]], ids=["no language", "three alike"]
)
def test_uncertain_language_id_drops_only_texts_without_letters(spark, corpus, taught):
    rows = [
        *((n, "same", lang, None, None) for n, lang in enumerate(taught)),
        (8, "1 2", *[None] * 3),
    ]
    filtered_df = corpus_pipeline.keep_identified(
        spark, create_local_df(spark, rows, DOCUMENTS_SCHEMA), corpus
    )
    assert rows_of(filtered_df, "doc_id") == [(0,), (1,), (2,)]


def test_run_encodes_retained_documents(spark, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    retained_texts = {
        doc_id: TEXTS[doc_id][0].removeprefix(PASSAGE) for doc_id in (1, 4, 5, 8, 9, 10)
    }
    expected = [
        (doc_id, np.array(tokenizer.encode(text).ids, "<u4").tobytes())
        for doc_id, text in retained_texts.items()
    ]
    assert rows_of(
        corpus_pipeline.run(spark, corpus), "doc_id", "token_ids"
    ) == sort_rows(expected)


def test_run_resumes_from_stage_that_failed_mid_write(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs_df, corpus_dir):
        return docs_df.filter("assert_true(doc_id != 10, 'disk full') IS NULL")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:2], ("substring_dedup", failing_stage)],
        )
        corpus_pipeline.run_and_persist(spark, corpus, str(tmp_path))
    assert not (tmp_path / "substring_dedup").exists()

    capsys.readouterr()
    corpus_pipeline.main(["--corpus", corpus, "--out", str(tmp_path)], spark)
    report = [
        tuple(json.loads(line).values())[1:]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert report == [
        (13, 10, True),
        (10, 8, True),
        (8, 7, False),
        (7, 6, False),
        (6, 6, False),
    ]
    assert sorted(
        rows_of(spark.read.parquet(f"{tmp_path}/bpe_encoding"), "doc_id")
    ) == list(zip([1, 4, 5, 8, 9, 10]))


@pytest.mark.parametrize(("place", "n_kept"), list(enumerate([13, 13, 17, 17, 17])))
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, place, n_kept):
    _, stage = corpus_pipeline.STAGES[place]
    rows = [
        (n, text, "en", None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(20, 200_000)])
    ]
    docs_df = create_local_df(spark, [*rows, rows[3], (None,) * 5], DOCUMENTS_SCHEMA)
    assert len(rows_of(stage(spark, docs_df, corpus))) == n_kept
    assert (
        rows_of(stage(spark, create_local_df(spark, [], DOCUMENTS_SCHEMA), corpus))
        == []
    )
