"""Validate queries on the sample corpus against reference SQL, the tokenizer library and held-out labels."""

import hashlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dunlake.llm import queries, statements
from dunlake.llm.tokenizer import get_tokenizer_path
from tests.llm.test_simhash import find_close_pairs, expected_components, simhash
from tests.support import assert_results_equal, data_folder, sort_rows, rows_of


@pytest.fixture(scope="module")
def corpus():
    return data_folder("sf0.01")


def read_corpus_rows(corpus_dir, table, *columns):
    return sorted(rows_of(pq.read_table(f"{corpus_dir}/{table}.parquet"), *columns))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.warc_round_trip, statements.WARC_ROUND_TRIP_SQL),
        (queries.embedding_neighbours, statements.EMBEDDING_NEIGHBOURS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, corpus, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            conn.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        assert_results_equal(query(spark, corpus), conn.sql(sql).to_arrow_table())


def test_simhash_groups_match_brute_force(spark, corpus):
    ids, texts = zip(*read_corpus_rows(corpus, "documents", "doc_id", "text"))
    fingerprints = list(map(simhash, texts))
    groups = [
        ids[i] for i in expected_components(len(ids), find_close_pairs(fingerprints))
    ]
    assert rows_of(queries.simhash_groups(spark, corpus)) == sort_rows(
        zip(ids, map("{:016x}".format, fingerprints), groups)
    )


def test_token_queries_match_library(spark, corpus):
    word_bpe, byte_bpe = (
        Tokenizer.from_file(get_tokenizer_path(name))
        for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
    )
    expected_encodings, expected_counts = [], []
    for doc_id, text in read_corpus_rows(corpus, "documents", "doc_id", "text"):
        ids = word_bpe.encode(text, add_special_tokens=False).ids
        n_tokens = len(byte_bpe.encode(text, add_special_tokens=False))
        payloads = (
            np.array(ids, "<u4").tobytes(),
            word_bpe.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_encodings.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
    assert rows_of(queries.bpe_round_trip(spark, corpus)) == sort_rows(
        expected_encodings
    )
    assert rows_of(queries.token_budget(spark, corpus)) == sort_rows(expected_counts)


def test_quality_classifier_recall_on_held_out_documents(spark, corpus):
    labels = dict(read_corpus_rows(corpus, "labels", "doc_id", "quality"))
    predictions = rows_of(
        queries.quality_scores(spark, corpus).filter("held_out"), "doc_id", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in predictions
                    if labels.get(doc_id) == label
                ]
            )
            > 0.7
        )


def test_language_id_accuracy_on_held_out_documents(spark, corpus):
    languages = dict(read_corpus_rows(corpus, "documents", "doc_id", "lang"))
    predictions = rows_of(
        queries.document_languages(spark, corpus).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        np.mean([languages[doc_id] == predicted for doc_id, predicted in predictions])
        > 0.97
    )


def test_every_page_gets_a_verdict_and_url_rules_take_precedence(spark, corpus):
    actual = rows_of(queries.url_verdicts(spark, corpus), "page_id", "rule", "verdict")
    verdicts_by_rule = {
        rule.host + rule.path: {rule.verdict} for rule in queries.URL_RULES
    } | {None: {"allow", "block"}}
    assert sorted(row[:1] for row in actual) == read_corpus_rows(
        corpus, "pages", "page_id"
    )
    assert all(verdict in verdicts_by_rule[rule] for _, rule, verdict in actual)
