"""Validate token counts for SentencePiece models and tiktoken rank files against their reference libraries."""

import base64
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from dunlake.llm.token_counts import count_tokens
from dunlake.llm.tokenizer import PIECE_PATTERN, get_tokenizer_path
from dunlake.llm.vocabularies import (
    BYTE_LEVEL_PATTERN,
    read_ranks,
    read_sentencepiece,
    make_fast_path_counter,
)
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.llm.test_tokens import TEXTS, make_edge_case_rows
from tests.support import sort_rows, rows_of


@pytest.fixture(
    scope="module",
    params=[
        "piece_bpe_32k.model",
        "byte_bpe_50k.tiktoken",
        "byte_bpe_multi_50k.tiktoken",
    ],
)
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encode(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def count(path):
    return (read_sentencepiece if path.endswith(".model") else read_ranks)(path)()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        TEXTS | st.sampled_from(["▁", " ", " " * 17, "<s>", " </s>", "<0x41>"]),
        max_size=4,
    ).map("".join)
)
def test_token_count_matches_library_for_any_text(encode, count, text):
    assert count(text) == len(encode(text))


def test_edge_case_token_counts_match_library(spark, path, encode):
    rows = make_edge_case_rows()
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows), "n_tokens").coalesce(
            2
        ),
        path,
    )
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in rows]
    assert rows_of(counts_df, "doc_id", "n_tokens") == sort_rows(expected)


def test_fast_path_skips_merging_only_for_single_token_pieces():
    assert make_fast_path_counter(PIECE_PATTERN.findall, frozenset({" whole"}), list)(
        "ab whole cd whole"
    ) == 2 + len("ab cd")


def test_rejects_unsupported_file_extension(spark):
    with pytest.raises(ValueError, match="ends in none of"):
        count_tokens(make_documents_df(spark, []), "vocabulary.txt")
