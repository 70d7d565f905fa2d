import hashlib
import json
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from dunlake.llm.bpe import (
    split_into_chunks,
    decode_ids,
    encode_in_chunks,
    encode_texts,
)
from dunlake.llm.token_counts import (
    count_tokens,
    make_piece_counter,
    find_single_token_pretokens,
)
from dunlake.llm.tokenizer import (
    PIECE_PATTERN,
    PreTokenizer,
    read_tokenizer_definition,
    get_tokenizer_path,
)
from dunlake.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, sort_rows, rows_of

FRAGMENTS = [
    *" \t\n\r\x1c\u00a0\u2000\u0085\u180e\u0301'sSdΣİ1é.日😀",
    "  ",
    " the",
    "'ll",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=60
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def count_piece(library):
    return make_piece_counter(library, find_single_token_pretokens(library))


def encode_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(library, text):
    ids = encode_token_ids(library, text)
    return struct.pack(f"<{len(ids)}I", *ids)


def make_edge_case_rows():
    passage = generate_text(1, 900, "fr")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 200_000),
        *(
            f"{generate_text(n, n)} {passage}\n{generate_text(-n, 20)}"
            for n in range(12)
        ),
    ]
    return [
        *enumerate(texts),
        (20, texts[20]),
        (20, passage),
        (None, passage),
        (None, None),
    ]


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_piece_token_counts_match_library(library, count_piece, text):
    assert sum(map(count_piece, PIECE_PATTERN.findall(text))) == len(
        encode_token_ids(library, text)
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=3, max_size=8).map("".join))
def test_chunked_encoding_matches_full_text_encoding(library, text):
    assert encode_in_chunks(
        text * 3, 4, lambda segment: pack_token_ids(library, segment), {}
    ) == pack_token_ids(library, text * 3)


def test_pretokenizer_fast_path_matches_library(library):
    pretokenizer = PreTokenizer(library)
    pieces = [
        f"{prefix}Σe{chr(codepoint)}{suffix}"
        for codepoint in range(0x600)
        for prefix, suffix in [("", ""), (" ", "Σ")]
    ]
    fast_path_words = {
        piece: word for piece in pieces if (word := pretokenizer.plain_word(piece))
    }
    assert len(fast_path_words) > 1000 and all(
        pretokenizer.pre_tokens(piece) == [word]
        for piece, word in fast_path_words.items()
    )


def test_chunk_boundaries_are_repaired_when_merges_cross_spaces():
    merges = [("a", " "), ("a ", "a "), ("a a ", "a a "), ("b", "a"), (" ", "b")]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", " ", *map("".join, merges)])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    text = "b".join("a " * length for length in range(60))
    assert encode_in_chunks(
        text, 2, lambda segment: pack_token_ids(tokenizer, segment), {}
    ) == pack_token_ids(tokenizer, text)


def test_shifted_passage_reuses_cached_chunk_encodings(library):
    passage = generate_text(1, 3000)
    encoded_segments = []
    chunks = split_into_chunks(passage, 512)
    chunk_cache = {
        hashlib.sha256(chunk.encode()).digest()[:16]: pack_token_ids(library, chunk)
        for chunk in chunks
    }
    text = f"{generate_text(2, 33)} {passage} {generate_text(3, 7)}"

    def encode(segment):
        encoded_segments.append(segment)
        return pack_token_ids(library, segment)

    assert encode_in_chunks(text, 512, encode, chunk_cache) == pack_token_ids(
        library, text
    )
    assert sum(map(len, encoded_segments)) < len(text) / 3


def test_edge_case_encoding_and_decoding_match_library(
    spark, spread_out, path, library
):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_tokens", "row_key", "shared"
    )
    expected = [
        (
            doc_id,
            len(ids := encode_token_ids(library, text)),
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False),
        )
        for doc_id, text in rows
    ]
    assert rows_of(
        encode_texts(docs_df, path, decode=True, chunk_chars=128)
    ) == sort_rows(expected)


def test_texts_are_shuffled_once(spark, spread_out):
    docs_df = make_documents_df(spark, [(n, generate_text(1, 500)) for n in range(3)])
    plan = executed_plan(encode_texts(docs_df, get_tokenizer_path("word_bpe_49k.json")))
    assert "ReusedExchange" in plan and plan.count("ArrowEvalPython") == 2


def test_byte_level_ids_decode_to_original_text(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [
        (text or "", text and pack_token_ids(library, text) or None)
        for text in EDGE_CASE_TEXTS
    ]
    decoded_df = decode_ids(
        create_local_df(spark, rows, "text string, token_ids binary"), path
    )
    assert all(
        text == decoded_text
        for text, decoded_text in rows_of(decoded_df, "text", "decoded")
    )


def test_decoding_out_of_vocabulary_ids_matches_library(spark, path, library):
    vocab_size = library.get_vocab_size()
    sequences = [[500, vocab_size, 600], [vocab_size - 1, 2**32 - 1], [vocab_size], []]
    rows = [
        (library.decode(ids, False), struct.pack(f"<{len(ids)}I", *ids))
        for ids in sequences
    ]
    decoded_df = decode_ids(
        create_local_df(spark, rows, "text string, token_ids binary"), path
    )
    assert rows_of(decoded_df, "text", "decoded") == sort_rows(
        (text, text) for text, _ in rows
    )


def test_single_token_pretokens_must_be_reachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert find_single_token_pretokens(tokenizer) == {"a", "b", "c", "ab", "bc"}


def test_known_single_token_pretoken_is_counted_without_merging(library):
    assert (
        len(encode_token_ids(library, "zqzqzq"))
        > 1
        == make_piece_counter(library, frozenset({"zqzqzq"}))("zqzqzq")
    )


def test_edge_case_token_counts_match_library(spark, path, library):
    rows = make_edge_case_rows()
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows), "N_TOKENS"), path
    )
    expected = [
        (doc_id, "clash", len(encode_token_ids(library, text))) for doc_id, text in rows
    ]
    assert rows_of(counts_df, "doc_id", "a.b", "n_tokens") == sort_rows(expected)


def test_empty_input_returns_no_tokens(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    docs_df = make_documents_df(spark, [])
    assert (
        rows_of(encode_texts(docs_df, path))
        == rows_of(count_tokens(docs_df, path))
        == []
    )


def test_ignores_truncation_and_rejects_bpe_dropout(tmp_path):
    definition = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    definition["truncation"] = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "short.json").write_text(json.dumps(definition))
    assert (
        Tokenizer.from_str(
            read_tokenizer_definition(str(tmp_path / "short.json"))
        ).truncation
        is None
    )
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="deterministic"):
        read_tokenizer_definition(str(tmp_path / "random.json"))
