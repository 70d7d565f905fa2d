"""Exact token counts without encoding entire texts.

BPE merges each pre-token independently, and most pre-tokens in ordinary prose are vocabulary entries that encode to
a single token. These entries are verified once, before the job runs. Tasks count them directly and apply BPE merges
only to the remaining pre-tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dunlake.llm.batches import with_computed_columns, slice_batches, to_utf8_text
from dunlake.llm.tokenizer import (
    PIECE_PATTERN,
    PieceCache,
    PreTokenizer,
    load_tokenizer,
    read_tokenizer_definition,
)
from dunlake.llm.vocabularies import TokenCounter, read_ranks, read_sentencepiece


def find_single_token_pretokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode to a single token.

    Vocabulary membership is not sufficient: the BPE merges must also produce the token.
    """
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    candidates = {
        token.removesuffix(suffix)
        for token in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


def make_piece_counter(
    tokenizer: Tokenizer, single_token_pretokens: frozenset[str]
) -> Callable[[str], int]:
    """Return a function that counts the tokens in a piece, skipping BPE merges for ``single_token_pretokens``."""
    special_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    pre_tokenizer = PreTokenizer(tokenizer)
    tokenize = tokenizer.model.tokenize

    def count_pre_token(pre_token: str) -> int:
        return 1 if pre_token in single_token_pretokens else len(tokenize(pre_token))

    def count_piece_tokens(piece: str) -> int:
        if word := pre_tokenizer.plain_word(piece):
            return count_pre_token(word)
        parts = split_on_special_tokens(piece)
        return (
            len(parts)
            - 1
            + sum(
                count_pre_token(pre_token)
                for part in parts
                for pre_token in pre_tokenizer.pre_tokens(part)
            )
        )

    return count_piece_tokens


def _read_json_tokenizer(path: str) -> Callable[[], TokenCounter]:
    definition = read_tokenizer_definition(path)
    single_token_pretokens = find_single_token_pretokens(load_tokenizer(definition))

    def make_counter() -> TokenCounter:
        count_piece_tokens = PieceCache(
            make_piece_counter(load_tokenizer(definition), single_token_pretokens)
        ).__getitem__
        return lambda text: sum(map(count_piece_tokens, PIECE_PATTERN.findall(text)))

    return make_counter


_READERS = {
    ".json": _read_json_tokenizer,
    ".model": read_sentencepiece,
    ".tiktoken": read_ranks,
}


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, replacing any existing column with that name.

    Counts match ``tokenizers`` for a ``.json`` file, ``sentencepiece`` for ``.model`` and ``tiktoken`` for
    ``.tiktoken``. No BOS or EOS tokens are added. A special token within a text counts as one token for ``.json``
    and as ordinary text for the other formats. Null and empty texts have zero tokens. Rows are processed
    independently without a shuffle, so duplicate rows are preserved and empty input produces empty output.
    """
    if (reader := _READERS.get(os.path.splitext(tokenizer_path)[1])) is None:
        raise ValueError(f"{tokenizer_path} ends in none of {', '.join(_READERS)}")
    make_counter = reader(tokenizer_path)

    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        count_text_tokens = make_counter()
        return (
            [list(map(count_text_tokens, batch["text"].to_pylist()))]
            for batch in slice_batches(batches)
        )

    return with_computed_columns(
        docs, count_batch_tokens, "n_tokens bigint", text=to_utf8_text(text_column)
    )
