"""Token counting with a single-token fast path for SentencePiece models and ``tiktoken`` rank files.

Each reader precomputes the pieces that encode to a single token, and returns a factory that each task calls to create
its own counter. The factory captures the vocabulary in its closure, so executors do not need access to the file.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Sized
from itertools import filterfalse
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from dunlake.llm.tokenizer import PIECE_PATTERN

TokenCounter = Callable[[str], int]

# Byte-level BPE pre-tokens: contractions; letters, digits or symbols with an optional leading space; and whitespace.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE_MARK = "▁"
_SPACE_PREFIXED_WORD_PATTERN = re.compile(" ++[^ ]*")
_PROBE_TEXT = " Ａ  ﬁ\te\u0301\u00a0\n "


def make_fast_path_counter(
    split: Callable[[str], list[str]],
    single_token_pieces: frozenset[str],
    encode: Callable[[str], Sized],
) -> TokenCounter:
    """Return a token counter that counts ``single_token_pieces`` without encoding them.

    Tokens never span two pieces, so the remaining pieces are concatenated and encoded in one call.
    """

    def count_text_tokens(text: str) -> int:
        pieces = split(text)
        remaining_pieces = list(filterfalse(single_token_pieces.__contains__, pieces))
        return (
            len(pieces) - len(remaining_pieces) + len(encode("".join(remaining_pieces)))
        )

    return count_text_tokens


def _split_space_prefixed_words(text: str) -> list[str]:
    """Split text into words with their leading spaces, including the one SentencePiece prepends to non-empty text."""
    return (
        _SPACE_PREFIXED_WORD_PATTERN.findall(" " + text.replace(_SPACE_MARK, " "))
        if text
        else []
    )


def read_sentencepiece(path: str) -> Callable[[], TokenCounter]:
    """Read a SentencePiece ``.model`` file and return a token counter factory.

    Raises ``ValueError`` if the model normalises text or has tokens that span words.
    """
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    vocabulary = {
        processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        for token_id in range(len(processor))
    }
    if processor.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(" ", _SPACE_MARK):
        raise ValueError(f"{path} does more to a text than put a space before it")
    if " " not in vocabulary or any(" " in piece.lstrip(" ") for piece in vocabulary):
        raise ValueError(f"{path} does not split text at the end of each word")
    single_token_pieces = frozenset(
        piece
        for piece in vocabulary
        if piece[0] == " " and len(processor.encode(piece[1:])) <= 1
    )

    def make_counter() -> TokenCounter:
        encode = SentencePieceProcessor(model_proto=model).encode
        return make_fast_path_counter(
            _split_space_prefixed_words,
            single_token_pieces,
            lambda space_prefixed: encode(space_prefixed[1:]),
        )

    return make_counter


def read_ranks(path: str) -> Callable[[], TokenCounter]:
    """Read a ``.tiktoken`` file and return a token counter factory.

    The vocabulary must be compatible with ``BYTE_LEVEL_PATTERN``. No special tokens are defined.
    """
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}

    def make_encoder() -> Callable[[str], list[int]]:
        return Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary

    encode = make_encoder()
    vocabulary = {token.decode(errors="replace") for token in ranks}
    single_token_pieces = frozenset(
        piece for piece in vocabulary if len(encode(piece)) == 1
    )
    return lambda: make_fast_path_counter(
        PIECE_PATTERN.findall, single_token_pieces, make_encoder()
    )
