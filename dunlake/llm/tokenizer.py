"""BPE tokenizers in the JSON format of the ``tokenizers`` library, applied one piece of text at a time.

A piece is a word with its leading whitespace. Supported tokenizers never use context beyond the end of a word, so
each piece can be tokenized independently and its result cached.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path

from tokenizers import Tokenizer, models

# Unicode whitespace. Python's \s also matches four control characters that tokenizers treat as symbols.
_SPACE = r"[^\S\x1c-\x1f]"
_OTHER = r"[\S\x1c-\x1f]"
PIECE_PATTERN = re.compile(f"{_SPACE}*+{_OTHER}+|{_SPACE}+")
_PIECE_START_PATTERN = re.compile(f"(?<={_OTHER}){_SPACE}")

_PROBE_TEXT = "It's of the  1234 567 Éé.\n\nIn a\tword,\r\n (ΑΣ)   日本 'll end. "
_PUNCTUATED_WORD_PATTERN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]")
# Last code point of the main Latin, Greek and Cyrillic blocks.
_LAST_PROBED_LETTER = 0x52F
_MAX_CACHED_PIECES = 340_000
_MAX_CACHED_PIECE_LENGTH = 64


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Return a tokenizer's JSON definition with truncation and padding disabled.

    The definition is serialized with each task, so executors do not need access to the file.

    Raises ``ValueError`` if the tokenizer is not deterministic BPE or is found to use context across word boundaries.
    """
    tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not isinstance(tokenizer.model, models.BPE) or tokenizer.model.dropout:
        raise ValueError(f"{path} is not a deterministic BPE tokenizer")
    for token in tokenizer.get_added_tokens_decoder().values():
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or token.normalized
            or re.search(_SPACE, token.content)
        ):
            raise ValueError(
                f"in {path}, the added token {token.content!r} depends on its surroundings"
            )
    token_id_cache = PieceCache(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )
    if token_id_cache[_PROBE_TEXT] != [
        token_id
        for piece in PIECE_PATTERN.findall(_PROBE_TEXT)
        for token_id in token_id_cache[piece]
    ]:
        raise ValueError(f"{path} does not split text at the end of each word")
    return tokenizer.to_str()


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a task-local tokenizer from its JSON definition."""
    tokenizer = Tokenizer.from_str(definition)
    # Disable the library's word cache: it outlives the tokenizer and would leak megabytes of worker memory per task.
    tokenizer.model._resize_cache(0)
    return tokenizer


def find_next_piece_boundary(text: str, start: int, stop: int) -> int:
    """Return the first piece boundary in ``[start, stop)``, or ``stop`` if there is none."""
    match = _PIECE_START_PATTERN.search(text, start, stop)
    return match.start() if match else stop


class PreTokenizer:
    """A tokenizer's normalisation and pre-tokenization steps, with a fast path for plain words.

    Each letter is probed once to check that it neither ends a word nor depends on adjacent characters. A word made
    of such letters is a single pre-token, which is built from a per-character translation table.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spellings = {}
        for letter in filter(str.isalpha, map(chr, range(_LAST_PROBED_LETTER + 1))):
            translated = "".join(self.pre_tokens(letter))
            if self.pre_tokens(f"{letter}a{letter}{letter}") == [
                f"{translated}a{translated}{translated}"
            ]:
                self._spellings[ord(letter)] = translated
        self._is_plain = re.compile(
            f" ?[{''.join(map(chr, self._spellings))}]+"
        ).fullmatch
        (space_prefixed,) = self.pre_tokens(" a")
        self._spellings[ord(" ")] = space_prefixed.removesuffix("a")

    def plain_word(self, piece: str) -> str | None:
        """Return the single pre-token for ``piece`` if it is a plain word, otherwise None."""
        return self._is_plain(piece) and piece.translate(self._spellings)

    def pre_tokens(self, text: str) -> list[str]:
        """Normalise ``text`` and split it into pre-tokens. The text must not contain special tokens."""
        return [pre_token for pre_token, _ in self._split(self._normalize(text))]


class PieceCache(dict):
    """Cache of the tokens or token count that ``compute`` returns for each piece.

    A word and its trailing full stop or comma are computed separately and then combined. Only short pieces are
    cached, and the cache is cleared when it is full.
    """

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, piece: str) -> object:
        is_punctuated = piece.endswith(
            (".", ",")
        ) and _PUNCTUATED_WORD_PATTERN.fullmatch(piece)
        value = (
            self[piece[:-1]] + self[piece[-1]]
            if is_punctuated
            else self._compute(piece)
        )
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = value
        return value
