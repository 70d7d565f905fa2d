"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.operators.frames import create_local_df

SYLLABLES = {
    "en": "the and ing th er wh ly ou sh of",
    "fr": "eau é ç les que oi ment ê aux è",
    "de": "sch ung ü keit pf ß ein tz ö ach",
    "ru": "при вет ст ов ни ко ра ть ого жи",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "Two WORDS",
    "  Three\twords\nhere  ",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ ǅ ß",
    "no\u00a0break\u00a0 space\u2003em\u2028line\u0085next\u3000 wide\u180e \u200b zero",
    "nul\x00byte \x1c \x1f\x1f del\x7f",
    "日本語のテキスト、空白なし。😀👩‍👩‍👧 \U0001fae9\U00011db0",
    "it's I'M they'll 'd ''s 12345 1,000.5",
    "<|endoftext|> a<|endoftext|>b  <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "a " * 400,
    "x" * 5000,
]


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names need escaping or collide with operators' internal columns, plus ``extra_names``."""
    default_names = [
        "id",
        "row",
        "others",
        "variant",
        "key",
        "digest",
        "spans",
        "box",
        "a.b",
        "c `d`",
    ]
    return df.select(
        "*", *[F.lit("clash").alias(name) for name in [*default_names, *extra_names]]
    )
