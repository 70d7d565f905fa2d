"""Test text cleaning against a pure Python reference implementation. All malformed text is synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dunlake.functions.text import clean_text, is_categorical, repair_encoding
from dunlake.operators.frames import create_local_df
from dunlake.plans.cleaning import clean_columns

TEXT_FRAGMENTS = [
    *" #@!-\t\n\r\x85\xa0 aZé日ıﬁ😀",
    "  ",
    "\r\n",
    "Ã©",
    "Ã",
    "Â ",
    "â\x82¬",
    "í\xa0\x80",
    "À\x80",
]
TEXT_FRAGMENTS += ["null", "N/A", "na", "None", "undef", "ined", "ned", "unde"]


def repair_mojibake_reference(text):
    if any(ord(char) > 0xFF for char in text):
        return text
    decoded = bytes(map(ord, text)).decode("utf-8", errors="surrogateescape")
    return text if re.search("[\udc80-\udcff]", decoded) else decoded


def cleaned(text):
    stripped = repair_mojibake_reference(text).strip(" ")
    line_break = re.search(r"(\r\n|[\n\r\x85  ])?\Z", stripped)[0]
    stripped = (stripped.removesuffix(line_break).rstrip("#@!") + line_break).strip(" ")
    if stripped.upper() in {"", "NULL", "N/A", "NA", "NONE", "-", "UNDEFINED"}:
        return None
    return " ".join(word for word in stripped.split(" ") if word)


def apply_to_texts(spark, function, texts):
    df = create_local_df(spark, [(text,) for text in texts], "raw string")
    return dict(df.select("raw", function("raw")).collect())


def test_repair_encoding_examples(spark):
    expected = {
        "CafÃ©": "Café",
        "Café": "Café",
        "日本 Ã©": "日本 Ã©",
        "CafÃ\x83Â©": "CafÃ©",
        "": "",
        None: None,
    }
    assert apply_to_texts(spark, repair_encoding, expected) == expected


def test_clean_text_examples(spark):
    expected = {
        "  abc #@": "abc",
        "abc# #": "abc#",
        "abc##\n": "abc\n",
        "\tx\t": "\tx\t",
        "Ana   Maria": "Ana Maria",
        "NaN": "NaN",
        "nul": "nul",
        **dict.fromkeys(["#@!", "N/A", "na", "-", "None", " undefined!", None]),
    }
    assert apply_to_texts(spark, clean_text, expected) == expected


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    rng=st.randoms(use_true_random=True), extra_texts=st.lists(st.text(), max_size=20)
)
def test_matches_reference_on_arbitrary_text(spark, rng, extra_texts):
    texts = extra_texts + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6))) for _ in range(1500)
    ]
    assert apply_to_texts(spark, repair_encoding, texts) == {
        text: repair_mojibake_reference(text) for text in texts
    }
    assert apply_to_texts(spark, clean_text, texts) == {
        text: cleaned(text) for text in texts
    }


def test_very_long_text_is_fully_cleaned(spark):
    prefix = "mot été " * 200_000
    texts = [
        prefix + "fin",
        prefix + " fin #",
        prefix.encode().decode("latin-1") + "fin",
    ]
    assert set(apply_to_texts(spark, clean_text, texts).values()) == {prefix + "fin"}


@pytest.mark.parametrize(
    "name", ["statut_client", "EMAIL", "mode_contact", "prototype"]
)
def test_categorical_column_names(name):
    assert is_categorical(name)


@pytest.mark.parametrize(
    "name", ["resultat", "agence_recouvrement", "bucket_anciennete"]
)
def test_non_categorical_column_names(name):
    assert not is_categorical(name)


def test_cleans_only_top_level_string_columns_regardless_of_name(spark):
    df = spark.sql(
        "SELECT ' A# ' AS `a.b`, ' A# ' AS `mon ``type```, 7 AS n, struct(' A# ' AS v) AS s, ' x' AS tidy"
    )
    assert clean_columns(df).first().asDict(True) == {
        "a.b": "A",
        "mon `type`": "a",
        "n": 7,
        "s": {"v": " A# "},
        "tidy": "x",
    }
