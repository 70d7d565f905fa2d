import pytest

from dunlake.llm.languages import fit_language_model, identify_languages
from dunlake.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, rows_of


def fit_language_classifier(spark, rows, **options):
    return fit_language_model(
        create_local_df(spark, rows, "lang string, text string"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (language, generate_text(n, 200, language))
        for language in SYLLABLES
        for n in range(10)
    ]
    return fit_language_classifier(
        spark, [*training_rows, (None, "unlabelled"), ("en", None), ("digits", "1 2 3")]
    )


def test_fit_ignores_languages_without_alphabetic_text(model):
    assert model.languages == sorted(SYLLABLES)


def test_fit_on_long_text_matches_fit_on_its_paragraphs(spark):
    paragraphs = [
        *(generate_text(n, 3000, "fr") for n in range(30)),
        "x" * 300_000,
        "1" * 300_000,
        "fin",
    ]
    joined_model = fit_language_classifier(spark, [("fr", "\n".join(paragraphs))])
    split_model = fit_language_classifier(spark, [("fr", text) for text in paragraphs])
    assert (joined_model.log_likelihoods == split_model.log_likelihoods).all()


def test_classifies_held_out_monolingual_texts(spark, model):
    expected = [(n, language) for n, language in enumerate(list(SYLLABLES) * 20)]
    docs = make_documents_df(
        spark,
        [(n, generate_text(100 + n, 4 + n * n, language)) for n, language in expected],
    )
    result = identify_languages(docs, model)
    assert (
        sorted(
            rows_of(
                result.filter("size(languages) = 1 AND score > 0.9"),
                "doc_id",
                "lang_pred",
            )
        )
        == expected
    )
    assert "Exchange" not in executed_plan(result)


def test_detects_languages_and_shares_in_multilingual_texts(spark, model):
    texts = [
        f"{generate_text(20, 300, 'fr')} {generate_text(21, 700, 'de')}",
        f"{generate_text(22, 200, 'ru')} {generate_text(23, 450, 'en')} {generate_text(24, 350, 'fr')}",
        f"{generate_text(25, 1000, 'en')} {generate_text(26, 1, 'ru')}",
        f"{generate_text(27, 100_000, 'en')} {generate_text(28, 150_000, 'ru')}",
    ]
    expected = [
        {"de": 0.7, "fr": 0.3},
        {"en": 0.45, "fr": 0.35, "ru": 0.2},
        {"en": 1},
        {"ru": 0.6, "en": 0.4},
    ]
    predictions = rows_of(
        identify_languages(make_documents_df(spark, enumerate(texts)), model).drop(
            "text"
        )
    )
    for (_, top_language, score, languages), shares in zip(
        predictions, expected, strict=True
    ):
        assert [entry["lang"] for entry in languages] == list(
            shares
        ) and top_language == languages[0]["lang"]
        assert [entry["share"] for entry in languages] == pytest.approx(
            list(shares.values()), abs=0.03
        )
        assert score == pytest.approx(shares[top_language], abs=0.03)


def test_edge_cases_are_undetermined_only_without_letters(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "123 !? ½ Ⅷ 😀 _"]), (3, "one"), (None, "ß")]
    result = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows), "score", "languages"),
        model,
    )
    predictions = rows_of(result, "text", "lang_pred", "score")
    assert len(predictions) == len(rows)
    for text, language, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_classifier(
        spark, [("b", "same words"), ("a", "same words")]
    )
    assert rows_of(
        identify_languages(make_documents_df(spark, [(1, "same")]), tied_model),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]


def test_empty_tables(spark, model):
    assert rows_of(identify_languages(make_documents_df(spark, []), model)) == []
    assert rows_of(
        identify_languages(
            make_documents_df(spark, [(1, "a")]), fit_language_classifier(spark, [])
        )
    ) == [(1, "a", "und", 0, [])]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_classifier(spark, [("a", "x"), ("b", "y"), ("c", "z")], bits=23)
