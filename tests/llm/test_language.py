"""Tests for language identification on held-out texts in synthetic languages."""

from modelyard.llm.language import _sample_per_language, fit_language_model
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_rows_with_edge_cases, generate_text, create_corpus_df

SCHEMA = "doc_id long, text string, lang string"
# Language "two" uses two scripts, so a single centroid cannot represent it.
SYNTHETIC_LANGUAGES = [
    ("one", ["ka", "lo", "mi", "ner", "sut", "va", "ez"]),
    ("two", ["bra", "cho", "dy", "wig", "üp", "qua"]),
    ("two", ["бра", "чо", "ды", "виг", "юп", "ква"]),
]
UNKNOWN_SYLLABLES = ["fjo", "thx", "pso", "yff", "ghu"]


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark):
    labelled_rows = [
        (
            i,
            generate_text(i, 80, SYNTHETIC_LANGUAGES[i % 3][1]),
            SYNTHETIC_LANGUAGES[i % 3][0],
        )
        for i in range(240)
    ]
    invalid_rows = [
        (None, None, "three"),
        (1, "123", "three"),
        (2, generate_text(0, 80, UNKNOWN_SYLLABLES), None),
    ]
    model = fit_language_model(
        create_corpus_df(spark, labelled_rows + invalid_rows, SCHEMA),
        max_texts_per_language=100,
    )
    assert set(model.languages) == {"one", "two"}
    assert 2 <= (model.languages == "two").sum() <= 5

    held_out_rows = [
        (None, generate_text(-size, size, syllables).upper(), lang)
        for size in (2, 50, 20_000)
        for lang, syllables in SYNTHETIC_LANGUAGES
    ]
    unknown_rows = [
        (None, generate_text(1, 200, syllables), None)
        for syllables in (UNKNOWN_SYLLABLES, ["中", "文", "字"])
    ]
    edge_case_rows = [(*row, None) for row in make_rows_with_edge_cases(["12 34 😀"])]
    docs = create_corpus_df(
        spark, held_out_rows + unknown_rows + edge_case_rows, SCHEMA
    )
    actual = model.identify(docs, carry=["text"]).collect()
    predictions = {row.text: row[1:] for row in actual}
    assert len(actual) == len(held_out_rows + unknown_rows + edge_case_rows)
    assert all(
        predictions[text][::2] == (lang, False) for _, text, lang in held_out_rows
    )
    assert all(
        predictions[text][0] != "und" and predictions[text][2]
        for _, text, _ in unknown_rows
    )
    assert (
        predictions[None]
        == predictions[""]
        == predictions["12 34 😀"]
        == ("und", 0.0, True)
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert_rows_equal(model.identify(docs.coalesce(1), carry=["text"]), actual)


def test_duplicates_do_not_affect_training_sample(spark):
    texts = spark.range(300).selectExpr(
        "'rare' AS lang", "concat('made-up text ', id) AS text"
    )
    duplicates = spark.range(100_000).selectExpr(
        "'rare' AS lang", "'made-up text 0' AS text"
    )
    sample = _sample_per_language(texts.union(duplicates), 100).collect()
    assert len(sample) == 100
    assert_rows_equal(_sample_per_language(texts, 100), sample)


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = create_corpus_df(spark, [(1, "some words", None), (2, "42", None)], SCHEMA)
    assert_rows_equal(
        fit_language_model(docs).identify(docs),
        [(1, "und", 0.0, False), (2, "und", 0.0, True)],
    )


def test_fits_one_text_per_language_and_breaks_ties_alphabetically(spark):
    docs = create_corpus_df(
        spark, [(1, "same text", "b"), (2, "same text", "a")], SCHEMA
    )
    assert_rows_equal(
        fit_language_model(docs).identify(docs),
        [(1, "a", 1.0, False), (2, "a", 1.0, False)],
        1e-6,
    )
