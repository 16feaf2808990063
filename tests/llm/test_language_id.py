import random

import pytest

from fleetmart.llm.language_id import identify_languages, train_dictionaries
from tests.llm.corpus import assert_other_columns_preserved, documents

SYLLABLES_BY_LANGUAGE = {
    "north": "kra sto vik dal gru fen",
    "south": "lio mé na qui zo ba",
}


def generate_text(language, num_words, seed):
    rng = random.Random(seed)
    syllables = SYLLABLES_BY_LANGUAGE[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(lang, 60, seed), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(300)
    ]
    rows += [rows[0]] * 200 + [
        (None, "north"),
        ("123", "digits"),
        (generate_text("south", 9, 0), None),
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def dictionaries(training):
    return train_dictionaries(training)


def collect_language_predictions(spark, texts, dictionaries):
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), dictionaries
    ).orderBy("doc_id")
    return predictions_df.select("closest_language", "language", "confidence").collect()


def test_dictionaries_are_bounded_and_independent_of_partitioning(
    training, dictionaries
):
    assert list(dictionaries) == ["north", "south"]
    assert all(
        50_000 < len(content.decode()) <= 768 * 129 + 1
        for content in dictionaries.values()
    )
    assert train_dictionaries(training.repartition(3)) == dictionaries


def test_classifies_unseen_documents_using_full_text(spark, dictionaries):
    mostly_south = (
        generate_text("north", 2000, -1) + " " + generate_text("south", 50_000, -2)
    )
    texts = [
        generate_text("north", 20, 1000).upper(),
        generate_text("south", 20, 1001),
        mostly_south,
    ]
    predictions = collect_language_predictions(spark, texts, dictionaries)
    assert [row.language for row in predictions] == ["north", "south", "south"]
    assert all(0.5 < row.confidence <= 1 for row in predictions)


def test_low_margin_is_undetermined_and_ties_resolve_to_first_language(
    spark, dictionaries
):
    assert collect_language_predictions(spark, ["Привет, мир"], dictionaries) == [
        ("north", "und", 0.0)
    ]
    north_only = {"north": dictionaries["north"]}
    predictions = collect_language_predictions(
        spark, ["Привет, мир", generate_text("north", 20, 1000)], north_only
    )
    assert [row.language for row in predictions] == ["und", "north"]


def test_handles_edge_case_rows_and_empty_inputs(spark, training, dictionaries):
    undetermined = [("und", "und", 0.0)]
    assert (
        collect_language_predictions(spark, [None, "", " \n", "12 😀 ?"], dictionaries)
        == undetermined * 4
    )
    assert (
        collect_language_predictions(
            spark, ["words"], train_dictionaries(training.limit(0))
        )
        == undetermined
    )
    assert collect_language_predictions(spark, [], dictionaries) == []
    duplicates_df = identify_languages(
        documents(spark, [(None, "kra")] * 2, clashing=True), dictionaries
    )
    assert_other_columns_preserved(duplicates_df)
    assert duplicates_df.count() == 2
