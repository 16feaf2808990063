import random
import re

import pytest
from pyspark.sql import functions as F

from fleetmart.llm.decontamination import decontaminate, find_contamination
from fleetmart.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    generate_random_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def find_reference_matches(words, items, window):
    matched_positions, matched_item_ids = set(), set()
    for item_id, item_words in items:
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1) if item_words else ():
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return matched_positions, matched_item_ids


def test_suffix_automaton_matches_brute_force_search():
    rng = random.Random(1)
    for _ in range(1500):
        letters, window = "abc"[: rng.randint(1, 3)], rng.randint(1, 7)
        items = [(n, rng.choices(letters, k=rng.randrange(14))) for n in range(5)]
        words = rng.choices(letters * 8 + "z", k=40)
        spans, matched_item_ids = SuffixAutomaton(items, window).find(words)
        matched_positions = {position for span in spans for position in range(*span)}
        assert (matched_positions, matched_item_ids) == find_reference_matches(
            words, items, window
        )


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 250], ids=["one_part", "several_parts"]
)
def test_matches_are_independent_of_benchmark_sharding(spark, automaton_bytes):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    rng = random.Random(2)
    items = [
        (n, " ".join(generate_random_words(rng, rng.randint(3, 12), 4)))
        for n in range(25)
    ]
    items += [items[0], (3, "One"), (None, "w0 w0"), (90, None), (91, "...")]
    texts = [
        ", ".join(generate_random_words(rng, rng.randrange(60), 6)).upper()
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, "x " * 30_000 + items[1][1]]

    expected = []
    for doc_id, words in enumerate(map(tokenize, texts)):
        matched_positions, matched_item_ids = find_reference_matches(
            words, [(item_id, tokenize(text)) for item_id, text in items], 5
        )
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
                is_contaminated,
            )
        )
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, window=5, automaton_bytes=automaton_bytes
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_drops_documents_at_coverage_threshold_and_removes_spans_from_others(spark):
    benchmark_df = spark.createDataFrame([(1, "Qué answer?")], BENCHMARK_SCHEMA)
    rows = [
        (1, "x " * 38 + "QUé, answer"),
        (2, "(qué answer) " + "é " * 39),
        (None, None),
    ]
    docs_df = documents(spark, [*rows, (4, "answer"), (4, "answer")], clashing=True)
    cleaned_df = decontaminate(docs_df.withColumn("n_words", F.lit(-1)), benchmark_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_words"]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_words"),
        [
            (2, "() " + "é " * 39, -1),
            (None, None, -1),
            (4, "answer", -1),
            (4, "answer", -1),
        ],
    )
    assert_other_columns_preserved(find_contamination(docs_df, benchmark_df))
    assert_rows_equal(decontaminate(docs_df, benchmark_df.limit(0)), docs_df)
    assert_rows_equal(decontaminate(documents(spark, []), benchmark_df), [])
