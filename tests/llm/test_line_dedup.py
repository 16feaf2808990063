import random

import pytest
from pyspark.sql import functions as F

from fleetmart.llm import line_dedup
from fleetmart.llm.line_dedup import (
    drop_repeated_lines,
    split_line_chunks,
    remove_repeated_lines,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    generate_random_words,
)


def collect_chunks(spark, texts, **chunk_options):
    docs_df = documents(spark, enumerate(texts)).orderBy("doc_id")
    return [
        row[0]
        for row in docs_df.select(
            split_line_chunks(F.col("text"), **chunk_options)
        ).collect()
    ]


def deduplicate_chunks_reference(texts, chunks_by_doc):
    seen = set()
    for doc_id, (text, chunks) in enumerate(zip(texts, chunks_by_doc, strict=True)):
        retained_chunks = []
        for chunk in chunks:
            if chunk not in seen:
                retained_chunks.append(chunk)
            if sum(bool(line.strip()) for line in chunk.split("\n")) >= 2:
                seen.add(chunk)
        yield doc_id, text and "\n".join(retained_chunks), len(chunks) - len(
            retained_chunks
        )


@pytest.mark.parametrize(("window", "radius"), [(2, 1), (3, 2)])
def test_chunk_boundaries_are_independent_of_passage_offset(spark, window, radius):
    rng = random.Random(1)
    passage = generate_random_words(rng, 200)
    shifted = (
        generate_random_words(rng, n) + passage + generate_random_words(rng, n)
        for n in range(9)
    )
    texts = ["\n".join(lines) for lines in shifted]
    chunks_by_doc = collect_chunks(spark, texts, window=window, radius=radius)
    interior_chunks = set(chunks_by_doc[0][2:-1])
    assert len(interior_chunks) > 25 and all(
        interior_chunks <= set(chunks) for chunks in chunks_by_doc
    )
    assert ["\n".join(chunks) for chunks in chunks_by_doc] == texts
    assert (
        min(chunk.count("\n") for chunks in chunks_by_doc for chunk in chunks) == radius
    )


@pytest.mark.usefixtures("scalable_plans", "tiny_hot_keys")
@pytest.mark.parametrize("all_are_suspects", [False, True])
def test_keeps_first_occurrence_of_duplicate_chunks(
    spark, monkeypatch, all_are_suspects
):
    if all_are_suspects:
        monkeypatch.setattr(line_dedup, "possible_matches", lambda df, *_: df)
    rng = random.Random(2)
    lines = ["a", "b", "B", "b ", "c\r", "", " ", "é", "footer"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(100)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["hot\npair"] * 80]
    texts += ["\n".join(generate_random_words(rng, 50_000, 40))]
    deduplicated_df = remove_repeated_lines(documents(spark, enumerate(texts)))
    assert_rows_equal(
        deduplicated_df,
        deduplicate_chunks_reference(texts, collect_chunks(spark, texts)),
    )


def test_matches_hand_computed_example_with_edge_case_rows(spark):
    rows = [
        (2, "a\nb"),
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "a\nb"),
        (3, "a"),
        (4, "a"),
        (5, None),
    ]
    docs_df = documents(spark, rows, clashing=True).withColumn(
        "n_chunks_removed", F.lit(9)
    )
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "n_chunks_removed"),
        [(1, "a\nb", 9), (1, "a\nb", 9), (3, "a", 9), (4, "a", 9), (5, None, 9)],
    )
    assert_other_columns_preserved(deduplicated_df)
    assert_rows_equal(remove_repeated_lines(documents(spark, [])), [])
