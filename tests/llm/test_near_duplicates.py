import random
from itertools import combinations

import pytest

from fleetmart.llm.minhash import TensoredBands, hash_shingles
from fleetmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    generate_random_words,
)


def compute_reference_clusters(texts, shingle_size):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets, component_ids = [extract_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingle_sets[n]), label, label == n)
        for n, label in enumerate(component_ids)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice("xyz")
    return words


def generate_near_duplicate_texts():
    """Generate a large near-threshold cluster, an edit chain, prefixes, duplicates and unrelated texts."""
    rng = random.Random(3)
    base, chain, long_doc = (
        generate_random_words(rng, count) for count in (90, 60, 100)
    )
    texts = [
        apply_random_edits(rng, base, rng.choice([1, 1, 2, 3, 4, 6]))
        for _ in range(150)
    ]
    texts += [apply_random_edits(rng, words, 1) for words in texts[:40]]
    texts += [chain := apply_random_edits(rng, chain, 1) for _ in range(25)]
    texts += [long_doc[:count] for count in (100, 81, 80, 65, 30)]
    texts += [generate_random_words(rng, 30) for _ in range(20)] + [texts[0]] * 30
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a b\n",
        "a b c",
        "É",
        "é",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.usefixtures("scalable_plans", "tiny_hot_keys")
@pytest.mark.parametrize(
    "tile_shingles", [1 << 19, 700], ids=["one_tile", "many_tiles"]
)
def test_clusters_match_all_pairs_comparison(spark, tile_shingles):
    texts = generate_near_duplicate_texts()
    config = SimilarityConfig(4, tile_shingles=tile_shingles)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), config)
    assert_rows_equal(result_df, compute_reference_clusters(texts, 4))


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    long_doc = generate_random_words(random.Random(1), 100_000)
    rows = [
        (1, "a b c d e f g h"),
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g"),
        (None, "a b c d e f g h"),
        (4, None),
        (5, None),
        (6, " ".join(long_doc)),
        (7, " ".join(long_doc[5000:])),
        (8, " ".join(long_doc[:70_000])),
    ]
    docs_df = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), zip([1, 1, 3, None, 4, 5, 6, 8])
    )
    assert_other_columns_preserved(deduplicated_df)


def test_empty_table_has_no_clusters(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


def test_lsh_miss_rate_matches_theoretical_probability():
    rng = random.Random(5)
    bands = TensoredBands(halves=4)
    misses = 0
    trials = 2000
    for _ in range(trials):
        words = generate_random_words(rng, 100, vocabulary=10**9)
        left, right = (
            hash_shingles(" ".join(part).encode(), 1)
            for part in (words[:90], words[10:])
        )
        keys = [
            bands.half_keys(shingles, bands.permutations())
            for shingles in (left, right)
        ]
        misses += not (keys[0] == keys[1]).reshape(2, -1).any(axis=1).all()
    assert misses / trials == pytest.approx(bands.miss_chance(0.8), abs=0.02)
    assert TensoredBands().miss_chance(0.8) < 1.2e-6
