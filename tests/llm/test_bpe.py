import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetmart.llm import bpe, jobs
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_other_columns_preserved, documents

BYTE_RANKS = {bytes([code]): code for code in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return jobs.load_vocabulary()


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("leaf", [1, 2, 5, 64])
def test_token_ids_are_independent_of_leaf_size(ranks, leaf):
    rng = random.Random(leaf)
    reference_encode = build_reference_encoder(ranks)
    parts = [*"aaeinst01'  \n\t.=é語😀\xa0\x1c\x85"]
    parts += ["'ll", "the", "ation", "<|endoftext|>", "мир"]
    encoder = bpe.TreeEncoder(ranks, leaf=leaf)
    for _ in range(400):
        text = "".join(rng.choice(parts) * rng.choice([1, 1, 1, 9]) for _ in range(40))
        assert list(encoder.encode(text)) == reference_encode(text)


def test_split_points_use_same_unicode_version_as_leaf_encoder():
    # Give every byte pair a token so that any incorrect split boundary changes the token IDs.
    pairs = (bytes([first, second]) for first in range(256) for second in range(256))
    ranks = BYTE_RANKS | {pair: 256 + n for n, pair in enumerate(pairs)}
    encoder = bpe.TreeEncoder(ranks, leaf=1)
    reference_encode = build_reference_encoder(ranks)
    for (
        recent_char
    ) in "\u088f\u1c89\ua7cb\ua7ce\U00010d40\U00011de0\U0002ebf0\U000323b0":
        for text in (f"a{recent_char}a", f"1{recent_char}1", f"!{recent_char}!"):
            assert list(encoder.encode(text)) == reference_encode(text)


def test_merge_windows_expand_as_needed_for_random_vocabularies():
    rng = random.Random(2)
    for _ in range(60):
        tokens = {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)}
        shuffled = rng.sample(sorted(tokens), len(tokens))
        ranks = BYTE_RANKS | {
            token.encode(): 256 + n for n, token in enumerate(shuffled)
        }
        encoder = bpe.TreeEncoder(ranks, leaf=rng.randint(1, 4))
        reference_encode = build_reference_encoder(ranks)
        for _ in range(30):
            text = "".join(
                rng.choices(["a", "b", "ab", "a" * 21, " "], k=rng.randrange(25))
            )
            assert list(encoder.encode(text)) == reference_encode(text)


def test_edge_case_and_long_texts_round_trip(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        "Some words, again. " * 20_000,
        "a" * 30_001,
        " " * 5000 + "x",
    ]
    rows = [*enumerate(texts), (5, "one"), (None, "one")]
    reference_encode = build_reference_encoder(ranks)
    result_df = bpe.decode_documents(
        bpe.encode_documents(documents(spark, rows, True), ranks), ranks
    )
    assert_rows_equal(
        result_df.select("doc_id", "token_ids", "decoded"),
        [
            (doc_id, reference_encode(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert_other_columns_preserved(result_df)
    assert bpe.decode_documents(
        bpe.encode_documents(documents(spark, []), ranks), ranks
    ).isEmpty()


def test_invalid_utf8_bytes_become_replacement_characters(spark, ranks):
    # Synthetic text that is deliberately invalid UTF-8.
    corrupt_df = spark.range(1).select(
        F.unhex(F.lit("61FF62C3")).cast("string").alias("text")
    )
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(corrupt_df, ranks, leaf=1), ranks, leaf=1
    )
    assert_rows_equal(decoded_df.select("decoded"), [("a\ufffdb\ufffd".encode(),)])


def test_verify_flags_round_trip_failures(spark, ranks):
    # The last text is synthetic and deliberately invalid UTF-8.
    texts_df = spark.sql(
        "SELECT string(unhex(col1)) AS text FROM VALUES ('6162'), (NULL), ('61FF')"
    )
    encoded_df = bpe.encode_documents(texts_df, ranks, verify=True)
    assert [row.round_trip for row in encoded_df.select("round_trip").collect()] == [
        True,
        True,
        False,
    ]


def test_invalid_token_ids_decode_to_null(spark):
    ids = [([97, 98],), (None,), ([97, None],), ([256],), ([-1],)]
    decoded_df = bpe.decode_documents(
        spark.createDataFrame(ids, "token_ids array<int>"), BYTE_RANKS
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"ab",
        None,
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode_documents(documents(spark, []), {b"a": 0})
