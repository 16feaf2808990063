"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

import random
import re

from fleetmart.llm.pii import find_pii
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_other_columns_preserved, documents


def collect_pii_spans(spark, texts, **options):
    result_df = find_pii(documents(spark, enumerate(texts)), **options).drop("text")
    return [
        list(map(tuple, row.spans)) for row in result_df.orderBy("doc_id").collect()
    ]


def find_reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1]))
            % 10
            == 0
        )

    recognizers = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    )
    matches = [
        (match.start(), rank, pii_type, match.end())
        for rank, (pii_type, pattern, is_valid) in enumerate(recognizers)
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return [(pii_type, start, end) for start, _, pii_type, end in sorted(matches)]


def test_basic_pii_types_match_regex_reference(spark):
    rng = random.Random(1)
    parts = [
        *"0129..@@+-  _a()\n😀é",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "a@b.c",
        " version ",
    ]
    parts += [
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "99999999999999999999",
        " order ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(1500)]
    basic_types = ("email", "ip", "card", "phone")
    actual = [
        [span[:3] for span in spans if span[0] in basic_types]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(basic_types)


def test_validates_candidates_by_checksum(spark):
    texts = [
        "GB82 WEST 1234 5698 7654 32 AND MORE",
        "GB82 WEST 1234 5698 7654 33",
        "é NL91ABNA0417164300.",
        "4111-1111-1111-1111",
        "4111-1111-1111-1112",
    ]
    expected = [
        [("iban", 0, 27, 0.8)],
        [],
        [("iban", 2, 20, 0.8)],
        [("card", 0, 19, 0.7)],
        [],
    ]
    assert collect_pii_spans(spark, texts) == expected


def test_context_words_raise_and_lower_score(spark):
    texts = [
        "123-45-6789",
        "SSN: 123-45-6789",
        "ssn 666-45-6789",
        "ssn" + " " * 41 + "123-45-6789",
        "Call (202) 555-0143",
        "version 1.2.3.4",
        "1.2.3.4 is the host",
    ]
    assert collect_pii_spans(spark, texts) == [
        [],
        [("ssn", 5, 16, 0.6)],
        [],
        [],
        [("local_phone", 5, 19, 0.6)],
        [("ip", 8, 15, 0.5)],
        [("ip", 0, 7, 1.0)],
    ]
    assert collect_pii_spans(spark, texts[:1], min_score=0.1) == [[("ssn", 0, 11, 0.3)]]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 500_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 100_000,
        "😀 1.2.3.4 x" * 20_000,
    ]
    digit_spans, letter_spans, email_spans, ip_spans = collect_pii_spans(spark, texts)
    assert digit_spans == letter_spans == []
    assert email_spans == [("email", 0, 200_003, 0.8)]
    assert ip_spans == [("ip", 11 * n + 2, 11 * n + 9, 0.7) for n in range(20_000)]


def test_handles_edge_case_rows_and_uses_no_python_udfs(spark):
    assert collect_pii_spans(spark, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)
    assert collect_pii_spans(spark, []) == []
    result_df = find_pii(
        documents(spark, [(None, "a@b.c")] * 2, clashing=True).distinct()
    )
    assert_other_columns_preserved(find_pii(result_df))
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert find_pii(documents(spark, [(1, "a@b.c")] * 2)).count() == 2
