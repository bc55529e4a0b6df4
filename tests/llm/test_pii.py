"""Tests for PII detection, validation, scoring and masking. All values are synthetic or published examples."""

import random
import time

from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from wardclock.llm.pii import CERTAIN_RECOGNIZERS, RECOGNIZERS, find_pii

MASKING_CASES = {
    "😀 write to ann.lee@mail.example.org.": "😀 write to [EMAIL].",
    "4111 1111 1111 1111 but not 4111 1111 1111 1112": "[CARD] but not 4111 1111 1111 1112",
    "10.0.0.255 and 10.0.0.256": "[IP] and 10.0.0.256",
    "+1 (555) 010-9999 or +1 555": "[PHONE] or +1 555",
    "GB82 WEST 1234 5698 7654 32 OK, DE89370400440532013000.": "[IBAN] OK, [IBAN].",
    "GB82 WEST 1234 5698 7654 33": "GB82 WEST 1234 5698 7654 33",
    "SIN: 046 454 286": "SIN: [SIN]",
    "SIN: 046 454 287": "SIN: 046 454 287",
    "we counted 046 454 286": "we counted 046 454 286",
    "health card 9876-543-217-AB": "health card [HEALTH_NUMBER]",
    "078-05-1120, never 666-05-1120": "[SSN], never 666-05-1120",
    "invoice 078-05-1120": "invoice 078-05-1120",
    "call (416) 555-0100 now": "call [LOCAL_PHONE] now",
    "sizes 416 555 0100": "sizes 416 555 0100",
    "client 2001:db8::8a2e:7334": "client [IPV6]",
    "root@10.0.0.1 twice": "[EMAIL] twice",
    "": "",
    None: None,
}


def test_masking_depends_on_checksums_and_context(spark):
    actual = find_pii(
        with_conflicting_columns(documents(spark, [*MASKING_CASES, *MASKING_CASES]))
    ).collect()
    assert {row.text: row.masked_text for row in actual} == MASKING_CASES
    assert len(actual) == 2 * len(MASKING_CASES) and preserves_conflicting_columns(
        actual
    )


def test_context_adjusts_score_without_dropping_valid_card_span(spark):
    texts = [f"{word} 4111111111111111" for word in ("Visa", "see", "tracking")]
    spans = [row.pii_spans for row in collect_sorted(find_pii(documents(spark, texts)))]
    assert spans == [
        [("card", 5, 21, 0.95)],
        [("card", 4, 20, 0.6)],
        [("card", 9, 25, 0.3)],
    ]


def test_optimized_patterns_match_reference_patterns():
    rng = random.Random(7)
    fragments = [
        *"a_@.-+ (0٣",
        "25",
        "300",
        "1.2",
        "4111111111111111",
        "x@y.z",
        "+1555010",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert [
            span[:3]
            for recognizer in CERTAIN_RECOGNIZERS
            for span in recognizer.find(text)
        ] == brute_force.find_pii_spans(text)


def test_long_near_matches_do_not_cause_catastrophic_backtracking():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "0", "a@", "a.", "+1", "(", "1 ", "ab12:", "DE12"):
        for recognizer in RECOGNIZERS:
            list(recognizer.find(f"@ +1{fragment * 100_000}.0.0.0 :"))
    assert time.process_time() - start_time < 20
