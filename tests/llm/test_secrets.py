"""Test secret detection against reference regexes and brute-force window entropy.

All keys and passwords in this module are fake test data.
"""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledger_lake.llm.secrets import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact,
)
from tests.llm.corpus import documents, edge_case_rows

RANDOM_KEY = "q7Zx2LmP9vRt4KsW8yBn3JdH6fGc"
ASSIGNMENT_PATTERN = (
    r"(?ai)(password|passwd|secret|token|api_?key)['\"]? *[:=] *['\"]?([\w+/.=-]+)"
)
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def shaped_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def evaluate_column(spark, texts, column) -> list:
    return [
        row[0]
        for row in documents(spark, list(enumerate(texts))).select(column).collect()
    ]


def scan_secret_spans(spark, texts, **options) -> list[list[tuple]]:
    spans_per_text = evaluate_column(spark, texts, find_secrets(**options))
    return [
        [(span.kind, span.start, span.end) for span in spans]
        for spans in spans_per_text
    ]


def test_pattern_detection_matches_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "Q7" * 3,
        "0a1b2c3d",
        "e",
    ]
    fragments += ["\U0001f642", "é", "\n", "toKen=", "passwd='"]
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(300)]
    texts += [
        "token=secret: twelve_chars",
        "token=elevenchars",
        "token=twelve_chars",
        "a" * 15,
    ]
    texts += ["AKIA" + "B" * 13, "AKIA" + "B" * 14, f"é{'a' * 16} " * 5000]
    texts += [text for _, text in edge_case_rows()]
    assert scan_secret_spans(spark, texts, classes=()) == list(map(shaped_spans, texts))


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_brute_force_and_detects_random_strings(
    spark, characters
):
    def brute_force_max_entropy(text):
        window_counts = (
            Counter(text[i : i + width]) for i in range(len(text) - width + 1)
        )
        return max(
            -sum(n / width * math.log2(n / width) for n in w.values())
            for w in window_counts
        )

    rng = random.Random(1)
    alphabet = characters.alphabet
    width = characters.window
    texts = ["".join(rng.choices(alphabet, k=width + 8)) for _ in range(100)]
    texts += ["".join(rng.choices(alphabet[:n], k=width + n - 1)) for n in range(1, 60)]
    max_entropies = evaluate_column(
        spark, texts, max_window_entropy(F.col("text"), characters)
    )
    assert max_entropies == pytest.approx(
        list(map(brute_force_max_entropy, texts)), abs=1e-9
    )
    assert (
        sum(entropy >= characters.least_entropy for entropy in max_entropies[:100])
        >= 95
    )


def test_detects_high_entropy_window_in_low_entropy_candidate(spark):
    padded_key = "z" * 200 + RANDOM_KEY + "z" * 200
    assert scan_secret_spans(spark, [f"é {padded_key}.", "x1y1" * 20]) == [
        [("entropy_mixed", 2, 430)],
        [],
    ]


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    allowed_texts = [
        "docs/quick-brown-fox/Jumps_Over_Lazy/2024",
        f"sha384-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "quickBrownJumpy/f47ac10b-58cc-4372-a567-0e02b2c3d479",
        string.ascii_uppercase + string.digits + "xyz",
    ]
    assert all(scan_secret_spans(spark, allowed_texts, allow_list=()))
    assert scan_secret_spans(spark, [*allowed_texts, "token=example_value"]) == [
        []
    ] * 5 + [[("assign", 0, 19)]]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        f'\U0001f642 api_key = "{"3fa9" * 10}" é {RANDOM_KEY}': '\U0001f642 #" é #',
        f"{'ab' * 8}\n" * 3000: "#\n" * 3000,
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted_col = redact(F.col("text"), find_secrets(), placeholder="#")
    assert evaluate_column(spark, expected_by_text, redacted_col) == list(
        expected_by_text.values()
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, capsys):
    redacted_df = documents(spark, []).select(
        redact(F.col("text"), find_secrets()).alias("text")
    )
    redacted_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert redacted_df.collect() == []
