"""Detect and redact credentials using only built-in Spark functions, with no shuffle.

Regex patterns detect credentials with a known format. In addition, every long run of one character
class is a candidate. It is flagged as a secret if any sliding window has the Shannon entropy of
random text in that class and no allow-list entry matches the candidate.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_lake.llm.texts import sanitise_text


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose full match is a secret if the given capture group meets the minimum length."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet with its window size and entropy threshold, in bits per character."""

    kind: str
    alphabet: str
    window: int
    least_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# About 97% of random windows in each class meet its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, least_entropy=3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 24, 3.95
    ),
)

# High-entropy false positives. An entry may match anywhere in the candidate.
ALLOW_LIST = (
    "^(?!.*[A-Za-z][0-9]++[A-Za-z])",  # words, paths and names: no digits between letters
    r"(?:^|[/_-])\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    "^sha(?:1|256|384|512)-",  # subresource integrity hashes
    "(?i)example|placeholder|changeme|abcdefgh|01234567|12345678",  # sample values and alphabets
)

_SPANS_SCHEMA = "array<struct<start int, rule int, end int, kind string>>"


def find_secrets(
    text: Column | str = "text",
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in a text as an array of structs with ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by
    start, then by ``rule``, an index into ``patterns`` followed by ``classes``. Spans of the same
    kind never overlap, but spans of different kinds may. The allow-list does not apply to
    ``patterns``. A null or empty text has no secrets, and the cost is linear in the text length.
    """

    def build_length_check(spec: SecretPattern) -> Callable[[Column], Column]:
        return lambda match: (
            F.length(F.regexp_extract(match, spec.pattern, spec.group))
            >= spec.least_length
        )

    def build_entropy_check(char_class: CharacterClass) -> Callable[[Column], Column]:
        allow_regex = "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"
        return lambda run: (
            ~run.rlike(allow_regex)
            & (max_window_entropy(run, char_class) >= char_class.least_entropy)
        )

    def scan_text(sanitised: Column) -> Column:
        spans = [
            _find_spans(
                sanitised, spec.pattern, build_length_check(spec), rule, spec.kind
            )
            for rule, spec in enumerate(patterns)
        ]
        entropy_spans = [
            _find_spans(
                sanitised,
                _build_run_pattern(c.alphabet, c.window),
                build_entropy_check(c),
                rule,
                c.kind,
            )
            for rule, c in enumerate(classes, start=len(patterns))
        ]
        if classes:
            # Pre-filter with a single scan, since most texts have no long run of any class.
            alphabets = "".join(c.alphabet for c in classes)
            has_run = sanitised.rlike(
                _build_run_pattern(alphabets, min(c.window for c in classes))
            )
            spans.append(
                F.when(has_run, F.concat(*entropy_spans)).otherwise(_empty_spans())
            )
        return F.sort_array(F.concat(_empty_spans(), *spans))

    return _let(sanitise_text(text), scan_text)


def redact(text: Column, spans: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each span with a placeholder, merging overlapping and adjacent spans.

    Spans must be sorted by start. A text with no spans is returned unchanged, even if it is null.
    """

    def replace_spans(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            starts_new_range = (index == 0) | (span["start"] > prev_end)
            return F.when(
                starts_new_range,
                F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_redaction(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(sorted_spans["end"], F.greatest).alias("covered_to")
        inputs = F.struct(
            max_ends, F.split(sanitise_text(text), "").alias("characters")
        )
        redacted = _let(
            inputs,
            lambda x: replace_spans(sorted_spans, x["covered_to"], x["characters"]),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return _let(spans, apply_redaction)


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of a run, in bits per character.

    The run must be at least one window long. A window of w characters with counts c has entropy
    log2(w) - sum(c log2 c) / w. Each step changes two counts, so only those two terms are updated.
    """
    width = char_class.window
    terms = F.lit([count * math.log2(max(count, 1)) for count in range(width + 1)])

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(symbols: Column, state: Column, position: Column) -> Column:
        incoming = symbols[position]
        outgoing = F.coalesce(F.get(symbols, position - width), F.lit(-1))
        in_count = state["counts"][incoming]
        out_count = F.get(state["counts"], outgoing)
        decrease = F.zeroifnull(F.get(terms, out_count) - F.get(terms, out_count - 1))
        delta = F.when(incoming == outgoing, 0.0).otherwise(
            terms[in_count + 1] - terms[in_count] - decrease
        )
        counts = F.transform(
            state["counts"],
            lambda count, i: count
            + (i == incoming).cast("int")
            - (i == outgoing).cast("int"),
        )
        total = state["total"] + delta
        return build_state(
            counts, total, F.least(state["least"], F.when(position >= width - 1, total))
        )

    def find_min_total(symbols: Column) -> Column:
        initial = build_state(
            F.lit([0] * len(char_class.alphabet)), F.lit(0.0), F.lit(math.inf)
        )
        positions = F.sequence(F.lit(0), F.size(symbols) - 1)
        return F.aggregate(
            positions, initial, lambda acc, pos: slide_window(symbols, acc, pos)
        )["least"]

    alphabet = F.lit(char_class.alphabet)
    symbols = F.transform(
        F.split(run, ""), lambda character: F.instr(alphabet, character) - 1
    )
    return math.log2(width) - _let(symbols, find_min_total) / width


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _find_spans(
    text: Column,
    pattern: str,
    is_secret: Callable[[Column], Column],
    rule: int,
    kind: str,
) -> Column:
    """Return the spans of the leftmost, non-overlapping matches that satisfy ``is_secret``."""

    def build_span(match: Column, end: Column) -> Column:
        fields = F.struct(end - F.length(match), F.lit(rule), end, F.lit(kind))
        return F.when(is_secret(match), fields)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.filter(
            F.zip_with(matches, _prefix_scan(strides, add), build_span), F.isnotnull
        )
        return F.when(F.size(matches) > 0, spans.cast(_SPANS_SCHEMA)).otherwise(
            _empty_spans()
        )

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_SCHEMA)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array in log n stride-doubling passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc, lambda x, index: F.coalesce(combine(x, F.get(acc, index - stride)), x)
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_step
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Spark would otherwise recompute it at each reference in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
