"""Credential detection and redaction using only built-in Spark functions.

Three regex rules match well-known formats. In addition, any long run of key-like characters is a candidate, and is
flagged if any window of it has high Shannon entropy for its character class and no allow-list pattern matches it.

All functions process one full text at a time. Null is treated as empty, and offsets are zero-based, end-exclusive
code point positions. As column expressions, they need no shuffle and preserve every row, including duplicates.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.columns import (
    ColumnOrName,
    array_literal,
    as_column,
    alias_columns,
)
from panelspark.llm.expressions import let, prefix_scan

PLACEHOLDER = "[SECRET]"

_SPAN_FIELDS = ("kind", "start", "end")
_MATCHES_SCHEMA = "array<struct<start:int,end:int,text:string>>"


@dataclass(frozen=True)
class SecretRule:
    """Flags leftmost, non-overlapping matches of `pattern` whose capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags strings over `alphabet` in which any `window` has at least `min_bits` of entropy per character."""

    name: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Ordered by increasing alphabet size. Each threshold is slightly below the entropy of a random window of its class.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 20, 3.0),
    CharacterClass("base32", string.ascii_uppercase + string.digits + "=", 20, 3.5),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_=-", 20, 3.8),
)

# High-entropy false positives: words and identifiers, numbers, UUIDs, sequential characters and placeholder values.
ALLOW_LIST = (
    r"^(?:[A-Z]{0,2}[a-z]{2,}+|(?:[A-Za-z]|[A-Z]++|[A-Za-z]?[0-9]{1,8}+)(?![A-Za-z0-9])|[+/_=-])++$",
    r"^[0-9+/_=-]+$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)abcdefgh|01234567|12345678",
    r"(?i)example|placeholder|dummy",
)


def find_secret_spans(
    text: ColumnOrName,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return detected secrets as an array of (`kind`, `start`, `end`) structs, sorted by start and then rule order.

    Each candidate is tested against the first of `classes` that contains all its characters. It is reported in full as
    `entropy_<class>`, after rule matches with the same start. `allow_list` regexes suppress candidates, not rule matches.
    """

    def find_spans(full_text: Column) -> Column:
        span_arrays = [
            _find_rule_spans(full_text, rule, rule_index)
            for rule_index, rule in enumerate(rules)
        ]
        if classes:
            span_arrays.append(
                _find_entropy_spans(full_text, classes, allow_list, len(rules))
            )
        sorted_spans = F.sort_array(F.concat(*span_arrays))
        return F.transform(
            sorted_spans,
            lambda span: F.struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
        )

    return let(F.coalesce(as_column(text), F.lit("")), find_spans)


def redact(text: ColumnOrName, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace spans from `find_secret_spans` with `placeholder`, merging adjacent or overlapping ones. Null stays null."""
    text = as_column(text)

    def replace_spans(
        span_array: Column, code_points: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a space so the decoder does not strip a leading byte order mark.
            encoded = F.concat(
                F.lit(b"\0\0\0 "),
                F.substring(code_points, start * 4 + 1, (end - start) * 4),
            )
            return F.substr(F.decode(encoded, "UTF-32"), F.lit(2))

        def replace_span(span: Column, index: Column) -> Column:
            starts_group = (index == 0) | (span["start"] > max_ends[index])
            return F.when(
                starts_group,
                F.concat(
                    slice_text(max_ends[index], span["start"]), F.lit(placeholder)
                ),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(span_array, replace_span), ""), suffix)

    def apply_redaction(span_array: Column) -> Column:
        # UTF-32 is fixed-width, so it can be sliced without scanning from the start of the text.
        redacted = let(
            F.encode(text, "UTF-32"),
            lambda code_points: let(
                prefix_scan(span_array["end"], F.greatest),
                lambda max_ends: replace_spans(span_array, code_points, max_ends),
            ),
        )
        return F.when(F.size(span_array) > 0, redacted).otherwise(text)

    return let(spans, apply_redaction)


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy (bits per character) of any `window` of a string over `alphabet`; 0 if shorter.

    Entropy is `log2(window) - sum(c * log2(c)) / window` over the character counts `c`. Sliding the window increments
    one count and decrements one, so the sum is updated incrementally instead of being recomputed.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 2)]
    deltas = array_literal(
        [higher - lower for lower, higher in zip(terms, terms[1:])], "double"
    )

    def compute_min_sum(codes: Column) -> Column:
        def slide_window(state: Column, incoming: Column) -> Column:
            counts, position = state["counts"], state["seen"]
            outgoing = F.when(position >= window, codes[position - window]).otherwise(
                -1
            )
            decrement = F.when(
                outgoing >= 0,
                deltas[counts[outgoing] - (outgoing != incoming).cast("int")],
            ).otherwise(0.0)
            total = state["total"] + deltas[counts[incoming]] - decrement
            min_total = F.when(
                position + 1 >= window, F.least(state["least"], total)
            ).otherwise(state["least"])
            updated_counts = let(
                outgoing,
                lambda evicted: F.transform(
                    counts,
                    lambda count, code: count
                    + (code == incoming).cast("int")
                    - (code == evicted).cast("int"),
                ),
            )
            return F.struct(
                *alias_columns(
                    counts=updated_counts,
                    seen=position + 1,
                    total=total,
                    least=min_total,
                )
            )

        zeros = F.array_repeat(F.lit(0), len(alphabet))
        initial_state = F.struct(
            *alias_columns(
                counts=zeros,
                seen=F.lit(0),
                total=F.lit(0.0),
                least=F.lit(terms[window]),
            )
        )
        return F.aggregate(
            codes, initial_state, slide_window, lambda state: state["least"]
        )

    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.instr(F.lit(alphabet), character) - 1,
    )
    return math.log2(window) - let(codes, compute_min_sum) / window


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["text"], rule.pattern, rule.group))
            >= rule.min_length
        )

    valid_matches = F.filter(_find_matches(text, rule.pattern), meets_min_length)
    return F.transform(
        valid_matches, lambda match: _build_span(match, rule_index, F.lit(rule.kind))
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    rule_index: int,
) -> Column:
    def classify_candidate(candidate: Column) -> Column:
        kind = F.when(F.lit(False), F.lit(None).cast("string"))
        for pattern in allow_list:
            kind = kind.when(candidate.rlike(pattern), None)
        for char_class in classes:
            is_high_entropy = (
                max_window_entropy(candidate, char_class.alphabet, char_class.window)
                >= char_class.min_bits
            )
            matches_alphabet = candidate.rlike(
                f"^{_regex_character_class(char_class.alphabet)}+$"
            )
            kind = kind.when(
                matches_alphabet, F.when(is_high_entropy, f"entropy_{char_class.name}")
            )
        return kind

    char_pattern = _regex_character_class(
        "".join(char_class.alphabet for char_class in classes)
    )
    candidates = _find_matches(
        text,
        f"(?<!{char_pattern}){char_pattern}{{{min(char_class.window for char_class in classes)},}}",
    )
    spans = F.transform(
        candidates,
        lambda match: _build_span(match, rule_index, classify_candidate(match["text"])),
    )
    return F.filter(spans, lambda span: span["kind"].isNotNull())


def _find_matches(text: Column, pattern: str) -> Column:
    """Return all matches of `pattern` with offsets, computed from the cumulative lengths of matches and gaps."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            lambda a, b: a + b,
        )
        with_offsets = F.zip_with(
            matches,
            F.slice(ends, 2, F.size(matches)),
            lambda match, end: F.struct(
                *alias_columns(start=end - F.length(match), end=end, text=match)
            ),
        )
        return F.when(F.size(matches) > 0, with_offsets).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _build_span(match: Column, rule_index: int, kind: Column) -> Column:
    return F.struct(
        *alias_columns(
            start=match["start"], order=F.lit(rule_index), end=match["end"], kind=kind
        )
    )


def _regex_character_class(alphabet: str) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]"
