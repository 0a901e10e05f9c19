"""Detect credentials in text using regex rules and sliding-window entropy.

The scan is a single column expression, so it runs in the JVM without a shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.batches import text_or_empty
from assayer.llm.columns import bind_once, prefix_sums


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for a known secret format.

    Leftmost matches are extracted first, then dropped if their capture ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A character set for entropy-based secret detection.

    A *candidate* is a run of at least ``window`` characters from ``alphabet`` that contains every pattern in
    ``needs``. It is reported as a secret if any window reaches ``min_entropy`` bits per character.
    """

    kind: str
    alphabet: str
    needs: tuple[str, ...]
    window: int
    min_entropy: float

    @property
    def pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 16),
)

# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, ("[0-9]", "[A-Fa-f]"), 20, 3.0),
    CharacterClass(
        "entropy_upper",
        string.digits + string.ascii_uppercase,
        ("[0-9]", "[G-Z]"),
        20,
        3.5,
    ),
    CharacterClass(
        "entropy_lower",
        string.digits + string.ascii_lowercase,
        ("[0-9]", "[g-z]"),
        20,
        3.5,
    ),
    CharacterClass(
        "entropy_mixed",
        string.digits + string.ascii_letters + "+/_-",
        ("[A-Z]", "[a-z]"),
        20,
        3.75,
    ),
)

# High-entropy false positives: placeholders, sequential characters, integrity digests, and
# identifiers or paths made of whole words and numbers.
ALLOW_LIST = (
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|01234567",
    r"^sha(?:1|256|384|512)-",
    r"^(?:[A-Z]?[a-z]{2,}+|A[st]|By|I[dfns]|O[fnr]|To|[A-Z]{2,}+(?![a-z0-9])|v?[0-9]++(?![a-z])|[/_+-])++$",
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``, ``entropy``) structs.

    Offsets are in code points, end exclusive. Spans are sorted by start, then by the order of ``rules`` and
    ``classes``. A rule span covers the full match and has null entropy; a class span covers the candidate and
    has its maximum window entropy. ``allow_list`` patterns suppress entropy candidates, never rule matches.

    Null or empty text has no secrets, and long text is never truncated. Rows are scanned independently, so
    null ids and duplicate rows are preserved, and an empty table returns an empty result.
    """

    def find_secrets(text: Column) -> Column:
        span_arrays = [
            _find_rule_spans(text, rule, rank) for rank, rule in enumerate(rules)
        ]
        entropy_spans = [
            _find_entropy_spans(text, char_class, rank, allow_list)
            for rank, char_class in enumerate(classes, len(rules))
        ]
        if classes:
            span_arrays.append(
                F.when(
                    text.rlike(_build_candidate_pattern(classes)),
                    F.concat(*entropy_spans),
                ).otherwise(F.array())
            )
        return F.transform(
            F.sort_array(F.concat(*span_arrays)),
            lambda span: F.struct(
                *[
                    span[name].alias(name)
                    for name in ("kind", "start", "end", "entropy")
                ]
            ),
        )

    if not rules and not classes:
        raise ValueError("A scan needs a rule or a character class.")
    return docs.select(
        "doc_id", bind_once(text_or_empty(), find_secrets).alias("secrets")
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    A window's entropy is log2(w) - S / w, where S is the sum of c log2(c) over its character counts. Sliding
    the window changes at most two counts, so S is updated incrementally.
    """

    def increment_delta(count: Column) -> Column:
        """Return the change in S when ``count`` is incremented."""
        return (count + 1) * F.log2(count + 1) - count * F.log2(
            F.greatest(count, F.lit(1))
        )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, position: Column) -> Column:
            counts = acc["counts"]
            incoming = symbols[position]
            outgoing = F.coalesce(F.get(symbols, position - window), F.lit(-1))
            decrease = F.when(outgoing < 0, 0.0).otherwise(
                increment_delta(counts[outgoing] - 1)
            )
            total = acc["total"] + F.when(incoming == outgoing, 0.0).otherwise(
                increment_delta(counts[incoming]) - decrease
            )
            new_counts = F.transform(
                counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            return build_state(
                new_counts,
                total,
                F.when(position >= window - 1, F.least(acc["lowest"], total)),
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(alphabet)),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["lowest"]

    characters = F.regexp_extract_all(candidate, F.lit("."), 0)
    symbols = F.transform(
        characters, lambda character: F.instr(F.lit(alphabet), character) - 1
    )
    return F.round(
        F.log2(F.lit(window)) - bind_once(symbols, compute_min_total) / window, 6
    )


def _find_rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        value = (
            F.regexp_extract(match["value"], rule.pattern, rule.group)
            if rule.group
            else match["value"]
        )
        return F.length(value) >= rule.min_length

    matches = F.filter(_find_matches(text, rule.pattern), meets_min_length)
    return F.transform(
        matches,
        lambda match: _build_span(match, rank, rule.kind, F.lit(None).cast("double")),
    )


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    def is_candidate(match: Column) -> Column:
        condition = F.lit(True)
        for required_pattern in char_class.needs:
            condition &= match["value"].rlike(required_pattern)
        for allowed_pattern in allow_list:
            condition &= ~match["value"].rlike(allowed_pattern)
        return condition

    def score_candidate(match: Column) -> Column:
        entropy = max_window_entropy(
            match["value"], char_class.alphabet, char_class.window
        )
        return _build_span(match, rank, char_class.kind, entropy)

    spans = F.transform(
        F.filter(_find_matches(text, char_class.pattern), is_candidate), score_candidate
    )
    return F.filter(spans, lambda span: span["entropy"] >= char_class.min_entropy)


def _build_candidate_pattern(classes: Sequence[CharacterClass]) -> str:
    """Build a prefilter regex that matches candidates of every class, so most texts need only one search."""
    alphabet = "".join(
        sorted(
            {character for char_class in classes for character in char_class.alphabet}
        )
    )
    return (
        f"[{re.escape(alphabet)}]{{{min(char_class.window for char_class in classes)}}}"
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``value`` and ``end`` offset of each leftmost non-overlapping match.

    Offsets are prefix sums of the lengths of the matches and the gaps before them.
    """

    def compute_end_offsets(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        return prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )

    def add_end_offsets(values: Column) -> Column:
        return F.zip_with(
            values,
            compute_end_offsets(values),
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _build_span(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    return F.struct(
        (match["end"] - F.length(match["value"])).alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        entropy.alias("entropy"),
    )
