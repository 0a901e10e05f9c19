"""Replace PII in texts with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value. Equal values therefore remain linkable across documents, tasks
and runs without a lookup table or a shuffle, and distinct values never collide.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.batches import map_texts
from assayer.llm.feistel import Permuter
from assayer.llm.personal_formats import FORMATS

# Every PII format contains one of these characters, and none spans a line break.
_PII_PREFILTER_PATTERN = re.compile("[0-9@]")

_SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymize(docs: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, ``n_replaced`` and the pseudonym ``spans`` for each row.

    A span has a ``kind`` (email, iban, phone, card, account, ssn, ip or date), and a ``start`` and exclusive
    ``end`` in code points. Values that fail validation are left unchanged, except that a card-like number with
    an invalid check digit is still treated as an account number. With ``reverse`` and the same key, the original
    values are restored, although numeric dates come back zero-padded.

    Null and empty texts are returned unchanged with no spans, and texts are never truncated. Rows are processed
    independently, so null ids and duplicate rows pass through, and an empty input returns an empty result.
    """
    if not key:
        raise ValueError("Pseudonyms need a secret key.")
    permuter = Permuter(key, -1 if reverse else 1)

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_pseudonymize_text(text, permuter) for text in texts.to_pylist()],
            _REWRITE_RESULT_TYPE,
        )

    # Texts that do not match the prefilter never leave the JVM.
    candidate_text = F.when(
        F.col("text").rlike(_PII_PREFILTER_PATTERN.pattern), F.col("text")
    )
    rewritten = map_texts(
        pseudonymize_batch, f"struct<text: string, spans: {_SPANS_DDL}>", candidate_text
    )
    span_count = F.size("new.spans")
    return docs.select("doc_id", "text", rewritten.alias("new")).select(
        "doc_id",
        F.when(span_count > 0, F.col("new.text"))
        .otherwise(F.col("text"))
        .alias("text"),
        span_count.cast("long").alias("n_replaced"),
        "new.spans",
    )


def _pseudonymize_text(
    text: str, permuter: Permuter
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, write_pos = [], [], 0
    for line in text.splitlines(keepends=True):
        read_pos = 0
        for start, end, kind, pseudonym in (
            _find_replacements(line, permuter)
            if _PII_PREFILTER_PATTERN.search(line)
            else ()
        ):
            parts += [line[read_pos:start], pseudonym]
            write_pos += start - read_pos + len(pseudonym)
            spans.append((kind, write_pos - len(pseudonym), write_pos))
            read_pos = end
        parts.append(line[read_pos:])
        write_pos += len(line) - read_pos
    return "".join(parts), spans


def _find_replacements(
    line: str, permuter: Permuter
) -> list[tuple[int, int, str, str]]:
    replacements = []
    replaced_mask = bytearray(len(line))
    for pattern, handler in FORMATS:
        for match in pattern.finditer(line):
            start, end = match.span()
            if not any(replaced_mask[start:end]) and (
                pseudonym := handler(match, permuter)
            ):
                replacements.append((start, end, *pseudonym))
                replaced_mask[start:end] = b"\1" * (end - start)
    return sorted(replacements)
