"""Detect and redact PII in documents using the base patterns and a trained tagger, without a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.batches import map_texts, to_valid_utf8
from spendloom.llm.pii.rules import Span, base_spans, sort_spans
from spendloom.llm.pii.tagger import Tagger

_SLICE_BYTES = 2**21
_SPANS_TYPE = "array<struct<kind string, start int, end int, learnt boolean>>"
_ARROW_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learnt": pa.bool_(),
        }
    )
)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column: ``kind``, ``start`` and ``end`` in code points, and a ``learnt`` flag for tagger spans.

    Spans are sorted by start and then kind, and may overlap. All base spans are included. A tagger span, of any kind
    seen in training, is added if it covers a character that no base span does. Null and empty texts have no spans,
    and long texts are processed in windows without truncation. An existing ``spans`` column is overwritten. Rows are
    processed independently, so ids, duplicates and table size do not affect the result.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        detections = _detect_spans(texts, tagger)
        rows = [
            [(*span, span in learnt) for span in sort_spans([*base, *learnt])]
            for base, learnt in detections
        ]
        return pa.array(rows, _ARROW_SPANS)

    return docs.withColumn(
        "spans",
        map_texts(detect_batch, _SPANS_TYPE, to_valid_utf8(), slice_bytes=_SLICE_BYTES),
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Null texts stay null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), _detect_spans(texts, tagger))
        return pa.array(
            [
                _redact_text(text, sort_spans([*base, *learnt]))
                for text, (base, learnt) in rows
            ],
            pa.string(),
        )

    redacted = map_texts(
        redact_batch, "string", to_valid_utf8(), slice_bytes=_SLICE_BYTES
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> list[tuple[list[Span], set[Span]]]:
    """Return each text's base spans and the tagger spans that they do not fully cover."""
    strings, detections = texts.to_pylist(), []
    patterns_can_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for text, can_match, tagger_spans in zip(
        strings, patterns_can_match, tagger.tag(strings)
    ):
        base = base_spans(text) if can_match else []
        covered = bytearray(len(text))
        for _, start, end in base:
            covered[start:end] = b"\x01" * (end - start)
        detections.append(
            (
                base,
                {
                    span
                    for span in tagger_spans
                    if not all(covered[span.start : span.end])
                },
            )
        )
    return detections


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
