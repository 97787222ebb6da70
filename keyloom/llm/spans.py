"""Utilities for span arrays. Each span has a ``start`` and an exclusive ``end``, measured in code points."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return ``(row index, text)`` for texts matching an RE2 pattern. Only these are converted to Python objects."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def span_audit_columns(
    spans: Column, rule_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return audit columns: per-kind counts and a SHA-256 digest of ``rule_spans``, plus all ``spans`` formatted."""

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(rule_spans), 256)
    return [
        *map(count_kind, kinds),
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
