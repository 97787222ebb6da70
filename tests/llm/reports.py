"""Helpers for checking span reports against a reference implementation."""

import re
from hashlib import sha256

from tests.support import run_sql

# Secret type -> (regex, capture group containing the secret, minimum secret length).
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_secrets_by_rule(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def assert_report_matches(report_df, data_dir, kinds, find_expected_spans):
    texts = dict(
        run_sql(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")[1]
    )
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        expected = find_expected_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in expected]
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span[0] == kind for span in expected) for kind in kinds
        ]
        assert row.base_sha256 == sha256(",".join(serialized).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
