"""Tests for plain and obfuscated PII detection. All addresses and numbers are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import jobs, personal_data
from keyloom.llm.personal_data import find_identifiers, find_personal_data
from tests.llm.corpus import documents
from tests.llm.reports import assert_report_matches
from tests.support import by_first


def luhn(text):
    digits = [int(char) for char in re.findall("[0-9]", text)][::-1]
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


OBFUSCATED_DIGITS = ("ÜN ", "oh ", "plus ", "fünf ", "ZÉRO ")
REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(re.findall("[0-9]", text)) <= 15,
    ),
}


def plain_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def make_text_strategy(*fragments):
    return st.lists(st.sampled_from(fragments), max_size=16).map("".join)


@settings(max_examples=1500)
@given(
    make_text_strategy(
        *"a@._-+ (é٣",
        "a@b.c",
        "0.25",
        ".256",
        ".0000007",
        "1",
        "+49 30",
        "4111 1111",
        "1111-1111",
    )
)
def test_unobfuscated_spans_match_reference_rules(text):
    assert [
        tuple(span)
        for *span, is_obfuscated in find_identifiers(text)
        if not is_obfuscated
    ] == plain_spans(text)


@settings(max_examples=1500)
@given(
    make_text_strategy(
        *"a.é ",
        "b.c",
        " at ",
        " AT ",
        " ÀT ",
        " dót ",
        " . ",
        "_at_",
        *OBFUSCATED_DIGITS,
    )
)
def test_batch_prefilter_misses_no_identifiers(text):
    (spans,) = personal_data._find_in_batch(pa.array([text])).to_pylist()
    assert [tuple(span.values()) for span in spans] == find_identifiers(text)


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jane [at] example (dot) org"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane AT example.org"),
        ("email", "jane @ example . org"),
        ("email", "jane_at_example_dot_org"),
        ("email", "јаnе＠ex​ample．оrg"),
        ("email", "ﬁona@exämple.orℊ"),
        ("email", "juan arroba example punto org"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]١"),
        ("card", "four one one one 1111 1111 one triple one"),
        ("card", "４１１１ 1111‑1111\xa0𝟏𝟏𝟏𝟏"),
        ("phone", "plus vier neun 30 fünf fünf fünf 0100"),
        ("phone", "+1 FIVE FIVE FIVE double oh sevеn 2"),
    ],
)
def test_obfuscated_span_offsets_match_original_text(kind, disguise):
    text = f"😀 ﬃ​ seven [at] é: {disguise}; ½ two."
    assert [
        (span_kind, text[start:end], is_obfuscated)
        for span_kind, start, end, is_obfuscated in find_identifiers(text)
    ] == [(kind, disguise, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at one point in time.",
        "Un deux trois, on y va à cinq.",
        "LOOK AT THIS. Dot it.",
    ],
)
def test_ordinary_prose_has_no_spans(text):
    assert find_identifiers(text) == []


def test_long_repetitive_input_is_scanned_in_linear_time():
    assert (
        find_identifiers(
            " ".join(
                fragment * 200_000
                for fragment in ("a", "@", "9", "a.", "one ", " at a", "+1(")
            )
        )
        == []
    )


def test_detects_plain_and_obfuscated_spans_in_same_document(spark):
    spans_df = find_personal_data(
        documents(spark, ["192.0.2.1 or b [at] c.org or a@b.org", None])
    )
    assert by_first(spans_df) == {
        0: [("email", 13, 25, True), ("email", 29, 36, False), ("ip", 0, 9, False)],
        1: [],
    }


def test_audit_report_matches_reference_rules(spark, larger_sample_dir):
    report = jobs.audit_personal_data(spark, larger_sample_dir)
    assert_report_matches(report, larger_sample_dir, REFERENCE_RULES, plain_spans)
