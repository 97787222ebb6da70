"""Detect PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated forms.

The detectors run on the original text, and again after a chain of transducers has normalized homoglyphs,
spelled-out digits, and words for ``@`` and ``.``. Each transducer records its edits, so a span in the normalized
text maps back to its exact offsets in the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from keyloom.llm.batches import select_id_and_text, make_text_udf
from keyloom.llm.spans import matching_texts

KINDS = ("email", "ip", "card", "phone")

# Cyrillic and Greek letters mapped to their Latin homoglyphs.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухіјѕԁһӏ", "abekmhopctyxijsdhl")),
    **dict(zip("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS")),
    **dict(zip("αικνορτυχ", "aikvoptux")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
}
# The digits from 0 to 9 in English, German, French and Spanish, without accents.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier funf sechs sieben acht neun",
    "zero un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
# These are common words, so they count as digits only in a run with an unambiguous spelled-out digit.
_AMBIGUOUS_DIGITS = {"un", "oh"}
_REPEATS = {"double": 2, "triple": 3}
_AT_NAMES = ("at", "arroba", "arobase")
_DOT_NAMES = ("dot", "punkt", "punto")


@dataclass(frozen=True)
class RewrittenText:
    """The output text of a transducer and its ordered ``(start, end, source start, source end)`` edits."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span to source offsets, expanding it to cover the full source of any replacement it overlaps."""
        if n_preceding := bisect_right(self.edits, start, key=lambda edit: edit[0]):
            _, edit_end, source_start, source_end = self.edits[n_preceding - 1]
            start = source_start if start < edit_end else source_end + start - edit_end
        if n_preceding := bisect_left(self.edits, end, key=lambda edit: edit[0]):
            _, edit_end, _, source_end = self.edits[n_preceding - 1]
            end = source_end + max(end - edit_end, 0)
        return start, end


def transduce(
    text: str, transducer: Callable[[str], Iterator[tuple[int, int, str]]]
) -> RewrittenText:
    """Apply a transducer's ``(start, end, replacement)`` edits, which must be in ascending order."""
    parts, edits, cursor, shift = [], [], 0, 0
    for start, end, replacement in transducer(text):
        parts += text[cursor:start], replacement
        if len(replacement) != 1 or end - start != 1:
            edits.append((start + shift, start + shift + len(replacement), start, end))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return RewrittenText("".join(parts) + text[cursor:], edits)


def _to_ascii(char: str) -> str:
    """Return a character's ASCII equivalent. Invisible characters are removed and unmappable ones left unchanged."""
    category = unicodedata.category(char)
    if category in ("Cf", "Mn", "Me"):
        return ""
    if category == "Nd":
        return str(unicodedata.digit(char))
    if category == "Pd" or char == "\N{MINUS SIGN}":
        return "-"
    normalized = "".join(
        _HOMOGLYPHS.get(c, c)
        for c in unicodedata.normalize("NFKD", char)
        if not unicodedata.combining(c)
    )
    return normalized if normalized.isascii() else char


_ASCII_REPLACEMENTS = {
    char: form
    for char in map(chr, range(0x80, 0x20000))
    if (form := _to_ascii(char)) != char
}
_NON_ASCII_PATTERN = re.compile(r"[^\x00-\x7f]")


def _homoglyph_replacements(text: str) -> Iterator[tuple[int, int, str]]:
    return (
        (*match.span(), _ASCII_REPLACEMENTS[match[0]])
        for match in _NON_ASCII_PATTERN.finditer(text)
        if match[0] in _ASCII_REPLACEMENTS
    )


_SPELLED_PATTERN = rf"(?:({'|'.join(_REPEATS)})[ -])?({'|'.join(_DIGITS)})(?![a-z])"
_SPELLED_RUN_PATTERN = re.compile(
    rf"(?<![a-z]){_SPELLED_PATTERN}(?:(?:, |[ -]){_SPELLED_PATTERN})*+",
    re.IGNORECASE | re.ASCII,
)
_SPELLED_DIGIT_PATTERN = re.compile(
    rf"{_SPELLED_PATTERN}(?:, |[ -])?", re.IGNORECASE | re.ASCII
)


def _spelled_digit_replacements(text: str) -> Iterator[tuple[int, int, str]]:
    for run in _SPELLED_RUN_PATTERN.finditer(text):
        matches = list(_SPELLED_DIGIT_PATTERN.finditer(text, *run.span()))
        if not _AMBIGUOUS_DIGITS.issuperset(match[2].lower() for match in matches):
            for match in matches:
                yield *match.span(), _DIGITS[match[2].lower()] * _REPEATS.get(
                    (match[1] or "").lower(), 1
                )


def _bracketed_pattern(names: tuple[str, ...], symbol: str) -> str:
    return rf" ?[\[({{<] ?(?:{'|'.join(names)}|{symbol}) ?[\])}}>] ?|_(?:{'|'.join(names)})_"


# "point" is too common a word to match outside brackets.
_DOT_PATTERN = rf"{_bracketed_pattern((*_DOT_NAMES, 'point'), '[.]')}| (?:{'|'.join(_DOT_NAMES)}|[.]) "
# Treat a bare "at" as ordinary prose unless the following domain is also obfuscated or it is "AT" in lowercase text.
_AT_PATTERN = (
    rf"{_bracketed_pattern(_AT_NAMES, '@')}| @ | (?:{'|'.join(_AT_NAMES)}) (?=[a-z0-9.-]++(?:{_DOT_PATTERN})[a-z])"
    r"|(?-i:(?<=[a-z0-9]) AT (?=[a-z]))"
)
_SPELLED_SYMBOL_PATTERN = re.compile(
    rf"(?<=[a-z0-9])(?:(?P<at>{_AT_PATTERN})|(?P<dot>{_DOT_PATTERN}))(?=[a-z0-9])|(?P<plus>\bplus ?(?=[0-9]))",
    re.IGNORECASE | re.ASCII,
)


def _spelled_symbol_replacements(text: str) -> Iterator[tuple[int, int, str]]:
    return (
        (*match.span(), {"at": "@", "dot": ".", "plus": "+"}[match.lastgroup])
        for match in _SPELLED_SYMBOL_PATTERN.finditer(text)
    )


TRANSDUCERS = (
    _homoglyph_replacements,
    _spelled_digit_replacements,
    _spelled_symbol_replacements,
)

_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring to the start of a run of local-part characters finds the same matches in linear time.
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN.pattern}"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def detect_plain_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for unobfuscated identifiers. Invalid matches are not retried as shorter spans."""
    cursor = 0 if "@" in text else len(text)
    while email := _EMAIL_PATTERN.match(
        text, cursor
    ) or _EMAIL_AT_BOUNDARY_PATTERN.search(text, cursor):
        cursor = email.end()
        yield "email", *email.span()
    for ip in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in ip[0].split(".")):
            yield "ip", *ip.span()
    for card in _CARD_PATTERN.finditer(text):
        digits = [int(char) for char in card[0] if char.isdigit()]
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *card.span()
    for phone in _PHONE_PATTERN.finditer(text):
        if 8 <= sum(map(str.isdigit, phone[0])) <= 15:
            yield "phone", *phone.span()


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


def find_identifiers(text: str) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, disguised)`` for each identifier, sorted in ``KINDS`` order and then by start."""
    detections = dict.fromkeys(detect_plain_identifiers(text), False)
    steps = [RewrittenText(text, [])]
    for transducer in TRANSDUCERS:
        steps.append(transduce(steps[-1].text, transducer))
    if steps[-1].text != text:
        for kind, *span in detect_plain_identifiers(steps[-1].text):
            for step in reversed(steps):
                span = step.source_span(*span)
            detections.setdefault((kind, *span), True)
    return [
        (*span, detections[span])
        for span in sorted(
            detections, key=lambda span: (KINDS.index(span[0]), span[1:])
        )
    ]


def _accent_insensitive_pattern(word: str) -> str:
    """Build a regex that matches ``word`` and all its accented Latin-1 variants."""
    accented = [
        char for char in map(chr, range(0xE0, 0x100)) if char in _ASCII_REPLACEMENTS
    ]
    return "".join(
        f"[{base}{''.join(char for char in accented if _ASCII_REPLACEMENTS[char] == base)}]"
        for base in word
    )


# Prefilter: every identifier requires a digit, an at sign, a bracket, an uncommon character or a keyword.
_KEYWORD_PATTERN = "|".join(
    map(
        _accent_insensitive_pattern,
        [*sorted(set(_DIGITS) - _AMBIGUOUS_DIGITS), *_DOT_NAMES],
    )
)
_PREFILTER_PATTERN = rf"[0-9@\[({{<_]| AT |[^\x00-\x7fÀ-ÿ]|(?i:(?:^|[^a-z])(?:{_KEYWORD_PATTERN})(?:[^a-z]|$))| \. | [À-Å]T "
_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("disguised", pa.bool_()),
        ]
    )
)


def _find_in_batch(texts: pa.Array) -> pa.Array:
    spans = [[]] * len(texts)
    for row, text in matching_texts(texts, _PREFILTER_PATTERN):
        spans[row] = find_identifiers(text)
    return pa.array(spans, _SPANS_TYPE)


def personal_data_spans(text: Column | str) -> Column:
    """Return the ``spans`` array described in ``find_personal_data`` for any text column."""
    return make_text_udf(
        _find_in_batch,
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>",
    )(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, each with ``kind``, ``start``, ``end`` and a ``disguised`` flag.

    Offsets are in code points of the original text, and the end is exclusive. Spans are sorted in ``KINDS`` order,
    then by start and end, and may overlap. Matches in the original text are always retained; deobfuscation only
    adds matches, which are flagged as ``disguised``. Null or empty text has no spans.
    """
    return select_id_and_text(docs).select(
        "doc_id", personal_data_spans("text").alias("spans")
    )
