"""Detect and redact personally identifiable information (PII) in text.

A single Aho-Corasick pass finds the anchors that may indicate PII: at-signs, URL schemes, colons,
digits and keywords. A small parser then expands each anchor to the boundaries of its value and
validates it. A parser never rescans a candidate of its own kind, valid or not, so the running time
is linear in the text length.

=============  ====================================================================================
email          ``name@host.tld``
ip             an IPv4 address: four dot-separated numbers, each at most 255
card           13 to 19 digits that pass the Luhn check, with single spaces or hyphens between them
phone          ``+`` and 9 to 15 digits, with spaces, dots, hyphens or parentheses between them
joined_card    a card number in a standard layout that is adjacent to another number
joined_phone   a phone number followed by another number, cut at the last space within 15 digits
ipv6           an IPv6 address with three groups or more
street         a house number, one to three capitalised words and a suffix such as ``Street``
masked_email   ``name [at] host.tld``
local_phone    the number of a ``tel:`` link that has no country code
login          ``user:password`` in a URL
account        a checksum-valid IBAN, or a long number, after a keyword such as ``account no``
secret         the value assigned to a keyword such as ``password``, or an AWS access key ID
=============  ====================================================================================
"""

import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from ipaddress import AddressValueError, IPv6Address
from itertools import islice
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from focuslake.llm.steps import make_text_udf

_DIGITS = frozenset(string.digits)
_UPPERCASE_ALPHANUMERIC = _DIGITS | set(string.ascii_uppercase)
_ALPHANUMERIC = _DIGITS | set(string.ascii_letters)
_HOST_LABEL_CHARS = _ALPHANUMERIC | set("-")
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("-._~%!$&'()*+,;=:")
_SECRET_CHARS = _ALPHANUMERIC | set("-_+/=!#$%*@~")
_PHONE_CHARS = _DIGITS | set(" ().-")
_BLANK_CHARS = frozenset(" \t")
_BLANK_OR_QUOTE_CHARS = _BLANK_CHARS | set("\"'")
_KEYWORD_SEPARATOR_CHARS = _BLANK_CHARS | set(".:#=")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
# Leading digits and printed digit-group sizes used by the major card networks.
_CARD_NETWORK_PREFIXES = frozenset("3456")
_CARD_LAYOUTS = {(15,), (16,), (4, 4, 4, 4), (4, 6, 5)}
_STREET_SUFFIXES = [
    "avenue",
    "ave",
    "boulevard",
    "blvd",
    "lane",
    "road",
    "rd",
    "street",
]
_MAX_STREET_LENGTH = 80


class Candidate(NamedTuple):
    start: int
    end: int
    valid: bool = True


def _scan_right(text: str, pos: int, allowed: frozenset[str]) -> int:
    while text[pos : pos + 1] in allowed:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _group_ends(
    text: str, pos: int, allowed: frozenset[str], separators: str
) -> Iterator[int]:
    """Yield the end offset of each run of allowed characters joined by single separators."""
    while (end := _scan_right(text, pos, allowed)) > pos:
        yield end
        if end == len(text) or text[end] not in separators:
            return
        pos = end + 1


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _parse_email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    span_start = _scan_left(text, start, _EMAIL_LOCAL_CHARS, floor)
    label_ends = [*_group_ends(text, end, _HOST_LABEL_CHARS, ".")]
    return (
        Candidate(span_start, label_ends[-1])
        if span_start < start and len(label_ends) > 1
        else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    return _parse_email(
        text,
        _scan_left(text, start, _BLANK_CHARS, floor),
        _scan_right(text, end, _BLANK_CHARS),
        floor,
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> Candidate | None:
    span_start = _scan_left(text, start, _DIGITS, floor)
    for num_octets, span_end in enumerate(
        _group_ends(text, span_start, _DIGITS, "."), 1
    ):
        if num_octets == 4:
            octets = [
                part.lstrip("0").zfill(3)
                for part in text[span_start:span_end].split(".")
            ]
            return Candidate(
                span_start,
                span_end,
                all(len(octet) == 3 and octet <= "255" for octet in octets),
            )
    return None


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    span_start = _scan_left(text, start, _IPV6_CHARS, floor)
    span_end = _scan_right(text, end, _IPV6_CHARS)
    # A colon after a word, or a single leading or trailing colon, is not part of the address.
    if text[span_start - 1 : span_start].isalnum() or (
        span_start == start and text[end : end + 1] != ":"
    ):
        span_start = end
    address = text[span_start:span_end]
    address = address if address.endswith("::") else address.removesuffix(":")
    if text[span_end : span_end + 1].isalnum() or not _is_ipv6(address):
        return Candidate(span_start, span_end, False)
    return Candidate(span_start, span_start + len(address))


def _is_ipv6(address: str) -> bool:
    if sum(map(bool, address.split(":"))) < 3 or _DIGITS.isdisjoint(address):
        return False
    try:
        IPv6Address(address)
    except AddressValueError:
        return False
    return True


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    *words, attached_prefix = text[
        max(floor, start - _MAX_STREET_LENGTH) : start
    ].split(" ")
    if attached_prefix or not text[start].isupper() or text[end : end + 1].isalnum():
        return None
    word_end = start - 1
    for num_name_words, word in enumerate(reversed(words[-4:])):
        span_start = _scan_left(text, word_end, _DIGITS, floor)
        if span_start < word_end:
            is_house_number = (
                word_end - span_start <= 5
                and not text[span_start - 1 : span_start].isalpha()
            )
            return Candidate(span_start, end, num_name_words > 0 and is_house_number)
        if not (word.isalnum() and (word[0].isupper() or word[0] in _DIGITS)):
            return None
        word_end -= len(word) + 1
    return None


def _is_valid_card_number(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_card(text: str, start: int, end: int, floor: int) -> Candidate:
    span_end = max(_group_ends(text, start, _DIGITS, " -"))
    return Candidate(start, span_end, _is_valid_card_number(text[start:span_end]))


def _parse_joined_card(text: str, start: int, end: int, floor: int) -> Candidate:
    def is_space_between_digits(pos: int) -> bool:
        return (
            text[pos : pos + 1] == " "
            and {text[pos - 1 : pos], text[pos + 1 : pos + 2]} <= _DIGITS
        )

    if text[start] in _CARD_NETWORK_PREFIXES:
        for span_end in islice(_group_ends(text, start, _DIGITS, " -"), 4):
            number = text[start:span_end]
            layout = tuple(map(len, number.replace("-", " ").split()))
            if layout in _CARD_LAYOUTS and _is_valid_card_number(number):
                return Candidate(
                    start,
                    span_end,
                    is_space_between_digits(start - 1)
                    or is_space_between_digits(span_end),
                )
    return Candidate(start, _scan_right(text, start, _DIGITS), False)


def _extract_phone_number(text: str, pos: int) -> str:
    return text[pos : _scan_right(text, pos, _PHONE_CHARS)].rstrip(" ().-")


def _parse_phone(text: str, start: int, end: int, floor: int) -> Candidate:
    number = _extract_phone_number(text, start + 1)
    return Candidate(
        start, start + 1 + len(number), 9 <= len(_extract_digits(number)) <= 15
    )


def _parse_joined_phone(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    parts, digit_count = [], 0
    for part in _extract_phone_number(text, start + 1).split(" "):
        if digit_count + (part_digit_count := len(_extract_digits(part))) > 15:
            return Candidate(
                start,
                start + 1 + len(" ".join(parts).rstrip(" ().-")),
                digit_count >= 9,
            )
        parts.append(part)
        digit_count += part_digit_count
    return None


def _parse_local_phone(text: str, start: int, end: int, floor: int) -> Candidate:
    number = _extract_phone_number(text, end)
    return Candidate(
        _scan_right(text, end, _BLANK_CHARS),
        end + len(number),
        7 <= len(_extract_digits(number)) <= 15,
    )


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    span_end = _scan_right(text, end, _USER_INFO_CHARS)
    user, _, password = text[end:span_end].partition(":")
    return (
        Candidate(end, span_end)
        if user and password and text.startswith("@", span_end)
        else None
    )


def _is_iban(code: str) -> bool:
    if not (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return (
        int("".join(str(int(symbol, 36)) for symbol in code[4:] + code[:4])) % 97 == 1
    )


def _parse_bank_account(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    span_start = _scan_right(text, end, _KEYWORD_SEPARATOR_CHARS)
    if text[span_start : span_start + 1] in _DIGITS:
        span_end = max(_group_ends(text, span_start, _DIGITS, " -"))
        return Candidate(
            span_start,
            span_end,
            6 <= len(_extract_digits(text[span_start:span_end])) <= 20,
        )
    iban_window = text[span_start : span_start + 43]
    for length in _group_ends(iban_window, 0, _UPPERCASE_ALPHANUMERIC, " "):
        if _is_iban(iban_window[:length].replace(" ", "")):
            return Candidate(span_start, span_start + length)
    return None


def _parse_secret(text: str, start: int, end: int, floor: int) -> Candidate | None:
    if text.startswith("AKIA", start):
        span_end = _scan_right(text, start, _UPPERCASE_ALPHANUMERIC)
        return Candidate(start, span_end, span_end - start == 20)
    delimiter_pos = _scan_right(text, end, _BLANK_OR_QUOTE_CHARS)
    if not text.startswith(("=", ":"), delimiter_pos):
        return None
    span_start = _scan_right(text, delimiter_pos + 1, _BLANK_OR_QUOTE_CHARS)
    span_end = _scan_right(text, span_start, _SECRET_CHARS)
    return Candidate(
        span_start,
        span_end,
        span_end - span_start >= 8 and not text[span_start:span_end].isalpha(),
    )


class _PiiDetector(NamedTuple):
    """Lowercase anchors and a parser that takes (text, anchor start, anchor end, minimum start)."""

    anchors: list[str]
    expand: Callable[[str, int, int, int], Candidate | None]


PII_DETECTORS = {
    "email": _PiiDetector(["@"], _parse_email),
    "ip": _PiiDetector([f"{digit}." for digit in string.digits], _parse_ipv4),
    "card": _PiiDetector(list(string.digits), _parse_card),
    "phone": _PiiDetector([f"+{digit}" for digit in string.digits], _parse_phone),
    "joined_card": _PiiDetector(list(string.digits), _parse_joined_card),
    "joined_phone": _PiiDetector(
        [f"+{digit}" for digit in string.digits], _parse_joined_phone
    ),
    "ipv6": _PiiDetector([":"], _parse_ipv6),
    "street": _PiiDetector(_STREET_SUFFIXES, _parse_street_address),
    "masked_email": _PiiDetector(["[at]", "(at)"], _parse_obfuscated_email),
    "local_phone": _PiiDetector(["tel:"], _parse_local_phone),
    "login": _PiiDetector(["://"], _parse_url_credentials),
    "account": _PiiDetector(
        ["iban", "account number", "account no", "acct", "ssn"], _parse_bank_account
    ),
    "secret": _PiiDetector(
        ["password", "passwd", "secret", "token", "api_key", "apikey", "akia"],
        _parse_secret,
    ),
}


def _build_anchor_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, detector in PII_DETECTORS.items():
        for anchor in detector.anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (anchor, kinds))
    automaton.make_automaton()
    return automaton


def scan_texts(texts: pa.Array) -> Iterator[list[tuple[str, int, int]]]:
    """Yield each text's PII spans as (kind, start, end), in detector order and then by start."""
    automaton = _build_anchor_automaton()
    for text, lowercase_text in zip(
        texts.to_pylist(), pc.ascii_lower(texts).to_pylist()
    ):
        spans, min_starts = defaultdict(list), defaultdict(int)
        for last_index, (anchor, kinds) in automaton.iter(lowercase_text):
            start = last_index + 1 - len(anchor)
            if anchor[0].isalpha() and start and text[start - 1].isalnum():
                continue
            for kind in kinds:
                if start < min_starts[kind]:
                    continue
                if candidate := PII_DETECTORS[kind].expand(
                    text, start, last_index + 1, min_starts[kind]
                ):
                    min_starts[kind] = candidate.end
                    if candidate.valid:
                        spans[kind].append((kind, candidate.start, candidate.end))
        yield [span for kind in PII_DETECTORS for span in spans.get(kind, ())]


def find_personal_data(text: Column) -> Column:
    """Return an array of all PII spans: ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans of the same kind never overlap: the leftmost candidate takes precedence, and one that
    fails validation is dropped without retrying its substrings. Numbers that fail only because they
    are adjacent to another number are reported as ``joined_card`` or ``joined_phone``. Spans of
    different kinds may overlap. Null or empty text gives an empty array. The result depends only on
    each row's text, so duplicate rows and other columns have no effect.
    """
    return_type = "array<struct<kind string, start int, end int>>"
    return make_text_udf(lambda texts: list(scan_texts(texts)), return_type)(text)


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact(text: Column) -> Column:
    """Replace each PII span with ``<kind>``, merging overlaps. Null text is treated as empty."""

    def redact_batch(texts: pa.Array) -> list[str]:
        return list(map(_redact_spans, texts.to_pylist(), scan_texts(texts)))

    return make_text_udf(redact_batch, "string")(text)
