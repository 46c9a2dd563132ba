import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from focuslake.llm.personal_data import find_personal_data, redact, scan_texts
from tests.llm.corpus import ODD_TEXTS, make_documents

# All addresses, numbers and credentials in this file are synthetic test data.
FRAGMENTS = [
    *"@.+- ()aZ_é07",
    "25",
    "256",
    "1.2.3",
    "4111 1111",
    "11111111",
    "a.b",
    "+1 (555) ",
]
NUMBERS = [
    "+1 (555) 555-0100",
    "4111 1111 1111 1111",
    "5500000000000004",
    "192.168.10.20",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    terms = [
        luhn_doubled[digit] if i % 2 else digit
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 13 <= len(terms) <= 19 and sum(terms) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_regex_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii_spans(text):
    (spans,) = scan_texts(pa.array([text]))
    return spans


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_parsers_match_reference_regexes(text):
    standalone_spans = [
        span for span in detect_pii_spans(text) if not span[0].startswith("joined_")
    ]
    assert standalone_spans == find_regex_spans(text)


@given(st.lists(st.sampled_from(NUMBERS), min_size=1, max_size=5).map(" ".join))
def test_spans_cover_all_digits_of_adjacent_numbers(text):
    covered_positions = {
        i for _, start, end in detect_pii_spans(text) for i in range(start, end)
    }
    assert all(
        i in covered_positions
        for i, character in enumerate(text)
        if character.isdigit()
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("🙂 to a.b@mail.example.com.", [("email", "a.b@mail.example.com")]),
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("10.0.0.255, not 999.1.2.3.4", [("ip", "10.0.0.255")]),
        (
            "4111-1111-1111-1111, not 4111111111111112",
            [("card", "4111-1111-1111-1111")],
        ),
        ("+1 (555) 555-0100.", [("phone", "+1 (555) 555-0100")]),
        (
            "+1 (555) 555-0100 10.20.30.40",
            [("ip", "10.20.30.40"), ("joined_phone", "+1 (555) 555-0100")],
        ),
        ("4111 1111 1111 1111 12/29", [("joined_card", "4111 1111 1111 1111")]),
        ("in 1990 1991 1992 1993 1994 1995 1996 1997 1998 1999", []),
        ("source:2001:db8::7: down", [("ipv6", "2001:db8::7")]),
        ("at [2001:db8:1::]:80", [("ipv6", "2001:db8:1::")]),
        ("at 12:30:45, std::add, dead::beef:cafe, 00:1a:2b:3c:4d:5e", []),
        ("to:\n12 Old Mill Road, Exampleton", [("street", "12 Old Mill Road")]),
        ("3 5th Ave.", [("street", "3 5th Ave")]),
        ("12 miles of Road, 3 Road, 4 Big Roadblocks, 5 Main street, A4 Ring Road", []),
        ("ask kim [AT] example.org", [("masked_email", "kim [AT] example.org")]),
        ("tel:555-0100, hotel:555-0100", [("local_phone", "555-0100")]),
        ("ftp://kim:hunter2@host/a, http://host:80/", [("login", "kim:hunter2")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 OK",
            [("account", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("Account no. 12-3456-78 and acct 12", [("account", "12-3456-78")]),
        ('db_password = "abc123xyz"; the secret: kindness', [("secret", "abc123xyz")]),
        ("AKIA" + "MADEUP00" * 2, [("secret", "AKIA" + "MADEUP00" * 2)]),
    ],
)
def test_detects_expected_pii_spans(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in detect_pii_spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "4 ",
        "@",
        "a@",
        "+1",
        "1:",
        "token=",
        "iban ",
        "://a",
        " (at)",
        "A Road ",
    ],
)
def test_scans_to_end_of_text_with_many_anchors(unit):
    text = unit * 50_000 + ", a@b.c"
    assert ("email", len(text) - 5, len(text)) in detect_pii_spans(text)


def test_handles_edge_case_and_long_texts_duplicate_rows_and_column_collisions(spark):
    long_text = "word " * 400_000
    rows = [
        *enumerate(ODD_TEXTS),
        *[(None, "1.2.3.4@a.b or 1.2.3.4")] * 2,
        (9, long_text + "a@b.c"),
    ]
    docs_df = make_documents(spark, rows, "kind start end")
    text_col = F.col("text")
    actual = docs_df.select(find_personal_data(text_col), redact(text_col)).collect()
    assert [tuple(row) for row in actual] == [
        *(([], text or "") for text in ODD_TEXTS),
        *[([("email", 0, 11), ("ip", 0, 7), ("ip", 15, 22)], "<email> or <ip>")] * 2,
        ([("email", len(long_text), len(long_text) + 5)], long_text + "<email>"),
    ]
    assert (
        make_documents(spark, []).select(find_personal_data(text_col)).collect() == []
    )
