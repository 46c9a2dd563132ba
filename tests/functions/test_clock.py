from datetime import UTC, date, datetime, timedelta

import pytest

from focuslake.functions import clock
from tests.support import evaluate


@pytest.fixture(params=["UTC", "America/New_York", "Pacific/Kiritimati"], autouse=True)
def any_session_zone(request, configure):
    configure({"spark.sql.session.timeZone": request.param})


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_only_iana_names_are_known_zones(spark):
    known = [
        "UTC",
        "Asia/Kathmandu",
        "America/Argentina/Ushuaia",
        "Etc/GMT+5",
        "Japan",
        "EST",
    ]
    unknown = [
        None,
        "",
        "utc",
        "PST",
        "+01:00",
        "UTC+3",
        "Z",
        "Europe/Berlin ",
        "Atlantis/Harbour",
    ]
    actual = evaluate(
        spark, clock.is_known_zone("zone"), "zone string", known + unknown
    )
    assert actual == [True] * len(known) + [False] * len(unknown)


def test_parse_timestamp_handles_dst_transitions_and_invalid_input(spark):
    cases = {
        "2025-11-02T01:30:00": utc(2025, 11, 2, 5, 30),
        "2025-03-09T02:30:00": utc(2025, 3, 9, 7, 30),
        "2025-11-02T01:30:00.000001-05:00": utc(2025, 11, 2, 6, 30, 0, 1),
        "2025-03-09T02:30:00.5Z": utc(2025, 3, 9, 2, 30, 0, 500_000),
        "2025-11-31T10:00:00Z": None,
        "2025-11-30T24:00:00Z": None,
        "0000-01-01T00:00:00Z": None,
    }
    rows = [(text, "America/New_York") for text in cases]
    parsed = evaluate(
        spark, clock.parse_timestamp("text", "zone"), "text string, zone string", rows
    )
    assert parsed == list(cases.values())


def test_parse_date_rejects_invalid_and_malformed_dates(spark):
    texts = [
        "2024-02-29",
        "2025-02-29",
        "2025-2-1",
        "2025-02-01\n",
        "2025-02-01T00",
        "٢٠٢٥-٠٢-٠١",
    ]
    parsed = evaluate(spark, clock.parse_date("text"), "text string", texts)
    assert parsed == [date(2024, 2, 29)] + [None] * 5


def test_utc_formatting_truncates_fractions_and_ignores_session_dst_gaps(spark):
    timestamps = [
        utc(2025, 3, 9, 2, 30, 59, 999_999),
        utc(1969, 12, 31, 23, 59, 59, 250_000),
        None,
    ]

    def format_timestamps(expression):
        return evaluate(spark, expression, "at timestamp", timestamps)

    assert format_timestamps(clock.format_utc_timestamp("at", 0)) == [
        "2025-03-09T02:30:59Z",
        "1969-12-31T23:59:59Z",
        None,
    ]
    assert format_timestamps(clock.format_utc_timestamp_lossless("at")) == [
        "2025-03-09T02:30:59.999999Z",
        "1969-12-31T23:59:59.250Z",
        None,
    ]


def test_local_dates_and_times_use_per_row_time_zone(spark):
    rows = [
        (utc(2026, 1, 4, 18, 20), zone)
        for zone in ("Asia/Kathmandu", "America/Chicago")
    ]
    schema = "at timestamp, zone string"
    day = clock.to_local_date("at", "zone")
    assert evaluate(spark, clock.weekday_name(day), schema, rows) == [
        "Monday",
        "Sunday",
    ]
    assert evaluate(spark, clock.day_label(day), schema, rows) == [
        "Mon · Jan 05",
        "Sun · Jan 04",
    ]
    times = evaluate(
        spark, clock.time_label(clock.to_local_timestamp("at", "zone")), schema, rows
    )
    assert times == ["12:05am", "12:20pm"]


def test_iso_weeks_around_new_year(spark):
    days = [
        date(year, 12, 26) + timedelta(n)
        for year in range(2019, 2027)
        for n in range(12)
    ]
    assert evaluate(spark, clock.iso_week("day"), "day date", days) == [
        f"{d:%G-W%V}" for d in days
    ]
