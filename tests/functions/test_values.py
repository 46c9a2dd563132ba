import json
import random

from pyspark.sql import functions as F

from focuslake.functions import events, json_text, rounding, text
from tests.support import evaluate


def test_ties_follow_the_rounding_mode(spark):
    # As a double, 1005 / 1000 is slightly below the midpoint 1.005.
    rows = [(1005, 1000), (1015, 1000), (-1005, 1000), (1, 0)]
    schema = "a bigint, b bigint"
    assert evaluate(spark, rounding.ratio("a", "b", 2), schema, rows) == [
        1.01,
        1.02,
        -1.01,
        None,
    ]
    half_even = evaluate(spark, rounding.ratio_half_even("a", "b", 2), schema, rows)
    assert half_even == [1.0, 1.02, -1.0, None]
    minutes = evaluate(
        spark, rounding.integer_ratio("a", 60), "a int", [29, 30, -30, -31]
    )
    assert minutes == [0, 1, 0, -1]


def test_duration_labels(spark):
    labels = evaluate(
        spark, text.duration_label("n"), "n bigint", [-5, 0, 25, 60, 75, 1440]
    )
    assert labels == [None, None, "25m", "1h", "1h 15m", "24h"]


def test_parse_int_rejects_malformed_and_out_of_range_values(spark):
    texts = ["-5", "2147483647", "2147483648", "15.0", " 15", "15\n", "1e3", ""]
    assert (
        evaluate(spark, text.parse_int("t"), "t string", texts)
        == [-5, 2**31 - 1] + [None] * 6
    )


def test_quadrants_match_their_flags_and_subtitles(spark):
    quadrants = ["do", "schedule", "delegate", "eliminate"]
    quadrant_from_flags = events.quadrant_for(
        events.is_urgent("q"), events.is_important("q")
    )
    assert evaluate(spark, quadrant_from_flags, "q string", quadrants) == quadrants
    subtitles = evaluate(spark, events.quadrant_subtitle("q"), "q string", quadrants)
    assert subtitles == ["Urgent · Important", "Important", "Urgent", "Neither"]


def parse_strict_json(candidate):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return True, json.loads(candidate, parse_constant=reject_constant)
    except ValueError:
        return False, None


def make_corrupted_documents() -> list[str]:
    """Generate JSON edge cases and random mutations of one synthetic document."""
    original = '{"a": "x\\n", "b": {"c": "y", "d": [1, -2.5e3, null, true]}}'
    texts = ["", " ", "1", "null", "1,2", "NaN", "{'a': 'x'}", f"[{original}]"]
    texts += [
        original + suffix
        for suffix in ("", " ", "x", ",", "]", "}", original, ',{"a":"x"}]')
    ]
    rng = random.Random(3)
    for _ in range(2000):
        position = rng.randrange(len(original))
        inserted = rng.choice([*"{}[]\",:\\'0e.-\t", ""])
        texts.append(
            original[:position] + inserted + original[position + rng.randrange(3) :]
        )
    return texts


def test_is_valid_json_matches_strict_parser(spark):
    texts = make_corrupted_documents()
    results = evaluate(spark, json_text.is_valid_json("t"), "t string", texts)
    assert [
        t for t, is_valid in zip(texts, results) if is_valid != parse_strict_json(t)[0]
    ] == []


def test_json_fields_requires_a_single_top_level_object(spark):
    texts = make_corrupted_documents()
    fields = json_text.json_fields("t", "a string, b struct<c string>")
    for candidate, actual in zip(texts, evaluate(spark, fields, "t string", texts)):
        parsed = parse_strict_json(candidate)[1]
        assert actual == (
            parsed.get("a") if isinstance(parsed, dict) else None
        ), candidate


def test_compact_json_uses_minimal_escaping(spark):
    edge_cases = ["".join(map(chr, range(0x80))), "\\u001F\\\x1f", "é 🍅", None]
    expected = [
        json.dumps(
            {"t": value} if value else {}, separators=(",", ":"), ensure_ascii=False
        )
        for value in edge_cases
    ]
    assert (
        evaluate(spark, json_text.compact_json(F.struct("t")), "t string", edge_cases)
        == expected
    )
