"""Matching, quoting and labelling text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from focuslake.functions.columns import ColumnOrName, as_column, is_true


def matches_pattern(text: ColumnOrName, shape: str) -> Column:
    """Whether the whole text matches; false for null. Unlike ``$``, a final line feed fails."""
    return is_true(F.rlike(text, F.lit(rf"\A(?:{shape})\z")))


def is_one_of(text: ColumnOrName, values: tuple[str, ...]) -> Column:
    """Whether the text is exactly one of the values; false for null."""
    return is_true(as_column(text).isin(*values))


def parse_int(text: ColumnOrName) -> Column:
    """A 32-bit integer written in plain digits, else null."""
    return F.when(matches_pattern(text, "-?[0-9]+"), as_column(text).try_cast("int"))


def parse_boolean(text: ColumnOrName) -> Column:
    """Exactly ``true`` or ``false``, else null."""
    text = as_column(text)
    return F.when(text == "true", True).when(text == "false", False)


def csv_cell(text: ColumnOrName) -> Column:
    """The text as a CSV cell: empty for null, quoted if it holds a quote, comma or line feed."""
    text = F.coalesce(text, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\n]'), quoted).otherwise(text)


def duration_label(minutes: ColumnOrName) -> Column:
    """Whole minutes as ``25m``, ``1h`` or ``1h 15m``; null unless they are positive."""
    minutes = as_column(minutes)
    hours, rest = F.floor(minutes / 60), minutes % 60
    label = F.concat_ws(
        " ",
        F.when(hours > 0, F.concat(hours, F.lit("h"))),
        F.when(rest > 0, F.concat(rest, F.lit("m"))),
    )
    return F.when(minutes > 0, label)


def deterministic_uuid(kind: str, *parts: ColumnOrName) -> Column:
    """A uuid that depends only on ``kind`` and ``parts``.

    A random id would change whenever a lost task is recomputed, and tables written from the
    same plan would then disagree about it.
    """
    name = F.concat_ws(
        "|", F.lit(kind), *(as_column(part).cast("string") for part in parts)
    )
    return F.regexp_replace(
        F.sha2(name, 256), "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
