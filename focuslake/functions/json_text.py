"""Strict JSON parsing and serialization.

Spark's JSON functions stop after the first value and ignore trailing content. To require exactly
one value, these parsers wrap the input as ``[text, marker]`` and check that the marker is the
second and last element. The marker is a hash of the input, so the input cannot spoof it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from focuslake.functions.columns import ColumnOrName, is_true

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _marker(text: ColumnOrName) -> Column:
    return F.xxhash64(text).cast("string")


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether the string is exactly one standard JSON value."""
    wrapped = F.concat(F.lit("["), text, F.lit(","), _marker(text), F.lit("]"))
    trailing_elements = F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return is_true(trailing_elements == F.array(_marker(text)))


def json_fields(text: ColumnOrName, schema: str) -> Column:
    """Generator: parse a JSON object into one row of ``schema``; all null for any other input.

    A ``string`` field returns any JSON value as text. A ``variant`` preserves the JSON type and
    distinguishes a JSON null from a missing key. Other types return null on a type mismatch. The
    first field must be a ``string``, as it also holds the marker.

    Filters are not pushed down through a generator, so the text is parsed once no matter how many
    rules reference its fields.
    """
    first_field = schema.split()[0]
    wrapped = F.concat(
        F.lit('{"values":['),
        text,
        F.lit(f',{{"{first_field}":"'),
        _marker(text),
        F.lit('"}]}'),
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "suspect"}
    parsed = F.from_json(
        wrapped, f"values array<struct<{schema}>>, suspect string", options
    )

    def unwrap(wrapper: Column) -> Column:
        values = wrapper["values"]
        has_marker = (F.size(values) == 2) & (
            F.get(values, 1)[first_field] == _marker(text)
        )
        # Spark continues parsing after a type mismatch, but also after some syntax errors.
        is_well_formed = wrapper["suspect"].isNull() | is_valid_json(text)
        return F.when(has_marker & is_well_formed, F.get(values, 0))

    return F.inline(F.transform(F.array(parsed), unwrap))


def json_whole_number(value: ColumnOrName) -> Column:
    """Extract a variant as a double if it is an integer-valued JSON number, else null.

    A variant stores up to 38 digits exactly, so its JSON text keeps fractions a double would lose.
    """
    number = F.try_variant_get(value, "$", "double")
    has_no_decimals = F.to_json(value).rlike(r"^-?[0-9]+(\.0*|\.[0-9]+E.*)?$")
    return F.when(has_no_decimals & (number % 1 == 0), number)


def json_scalar(value: Column) -> Column:
    """Extract a variant as a string if it is a JSON string, number or boolean, else null."""
    return F.when(
        ~F.to_json(value).rlike(r"^[\[{]"), F.try_variant_get(value, "$", "string")
    )


def json_string(value: ColumnOrName) -> Column:
    """Extract a variant's value if it is a JSON string, else null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def json_with_nulls(value: ColumnOrName) -> Column:
    """Serialize a struct to JSON, writing null fields as JSON null."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def json_without_nulls(value: ColumnOrName) -> Column:
    """Serialize a struct to JSON, omitting null fields at every nesting level."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def compact_json(value: ColumnOrName) -> Column:
    """Serialize a struct to JSON without null fields, with browser-style lowercase hex escapes."""
    text = json_without_nulls(value)
    tokens = F.regexp_extract_all(text, F.lit(r"\\u[0-9A-F]{4}|\\.|[^\\]+"), 0)
    normalized_tokens = F.transform(
        tokens,
        lambda token: F.when(token.startswith("\\u"), F.lower(token)).otherwise(token),
    )
    return F.when(text.contains("\\u"), F.array_join(normalized_tokens, "")).otherwise(
        text
    )
