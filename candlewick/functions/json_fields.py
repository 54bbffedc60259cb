"""Column expressions that read typed fields out of JSON text.

The text is parsed once per row into a VARIANT; each field is then looked up in
the binary value and its JSON type checked, so that a quoted number and a bare
number can be told apart (the cleaning rules accept some forms and not others).
Everything stays inside Spark's generated code: no Python runs per row.
The session must allow duplicate keys (``candlewick.session.configure``), in
which case the last value of a repeated key wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch-millisecond bounds of the years 1 to 9999 (UTC), the range a timestamp holds.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

# Texts accepted as numbers inside JSON strings.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# More decimal places than decimal(38,18) holds, other than zeros.
TOO_FINE = r"\.[0-9]{18}0*[1-9]"
PLAIN_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DIGITS_WITH_FRACTION = r"^[0-9]+(\.[0-9]*)?$"
# A message as JSON encoders write it by default: its three fields in order, without blanks or
# escapes, and numbers short enough to read alike as text and as JSON. ``-0.0`` would not.
COMPACT_MESSAGE = (
    r'^\{"symbol":"[^"\\\x00-\x1f]{0,1000}","price":(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,15})?,'
    r'"eventTime":(?:0|[1-9][0-9]{0,14})\}\z'
)
# Characters JSON allows around values.
JSON_BLANKS = " \t\r\n"


def _end_mark(text: Column) -> Column:
    """Stands behind a text while it is parsed, to tell whether the text ended where its value did.

    It is a hash of the text, so no text can hold its own mark.
    """
    return F.concat(F.lit("end"), F.xxhash64(text).cast("string"))


def parse(text: Column) -> Column:
    """JSON text to a VARIANT for the functions below; NULL when the text is not valid JSON.

    Spark's parser stops after the first value and ignores what follows. So the text
    is parsed as the first item of an array whose second item is a mark: text after
    the value then either breaks the array or moves the mark.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), _end_mark(text), F.lit('"]')))


def is_json(text: Column, parsed: Column) -> Column:
    """True when all of ``text`` is one valid JSON value."""
    ended = F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(_end_mark(text))
    return parsed.isNotNull() & ended & F.variant_get(parsed, "$[2]", "variant").isNull()


def is_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is valid JSON whose top-level value is an object.

    Valid JSON is an object exactly when its first non-blank character is ``{``.
    """
    return is_json(text, parsed) & (F.substring(F.ltrim(text, F.lit(JSON_BLANKS)), 1, 1) == F.lit("{"))


def is_compact_message(text: Column) -> Column:
    """True for a message whose fields :func:`compact_fields` can read."""
    return F.coalesce(F.regexp_like(text, F.lit(COMPACT_MESSAGE)), F.lit(False))


def compact_fields(text: Column) -> dict[str, Column]:
    """``symbol``, ``price`` and ``event_time`` of a compact message, cut out of its text.

    This takes a small part of the time that parsing does, with the same result.
    """
    return {
        "symbol": F.substring_index(F.substring_index(text, '"', 4), '"', -1),
        "price": F.substring_index(F.substring_index(text, ":", -2), ",", 1).try_cast("double"),
        "event_time": F.rtrim(F.substring_index(text, ":", -1), F.lit("}")).try_cast("bigint"),
    }


def field(parsed: Column, name: str) -> Column:
    """The top-level field ``name`` as a VARIANT (NULL when absent)."""
    return F.variant_get(parsed, f"$[0].{name}", "variant")


def json_type(value: Column) -> Column:
    """Type name of a VARIANT scalar: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID..."""
    return F.schema_of_variant(value)


def as_text(parsed: Column, name: str) -> Column:
    """The field's text: a string's content, a number's digits; NULL if absent or JSON null."""
    return F.try_variant_get(parsed, f"$[0].{name}", "string")


def string_content(value: Column, type_name: Column) -> Column:
    """The content of a VARIANT that is a JSON string; NULL for any other type."""
    return F.when(type_name == "STRING", F.try_variant_get(value, "$", "string"))


def _is_numeric(type_name: Column) -> Column:
    return type_name.isin("BIGINT", "DOUBLE") | type_name.startswith("DECIMAL")


def message_symbol(value: Column, type_name: Column) -> Column:
    """A JSON string kept exactly, or a JSON number as its text; otherwise NULL."""
    return F.when((type_name == "STRING") | _is_numeric(type_name), F.try_variant_get(value, "$", "string"))


def message_price(value: Column, type_name: Column, text: Column) -> Column:
    """A JSON number, or a string holding a decimal number or NaN, as double.

    ``text`` is the value's :func:`string_content`.
    """
    return F.when(_is_numeric(type_name), F.try_variant_get(value, "$", "double")).when(
        F.regexp_like(text, F.lit(DECIMAL_TEXT)) | (text == "NaN"), text.try_cast("double"))


def message_event_time(value: Column, type_name: Column, text: Column) -> Column:
    """A JSON integer, or a string of digits with its fraction cut off, as bigint.

    A bare number with a fraction or exponent is not accepted. ``text`` is the value's
    :func:`string_content`.
    """
    return F.when(type_name == "BIGINT", F.try_variant_get(value, "$", "bigint")).when(
        F.regexp_like(text, F.lit(DIGITS_WITH_FRACTION)), F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("bigint"))


def in_timestamp_range(epoch_ms: Column) -> Column:
    return epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def quote_symbol(parsed: Column) -> Column:
    """The body's symbol when it is a JSON string; NULL otherwise."""
    t = json_type(field(parsed, "symbol"))
    return F.when(t == "STRING", as_text(parsed, "symbol"))


def quote_price(parsed: Column) -> Column:
    """The body's price when it is a JSON string holding a decimal that decimal(38,18) holds exactly."""
    t = json_type(field(parsed, "price"))
    text = as_text(parsed, "price")
    return F.when(
        (t == "STRING") & F.regexp_like(text, F.lit(PLAIN_DECIMAL_TEXT)) & ~F.regexp_like(text, F.lit(TOO_FINE)),
        text.try_cast("decimal(38,18)"),
    )
