"""JSON column functions: strict object test, typed field decoding, encoding.

All of them are JVM-side expressions (Jackson through ``from_json``), so they
stay inside whole-stage code generation and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser options that turn off Jackson's lenient extensions, so only standard
# JSON is accepted (no single quotes, NaN, comments or leading zeros).
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# An integer written as ASCII digits with an optional leading minus, whole string.
INTEGER_TEXT = r"\A-?[0-9]+\z"


def utf8_text(value: Column) -> Column:
    """Binary to text; null when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


_WS = "[ \\t\\n\\r]*+"
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SCALAR = f"(?:{_STRING}|{_NUMBER}|true|false|null)"
_MEMBER = f"{_STRING}{_WS}:{_WS}{_SCALAR}"

# A JSON object whose values are all scalars, as a whole string. Written with
# possessive quantifiers only, so matching is linear and never recurses deeply.
FLAT_OBJECT = f"\\A{_WS}\\{{{_WS}(?:{_MEMBER}{_WS}(?:,{_WS}{_MEMBER}{_WS})*+)?+\\}}{_WS}\\z"


def is_json_object(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON object and nothing else.

    Flat objects are recognised by one linear regular expression. Anything
    else goes through Jackson, which stops after the first value, so trailing
    content is caught by two wrapped parses: inside ``[...]`` the text must be
    exactly one element, and inside ``{"v": ...}`` it must close cleanly.
    """
    one_value = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")),
                                   "array<string>", STRICT_JSON)) == 1
    closed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")),
                         "v string", STRICT_JSON)["v"].isNotNull()
    is_object = F.json_object_keys(text).isNotNull()
    strict = F.coalesce(one_value & closed & is_object, F.lit(False))
    return (F.when(text.isNull(), F.lit(False))
            .when(text.rlike(FLAT_OBJECT), F.lit(True))
            .otherwise(strict))


def has_repeated_field(text: Column) -> Column:
    """True when a top-level field name occurs more than once."""
    keys = F.json_object_keys(text)
    return F.size(keys) != F.size(F.array_distinct(keys))


def parse_fields(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct; a repeated field keeps its last value."""
    return F.from_json(text, schema, STRICT_JSON)


def json_string(field: Column) -> Column:
    """Value of a variant-typed field when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING",
                  F.variant_get(field, "$", "string"))


def json_integer(field_text: Column, type_name: str) -> Column:
    """Integer from a JSON integer or a string of ASCII digits; null otherwise.

    ``field_text`` is the field parsed as a string: Spark renders a JSON number
    as its text, so quoted and unquoted integers both arrive as digits, while
    fractions, exponents, booleans, spaces and empty strings fail the pattern.
    Values that overflow ``type_name`` become null.
    """
    return F.when(field_text.rlike(INTEGER_TEXT), field_text.try_cast(type_name))


def _decoded_key(raw: Column) -> Column:
    """Content of a JSON string literal; escapes are decoded by Jackson."""
    quoted = F.get(F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<string>"), 0)
    return F.when(raw.contains("\\"), quoted).otherwise(F.substring(raw, 2, F.length(raw) - 2))


_PAIR = f"({_STRING}){_WS}:{_WS}({_SCALAR})"


def _number_texts(text: Column) -> Column:
    """Field name -> number text exactly as written, for the numeric fields of
    a flat object (empty map for any other text)."""
    keys = F.regexp_extract_all(text, F.lit(_PAIR), 1)
    values = F.regexp_extract_all(text, F.lit(_PAIR), 2)
    pairs = F.arrays_zip(F.transform(keys, _decoded_key).alias("k"), values.alias("v"))
    numeric = F.filter(pairs, lambda p: p["v"].rlike(f"\\A{_NUMBER}\\z"))
    as_map = F.map_from_entries(numeric)
    return F.when(text.rlike(FLAT_OBJECT), as_map).otherwise(F.create_map().cast("map<string,string>"))


def json_to_map(text: Column) -> Column:
    """Top-level fields of a JSON object as a string map.

    Strings give their content, numbers their text as written, booleans
    ``true``/``false``, nested values their compact JSON and JSON null a null
    value. Null unless ``text`` is one JSON object without repeated field
    names. Jackson builds the map; for flat objects the numbers' original text
    (which Jackson would normalise, e.g. ``1.50`` to ``1.5``) is laid over it.
    """
    ok = is_json_object(text) & ~has_repeated_field(text)
    parsed = F.from_json(text, "map<string,string>", STRICT_JSON)
    # The maps are put in an array first, so that they are made once for each
    # record and not again for each of its fields.
    exact = F.transform(F.array(F.struct(parsed.alias("parsed"), _number_texts(text).alias("numbers"))),
                        lambda m: F.transform_values(m["parsed"], lambda k, v: F.coalesce(F.element_at(m["numbers"], k), v)))
    return F.when(ok, F.get(exact, 0))


# Characters that the JSON encoder writes as \\u escapes even though they are
# printable: HTML-sensitive characters and the two Unicode line separators.
HTML_UNSAFE = ("<", ">", "&", "=", "'", "\u2028", "\u2029")

# Short escapes of the JSON encoder; backslash comes first so that later
# escapes are not escaped again.
SHORT_ESCAPES = (("\\", "\\\\"), ('"', '\\"'), ("\t", "\\t"), ("\b", "\\b"),
                 ("\n", "\\n"), ("\r", "\\r"), ("\f", "\\f"))

# Control characters without a short escape.
OTHER_CONTROLS = tuple(chr(c) for c in range(0x20) if chr(c) not in "\t\b\n\r\f")

# Any character that needs escaping at all.
NEEDS_ESCAPE = "[\\x00-\\x1f\"\\\\<>&='\\x{2028}\\x{2029}]"


def json_quote(text: Column) -> Column:
    """Quote a string as a JSON string literal with HTML-safe escaping.

    Backslash and quote get a backslash; tab, backspace, newline, carriage
    return and form feed their short escapes; every other control character,
    the HTML-sensitive characters and U+2028/U+2029 become ``\\uXXXX`` with
    lower-case hex; everything else is written as is. Null stays null.
    """
    out = text
    for raw, esc in SHORT_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(esc))
    for ch in OTHER_CONTROLS + HTML_UNSAFE:
        out = F.replace(out, F.lit(ch), F.lit("\\u%04x" % ord(ch)))
    body = F.when(text.rlike(NEEDS_ESCAPE), out).otherwise(text)
    return F.concat(F.lit('"'), body, F.lit('"'))


def encode_reading_json(name: Column, age: Column, temp: Column, ct: Column) -> Column:
    """``{"name":..,"age":..,"temp":..,"ct":".."}`` without spaces, nulls kept.

    age and temp are JSON integers; ct, a long, is written as a JSON string of
    its decimal digits.
    """
    def num(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))

    return F.concat(
        F.lit('{"name":'), F.coalesce(json_quote(name), F.lit("null")),
        F.lit(',"age":'), num(age),
        F.lit(',"temp":'), num(temp),
        F.lit(',"ct":'), F.coalesce(json_quote(ct.cast("string")), F.lit("null")),
        F.lit("}"),
    )
