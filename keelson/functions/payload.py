"""Column expressions that read provider JSON payloads.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.  A payload is first parsed once into a VARIANT holding the
JSON object (``json_object``); the typed readers below take that variant and
a JSON path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a landed line (the characters Python's
# str.strip removes): ASCII space, tab, LF, VT, FF, CR, the file, group,
# record and unit separators U+001C-U+001F, NEL U+0085, no-break space
# U+00A0, U+1680, U+2000-U+200A, line and paragraph separators U+2028 and
# U+2029, U+202F, U+205F and ideographic space U+3000.
WHITESPACE = "".join(
    chr(c)
    for c in [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# A plain or exponent decimal as written in JSON or inside a JSON string.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO-8601 date and time, optional fraction, optional 'Z' or +hh:mm offset.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"

# Flag spellings, compared after trimming spaces and lower-casing.
TRUE_WORDS = ["t", "true", "y", "yes", "on", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "off", "0"]

AMOUNT_TYPE = "decimal(18,4)"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE``)."""
    return F.btrim(col, F.lit(WHITESPACE))


def json_object(text: Column) -> Column:
    """Parse text holding exactly one JSON object; NULL otherwise.

    ``try_parse_json`` alone ignores text after the first value.  The text is
    therefore parsed as the first element of an array whose second is the text's
    own hash: only when the object ends where the text ends does the hash come
    second.  The filter over one element parses each text once.
    """
    mark = F.xxhash64(text)
    parsed = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))
    whole = F.filter(parsed, lambda both: F.try_variant_get(both, "$[1]", "long") == mark)
    return F.when(text.startswith("{"), F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant"))


def _sub(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def text(doc: Column, path: str) -> Column:
    """The value at path as text: strings as written, other values as JSON.

    NULL when the path is missing or holds JSON null.
    """
    return F.try_variant_get(doc, path, "string")


def present(doc: Column, path: str) -> Column:
    """The path exists and does not hold JSON null."""
    return text(doc, path).isNotNull()


def username(doc: Column, path: str) -> Column:
    """A username trimmed of spaces and lower-cased."""
    return F.lower(F.trim(text(doc, path)))


def decimal_of_text(value: Column) -> Column:
    """decimal(18,4) of a plain or exponent decimal, rounded half away from zero."""
    return F.when(value.rlike(DECIMAL_TEXT), value.try_cast(AMOUNT_TYPE))


def amount(doc: Column, path: str) -> Column:
    """A JSON number or numeric string as decimal(18,4); anything else NULL."""
    return decimal_of_text(text(doc, path))


def bad_amount(doc: Column, path: str) -> Column:
    """Present, not null, not '' and still not a decimal(18,4)."""
    value = text(doc, path)
    return F.coalesce(value != "", F.lit(False)) & decimal_of_text(value).isNull()


def timestamp_of_text(value: Column) -> Column:
    """A full ISO-8601 date and time as a timestamp; no offset means UTC, the session's time zone."""
    return F.when(value.rlike(TIMESTAMP_TEXT), value.try_cast("timestamp"))


def timestamp(doc: Column, path: str) -> Column:
    return timestamp_of_text(text(doc, path))


def flag(doc: Column, path: str) -> Column:
    """A JSON boolean, or a yes/no style string; anything else NULL."""
    kind = F.schema_of_variant(_sub(doc, path))
    word = F.lower(F.trim(F.try_variant_get(doc, path, "string")))
    return (
        F.when(kind == "BOOLEAN", F.try_variant_get(doc, path, "boolean"))
        .when((kind == "STRING") & word.isin(TRUE_WORDS), F.lit(True))
        .when((kind == "STRING") & word.isin(FALSE_WORDS), F.lit(False))
    )


def blank_id(doc: Column, path: str) -> Column:
    """The id at path is missing, JSON null or empty after trimming."""
    return F.coalesce(strip_ws(text(doc, path)), F.lit("")) == ""
