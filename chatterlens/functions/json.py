"""Typed access to loose JSON held as Variant.

Exported JSON is dynamic: keys vary in case, values vary in type, and
members may be missing or JSON null.  These helpers keep that distinction
explicit: a missing member is SQL NULL, a JSON null is a Variant null, and
type tests use the Variant's own type instead of trying casts.

A text counts as JSON only if all of it is one value.  Numbers that a Variant
would spell otherwise (``1.50``, ``1e3``, more than 38 digits) are held as marked
strings, so that their text survives; the helpers treat them as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Opens a string that stands for a number.
_MARK = "\0#"
_MARKED_IN_JSON = r'"\\u0000#([^"]*)"'
# A member or element that begins like a number whose spelling a Variant changes (times of day don't count).
_RESPELLED = r'[:\[,](?<!\d:)\s*+(?:-?\d++[.eE]|-?\d{39}|-0)'
# What comes before a number (strings are skipped whole), then the number.
_NEXT_NUMBER = (r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+(?:[,\]}]|\z))')


def with_exact_numbers(text: Column) -> Column:
    """JSON text with its numbers as marked strings, if a Variant would respell one of them."""
    return F.when(text.rlike(_RESPELLED), F.regexp_replace(text, _NEXT_NUMBER, r'$1"\\u0000#$2"')).otherwise(text)


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` mentions it.

    This also keeps expressions small where the optimizer copies them into filters.
    """
    return F.transform(F.array(value), use)[0]


def parse_as(text: Column, kind: str, open_seal: str = "", close_seal: str = "") -> Column:
    """The whole text as ``kind``; NULL unless all of it is one valid JSON value of that kind.

    Spark's parsers ignore what follows a value.  So the value is read as the first of
    two list elements; the second is a number made from the text, between ``open_seal``
    and ``close_seal`` to be of the same kind.  Text after the value spoils the list.
    """
    seal = F.xxhash64(text).cast("string")
    sealed = F.concat(with_exact_numbers(F.concat(F.lit("["), text)), F.lit("," + open_seal), seal, F.lit(close_seal + "]"))
    last = F.concat(F.lit(open_seal), seal, F.lit(close_seal))
    return once(F.from_json(sealed, f"array<{kind}>", STRICT), lambda values: F.when(
        (F.size(values) == 2) & (F.to_json(values[1]) == last), values[0]))


def parse(text: Column) -> Column:
    """Variant of a JSON text; NULL when the text is not valid JSON."""
    return parse_as(text, "variant")


def parse_list(text: Column) -> Column:
    """The elements of a JSON array, each a Variant; NULL for anything else.

    They are parsed one by one, as a Variant holds 128 MiB at most and whole files can be larger.
    """
    return parse_as(text, "array<variant>", "[", "]")


def path_of(key: str) -> str:
    """Variant path of one object member, quoted when needed."""
    if key.isidentifier():
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"


def member(v: Column, key: str) -> Column:
    """The member as Variant: NULL when missing, Variant null for JSON null."""
    return F.variant_get(v, path_of(key), "variant")


def present(v: Column) -> Column:
    """The value exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def non_null(v: Column) -> Column:
    """The value, with JSON null turned into SQL NULL."""
    return once(v, lambda v: F.when(present(v), v))


# Variant type names (leading word of schema_of_variant) to JSON kinds.
_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object",
          "ARRAY": "array", "BIGINT": "number", "INT": "number", "SMALLINT": "number",
          "TINYINT": "number", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number"}


def type_name(v: Column) -> Column:
    """'string', 'number', 'boolean', 'object', 'array', 'null' or NULL if missing.

    The value is referenced once, so the expression stays small when the
    optimizer inlines it into pushed-down filters.
    """
    kinds = F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])

    def kind(v: Column) -> Column:
        word = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
        return F.when((word == "STRING") & _is_marked(v), "number").otherwise(F.try_element_at(kinds, word))

    return once(v, kind)


def _is_marked(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string").startswith(_MARK)


def string_or_null(v: Column) -> Column:
    """The value if it is a JSON string, else NULL."""
    return once(v, lambda v: F.when((F.schema_of_variant(v) == "STRING") & ~_is_marked(v), F.try_variant_get(v, "$", "string")))


def to_text(v: Column) -> Column:
    """The value's JSON text, numbers as they were written."""
    return F.regexp_replace(F.to_json(v), _MARKED_IN_JSON, "$1")


def as_text(v: Column) -> Column:
    """A string as is; any other value as its JSON text (numbers as written); JSON null gives NULL."""

    def text(v: Column) -> Column:
        plain = F.try_variant_get(v, "$", "string")
        return F.when(plain.startswith(_MARK), F.substring(plain, len(_MARK) + 1, 1 << 30)).when(
            F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)"), to_text(v)).otherwise(plain)

    return once(v, text)


def first_present(v: Column, keys) -> Column:
    """The first of ``keys`` that is present and not JSON null."""
    return F.coalesce(*[non_null(member(v, k)) for k in keys])


def as_array(v: Column) -> Column:
    """array<variant> when the value is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """map<string, variant> when the value is a JSON object, else NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")
