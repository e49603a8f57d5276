"""Strict JSON decoding and compact JSON encoding of topic values, as columns.

A value decodes only when it is exactly one JSON document (whitespace around it
allowed) holding every field of the record with the right type:

* ``string``: a JSON string;
* ``double``: a JSON number, a JSON string holding a number, or ``null`` (NaN);
* ``int``: a whole number within 32-bit range, written as a number (``25``,
  ``25.0``) or as a string holding one (``"25"``), but not ``25.5`` or ``null``;
* ``array<string>``: a JSON array whose elements are all JSON strings.

Extra fields are ignored. Anything else is undecodable and the whole record is
null, never partly filled. Everything runs as built-in Spark expressions, so the
decoder stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The number syntax of JSON (RFC 8259), used for numbers written inside strings.
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Appended inside a wrapping array so that text after the first document is
# caught: the parser must read the whole value and then this exact element.
_SENTINEL = "\u001fend\u001f"
_SENTINEL_JSON = "\\u001fend\\u001f"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1

# JSON types by the name of the variant's type; all others are numbers.
_JSON_TYPES = ["STRING", "string", "BOOLEAN", "boolean", "VOID", "null", "ARRAY", "array", "OBJECT", "object"]

_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap_document(text: Column | str) -> Column:
    """First step of parsing: the text inside a two-element JSON array with a sentinel."""
    return F.try_parse_json(
        F.concat(F.lit("["), _as_column(text), F.lit(f',"{_SENTINEL_JSON}"]'))
    )


def is_whole_document(wrapped: Column) -> Column:
    """Whether the wrapping array holds exactly the document and the sentinel."""
    # Reading single elements avoids copying the whole array out of the variant.
    return F.coalesce(
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull(),
        F.lit(False),
    )


def unwrap_document(wrapped: Column) -> Column:
    """Second step: the document, when the array holds exactly it and the sentinel."""
    return F.when(is_whole_document(wrapped), F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_document(text: Column | str) -> Column:
    """Parse text holding exactly one JSON document into a VARIANT, else null.

    Spark's parser stops after the first document and ignores what follows;
    wrapping the text as ``[text,"<sentinel>"]`` makes trailing text either a
    parse error or a third element, both rejected.
    """
    return unwrap_document(wrap_document(text))


def variant_type(v: Column) -> Column:
    """The JSON type name of a variant (STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID...)."""
    return F.schema_of_variant(v)


def _is_number_type(t: Column) -> Column:
    cond = F.lit(False)
    for p in _NUMERIC_PREFIXES:
        cond = cond | t.startswith(p)
    return cond


def _double_value(v: Column, t: Column) -> tuple[Column, Column]:
    """(ok, value) for a double field: number, numeric string, or null -> NaN."""
    s = F.try_variant_get(v, "$", "string")
    is_num = _is_number_type(t)
    is_numeric_string = (t == "STRING") & s.rlike(JSON_NUMBER)
    is_null = t == "VOID"
    ok = F.coalesce(is_num | is_numeric_string | is_null, F.lit(False))
    value = (
        F.when(is_null, F.lit(float("nan")))
        .when(is_num, F.try_variant_get(v, "$", "double"))
        .when(is_numeric_string, s.try_cast("double"))
    )
    return ok, value


def _int_value(v: Column, t: Column) -> tuple[Column, Column]:
    """(ok, value) for an int field: a whole number in 32-bit range, number or string."""
    s = F.try_variant_get(v, "$", "string")
    is_num = _is_number_type(t)
    is_numeric_string = (t == "STRING") & s.rlike(JSON_NUMBER)
    d = F.when(is_num, F.try_variant_get(v, "$", "double")).when(
        is_numeric_string, s.try_cast("double")
    )
    whole = (d == F.floor(d)) & (d >= F.lit(_INT_MIN)) & (d <= F.lit(_INT_MAX))
    ok = F.coalesce((is_num | is_numeric_string) & whole, F.lit(False))
    return ok, F.when(ok, d.cast("int"))


def _string_value(v: Column, t: Column) -> tuple[Column, Column]:
    ok = F.coalesce(t == "STRING", F.lit(False))
    return ok, F.when(ok, F.try_variant_get(v, "$", "string"))


def _string_array_value(v: Column, t: Column) -> tuple[Column, Column]:
    arr = F.try_variant_get(v, "$", "array<string>")
    # No null elements: ascending sort puts nulls first. (Built-ins only, so the
    # check stays inside generated code; lambdas would not.)
    ok = F.coalesce(
        ((t == "ARRAY<STRING>") & F.get(F.sort_array(arr), 0).isNotNull())
        | ((t == "ARRAY<VOID>") & (F.array_size(arr) == 0)),
        F.lit(False),
    )
    return ok, F.when(ok, arr)


_FIELD_READERS = {
    "string": _string_value,
    "double": _double_value,
    "int": _int_value,
    "array<string>": _string_array_value,
}


def field_variant(doc: Column, name: str, prefix: str = "$") -> Column:
    """The variant of field ``name`` of a parsed object (null when absent).

    ``prefix`` is the path of the object inside ``doc``; ``"$[0]"`` reads a field
    of the document inside a wrapping array without copying the document out.
    """
    return F.try_variant_get(doc, f"{prefix}.{name}", "variant")


def field_check(sub: Column, t: Column, kind: str) -> tuple[Column, Column]:
    """(ok, value) of one field from its variant ``sub`` and JSON type name ``t``."""
    ok, value = _FIELD_READERS[kind](sub, t)
    return F.coalesce(sub.isNotNull(), F.lit(False)) & ok, value


def record_from_checks(oks: Sequence[Column], values: Sequence[Column], fields: Sequence[tuple[str, str]]) -> Column:
    """The struct of ``values`` when every field check in ``oks`` passed, else null."""
    valid = F.lit(True)
    for ok in oks:
        valid = valid & ok
    return F.when(valid, F.struct(*[v.alias(n) for v, (n, _) in zip(values, fields)]))


def record_from_fields(
    doc_type: Column | None, parts: Sequence[tuple[Column, Column]], fields: Sequence[tuple[str, str]]
) -> Column:
    """A struct of ``fields`` from the document's type and each field's (variant, type).

    The struct is null unless the document is an object holding every field
    with a valid value. ``doc_type`` may be null: a field lookup on anything
    but an object finds nothing, so the field checks alone reject non-objects.
    """
    valid = F.lit(True) if doc_type is None else F.coalesce(doc_type.startswith("OBJECT"), F.lit(False))
    values = []
    for (name, kind), (sub, t) in zip(fields, parts):
        ok, value = _FIELD_READERS[kind](sub, t)
        valid = valid & F.coalesce(sub.isNotNull(), F.lit(False)) & ok
        values.append(value.alias(name))
    return F.when(valid, F.struct(*values))


def record_from_document(doc: Column, fields: Sequence[tuple[str, str]]) -> Column:
    """A struct of ``fields`` ((name, type) pairs) read from a parsed document, or null."""
    parts = []
    for name, _ in fields:
        sub = field_variant(doc, name)
        parts.append((sub, variant_type(sub)))
    return record_from_fields(None, parts, fields)


def string_from_document(doc: Column) -> Column:
    """The content of a parsed document that is a JSON string, else null."""
    return F.when(variant_type(doc) == "STRING", F.try_variant_get(doc, "$", "string"))


def with_object_fields(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add the top-level fields of the JSON object in column ``text``, whatever its record type.

    ``out`` is an array of (``name``, ``value`` as VARIANT, ``type``), with the type one of
    string, number, boolean, null, array and object. If a name repeats, its last value counts.
    It is null unless the text is exactly one JSON object, white space around it allowed, and
    also if an object further inside repeats a name.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    document = F.concat(F.lit("["), F.col(text), F.lit(f',{{"{_SENTINEL_JSON}":0}}]'))
    parsed = df.withColumn(out, F.from_json(document, "array<map<string,variant>>", strict))
    whole = (F.size(out) == 2) & F.map_contains_key(F.get(out, F.lit(1)), F.lit(_SENTINEL))
    entries = parsed.withColumn(out, F.when(whole, F.map_entries(F.get(out, F.lit(0)))))
    repeated = F.size(F.array_distinct(f"{out}.key")) < F.size(out)
    last = lambda e, i: ~F.array_contains(F.slice(F.col(f"{out}.key"), i + 2, F.size(out)), e.key)
    entries = entries.withColumn(out, F.when(repeated, F.filter(out, last)).otherwise(F.col(out)))

    def field(e: Column) -> Column:
        # The type's name without its parameters; numbers have many types.
        kind = F.try_element_at(F.create_map(*map(F.lit, _JSON_TYPES)), F.substring_index(variant_type(e.value), "<", 1))
        return F.struct(e.key.alias("name"), e.value.alias("value"), F.coalesce(kind, F.lit("number")).alias("type"))

    fields = entries.withColumn(out, F.transform(out, field))
    # The one-row generator keeps later filters on the fields from repeating the parse.
    return fields.select(*[c for c in fields.columns if c != out], F.inline(F.array(F.struct(out))))


def decode_record(text: Column | str, fields: Sequence[tuple[str, str]]) -> Column:
    """Decode text holding one JSON object into a struct of ``fields``, or null."""
    return record_from_document(parse_document(text), fields)


def decode_json_string(text: Column | str) -> Column:
    """The content of a value that is one JSON string document, else null."""
    return string_from_document(parse_document(text))


def encode_record(fields: Sequence[tuple[str, Column]], doubles: Sequence[str] = ()) -> Column:
    """Compact JSON text of an object with the given (name, column) fields, in order.

    Null fields are written as ``null`` rather than left out; NaN doubles are
    written as ``null``, the JSON spelling that decodes back to NaN. JSON has no
    infinity, so in the fields named in ``doubles`` it is written as ``1e999``, which
    reads back as infinity.
    """
    cols = []
    for name, c in fields:
        cols.append(c.alias(name))
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    for name in doubles:
        # Inside a string value the quotes would be escaped, so only the field itself matches.
        text = F.regexp_replace(text, f'(?<=[{{,])"{name}":"(-?)Infinity"', f'"{name}":$11e999')
    return text


def nan_as_null(c: Column) -> Column:
    """A double column with NaN replaced by null, for JSON output."""
    return F.when(~F.isnan(c), c)
