"""Column functions over feed message payloads.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline import schemas

# JSON white space that may surround a payload.
JSON_SPACES = " \t\n\r"
_JSON_SPACE = r"[ \t\n\r]*"

# Read JSON as its standard has it: no single quotes, no NaN.
_STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Field of the object that marks the end of a parsed text.
_END = "end of text"

# Payloads the producer treats as empty and never publishes: an empty object,
# an empty array, an empty string, null, false, and any spelling of zero.
FALSY_PAYLOAD_PATTERN = (
    "^" + _JSON_SPACE + "(\\{" + _JSON_SPACE + "\\}|\\[" + _JSON_SPACE + '\\]|""|null|false|'
    r"-?0(\.0+)?([eE][+-]?[0-9]+)?" + ")" + _JSON_SPACE + "$"
)


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    column = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(column.cast("string"))


def is_nonempty_payload(value: Column | str = "value") -> Column:
    """True unless the payload is an empty or false JSON value, or missing.

    Anything else is kept, including error objects and text that is not JSON.
    A missing payload (SQL null) is dropped too: the producer treats "nothing"
    as empty and never publishes it.
    """
    text = payload_text(value)
    return text.isNotNull() & ~text.rlike(FALSY_PAYLOAD_PATTERN)


def parse_array_with_end(text: Column, element: T.DataType) -> tuple[Column, Column]:
    """Parse ``[text, end]`` into an array, where ``end`` is an object that names the text's hash.

    Returns the array and the end's value.  A parser that reads one value would
    stop before any text behind it.  Here the array has exactly two elements,
    the second of them the end, only if the text is exactly one JSON value.
    """
    end = F.xxhash64(text)
    closed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), end.cast("string"), F.lit("}]"))
    return F.from_json(closed, T.ArrayType(element), _STRICT_JSON), end


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse text that is exactly one JSON object; anything else gives null."""
    parsed, end = parse_array_with_end(text, T.StructType([*schema.fields, T.StructField(_END, T.LongType())]))
    opened = F.ltrim(text, F.lit(JSON_SPACES)).startswith("{")

    def first(found: Column) -> Column:
        fields = F.struct(*[found[0][field.name].alias(field.name) for field in schema.fields])
        return F.when(opened & (F.size(found) == 2) & (found[1][_END] == end), fields)

    return F.transform(F.array(parsed), first)[0]


def is_json_value(text: Column) -> Column:
    """Whether the text is exactly one JSON value of any kind; null gives null."""
    parsed, end = parse_array_with_end(text, T.StringType())
    marked = F.concat(F.lit(f'{{"{_END}":'), end.cast("string"), F.lit("}"))
    whole = F.transform(F.array(parsed), lambda found: (F.size(found) == 2) & (found[1] == marked))[0]
    return F.when(text.isNotNull(), F.coalesce(whole, F.lit(False)))


def parse_snapshot(text: Column, schema: T.StructType = schemas.SNAPSHOT_ENVELOPE) -> Column:
    """Parse a payload permissively into the declared envelope.

    A mistyped field becomes null while its siblings survive; text that is not
    exactly one JSON object gives null, so it explodes into no rows.
    """
    return parse_object(text, schema)


def parse_shallow(text: Column) -> Column:
    """Parse only the envelope's top level, keeping both fields as JSON text.

    The parser writes a fraction anew (``12.50`` as ``12.5``), so the digits of
    such a ``total_count`` come from the payload: the first number under that
    name with the parsed value.
    """
    def with_digits(envelope: Column) -> Column:
        count = envelope["total_count"]
        written = F.regexp_extract_all(text, F.lit(r'"total_count"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
        same = F.filter(written, lambda number: number.try_cast("double") == count.try_cast("double"))
        digits = F.when(count.rlike("^-?[0-9]+[.E]"), F.coalesce(F.try_element_at(same, F.lit(1)), count)).otherwise(count)
        return F.when(envelope.isNotNull(), F.struct(digits.alias("total_count"), envelope["results"].alias("results")))

    return F.transform(F.array(parse_object(text, schemas.SHALLOW_ENVELOPE)), with_digits)[0]


def reject_reason(text: Column, envelope: Column) -> Column:
    """Why a payload yields no reading, or null if it yields some.

    ``envelope`` is the text parsed by ``parse_snapshot``.  The first that applies:
    ``no_payload`` (null or only white space), ``invalid_json`` (not exactly one
    JSON value), ``not_object``, ``no_results`` (no array of records under that
    name) and ``empty_results``.  The costlier test of the text is left to
    payloads that are no object.
    """
    return (
        F.when(F.size(envelope["results"]) > 0, F.lit(None).cast("string"))
        .when(text.isNull() | text.rlike(r"^\s*$"), "no_payload")
        .when(F.size(envelope["results"]) == 0, "empty_results")
        .when(envelope.isNotNull(), "no_results")
        .when(is_json_value(text), "not_object")
        .otherwise("invalid_json")
    )


def strip_brackets(text: Column) -> Column:
    """Drop the first and last character, so ``[...]`` becomes its content."""
    return text.substr(F.lit(2), F.length(text) - F.lit(2))


def record_json(record: Column) -> Column:
    """One station record as compact JSON text, nulls written out."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def encode_envelope_text(total_count: Column, records: Column) -> Column:
    """UTF-8 bytes of ``{"total_count": n, "results": [...]}`` from records already in JSON."""
    count_text = F.coalesce(total_count.cast("string"), F.lit("null"))
    text = F.concat(
        F.lit('{"total_count":'), count_text, F.lit(',"results":['), F.array_join(records, ","), F.lit("]}")
    )
    return F.encode(text, "UTF-8")
