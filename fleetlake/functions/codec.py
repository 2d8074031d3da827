"""JSON payload codec for feed messages.

Decoding is permissive and typed.  Field names match case-sensitively, extra fields are
ignored, and a field that is missing, JSON null or not of its column's type is NULL while the
other fields are kept.  So a number is no text and text is no number, an int takes neither
fractions nor out-of-range values, and NaN stays NaN.  ``location`` keeps the JSON text of
whatever it holds.  A timestamp is ISO text that begins with a date (in the session zone,
UTC, unless it names a zone) or a number of epoch seconds.  A payload that is NULL, empty or
not exactly one JSON object, with nothing before or after it, gives all-NULL fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.feeds import FEEDS
from fleetlake.functions.times import iso_text

NUMBER_FIELDS = sorted({f.name for feed in FEEDS for f in feed.schema.fields if isinstance(f.dataType, T.DoubleType)})
CORRUPT_FIELD = "_corrupt_record"
MARK = "~mark"


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse(text: Column, schema: T.DataType) -> Column:
    """JSON text parsed between two marks, to be read with :func:`record_of`.

    The parser stops behind the first value, and a later field replaces an earlier one of the same
    name.  So the text stands in a list between two copies of its own hash: whatever else it holds
    beside one value either is a syntax error or moves or hides a mark.
    """
    mark = F.concat(F.lit(f'{{"{MARK}":"'), F.xxhash64(text).cast("string"), F.lit('"}'))
    around = F.concat(F.lit('{"parts":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}"))
    part = T.StructType([*schema.fields, T.StructField(MARK, T.StringType())]) if isinstance(schema, T.StructType) else schema
    root = T.StructType([T.StructField("parts", T.ArrayType(part)), T.StructField(CORRUPT_FIELD, T.StringType())])
    return F.from_json(around, root, {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT_FIELD})


def record_of(parsed: Column, text: Column) -> Column:
    """The one value that ``text`` holds, NULL when it holds more or something else."""
    parts, mark = parsed["parts"], F.xxhash64(text).cast("string")
    whole = (F.size(parts) == 3) & (F.get(parts, F.lit(0))[MARK] == mark) & (F.get(parts, F.lit(2))[MARK] == mark)
    return F.when(whole, F.get(parts, F.lit(1)))


def _keeps_type(field: T.StructField) -> bool:
    """Whether the parser would turn other JSON values into the field's type."""
    return isinstance(field.dataType, (T.StringType, T.TimestampType)) and field.name != "location"


def raw_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.VariantType()) if _keeps_type(f) else f for f in schema.fields])


def _typed(value: Column, field: T.StructField) -> Column:
    """A parsed field in its column's type, NULL when the JSON value is of another type."""
    if not _keeps_type(field):
        return value
    kind = F.schema_of_variant(value)
    text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(field.dataType, T.StringType):
        return text
    seconds = F.when(~kind.isin("STRING", "BOOLEAN"), F.try_variant_get(value, "$", "decimal(18,6)"))
    return F.coalesce(F.when(text.rlike(r"^\s*\d{4,6}-\d"), text.try_cast("timestamp")), F.timestamp_seconds(seconds))


def typed_fields(record: Column, schema: T.StructType) -> list[Column]:
    """The fields of a parsed record in their columns' types."""
    return [_typed(record[f.name], f).alias(f.name) for f in schema.fields]


def is_malformed(damaged: Column, record: Column, schema: T.StructType) -> Column:
    """Whether a text is not one JSON object, or a present, non-null field does not fit its type.
    ``damaged`` says whether the parser met either, NULL for a NULL or empty text, which is neither."""
    malformed = damaged | record.isNull()
    for f in filter(_keeps_type, schema.fields):
        value = record[f.name]
        malformed = malformed | (value.isNotNull() & ~F.is_variant_null(value) & _typed(value, f).isNull())
    return (damaged.isNotNull() & malformed).alias("malformed")


def parsed_record(parsed: Column, text: Column) -> list[Column]:
    """What later steps need of a parsed text: its ``record``, and whether it is ``damaged``."""
    return [record_of(parsed, text).alias("record"), F.when(F.length(text) > 0, parsed[CORRUPT_FIELD].isNotNull()).alias("damaged")]


def _once(value: Column, use) -> Column:
    """``use(value)``; the array makes the value a variable, so it is computed once."""
    return F.transform(F.array(value), use)[0]


def decode_record(text: Column, schema: T.StructType) -> Column:
    """Decode JSON text into a struct of ``schema``."""
    record = _once(parse(text, raw_schema(schema)), lambda parsed: record_of(parsed, text))
    return _once(record, lambda r: F.struct(*typed_fields(r, schema)))


def encode_value(fields: Sequence[tuple[str, Column]]) -> Column:
    """One JSON object with the given (name, column) fields in order, NULLs written as null.

    Timestamps are written as zoneless ISO text with six fraction digits; a ``location``
    column holding pair text is written as the JSON array it holds (null when it is no array
    of numbers); NaN and infinities of number fields are written bare, as the producer does.
    """
    text = F.to_json(F.struct(*[c.alias(n) for n, c in fields]), {"ignoreNullFields": "false"})
    # Quotes inside a text value are escaped, so this can only match a field of the object.
    return F.regexp_replace(text, rf'"({"|".join(NUMBER_FIELDS)})":"(NaN|-?Infinity)"', '"$1":$2')


def encoded_field(name: str, dtype: T.DataType, column: Column) -> Column:
    """Column in the form :func:`encode_value` writes for a feed field of type ``dtype``."""
    if isinstance(dtype, T.TimestampType):
        return iso_text(column)
    if name == "location" and isinstance(dtype, T.StringType):
        return F.from_json(column, "array<double>")
    return column


def object_keys(text: Column) -> Column:
    """Top-level field names of a JSON object, NULL when the text is not one JSON object.

    Parsed by the same reader as :func:`decode_record`, so "is an object" means the same.
    """
    return F.map_keys(_once(parse(text, T.MapType(T.StringType(), T.StringType())), lambda parsed: record_of(parsed, text)))
