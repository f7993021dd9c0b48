"""Parsing service request bodies and log lines with Spark's VARIANT type.

``try_parse_json`` keeps each value's JSON type, so numbers, numeric text,
booleans, nulls and absent keys can be told apart without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windcrest.functions.contracts import REQUEST, RequestContract

# Decimal number as text (optional sign, digits with an optional fraction, optional exponent).
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# Whole number as text.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

# Whole numbers beyond this are out of range for every field.
LARGEST_INTEGER = 2**31 - 1

NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_single(text: Column) -> Column:
    """The JSON value of ``text`` as a variant, or null unless it is exactly one JSON value.

    ``try_parse_json`` ignores text after the first value, so the text is parsed
    wrapped as ``[text]`` and ``[text,0]``, which have one and two elements only
    when nothing follows the value.
    """

    def wrapped(end: str) -> Column:
        return F.try_parse_json(F.concat(F.lit("["), text, F.lit(end)))

    def elements(v: Column) -> Column:
        return F.array_size(F.try_variant_get(v, "$", "array<variant>"))

    alone = wrapped("]")
    return F.when((elements(alone) == 1) & (elements(wrapped(",0]")) == 2), F.try_variant_get(alone, "$[0]", "variant"))


def kind(v: Column) -> Column:
    """JSON kind of a variant value: OBJECT, ARRAY, STRING, BOOLEAN, VOID (null), a number type, or null if absent."""
    return F.schema_of_variant(v)


def is_number_kind(k: Column) -> Column:
    return k.isin(*NUMERIC_KINDS) | k.startswith("DECIMAL")


def field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def as_double(v: Column) -> Column:
    """A JSON number, or text holding a decimal number, as double; null otherwise."""
    k = kind(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(is_number_kind(k), F.try_variant_get(v, "$", "double"))
        .when((k == "STRING") & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )


def as_whole(v: Column) -> Column:
    """An integer, a whole-valued number or integer text as double; null otherwise."""
    k = kind(v)
    text = F.try_variant_get(v, "$", "string")
    num = F.try_variant_get(v, "$", "double")
    return (
        F.when(is_number_kind(k) & (num == F.floor(num)), num)
        .when((k == "STRING") & text.rlike(INTEGER_TEXT), F.trim(text).try_cast("double"))
    )


def record_violations(rec: Column, contract: RequestContract = REQUEST) -> Column:
    """Ordered violations of one record: ``missing:<f>``, ``type:<f>`` or ``range:<f>``.

    A non-object record has the single violation ``malformed``.
    """
    items = []
    for f in contract.fields:
        v = field(rec, f)
        parsed = as_whole(v) if f in contract.integer_fields else as_double(v)
        b = contract.bounds[f]
        outside = F.lit(False)
        if b.min is not None:
            outside = outside | (parsed < F.lit(b.min))
        if b.max is not None:
            outside = outside | (parsed > F.lit(b.max))
        if f in contract.integer_fields:
            outside = outside | (parsed > F.lit(LARGEST_INTEGER))
        outside = outside | F.isnan(parsed)
        items.append(
            F.when(v.isNull(), F.lit(f"missing:{f}"))
            .when(parsed.isNull(), F.lit(f"type:{f}"))
            .when(outside, F.lit(f"range:{f}"))
        )
    per_field = F.filter(F.array(*items), lambda s: s.isNotNull())
    return F.when(~F.coalesce(kind(rec).startswith("OBJECT"), F.lit(False)), F.array(F.lit("malformed"))).otherwise(per_field)


def record_values(rec: Column, contract: RequestContract = REQUEST) -> list[Column]:
    out = []
    for f in contract.fields:
        v = field(rec, f)
        if f in contract.integer_fields:
            out.append(as_whole(v).try_cast("int").alias(f))
        else:
            out.append(as_double(v).alias(f))
    return out
