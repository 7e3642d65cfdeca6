"""Typed access to the fields of JSON request bodies.

Bodies are parsed once into a VARIANT with ``try_parse_json`` (null when the text is not JSON),
which keeps each value's JSON type: an integer literal is BIGINT, ``1.0`` a DECIMAL, ``1e3`` a
DOUBLE, a quoted value a STRING.  Request rules need exactly that distinction (an id may be a
JSON integer or a string of ASCII digits, but not ``1.0``), which a schema-driven ``from_json``
loses because it reads any scalar into a string field.

``extract_fields`` works in staged projections -- parse, pick each field, read its type and
value, derive typed columns -- so that each body is parsed once and each field read once per
row, however many rules look at it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ABSENT = "absent"        # the key is not in the object
NULL = "null"            # the key holds JSON null
INTEGER = "BIGINT"       # JSON integer that fits in 64 bits
STRING = "STRING"        # JSON string

DIGITS = r"\A[0-9]+\z"


def parse(body: Column) -> Column:
    """The body as a VARIANT; null for empty, truncated or otherwise invalid JSON."""
    return F.try_parse_json(body)


def kind_col(name: str) -> Column:
    """Column holding the JSON kind of field ``name`` after ``extract_fields``."""
    return F.col(f"_k_{name}")


def is_missing(name: str) -> Column:
    """The field is absent or JSON null."""
    return kind_col(name).isin(ABSENT, NULL)


def is_present(name: str) -> Column:
    """The key is in the object (JSON null included)."""
    return kind_col(name) != ABSENT


def extract_fields(df: DataFrame, body: str, ids: Iterable[str], texts: Iterable[str]) -> DataFrame:
    """Add ``is_object`` and, per field, ``_k_<name>`` (its JSON kind: absent, null, BIGINT,
    STRING or another type name) and a typed value column named like the field: BIGINT for
    ``ids`` (a JSON integer or a string of ASCII digits, else null) and STRING for ``texts``
    (a JSON string, else null)."""
    ids, texts = list(ids), list(texts)
    fields = ids + texts
    base = df.columns
    # Parsing and field lookup run inside one-row generators: filters on the derived columns
    # then stay above them instead of being pushed down with the parse inlined into each
    # reference.
    parsed = df.select(*base, F.inline(F.array(F.struct(parse(F.col(body)).alias("_v")))))
    picks = [F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
             .alias("_obj")]
    picks += [F.variant_get(F.col("_v"), f"$.{f}", "variant").alias(f"_r_{f}") for f in fields]
    raw = parsed.select(*base, F.inline(F.array(F.struct(*picks))))
    typed = []
    for f in fields:
        r = F.col(f"_r_{f}")
        k = (F.when(r.isNull(), F.lit(ABSENT)).when(F.is_variant_null(r), F.lit(NULL))
             .otherwise(F.schema_of_variant(r)))
        typed.append(k.alias(f"_k_{f}"))
        text = F.try_variant_get(r, "$", "string")
        if f in ids:
            value = (F.when(k == INTEGER, F.try_variant_get(r, "$", "bigint"))
                     .when((k == STRING) & text.rlike(DIGITS), text.try_cast("bigint")))
        else:
            value = F.when(k == STRING, text)
        typed.append(value.alias(f))
    return raw.select(*base, F.col("_obj").alias("is_object"),
                      F.inline(F.array(F.struct(*typed))))


def iso_date_value(text: Column) -> Column:
    """A 'YYYY-MM-DD' text that is a real calendar date, as DATE; null otherwise."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(text, "yyyy-MM-dd"))
