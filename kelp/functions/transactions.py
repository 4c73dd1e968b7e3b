"""Decoding of JSON transaction values into typed amount and time columns.

A transaction value is meant as ``{"Name": ..., "amount": ..., "time": ...}``
but arrives dirty. The rules:

- The value must be well-formed JSON and an object; member names are matched
  case-sensitively.
- ``amount`` must be present. An integer is taken as is, a decimal or
  numeric text is truncated toward zero, however many digits it has, ``true`` is 1, and ``false``,
  ``null`` or anything else is 0.
- ``time`` must be present and be a string holding an ISO-8601 instant:
  date, ``T``, time of day with seconds, optional fraction, and ``Z`` or a
  numeric offset. It is truncated to whole milliseconds (floor, also before
  1970).

All of it is built-in Spark: the value is parsed once into a VARIANT with
``try_parse_json`` and members are read with ``try_variant_get``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 instant: date, T, hh:mm:ss, optional fraction, Z or an offset like +hh:mm, +hhmm or +hh.
INSTANT_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    "(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\\z"
)

# A number as text: digits with an optional sign, fraction and exponent.
NUMBER_PATTERN = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

# Longer whole numbers do not fit in BIGINT, apart from leading zeros.
_MOST_DIGITS = 60

# Reasons a transaction is quarantined, in the order they are checked.
REJECT_REASONS = ("bad_json", "not_object", "no_amount", "no_time", "bad_time")

_JSON_SPACE = "[ \\t\\n\\r]*"


def json_kind(value: Column) -> Column:
    """JSON type of a well-formed document, read from its first character.

    Returns object, array, string, boolean, null or number; callers apply it
    only to values that parsed.
    """
    first = F.regexp_extract(value, "^" + _JSON_SPACE + "(.)", 1)
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _materialize(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add ``fields`` through a one-row generator.

    Predicates on generator outputs are not pushed below the generator, so a
    later filter on a derived column cannot inline (and so repeat) the
    expensive expressions that produced it: each field is computed once per
    row.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in fields.items()])
    return df.select("*", F.inline(F.array(packed)))


def whole_number(text: Column) -> Column:
    """The number that a text is, cut off at the decimal point; null if it is none or does not fit in BIGINT.

    The point is moved by the exponent within the digits as written, so nothing is rounded.
    """

    def group(i: int) -> Column:
        return F.regexp_extract(text, "^([+-]?)([0-9]*)\\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\\z", i)

    exponent = F.coalesce(group(4).try_cast("int"), F.when(group(4) == "", 0).when(group(4).startswith("-"), -(10**6)).otherwise(10**6))
    digits = F.regexp_replace(F.concat(group(2), group(3)), "^0+", "")
    # Digits before the point; none are left of a number below one.
    point = F.length(digits) - F.length(group(3)) + F.greatest(F.least(exponent, F.lit(10**6)), F.lit(-(10**6)))
    whole = F.rpad(digits, F.greatest(F.least(point, F.lit(_MOST_DIGITS)), F.lit(0)), "0")
    return F.when(text.rlike(NUMBER_PATTERN), F.concat(group(1), F.lit("0"), whole).try_cast("bigint"))


def parse_json_documents(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``doc`` (VARIANT) and ``kind`` for values that are well-formed JSON.

    Both are null when the value is null or not well-formed JSON (including
    the empty string and text trailing a complete document). The text is
    parsed once per row. Of members with the same name the last one counts;
    Spark reads such objects only if the session allows it, so this turns
    ``spark.sql.variant.allowDuplicateKeys`` on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = F.col(value_col)
    # The parser stops after the first complete value. Set into an array before
    # a mark, the text is one document only if the mark comes right after it.
    mark = uuid.uuid4().hex
    marked = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{mark}"]')))
    parsed = _materialize(df, {"_raw": marked, "_kind0": json_kind(value)})
    well_formed = F.try_variant_get("_raw", "$[1]", "string") == mark
    return parsed.withColumns(
        {
            "doc": F.when(well_formed, F.try_variant_get("_raw", "$[0]", "variant")),
            "kind": F.when(well_formed, F.col("_kind0")),
        }
    ).drop("_raw", "_kind0")


def decode_transaction_values(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add typed transaction columns to ``df``.

    Adds ``kind``, ``amount``, ``time`` and ``reason``. ``reason`` is the
    first rule the value breaks (see ``REJECT_REASONS``), or null when the
    value is usable. A null value has a null reason too: callers skip such
    records rather than reject them.

    The JSON text is parsed once per row, and each member read once, in two
    materialized stages (parse, read members); the verdict is a projection
    over their outputs.
    """
    value = F.col(value_col)
    parsed = parse_json_documents(df, value_col)
    doc = F.col("doc")
    time_text = F.try_variant_get(doc, "$.time", "string")
    amount_text = F.try_variant_get(doc, "$.amount", "string")
    members = _materialize(
        parsed,
        {
            "_has_amount": F.try_variant_get(doc, "$.amount", "variant").isNotNull(),
            "_has_time": F.try_variant_get(doc, "$.time", "variant").isNotNull(),
            "amount": F.coalesce(
                F.try_variant_get(doc, "$.amount", "bigint"),
                whole_number(amount_text),
                F.lit(0).cast("bigint"),
            ),
            "_time_ok": time_text.rlike(INSTANT_PATTERN),
            "_instant": time_text.try_cast("timestamp"),
        },
    )
    reason = (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.col("kind").isNull(), F.lit("bad_json"))
        .when(F.col("kind") != "object", F.lit("not_object"))
        .when(~F.col("_has_amount"), F.lit("no_amount"))
        .when(~F.col("_has_time"), F.lit("no_time"))
        .when(~(F.col("_time_ok") & F.col("_instant").isNotNull()), F.lit("bad_time"))
    )
    return members.withColumns(
        {
            "time": F.date_trunc("millisecond", F.col("_instant")),
            "reason": reason,
        }
    ).drop("doc", "_has_amount", "_has_time", "_time_ok", "_instant")
