"""Read one log record out of a JSON payload, with explicit JSON typing.

The payload is parsed once into a VARIANT, then each field is taken with
its JSON type checked explicitly, so that the typing rules do not depend on
a JSON reader's leniency:

* text fields (timestamp, ip, endpoint, user_agent) take a JSON string's
  decoded text unchanged, or the characters of a JSON number;
* status_code and bytes_sent take only a JSON integer in the 32-bit range;
* response_time takes any JSON number;
* a missing key or JSON null gives NULL; any other value gives NULL for
  that field alone and marks the payload as malformed.

A payload that is not a JSON object gives seven NULLs and is malformed,
unless it is NULL or empty. Keys match exactly, case included.

The work is laid out as successive projections (parse, look up the seven
keys in one cast, classify each JSON type, convert) so that each step runs
once per row;
Catalyst keeps the steps apart because their results are used several
times. Everything is built-in JVM expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.schemas import LOG_FIELDS

TEXT_FIELDS = ("timestamp", "ip", "endpoint", "user_agent")
INT_FIELDS = ("status_code", "bytes_sent")
NUMBER_FIELDS = ("response_time",)

REASON_NOT_OBJECT = "not_json_object"
REASON_BAD_FIELD = "bad_field"

# JSON value types as the variant reports them.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1

# Short codes for the JSON type of one field.
KIND_STRING = "s"
KIND_INTEGER = "i"
KIND_FRACTION = "f"
KIND_NULL = "n"
KIND_OTHER = "o"

_TEXT = "_payload_text"
_VARIANT = "_payload"
_OBJECT = "_payload_is_object"
_FIELDS = "_payload_fields"
# The seven log fields of a payload object, each kept as a JSON value.
_FIELDS_TYPE = "struct<" + ",".join(f"{n}:variant" for n in LOG_FIELDS) + ">"


def _tmp(prefix: str, name: str) -> str:
    return f"_{prefix}_{name}"


def _kind(json_type: Column) -> Column:
    """Classify a variant type name; NULL when the key is missing."""
    return (
        F.when(json_type == "STRING", F.lit(KIND_STRING))
        .when(json_type.isin(*_INTEGER_TYPES), F.lit(KIND_INTEGER))
        .when(
            json_type.startswith("DECIMAL") | json_type.isin("DOUBLE", "FLOAT"),
            F.lit(KIND_FRACTION),
        )
        .when(json_type == "VOID", F.lit(KIND_NULL))
        .when(json_type.isNotNull(), F.lit(KIND_OTHER))
    )


def _number_text(name: str) -> Column:
    """The characters of a field's JSON number, which parsing does not keep (``1.50``, ``1e20``).

    The number is quoted in the payload, which is then read again. A quote
    inside a JSON string is escaped, so only keys can match.
    """
    quoted = F.regexp_replace(F.col(_TEXT), rf'("{name}"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    return F.try_variant_get(F.try_parse_json(quoted), f"$.{name}", "string")


def _converted(field: Column, kind: Column, name: str) -> Column:
    if name in TEXT_FIELDS:
        text = F.try_variant_get(field, "$", "string")
        changed = (kind == KIND_FRACTION) | ((kind == KIND_INTEGER) & (text == "0"))
        return F.when(changed, _number_text(name)).when(kind.isin(KIND_STRING, KIND_INTEGER), text)
    if name in INT_FIELDS:
        wide = F.try_variant_get(field, "$", "bigint")
        accepted = (kind == KIND_INTEGER) & wide.between(_INT32_MIN, _INT32_MAX)
        return F.when(accepted, wide.cast("int"))
    if name in NUMBER_FIELDS:
        accepted = kind.isin(KIND_INTEGER, KIND_FRACTION)
        return F.when(accepted, F.try_variant_get(field, "$", "double"))
    raise ValueError(f"unknown log field {name!r}")


def with_log_fields(df: DataFrame, value: str = "value", reason: bool = False) -> DataFrame:
    """Add the parsed log fields of binary payload column ``value``.

    The fields are added as ``field_<name>`` columns (so they cannot clash
    with broker columns such as the message ``timestamp``); with ``reason``
    also ``payload_text`` and ``malformed_reason`` (NULL when the payload is
    fine). Intermediate columns are dropped.
    """
    # JSON lets an object repeat a key; by default the parser refuses it.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after one whole value and ignores what follows. Wrapped
    # as the first of exactly two array elements, text after an object shows.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(_TEXT), F.lit(",0]")))
    parsed = df.withColumn(_TEXT, F.col(value).cast("string")).withColumn(_VARIANT, wrapped)
    # One cast of the object to a struct of variants finds all seven keys in
    # a single pass; it is NULL exactly when the payload is not an object.
    alone = (
        F.rlike(F.col(_TEXT), F.lit(r"\}\s*$"))
        & F.try_variant_get(F.col(_VARIANT), "$[1]", "int").isNotNull()
        & F.schema_of_variant(F.try_variant_get(F.col(_VARIANT), "$[2]", "variant")).isNull()
    )
    fields = parsed.withColumn(_FIELDS, F.when(alone, F.try_variant_get(F.col(_VARIANT), "$[0]", _FIELDS_TYPE)))
    looked_up = fields.select(
        "*",
        F.col(_FIELDS).isNotNull().alias(_OBJECT),
        *[F.col(_FIELDS).getField(n).alias(_tmp("f", n)) for n in LOG_FIELDS],
    )
    typed = looked_up.select(
        "*", *[F.schema_of_variant(F.col(_tmp("f", n))).alias(_tmp("t", n)) for n in LOG_FIELDS]
    )
    classified = typed.select(
        "*", *[_kind(F.col(_tmp("t", n))).alias(_tmp("k", n)) for n in LOG_FIELDS]
    )
    converted = classified.select(
        "*",
        *[
            _converted(F.col(_tmp("f", n)), F.col(_tmp("k", n)), n).alias(f"field_{n}")
            for n in LOG_FIELDS
        ],
    )
    temps = [_VARIANT, _FIELDS, _OBJECT] + [_tmp(p, n) for p in ("f", "t", "k") for n in LOG_FIELDS]
    if not reason:
        return converted.drop(_TEXT, *temps)
    rejected = [
        F.col(_tmp("k", n)).isNotNull()
        & (F.col(_tmp("k", n)) != KIND_NULL)
        & F.col(f"field_{n}").isNull()
        for n in LOG_FIELDS
    ]
    any_rejected = rejected[0]
    for check in rejected[1:]:
        any_rejected = any_rejected | check
    text = F.col(_TEXT)
    why = (
        F.when(text.isNull() | (F.length(text) == 0), F.lit(None).cast("string"))
        .when(~F.col(_OBJECT), F.lit(REASON_NOT_OBJECT))
        .when(any_rejected, F.lit(REASON_BAD_FIELD))
    )
    flagged = converted.withColumn("malformed_reason", why).withColumnRenamed(_TEXT, "payload_text")
    return flagged.drop(*temps)


def log_field_columns() -> list[Column]:
    """The parsed ``field_<name>`` columns under their log-field names."""
    return [F.col(f"field_{n}").alias(n) for n in LOG_FIELDS]
