"""The record contract: decode JSON messages into typed transaction rows.

A message is valid when its text is standard JSON (no NaN or Infinity tokens,
nothing after the closing brace) holding an object, and the object carries the
twelve keys of its dialect in exact case:

* ``transaction_id`` and ``product_category`` are non-null strings; the other
  six string fields are strings or null. No string exceeds 255 characters.
* price and amount are finite numbers or numeric text. In the camelCase
  dialect an absent amount means 0.0; in the snake_case dialect it is required.
* quantity is a number truncated toward zero, a boolean (1 or 0) or integer
  text, within the 32-bit range.
* the date is text ``YYYY-MM-DD``, optionally followed by ``T`` or a space and
  ``HH:MM[:SS[.f{1,6}]]``, optionally ending in ``Z`` or ``+HH:MM``/``-HH:MM``.
  It must be a real calendar time; the offset is dropped and the wall time kept.

With a repeated key the last occurrence counts; extra keys are ignored; text
is kept exactly. Everything runs as JVM expressions: one ``try_parse_json``
per message, then a variant lookup per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.schema import (
    DIALECT_KEYS,
    MAX_STRING_LENGTH,
    REQUIRED_NON_NULL,
    STRING_COLUMNS,
    TRANSACTION_COLUMNS,
)

# Shapes that text must have before it is cast.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
DATE_TEXT = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
UTC_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
JSON_OBJECT_START = r"^[ \t\n\r]*\{"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

REASON_COLUMN = "reject_reason"


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def _text(raw: Column, column: str) -> Column:
    """A field's text. Columns of other types need it only where the message has text for them."""
    text = F.try_variant_get(raw, "$", "string")
    return text if column in STRING_COLUMNS else F.when(F.schema_of_variant(raw) == "STRING", text)


def parse_objects(log: DataFrame, value_column: str = "value") -> DataFrame:
    """All input columns, ``_object``, whether the text is one standard JSON object, and ``_wrapped``.

    ``_wrapped`` is a variant whose element ``$[0]`` is that object.
    """
    carried, value = [F.col(c) for c in log.columns], F.col(value_column)
    # The text is parsed as the first of two array elements. The second, its own hash, is found
    # in its place only if the text is one whole value with nothing after it.
    mark = F.xxhash64(value)
    wrapped = F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]"))
    parsed = log.select(*carried, F.try_parse_json(wrapped).alias("_wrapped"))
    alone = F.try_variant_get(F.col("_wrapped"), "$[1]", "bigint") == mark
    is_object = F.coalesce(alone, F.lit(False)) & value.rlike(JSON_OBJECT_START)
    return parsed.select(*carried, is_object.alias("_object"), "_wrapped")


def decode_messages(log: DataFrame, dialect: str, value_column: str = "value") -> DataFrame:
    """All input columns plus the twelve decoded columns and ``reject_reason``.

    Decoded columns are meaningful only where ``reject_reason`` is null. The
    work is split into successive projections (parse once, look each field up
    once, type each field once) so that neither the JSON parse nor a conversion
    is repeated in the many branches of the rule checks.
    """
    keys = DIALECT_KEYS[dialect]
    amount_optional = dialect == "camel"
    carried = [F.col(c) for c in log.columns]
    value = F.col(value_column)
    parsed = parse_objects(log, value_column)
    fields = parsed.select(
        *carried,
        "_object",
        *[F.variant_get(F.col("_wrapped"), f"$[0].{key}", "variant").alias(f"_raw{i}") for i, key in enumerate(keys)],
    )
    kinds = fields.select(
        *carried,
        "_object",
        *[F.col(f"_raw{i}") for i in range(len(keys))],
        *[F.schema_of_variant(F.col(f"_raw{i}")).alias(f"_kind{i}") for i in range(len(keys))],
        *[_text(F.col(f"_raw{i}"), column).alias(f"_text{i}") for i, column in enumerate(TRANSACTION_COLUMNS)],
    )

    values: dict[str, Column] = {}
    typed = {column: F.col(f"_value{i}") for i, column in enumerate(TRANSACTION_COLUMNS)}
    checks: list[tuple[Column, str]] = [
        (value.isNull(), "null value"),
        (~F.col("_object"), "not a JSON object"),
    ]
    for i, (column, key) in enumerate(zip(TRANSACTION_COLUMNS, keys)):
        raw, kind, text = F.col(f"_raw{i}"), F.col(f"_kind{i}"), F.col(f"_text{i}")
        is_text = kind == "STRING"
        is_null = kind == "VOID"
        absent = raw.isNull()
        too_long = is_text & (F.length(text) > MAX_STRING_LENGTH)

        if not (column == "total_amount" and amount_optional):
            checks.append((absent, f"missing {key}"))

        if column in STRING_COLUMNS:
            values[column] = text
            if column in REQUIRED_NON_NULL:
                checks.append((is_null, f"null {key}"))
            checks.append((~absent & ~is_text & ~is_null, f"{key} is not text"))
            checks.append((too_long, f"{key} longer than {MAX_STRING_LENGTH}"))
        elif column in ("product_price", "total_amount"):
            number = F.when(is_text, text.try_cast("double")).otherwise(F.try_variant_get(raw, "$", "double"))
            shaped = kind.rlike(_NUMBER_TYPES) | (is_text & text.rlike(NUMERIC_TEXT) & ~too_long)
            ok = shaped & typed[column].isNotNull() & _finite(typed[column])
            if column == "total_amount" and amount_optional:
                values[column] = F.when(absent, F.lit(0.0)).otherwise(number)
            else:
                values[column] = number
            checks.append((~absent & ~ok, f"{key} is not a finite number"))
        elif column == "product_quantity":
            from_text = F.regexp_extract(text, INTEGER_TEXT, 1).try_cast("int")
            quantity = (
                F.when(is_text, F.when(text.rlike(INTEGER_TEXT), from_text))
                .when(kind.rlike(_NUMBER_TYPES) | (kind == "BOOLEAN"), F.try_variant_get(raw, "$", "int"))
            )
            values[column] = quantity
            checks.append((~absent & typed[column].isNull(), f"{key} is not a 32-bit integer"))
        elif column == "transaction_date":
            wall = F.regexp_replace(text, UTC_OFFSET, "")
            stamp = F.when(is_text & text.rlike(DATE_TEXT), wall.try_cast("timestamp_ntz"))
            values[column] = stamp
            checks.append((~absent & typed[column].isNull(), f"{key} is not a calendar time"))

    reason = F.coalesce(*[F.when(cond, F.lit(msg)) for cond, msg in checks])
    extra = [c for c in log.columns if c not in typed]
    outputs = [*[F.col(c).alias(c) for c in extra], *[typed[c].alias(c) for c in TRANSACTION_COLUMNS], reason.alias(REASON_COLUMN)]
    # A one-row generator ends the chain: the optimizer does not push filters on
    # its output below it, so filtering on the reason never re-inlines the parse.
    converted = kinds.select("*", *[values[column].alias(f"_value{i}") for i, column in enumerate(TRANSACTION_COLUMNS)])
    return converted.select(F.inline(F.array(F.struct(*outputs))))


def decode_either(log: DataFrame) -> DataFrame:
    """Like :func:`decode_messages`, for a log that carries both dialects.

    A message is valid if the camelCase rules accept it, or else the snake_case ones. Only messages
    that the first rules reject are parsed again. The reason names what both found wrong.
    """
    camel = decode_messages(log, "camel")
    reason = F.col("_camel")[REASON_COLUMN]
    packed = camel.select(*log.columns, F.struct(*TRANSACTION_COLUMNS, REASON_COLUMN).alias("_camel"))
    snake = decode_messages(packed.withColumn("_again", F.when(reason.isNotNull(), F.col("value"))), "snake", "_again")
    either = [F.when(reason.isNull(), F.col("_camel")[c]).otherwise(F.col(c)).alias(c) for c in TRANSACTION_COLUMNS]
    both = F.when(reason.isNotNull() & F.col(REASON_COLUMN).isNotNull(), F.concat_ws("; ", F.array_distinct(F.array(reason, F.col(REASON_COLUMN)))))
    return snake.select(*log.columns, *either, both.alias(REASON_COLUMN))


def valid_transactions(decoded: DataFrame) -> DataFrame:
    """Valid messages as decoded rows: ``seq`` and the twelve transaction columns."""
    return decoded.filter(F.col(REASON_COLUMN).isNull()).select("seq", *TRANSACTION_COLUMNS)


def rejected_messages(decoded: DataFrame, source: str) -> DataFrame:
    """Invalid messages, unchanged, with their source name and the failed rule."""
    return decoded.filter(F.col(REASON_COLUMN).isNotNull()).select(
        F.lit(source).alias("source"),
        "seq",
        "msg_key",
        "value",
        "ingest_ts",
        F.col(REASON_COLUMN).alias("reason"),
    )
