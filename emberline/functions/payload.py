"""Parsing of sensor payloads ``id,temp,status`` as column expressions.

The rules are those of a strict three-field reader:

* the bytes are decoded as UTF-8, each invalid byte becoming U+FFFD;
* trailing commas are removed, then the text is split at every comma, with no
  quoting, so exactly three fields must remain;
* the temperature is an optional ``+`` or ``-`` followed by one or more
  decimal digits of any script (Unicode category Nd, at their digit value)
  whose value fits a signed 32-bit integer.  Nothing is trimmed.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation on batch and streaming plans alike.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a payload is rejected.
REASON_FIELD_COUNT = "field_count"
REASON_TEMPERATURE = "temperature"

# Temperature field: optional sign, then decimal digits of any script.
TEMPERATURE_PATTERN = r"\A[+-]?\p{Nd}+\z"
ASCII_TEMPERATURE_PATTERN = r"\A[+-]?[0-9]+\z"


def _non_ascii_decimal_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode Nd character, and the ASCII digit of each."""
    digits = [
        chr(cp)
        for cp in range(0x80, 0x110000)
        if unicodedata.category(chr(cp)) == "Nd"
    ]
    return "".join(digits), "".join(str(unicodedata.digit(ch)) for ch in digits)


_ND_SOURCE, _ND_TARGET = _non_ascii_decimal_digits()


def decode_payload(data: Column) -> Column:
    """UTF-8 text of a binary payload; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def payload_fields(text: Column) -> Column:
    """Fields of a decoded payload: trailing commas removed, split at every comma."""
    return F.split(F.rtrim(text, F.lit(",")), ",", -1)


def parse_int32(field: Column) -> Column:
    """Value of an optionally signed run of decimal digits as int, or null.

    Digits of other scripts are mapped to ASCII first; values outside the
    signed 32-bit range are null.
    """
    ascii_digits = F.when(field.rlike(ASCII_TEMPERATURE_PATTERN), field).otherwise(
        F.when(field.rlike(TEMPERATURE_PATTERN), F.translate(field, _ND_SOURCE, _ND_TARGET))
    )
    return ascii_digits.try_cast("int")


def with_parsed_payload(df: DataFrame, data_col: str = "data") -> DataFrame:
    """``df`` plus ``id, currentTemp, status, valid, reason`` parsed from ``data_col``.

    Invalid payloads have null id, currentTemp and status, ``valid = false``
    and a reason of ``field_count`` or ``temperature``.
    """
    # The temperature comes out of a one-row ``inline`` generator: a filter on
    # the parsed fields cannot be pushed below a generator, so the split and
    # the integer parse run once per record instead of once per reference.
    staged = df.withColumn("_pf", payload_fields(decode_payload(F.col(data_col)))).select(
        "*",
        F.inline(
            F.array(F.struct(F.when(F.size("_pf") == 3, parse_int32(F.get(F.col("_pf"), 1))).alias("_pt")))
        ),
    )
    three = F.size("_pf") == 3
    valid = F.col("_pt").isNotNull()
    return staged.select(
        *[F.col(c) for c in df.columns],
        F.when(valid, F.get(F.col("_pf"), 0)).alias("id"),
        F.col("_pt").alias("currentTemp"),
        F.when(valid, F.get(F.col("_pf"), 2)).alias("status"),
        valid.alias("valid"),
        F.when(~three, F.lit(REASON_FIELD_COUNT))
        .when(~valid, F.lit(REASON_TEMPERATURE))
        .alias("reason"),
    )
