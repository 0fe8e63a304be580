"""Field rules for pickup CSV lines ``dt,lat,lon,base`` as column expressions.

* A line splits into fields at commas outside double quotes; a quoted field
  loses its quotes and a doubled quote inside it stands for one.  Missing or
  empty fields are null, fields after the fourth are ignored, nothing is
  trimmed.  (Spark's own CSV tokenizer, so files and line tables agree.)
* ``dt`` (full precision) is a timestamp when the field is exactly
  ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm:ss`` naming a real time, read as
  a UTC wall clock.  Anything else is null.
* ``lat``/``lon``: after trimming spaces, an optional sign, digits and an
  optional ``.`` with digits, as double; anything else (NaN included) is null.
* Legacy precision keeps only the date of ``yyyy-MM-dd`` (alone or followed
  by a space or ``T`` and ``HH:mm`` or ``HH:mm:ss``) and rounds coordinates to
  whole degrees, halves away from zero, as ``decimal(10,0)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SCHEMA = "_c0 string, _c1 string, _c2 string, _c3 string"
FIELD_NAMES = ["_c0", "_c1", "_c2", "_c3"]
CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}

ISO_DATETIME = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
US_DATETIME = r"\A(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\z"
LEGACY_DATE = r"\A(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2}))?)?\z"
DECIMAL_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def csv_fields(line: Column) -> Column:
    """Struct ``_c0.._c3`` of the first four CSV fields of a text line."""
    return F.from_csv(line, FIELD_SCHEMA, CSV_OPTIONS)


def _group(field: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(field, pattern, idx).try_cast("int")


def _utc(field: Column, pattern: str) -> Column:
    # An explicit +0000 offset makes the instant independent of the session
    # time zone; the strict parser rejects impossible dates and times.
    return F.try_to_timestamp(F.concat(field, F.lit(" +0000")), F.lit(f"{pattern} Z"))


def pickup_time(field: Column) -> Column:
    """Full-precision pickup time of a ``dt`` field, or null."""
    return F.when(field.rlike(ISO_DATETIME), _utc(field, "yyyy-MM-dd HH:mm:ss")).when(
        field.rlike(US_DATETIME), _utc(field, "M/d/yyyy H:mm:ss")
    )


def pickup_date_legacy(field: Column) -> Column:
    """Date of a ``yyyy-MM-dd[( |T)HH:mm[:ss]]`` field whose date and time are real."""
    day_text = F.regexp_extract(field, LEGACY_DATE, 1)
    h, mi = (_group(field, LEGACY_DATE, i) for i in (2, 3))
    s_txt = F.regexp_extract(field, LEGACY_DATE, 4)
    has_time = F.regexp_extract(field, LEGACY_DATE, 2) != ""
    time_ok = ~has_time | ((h < 24) & (mi < 60) & ((s_txt == "") | (s_txt.try_cast("int") < 60)))
    return F.when(field.rlike(LEGACY_DATE) & time_ok, F.try_to_date(day_text, "yyyy-MM-dd"))


def coordinate(field: Column) -> Column:
    """Degrees of a coordinate field as double, or null."""
    text = F.trim(field)
    return F.when(text.rlike(DECIMAL_NUMBER), text.cast("double"))


def coordinate_legacy(field: Column) -> Column:
    """A coordinate rounded to whole degrees, halves away from zero, as decimal(10,0).

    Rounding is decided on the digits themselves, so no binary fraction can
    move a value across the half.
    """
    text = F.trim(field)
    sign = F.when(text.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    whole = F.regexp_extract(text, r"\A[+-]?0*([0-9]+)", 1).try_cast("decimal(38,0)")
    up = (F.regexp_extract(text, r"\.([0-9])", 1) >= F.lit("5")).cast("int")
    rounded = (whole + up) * sign
    return F.when(text.rlike(DECIMAL_NUMBER), rounded.try_cast("decimal(10,0)"))
