"""Typing raw CSV text rows with the fixed nine-field event schema.

A field is missing when it is NULL or exactly '' and then becomes NULL.  A
present field must parse:

* ``event_time``: exactly 'yyyy-MM-dd HH:mm:ss UTC', a valid calendar time,
  read as that UTC instant;
* ``product_id``, ``category_id``, ``user_id``: an optional '-' and decimal
  digits within the 64-bit range, nothing else;
* ``price``: an optional '-', digits, optionally '.' and digits.

The text fields always parse and are kept as given.  Every check is a
built-in expression, so typing is one narrow, code-generated pass; a row with
any failing field goes to the quarantine with the names of those fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmarts.schema import EVENT_FIELDS

TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

ID_FIELDS = ["product_id", "category_id", "user_id"]
# Fields that can fail, in schema order.
CHECKED_FIELDS = ["event_time", "product_id", "category_id", "price", "user_id"]


def _present(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != F.lit(""))


def parse_time(text: Column) -> Column:
    """UTC instant of 'yyyy-MM-dd HH:mm:ss UTC' text, NULL when it is not one."""
    return F.when(text.rlike(TIME_TEXT),
                  F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


_PARSERS = {"event_time": parse_time, "price": parse_decimal,
            **{name: parse_integer for name in ID_FIELDS}}


def type_text_events(text_rows: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Typed event fields plus ``bad_columns``, the failing field names.

    ``carry`` names columns passed through unchanged (for example the file
    name and line number of each row).
    """
    carry = list(carry or [])
    typed = []
    bad = []
    for name in EVENT_FIELDS:
        text = F.col(name)
        if name in _PARSERS:
            value = _PARSERS[name](text)
            typed.append(F.when(_present(name), value).alias(name))
            bad.append(F.when(_present(name) & value.isNull(), F.lit(name)))
        else:
            typed.append(F.when(_present(name), text).alias(name))
    return text_rows.select(*carry, *typed, F.array_compact(F.array(*bad)).alias("bad_columns"))


def load_typed_events(text_rows: DataFrame) -> DataFrame:
    """Rows whose every present field parses, typed, with file_name and line_no."""
    typed = type_text_events(text_rows, ["file_name", "line_no"])
    return typed.where(F.size("bad_columns") == 0).drop("bad_columns")


def quarantine_event_rows(text_rows: DataFrame) -> DataFrame:
    """Rows with at least one failing field: file_name, line_no, bad_columns."""
    typed = type_text_events(text_rows, ["file_name", "line_no"])
    return typed.where(F.size("bad_columns") > 0).select("file_name", "line_no", "bad_columns")
