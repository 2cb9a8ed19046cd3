"""Byte and text helpers for stored snapshot bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def decode_utf8(body: Column) -> Column:
    """Body bytes as UTF-8 text, whatever charset the document declares.

    Each maximal ill-formed byte sequence becomes one U+FFFD and a leading
    byte-order mark is dropped.
    """
    text = F.call_function("make_valid_utf8", body.cast("string"))
    return F.when(F.startswith(text, F.lit(BOM)), F.substring(text, 2, 2147483647)).otherwise(text)


def is_valid_utf8(body: Column) -> Column:
    return F.call_function("is_valid_utf8", body.cast("string"))


def code_points(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)


def is_blank(text: Column) -> Column:
    """True when the text is white space only (and not empty)."""
    return (F.length(text) > 0) & text.rlike(r"^\s+$")
