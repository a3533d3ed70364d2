"""Scalar rules as native Column expressions (whole-stage code generation, no Python UDF)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(value: Column | str) -> Column:
    """A double as BIGINT when it is whole and in range, else null (NaN and infinity too)."""
    v = _col(value)
    return F.when(v % 1 == 0, v.try_cast("bigint"))


def matchup_label(home: Column | str, visitor: Column | str) -> Column:
    """``HOME vs VISITOR``, texts exactly as stored."""
    return F.concat(_col(home), F.lit(" vs "), _col(visitor))


def matchup_teams(label: Column | str) -> Column:
    """The two team texts of a matchup label, as an array ``[home, visitor]``."""
    return F.split(_col(label), " vs ", 2)


def na_text(value: Column | str) -> Column:
    """The value as text, with ``NA`` for a missing value."""
    return F.coalesce(_col(value).cast("string"), F.lit("NA"))


def score_line(home: Column | str, home_score: Column | str,
               visitor: Column | str, visitor_score: Column | str) -> Column:
    """``HOME 7 - VISITOR 3``; any missing part is written ``NA``."""
    return F.concat_ws(" ", na_text(home), na_text(home_score), F.lit("-"),
                       na_text(visitor), na_text(visitor_score))


_CLOCK = r"^([0-9]{1,2}):([0-9]{2})$"


def clock_seconds(clock: Column | str) -> Column:
    """Seconds left for an ``M:SS`` or ``MM:SS`` clock; null for null or other text."""
    c = _col(clock)
    minutes = F.regexp_extract(c, _CLOCK, 1).cast("int")
    seconds = F.regexp_extract(c, _CLOCK, 2).cast("int")
    return F.when(c.rlike(_CLOCK), minutes * 60 + seconds)


def clock_display(clock: Column | str) -> Column:
    """The clock text without its leading zeros: ``07:52`` -> ``7:52``, ``0:45`` -> ``:45``."""
    return F.regexp_replace(_col(clock), r"^0+", "")


def clamp(value: Column | str, lo: float = 10, hi: float = 110) -> Column:
    """Limits a value to ``[lo, hi]``; a missing value stays missing."""
    v = _col(value)
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(lo)), F.lit(hi)))


def fixed_width_bin(value: Column | str, width: int, closed: str = "right") -> tuple[Column, Column]:
    """Bins of ``width`` from 0: right-closed ones, the first also holding 0, or left-closed ones.

    Returns ``(bin_index, bin_label)``: for ``v >= 0`` the index is
    ``max(ceil(v / width) - 1, 0)`` and the label ``i*w-(i+1)*w-1`` (``0-4``); a null or
    negative value gives null for both. With ``closed="left"`` the index is ``floor(v / width)``, and a
    whole number lies in the bin whose label holds it.
    """
    if closed not in ("left", "right"):
        raise ValueError(f"closed must be left or right, not {closed!r}")
    v = _col(value)
    index = F.floor(v / F.lit(width)).cast("int") if closed == "left" else F.when(v >= 0, F.greatest(F.ceil(v / F.lit(width)) - 1, F.lit(0)).cast("int"))
    label = F.concat((index * width).cast("string"), F.lit("-"),
                     ((index + 1) * width - 1).cast("string"))
    return index, label


def percent(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """``part`` as a percentage of ``whole``, rounded half to even.

    The part is multiplied first: a ratio such as 23 of 160 has no exact double, and its tie
    would be lost.
    """
    return F.bround(_col(part) * 100.0 / _col(whole), digits)


def plain_number(value: Column | str, digits: int = 1) -> Column:
    """A number rounded half to even and written without trailing zeros (``35``, ``35.2``)."""
    text = F.bround(_col(value), digits).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def row_label(fields: Sequence[tuple[str, Column | str]], sep: str = " <br>") -> Column:
    """``Name: value`` parts joined by ``sep``; a missing value is written ``NA``."""
    parts = [F.concat(F.lit(f"{name}: "), na_text(value)) for name, value in fields]
    return F.concat_ws(sep, *parts)
