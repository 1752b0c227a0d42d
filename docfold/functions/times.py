"""Timestamps: literals, change predicates and ISO text.

Source tables keep times as ``timestamp_ntz``.  Literals are built as
``TIMESTAMP_NTZ`` so that no session time zone is ever applied to them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_text(value: str | datetime) -> str:
    """Normalise a mark or run time to ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""
    if isinstance(value, datetime):
        return value.isoformat(sep=" ")
    return str(value).replace("T", " ")


def ntz(value: str | datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{ts_text(value)}'")


def after(col: str | Column, mark: str | datetime) -> Column:
    """Strictly later than the mark; a null time is never after it.

    The result is null for a null time, which ``where`` treats as false; wrap
    it in :func:`is_after` where it is negated or combined with ``NOT``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c > ntz(mark)


def is_after(col: str | Column, mark: str | datetime) -> Column:
    """Null-free form of :func:`after`: false for a null time."""
    return F.coalesce(after(col, mark), F.lit(False))


def any_after(cols: list[str], mark: str | datetime) -> Column:
    """True when any of the time columns is strictly after the mark, else false or
    null.  For ``where`` only: plain comparisons reach the file scan."""
    out = after(cols[0], mark)
    for c in cols[1:]:
        out = out | after(c, mark)
    return out


def iso_text(col: str | Column) -> Column:
    """ISO text of a timestamp: ``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` only
    when the microseconds are not zero; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    # The cast leaves times without zone as they are; date_format would read them in
    # the session's zone and shift those that its clock skips.
    text = F.translate(c.cast("string"), " ", "T")
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def iso_literal(value: str | datetime) -> str:
    """ISO text of a run time given as a Python value, same rule as
    :func:`iso_text`."""
    dt = value if isinstance(value, datetime) else datetime.fromisoformat(ts_text(value))
    base = dt.strftime("%Y-%m-%dT%H:%M:%S")
    return base if dt.microsecond == 0 else f"{base}.{dt.microsecond:06d}"
