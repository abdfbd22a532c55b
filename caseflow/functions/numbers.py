"""Numeric expressions: text to numbers and per-capita rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_number(text: Column | str, kind: str = "bigint", markers: tuple[str, ...] = (), blank_is_missing: bool = True) -> Column:
    """Read numeric text, failing the job on anything that is not a number.

    Surrounding white space is ignored.  Any of ``markers`` (compared after
    trimming) gives NULL, and so does blank text unless ``blank_is_missing`` is
    off; NULL stays NULL.
    """
    trimmed = F.trim(_col(text))
    pattern = WHOLE_NUMBER if kind in ("bigint", "int", "long", "integer") else DECIMAL_NUMBER
    missing = trimmed.isNull() | ((trimmed == "") & F.lit(blank_is_missing))
    for marker in markers:
        missing = missing | (trimmed == marker.strip())
    bad = F.raise_error(F.concat(F.lit("not a number: '"), trimmed, F.lit("'")))
    return (
        F.when(missing, F.lit(None).cast(kind))
        .when(trimmed.rlike(pattern), trimmed.cast(kind))
        .otherwise(bad.cast(kind))
    )


def per_capita(scale: float, population: Column | str, value: Column | str) -> Column:
    """``(scale / population) * value``; unknown or zero population gives NULL."""
    return F.try_divide(F.lit(float(scale)), _col(population).cast("double")) * _col(value)
