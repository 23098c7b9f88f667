"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values at or above this are fill values written by some climate models.
FILL_VALUE_LIMIT = 1e30
# 0 degrees Celsius in Kelvin.
KELVIN_OFFSET = 273.15
# Meteorological seasons, indexed by (month % 12) // 3.
SEASONS = ("DJF", "MAM", "JJA", "SON")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid(v) -> Column:
    """True when ``v`` is a usable measure: not NULL, NaN, infinite or a fill value.

    ``NaN`` compares greater than every number in Spark, so the upper bound
    also rejects it.
    """
    v = _col(v)
    return (v < F.lit(FILL_VALUE_LIMIT)) & (v > F.lit(float("-inf")))


def is_missing(v) -> Column:
    """The negation of :func:`is_valid`, with NULL counted as missing."""
    return F.coalesce(~is_valid(v), F.lit(True))


def mask_invalid(v) -> Column:
    """NULL for NaN, +/-inf and fill values; the value otherwise."""
    return F.when(is_valid(v), _col(v))


def standardize_longitude(lon) -> Column:
    """Longitudes above 180 move to the -180..180 convention; 180 stays."""
    lon = _col(lon)
    return F.when(lon > 180, lon - 360).otherwise(lon)


def prepare_weight_longitude(x) -> Column:
    """The weights table labels one column 180.125; it is the cell -179.875."""
    x = _col(x)
    return F.when(x == F.lit(180.125), F.lit(-179.875)).otherwise(x)


def kelvin_to_celsius(v, dtype: str = "double") -> Column:
    """Subtract 273.15 before a threshold test, in the precision of ``dtype``: ``float`` keeps a FLOAT column one."""
    return _col(v).cast(dtype) - F.lit(KELVIN_OFFSET).cast(dtype)


def season_of(month) -> Column:
    """DJF, MAM, JJA or SON from a month number; December stays in its own year."""
    month = _col(month)
    idx = F.pmod(month, F.lit(12)).cast("int") / 3
    seasons = F.array(*[F.lit(s) for s in SEASONS])
    return F.when(month.between(1, 12),
                  F.element_at(seasons, F.floor(idx).cast("int") + 1))


def time_horizon(years) -> Column:
    """'first-last' of a year list by position; NULL for a NULL or empty list."""
    years = _col(years)
    return F.when(F.size(years) > 0,
                  F.concat_ws("-", F.element_at(years, 1).cast("string"),
                              F.element_at(years, -1).cast("string")))


def years_text(years) -> Column:
    """A year list as text in the form '[1986, 1987]'."""
    years = _col(years)
    return F.concat(F.lit("["), F.array_join(F.transform(years, lambda y: y.cast("string")), ", "),
                    F.lit("]"))


def render_template(template: str, **fields) -> Column:
    """Fill ``{name}`` placeholders of ``template`` from columns.

    ``{{name}}`` survives as a literal ``{name}``, so an input template can
    keep its ``{year}`` open for a later pass.  Field text is inserted as is.
    """
    parts: list[Column] = []
    i, buf = 0, []
    while i < len(template):
        ch = template[i]
        if template.startswith("{{", i):
            end = template.index("}}", i)
            buf.append("{" + template[i + 2:end] + "}")
            i = end + 2
        elif ch == "{":
            end = template.index("}", i)
            if buf:
                parts.append(F.lit("".join(buf)))
                buf = []
            name = template[i + 1:end]
            parts.append(_col(fields.get(name, name)).cast("string"))
            i = end + 1
        else:
            buf.append(ch)
            i += 1
    if buf:
        parts.append(F.lit("".join(buf)))
    return F.concat(*parts)


def lattice_key(v, step: float = 0.125) -> Column:
    """Integer key of a coordinate on a lattice of ``step`` degrees.

    Grid centres are odd multiples of 1/8 degree, exact in binary, so
    rounding to the lattice gives exact equi-join keys.
    """
    return F.round(_col(v) / F.lit(step)).cast("long")
