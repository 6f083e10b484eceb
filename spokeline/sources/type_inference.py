"""Column types of text tables nobody has declared, from all of their values.

Every value rules out the types it doesn't fit; what a column's values rule
out is combined with a bitwise OR, an aggregate that Spark computes in parts.
So all values count, also a single odd one at the end of a large file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMBER = "-?(0|[1-9][0-9]*)"
DOUBLE_DIGITS = 15

# Types in the order in which they are tried, with the form their values have.
FORMS = {
    "bigint": NUMBER,
    "double": NUMBER + "([.][0-9]+)?",
    "date": DATE,
    "timestamp_ntz": DATE + "[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?",
}


@dataclass(frozen=True)
class ColumnSummary:
    name: str
    data_type: str
    row_count: int
    null_count: int


def _ruled_out(value: Column) -> Column:
    """The types that ``value`` doesn't fit, as bits in the order of ``FORMS``.

    A value has the first form that matches, so most are matched once or
    twice.  Only a whole number can fit two types.
    """
    bits = {t: 1 << i for i, t in enumerate(FORMS)}

    # A number has at most one sign and one point.
    digits = F.length(value) - value.startswith("-").cast("int") - value.contains(".").cast("int")

    def fits(data_type: str) -> Column:
        exact = digits <= DOUBLE_DIGITS if data_type == "double" else value.try_cast(data_type).isNotNull()
        return F.when(exact, bits[data_type]).otherwise(0)

    out = F.lit(sum(bits.values()))
    for t in reversed(FORMS):
        found = fits("bigint") + fits("double") if t == "bigint" else fits(t)
        # \z, since $ also matches before a line break at the end.
        out = F.when(value.rlike(f"^{FORMS[t]}\\z"), sum(bits.values()) - found).otherwise(out)
    return out


def summarise_columns(raw: DataFrame) -> list[ColumnSummary]:
    """Type, rows and nulls of each text column of ``raw``, in one pass.

    A column gets the first type that all its values fit: ``bigint``,
    ``double`` (at most 15 digits), ``date``, ``timestamp_ntz``, else
    ``string``.  Only values that lose nothing fit: numbers with needless
    leading zeros, a plus sign, an exponent or white space stay text, as does
    empty text.  Nulls rule out nothing; a column of nulls is text.
    """
    columns = [F.col(f"`{c.replace('`', '``')}`") for c in raw.columns]
    ruled_out = [F.bit_or(F.when(c.isNotNull(), _ruled_out(c))) for c in columns]
    rows, *found = raw.agg(F.count(F.lit(1)), *ruled_out, *[F.count(c) for c in columns]).first()
    out = []
    for i, name in enumerate(raw.columns):
        bits, values = found[i], found[len(columns) + i]
        fitting = [t for k, t in enumerate(FORMS) if values and not bits >> k & 1]
        out.append(ColumnSummary(name, fitting[0] if fitting else "string", rows, rows - values))
    return out


def typed(raw: DataFrame, columns: list[ColumnSummary]) -> DataFrame:
    """``raw`` with its text columns cast to the types found for them."""
    names = [f"`{c.name.replace('`', '``')}`" for c in columns]
    return raw.select(*[F.col(n).cast(c.data_type).alias(c.name) for n, c in zip(names, columns, strict=True)])
