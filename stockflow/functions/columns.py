"""Column expressions shared by the checks, the ledger and posting.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.model import QTY, TABLES


def key_text(c: str | Column) -> Column:
    """An id as decimal text, or 'null' when it is missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def row_key(table: str) -> Column:
    """Readable key of a row: its id, or 'location_id/goods_id' for balances."""
    key = TABLES[table].key
    if len(key) == 1:
        return key_text(key[0])
    return F.concat_ws("/", *[key_text(k) for k in key])


def broken(condition: Column) -> Column:
    """True only when a rule's condition is definitely false.

    A rule whose condition evaluates to NULL passes, as a SQL CHECK does;
    missing values are the business of the not-null rule.
    """
    return ~F.coalesce(condition, F.lit(True))


def rule_list(*rules: tuple[str, Column]) -> Column:
    """Names of the broken rules, in the order given, each at most once.

    Each entry is ``(name, is_broken)``; a NULL ``is_broken`` counts as not
    broken.
    """
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def any_null(*cols: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def to_qty(c: Column) -> Column:
    """Cast a sum back to the stored quantity type."""
    return c.cast(QTY)


def scaled(c: str | Column) -> Column:
    """Exact quantity in thousandths as a long, for Python stages.

    Decimal(18,3) times 1000 is an integer below 10^18, so no precision is
    lost and Python can add and compare plain integers.  Below a billion a
    double finds the same integer, several times faster than decimal arithmetic.
    """
    col = F.col(c) if isinstance(c, str) else c
    small = F.rint(col.cast("double") * 1000).cast("long")
    return F.when(F.abs(col) < 1_000_000_000, small).otherwise((col * F.lit(1000)).cast("long"))


def unscaled(c: str | Column) -> Column:
    """Inverse of :func:`scaled`."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast("decimal(20,0)") * F.lit(Decimal("0.001"))).cast(QTY)


def wall_time(value) -> Column:
    """A literal time without time zone, the same in every session."""
    return F.lit(str(value)).cast("timestamp_ntz")
