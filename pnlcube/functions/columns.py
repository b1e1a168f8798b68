"""Column-level helpers shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so
it stays inside whole-stage code generation; nothing is evaluated on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parameters start with this prefix; measures end with MEASURE_SUFFIX.
PARAM_PREFIX = "P_"
MEASURE_SUFFIX = "PNL"
PORTFOLIO_MEASURE_SUFFIX = "_PNL"

# The five strategy parameters of a result row, and their unprefixed names.
PARAM_COLUMNS = ["P_Strategy", "P_StartTime", "P_EndTime", "P_SL", "P_TP_Pct"]
PARAM_NAMES = ["strategy", "start_time", "end_time", "sl", "tp_pct"]

# Measure columns of the intraday and weekly result tables, in table order.
INTRADAY_MEASURES = ["CE_PNL", "PE_PNL", "Hedge_PNL", "Total_PNL"]
WEEKLY_MEASURES = ["CE_PNL", "PE_PNL", "Total_PNL"]

# Text of a null label wherever values are listed or sorted as text.
NULL_LABEL = "None"

# A label that is a plain number, optionally followed by a unit suffix.
NUMBER_LABEL = r"^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$"


def q(name: str) -> str:
    """Backtick-quote a column name (names hold dots and spaces)."""
    return "`" + name.replace("`", "``") + "`"


def dimension_name(column: str, taken: set[str] = frozenset()) -> str:
    """``P_StartTime`` -> ``start_time``, ``P_TP_Pct`` -> ``tp_pct``; keeps the ``p_`` where the name is ``taken``."""
    name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", column.removeprefix(PARAM_PREFIX)).lower()
    return f"p_{name}" if name in taken else name


def col(name: str) -> Column:
    return F.col(q(name))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; Spark orders NaN above every number and treats NaN > 0 as true."""
    return F.when(~F.isnan(c), c)


def measure(c: Column) -> Column:
    """A PnL value with NaN and null both read as 0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


# Running totals of a series count in integer millionths: exact, so comparisons
# with earlier peaks come out the same in any order of addition.
MICROS = 1_000_000.0


def to_micros(c: Column) -> Column:
    """A PnL value as integer millionths (null stays null)."""
    return F.rint(c * F.lit(MICROS)).cast("bigint")


def from_micros(c: Column) -> Column:
    return c.cast("double") / F.lit(MICROS)


def exact_sum(c: Column) -> Column:
    """Aggregate: the sum of a PnL column to twelve decimals, exact in any order, as a double (null if no values)."""
    return F.sum(c.cast("decimal(28,12)")).cast("double")


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Scale, round half to even, unscale; ``+ 0.0`` turns -0.0 into 0.0.

    ``bround`` rounds the decimal text (1.015 -> 1.02); this rounds the scaled
    binary value (1.015 * 100 = 101.4999... -> 1.01), which is what numeric
    array libraries print.
    """
    if digits == 0:
        return F.rint(c) + F.lit(0.0)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def label_text(c: Column) -> Column:
    """A dimension value as text: numbers in plain decimal, null as ``None``."""
    return F.coalesce(c.cast("string"), F.lit(NULL_LABEL))


def _digits_by_value(text: Column) -> Column:
    """``text`` with every digit run led by \\x01 and its length, so that runs of any length compare by value.

    The marker sorts below every printable character, so digit runs come first.
    """

    def part(x: Column) -> Column:
        digits = F.regexp_replace(x, "^0+(?=\\d)", "")
        return F.when(x.rlike(r"^\d"), F.concat(F.lit("\u0001"), F.lpad(F.length(digits).cast("string"), 10, "0"), digits)).otherwise(x)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(r"\d+|\D+"), F.lit(0)), part), "")


def label_sort_key(c: Column, natural: bool = True) -> Column:
    """Sort key of the mixed label order used for matrix axes and default choices.

    Plain numbers first, by value; then number-plus-suffix labels (``25%``,
    ``1.5x``) by suffix, then value; then other text, digit runs compared by
    value when ``natural`` is set, else by code point. Ties fall back to the text.
    Null sorts as the text ``None``.
    """
    text = label_text(c)
    matched = text.rlike(NUMBER_LABEL)
    number = F.when(matched, F.regexp_extract(text, NUMBER_LABEL, 1).cast("double"))
    suffix = F.regexp_extract(text, NUMBER_LABEL, 2)
    cls = F.when(~matched, F.lit(2)).when(suffix == "", F.lit(0)).otherwise(F.lit(1))
    other = _digits_by_value(text) if natural else text
    key_text = F.when(cls == 0, F.lit("")).when(cls == 1, suffix).otherwise(other)
    return F.struct(
        cls.alias("cls"),
        key_text.alias("text"),
        number.alias("number"),
        text.alias("raw"),
    )


def null_safe_in(c: Column, values: list) -> Column:
    """``c`` is in ``values``; a null entry matches a null cell; ``[]`` matches nothing."""
    non_null = [v for v in values if v is not None]
    cond = F.lit(False)
    if non_null:
        cond = c.isin(non_null)
    if any(v is None for v in values):
        cond = cond | c.isNull()
    return F.coalesce(cond, F.lit(False))
