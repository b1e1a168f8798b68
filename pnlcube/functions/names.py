"""Keys carried in result-file and store-file paths.

Backtest engines write one file per instrument, day (or expiry week), strategy
code and chunk, and put those keys in the file name rather than in columns:

* intraday: ``<index>/<index> <YYYY-MM-DD> <code> <chunk>.parquet``
* weekly:   ``<index>/<index> <start> <end> <dte-range> <code> <chunk>.parquet``
* stored cube: ``<code>/<index>/<prefix>-<year>-<day>-<dte>-<PL basis>.parquet``
  or ``<code>/<index>/<prefix>-<year>-<s>_<e>-<PL basis>.parquet``

The functions here turn a path column into typed key columns with built-in
string functions, so a scan of billions of rows parses names inside generated
code. Each returns flat columns plus a ``_valid`` flag; the reason a name is
malformed is computed only for the rows that are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = "^[0-9]+$"
_DATE = r"\d{4}-\d{2}-\d{2}"
# Whole-name shapes: tokens separated by single spaces, dates as YYYY-MM-DD,
# the last token ending in a hyphen and an integer.
INTRADAY_NAME = rf"^[^ ]* ({_DATE}) [^ ]* [^ ]*-\d+$"
WEEKLY_NAME = rf"^[^ ]* ({_DATE}) ({_DATE}) [^ ]* [^ ]* [^ ]*-\d+$"


def file_stem(path: Column) -> Column:
    """Last path segment without a trailing ``.parquet``."""
    last = F.substring_index(path, "/", -1)
    return F.when(last.endswith(".parquet"), last.substr(F.lit(1), F.length(last) - F.lit(8))).otherwise(last)


def name_tokens(path: Column) -> Column:
    """The stem split on single spaces (two spaces give an empty token)."""
    return F.split(file_stem(path), " ")


def _date_token(tok: Column) -> Column:
    """A ``YYYY-MM-DD`` token as a date (exact widths, a real calendar day), else null."""
    shaped = (F.length(tok) == 10) & (tok.substr(5, 1) == "-") & (tok.substr(8, 1) == "-")
    return F.when(shaped, tok.try_cast("date"))


def _chunk_token(tok: Column) -> Column:
    """The integer after the last hyphen of a chunk token (``No-2`` -> 2), else null."""
    tail = F.substring_index(tok, "-", -1)
    return F.when(tok.contains("-") & tail.rlike(_DIGITS), tail.try_cast("int"))


def well_formed(path: Column, shape: str, dates: int) -> Column:
    """One regular-expression test of the whole name, plus a real-calendar check of its dates.

    Used as the row filter: filters are evaluated without common-subexpression
    elimination, so the test avoids re-splitting the name for every condition.
    """
    stem = file_stem(path)
    ok = stem.rlike(shape)
    for i in range(1, dates + 1):
        ok = ok & F.regexp_extract(stem, shape, i).try_cast("date").isNotNull()
    return F.coalesce(ok, F.lit(False))


def token(stem: Column, i: int) -> Column:
    """The ``i``-th (1-based) space-separated token, by two ``substring_index`` calls (no array)."""
    return F.substring_index(F.substring_index(stem, " ", i), " ", -1)


def intraday_columns(path: Column) -> dict[str, Column]:
    """Key columns of an intraday path, each a small expression over the split name.

    ``_valid`` is true for a well-formed name: four tokens, a ``YYYY-MM-DD``
    second token and a fourth token ending in ``-<integer>``. The keys are only
    meaningful where ``_valid`` holds. Keeping every field flat (no validity
    wrapped around each field) keeps the generated code small and lets Spark
    compute the split once per row; validity is one pattern test of the name.
    """
    stem = file_stem(path)
    d = _date_token(token(stem, 2))
    ch = _chunk_token(token(stem, 4))
    return {
        "instrument": token(stem, 1),
        "file_date": d,
        "code": token(stem, 3),
        "chunk": ch,
        "_tokens": F.size(F.split(stem, " ")),
        "_valid": well_formed(path, INTRADAY_NAME, 1),
    }


def intraday_reason(tokens: Column, file_date: Column, chunk: Column) -> Column:
    """Why an intraday name is malformed (null when it is well formed)."""
    return (
        F.when(tokens != 4, F.concat(F.lit("expected 4 name tokens, found "), tokens.cast("string")))
        .when(file_date.isNull(), F.lit("second token is not a YYYY-MM-DD date"))
        .when(chunk.isNull(), F.lit("fourth token does not end in -<integer>"))
    )


def weekly_columns(path: Column) -> dict[str, Column]:
    """Key columns of a weekly path; ``_valid`` marks six tokens, two dates and a chunk."""
    stem = file_stem(path)
    d1 = _date_token(token(stem, 2))
    d2 = _date_token(token(stem, 3))
    ch = _chunk_token(token(stem, 6))
    return {
        "instrument": token(stem, 1),
        "start_date": d1,
        "end_date": d2,
        "dte_range": F.translate(token(stem, 4), "-", "_"),
        "code": token(stem, 5),
        "chunk": ch,
        "_tokens": F.size(F.split(stem, " ")),
        "_valid": well_formed(path, WEEKLY_NAME, 2),
    }


def weekly_reason(tokens: Column, start_date: Column, end_date: Column, chunk: Column) -> Column:
    """Why a weekly name is malformed (null when it is well formed)."""
    return (
        F.when(tokens != 6, F.concat(F.lit("expected 6 name tokens, found "), tokens.cast("string")))
        .when(start_date.isNull(), F.lit("second token is not a YYYY-MM-DD date"))
        .when(end_date.isNull(), F.lit("third token is not a YYYY-MM-DD date"))
        .when(chunk.isNull(), F.lit("sixth token does not end in -<integer>"))
    )


def store_keys(path: Column) -> Column:
    """Keys of a stored cube file from its folders and hyphen-separated name.

    The name splits on every ``-`` not directly preceded by another ``-``, so a
    negative days-to-expiry field (``--1.0``) keeps its sign. Five fields give the
    intraday layout, four the weekly one; anything else is ``Invalid`` with every
    key null.
    """
    segs = F.split(path, "/")
    fields = F.split(file_stem(path), "(?<!-)-")
    n = F.size(fields)
    layout = F.when(n == 5, F.lit("Intraday")).when(n == 4, F.lit("Weekly")).otherwise(F.lit("Invalid"))
    intraday = layout == "Intraday"
    weekly = layout == "Weekly"
    valid = intraday | weekly
    return F.struct(
        F.when(valid, F.try_element_at(segs, F.lit(1))).alias("code"),
        F.when(valid, F.try_element_at(segs, F.lit(2))).alias("instrument"),
        layout.alias("layout"),
        F.when(valid, F.element_at(fields, 2).try_cast("smallint")).alias("year"),
        F.when(intraday, F.element_at(fields, 3)).alias("day"),
        F.when(intraday, F.element_at(fields, 4)).alias("dte_text"),
        F.when(intraday, F.element_at(fields, 4).try_cast("double")).alias("dte"),
        F.when(weekly, F.element_at(fields, 3)).alias("dte_range"),
        F.when(valid, F.element_at(fields, -1)).alias("pl_basis"),
        F.when(valid, F.element_at(fields, 2)).alias("year_text"),
    )
