"""Backtest result rows: file-name keys as columns, normalised names and types.

A backtest writes one result file per instrument, day and strategy code (and per
chunk of its parameter grid). The keys of a row live in the file name, so
ingestion turns the name into columns and sets aside rows whose name does not
follow the layout, with the reason, instead of failing the whole load.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlcube.functions.columns import INTRADAY_MEASURES, PARAM_COLUMNS, PARAM_NAMES, WEEKLY_MEASURES, col, nan_to_null
from pnlcube.functions.names import intraday_columns, intraday_reason, weekly_columns, weekly_reason


class Ingested(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def _params() -> list:
    return [col(p).cast("string").alias(n) for p, n in zip(PARAM_COLUMNS, PARAM_NAMES)]


def _measure_cols(df: DataFrame, names: list[str]) -> list:
    """Measures as doubles, NaN as null; a column the file lacks is null."""
    have = set(df.columns)
    out = []
    for m in names:
        c = nan_to_null(col(m).cast("double")) if m in have else F.lit(None).cast("double")
        out.append(c.alias(m.lower()))
    return out


def result_values(raw: DataFrame) -> list:
    """The parameter and measure columns of intraday result rows as ``ingest_intraday`` gives them."""
    return [*_params(), *_measure_cols(raw, INTRADAY_MEASURES)]


def with_keys(raw: DataFrame, keys: dict) -> DataFrame:
    """``raw`` plus the parsed name keys (and ``_tokens``, ``_valid``)."""
    return raw.select("*", *[c.alias(n) for n, c in keys.items()])


def ingest_intraday(raw: DataFrame) -> Ingested:
    """Intraday result rows with name tokens as columns; malformed names quarantined.

    Repeated rows stay. Parameters are copied as text with ``P_`` removed, and
    NaN measures become null.
    """
    k = with_keys(raw, intraday_columns(F.col("file_path")))
    good = k.where(F.col("_valid")).select(
        "file_path",
        "instrument",
        "file_date",
        "code",
        "chunk",
        *_params(),
        F.col("Date").cast("date").alias("trade_date"),
        F.col("DTE").cast("tinyint").alias("dte"),
        *_measure_cols(raw, INTRADAY_MEASURES),
    )
    bad = k.where(~F.col("_valid")).select(
        *[col(c) for c in raw.columns],
        intraday_reason(F.col("_tokens"), F.col("file_date"), F.col("chunk")).alias("reason"),
    )
    return Ingested(good, bad)


def ingest_weekly(raw: DataFrame) -> Ingested:
    """Weekly result rows with the six name tokens as columns; malformed names quarantined."""
    k = with_keys(raw, weekly_columns(F.col("file_path")))
    good = k.where(F.col("_valid")).select(
        "file_path",
        "instrument",
        "start_date",
        "end_date",
        "dte_range",
        "code",
        "chunk",
        *_params(),
        *_measure_cols(raw, WEEKLY_MEASURES),
    )
    bad = k.where(~F.col("_valid")).select(
        *[col(c) for c in raw.columns],
        weekly_reason(F.col("_tokens"), F.col("start_date"), F.col("end_date"), F.col("chunk")).alias("reason"),
    )
    return Ingested(good, bad)
