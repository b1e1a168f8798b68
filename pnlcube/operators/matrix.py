"""Two-axis matrices ("heat maps") over a long table, kept long until the last step.

A matrix is a set of cells ``(group, row_value, col_value, value)``. Every
row label is paired with every column label of the same group (absent pairs
become 0), labels get their place in natural order, and totals are computed
from the rounded cells, as a report shows them. Only the final, small, wide
form uses ``pivot`` with an explicit label list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlcube.functions.columns import col, exact_sum, label_sort_key, round_half_even

# Largest number of column labels a wide matrix may have.
MAX_WIDE_COLUMNS = 10_000


def _sorted_labels(c) -> "F.Column":
    """Aggregate: distinct labels of a group as an array of (sort key, label) structs, in natural order."""
    return F.array_sort(F.collect_set(F.struct(label_sort_key(c).alias("k"), c.alias("v"))))


def dense_cells(
    rows: DataFrame,
    group_cols: list[str],
    row_axis: str,
    col_axis: str,
    value_exprs: dict,
    fill: dict | None = None,
    positions: bool = True,
) -> DataFrame:
    """Aggregate ``rows`` into cells and pair every row label with every column label of its group.

    ``value_exprs`` maps output name -> aggregate expression. Absent pairs get
    ``fill`` (default 0); a present cell keeps its aggregate, null included.

    Plan: one aggregate to cells and one that gathers each group's sorted
    labels; two ``posexplode`` calls lay out the grid from the labels alone, and
    one aggregate brings grid and cells together, so the work is linear in the
    size of the matrix and a group's cells are never held in one row.
    """
    names = list(value_exprs)
    cells = rows.groupBy(*group_cols, col(row_axis).alias("_r"), col(col_axis).alias("_c")).agg(
        *[e.alias(n) for n, e in value_exprs.items()]
    )
    labels = cells.groupBy(*group_cols).agg(_sorted_labels(F.col("_r")).alias("_rows"), _sorted_labels(F.col("_c")).alias("_cols"))
    grid = labels.select(*group_cols, F.posexplode("_rows").alias("_rp", "_rl"), "_cols").select(
        *group_cols, "_rp", F.col("_rl.v").alias("_r"), F.posexplode("_cols").alias("_cp", "_cl")
    )
    grid = grid.select(*group_cols, "_r", F.col("_cl.v").alias("_c"), F.col("_rp") + 1, F.col("_cp") + 1, F.lit(False), *[F.lit(None)] * len(names))
    real = cells.select(*group_cols, "_r", "_c", F.lit(None).cast("int"), F.lit(None).cast("int"), F.lit(True), *names)
    both = grid.toDF(*group_cols, "_r", "_c", "_rp", "_cp", "_real", *names).union(real)
    fill = fill if fill is not None else {n: 0.0 for n in names}
    merged = both.groupBy(*group_cols, "_r", "_c").agg(
        F.max("_rp").alias("_rp"), F.max("_cp").alias("_cp"), F.max("_real").alias("_real"), *[F.max(n).alias(n) for n in names]
    )
    return merged.select(
        *group_cols,
        F.col("_r").alias("row_value"),
        F.col("_c").alias("col_value"),
        *[F.when(F.col("_real"), F.col(n)).otherwise(F.lit(fill.get(n))).alias(n) for n in names],
        *([F.col("_rp").alias("row_position"), F.col("_cp").alias("col_position")] if positions else []),
    )


def sum_matrix(rows: DataFrame, group_cols: list[str], row_axis: str, col_axis: str, value: str = "points") -> DataFrame:
    """Cells = sum of ``value`` rounded to 0 decimals half to even (0 when absent), with positions."""
    cells = dense_cells(rows, group_cols, row_axis, col_axis, {"value": F.coalesce(exact_sum(col(value)), F.lit(0.0))})
    return cells.withColumn("value", round_half_even(F.col("value"), 0))


def with_totals(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add a grand-total row, column and corner per group, summed from the rounded cells.

    Uses one ``GROUPING SETS`` aggregate over the cells; ``grouping()`` tells a
    total from a null label.
    """
    base = cells.select(*group_cols, "row_value", "col_value", "value")
    keys = [*group_cols, "row_value", "col_value"]
    sets = [keys, [*group_cols, "row_value"], [*group_cols, "col_value"], list(group_cols)]
    agg = base.groupingSets(sets, *keys).agg(
        exact_sum(F.col("value")).alias("value"),
        F.grouping("row_value").alias("_gr"),
        F.grouping("col_value").alias("_gc"),
    )
    return agg.select(
        *group_cols,
        "row_value",
        "col_value",
        (F.col("_gr") == 1).alias("is_row_total"),
        (F.col("_gc") == 1).alias("is_col_total"),
        (F.col("value") + F.lit(0.0)).alias("value"),
    )


def wide(cells: DataFrame, group_cols: list[str], labels: list[str], value: str = "value") -> DataFrame:
    """Pivot cells to one column per column label, labels given in display order.

    The label list must be passed (and capped), so the pivot needs no extra
    job to discover values and its width is known.
    """
    if len(labels) > MAX_WIDE_COLUMNS:
        raise ValueError(f"{len(labels)} column labels exceed the wide-matrix limit of {MAX_WIDE_COLUMNS}")
    return (
        cells.groupBy(*group_cols, "row_value", "row_position")
        .pivot("col_value", labels)
        .agg(F.first(F.struct(F.col(value).alias("v"))).getField("v"))
        .orderBy(*group_cols, "row_position")
    )


def _quoted(label: Column) -> Column:
    """A label as a CSV cell; null is an empty cell without quotation marks."""
    return F.coalesce(F.concat(F.lit('"'), F.replace(label, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))


def matrix_lines(report: DataFrame, corner: str, total: str) -> DataFrame:
    """(code, place, value): the CSV lines of every code's matrix, from the rows of ``with_totals``.

    The header is made of the code's own column labels in natural order, so codes
    may have any labels and any number of them. A line holds one row's cells.
    """
    number = F.when(F.abs("value") < 1e15, F.col("value").cast("bigint").cast("string")).otherwise(F.col("value").cast("string"))
    cell = F.struct("is_col_total", label_sort_key(F.col("col_value")).alias("key"), F.col("col_value").alias("label"), number.alias("number"))
    rows = report.groupBy("code", "is_row_total", "row_value").agg(F.array_sort(F.collect_list(cell)).alias("cells"))
    name = F.when(F.col("is_row_total"), F.lit(f'"{total}"')).otherwise(_quoted(F.col("row_value")))
    line = F.concat_ws(",", name, F.array_join(F.transform("cells", lambda c: c["number"]), ","))
    labels = F.transform("cells", lambda c: F.when(c["is_col_total"], F.lit(f'"{total}"')).otherwise(_quoted(c["label"])))
    header = F.concat_ws(",", F.lit(f'"{corner}"'), F.array_join(labels, ","))
    key = label_sort_key(F.col("row_value"))
    lines = rows.select("code", F.struct(F.when(F.col("is_row_total"), 2).otherwise(1).alias("part"), key.alias("key")).alias("place"), line.alias("value"))
    first = rows.where("is_row_total").select("code", F.struct(F.lit(0).alias("part"), key.alias("key")).alias("place"), header.alias("value"))
    return lines.union(first)


def filter_lines(selection: DataFrame) -> DataFrame:
    """(code, place, value): the CSV lines of every code's filter table: a column per dimension, values listed down, padded with ``""``.

    ``selection`` holds (code, dimension, value) rows.
    """
    listed = F.transform(F.array_sort(F.collect_list(F.struct(label_sort_key(F.col("value")).alias("key"), "value"))), lambda v: _quoted(v["value"]))
    columns = selection.groupBy("code", "dimension").agg(listed.alias("values"))
    tables = columns.groupBy("code").agg(F.array_sort(F.collect_list(F.struct("dimension", "values"))).alias("columns"))
    depth = F.array_max(F.transform("columns", lambda c: F.size(c["values"])))
    rows = tables.select("code", "columns", F.explode(F.sequence(F.lit(0), depth)).alias("place"))
    cell = F.transform("columns", lambda c: F.when(F.col("place") == 0, _quoted(c["dimension"])).otherwise(F.coalesce(F.get(c["values"], F.col("place") - 1), F.lit('""'))))
    return rows.select("code", "place", F.array_join(cell, ",").alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    """One text file per code, in the folder ``code=<code>`` below ``path``, its lines in order."""
    ordered = lines.repartition("code").sortWithinPartitions("code", "place").select("value", "code")
    ordered.write.mode("errorifexists").partitionBy("code").text(path)


__all__ = [
    "dense_cells",
    "filter_lines",
    "matrix_lines",
    "sum_matrix",
    "wide",
    "with_totals",
    "write_lines",
]
