"""Report modifiers: periods, value filters, caps, pages, pivots, shares and ranks.

Global orderings (caps, pages, ranks) run on aggregated rows or as a
distributed top-k (``orderBy().limit()`` plans as TakeOrderedAndProject), so
no step sorts a whole large table on one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.joins import attach_scalar


def in_period(df: DataFrame, col: str, period: str, today: dt.date) -> DataFrame:
    """Keep rows whose date ``col`` falls in a named period ending before ``today``.

    ``"Last day"`` is [today - 1 day, today), ``"Last week"`` [today - 7 days,
    today), ``"Last month"`` [today - 1 month, today), ``"Last year"``
    [today - 1 year, today); ``"No filter"`` keeps every row.
    """
    if period == "No filter":
        return df
    end = F.lit(today)
    starts = {
        "Last day": F.date_sub(end, 1),
        "Last week": F.date_sub(end, 7),
        "Last month": F.add_months(end, -1),
        "Last quarter": F.add_months(end, -3),
        "Last year": F.add_months(end, -12),
    }
    if period not in starts:
        raise ValueError(f"unknown period {period!r}")
    c = F.col(col)
    return df.where((c >= starts[period]) & (c < end))


def apply_filters(df: DataFrame, values: Mapping[str, Iterable] | None = None,
                  ranges: Mapping[str, tuple] | None = None) -> DataFrame:
    """Dashboard filters: ``values`` keeps rows whose column is one of the listed
    values; ``ranges`` keeps rows with ``low <= column <= high`` (either end may be None)."""
    for col, allowed in (values or {}).items():
        df = df.where(F.col(col).isin(list(allowed)))
    for col, (low, high) in (ranges or {}).items():
        if low is not None:
            df = df.where(F.col(col) >= F.lit(low))
        if high is not None:
            df = df.where(F.col(col) <= F.lit(high))
    return df


def filter_options(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Distinct non-null values offered by each filter, as ``(filter, value)`` text rows; ``df`` is read once."""
    options = F.array(*[F.struct(F.lit(name).alias("filter"), expr.cast("string").alias("value")) for name, expr in columns.items()])
    return df.select(F.inline(options)).where(F.col("value").isNotNull()).distinct()


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (a distributed top-k)."""
    return df.orderBy(*order).limit(n)


def page(df: DataFrame, order: Sequence[Column], size: int, number: int = 1) -> DataFrame:
    """Page ``number`` (1-based) of ``size`` rows by ``order``, each carrying
    ``total_rows``, the row count of the whole input."""
    if number < 1:
        raise ValueError("pages are numbered from 1")
    rows = df.orderBy(*order).offset((number - 1) * size).limit(size) if number > 1 \
        else df.orderBy(*order).limit(size)
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    return attach_scalar(rows, total).orderBy(*order)


def pivot_counts(df: DataFrame, x: str | Sequence[str], series: str, values: Mapping[str, str]) -> DataFrame:
    """One column per series value, holding the row count; null where there is none.

    ``values`` maps each output column name to the series value it counts.
    """
    keys = [x] if isinstance(x, str) else list(x)
    aggs = [F.sum(F.when(F.col(series) == v, F.lit(1).cast("bigint"))).alias(name)
            for name, v in values.items()]
    return df.groupBy(*keys).agg(*aggs)


def share_of_total(df: DataFrame, metric: str, name: str = "share") -> DataFrame:
    """``metric`` divided by its total over all rows of an aggregated frame."""
    total = F.sum(F.col(metric)).over(Window.partitionBy())
    return df.withColumn(name, F.col(metric).cast("double") / total.cast("double"))


def dense_rank_within(df: DataFrame, metric: str, n: int, descending: bool = True, name: str = "dr") -> DataFrame:
    """Rows whose dense rank by ``metric`` is at most ``n``; ties keep every row.

    Only the ``n`` best distinct values are numbered, then rows are joined to them.
    Rows without a ``metric`` have no rank and drop out.
    """
    order = F.col(metric).desc() if descending else F.col(metric).asc()
    best = df.where(F.col(metric).isNotNull()).select(metric).distinct().orderBy(order).limit(n)
    return df.join(best.withColumn(name, F.row_number().over(Window.orderBy(order))), metric).select(*df.columns, name)


def percentile_rank(df: DataFrame, metric: str, name: str = "pct_rank") -> DataFrame:
    """Each row's average rank by ``metric`` (1-based, ascending, tied values
    share the mean of their ranks) divided by the number of rows.

    The ranks come from a histogram of the metric's distinct values, whose
    running sum gives every value's rank range; the histogram is joined back,
    so rows are never sorted as a whole.
    """
    hist = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(metric)).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        metric, "_n",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_cells"),
    ).select(
        metric,
        ((F.col("_before") + (F.col("_n") + 1) / 2.0) / F.col("_cells")).alias(name),
    )
    return df.join(hist, on=metric, how="inner")
