"""Skew-safe ordered scans per key: running totals, running maxima, lag, offsets.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of one key
into one task.  Ledgers have hot keys (a clearing account can hold a third
of all lines), so these scans split each key's rows into *chunks* of its
order range:

1. per (key, chunk) totals are aggregated with map-side partial aggregation;
2. a small window over the chunk totals of each key gives every chunk the
   sum (or max) of all earlier chunks, combined with an optional base value
   per key (stored state);
3. that carry-in value becomes one extra *carry row* per chunk, unioned
   with the chunk's rows and ordered before them, and one window over
   (key, chunk) scans the chunk starting from its carry row.

The big rows therefore shuffle exactly once (into the final window, with no
join after it, which matters for collated keys whose joins repartition by
collation key), and no task sees more than one chunk of a hot key.
``chunk`` must be a list of columns whose lexicographic order follows the
row order within a key (for example ``floor(request_id / width)``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.keys import checked_long

DEFAULT_CHUNK_WIDTH = 1 << 20

_AGG = {"sum": F.sum, "exact_sum": F.sum, "max": F.max, "min": F.min}
_EXACT = "decimal(38,0)"


def _combine(kind: str, left: Column, right: Column) -> Column:
    if kind in ("sum", "exact_sum"):
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
    if kind == "max":
        return F.greatest(left, right)
    return F.least(left, right)


def chunk_of(col: str | Column, width: int = DEFAULT_CHUNK_WIDTH) -> Column:
    """A chunk number for a non-negative integer order column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("long")


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk: Sequence[Column],
    measures: dict[str, tuple[str, Column]],
    inclusive: bool = True,
    base: DataFrame | None = None,
    base_values: dict[str, str] | None = None,
) -> DataFrame:
    """Add one running aggregate column per entry of ``measures``.

    ``measures`` maps an output name to ``(kind, column)`` with kind one of
    ``sum``, ``exact_sum`` (summed as a 38-digit decimal and checked to fit
    in 64 bits, failing the job otherwise, whatever the ANSI setting),
    ``max`` or ``min``.  The output for a row is the aggregate over
    the rows of its key that come before it in ``order`` (and the row itself
    when ``inclusive``), combined with ``base[base_values[name]]`` when a
    base frame keyed by ``keys`` is given.  ``sum`` outputs start from 0;
    ``max``/``min`` outputs are NULL when nothing precedes and no base exists.
    """
    base_values = base_values or {}
    chunk_cols = [f"_chunk{i}" for i in range(len(chunk))]
    staged = df
    for name, c in zip(chunk_cols, chunk):
        staged = staged.withColumn(name, c)
    for name, (kind, col) in measures.items():
        staged = staged.withColumn(f"_m_{name}", col.cast(_EXACT) if kind == "exact_sum" else col)
    part = [*keys, *chunk_cols]

    # Per-chunk totals, pre-aggregated before the shuffle.
    totals = staged.groupBy(*part).agg(
        *[_AGG[kind](f"_m_{name}").alias(f"_tot_{name}") for name, (kind, _) in measures.items()]
    )
    before = Window.partitionBy(*keys).orderBy(*chunk_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(
        *part,
        *[
            _AGG[kind](f"_tot_{name}").over(before).alias(f"_m_{name}")
            for name, (kind, _) in measures.items()
        ],
    )
    if base is not None and base_values:
        carry = carry.join(
            base.select(
                *keys,
                *[
                    (F.col(v).cast(_EXACT) if measures[n][0] == "exact_sum" else F.col(v)).alias(f"_base_{n}")
                    for n, v in base_values.items()
                ],
            ),
            list(keys),
            "left",
        )
        for name, (kind, _) in measures.items():
            if name in base_values:
                carry = carry.withColumn(
                    f"_m_{name}", _combine(kind, F.col(f"_base_{name}"), F.col(f"_m_{name}"))
                )
        carry = carry.drop(*[f"_base_{n}" for n in base_values])

    rows = staged.withColumn("_carry", F.lit(False))
    carried = rows.unionByName(carry.withColumn("_carry", F.lit(True)), allowMissingColumns=True)
    upto = 0 if inclusive else -1
    inside = (
        Window.partitionBy(*part)
        .orderBy(F.col("_carry").desc(), *order)
        .rowsBetween(Window.unboundedPreceding, upto)
    )
    out = carried
    for name, (kind, _) in measures.items():
        value = _AGG[kind](f"_m_{name}").over(inside)
        if kind == "sum":
            value = F.coalesce(value, F.lit(0)).cast("long")
        elif kind == "exact_sum":
            value = checked_long(F.coalesce(value, F.lit(0).cast(_EXACT)), name)
        out = out.withColumn(name, value)
    out = out.where(~F.col("_carry"))
    return out.drop(*chunk_cols, "_carry", *[f"_m_{n}" for n in measures])


def keyed_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[Column],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<value>`` columns: the values of the preceding row of the same key.

    Rows are ordered by ``order`` (which must be unique per key).  The first
    row of each chunk takes the last row of the nearest earlier chunk, which
    arrives as a carry row ordered before the chunk's rows.
    """
    chunk_cols = [f"_chunk{i}" for i in range(len(chunk))]
    staged = df
    for name, c in zip(chunk_cols, chunk):
        staged = staged.withColumn(name, c)
    part = [*keys, *chunk_cols]
    row = F.struct(*[F.col(v).alias(v) for v in values])
    sort_key = F.struct(*[F.col(o) for o in order])
    lasts = staged.groupBy(*part).agg(F.max_by(row, sort_key).alias("_last"))
    by_chunk = Window.partitionBy(*keys).orderBy(*chunk_cols)
    carry = lasts.select(*part, F.lag("_last").over(by_chunk).alias("_v"))

    rows = staged.withColumn("_carry", F.lit(False)).withColumn("_v", row)
    carried = rows.unionByName(carry.withColumn("_carry", F.lit(True)), allowMissingColumns=True)
    inside = Window.partitionBy(*part).orderBy(F.col("_carry").desc(), *[F.col(o) for o in order])
    out = carried.withColumn("_prev", F.lag("_v").over(inside)).where(~F.col("_carry"))
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col("_prev")[v])
    return out.drop(*chunk_cols, "_carry", "_v", "_prev")


def dense_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk: Sequence[Column],
    name: str = "offset",
) -> DataFrame:
    """Number rows 0, 1, 2, ... per key in ``order`` without gaps."""
    out = keyed_scan(df, keys, order, chunk, {"_n": ("sum", F.lit(1))}, inclusive=True)
    return out.withColumn(name, (F.col("_n") - 1).cast("long")).drop("_n")
