"""Ordered per-key operations that stay parallel when one key is huge.

A plain ``lag(...).over(Window.partitionBy(key).orderBy(...))`` sorts all rows
of a key in one task, so a customer holding a third of the rows would hold a
third of the work. Here the ordered rows of each key are cut into segments
(for example calendar day and hour) that are contiguous in the sort order.
The window runs per (key, segment); a small table with one row per segment
carries the last value of each segment to the first row of the next one.
Only that table is ordered per key. It has at most one row per key and segment
of the calendar; where most segments hold a single row, it is nearly as long as
the input, though only a few columns wide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NULL = "__nk"
_VAL = "__kv"


def _fill_value(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(F.lit(0))
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def _key_parts(df: DataFrame, keys: Sequence[str], prefix: str) -> tuple[DataFrame, list[str], list[str]]:
    """Replace nullable keys by (is_null, value) pairs usable in equi-joins."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols: dict[str, Column] = {}
    nulls: list[str] = []
    vals: list[str] = []
    for i, k in enumerate(keys):
        n, v = f"{prefix}{_NULL}{i}", f"{prefix}{_VAL}{i}"
        cols[n] = F.col(k).isNull()
        cols[v] = F.coalesce(F.col(k), _fill_value(types[k]))
        nulls.append(n)
        vals.append(v)
    return df.withColumns(cols), nulls, vals


def _asc_nulls_first(nulls: Sequence[str], vals: Sequence[str]) -> list[Column]:
    out: list[Column] = []
    for n, v in zip(nulls, vals):
        out += [F.col(n).desc(), F.col(v).asc()]
    return out


def lag_over_segments(
    df: DataFrame,
    *,
    value: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    segments: Sequence[tuple[str, Column]],
    output: str,
) -> DataFrame:
    """Add ``output``: ``value`` of the preceding row of the same partition.

    Rows are ordered by ``order_by`` ascending with NULLs first; NULL keys form
    one group. ``segments`` are named expressions that never decrease along
    that order (e.g. the date, then the hour prefix of the time), so each
    segment is a contiguous run of a partition's ordered rows.
    """
    seg_names = [n for n, _ in segments]
    staged = df.withColumns({n: e for n, e in segments})
    keys = list(partition_by) + seg_names
    staged, nulls, vals = _key_parts(staged, keys, "__s")
    key_cols = [c for pair in zip(nulls, vals) for c in pair]
    order = [F.col(c).asc_nulls_first() for c in order_by]

    w_in = Window.partitionBy(*key_cols).orderBy(*order)
    rows = staged.withColumns(
        {
            "__prev_in": F.lag(F.col(value)).over(w_in),
            "__first_in": F.row_number().over(w_in) == 1,
        }
    )

    np_, nv = nulls[: len(partition_by)], vals[: len(partition_by)]
    ns, vs = nulls[len(partition_by):], vals[len(partition_by):]
    last = (
        staged.groupBy(*key_cols)
        .agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order_by])).alias("__last"))
    )
    w_seg = Window.partitionBy(*[c for pair in zip(np_, nv) for c in pair]).orderBy(*_asc_nulls_first(ns, vs))
    carried = last.withColumn("__prev_seg", F.lag("__last").over(w_seg)).drop("__last")

    joined = rows.join(carried, on=key_cols, how="left")
    out = joined.withColumn(
        output, F.when(F.col("__first_in"), F.col("__prev_seg")).otherwise(F.col("__prev_in"))
    )
    return out.drop(*key_cols, *seg_names, "__prev_in", "__first_in", "__prev_seg")


def latest_before(
    df: DataFrame,
    values: Mapping[str, Column],
    *,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    segments: Sequence[tuple[str, Column]],
) -> DataFrame:
    """Add, per entry of ``values``, its latest non-NULL value among the earlier rows of the partition.

    Same ordering and segment rules as :func:`lag_over_segments`; ``order_by``
    must not leave ties. A value may be a struct, to carry several columns or
    a NULL amount.
    """
    names = {n: i for i, n in enumerate(values)}
    seg_names = [n for n, _ in segments]
    staged = df.withColumns({n: e for n, e in segments}).withColumns({f"__v{i}": values[n] for n, i in names.items()})
    staged, nulls, vals = _key_parts(staged, [*partition_by, *seg_names], "__s")
    key_cols = [c for pair in zip(nulls, vals) for c in pair]

    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*key_cols).orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).rowsBetween(*earlier)
    rows = staged.withColumns({f"__in{i}": F.last(f"__v{i}", ignorenulls=True).over(inside) for i in names.values()})

    place = [F.col(c).alias(f"o{n}") for n, c in enumerate(order_by)]
    latest = staged.groupBy(*key_cols).agg(
        *[
            F.max(F.when(F.col(f"__v{i}").isNotNull(), F.struct(*place, F.col(f"__v{i}").alias("v"))))["v"].alias(f"__last{i}")
            for i in names.values()
        ]
    )
    k = len(partition_by)
    owner = [c for pair in zip(nulls[:k], vals[:k]) for c in pair]
    across = Window.partitionBy(*owner).orderBy(*_asc_nulls_first(nulls[k:], vals[k:])).rowsBetween(*earlier)
    carried = latest.select(
        *key_cols, *[F.last(f"__last{i}", ignorenulls=True).over(across).alias(f"__carry{i}") for i in names.values()]
    )
    out = rows.join(carried, on=key_cols, how="left").withColumns(
        {n: F.coalesce(f"__in{i}", f"__carry{i}") for n, i in names.items()}
    )
    spare = [f"__{part}{i}" for part in ("v", "in", "carry") for i in names.values()]
    return out.drop(*key_cols, *seg_names, *spare)


def number_over_segments(
    df: DataFrame,
    *,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    segments: Sequence[tuple[str, Column]],
    output: str,
) -> DataFrame:
    """Add ``output``: 1-based position of each row in its partition's order.

    Same ordering and segment rules as :func:`lag_over_segments`; each row's
    position is the row count of earlier segments plus its rank in its own.
    """
    seg_names = [n for n, _ in segments]
    staged = df.withColumns({n: e for n, e in segments})
    keys = list(partition_by) + seg_names
    staged, nulls, vals = _key_parts(staged, keys, "__s")
    key_cols = [c for pair in zip(nulls, vals) for c in pair]
    order = [F.col(c).asc_nulls_first() for c in order_by]

    w_in = Window.partitionBy(*key_cols).orderBy(*order)
    rows = staged.withColumn("__pos_in", F.row_number().over(w_in))

    np_, nv = nulls[: len(partition_by)], vals[: len(partition_by)]
    ns, vs = nulls[len(partition_by):], vals[len(partition_by):]
    sizes = staged.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("__n"))
    w_seg = (
        Window.partitionBy(*[c for pair in zip(np_, nv) for c in pair])
        .orderBy(*_asc_nulls_first(ns, vs))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(w_seg), F.lit(0))).drop("__n")
    out = rows.join(offsets, on=key_cols, how="left").withColumn(
        output, (F.col("__offset") + F.col("__pos_in")).cast("long")
    )
    return out.drop(*key_cols, *seg_names, "__pos_in", "__offset")


def day_hour_segments(date_col: str, time_col: str) -> list[tuple[str, Column]]:
    """Segments for rows ordered by a date and then a time-of-day text.

    The first two characters of the time text group it by hour; prefix groups
    of fixed length are contiguous in text order.
    """
    return [
        ("__seg_day", F.col(date_col)),
        ("__seg_hour", F.substring(F.col(time_col), 1, 2)),
    ]
