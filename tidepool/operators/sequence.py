"""Ordered scans over keyed sequences that stay balanced under hot keys.

Many jobs need, for each row, its neighbours or running totals within a key in
a fixed order: a user's actions in arrival order, a word's occurrences in line
order, an order's events in event time.  The direct form, a window partitioned
by the key, sends every row of a key to one task, so one key holding a third
of the data would stall the whole job.

``ordered_scan`` splits each hot key into ordered blocks of bounded size:

1. A cheap aggregate (map-side partial aggregation, so no skew) counts the rows
   of each key and finds the range of its blocking column.  Keys with more than
   ``block_rows`` rows are cut into equal-width ranges of that column.  The
   table of split keys has at most ``rows / block_rows`` entries, which bounds
   what is broadcast.
2. A window partitioned by (key, block) computes every result inside a block.
   This is the only shuffle of the full data.
3. For split keys only, per-block summaries (totals, extremes, first and last
   rows) are combined across the key's blocks into carries: what each block
   inherits from the blocks before it, or after it.  There is one carry row per
   block of a split key, so the carries fall under the same broadcast bound.
4. Each row combines its in-block result with its block's carry.

Keys with few rows form a single block and receive no carry, so for them the
plan is just the window.  Order columns are ascending with nulls first and must
form a total order within a key (include a unique tie-breaker).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per block of a split key.  A window over this many rows fits one task's
# memory comfortably; the session setting ``tidepool.scan.blockRows`` overrides it.
DEFAULT_BLOCK_ROWS = 2_000_000

_P = "__tp_"
log = logging.getLogger(__name__)
_RUNNING_OPS = ("sum", "count", "max", "min")


def _block_rows(df: DataFrame, block_rows: int | None) -> int:
    if block_rows is not None:
        return int(block_rows)
    conf = df.sparkSession.conf.get("tidepool.scan.blockRows", None)
    return int(conf) if conf else DEFAULT_BLOCK_ROWS


def _numeric_block_column(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("long")
    if isinstance(dtype, T.NumericType):
        return col
    raise TypeError(f"cannot cut key ranges on column {name!r} of type {dtype.simpleString()}")


# Each split key's range is first cut into this many cells per block; blocks
# are then formed from whole cells by cumulative row count.
CELLS_PER_BLOCK = 16
# A sequence over all rows is cut into a block for each shuffle partition, but
# into none smaller than this.
MIN_BLOCK_ROWS = 10_000


def assign_blocks(df: DataFrame, keys: Sequence[str], block_on: str, block_rows: int | None = None,
                  spread: bool = False) -> DataFrame | None:
    """Add ``__tp_blk`` (block number within the key) and ``__tp_split``.

    Keys with more than ``block_rows`` rows are split into ordered blocks of
    about ``block_rows`` rows each; block numbers rise with ``block_on``, so a
    key's order is (block, order).  Other keys are one block, number 0.
    Returns None when no key needs splitting.  ``spread``: a key is cut into a
    block for each shuffle partition even when fewer would do.

    1. One aggregate pass (partial aggregation, so no skew) counts each key's
       rows and the range of ``block_on``; keys over the limit are fetched:
       there are at most ``rows / block_rows`` of them.
    2. Each split key's range is cut into ``CELLS_PER_BLOCK`` equal-width cells
       per block needed, and its rows are counted per cell (again partial
       aggregation, over the split keys' rows only).
    3. Cells are assigned to blocks by the key's cumulative row count, so a
       burst in time does not put most of a key into one block; only a single
       cell holding more than ``block_rows`` rows can exceed the size.
    Each split key then has one row with an array that gives the block of each
    cell.  These rows are broadcast: 16 numbers for every ``block_rows`` rows
    of a split key, which is 64 MB for a trillion rows.  Rows look their block
    up in the array, so they are not shuffled for it.
    """
    limit = _block_rows(df, block_rows)
    spark = df.sparkSession
    bo = _numeric_block_column(df, block_on)
    kcols = [f"{_P}k{i}" for i in range(len(keys))]
    size = F.lit(limit)
    if spread:
        share = F.ceil(F.col("_n") / int(spark.conf.get("spark.sql.shuffle.partitions")))
        size = F.least(size, F.greatest(share, F.lit(MIN_BLOCK_ROWS)))
    nblk = F.ceil(F.col("_n") / size)
    stats = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(bo).alias("_lo"), F.max(bo).alias("_hi"))
        .where(F.col("_n") > size)
        .select(
            *[F.col(k).alias(c) for k, c in zip(keys, kcols)],
            F.col("_lo").cast("double").alias(f"{_P}lo"),
            ((F.col("_hi") - F.col("_lo") + 1).cast("double") / (nblk * F.lit(CELLS_PER_BLOCK))).alias(f"{_P}cw"),
            size.cast("long").alias(f"{_P}size"),
            nblk.cast("long").alias(f"{_P}nblk"),
        )
    )
    # Bounded by rows / block_rows: each listed key holds more than block_rows rows.
    found = stats.collect()
    if not found:
        return None
    log.info("splitting %d hot key(s) of %s into at most %d blocks of about %d rows",
             len(found), ",".join(keys), sum(r[f"{_P}nblk"] for r in found), limit)
    hot = spark.createDataFrame(found, stats.schema)
    same_key = [F.col(k).eqNullSafe(F.col(c)) for k, c in zip(keys, kcols)]
    cell = F.floor((bo - F.col(f"{_P}lo")) / F.col(f"{_P}cw")).cast("int")

    counted = (
        df.join(F.broadcast(hot), same_key)
        .groupBy(*kcols, f"{_P}size", cell.alias("_cell"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_cell").isNotNull())
    )
    before = Window.partitionBy(*kcols).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    block = F.floor(F.coalesce(F.sum("_c").over(before), F.lit(0)) / F.col(f"{_P}size")).cast("int")
    blocks = {}
    for row in counted.select(*kcols, "_cell", block.alias("_blk")).collect():
        blocks.setdefault(tuple(row[c] for c in kcols), {})[row["_cell"]] = row["_blk"]
    placed = []
    for row in found:
        of_cell = blocks.get(tuple(row[c] for c in kcols), {})
        placed.append((*row[:-2], [of_cell.get(i, 0) for i in range(max(of_cell, default=-1) + 1)]))
    schema = T.StructType([*stats.schema.fields[:-2], T.StructField(f"{_P}blocks", T.ArrayType(T.IntegerType()))])
    joined = df.join(F.broadcast(spark.createDataFrame(placed, schema)), same_key, "left")
    return joined.select(
        *df.columns,
        F.coalesce(F.get(f"{_P}blocks", cell), F.lit(0)).cast("long").alias(f"{_P}blk"),
        F.col(f"{_P}blocks").isNotNull().alias(f"{_P}split"),
    )


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    lags: Mapping[str, tuple[str, int]] | None = None,
    running: Mapping[str, tuple[str, str | None]] | None = None,
    following: Mapping[str, str] | None = None,
    prior: Mapping[str, tuple[str, str | None]] | None = None,
    position: str | None = None,
    remaining: str | None = None,
    block_on: str | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Per-key ordered results, computed without sending a whole key to one task.

    ``keys``: partition columns; empty means one sequence over all rows.
    ``order``: ascending, nulls first; a total order within each key.
    ``lags``: output -> (column, k): the column's value k rows earlier, or null.
    ``running``: output -> (op, column): op in sum, count, max, min over the
    key's rows up to and including this one (``count`` with column None counts rows).
    ``following``: output -> column: the first non-null value of the column
    among strictly later rows of the key, or null.
    ``prior``: like ``running`` but over strictly earlier rows only (null or
    0 for the first row).
    ``position``: output for the 0-based index of the row within its key.
    ``remaining``: output for the number of strictly later rows of the key.
    ``block_on``: numeric or time column, rising with ``order``; defaults to
    the first order column.
    """
    spec = dict(lags=lags, running=running, following=following, prior=prior, position=position, remaining=remaining)
    return ordered_scans(df, keys, order, [(None, spec)], block_on=block_on, block_rows=block_rows)


def ordered_scans(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[tuple[Callable[[DataFrame], DataFrame] | None, Mapping]],
    *,
    block_on: str | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Several ordered scans, one after another, over the same key blocks.

    Each step is ``(prepare, spec)``: ``prepare`` (or None) derives columns
    from the previous step's output, then the scan described by ``spec`` (the
    keyword arguments of ``ordered_scan``) runs.  Hot keys are found and cut
    once, and every step keeps the same partitioning and order, so later steps
    add no shuffle.
    """
    keys = list(keys)
    order = list(order)
    base_cols = list(df.columns)
    if not keys:
        df = df.withColumn(f"{_P}all", F.lit(0))
        keys = [f"{_P}all"]
    blocks = assign_blocks(df, keys, block_on or order[0], block_rows, spread=keys == [f"{_P}all"])
    # Only blocks of split keys keep a number. As windows are partitioned by it, a later step's summaries
    # filter on it ahead of the earlier windows and run those again for split keys' rows alone.
    cur = df if blocks is None else blocks.select(*df.columns, F.when(F.col(f"{_P}split"), F.col(f"{_P}blk")).alias(f"{_P}blk"))
    added: list[str] = []
    for prepare, spec in steps:
        if prepare is not None:
            before = set(cur.columns)
            cur = prepare(cur)
            added += [c for c in cur.columns if c not in before]
        spec = _normalize(spec)
        names = list(spec["lags"]) + list(spec["running"]) + list(spec["following"]) + list(spec["prior"])
        names += [n for n in (spec["position"], spec["remaining"]) if n]
        if blocks is None:
            cur = _single_block_scan(cur, keys, order, list(cur.columns), **spec)
        else:
            cur = _blocked_scan(cur, keys, order, **spec)
        added += names
    return cur.select(*base_cols, *dict.fromkeys(added))


def _normalize(spec: Mapping) -> dict:
    out = dict(
        lags=dict(spec.get("lags") or {}),
        running=dict(spec.get("running") or {}),
        following=dict(spec.get("following") or {}),
        prior=dict(spec.get("prior") or {}),
        position=spec.get("position"),
        remaining=spec.get("remaining"),
    )
    for op, _ in list(out["running"].values()) + list(out["prior"].values()):
        if op not in _RUNNING_OPS:
            raise ValueError(f"unknown running op {op!r}")
    return out


def _blocked_scan(blocked, keys, order, lags, running, following, prior, position, remaining):
    """One scan over rows carrying ``__tp_blk``, null for keys that are not split; keeps that column."""
    base_cols = list(blocked.columns)
    part = keys + [f"{_P}blk"]
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rev_before = (
        Window.partitionBy(*part)
        .orderBy(*[F.col(c).desc_nulls_last() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def run_agg(op: str, col: str | None, frame):
        if op == "count":
            return F.count(F.lit(1) if col is None else F.col(col)).over(frame)
        return getattr(F, op)(F.col(col)).over(frame)

    local = blocked.select(
        "*",
        F.row_number().over(w).alias(f"{_P}rn"),
        *[F.lag(F.col(c), k).over(w).alias(f"{_P}l_{n}") for n, (c, k) in lags.items()],
        *[run_agg(op, c, upto).alias(f"{_P}r_{n}") for n, (op, c) in running.items()],
        *[F.last(F.col(c), ignorenulls=True).over(rev_before).alias(f"{_P}f_{n}") for n, c in following.items()],
        *[run_agg(op, c, w.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{_P}p_{n}") for n, (op, c) in prior.items()],
        *([F.count(F.lit(1)).over(rev_before).alias(f"{_P}rem")] if remaining else []),
    )

    # Per-block summaries of split keys, then what each block inherits.
    hot = blocked.where(F.col(f"{_P}blk").isNotNull())
    ocols = [F.col(c) for c in order]
    lag_src = list(dict.fromkeys(c for c, _ in lags.values()))
    depth = max((k for _, k in lags.values()), default=0)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_cnt")]
    for n, (op, c) in list(running.items()) + [(f"p_{n}", v) for n, v in prior.items()]:
        if op == "count":
            aggs.append(F.count(F.lit(1) if c is None else F.col(c)).alias(f"_t_{n}"))
        else:
            aggs.append(getattr(F, op)(F.col(c)).alias(f"_t_{n}"))
    for n, c in following.items():
        first = F.min(F.when(F.col(c).isNotNull(), F.struct(*ocols, F.col(c).alias("_v"))))
        aggs.append(first["_v"].alias(f"_h_{n}"))
    if depth == 1:
        last = F.max(F.struct(*ocols, *[F.col(c).alias(f"_s{i}") for i, c in enumerate(lag_src)]))
        aggs.append(F.array(last).alias("_tail"))
    summary = hot.groupBy(*part).agg(*aggs)
    if depth > 1:
        tw = Window.partitionBy(*part).orderBy(*[F.col(c).desc_nulls_last() for c in order])
        tails = (
            hot.select(*part, *order, *lag_src)
            .withColumn("_k", F.row_number().over(tw))
            .where(F.col("_k") <= depth)
            .groupBy(*part)
            .agg(F.array_sort(F.collect_list(F.struct(*ocols, *[F.col(c).alias(f"_s{i}") for i, c in enumerate(lag_src)]))).alias("_tail"))
        )
        tails = tails.select(*[F.col(c).alias(f"{_P}t{i}") for i, c in enumerate(part)], "_tail")
        same = [F.col(c).eqNullSafe(F.col(f"{_P}t{i}")) for i, c in enumerate(part)]
        summary = summary.join(tails, same).drop(*[f"{_P}t{i}" for i in range(len(part))])

    bw = Window.partitionBy(*keys).orderBy(f"{_P}blk")
    before = bw.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(f"{_P}blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols: list[Column] = [
        F.sum("_cnt").over(before).alias(f"{_P}c_cnt"),
        F.sum("_cnt").over(after).alias(f"{_P}c_rem"),
    ]
    for n, (op, _) in list(running.items()) + [(f"p_{n}", v) for n, v in prior.items()]:
        agg = "sum" if op in ("sum", "count") else op
        carry_cols.append(getattr(F, agg)(F.col(f"_t_{n}")).over(before).alias(f"{_P}c_{n}"))
    for n in following:
        carry_cols.append(F.last(F.col(f"_h_{n}"), ignorenulls=True).over(after).alias(f"{_P}c_{n}"))
    if depth:
        empty = F.filter(F.col("_tail"), lambda x: F.lit(False))
        pieces = [F.coalesce(F.lag("_tail", k).over(bw), empty) for k in range(depth, 0, -1)]
        prev_rows = F.concat(*pieces)
        carry_cols.append(
            F.slice(prev_rows, F.greatest(F.size(prev_rows) - F.lit(depth) + 1, F.lit(1)), depth).alias(f"{_P}c_tail")
        )
    carries = summary.select(*[F.col(c).alias(f"{_P}j{i}") for i, c in enumerate(part)], *carry_cols)

    # One carry row per block of a split key; other rows have none and stay where they are.
    cond = [F.col(c).eqNullSafe(F.col(f"{_P}j{i}")) for i, c in enumerate(part)]
    out = local.join(F.broadcast(carries), cond, "left")
    rn = F.col(f"{_P}rn")
    result: list[Column] = []
    if position:
        result.append((F.coalesce(F.col(f"{_P}c_cnt"), F.lit(0)) + rn - 1).cast("long").alias(position))
    for n, (c, k) in lags.items():
        tail = F.col(f"{_P}c_tail")
        idx = F.size(tail) - F.lit(k) + rn
        from_tail = F.when(tail.isNotNull() & (idx >= 1), F.element_at(tail, idx.cast("int"))[f"_s{lag_src.index(c)}"])
        result.append(F.when(rn > k, F.col(f"{_P}l_{n}")).otherwise(from_tail).alias(n))
    if remaining:
        result.append((F.col(f"{_P}rem") + F.coalesce(F.col(f"{_P}c_rem"), F.lit(0))).cast("long").alias(remaining))
    combos = [(n, op, f"{_P}r_{n}", f"{_P}c_{n}") for n, (op, _c) in running.items()]
    combos += [(n, op, f"{_P}p_{n}", f"{_P}c_p_{n}") for n, (op, _c) in prior.items()]
    for n, op, loc_name, car_name in combos:
        loc, car = F.col(loc_name), F.col(car_name)
        if op in ("sum", "count"):
            val = F.coalesce(loc + car, loc, car)
        elif op == "max":
            val = F.greatest(loc, car)
        else:
            val = F.least(loc, car)
        result.append(val.alias(n))
    for n in following:
        result.append(F.coalesce(F.col(f"{_P}f_{n}"), F.col(f"{_P}c_{n}")).alias(n))
    return out.select(*[F.col(c) for c in base_cols], *result)


def _single_block_scan(df, keys, order, base_cols, lags, running, following, prior, position, remaining):
    """The scan when no key needs splitting: one window per key, nothing to carry."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rev_before = (
        Window.partitionBy(*keys)
        .orderBy(*[F.col(c).desc_nulls_last() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def agg(op: str, col: str | None, frame):
        if op == "count":
            return F.count(F.lit(1) if col is None else F.col(col)).over(frame)
        return getattr(F, op)(F.col(col)).over(frame)

    cols: list[Column] = []
    if position:
        cols.append((F.row_number().over(w) - 1).cast("long").alias(position))
    cols += [F.lag(F.col(c), k).over(w).alias(n) for n, (c, k) in lags.items()]
    if remaining:
        cols.append(F.count(F.lit(1)).over(rev_before).cast("long").alias(remaining))
    cols += [agg(op, c, w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(n) for n, (op, c) in running.items()]
    cols += [agg(op, c, w.rowsBetween(Window.unboundedPreceding, -1)).alias(n) for n, (op, c) in prior.items()]
    cols += [F.last(F.col(c), ignorenulls=True).over(rev_before).alias(n) for n, c in following.items()]
    return df.select(*[F.col(c) for c in base_cols], *cols)
