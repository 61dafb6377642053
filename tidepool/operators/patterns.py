"""Event-sequence detection on keyed, time-ordered events.

Each pattern is stated as plain row predicates plus an order, and evaluated as
an ordered scan per key (see ``tidepool.operators.sequence``), so a busy key is
split across tasks and no pattern builds all pairs of a key's events.

* ``consecutive_pairs``: a row matching ``first`` directly followed, within a
  time bound, by a row matching ``second``; any row in between breaks it.
* ``followed_by``: each start row paired with the first later end row; paired
  when the end comes within the bound, timed out otherwise.
* ``repeated_within``: runs of at least ``n`` qualifying rows within a time
  span, counted per start row or listed one row per match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.sequence import ordered_scan

#: Neighbouring rows of a key that matches look up their ends in together.
ENDS_PER_BLOCK = 512


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Column,
    second: Column,
    ts: str,
    within_ms: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Neighbouring rows (a, b) of a key with a matching ``first``, b ``second``
    and ``b.ts - a.ts < within_ms``.

    Returns the key columns, then for each column ``c`` in ``order`` and
    ``carry`` both ``first_c`` and ``second_c``.  Null predicates count as false.
    """
    cols = list(dict.fromkeys([*order, ts, *carry]))
    flagged = df.select(
        *keys, *cols,
        F.coalesce(first, F.lit(False)).alias("_is_first"),
        F.coalesce(second, F.lit(False)).alias("_is_second"),
    )
    lags = {f"_prev_{c}": (c, 1) for c in cols}
    lags["_prev_is_first"] = ("_is_first", 1)
    scanned = ordered_scan(flagged, keys, order, lags=lags)
    hit = scanned.where(
        F.col("_prev_is_first") & F.col("_is_second") & (F.col(ts) - F.col(f"_prev_{ts}") < F.lit(within_ms))
    )
    return hit.select(
        *keys,
        *[F.col(f"_prev_{c}").alias(f"first_{c}") for c in cols],
        *[F.col(c).alias(f"second_{c}") for c in cols],
    )


def followed_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start: Column,
    end: Column,
    ts: str,
    within_ms: int,
    end_cols: Sequence[str],
) -> DataFrame:
    """Every start row with the first strictly later end row of its key.

    Rows matching neither predicate are skipped, not breaking.  Returns the
    start rows with ``end_<c>`` for ``c`` in ``end_cols`` (null when no end
    follows) and ``matched``: an end follows within less than ``within_ms``.
    One end row may complete several starts.
    """
    marked = df.withColumn("_is_start", F.coalesce(start, F.lit(False))).withColumn(
        "_end", F.when(F.coalesce(end, F.lit(False)), F.struct(*[F.col(c) for c in end_cols]))
    )
    scanned = ordered_scan(marked, keys, order, following={"_next_end": "_end"})
    starts = scanned.where("_is_start")
    matched = F.coalesce(F.col(f"_next_end.{ts}") - F.col(ts) < F.lit(within_ms), F.lit(False))
    return starts.select(
        *df.columns,
        *[F.col(f"_next_end.{c}").alias(f"end_{c}") for c in end_cols],
        matched.alias("matched"),
    )


def _runs(df, keys, ts, tie, qualifies, within_ms):
    """(starts, reals) for the qualifying rows of each key in (ts, tie) order.

    ``starts``: every qualifying row as a start with ``pos`` (0-based rank in
    key order) and ``run``, the number of qualifying rows r at or after it with
    ``r.ts - ts < within``.  ``reals``: every qualifying row with its ``pos``.

    No range self-join: for each row a probe at ``ts + within`` is merged into
    the key's sequence, sorting before real rows of equal time.  Probes keep
    the order of their rows, so the k-th probe belongs to the k-th row; at a
    probe, the running count of real rows is the number earlier than
    ``ts + within`` and the running count of probes gives k.
    """
    q = df.where(F.coalesce(qualifies, F.lit(False))).select(*keys, F.col(ts).alias("_t"), F.col(tie).alias("_id"))
    real = q.select(*keys, "_t", F.lit(1).alias("_kind"), "_id")
    probe = q.select(*keys, (F.col("_t") + F.lit(within_ms)).alias("_t"), F.lit(0).alias("_kind"), "_id")
    merged = real.unionByName(probe).withColumn("_probe", 1 - F.col("_kind"))
    scanned = ordered_scan(
        merged, keys, ["_t", "_kind", "_id"], running={"_reals": ("sum", "_kind"), "_probes": ("sum", "_probe")}
    )
    starts = scanned.where("_kind = 0").select(
        *keys, "_id", (F.col("_t") - F.lit(within_ms)).alias("_t"),
        (F.col("_probes") - 1).cast("long").alias("pos"),
        (F.col("_reals") - F.col("_probes") + 1).cast("long").alias("run"),
    )
    reals = scanned.where("_kind = 1").select(*keys, "_id", "_t", (F.col("_reals") - 1).cast("long").alias("pos"))
    return starts, reals


def repeated_within_starts(
    df: DataFrame, keys: Sequence[str], ts: str, tie: str, qualifies: Column, min_count: int, within_ms: int
) -> DataFrame:
    """Start rows of runs of at least ``min_count`` qualifying rows within ``within_ms``.

    Per key, qualifying rows are ordered by (ts, tie); rows that do not qualify
    are skipped without breaking a run.  A start s with c qualifying rows r at
    or after it and ``r.ts - s.ts < within_ms`` starts ``c - min_count + 1``
    matches.  Columns: keys, ``start_<tie>``, ``start_<ts>``, ``qualifying_rows``
    (c) and ``matches``, for starts with at least one match.
    """
    starts, _ = _runs(df, keys, ts, tie, qualifies, within_ms)
    return starts.where(F.col("run") >= min_count).select(
        *keys,
        F.col("_id").alias(f"start_{tie}"),
        F.col("_t").alias(f"start_{ts}"),
        F.col("run").alias("qualifying_rows"),
        (F.col("run") - F.lit(min_count - 1)).alias("matches"),
    )


def repeated_within_matches(
    df: DataFrame, keys: Sequence[str], ts: str, tie: str, qualifies: Column, min_count: int, within_ms: int
) -> DataFrame:
    """Every match of ``repeated_within_starts``, one row per (start, length k).

    A match is the first k qualifying rows from its start, for each k from
    ``min_count`` up to the start's run.  Columns: keys, ``start_<tie>``,
    ``end_<tie>``, ``end_<ts>``, ``rows_in_match``.  The output grows with the
    square of a run's length, as the pattern's semantics require; what is
    shuffled is a row for each start and block of ``ENDS_PER_BLOCK`` ends.
    """
    runs, reals = _runs(df, keys, ts, tie, qualifies, within_ms)
    first, last = F.col("pos") + (min_count - 1), F.col("pos") + F.col("run") - 1
    block = lambda pos: F.floor(pos / ENDS_PER_BLOCK)
    starts = runs.where(F.col("run") >= min_count).select(
        *keys, F.col("_id").alias("_start"), "pos", "run", F.explode(F.sequence(block(first), block(last))).alias("_block")
    )
    ends = reals.groupBy(*[F.col(k).alias(f"_e_{k}") for k in keys], block(F.col("pos")).alias("_e_block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "_id", "_t"))).alias("_ends")
    ).withColumns({"_ids": F.col("_ends._id"), "_ts": F.col("_ends._t")}).drop("_ends")
    cond = [F.col(k).eqNullSafe(F.col(f"_e_{k}")) for k in keys] + [F.col("_block") == F.col("_e_block")]
    before = F.col("_block") * ENDS_PER_BLOCK
    # Every start and block becomes its matches here, after the last shuffle.
    matches = starts.join(ends, cond).withColumn("_at", F.explode(F.sequence(
        F.greatest(first - before, F.lit(0)).cast("int"), F.least(last - before, F.lit(ENDS_PER_BLOCK - 1)).cast("int")
    )))
    return matches.select(
        *keys,
        F.col("_start").alias(f"start_{tie}"),
        F.get("_ids", F.col("_at")).alias(f"end_{tie}"),
        F.get("_ts", F.col("_at")).alias(f"end_{ts}"),
        (before + F.col("_at") - F.col("pos") + 1).cast("int").alias("rows_in_match"),
    )
