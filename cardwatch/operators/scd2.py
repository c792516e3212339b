"""Type-2 history (SCD2) with soft deletes, as DataFrame operators.

A history row is one version of a business key, valid over the closed interval
``[effective_from, effective_to]`` in whole seconds; the current version ends at 2999-12-31
00:00:00 (``OPEN``). ``deleted_flg`` is ``N`` for a live version and ``Y`` for a tombstone, which
keeps the last attributes of a key removed at the source. The operators guarantee one open row
per key, no gaps or overlaps, and idempotence: applying the same batch again changes nothing.

Only open rows are ever touched, so closed rows pass through without a shuffle. Joins against a
batch's keys carry no hints: the planner chooses from the sizes it finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.constants import Dimension
from cardwatch.functions import change_time, minus_second, open_end, plus_second, ts_literal
from cardwatch.operators.common import fail_if

HISTORY_META = ("effective_from", "effective_to", "deleted_flg")


def history_columns(dim: Dimension) -> list[str]:
    return [*dim.columns, *HISTORY_META]


def is_open() -> Column:
    """The row is its key's current version (NULL-safe: a NULL end is not open)."""
    return F.coalesce(F.col("effective_to") == open_end(), F.lit(False))


def is_open_live() -> Column:
    return is_open() & F.coalesce(F.col("deleted_flg") == "N", F.lit(False))


def _as_time(value) -> Column:
    return value if isinstance(value, Column) else ts_literal(value)


def renamed(source: DataFrame, dim: Dimension) -> DataFrame:
    for src, dst in dim.renames.items():
        source = source.withColumnRenamed(src, dst)
    return source


def current_versions(history: DataFrame) -> DataFrame:
    """Each key's open, live version; identical rows once, open tombstones left out."""
    return history.filter(is_open_live()).dropDuplicates()


def bootstrap(source: DataFrame, dim: Dimension) -> DataFrame:
    """First full load: one open, live version per distinct source row, starting at ``create_dt``.

    A row repeated identically gives one version; two different rows with one key fail the job.
    """
    rows = renamed(source, dim).repartition(dim.key).dropDuplicates()
    per_key = rows.groupBy(dim.key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*dim.attributes, "create_dt")).alias("_r"))
    key = fail_if(F.col("_n") > 1, F.concat(F.lit(f"different source rows for one {dim.key}: "),
                                             F.col(dim.key)), F.col(dim.key))
    return per_key.select(key.alias(dim.key), *[F.col(f"_r.{a}").alias(a) for a in dim.attributes],
                          F.col("_r.create_dt").alias("effective_from"),
                          open_end().alias("effective_to"), F.lit("N").alias("deleted_flg"))


def checked_changes(changes: DataFrame, dim: Dimension, time_col: Column | None = None) -> DataFrame:
    """Changes as ``(key, attributes, _t)``, identical rows once.

    A NULL key, or two different rows with one key and change time, fail the job.
    """
    t = change_time() if time_col is None else time_col
    ch = changes.select(dim.key, *dim.attributes, t.alias("_t")).repartition(dim.key).dropDuplicates()
    per = ch.groupBy(dim.key, "_t").agg(F.count(F.lit(1)).alias("_n"),
                                       F.min(F.struct(*dim.attributes)).alias("_a"))
    key = F.when(F.col(dim.key).isNull(), F.raise_error(F.lit(f"change without {dim.key}"))) \
        .when(F.col("_n") > 1, F.raise_error(F.concat(
            F.lit(f"different changes for one {dim.key} and time: "), F.col(dim.key)))) \
        .otherwise(F.col(dim.key))
    return per.select(key.alias(dim.key), *[F.col(f"_a.{a}").alias(a) for a in dim.attributes], "_t")


def apply_changes(history: DataFrame, changes: DataFrame, dim: Dimension,
                  time_col: Column | None = None) -> DataFrame:
    """Merge extracted source changes into the history.

    Each key's changes apply in time order against its then-open row (live or tombstone): a
    change not later than that row's start is ignored (so replays do nothing); otherwise the open
    row ends one second before the change and a live version with the change's attributes runs
    from the change to ``OPEN``. A key without history starts at its change. Attributes are not
    compared. ``changes`` carry ``update_dt``/``create_dt`` unless ``time_col`` says otherwise.
    """
    cols = history_columns(dim)
    ch = checked_changes(changes, dim, time_col)
    keys = ch.select(dim.key).distinct()
    open_rows = history.filter(is_open())
    open_start = (open_rows.select(dim.key, F.col("effective_from").alias("_open_from"))
                  .join(keys, dim.key, "left_semi"))
    valid = (ch.join(open_start, dim.key, "left")
             .filter(F.col("_open_from").isNull() | (F.col("_t") > F.col("_open_from"))))
    w = Window.partitionBy(dim.key).orderBy("_t")
    new_rows = valid.select(
        dim.key, *dim.attributes, F.col("_t").alias("effective_from"),
        F.coalesce(minus_second(F.lead("_t").over(w)), open_end()).alias("effective_to"),
        F.lit("N").alias("deleted_flg"))
    first_change = valid.groupBy(dim.key).agg(F.min("_t").alias("_first"))
    updated_open = (open_rows.join(first_change, dim.key, "left")
                    .withColumn("effective_to", F.when(F.col("_first").isNotNull(),
                                                       minus_second("_first"))
                                .otherwise(F.col("effective_to")))
                    .select(*cols))
    closed = history.filter(~is_open()).select(*cols)
    return closed.unionByName(updated_open).unionByName(new_rows)


def soft_delete(history: DataFrame, live_keys: DataFrame, dim: Dimension, close_at,
                tombstone_from) -> DataFrame:
    """Close the live version of every key missing from ``live_keys`` and add an open tombstone.

    The closed version ends at ``close_at``; the tombstone keeps its attributes and runs from
    ``tombstone_from`` to ``OPEN`` with flag ``Y``. Open tombstones are left alone, so a key
    missing for two runs has one tombstone. Keys are compared as exact text.
    """
    cols = history_columns(dim)
    live = (live_keys.select(dim.key).filter(F.col(dim.key).isNotNull()).distinct()
            .withColumn("_live", F.lit(True)))
    rest = history.filter(~is_open_live()).select(*cols)
    marked = history.filter(is_open_live()).join(live, dim.key, "left")
    # One pass over the open live rows: a kept row stays as it is, a gone row becomes its closed
    # version and its tombstone.
    same = F.struct(*[F.col(c) for c in cols])
    closed = F.struct(*[(_as_time(close_at) if c == "effective_to" else F.col(c)).alias(c) for c in cols])
    overrides = {"effective_from": _as_time(tombstone_from), "effective_to": open_end(), "deleted_flg": F.lit("Y")}
    tomb = F.struct(*[overrides.get(c, F.col(c)).alias(c) for c in cols])
    versions = F.when(F.col("_live").isNotNull(), F.array(same)).otherwise(F.array(closed, tomb))
    out = marked.select(F.explode(versions).alias("_v")).select("_v.*")
    return rest.unionByName(out)


def soft_delete_at_run(history: DataFrame, live_keys: DataFrame, dim: Dimension, run_ts) -> DataFrame:
    """Source removals: close at ``run_ts`` minus one second, tombstone from ``run_ts``."""
    r = _as_time(run_ts)
    return soft_delete(history, live_keys, dim, minus_second(r), r)


def snapshot_delete(history: DataFrame, snapshot: DataFrame, dim: Dimension, as_of) -> DataFrame:
    """Keys missing from a full snapshot dated ``as_of``: close at that midnight, tombstone from one
    second later."""
    d = _as_time(as_of)
    return soft_delete(history, snapshot.select(dim.key), dim, d, plus_second(d))


def checked_snapshot(snapshot: DataFrame, dim: Dimension) -> DataFrame:
    """Snapshot rows, identical rows once; two different rows for one key fail the job."""
    snap = snapshot.select(*dim.columns).repartition(dim.key).dropDuplicates()
    per = snap.groupBy(dim.key).agg(F.count(F.lit(1)).alias("_n"),
                                    F.min(F.struct(*dim.attributes)).alias("_a"))
    key = F.when(F.col(dim.key).isNull(), F.raise_error(F.lit(f"snapshot row without {dim.key}"))) \
        .when(F.col("_n") > 1, F.raise_error(F.concat(
            F.lit(f"different snapshot rows for one {dim.key}: "), F.col(dim.key)))) \
        .otherwise(F.col(dim.key))
    return per.select(key.alias(dim.key), *[F.col(f"_a.{a}").alias(a) for a in dim.attributes])


def apply_snapshot(history: DataFrame, snapshot: DataFrame, dim: Dimension, as_of) -> DataFrame:
    """Open versions at ``as_of`` for snapshot rows that are new or differ from the current live
    version (exact text, NULL equal to NULL).

    The key's open row, live or tombstone, ends one second earlier. Unchanged keys and keys
    absent from the snapshot are untouched (see :func:`snapshot_delete`).
    """
    cols = history_columns(dim)
    d = _as_time(as_of)
    snap = checked_snapshot(snapshot, dim)
    current = history.filter(is_open_live()).select(
        dim.key, *[F.col(a).alias(f"_o_{a}") for a in dim.attributes], F.lit(True).alias("_has"))
    same = F.lit(True)
    for a in dim.attributes:
        same = same & F.col(a).eqNullSafe(F.col(f"_o_{a}"))
    changed = (snap.join(current, dim.key, "left")
               .filter(F.col("_has").isNull() | ~same))
    new_rows = changed.select(dim.key, *dim.attributes, d.alias("effective_from"),
                              open_end().alias("effective_to"), F.lit("N").alias("deleted_flg"))
    changed_keys = changed.select(dim.key).withColumn("_chg", F.lit(True))
    updated_open = (history.filter(is_open()).join(changed_keys, dim.key, "left")
                    .withColumn("effective_to", F.when(F.col("_chg").isNotNull(), minus_second(d))
                                .otherwise(F.col("effective_to")))
                    .select(*cols))
    closed = history.filter(~is_open()).select(*cols)
    return closed.unionByName(updated_open).unionByName(new_rows)


def history_from_snapshots(snapshots: DataFrame, dim: Dimension, day_col: str = "file_day") -> DataFrame:
    """The history that applying each daily full snapshot in day order would leave, in one pass.

    Equivalent to starting from an empty history and running :func:`apply_snapshot` then
    :func:`snapshot_delete` for every snapshot day, but computed with windows per key instead of
    a loop over days: a version starts where a key first appears, changes, or returns after a
    gap; a tombstone starts one second after the first snapshot day that misses the key. Each
    version then ends one second before the next one starts.
    """
    snaps = snapshots.select(F.col(day_col).alias("_d"), *dim.columns)
    per = snaps.repartition(dim.key).dropDuplicates().groupBy("_d", dim.key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*dim.attributes)).alias("_a"))
    key = F.when(F.col(dim.key).isNull(), F.raise_error(F.lit(f"snapshot row without {dim.key}"))) \
        .when(F.col("_n") > 1, F.raise_error(F.concat(
            F.lit(f"different snapshot rows for one {dim.key}: "), F.col(dim.key)))) \
        .otherwise(F.col(dim.key))
    rows = per.select("_d", key.alias(dim.key), *[F.col(f"_a.{a}").alias(a) for a in dim.attributes])
    # Snapshot days get consecutive numbers; there is one row per day, so this stays tiny.
    days = (snaps.select("_d").distinct()
            .withColumn("_i", F.row_number().over(Window.orderBy("_d")))
            .withColumn("_last", F.max("_i").over(Window.partitionBy())))
    next_day = days.select((F.col("_i") - 1).alias("_i"), F.col("_d").alias("_gone_day"))
    w = Window.partitionBy(dim.key).orderBy("_i")
    same = F.lit(True)
    for a in dim.attributes:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    seq = (rows.join(F.broadcast(days), "_d")
           .withColumn("_prev_i", F.lag("_i").over(w))
           .withColumn("_next_i", F.lead("_i").over(w))
           .withColumn("_same", same))
    starts_live = (F.col("_prev_i").isNull() | (F.col("_prev_i") < F.col("_i") - 1) | ~F.col("_same"))
    live = seq.filter(starts_live).select(
        dim.key, *dim.attributes, F.col("_d").alias("effective_from"), F.lit("N").alias("deleted_flg"))
    vanishes = ((F.col("_next_i").isNull() & (F.col("_i") < F.col("_last")))
                | (F.col("_next_i") > F.col("_i") + 1))
    tombs = (seq.filter(vanishes).join(F.broadcast(next_day), "_i")
             .select(dim.key, *dim.attributes, plus_second("_gone_day").alias("effective_from"),
                     F.lit("Y").alias("deleted_flg")))
    versions = live.unionByName(tombs)
    wv = Window.partitionBy(dim.key).orderBy("effective_from")
    return versions.select(
        *dim.columns, "effective_from",
        F.coalesce(minus_second(F.lead("effective_from").over(wv)), open_end()).alias("effective_to"),
        "deleted_flg")


def close_before_changes(history: DataFrame, changes: DataFrame, dim: Dimension) -> DataFrame:
    """Update-only merge: each open row whose key has a change later than the row's start ends one
    second before the earliest such change. No row is added or removed; repeats stay repeated.

    Open rows and change times of a key meet in one window ordered by time, so each open row
    finds the first change after it without a join that would collapse repeated rows.
    """
    cols = history_columns(dim)
    opened = history.filter(is_open()).select(*cols, F.col("effective_from").alias("_at"),
                                              F.lit(1).alias("_kind"),
                                              F.lit(None).cast("timestamp_ntz").alias("_t"))
    ch = changes.select(dim.key, change_time().alias("_t")).filter(F.col("_t").isNotNull()).distinct()
    ch_rows = ch.select(dim.key, *[F.lit(None).alias(c) for c in cols if c != dim.key],
                        F.col("_t").alias("_at"), F.lit(0).alias("_kind"), "_t")
    both = opened.unionByName(ch_rows, allowMissingColumns=False)
    w = (Window.partitionBy(dim.key).orderBy("_at", "_kind")
         .rowsBetween(1, Window.unboundedFollowing))
    nxt = both.withColumn("_next_change", F.min("_t").over(w)).filter(F.col("_kind") == 1)
    updated = nxt.withColumn("effective_to", F.when(F.col("_next_change").isNotNull(),
                                                    minus_second("_next_change"))
                             .otherwise(F.col("effective_to"))).select(*cols)
    closed = history.filter(~is_open()).select(*cols)
    return closed.unionByName(updated)


def compact(history: DataFrame, dim: Dimension) -> DataFrame:
    """The history with each run of consecutive versions that differ in nothing joined into one.

    Versions are consecutive when the later one starts a second after the earlier one ends. They
    are joined when all attributes and the flag are equal (exact text, NULL equal to NULL), so a
    live version never merges with its tombstone. Compacting again changes nothing.
    """
    w = Window.partitionBy(dim.key).orderBy("effective_from")
    goes_on = F.col("effective_from") == plus_second(F.lag("effective_to").over(w))
    for c in (*dim.attributes, "deleted_flg"):
        goes_on = goes_on & F.col(c).eqNullSafe(F.lag(c).over(w))
    runs = (history.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("_run", F.sum("_starts").over(w)))
    return (runs.groupBy(*dim.columns, "deleted_flg", "_run")
            .agg(F.min("effective_from").alias("effective_from"), F.max("effective_to").alias("effective_to"))
            .select(*history_columns(dim)))


def integrity_problems(history: DataFrame, dim: Dimension) -> DataFrame:
    """One row per key and broken rule of a type-2 history; empty for a correct one.

    Problems: ``null_key``, ``no_open``, ``many_open``, ``overlap`` (two versions share a second),
    ``gap`` (a second between the first start and the last end lies in no version),
    ``bad_interval`` (start after end) and ``bad_flag`` (flag neither N nor Y).
    """
    h = history.select(*history_columns(dim)).dropDuplicates()
    k = dim.key
    null_key = h.filter(F.col(k).isNull()).select(F.lit(None).cast("string").alias("key_value"),
                                                  F.lit("null_key").alias("problem"))
    keyed = h.filter(F.col(k).isNotNull())
    per_key = keyed.groupBy(k).agg(F.count_if(is_open()).alias("_n_open"))
    open_problems = per_key.select(
        F.col(k).alias("key_value"),
        F.when(F.col("_n_open") == 0, "no_open").when(F.col("_n_open") > 1, "many_open").alias("problem"))
    row_problems = keyed.select(
        F.col(k).alias("key_value"),
        F.explode(F.filter(F.array(
            F.when(F.col("effective_from") > F.col("effective_to"), F.lit("bad_interval")),
            F.when(~F.coalesce(F.col("deleted_flg").isin("N", "Y"), F.lit(False)), F.lit("bad_flag"))),
            lambda p: p.isNotNull())).alias("problem"))
    w = (Window.partitionBy(k).orderBy("effective_from", "effective_to")
         .rowsBetween(Window.unboundedPreceding, -1))
    seq = keyed.withColumn("_reach", F.max("effective_to").over(w))
    seq_problems = seq.filter(F.col("_reach").isNotNull()).select(
        F.col(k).alias("key_value"),
        F.when(F.col("effective_from") <= F.col("_reach"), "overlap")
        .when(F.col("effective_from") > plus_second("_reach"), "gap").alias("problem"))
    return (null_key.unionByName(open_problems).unionByName(row_problems).unionByName(seq_problems)
            .filter(F.col("problem").isNotNull()).distinct())
