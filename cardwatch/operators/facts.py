"""Typing the transaction and blacklist feeds and appending them to the append-only facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions import amount, file_day, text_time, try_amount, try_text_time, ts_literal

LINE_COLUMNS = schemas.TRANSACTION_LINE.fieldNames()
FACT_COLUMNS = schemas.FACT_TRANSACTIONS.fieldNames()


def with_file_day(lines: DataFrame) -> DataFrame:
    """Adds ``file_day``, midnight of the DDMMYYYY date in ``file_name``."""
    return lines.withColumn("file_day", file_day("file_name"))


def type_transactions(lines: DataFrame) -> DataFrame:
    """Transaction lines typed for the fact: a timestamp and an exact two-decimal amount.

    Text that cannot be read fails the query, so a bad batch writes nothing. Columns that ``lines``
    lacks are left out.
    """
    typed = {"trans_date": text_time("trans_date"), "amt": amount("amt")}
    return lines.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in FACT_COLUMNS if c in lines.columns],
                        *[c for c in lines.columns if c not in LINE_COLUMNS])


def line_digest():
    """A hash of a whole transaction line; it passes over NULLs, so which columns are NULL is hashed as well."""
    return F.xxhash64(*LINE_COLUMNS, *[F.col(c).isNull() for c in LINE_COLUMNS])


def first_transactions(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed fact row per ``trans_id``: the line of the earliest file that holds it.

    ``lines`` are raw feed lines with ``file_name``. Identical repeats count once; two different
    lines with one ``trans_id`` in one file fail the job, and so does an unreadable amount. Everything
    happens in one shuffle on ``trans_id``, by which the result stays partitioned.

    ``columns`` names the fact's columns to return besides ``trans_id`` and ``file_day``, by default all.
    Of the others only a short hash is shuffled, which tells different lines apart.
    """
    dated = with_file_day(lines).select(*LINE_COLUMNS, "file_day")
    kept = [c for c in LINE_COLUMNS if c != "trans_id" and (columns is None or c in columns)]
    if columns is None:
        rows = dated.repartition("trans_id").withColumn("digest", line_digest())
    else:
        unreadable = F.when(try_amount("amt").isNull(), F.col("amt")).alias("amt")
        rows = (dated.select("trans_id", "file_day", line_digest().alias("digest"), *kept, *([] if "amt" in kept else [unreadable]))
                .repartition("trans_id"))
    line = F.struct(*[c for c in rows.columns if c not in ("trans_id", "file_day", "digest")])
    per_file = rows.groupBy("trans_id", "file_day").agg(
        (F.min("digest") != F.max("digest")).alias("differs"), F.min(line).alias("line"))
    per_id = per_file.groupBy("trans_id").agg(
        F.bool_or("differs").alias("differs"), F.min(F.struct("file_day", "line")).alias("first"))
    # A condition on whole rows, so that it is checked whichever columns are asked for.
    unread = F.col("first.line.amt").isNotNull() & amount("first.line.amt").isNull()
    sound = F.when(F.col("differs"), F.raise_error(F.concat(
        F.lit("different lines with one trans_id in one file: "), F.col("trans_id"))).cast("boolean")).otherwise(~unread)
    picked = per_id.where(sound).select("trans_id", *[F.col(f"first.line.{c}").alias(c) for c in kept],
                                        F.col("first.file_day").alias("file_day"))
    return type_transactions(picked)


def conflicting(lines: DataFrame, file: str) -> DataFrame:
    """``file`` and ``trans_id`` of which there are different lines; only a digest of each line is compared."""
    return (lines.select(file, "trans_id", line_digest().alias("digest")).groupBy(file, "trans_id")
            .agg(F.min("digest").alias("low"), F.max("digest").alias("high")).filter("low <> high").select(file, "trans_id"))


def check_conflicts(lines: DataFrame) -> None:
    """Fail if one file holds two different lines with one ``trans_id``."""
    conflicting(with_file_day(lines), "file_day").select(F.raise_error(F.concat(
        F.lit("different lines with one trans_id in one file: "), F.col("trans_id")))).write.format("noop").mode("overwrite").save()


def transactions_between(lines: DataFrame, start, end) -> DataFrame:
    """The rows of :func:`first_transactions` with ``start <= trans_date < end``.

    Whole lines are shuffled for that time only. Of all others, ids and file days are read, since
    an earlier file may have the same transaction at another time. Conflicts are not looked for;
    :func:`check_conflicts` does that.
    """
    at = text_time("trans_date")
    dated = with_file_day(lines).select(*LINE_COLUMNS, "file_day")
    wanted = dated.filter((at >= ts_literal(start)) & (at < ts_literal(end)))
    first = (dated.select("trans_id", "file_day").join(wanted.select("trans_id"), "trans_id", "left_semi")
             .groupBy("trans_id").agg(F.min("file_day").alias("file_day")))
    return type_transactions(wanted.dropDuplicates().join(first, ["trans_id", "file_day"])).select(*FACT_COLUMNS)


def corrections(lines: DataFrame) -> DataFrame:
    """Transactions that the bank sent again with other values: the newest line of each, typed.

    Adds ``stored_amt``, the amount as the earliest file gives it, and ``file_name``, the file of
    the newest line. Values are compared after typing; a value changed and changed back is none.
    """
    values = [c for c in FACT_COLUMNS if c != "trans_id"]
    line = F.struct(*[c for c in LINE_COLUMNS if c != "trans_id"]).alias("line")
    sent = (with_file_day(lines).select("trans_id", "file_day", "file_name", line).groupBy("trans_id").agg(
        F.min(F.struct("file_day", "line")).alias("first"), F.max(F.struct("file_day", "file_name", "line")).alias("newest"))
        .filter("first.file_day < newest.file_day OR first.line <> newest.line"))
    before = type_transactions(sent.select("trans_id", "first.line.*", F.col("newest").alias("newest")))
    before = before.select("trans_id", F.struct(*values).alias("stored"), "newest")
    after = type_transactions(before.select("trans_id", "newest.line.*", "stored", F.col("newest.file_name").alias("file_name")))
    changed = ~F.struct(*values).eqNullSafe(F.col("stored"))
    return after.filter(changed).select(*FACT_COLUMNS, F.col("stored.amt").alias("stored_amt"), "file_name")


def first_blacklist_entries(lines: DataFrame) -> DataFrame:
    """One row per passport (exact text): the earliest date the earliest file gives it.

    Rows without a passport number are dropped; later files never change a stored entry.
    """
    typed = (with_file_day(lines).filter(F.col("passport_num").isNotNull())
             .select("passport_num", "file_day", text_time("entry_dt").alias("entry_dt")))
    first = typed.groupBy("passport_num").agg(F.min(F.struct("file_day", "entry_dt")).alias("f"))
    return first.select(F.col("f.entry_dt").alias("entry_dt"), "passport_num",
                        F.col("f.file_day").alias("file_day"))


def new_blacklist_entries(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Entries of the batch whose passport is not stored yet (a NULL passport never matches)."""
    return batch.join(existing.select("passport_num"), "passport_num", "left_anti")


def transaction_faults(lines: DataFrame) -> DataFrame:
    """One row per transaction line and fault that would make the load fail or be ambiguous.

    Faults: ``missing`` (trans_id, trans_date, amt or card_num NULL or blank), ``bad_date``,
    ``bad_amount`` and ``conflict`` (another line of the same file has the same trans_id but
    differs). Repeated lines give repeated rows.
    """
    def blank(c: str):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    missing = blank("trans_id") | blank("trans_date") | blank("amt") | blank("card_num")
    bad_date = F.col("trans_date").isNotNull() & try_text_time("trans_date").isNull()
    bad_amount = F.col("amt").isNotNull() & try_amount("amt").isNull()
    marked = lines.join(conflicting(lines, "file_name").withColumn("differs", F.lit(True)), ["file_name", "trans_id"], "left")
    conflict = F.col("trans_id").isNotNull() & F.col("differs")
    reasons = F.filter(F.array(
        F.when(missing, F.lit("missing")), F.when(bad_date, F.lit("bad_date")),
        F.when(bad_amount, F.lit("bad_amount")), F.when(conflict, F.lit("conflict"))),
        lambda r: r.isNotNull())
    return (marked.select("file_name", "trans_id", "trans_date", "amt",
                          F.explode(reasons).alias("reason")))
