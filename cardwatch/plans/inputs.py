"""The inputs of a run, derived from a folder of tables as the run of a given day sees them.

The folder holds the bank's source tables (``bank_*``), the warehouse histories as the last load
left them (``dim_*_hist``), the watermarks (``meta_loading``) and the daily feeds as text
(``feed_*``, one row per file line with its ``file_name``).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.constants import CITY_HOP_MAX_GAP_SECONDS, SOURCE_DIMENSIONS, TERMINALS, Dimension
from cardwatch.functions import file_day, file_day_or_null, ts_literal
from cardwatch.operators import facts as fact_ops
from cardwatch.operators import incremental, scd2
from cardwatch.operators.joins import join_point_in_time
from cardwatch.session import new_job_folder
from cardwatch.sources.feeds import feed_of, list_landing, read_transactions_csv
from cardwatch.sources.tables import read_source_table, read_table
from cardwatch.sources.workbooks import read_blacklist_xlsx, read_terminals_xlsx

FEED_TABLES = {"transactions": "feed_transactions", "blacklist": "feed_blacklist",
               "terminals": "feed_terminals"}


# Columns of a transaction by which its versions are found.
PLACED = ["trans_date", "card_num", "terminal"]


def as_day(value) -> _dt.datetime:
    """A day (text ``yyyy-MM-dd``, date or datetime) as midnight."""
    if isinstance(value, _dt.datetime):
        return _dt.datetime(value.year, value.month, value.day)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.strptime(value[:10], "%Y-%m-%d")


def as_time(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return as_day(value)
    return _dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S" if len(value) > 10 else "%Y-%m-%d")


def _of_day(rows: DataFrame, day: _dt.datetime) -> DataFrame:
    return rows.where(F.col("file_day") == F.lit(day.date())).drop("file_day")


class TableInputs:
    """Lazy access to the tables of one folder and to what the operators derive from them."""

    def __init__(self, spark: SparkSession, tables_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._work_dir = work_dir
        self._tables: dict[str, DataFrame] = {}
        self._derived: dict[tuple, DataFrame] = {}
        self._split: dict[tuple[str, _dt.datetime], DataFrame] = {}
        self._new_work_dir = Lock()

    def table(self, name: str) -> DataFrame:
        """A table of the folder; each is read (listed and its schema resolved) once."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.tables_dir, name)
        return self._tables[name]

    @property
    def work_dir(self) -> str:
        with self._new_work_dir:
            if self._work_dir is None:
                self._work_dir = new_job_folder(self.spark, "inputs")
            return self._work_dir

    def _memo(self, key: tuple, build):
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def stored(self, key: tuple, build):
        """``build()`` written once under the work folder and read back: later plans start from
        a short, sized table instead of repeating the whole derivation."""
        def write_and_read():
            name = "-".join(str(k).replace(" ", "_").replace(":", "") for k in key)
            path = f"{self.work_dir}/{name}"
            build().write.mode("overwrite").option("compression", "zstd").parquet(path)
            return self.spark.read.parquet(path)
        return self._memo(("stored", *key), write_and_read)

    # Feeds ---------------------------------------------------------------------------------

    @cached_property
    def file_index(self) -> dict[str, dict[_dt.datetime, list[str]]]:
        """Per feed, the file names of each file day.

        One small job reads only the ``file_name`` column of the three feeds; the result has one
        row per file, so it is bounded by the number of days times the number of feeds.
        """
        parts = [self.table(t).select(F.lit(kind).alias("kind"), "file_name").distinct()
                 for kind, t in FEED_TABLES.items()]
        names = parts[0].unionByName(parts[1]).unionByName(parts[2])
        index: dict[str, dict[_dt.datetime, list[str]]] = {k: {} for k in FEED_TABLES}
        for r in names.select("kind", "file_name", file_day_or_null("file_name").alias("d")).collect():
            if r["d"] is not None:
                index[r["kind"]].setdefault(r["d"], []).append(r["file_name"])
        return index

    def file_days(self, kind: str) -> list[_dt.datetime]:
        return sorted(self.file_index[kind])

    def files_of(self, kind: str, last_day=None, day=None) -> list[str] | None:
        """Names of the feed's files dated ``day``, or up to ``last_day``; None for all files."""
        if day is None and last_day is None:
            return None
        idx = self.file_index[kind]
        if day is not None:
            return sorted(idx.get(as_day(day), []))
        last = as_day(last_day)
        return sorted(n for d, names in idx.items() if d <= last for n in names)

    def feed(self, kind: str, last_day=None, day=None) -> DataFrame:
        """Feed lines of files dated ``day``, or up to ``last_day``, or all.

        The choice of files is an ``IN`` list of file names, which reaches the parquet scan.
        """
        if day is not None and (kind, as_day(day)) in self._split:
            return _of_day(self._split[kind, as_day(day)], as_day(day))
        df = self.table(FEED_TABLES[kind])
        names = self.files_of(kind, last_day, day)
        return df if names is None else df.filter(F.col("file_name").isin(names))

    def feed_of_days(self, kind: str, days: list[_dt.datetime]) -> DataFrame:
        """Feed lines of the files of these days."""
        written = {id(df): df for df in (self._split.get((kind, d)) for d in days) if df is not None}
        if len(days) == 1 or len(written) != 1 or any((kind, d) not in self._split for d in days):
            parts = [self.feed(kind, day=d) for d in days]
            return reduce(DataFrame.unionByName, parts)
        df, = written.values()
        return df.where(F.col("file_day").isin([d.date() for d in days])).drop("file_day")

    def read_files(self, kind: str, names: list[str]) -> DataFrame:
        """The lines of these files of a feed."""
        return self.table(FEED_TABLES[kind]).filter(F.col("file_name").isin(names))

    def split_feeds(self, days: list[_dt.datetime], kinds: tuple[str, ...] = tuple(FEED_TABLES)) -> None:
        """Write the lines of these days' files once, in a folder for each day.

        :meth:`feed` then reads a day's lines from there, instead of going through all files for every day.
        """
        def split(kind):
            new = [d for d in days if (kind, d) not in self._split]
            if new:
                lines = self.read_files(kind, [name for d in new for name in self.files_of(kind, day=d)])
                written = self._write_by_day(kind, lines.withColumn("file_day", file_day("file_name")))
                self._split |= {(kind, d): written for d in new}
        self.prepare(*[(lambda kind=kind: split(kind)) for kind in kinds])

    def _write_by_day(self, kind: str, rows: DataFrame) -> DataFrame:
        path = f"{self.work_dir}/{kind}-by-day-{uuid.uuid4().hex[:8]}"
        rows = rows.withColumn("file_day", F.to_date("file_day")).hint("rebalance", "file_day")
        rows.write.mode("overwrite").partitionBy("file_day").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def transaction_batches(self, days: list[_dt.datetime]) -> dict[_dt.datetime, DataFrame]:
        """The transactions of each of these days' files, typed in one pass, without those that an earlier one of the files has."""
        if not days:
            return {}
        typed = self._write_by_day("batches", fact_ops.first_transactions(self.feed_of_days("transactions", days)))
        return {d: _of_day(typed, d) for d in days}

    def transactions(self, last_day=None, between: tuple[_dt.datetime, _dt.datetime] | None = None,
                     columns: list[str] | None = None) -> DataFrame:
        """The transactions fact, or its ``trans_id`` and ``columns``, as loading the files up to ``last_day`` leaves it.

        ``between`` keeps those from its first time up to, not including, its second. All lines are
        still checked for conflicts.
        """
        if between is None:
            return self.stored(("transactions", last_day, *(columns or [])), lambda: self.typed_transactions(last_day, columns))
        lines = self.feed("transactions", last_day)

        def checked():
            _, rows = self.prepare(lambda: fact_ops.check_conflicts(lines),
                                   lambda: self.stored(("transactions", last_day, *between),
                                                       lambda: fact_ops.transactions_between(lines, *between)))
            return rows
        return self._memo(("checked", last_day, *between), checked)

    def typed_transactions(self, last_day=None, columns: list[str] | None = None) -> DataFrame:
        """:meth:`transactions` without writing them, for a job that reads them once."""
        return fact_ops.first_transactions(self.feed("transactions", last_day), columns).drop("file_day")

    def blacklist(self, last_day=None) -> DataFrame:
        """The blacklist fact as loading the workbooks up to ``last_day`` leaves it."""
        return self.stored(("blacklist", last_day), lambda: fact_ops.first_blacklist_entries(
            self.feed("blacklist", last_day)).drop("file_day"))

    def terminal_history(self, last_day=None) -> DataFrame:
        """The terminal history after applying every snapshot up to ``last_day`` in order."""
        def build():
            snaps = self.feed("terminals", last_day).withColumn("file_day", file_day("file_name"))
            return scd2.history_from_snapshots(snaps, TERMINALS)
        return self.stored(("terminals", last_day), build)

    # Sources and histories -------------------------------------------------------------------

    @cached_property
    def meta(self) -> DataFrame:
        return self.table("meta_loading").to(schemas.META_LOADING)

    @cached_property
    def watermarks(self) -> dict[str, object]:
        """All watermarks, read in one small job (the table has one row per loaded table)."""
        return {r["tablename"]: r["last_update"]
                for r in self.meta.groupBy("tablename").agg(F.max("last_update").alias("last_update"))
                .collect()}

    def watermark(self, dim: Dimension):
        return self.watermarks.get(dim.watermark)

    def source(self, dim: Dimension) -> DataFrame:
        return self.table(dim.source_table)

    def given_history(self, dim: Dimension) -> DataFrame:
        """The history as the last load left it, identical rows once."""
        return self.table(dim.history_table).select(*scd2.history_columns(dim)).dropDuplicates()

    def changes(self, dim: Dimension) -> DataFrame:
        return incremental.extract_changes(self.source(dim), dim, self.watermark(dim))

    def history_after_changes(self, dim: Dimension) -> DataFrame:
        return self._memo(("changed", dim.name), lambda: scd2.apply_changes(
            self.given_history(dim), self.changes(dim), dim))

    def history_after_load(self, dim: Dimension, run_ts) -> DataFrame:
        """The history after the source changes and removals of one run at ``run_ts``."""
        def build():
            live = scd2.renamed(self.source(dim), dim).select(dim.key)
            return scd2.soft_delete_at_run(self.history_after_changes(dim), live, dim, as_time(run_ts))
        return self.stored(("loaded", dim.name, str(run_ts)), build)

    def histories_after_load(self, run_ts) -> dict[str, DataFrame]:
        built = self.prepare(*[(lambda d=d: self.history_after_load(d, run_ts))
                               for d in SOURCE_DIMENSIONS.values()])
        return dict(zip(SOURCE_DIMENSIONS, built))

    def prepare(self, *builds):
        """Run independent builds (each writes its own table) as concurrent Spark jobs.

        The pieces of a run's state are small next to the cluster and independent of each
        other, so submitting them together keeps the executors busy instead of waiting on one
        short job after another.
        """
        if len(builds) == 1:
            return [builds[0]()]
        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            return [f.result() for f in [pool.submit(b) for b in builds]]

    def enriched(self, last_day=None, run_ts=None, facts: DataFrame | None = None,
                 extra: list[str] | None = None, between: tuple | None = None,
                 card_found: str | None = None) -> DataFrame:
        """Transactions of files up to ``last_day`` (those ``between`` two times) with the versions
        valid at their time."""
        run_ts = run_ts or DEFAULT_RUN_TS
        builds = [*[(lambda d=d: self.history_after_load(d, run_ts)) for d in SOURCE_DIMENSIONS.values()],
                  lambda: self.terminal_history(last_day)]
        if facts is None:
            # The join reads them once, so without a range to check apart they need not be written before.
            builds.append(lambda: self.transactions(last_day, between) if between
                          else self.typed_transactions(last_day, [*PLACED, *(extra or [])]))
        clients, accounts, cards, terminals, *rest = self.prepare(*builds)
        f = rest[0] if facts is None else facts
        return join_point_in_time(f, cards, accounts, clients, terminals, extra=extra, card_found=card_found)

    def enriched_once(self, last_day=None) -> DataFrame:
        """:meth:`enriched`, written once: for jobs that read the joined rows several times."""
        return self.stored(("enriched", last_day), lambda: self.enriched(last_day))

    def report_input(self, first_day, last_day=None, run_ts=None) -> DataFrame:
        """The enriched transactions a report of ``first_day`` to ``last_day`` reads: those days
        and the hour before them, as loading the files up to ``last_day`` leaves them.

        Written once, so the three rules share one join instead of each repeating it.
        """
        first, last = as_day(first_day), as_day(last_day or first_day)
        between = (first - _dt.timedelta(seconds=CITY_HOP_MAX_GAP_SECONDS), last + _dt.timedelta(days=1))
        return self.stored(
            ("report_input", f"{first:%Y%m%d}", f"{last:%Y%m%d}", str(run_ts)),
            lambda: self.enriched(last, run_ts, between=between))


# Run time of the first daily run of the feed period, which takes all source changes and removals.
DEFAULT_RUN_TS = "2025-02-02 03:00:00"


class LandingInputs(TableInputs):
    """Inputs whose feeds are the files of a landing folder, and whose source tables may be in a database.

    A day's files are decoded once, into the work folder, when the day is asked for. Histories and
    watermarks come from ``tables_dir``; so do the source tables, unless ``source_location`` is a JDBC URL.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, tables_dir: str, source_location: str | None = None,
                 jdbc_options: dict | None = None):
        super().__init__(spark, tables_dir)
        self.landing_dir = landing_dir.rstrip("/")
        self.source_location = source_location or tables_dir
        self.jdbc_options = jdbc_options

    def source(self, dim: Dimension) -> DataFrame:
        return read_source_table(self.spark, self.source_location, dim.source_table, split_key=dim.source_key,
                                 jdbc_options=self.jdbc_options)

    @cached_property
    def file_index(self) -> dict[str, dict[_dt.datetime, list[str]]]:
        """Per feed, the file names of each file day, from the folder's listing alone."""
        index: dict[str, dict[_dt.datetime, list[str]]] = {k: {} for k in FEED_TABLES}
        kinds = {LANDING_FEEDS[t][0]: kind for kind, t in FEED_TABLES.items()}
        for r in self.listing().select("file_name", feed_of().alias("feed"), file_day_or_null("file_name").alias("d")).collect():
            if r["feed"] is not None and r["d"] is not None:
                index[kinds[f"{r['feed']}_"]].setdefault(r["d"], []).append(r["file_name"])
        return index

    def listing(self) -> DataFrame:
        """``file_name`` of every file in the folder."""
        return list_landing(self.spark, self.landing_dir)

    def path_of(self, name: str) -> str:
        return f"{self.landing_dir}/{name}"

    def read_files(self, kind: str, names: list[str]) -> DataFrame:
        """The lines of these files of a feed."""
        _, read, schema = LANDING_FEEDS[FEED_TABLES[kind]]
        if not names:
            return schemas.empty(self.spark, schema).withColumn("file_name", F.lit("").cast("string"))
        return read(self.spark, [self.path_of(name) for name in names])

    def feed(self, kind: str, last_day=None, day=None) -> DataFrame:
        if day is None or (kind, as_day(day)) in self._split:
            return super().feed(kind, last_day, day)
        return self.stored((FEED_TABLES[kind], f"{as_day(day):%Y%m%d}"),
                           lambda: self.read_files(kind, self.files_of(kind, day=day)))

    def table(self, name: str) -> DataFrame:
        if name not in LANDING_FEEDS:
            return super().table(name)
        kind = next(k for k, t in FEED_TABLES.items() if t == name)
        return self.stored((name,), lambda: self.read_files(
            kind, [f for names in self.file_index[kind].values() for f in names]))


LANDING_FEEDS = {
    "feed_transactions": ("transactions_", read_transactions_csv, schemas.TRANSACTION_LINE),
    "feed_blacklist": ("passport_blacklist_", read_blacklist_xlsx, schemas.BLACKLIST_LINE),
    "feed_terminals": ("terminals_", read_terminals_xlsx, schemas.TERMINAL_LINE),
}
