"""Disaster recovery: a new warehouse from the archived files, the source tables and the last known histories."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.constants import DIMENSIONS, SOURCE_DIMENSIONS, WATERMARK_SEED
from cardwatch.functions import file_day, file_day_or_null
from cardwatch.operators import facts as fact_ops
from cardwatch.operators import fraud, incremental
from cardwatch.plans.inputs import DEFAULT_RUN_TS, LandingInputs, as_day
from cardwatch.plans.jobs import batch_watermarks
from cardwatch.plans.landing import record_files
from cardwatch.plans.warehouse import Warehouse, write_folder_list, write_history
from cardwatch.session import path_exists
from cardwatch.sources import sinks
from cardwatch.sources.feeds import feed_completeness


class ArchivedInputs(LandingInputs):
    """Inputs whose feeds are archived files, at any depth below the archive folder.

    A date counts if all three of its files are there. Of several files with one name the oldest
    counts, as that is the one which was loaded.
    """

    @cached_property
    def paths(self) -> dict[str, str]:
        """Where each file of the complete dates is."""
        found = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.landing_dir)
                 .select(F.regexp_extract("path", r"[^/]*$", 0).alias("file_name"), "path", "modificationTime"))
        oldest = found.groupBy("file_name").agg(F.min_by("path", F.struct("modificationTime", "path")).alias("path"))
        complete = feed_completeness(oldest).groupBy("batch_date").agg(F.every("ok").alias("ok")).where("ok")
        dated = oldest.withColumn("batch_date", F.to_date(file_day_or_null("file_name")))
        return {r["file_name"]: r["path"] for r in dated.join(complete, "batch_date", "left_semi").collect()}

    def listing(self) -> DataFrame:
        return self.spark.createDataFrame([(name,) for name in self.paths], "file_name string")

    def path_of(self, name: str) -> str:
        return self.paths[name]


def rebuild_warehouse(wh: Warehouse, inputs: ArchivedInputs, first_day=None, last_day=None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Write every table of a lost warehouse anew; returns (table_name, row_count) of each.

    ``wh`` must be a new folder, so nothing left of an old warehouse can get into the result. All dates are loaded in one
    pass. Source changes and removals enter the histories as one run at ``run_ts`` finds them. The
    report covers ``first_day`` to ``last_day``, by default all archived dates. The result counts as
    the run of the last archived date, and the daily job goes on from there; without any such date
    facts, terminals and report are empty. Watermarks are written last, so a rebuild that was
    stopped is no committed run; start again in another folder. Archived files are only read.
    """
    spark = wh.spark
    if path_exists(spark, wh.root):
        raise ValueError(f"the folder for the new warehouse exists already: {wh.root}")
    days = inputs.file_days("transactions")
    last = days[-1] if days else as_day(WATERMARK_SEED)
    out = wh.run_path(last)

    def load_transactions():
        sinks.append_new_by_day(spark, fact_ops.first_transactions(inputs.feed("transactions")), wh.transactions_path,
                                schemas.FACT_TRANSACTIONS, key="trans_id", order_by="trans_date")

    def load_blacklist():
        sinks.append_new_by_day(spark, fact_ops.first_blacklist_entries(inputs.feed("blacklist")), wh.blacklist_path,
                                schemas.FACT_PASSPORT_BLACKLIST, key="passport_num")

    def load_history(name):
        history = inputs.history_after_load(SOURCE_DIMENSIONS[name], run_ts) if name in SOURCE_DIMENSIONS else inputs.terminal_history()
        return write_history(spark, history, DIMENSIONS[name], f"{out}/{DIMENSIONS[name].history_table}", None)

    # One after another: each covers the whole archive, so it fills the cluster on its own.
    load_transactions()
    load_blacklist()
    write_folder_list(wh, last, {name: load_history(name) for name in DIMENSIONS})

    enriched = inputs.stored(("enriched",), lambda: inputs.enriched(run_ts=run_ts, facts=wh.transactions()))
    report_days = as_day(first_day or min(days, default=last)), as_day(last_day or last)
    sinks.write_report(fraud.fraud_report(enriched, wh.blacklist(), *report_days), wh.mart_path)

    snapshot_days = inputs.feed("terminals").select(file_day("file_name").alias("file_day")).distinct()
    marks = batch_watermarks(inputs, wh.transactions(), wh.blacklist(), snapshot_days)
    spark.range(1).write.parquet(f"{out}/reported")
    sinks.overwrite(incremental.advance_watermarks(inputs.meta, marks), f"{out}/meta_loading")
    record_files(wh, inputs, days)
    return row_counts(wh)


def row_counts(wh: Warehouse) -> DataFrame:
    """(table_name, row_count) of each warehouse table as the latest run left it."""
    day = wh.committed_days()[-1]
    tables = {DIMENSIONS[name].history_table: h for name, h in wh.histories(day).items()}
    tables |= {"fact_transactions": wh.transactions(), "fact_passport_blacklist": wh.blacklist(), "rep_fraud": wh.mart(),
               "meta_loading": wh.spark.read.parquet(f"{wh.run_path(day)}/meta_loading")}
    counts = [t.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, t in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
