"""Streaming city-change alerts over dropped transaction files.

Each micro-batch stores its new transactions (as :mod:`cardwatch.streaming.ingest` does) and
then recomputes the alerts of the days it can have changed: a new transaction at time ``t``
changes its own pairing and that of its successor, and only a successor less than an hour later
can be flagged, so the days of ``t`` and ``t + 1 h`` are recomputed and replace their alert
partitions. Of the stored transactions, those days and the hour before each are read. A late line that falls between two
transactions therefore re-pairs them, and the alerts always reflect the data stored so far.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.constants import CITY_HOP_MAX_GAP_SECONDS
from cardwatch.operators.fraud import city_hops, needed_for
from cardwatch.operators.joins import card_timeline, join_timeline
from cardwatch.session import path_exists
from cardwatch.streaming.ingest import ingest_transaction_files, read_ingested

ALERT_COLUMNS = ["trans_id", "event_dt", "passport", "city", "prev_trans_id", "prev_city"]


def alerts_for_days(enriched: DataFrame, days: list[_dt.datetime]) -> DataFrame:
    """City-change alerts of transactions on ``days`` (their predecessor may be earlier)."""
    hops = city_hops(enriched, days[0], days[-1])
    wanted = F.lit([d.date() for d in days])
    return (hops.filter(F.array_contains(wanted, F.to_date("trans_date")))
            .select("trans_id", F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"),
                    F.col("terminal_city").alias("city"), "prev_trans_id", "prev_city"))


def touched_days(new_rows: DataFrame) -> list[_dt.datetime]:
    """Days whose alerts new transactions can change: their own and that of an hour later."""
    later = F.timestamp_add("SECOND", F.lit(CITY_HOP_MAX_GAP_SECONDS), F.col("trans_date"))
    rows = (new_rows.select(F.explode(F.array(F.to_date("trans_date"), F.to_date(later))).alias("d"))
            .filter(F.col("d").isNotNull()).distinct().collect())
    return sorted(_dt.datetime(r[0].year, r[0].month, r[0].day) for r in rows)


def run_city_hop_alerts(spark: SparkSession, landing_dir: str, work_dir: str, cards: DataFrame,
                        accounts: DataFrame, clients: DataFrame, terminals: DataFrame,
                        archive_dir: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Consume the files now in ``landing_dir`` and bring the alert table up to date, then stop.

    Who held a card when is worked out once, with the first batch, and stored for the others.
    """
    fact_path = f"{work_dir}/transactions"
    alerts_path = f"{work_dir}/alerts"
    held: list[str] = []

    def holders(s: SparkSession, batch_id: int) -> DataFrame:
        if not held:
            path = f"{work_dir}/card_holders/batch={batch_id}"
            card_timeline(cards, accounts, clients).select("card_num", "start", "end", "client_id", "passport_num") \
                .filter(F.col("passport_num").isNotNull()).write.mode("overwrite").parquet(path)
            held.append(path)
        return s.read.parquet(held[0])

    def refresh(new_rows: DataFrame, batch_id: int) -> None:
        days = touched_days(new_rows)
        if not days:
            return
        s = new_rows.sparkSession
        enriched = join_timeline(read_ingested(s, fact_path).filter(needed_for(days)), holders(s, batch_id), terminals)
        staging = f"{work_dir}/alert_staging/batch={batch_id}"
        alerts_for_days(enriched, days).withColumn("day", F.to_date("event_dt")) \
            .write.mode("overwrite").parquet(staging)
        staged = s.read.parquet(staging)
        for d in days:
            staged.filter(F.col("day") == F.lit(d.date())).drop("day") \
                .write.mode("overwrite").parquet(f"{alerts_path}/day={d:%Y-%m-%d}")

    ingest_transaction_files(spark, landing_dir, f"{work_dir}/checkpoint", fact_path, archive_dir,
                             max_files_per_trigger, on_batch=refresh)


def read_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    path = f"{work_dir}/alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "trans_id string, event_dt timestamp_ntz, passport string, "
                                         "city string, prev_trans_id string, prev_city string")
    return spark.read.parquet(path).select(*ALERT_COLUMNS)
