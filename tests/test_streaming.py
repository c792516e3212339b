"""The streaming city-change alerts over dropped transaction files."""

import os

from cardwatch.streaming.alerts import read_alerts, run_city_hop_alerts
from tests.helpers import ts

ALL_TIME = (ts("2020-01-01"), ts("2999-12-31"), "N")
VERSION = "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"


def drop(landing, day, *lines):
    """A made-up transaction file of that day of February 2025; lines are (id, time, terminal)."""
    body = [f"{i};2025-02-{t};1,00;c1;PAYMENT;SUCCESS;{terminal}" for i, t, terminal in lines]
    with open(f"{landing}/transactions_{day}022025.txt", "w") as out:
        out.write("\n".join(["trans_id;trans_date;amt;card_num;oper_type;oper_result;terminal", *body, ""]))


def test_one_run_works_out_card_holders_once_and_pairs_late_lines(spark, tmp_path):
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    os.makedirs(landing)
    cards = spark.createDataFrame([("c1 ", "a1", *ALL_TIME)], f"card_num string, account_num string, {VERSION}")
    accounts = spark.createDataFrame([("a1", None, "k1", *ALL_TIME)],
                                     f"account_num string, valid_to timestamp_ntz, client string, {VERSION}")
    clients = spark.createDataFrame(
        [("k1", "L", "F", None, "P1", None, "+7", *ALL_TIME)],
        "client_id string, last_name string, first_name string, patronymic string, passport_num string, "
        f"passport_valid_to timestamp_ntz, phone string, {VERSION}")
    terminals = spark.createDataFrame([(t, t.upper(), *ALL_TIME) for t in "xyz"], f"terminal_id string, terminal_city string, {VERSION}")

    def run():
        run_city_hop_alerts(spark, landing, work, cards, accounts, clients, terminals, max_files_per_trigger=1)
        return sorted((r["trans_id"], r["city"], r["prev_trans_id"], r["prev_city"]) for r in read_alerts(spark, work).collect())

    drop(landing, "01", ("1", "01 23:40:00", "x"))
    drop(landing, "02", ("2", "02 00:10:00", "y"))
    assert run() == [("2", "Y", "1", "X")]
    assert len(os.listdir(f"{work}/card_holders")) == 1
    drop(landing, "03", ("3", "01 23:50:00", "z"))
    assert run() == [("2", "Y", "3", "Z"), ("3", "Z", "1", "X")]
