"""The transactions fact from feed lines: all columns or some, always checked."""

import pytest

from cardwatch import schemas
from cardwatch.operators.facts import first_transactions
from tests.helpers import bag

LINE = ("1", "2025-02-01 10:00:00", "5,00", "4276 1", "PAYMENT", "SUCCESS", "T1")


def lines(spark, *rows):
    """Made-up feed lines, each given by the day of its file and its values."""
    values = [{**dict(zip(["trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal"], row)),
               "file_name": f"transactions_{day:02d}022025.txt"} for day, row in rows]
    schema = ", ".join([f"{c} string" for c in [*schemas.TRANSACTION_LINE.fieldNames(), "file_name"]])
    return spark.createDataFrame(values, schema)


def test_some_columns_are_those_of_the_whole_rows(spark):
    later = (*LINE[:6], "T2")
    df = lines(spark, (1, LINE), (1, LINE), (2, later), (2, ("2", None, None, None, "PAYMENT", None, "T3")))
    wanted = ["trans_id", "trans_date", "terminal", "file_day"]
    some = first_transactions(df, ["trans_date", "terminal"])
    assert some.columns == wanted
    assert bag(some.collect()) == bag(first_transactions(df).select(*wanted).collect())
    assert sorted(r["terminal"] for r in some.collect()) == ["T1", "T3"]


@pytest.mark.parametrize("other, message", [((*LINE[:4], "DEPOSIT", *LINE[5:]), "different lines with one trans_id"),
                                            (("2", LINE[1], "x", *LINE[3:]), "unreadable amount")])
def test_faults_in_columns_not_asked_for_fail_as_well(spark, other, message):
    df = lines(spark, (1, LINE), (1, other))
    for columns in (None, ["terminal"]):
        with pytest.raises(Exception, match=message):
            first_transactions(df, columns).select("trans_id").collect()


def test_the_rows_stay_partitioned_by_trans_id(spark):
    typed = first_transactions(lines(spark, (1, LINE)))
    plan = typed.groupBy("trans_id").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
