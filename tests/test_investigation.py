"""Changes between first and final reports, and joined history versions, against expected rows."""

import datetime as dt
from collections import Counter

from cardwatch.constants import CLIENTS
from cardwatch.operators import scd2
from cardwatch.plans import investigation, jobs
from cardwatch.schemas import DIM_CLIENTS_HIST
from tests.helpers import bag, ts


def test_first_report_and_its_changes_give_the_final_report(spark, small_tables):
    days = [dt.datetime(2025, 2, 1) + dt.timedelta(days=n) for n in (0, 1, 9, 10, 29)]
    changes = investigation.daily_report_changes(spark, small_tables).collect()
    final = jobs.fraud_report_backfill(spark, small_tables).collect()
    assert changes
    for day in days:
        first = bag(jobs.union_rule_hits(spark, small_tables, day).collect())
        last = bag(r for r in final if r.report_dt == day)
        change = {kind: bag(r[:-1] for r in changes if r.report_dt == day and r.change == kind)
                  for kind in ("added", "removed")}
        assert change == {"added": last - first, "removed": first - last}
    assert not [r for r in changes if r.report_dt == days[-1]]


def test_compact_joins_only_equal_neighbours(spark):
    def version(start, end, phone, flag="N", key="1"):
        return key, "Doe", None, None, None, "p", None, phone, ts(start), ts(end), flag

    rows = [
        version("2025-01-01", "2025-01-01 23:59:59", None), version("2025-01-02", "2025-01-02 23:59:59", None),
        version("2025-01-03", "2025-01-03 23:59:59", "b"), version("2025-01-04", "2025-01-04 23:59:59", None),
        version("2025-01-05", "2999-12-31", None, "Y"),
        version("2025-01-01", "2025-01-02", "a", key="2"), version("2025-01-03", "2999-12-31", "a", key="2")]
    compact = scd2.compact(spark.createDataFrame(rows, DIM_CLIENTS_HIST), CLIENTS)
    want = Counter([version("2025-01-01", "2025-01-02 23:59:59", None), *rows[2:]])
    assert bag(compact.collect()) == want
    assert bag(scd2.compact(compact, CLIENTS).collect()) == want
