"""Round trips of the feed readers and the landing-zone check."""

import os
import tempfile
import tracemalloc

import duckdb
import pytest
from cardwatch.sources.tables import key_bounds_query, range_predicates


def test_key_ranges_hold_every_row_once(spark):
    keys = [None, "", "000017", "000018", "0001", "O'Hara", "VIP-3", "Я"]
    duck = duckdb.connect()
    duck.execute("CREATE TABLE clients AS SELECT unnest(?) AS client_id", [keys])
    for parts in (1, 2, 3, 20):
        bounds = [b for b, in duck.execute(key_bounds_query("clients", "client_id", parts)).fetchall()]
        ranges = [[k for k, in duck.execute(f"SELECT client_id FROM clients WHERE {p}").fetchall()]
                  for p in range_predicates("client_id", bounds)]
        assert len(ranges) == min(parts, 7) and sorted(map(str, sum(ranges, []))) == sorted(map(str, keys))
        assert max(map(len, ranges)) <= 7 // parts + 2
    assert range_predicates("client_id", []) == ["1 = 1"]
