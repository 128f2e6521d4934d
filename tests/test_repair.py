"""Partitions that late reloads left out of date are found by content, and only they are written again."""

import datetime as dt
from pathlib import Path

from shelfwatch.operators import incremental as inc
from shelfwatch.plans import queries as q
from shelfwatch.sources.tables import Inputs

RUN = dt.datetime(2024, 7, 1, 8, tzinfo=dt.timezone.utc)
START, END = dt.date(2024, 6, 1), dt.date(2024, 6, 30)


def test_one_changed_amount_is_found(spark):
    schema = "day INT, k STRING, v DOUBLE"
    old = spark.createDataFrame([(1, "a", 1.0), (1, "b", None), (2, "a", 1.0), (3, "x", 1.0), (4, "y", 2.0), (4, "z", 3.0)], schema)
    new = spark.createDataFrame([(1, "b", None), (1, "a", 1.0), (2, "a", 1.5), (4, "y", 2.0), (4, "w", 3.0), (5, "n", None)], schema)
    assert {r[0] for r in inc.changed_partitions(old, new, "day", old.columns).collect()} == {2, 3, 4, 5}
    found = {r[0]: tuple(r[1:]) for r in inc.row_differences(old, new, "day", ["k"], ["v"]).collect()}
    assert found == {1: (2, 2, 0, 0, 0), 2: (1, 1, 0, 0, 1), 3: (1, 0, 0, 1, 0), 4: (2, 2, 1, 1, 0), 5: (0, 1, 1, 0, 0)}
