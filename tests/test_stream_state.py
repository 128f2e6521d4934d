"""State of streams: the newest row of each key, from few files however many batches there were."""

import datetime as dt

from shelfwatch.sources.storage import fresh_folder
from shelfwatch.streaming.state import CurrentRows, months_of, within_months

SCHEMA = "item string, sales_dt date, qty int, version int"


def _state(spark, every=3):
    return CurrentRows(spark, fresh_folder(spark, "state"), SCHEMA, ["item", "sales_dt"], "version", every)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_rows_in_any_order_and_bounded_reads(spark):
    state, want = _state(spark), {}
    for batch in range(8):
        day = dt.date(2024, 1 + batch % 3, 31 if batch % 3 != 1 else 29)
        # an older version that comes late must not replace a newer one
        rows = [("a", day, batch, 100 - batch), ("b", day, batch, batch), ("b", day, batch, batch)]
        state.add(spark.createDataFrame(rows, SCHEMA), batch)
        for item, date, qty, version in rows:
            if version >= want.get((item, date), (0, -1))[1]:
                want[item, date] = (qty, version)
        sets = {f.split("/changes/")[1].split("/")[0] for f in state.read(batch).inputFiles() if "/changes/" in f}
        assert len(sets) <= state.every
    assert _rows(state.current()) == sorted((*k, *v) for k, v in want.items())
    january = state.read(7, [dt.date(2024, 1, 1)])
    assert _rows(january) == sorted((*k, *v) for k, v in want.items() if k[1].month == 1)
    assert not [f for f in january.inputFiles() if "month=2024-02" in f or "month=2024-03" in f]


def test_replayed_batch_changes_nothing(spark):
    state, day = _state(spark, every=2), dt.date(2024, 5, 1)
    for batch in range(4):
        for _ in range(2):  # also the batches that renew the snapshots
            state.add(spark.createDataFrame([("a", day, batch, batch), ("c", day, 0, 0)], SCHEMA), batch)
    assert _rows(state.current()) == [("a", day, 3, 3), ("c", day, 0, 0)]
    assert _rows(state.read(1)) == [("a", day, 1, 1), ("c", day, 0, 0)]


def test_empty_batches_and_empty_state(spark):
    state = _state(spark, every=1)
    assert state.last_batch() is None and _rows(state.current()) == []
    state.add(spark.createDataFrame([], SCHEMA), 0)
    state.add(spark.createDataFrame([("a", dt.date(2024, 5, 1), 1, 1)], SCHEMA), 1)
    state.add(spark.createDataFrame([], SCHEMA), 2)
    assert _rows(state.current()) == [("a", dt.date(2024, 5, 1), 1, 1)]


def test_months_around_dates(spark):
    days = spark.createDataFrame([(dt.date(2023, 12, 30),), (dt.date(2024, 3, 3),), (None,)], "sales_dt date")
    months = months_of(days, 4, 4)
    assert months == [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    assert within_months(days, months[:2]).count() == 1 and within_months(days, []).count() == 0
