"""The stored price history: any order of loads gives the same table, and a load touches only its own parts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq

from marketseg.plans import price_history
from marketseg.session import work_dir

SCHEMA = "file_name string, row_no bigint, id string, city string, price double, square_meters double, latitude double, longitude double, loaded_at timestamp"


def row(month, offer, price, loaded, row_no=1):
    return (f"apartments_pl_2024_{month:02}.csv", row_no, offer, "c", price, 50.0, 52.0, 21.0, dt.datetime(2024, loaded, 5))


def table(spark, root):
    return sorted(map(str, price_history.read_history(spark, root).drop("seen").collect()))


def test_late_rows_split_and_join_versions(spark):
    loads = [[row(1, "a", 100.0, 1), row(1, "b", None, 1), row(1, None, 5.0, 1), row(1, None, 6.0, 1, 2)],
             [row(3, "a", 100.0, 3), row(3, "b", float("nan"), 3)],
             [row(2, "a", 90.0, 4), row(4, "b", 7.0, 4)],
             [row(2, "a", 100.0, 5)]]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in loads]
    roots = [work_dir(spark, "history-test") for _ in range(2)]
    for frame in frames[:3]:
        price_history.load_prices(spark, roots[0], frame, parts=8)
    found = price_history.read_history(spark, roots[0]).filter("id = 'a'").orderBy("valid_from").collect()
    assert [(r.valid_from.month, r.valid_to and r.valid_to.month, r.price, r.months, r.change) for r in found] == [
        (1, 2, 100.0, 1, None), (2, 3, 90.0, 1, -10.0), (3, None, 100.0, 1, 10.0)]
    assert len(price_history.load_prices(spark, roots[0], frames[3], parts=8)) == 1
    first = table(spark, roots[0])
    price_history.load_prices(spark, roots[0], frames[2], parts=8)
    assert table(spark, roots[0]) == first
    for frame in reversed(frames):
        price_history.load_prices(spark, roots[1], frame, parts=8)
    assert table(spark, roots[1]) == first
    found = {r.id: (r.months, r.price, r.valid_to) for r in price_history.read_history(spark, roots[1]).filter("valid_to IS NULL").collect()}
    assert found == {"a": (3, 100.0, None), "b": (1, 7.0, None), None: (1, 6.0, None)}


def test_nothing_loaded(spark):
    root = work_dir(spark, "history-test")
    assert price_history.load_prices(spark, root, spark.createDataFrame([], SCHEMA)) == []
    assert price_history.read_history(spark, root).count() == 0


def test_a_load_leaves_other_offers_in_place(spark):
    root = work_dir(spark, "history-test")
    stored = lambda: {f: pq.read_metadata(f).num_rows for f in Path(root.removeprefix("file:")).rglob("*.parquet")}
    price_history.load_prices(spark, root, spark.createDataFrame([row(1, f"o{i}", 100.0 + i, 1, i) for i in range(500)], SCHEMA), parts=1)
    before = stored()
    price_history.load_prices(spark, root, spark.createDataFrame([row(2, "o7", 90.0, 2)], SCHEMA), parts=1)
    assert sum(n for f, n in stored().items() if f not in before) < 20
    found = price_history.read_history(spark, root).collect()
    assert len(found) == 501 and sum(r.valid_to is None for r in found) == 500
    assert sorted((r.valid_from.month, r.price, r.change) for r in found if r.id == "o7") == [(1, 107.0, None), (2, 90.0, -17.0)]


def test_a_large_load_moves_stored_rows_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(price_history, "FEW", 0)
    root = work_dir(spark, "history-test")
    price_history.load_prices(spark, root, spark.createDataFrame([row(1, "a", 100.0, 5), row(1, None, 7.0, 5), row(2, "b", 3.0, 5)], SCHEMA), parts=2)
    price_history.load_prices(spark, root, spark.createDataFrame([row(1, "a", 90.0, 4), row(2, None, 8.0, 6)], SCHEMA), parts=2)
    found = price_history.read_history(spark, root).collect()
    assert sorted((str(r.id), r.valid_from.month, r.price, r.months, r.change) for r in found) == [
        ("None", 1, 7.0, 1, None), ("None", 2, 8.0, 1, 1.0), ("a", 1, 100.0, 1, None), ("b", 2, 3.0, 1, None)]
    # The older row of "a" changes nothing, so only the offer without an id is written again.
    assert spark.read.parquet(f"{root}/versions").count() == 5
    known = spark.read.schema(price_history.SEEN_SCHEMA).parquet(f"{root}/seen")
    capsys.readouterr()
    price_history.changed_versions(known, "x").explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
