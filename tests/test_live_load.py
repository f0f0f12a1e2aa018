"""A load that runs while messages land."""

from __future__ import annotations

import threading

import pytest

from starload.schemas import USER
from starload.streaming import live_load
from starload.streaming.warehouse_load import Warehouse, create_warehouse
from tests.helpers import topic_df, wire


def _land(spark, folder: str, numbers: range) -> None:
    topic_df(spark, [(0, i, i, wire(f"u-{i}")) for i in numbers]).coalesce(1).write.mode("append").parquet(folder)


def test_files_that_land_while_it_runs(spark, scratch, monkeypatch):
    landing, wh = f"{scratch}/landing", Warehouse(f"{scratch}/w")
    create_warehouse(spark, wh, tables=(USER,))
    _land(spark, landing, range(0))
    began, go_on = threading.Event(), threading.Event()
    original = live_load.load_batch

    def slow(batch, batch_id, *rest):
        if batch.filter("offset = 5").count():
            began.set()
            go_on.wait(60)
        original(batch, batch_id, *rest)

    monkeypatch.setattr(live_load, "load_batch", slow)
    load = live_load.LiveLoad(spark, landing, wh, f"{scratch}/checkpoint", tables=(USER,))
    for n in (0, 2):
        _land(spark, landing, range(n, n + 2))
        load.catch_up()
        assert load.running and wh.read(spark, USER).count() == n + 2

    _land(spark, landing, range(4, 6))
    assert began.wait(60)
    stopping = threading.Thread(target=load.stop)
    stopping.start()
    _land(spark, landing, range(6, 8))  # too late for this load
    go_on.set()
    stopping.join(120)
    assert not load.running and wh.read(spark, USER).count() == 6

    with live_load.LiveLoad(spark, landing, wh, f"{scratch}/checkpoint", tables=(USER,)) as again:
        again.catch_up()
    assert wh.read(spark, USER).count() == 8


def test_a_failure_is_raised(spark, scratch, monkeypatch):
    def broken(*_):
        raise OSError("disk is full")

    monkeypatch.setattr(live_load, "load_batch", broken)
    _land(spark, f"{scratch}/landing", range(2))
    load = live_load.LiveLoad(spark, f"{scratch}/landing", Warehouse(f"{scratch}/w"), f"{scratch}/checkpoint", tables=(USER,))
    with pytest.raises(Exception, match="disk is full"):
        load.catch_up()
    with pytest.raises(Exception, match="disk is full"):
        load.stop()
