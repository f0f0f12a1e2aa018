"""Loads and sends that stop half-way are finished by the next run."""

from __future__ import annotations

import threading

import pytest

from starload.operators.components import connected_components
from starload.plans.topic import key_format
from starload.schemas import DIMENSIONS, STAR_TABLES, USER
from starload.sources.versions import path_exists
from starload.streaming import warehouse_load
from tests.helpers import  responses_df, topic_df, wire

TABLES = DIMENSIONS + (USER,)


def test_fresh_checkpoint_loads_what_was_only_archived(spark, scratch):
    topic = topic_df(spark, [(0, i, i, wire(f"u-{i}")) for i in range(6)])
    topic.write.parquet(f"{scratch}/topic")
    wh = warehouse_load.Warehouse(f"{scratch}/warehouse")
    warehouse_load.create_warehouse(spark, wh, database="starload_recovery_test")
    tag = warehouse_load.checkpoint_epoch(spark, wh, "stopped") * warehouse_load.EPOCH_SPAN
    warehouse_load._archive_new(topic, wh, tag)  # the run stops here
    warehouse_load.run_load(spark, f"{scratch}/topic", wh, f"{scratch}/fresh")
    assert wh.read(spark, USER).count() == 6
    warehouse_load.register_batches(spark, "starload_recovery_test")
    for t in STAR_TABLES:
        assert spark.table(f"starload_recovery_test.{t.name}").count() == wh.read(spark, t).count()
    spark.sql("DROP DATABASE starload_recovery_test CASCADE")


def test_failure_keeps_the_whole_error_and_only_rows_to_add(spark, scratch):
    wh = warehouse_load.Warehouse(scratch)
    topic = topic_df(spark, [(0, 0, 0, wire("a")), (0, 1, 1, wire("a")), (0, 2, 2, wire("b")),
                             (0, 3, 3, wire("c", gender="x" * 11))])  # too wide to store
    decoded = warehouse_load._archive_new(topic, wh, 1)
    warehouse_load._record_failure(decoded, wh, USER, 1, RuntimeError("first line\nthe cause"))
    rows = spark.read.parquet(wh.failures(USER)).collect()
    assert {r["offset"] for r in rows} == {0, 2} and {r["error"] for r in rows} == {"first line\nthe cause"}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    assert {r["component"] for r in connected_components(links).collect()} == {0}


def test_key_format_reads_the_whole_text(spark):
    keys = spark.createDataFrame([("a" * 32,), ("a" * 32 + "\n",), ("-12",), ("12\n",)], "k string")
    assert [r[0] for r in keys.select(key_format(keys.k)).collect()] == ["digest", "other", "number", "other"]


def test_repeated_json_keys_take_the_last_value(spark):
    from starload.operators.responses import scan_responses
    text = '{"results": [], "results": [{}]}'
    assert scan_responses(responses_df(spark, [text])).first()["result_count"] == 1


def test_failed_rows_are_reloaded_once_and_later_rows_win(spark, scratch):
    wh = warehouse_load.Warehouse(f"{scratch}/warehouse")
    stored = spark.createDataFrame([("u-0",) + ("old",) * 7], USER.spark_schema)
    warehouse_load.create_warehouse(spark, wh, {"user": stored}, tables=(USER,))
    closed = warehouse_load.Warehouse(wh.root, {"user": f"{warehouse_load._unusable_location(spark, scratch)}/user"})
    early = topic_df(spark, [(0, i, i, wire(f"u-{i}", gender="early")) for i in range(4)])
    late = topic_df(spark, [(0, 9, 9, wire("u-1", gender="late"))])
    warehouse_load.load_batch(early, 0, closed, 1, (USER,))
    with pytest.raises(Exception):
        warehouse_load.reload_failures(spark, closed, USER)  # still closed, so the rows stay due
    warehouse_load.load_batch(late, 1, wh, 1, (USER,))
    for _ in range(2):
        warehouse_load.reload_failures(spark, wh, USER)
        found = {r["user_id"]: r["gender"] for r in wh.read(spark, USER).collect()}
        assert found == {"u-0": "old", "u-1": "late", "u-2": "early", "u-3": "early"}
        assert wh.read(spark, USER).count() == 4
    warehouse_load.load_batch(topic_df(spark, [(0, 10, 10, wire("u-2", gender="again"))]), 2, wh, 1, (USER,))
    assert wh.read(spark, USER).count() == 4


def test_tables_load_side_by_side_and_users_last(spark, scratch, monkeypatch):
    wh = warehouse_load.Warehouse(f"{scratch}/warehouse")
    warehouse_load.create_warehouse(spark, wh)
    together, done, load = threading.Barrier(len(DIMENSIONS)), [], warehouse_load.load_table_batch

    def watched(decoded, wh, t, tag):
        if t != USER:
            together.wait(60)
        load(decoded, wh, t, tag)
        done.append(t)

    monkeypatch.setattr(warehouse_load, "load_table_batch", watched)
    rows = topic_df(spark, [(0, i, i, wire(f"u-{i}")) for i in range(3)])
    warehouse_load.load_batch(rows, 0, wh, 1)
    assert done[-1] == USER and len(done) == len(DIMENSIONS) + 1
    assert path_exists(spark, wh.outcomes(USER)) and not path_exists(spark, f"{wh.root}/failures")
    warehouse_load.load_batch(rows, 0, wh, 2)
    assert len(done) == len(DIMENSIONS) + 1, "a replayed batch has nothing to load"
    assert wh.read(spark, USER).count() == 3
