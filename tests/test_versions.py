"""New versions of tables, and jobs on stored data that stop half-way."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from starload.operators import history
from starload.plans import maintenance
from starload.schemas import STAR_TABLES, USER
from starload.sources import topic_folder, versions
from starload.streaming import compaction, warehouse_load
from starload.streaming.warehouse_load import Warehouse, checkpoint_epoch, create_warehouse, load_batch
from tests.helpers import body, profile, responses_df, topic_df, wire


class Stopped(Exception):
    """Stands for a run that is killed at this point."""


def _stop_after(monkeypatch, module, name: str, calls: int) -> None:
    """Let ``module.name`` work ``calls`` times and stop the run at the next call."""
    original, left = getattr(module, name), [calls]

    def limited(*args, **kwargs):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, limited)


def test_versions_switch_together(spark, scratch):
    one, two = spark.range(1), spark.range(2)
    versions.publish_tables(spark, scratch, {"a": one, "b": one})
    seen, _ = versions.read_manifest(spark, f"{scratch}/_manifests")
    versions.publish_tables(spark, scratch, {"b": two})
    assert [versions.read_current(spark, scratch, t).count() for t in "ab"] == [1, 2]
    with pytest.raises(RuntimeError, match="another change"):
        versions.write_manifest(spark, f"{scratch}/_manifests", seen, {})
    with open(f"{scratch}/_manifests/000000000003.json", "w") as cut_short:
        cut_short.write('{"a": "/now')
    assert versions.read_current(spark, scratch, "b").count() == 2
    versions.publish_tables(spark, scratch, {"a": two})
    assert versions.read_current(spark, scratch, "a").count() == 2


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def _stored(spark, folder: str, users, locations, contacts) -> None:
    rows = {"user": [(u, "d", "r", l, u, c, "male", "NL") for u, l, c in users],
            "location": [(k, s, "City", "S", "C", p, "1", "2") for k, s, p in locations],
            "contact": [(k, phone, cell, "a@example.com") for k, phone, cell in contacts],
            "login": [(u, "n", "p", "s", "m", "h", "x") for u, _, _ in users],
            "register": [("r", None, 3), ("unused", None, 1)], "date_of_birth": [("d", None, 30)]}
    for t in STAR_TABLES:
        spark.createDataFrame(rows[t.name], t.spark_schema).write.parquet(f"{folder}/{t.stored_name}.parquet")


def test_rekey(spark, scratch, monkeypatch):
    phone, place = _md5("555"), _md5("1 Main St 1000")
    _stored(spark, scratch, [("a", "7", "-1"), ("b", "8", "-2"), ("c", None, phone), ("d", "gone", "9"), ("e", "8", "5")],
            [("7", "1 Main St", "1000"), ("8", "1 Main St", "1000"), (place, None, "x"), ("z", "Only St", None)],
            [("-1", "555", "first"), ("-2", "555", "second"), (phone, "555", "kept"), ("9", None, "none"), ("5", "556", "cell")])
    root = f"{scratch}/w"
    with monkeypatch.context() as patched:
        _stop_after(patched, maintenance, "publish_tables", 0)
        with pytest.raises(Stopped):
            maintenance.rekey_warehouse(spark, scratch, root)
    assert versions.read_current(spark, root, "dw_contact").count() == 5
    found = {r["user_id"]: (r["location_id"], r["street"], r["contact_id"], r["cell"])
             for r in maintenance.rekey_warehouse(spark, scratch, root).collect()}
    assert found == {"a": (place, "1 Main St", phone, "kept"), "b": (place, "1 Main St", phone, "kept"),
                     "c": (None, None, phone, "kept"), "d": ("gone", None, "9", "none"),
                     "e": (place, "1 Main St", _md5("556"), "cell")}
    moves = {tuple(r) for r in versions.read_current(spark, root, "contact_keys").collect()}
    assert moves == {("-1", phone), ("-2", phone), ("5", _md5("556"))}
    assert versions.read_current(spark, root, "dw_location").count() == 2
    before = versions.current_tables(spark, root)
    assert not maintenance.rekey_tables(spark, root) and versions.current_tables(spark, root) == before


@pytest.mark.parametrize("finished_tables", [None, 0, 3, 7])
def test_erase(spark, scratch, monkeypatch, finished_tables):
    _stored(spark, scratch, [("a", "1", "k"), ("b", "1", "m"), ("c", "2", "n")],
            [("1", "s", "p"), ("2", "s", "p"), ("3", "s", "p")], [(k, "5", "6") for k in "kmn"])
    bodies = [body(profile("b"), profile("a")), body(profile("A")), "[]", body(profile("c")), "no json"]
    rows = responses_df(spark, bodies)
    rows.union(rows.limit(1)).write.parquet(f"{scratch}/api_responses.parquet")
    retired = maintenance.RETIRED_TOPIC
    messages = topic_df(spark, [(0, 0, 0, wire("a")), (0, 1, 1, wire("b")), (1, 0, 2, b"\xff{"), (0, 0, 0, wire("a"), retired),
                                (0, 1, 0, wire("c"), retired), (0, 2, 0, None, retired), (0, 3, 0, b'{"user_id": "b\xff"}', retired)])
    keyed = topic_df(spark, [(2, 5, 0, b"{}")]).selectExpr("cast('c' as binary) as key", "value", "topic", "partition", "offset",
                                                         "timestamp", "timestampType")
    messages.union(keyed).write.parquet(f"{scratch}/topic_messages.parquet")
    root = f"{scratch}/w"
    if finished_tables is not None:
        with monkeypatch.context() as patched:
            _stop_after(patched, maintenance, "publish_tables", finished_tables)
            with pytest.raises(Stopped):
                maintenance.erase_users(spark, scratch, root)
    erased = [tuple(r) for r in maintenance.erase_users(spark, scratch, root).collect()]
    topic = "profiles_created"
    assert sorted(erased) == sorted([
        ("api_responses", "0"), ("api_responses", "3"), ("topic_messages", f"{topic}/0/0"), ("topic_messages", f"{topic}/2/5"),
        ("topic_messages", f"{retired}/0/0"), ("topic_messages", f"{retired}/0/1"), ("dw_user", "a"), ("dw_user", "c"),
        ("dw_login", "a"), ("dw_login", "c"), ("dw_location", "2"), ("dw_contact", "k"), ("dw_contact", "n")])
    left = {t: versions.read_current(spark, root, t).count() for t in maintenance.RECORD_KEYS}
    assert left == {"api_responses": 3, "topic_messages": 4, "dw_user": 1, "dw_location": 2, "dw_contact": 1, "dw_login": 1,
                    "dw_register": 2, "dw_date_of_birth": 1}
    assert maintenance.erase_users(spark, scratch, root).count() == 0
    assert {t: versions.read_current(spark, root, t).count() for t in maintenance.RECORD_KEYS} == left


def _contents(spark, wh: Warehouse, profiles: str) -> dict:
    tables = {t.name: sorted(map(str, wh.read(spark, t).collect())) for t in STAR_TABLES}
    return tables | {"profiles": sorted(map(str, history.read_latest(spark, profiles).collect()))}


def test_compaction(spark, scratch, monkeypatch):
    wh, profiles = Warehouse(f"{scratch}/w"), f"{scratch}/profiles"
    create_warehouse(spark, wh)
    epoch = checkpoint_epoch(spark, wh, "load")
    parts = [topic_df(spark, [(0, 3 * n + i, n, wire(f"u-{n + i}", city=f"c{n}")) for i in range(3)]) for n in range(4)]

    def load(n: int) -> None:
        load_batch(parts[n], n, wh, epoch)
        tag = epoch * warehouse_load.EPOCH_SPAN + n
        history.merge_latest(profiles, spark.read.parquet(topic_folder.batch_path(wh.archive, tag)), n)

    for n in range(3):
        load(n)
    unfinished = 5 * warehouse_load.EPOCH_SPAN
    topic_folder.write_batch(wh.read(spark, USER).limit(0), wh.table(USER), unfinished)  # a load that is still running
    before = _contents(spark, wh, profiles)
    for calls in (0, 2):  # a stop before any table has changed, and one between tables
        with monkeypatch.context() as patched:
            _stop_after(patched, topic_folder, "write_manifest", calls)
            with pytest.raises(Stopped):
                compaction.compact_warehouse(spark, wh)
        assert _contents(spark, wh, profiles) == before
    compaction.compact_warehouse(spark, wh)
    assert history.compact_latest(spark, profiles)
    assert _contents(spark, wh, profiles) == before
    assert [topic_folder.live_batches(spark, wh.table(t)) for t in STAR_TABLES] == [[unfinished], [], [], [], [], []]
    assert compaction.compact_warehouse(spark, wh) == [] and not history.compact_latest(spark, profiles)

    for n in range(3):  # sent again
        load(n)
    assert _contents(spark, wh, profiles) == before
    load(3)
    assert wh.read(spark, USER).count() == 6
    assert {r["user_id"]: (r["city"], r["messages"]) for r in history.read_latest(spark, profiles).collect()} == {
        "u-0": ("c0", 1), "u-1": ("c1", 2), "u-2": ("c2", 3), "u-3": ("c3", 3), "u-4": ("c3", 2), "u-5": ("c3", 1)}
    compaction.compact_warehouse(spark, wh)
    assert wh.read(spark, USER).count() == 6


def test_compacted_profiles_are_read_without_grouping_again(spark, scratch):
    for n in range(2):
        rows = spark.createDataFrame([(f"u-{i}", f"{n}") for i in range(n, 3)], "user_id string, city string")
        blank = {c: F.lit(None).cast("string") for c in history.WIRE_FIELDS if c not in rows.columns}
        place = {"timestamp": F.lit(n).cast("timestamp"), "partition": F.lit(0), "offset": F.lit(n), "corrupt": F.lit(False)}
        history.merge_latest(scratch, rows.withColumns(blank | place), n)
    assert "Exchange" in history.read_latest(spark, scratch)._jdf.queryExecution().toString()
    history.compact_latest(spark, scratch)
    found = history.read_latest(spark, scratch)
    assert "Exchange" not in found._jdf.queryExecution().toString()
    assert sorted((r["user_id"], r["city"], r["messages"]) for r in found.collect()) == [
        ("u-0", "0", 1), ("u-1", "1", 2), ("u-2", "1", 2)]
