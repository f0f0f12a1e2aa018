"""Streaming jobs: results equal the batch computation, and stops, restarts
and replays add nothing."""

import os

import pytest
from pyspark.sql import functions as F

from starload.operators import history, messages, star
from starload.plans import topic as topic_jobs
from starload.schemas import STAR_TABLES, USER, WIRE_FIELDS
from starload.sources.landed import read_stored
from starload.streaming import  warehouse_load
from tests.helpers import  topic_df, wire


@pytest.fixture()
def landed(spark, sf0001, tmp_path):
    """A landed folder whose topic is split into four files (so a stream
    sees several micro-batches), with a re-landed copy, a late message, an
    other-topic row and a hot user; the stored tables come from sf0.001."""
    folder = str(tmp_path / "landed")
    # Invented messages.
    rows = [(p, o, 60 * o + p, wire(f"u{o % 7}", city=f"c{o}")) for p in range(3) for o in range(40)]
    rows += [(0, 5, 300, wire("u5", city="c5"))]                      # re-landed copy
    rows += [(1, 40, -7200, wire("late", city="old"))]                # late message
    rows += [(1, 41, -50, wire("u3", city="early"))]                  # late message of a known user
    rows += [(0, 99, 10, wire("other"), "profiles_created_test")]     # other topic
    rows += [(2, 40 + i, 3000 + i, wire("hot", city=f"h{i % 3}")) for i in range(60)]
    df = topic_df(spark, rows)
    df.repartition(4).write.parquet(os.path.join(folder, "topic_messages.parquet"))
    for t in STAR_TABLES:
        read_stored(spark, sf0001, t).write.parquet(os.path.join(folder, f"{t.stored_name}.parquet"))
    return folder


def _set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_warehouse_stop_restart_replay_equals_one_run(spark, landed, tmp_path):
    once = warehouse_load.topic_to_warehouse(spark, landed, str(tmp_path / "once"), max_files_per_trigger=1)
    state = warehouse_load.warehouse_replay_restart(spark, landed, str(tmp_path / "again"))
    added = {r["table_name"]: r["added"] for r in once.collect()}
    for r in state.collect():
        stored = spark.read.parquet(os.path.join(landed, f"dw_{r['table_name']}.parquet")).count()
        assert r["stored_rows"] == r["distinct_keys"] == stored + added[r["table_name"]], r
    # The streamed user table equals the batch load.
    wh = warehouse_load.Warehouse(str(tmp_path / "once" / "warehouse"))
    batch = star.load_table(topic_jobs.decoded(spark, landed), read_stored(spark, landed, USER), USER)
    assert _set(wh.read(spark, USER), USER.column_names) == _set(batch, USER.column_names)


def test_outcomes_sum_to_input(spark, landed, tmp_path):
    totals = warehouse_load.topic_to_warehouse(spark, landed, str(tmp_path / "o"), max_files_per_trigger=2)
    decoded = topic_jobs.decoded(spark, landed).count()
    for r in totals.collect():
        assert r["input_rows"] == decoded
        assert r["too_wide"] + r["null_key"] + r["skipped"] + r["added"] == decoded


def test_one_failing_table_does_not_stop_the_others(spark, landed, tmp_path):
    result = {r["table_name"]: r for r in warehouse_load.sink_failure_isolation(spark, landed, str(tmp_path / "f")).collect()}
    assert result["contact"]["status"] == "failed" and result["contact"]["failed_rows"] > 0
    for name in ("user", "location", "login", "register", "date_of_birth"):
        assert result[name]["status"] == "written" and result[name]["added"] > 0


def test_history_merge_in_batches_equals_one_pass(spark, landed, tmp_path):
    msgs = topic_jobs.decoded(spark, landed).checkpoint(eager=True)
    first = msgs.filter(F.col("offset") < 20)
    table = str(tmp_path / "history")
    history.merge_history(table, first, first, 0)
    history.merge_history(table, msgs, msgs.filter(F.col("offset") >= 20), 1)
    history.merge_history(table, msgs, msgs.filter(F.col("offset") >= 20), 1)   # replay: no change
    merged = history.read_history(spark, table)
    once = history.profile_versions(msgs)
    cols = ["user_id", "version", "valid_from", "valid_to", "is_current", "city"]
    assert _set(merged, cols) == _set(once, cols)


def test_late_message_splits_a_long_version(spark, tmp_path):
    # Invented messages of one user: a long run with city X, then city Y.
    early = [(0, i, 10 * i, wire("A", city="X")) for i in range(1, 11)] + \
            [(0, i, 10 * i, wire("A", city="Y")) for i in range(11, 13)]
    late_split = [(1, 0, 55, wire("A", city="Z"))]
    late_same = [(1, 1, 35, wire("A", city="X"))]
    in_order = [(0, 13, 200, wire("A", city="Y")), (0, 14, 210, wire("A", city="W"))]
    batches = [early, late_split, late_same, in_order]
    table = str(tmp_path / "history")
    seen = []
    for b, rows in enumerate(batches):
        seen += rows
        archive = messages.decode_values(topic_df(spark, seen))
        history.merge_history(table, archive, messages.decode_values(topic_df(spark, rows)), b)
    merged = history.read_history(spark, table)
    once = history.profile_versions(messages.decode_values(topic_df(spark, seen)))
    cols = ["user_id", "version", "valid_from", "valid_to", "is_current", "city"]
    assert _set(merged, cols) == _set(once, cols)
    assert [r["city"] for r in merged.orderBy("version").collect()] == ["X", "Z", "X", "Y", "W"]
