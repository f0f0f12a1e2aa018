"""Values of the single steps over small folders of invented tables."""

import json

import pytest

from starload.plans import steps
from starload.schemas import REPORT_ORDER, USER
from tests.helpers import body, profile, responses_df, topic_df, wire


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A folder with seven responses, eight messages and one stored user."""
    folder = str(tmp_path_factory.mktemp("landed"))
    bodies = [body(profile("u0")), body(profile("u1", **{"dob.age": -1, "email": "no address"})),
              body(profile("u2", **{"dob.age": 0, "email": "@"})), body(profile("u3", **{"dob.age": ..., "email": ...})),
              "not json", '{"error": "busy"}', body(profile("u6", **{"location.street.name": ...}))]
    responses_df(spark, bodies).write.parquet(f"{folder}/api_responses.parquet")
    messages = [
        (0, 0, 30, wire("a")), (1, 0, 10, wire("a")), (0, 1, 40, wire("b")),
        (0, 2, 50, wire("c", gender="x" * 11)), (0, 3, 60, b"\xff not json"), (0, 4, 70, None),
        (0, 5, 80, wire("d", email="A@Example.com ", phone="q", location_id=None)),
        (0, 6, 90, wire("e", email=" a@example.com", phone="r")),
    ]
    topic_df(spark, messages).write.parquet(f"{folder}/topic_messages.parquet")
    for table in REPORT_ORDER:
        stored = [("b", *[None] * (len(table.columns) - 1))] if table == USER else []
        spark.createDataFrame(stored, table.spark_schema).write.parquet(f"{folder}/{table.stored_name}.parquet")
    return folder


def test_age(spark, landed):
    assert _rows(steps.check_age_step(spark, landed), "response_id", "age", "passes") == {
        (0, 36, True), (1, -1, False), (2, 0, True), (3, None, None), (6, 36, True)}


def test_email(spark, landed):
    assert _rows(steps.check_email_step(spark, landed), "response_id", "email", "passes") == {
        (0, "ann@example.com", True), (1, "no address", False), (2, "@", True), (3, None, None),
        (6, "ann@example.com", True)}


def test_unreadable_responses_keep_their_body(spark, landed):
    found = _rows(steps.quarantine_errors_step(spark, landed), "response_id", "reject_reason", "body")
    assert found == {(4, "malformed_response", "not json"), (5, "malformed_response", '{"error": "busy"}')}


def test_street_line(spark, landed):
    found = _rows(steps.street_line_step(spark, landed), "response_id", "street_number", "street_name", "street")
    assert found == {*((i, "12", "High Street", "12 High Street") for i in range(4)), (6, "12", None, None)}


def test_payload_text(spark, landed):
    texts = {(r["partition"], r["offset"]): r["text"] for r in steps.payload_text_step(spark, landed).collect()}
    assert len(texts) == 8 and texts[0, 4] is None and texts[0, 3].endswith(" not json")
    assert texts[0, 1] == wire("b").decode()


def test_primary_keys(spark, landed):
    found = steps.enforce_primary_key_step(spark, landed)
    columns = ("key", "first_partition", "first_offset", "rows", "already_stored", "added")
    assert _rows(found.filter("table_name = 'user'"), *columns) == {
        ("a", 1, 0, 2, False, True), ("b", 0, 1, 1, True, False), ("d", 0, 5, 1, False, True), ("e", 0, 6, 1, False, True)}
    assert _rows(found.filter("table_name = 'location'"), "key", "rows", "added") == {
        ("l-a", 2, True), ("l-b", 1, True), ("l-c", 1, True), ("l-e", 1, True)}


def test_unstorable_rows(spark, landed):
    found = steps.load_rejects_step(spark, landed).collect()
    reasons = {(r["table_name"], r["partition"], r["offset"]): r["reason"] for r in found}
    unreadable = {(t.name, 0, offset): "null_key" for t in REPORT_ORDER for offset in (3, 4)}
    assert reasons == unreadable | {("user", 0, 2): "too_wide", ("location", 0, 5): "null_key"}
    (wide,) = steps.enforce_widths_step(spark, landed).collect()
    assert (wide["table_name"], wide["partition"], wide["offset"]) == ("user", 0, 2)
    assert json.loads(wide["row"])["gender"] == "x" * 11


@pytest.mark.parametrize("job", [steps.enforce_widths_step, steps.enforce_primary_key_step, steps.load_rejects_step,
                                 ])
def test_messages_are_parsed_once(spark, landed, job):
    plan = job(spark, landed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
