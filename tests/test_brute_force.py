"""The parsing jobs against plain-Python versions of the same rules, row by
row, on the landed test tables (all responses and messages, odd rows
included)."""

import datetime as dt
import hashlib
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from starload.plans import responses as response_jobs
from starload.plans import topic as topic_jobs
from starload.schemas import INT_FIELDS, REQUIRED_FIELDS, WIRE_FIELDS

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
REGISTERED = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z")


def _strict_json(text):
    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=no_constants)


def _number(text):
    if text is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", text, flags=re.ASCII)
    if DECIMAL.fullmatch(t) or SPECIAL.fullmatch(t):
        return float(t)
    return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _get(node, path):
    for key in path.split("."):
        if not isinstance(node, dict) or key not in node:
            return None
        node = node[key]
    return node


def _int32(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** 31) <= v < 2 ** 31


def _registered(text):
    if text is None or not REGISTERED.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return None


def expected_outcome(body, as_of_year=2026):
    """(reject_reason, missing_fields, flat record or None) by the rules."""
    try:
        doc = _strict_json(body)
    except ValueError:
        return "malformed_response", [], None
    if not isinstance(doc, dict) or not isinstance(doc.get("results"), list) or not doc["results"] \
            or not isinstance(doc["results"][0], dict):
        return "malformed_response", [], None
    p = doc["results"][0]
    paths = ["gender", "nat", "email", "phone", "cell", "location.street.number", "location.street.name",
             "location.city", "location.state", "location.country", "location.postcode",
             "location.coordinates.latitude", "location.coordinates.longitude", "login.uuid", "login.username",
             "login.password", "login.salt", "login.md5", "login.sha1", "login.sha256", "dob.date", "dob.age",
             "registered.date"]
    leaves = {path: _get(p, path) for path in paths}
    age = leaves["dob.age"]
    malformed = any(isinstance(v, (dict, list)) for v in leaves.values()) or (age is not None and not _int32(age))
    t = {k: _text(v) for k, v in leaves.items()}
    street = None if t["location.street.number"] is None or t["location.street.name"] is None \
        else f'{t["location.street.number"]} {t["location.street.name"]}'
    reg = _registered(t["registered.date"])

    def md5(s):
        return None if s is None else hashlib.md5(s.encode("utf-8")).hexdigest()
    flat = {
        "user_id": t["login.uuid"], "login_id": t["login.uuid"], "gender": t["gender"], "nationality": t["nat"],
        "street": street, "city": t["location.city"], "state": t["location.state"],
        "country": t["location.country"], "postcode": t["location.postcode"],
        "coordinates_latitude": t["location.coordinates.latitude"],
        "coordinates_longitude": t["location.coordinates.longitude"],
        "phone": t["phone"], "cell": t["cell"], "email": t["email"], "username": t["login.username"],
        "password": t["login.password"], "salt": t["login.salt"], "md5": t["login.md5"], "sha1": t["login.sha1"],
        "sha256": t["login.sha256"], "registered_date": t["registered.date"],
        "years_since_registration": None if reg is None else as_of_year - reg.year,
        "dob": t["dob.date"], "age": age if _int32(age) else None,
        "dob_id": md5(t["dob.date"]), "registered_id": md5(t["registered.date"]), "contact_id": md5(t["phone"]),
        "location_id": None if street is None or t["location.postcode"] is None
        else md5(f'{street} {t["location.postcode"]}'),
    }
    if malformed:
        return "malformed_response", [], flat
    if reg is None:
        return "bad_registered_date", [], flat
    missing = [f for f in REQUIRED_FIELDS if flat[f] is None]
    if missing:
        return "missing_field", missing, flat
    if flat["age"] < 0:
        return "invalid_age", [], flat
    for text, bound in ((flat["coordinates_latitude"], 90), (flat["coordinates_longitude"], 180)):
        value = _number(text)
        if value is None:
            return "bad_coordinates", [], flat
        if math.isnan(value) or not -bound <= value <= bound:
            return "invalid_coordinates", [], flat
    if "@" not in flat["email"]:
        return "invalid_email", [], flat
    return None, [], flat


def expected_decode(value):
    """(fields dict, corrupt) for one message value; None when not UTF-8."""
    if value is None or value == b"":
        return {f: None for f in WIRE_FIELDS}, False
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        doc = json.loads(text, parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name)))
    except ValueError:
        return {f: None for f in WIRE_FIELDS}, True
    if not isinstance(doc, dict):
        return {f: None for f in WIRE_FIELDS}, True
    out, corrupt = {}, False
    for f in WIRE_FIELDS:
        v = doc.get(f)
        if f in INT_FIELDS:
            if v is None:
                out[f] = None
            elif _int32(v):
                out[f] = v
            else:
                out[f], corrupt = None, True
        else:
            out[f] = _text(v)
    return out, corrupt


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_matches_the_rules(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()
    want = {r["response_id"]: expected_outcome(r["body"])[:2] for r in table}
    got = {r["response_id"]: (r["reject_reason"], list(r["missing_fields"]))
           for r in response_jobs.validate_profiles(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flattening_matches_the_rules(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()
    want = {}
    for r in table:
        flat = expected_outcome(r["body"])[2]
        if flat is not None:
            want[r["response_id"]] = tuple(flat[f] for f in WIRE_FIELDS)
    got = {r["response_id"]: tuple(r[f] for f in WIRE_FIELDS)
           for r in response_jobs.flatten_profile(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoding_matches_the_rules(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = pq.read_table(os.path.join(folder, "topic_messages.parquet")).to_pylist()
    want = {}
    for r in rows:
        if r["topic"] != "profiles_created":
            continue
        decoded = expected_decode(r["value"])
        if decoded is not None:
            fields, corrupt = decoded
            want[(r["partition"], r["offset"])] = (tuple(fields[f] for f in WIRE_FIELDS), corrupt)
    got = {(r["partition"], r["offset"]): (tuple(r[f] for f in WIRE_FIELDS), r["corrupt"])
           for r in topic_jobs.decode_messages(spark, folder).collect()}
    assert {k: got[k] for k in want} == want
    assert len(got) == len({(r["partition"], r["offset"]) for r in rows if r["topic"] == "profiles_created"})


def _stored_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}Z", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ").date()
    except ValueError:
        return None


def test_load_outcomes_match_the_rules(spark, data_root):
    from starload.schemas import REPORT_ORDER
    from starload.streaming.warehouse_load import topic_to_warehouse
    folder = os.path.join(data_root, "sf0.01")
    rows = [r for r in pq.read_table(os.path.join(folder, "topic_messages.parquet")).to_pylist()
            if r["topic"] == "profiles_created"]
    positions = {}
    for r in rows:
        positions[(r["partition"], r["offset"])] = r
    # Fields of values that are not UTF-8 are not fixed by the rules; for
    # those positions the Spark decode is taken as given.
    spark_decoded = {(r["partition"], r["offset"]): r for r in topic_jobs.decode_messages(spark, folder).collect()}
    decoded = []
    for (p, o), r in positions.items():
        d = expected_decode(r["value"])
        fields = d[0] if d is not None else {f: spark_decoded[(p, o)][f] for f in WIRE_FIELDS}
        decoded.append(((r["timestamp"], p, o), fields))
    decoded.sort(key=lambda x: x[0])
    want = {}
    for t in REPORT_ORDER:
        stored = {r[t.key] for r in pq.read_table(os.path.join(folder, f"{t.stored_name}.parquet")).to_pylist()}
        counts = {"input_rows": 0, "too_wide": 0, "null_key": 0, "skipped": 0, "added": 0}
        for _, fields in decoded:
            row = {c.name: (_stored_date(fields[c.name]) if c.kind == "date" else fields[c.name]) for c in t.columns}
            counts["input_rows"] += 1
            if any(c.kind == "string" and row[c.name] is not None and len(row[c.name]) > c.width for c in t.columns):
                counts["too_wide"] += 1
            elif row[t.key] is None:
                counts["null_key"] += 1
            elif row[t.key] in stored:
                counts["skipped"] += 1
            else:
                stored.add(row[t.key])
                counts["added"] += 1
        want[t.name] = counts
    got = {r["table_name"]: {k: r[k] for k in ("input_rows", "too_wide", "null_key", "skipped", "added")}
           for r in topic_to_warehouse(spark, folder).collect()}
    assert got == want
