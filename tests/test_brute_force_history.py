"""History and audit jobs against plain-Python versions of their rules on
the sf0.01 tables."""

import datetime as dt
import hashlib
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from starload.plans import history, loads, responses, topic
from starload.schemas import WIRE_FIELDS
from tests.test_brute_force import _strict_json, expected_decode, expected_outcome

TRACKED = ("gender", "nationality", "street", "city", "state", "country", "postcode",
           "phone", "cell", "email", "username", "age")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def messages(spark, folder):
    """Decoded profile-topic messages, each position once, as dicts sorted
    by arrival; fields of non-UTF-8 values come from the Spark decode."""
    rows = [r for r in pq.read_table(os.path.join(folder, "topic_messages.parquet")).to_pylist()
            if r["topic"] == "profiles_created"]
    by_position = {(r["partition"], r["offset"]): r for r in rows}
    spark_decoded = {(r["partition"], r["offset"]): r for r in topic.decode_messages(spark, folder).collect()}
    out = []
    for (p, o), r in by_position.items():
        d = expected_decode(r["value"])
        if d is None:
            fields, corrupt = {f: spark_decoded[(p, o)][f] for f in WIRE_FIELDS}, spark_decoded[(p, o)]["corrupt"]
        else:
            fields, corrupt = d
        ts = r["timestamp"].replace(tzinfo=None)
        out.append({**fields, "partition": p, "offset": o, "timestamp": ts, "corrupt": corrupt, "value": r["value"]})
    out.sort(key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
    return out


def test_sessions(spark, folder, messages):
    want = set()
    per_user = defaultdict(list)
    for m in messages:
        if m["user_id"] is not None:
            per_user[m["user_id"]].append(m["timestamp"])
    for user, stamps in per_user.items():
        start, last, n = stamps[0], stamps[0], 0
        for ts in stamps:
            if ts - last >= dt.timedelta(minutes=30):
                want.add((user, start, last, n))
                start, n = ts, 0
            last, n = ts, n + 1
        want.add((user, start, last, n))
    got = {(r["user_id"], r["session_start"], r["session_end"], r["messages"])
           for r in history.user_message_sessions(spark, folder).collect()}
    assert got == want


def test_version_history(spark, folder, messages):
    want = set()
    per_user = defaultdict(list)
    for m in messages:
        if m["user_id"] is not None and not m["corrupt"]:
            per_user[m["user_id"]].append(m)
    for user, msgs in per_user.items():
        starts = [m for i, m in enumerate(msgs)
                  if i == 0 or any(m[f] != msgs[i - 1][f] for f in TRACKED)]
        for v, m in enumerate(starts, start=1):
            valid_to = starts[v]["timestamp"] if v < len(starts) else None
            want.add((user, v, m["timestamp"], valid_to, valid_to is None, *[m[f] for f in TRACKED]))
    got = {(r["user_id"], r["version"], r["valid_from"], r["valid_to"], r["is_current"], *[r[f] for f in TRACKED])
           for r in history.profile_history_scd2(spark, folder).collect()}
    assert got == want


def test_latest_profile(spark, folder, messages):
    want = {}
    counts = defaultdict(int)
    for m in messages:
        if m["user_id"] is not None and not m["corrupt"]:
            want[m["user_id"]] = tuple(m[f] for f in WIRE_FIELDS) + (m["timestamp"],)
            counts[m["user_id"]] += 1
    want = {u: row + (counts[u],) for u, row in want.items()}
    got = {r["user_id"]: tuple(r[f] for f in WIRE_FIELDS) + (r["last_seen"], r["messages"])
           for r in history.latest_profile_upsert(spark, folder).collect()}
    assert got == want


def test_publish_latency(spark, folder, messages):
    table = pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()
    firsts = defaultdict(list)
    for m in messages:
        if m["user_id"] is not None:
            firsts[m["user_id"]].append(m["timestamp"])
    want = {}
    for r in {r["response_id"]: r for r in table}.values():
        reason, _, flat = expected_outcome(r["body"])
        if reason is not None:
            continue
        fetched = r["fetched_at"].replace(tzinfo=None)
        after = [ts for ts in firsts.get(flat["user_id"], []) if ts >= fetched]
        first = min(after) if after else None
        latency = None if first is None else (first - fetched) // dt.timedelta(seconds=1)
        want[r["response_id"]] = (flat["user_id"], fetched, first, latency)
    got = {r["response_id"]: (r["user_id"], r["fetched_at"], r["first_message"], r["latency_seconds"])
           for r in history.publish_latency(spark, folder).collect()}
    assert got == want


def test_duplicate_payloads_and_top_users(spark, folder, messages):
    by_value = defaultdict(list)
    for m in messages:
        if m["value"] is not None:
            by_value[m["value"]].append(m)
    want = {hashlib.md5(v).hexdigest(): (len(ms), min(m["timestamp"] for m in ms), max(m["timestamp"] for m in ms),
                                         ms[0]["user_id"])
            for v, ms in by_value.items() if len(ms) >= 2}
    got = {r["payload_md5"]: (r["copies"], r["first_seen"], r["last_seen"], r["user_id"])
           for r in topic.duplicate_payloads(spark, folder).collect()}
    assert got == want
    counts = defaultdict(int)
    for m in messages:
        if m["user_id"] is not None:
            counts[m["user_id"]] += 1
    total = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    want_top = [(i + 1, u, n, n / total) for i, (u, n) in enumerate(ranked)]
    got_top = sorted((r["rank"], r["user_id"], r["messages"], r["share"])
                     for r in topic.top_message_users(spark, folder).collect())
    assert got_top == want_top


def test_scan_and_first_result(spark, folder):
    table = {r["response_id"]: r for r in pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()}
    want_scan, want_first = {}, {}
    for rid, r in table.items():
        try:
            doc = _strict_json(r["body"])
        except ValueError:
            doc = None
        parsed = isinstance(doc, dict)
        results = doc.get("results") if parsed else None
        count = len(results) if isinstance(results, list) else None
        error = doc.get("error") if parsed and isinstance(doc.get("error"), str) else None
        want_scan[rid] = (parsed, count, error)
        if count:
            first = results[0]
            uuid = first.get("login", {}).get("uuid") if isinstance(first, dict) and isinstance(first.get("login"), dict) else None
            if uuid is not None and not isinstance(uuid, str):
                uuid = json.dumps(uuid)
            want_first[rid] = (count, uuid, count - 1)
    got_scan = {r["response_id"]: (r["parsed"], r["result_count"], r["error"])
                for r in responses.response_scan(spark, folder).collect()}
    assert got_scan == want_scan
    got_first = {r["response_id"]: (r["result_count"], r["uuid"], r["dropped"])
                 for r in responses.first_result(spark, folder).collect()}
    assert got_first == want_first


def test_key_audits(spark, folder, messages):
    import re as _re
    kinds = {"dob": ("dob_id", lambda m: m["dob"]), "registered": ("registered_id", lambda m: m["registered_date"]),
             "contact": ("contact_id", lambda m: m["phone"]),
             "location": ("location_id", lambda m: None if m["street"] is None or m["postcode"] is None
                          else f'{m["street"]} {m["postcode"]}')}
    keys, counts = defaultdict(set), defaultdict(int)
    formats = defaultdict(int)
    for m in messages:
        for kind, (col, source) in kinds.items():
            k, text = m[col], source(m)
            if k is not None and text is not None:
                keys[(kind, text)].add(k)
                counts[(kind, text)] += 1
            fmt = ("null" if k is None else "digest" if _re.fullmatch(r"[0-9a-f]{32}", k)
                   else "number" if _re.fullmatch(r"-?[0-9]{1,19}", k) else "other")
            formats[(col, fmt)] += 1
    want = {key: (len(v), counts[key]) for key, v in keys.items() if len(v) >= 2}
    got = {(r["key_kind"], r["source_text"]): (r["distinct_keys"], r["messages"])
           for r in topic.key_conflicts(spark, folder).collect()}
    assert got == want
    got_formats = {(r["key_column"], r["format"]): r["messages"] for r in topic.key_format_audit(spark, folder).collect()}
    assert got_formats == dict(formats)


def test_shared_contacts_and_hourly_volume(spark, folder, messages):
    users, phones, emails = defaultdict(set), defaultdict(set), defaultdict(set)
    for m in messages:
        if m["user_id"] is not None and m["contact_id"] is not None:
            users[m["contact_id"]].add(m["user_id"])
            if m["phone"] is not None:
                phones[m["contact_id"]].add(m["phone"])
            if m["email"] is not None:
                emails[m["contact_id"]].add(m["email"])
    want = {c: (len(u), len(phones[c]), len(emails[c])) for c, u in users.items() if len(u) >= 2}
    got = {r["contact_id"]: (r["users"], r["phones"], r["emails"]) for r in topic.shared_contacts(spark, folder).collect()}
    assert got == want
    hours = defaultdict(lambda: [0, set(), 0, 0])
    for m in messages:
        h = hours[m["timestamp"].replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        if m["user_id"] is not None:
            h[1].add(m["user_id"])
        h[2] += int(bool(m["corrupt"]))
        h[3] += int(m["value"] is None)
    want_hours = {k: (v[0], len(v[1]), v[2], v[3]) for k, v in hours.items()}
    got_hours = {r["hour"]: (r["messages"], r["users"], r["corrupt"], r["null_values"])
                 for r in topic.hourly_message_volume(spark, folder).collect()}
    assert got_hours == want_hours


def test_width_violations_and_mismatched_emails(spark, folder, messages):
    from starload.schemas import REPORT_ORDER
    want = defaultdict(lambda: [0, 0])
    for m in messages:
        for t in REPORT_ORDER:
            for c in t.text_columns:
                v = m[c.name]
                if v is not None and len(v) > c.width:
                    w = want[(t.name, c.name, c.width)]
                    w[0] += 1
                    w[1] = max(w[1], len(v))
    got = {(r["table_name"], r["column_name"], r["width"]): [r["rows"], r["max_length"]]
           for r in topic.width_violations(spark, folder).collect()}
    assert got == dict(want)
    stored = {r["contact_id"]: r["email"] for r in pq.read_table(os.path.join(folder, "dw_contact.parquet")).to_pylist()}
    want_mismatch = {(m["partition"], m["offset"]): (m["user_id"], m["contact_id"], m["email"], stored[m["contact_id"]])
                     for m in messages if m["contact_id"] in stored and m["email"] != stored[m["contact_id"]]}
    got_mismatch = {(r["partition"], r["offset"]): (r["user_id"], r["contact_id"], r["message_email"], r["stored_email"])
                    for r in topic.contact_email_mismatch(spark, folder).collect()}
    assert got_mismatch == want_mismatch


def test_daily_outcomes(spark, folder):
    table = {r["response_id"]: r for r in pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()}
    per = defaultdict(int)
    totals = defaultdict(int)
    for r in table.values():
        day = r["fetched_at"].date()
        outcome = expected_outcome(r["body"])[0] or "valid"
        per[(day, outcome)] += 1
        totals[day] += 1
    want = {k: (n, n / totals[k[0]]) for k, n in per.items()}
    got = {(r["day"], r["outcome"]): (r["responses"], r["share"]) for r in responses.reject_reason_daily(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12


def _stored_rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_responses_to_warehouse_users(spark, folder):
    from starload.schemas import USER
    table = {r["response_id"]: r for r in pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()}
    want = {}
    for rid in sorted(table):
        reason, _, flat = expected_outcome(table[rid]["body"])
        if reason is not None:
            continue
        row = tuple(flat[c] for c in USER.column_names)
        if any(row[i] is not None and len(row[i]) > c.width for i, c in enumerate(USER.columns)):
            continue
        want.setdefault(flat["user_id"], row)
    got = {r["user_id"]: tuple(r[c] for c in USER.column_names)
           for r in loads.responses_to_warehouse(spark, folder).collect()}
    assert got == want
