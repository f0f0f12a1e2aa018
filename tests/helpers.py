"""Small helpers for building test inputs."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starload.schemas import RESPONSE_SCHEMA, TOPIC_SCHEMA

T0 = datetime(2026, 6, 1, tzinfo=timezone.utc).replace(tzinfo=None)


def profile(uuid: str = "u-1", **overrides) -> dict:
    """An invented, complete and valid profile; keyword overrides replace
    top-level or dotted leaves (``location.city``); the value ``...`` removes
    the key."""
    p = {
        "gender": "female", "nat": "GB", "email": "ann@example.com",
        "phone": "555-0001", "cell": "777-0001",
        "location": {"street": {"number": 12, "name": "High Street"}, "city": "Town", "state": "Shire",
                     "country": "United Kingdom", "postcode": "AB1 2CD",
                     "coordinates": {"latitude": "51.5000", "longitude": "-0.1200"}},
        "login": {"uuid": uuid, "username": "ann1", "password": "pw", "salt": "s4lt",
                  "md5": "m" * 32, "sha1": "h" * 40, "sha256": "x" * 64},
        "dob": {"date": "1990-02-03T04:05:06.789Z", "age": 36},
        "registered": {"date": "2015-07-08T09:10:11.120Z", "age": 11},
    }
    for path, value in overrides.items():
        node = p
        keys = path.split(".")
        for k in keys[:-1]:
            node = node[k]
        if value is ...:
            node.pop(keys[-1], None)
        else:
            node[keys[-1]] = value
    return p


def body(*profiles: dict) -> str:
    return json.dumps({"results": list(profiles), "info": {"results": len(profiles)}})


def responses_df(spark: SparkSession, bodies: list[str], start: int = 0) -> DataFrame:
    rows = [(start + i, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def topic_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (partition, offset, seconds after T0, value bytes or None[, topic])."""
    from datetime import timedelta
    out = []
    for r in rows:
        partition, offset, secs, value = r[:4]
        topic = r[4] if len(r) > 4 else "profiles_created"
        out.append((None, value, topic, partition, offset, T0 + timedelta(seconds=secs), 0))
    return spark.createDataFrame(out, TOPIC_SCHEMA)


def wire(user_id: str, **fields) -> bytes:
    """An invented wire record as message bytes."""
    rec = {"user_id": user_id, "login_id": user_id, "gender": "male", "nationality": "NL",
           "street": "1 Main St", "city": "C", "state": "S", "country": "X", "postcode": "1000",
           "coordinates_latitude": "1.0", "coordinates_longitude": "2.0", "phone": "p-" + user_id,
           "cell": "c", "email": user_id + "@example.com", "username": "n", "password": "p", "salt": "s",
           "md5": "m", "sha1": "h", "sha256": "x", "registered_date": "2015-07-08T09:10:11.120Z",
           "years_since_registration": 11, "dob": "1990-02-03T04:05:06.789Z", "age": 36,
           "dob_id": "d-" + user_id, "registered_id": "r-" + user_id, "location_id": "l-" + user_id,
           "contact_id": "k-" + user_id}
    rec.update(fields)
    return json.dumps(rec).encode("utf-8")
