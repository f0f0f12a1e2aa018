from starload.operators import messages, star
from starload.schemas import CONTACT, USER
from tests.helpers import topic_df, wire


def test_constraints_and_first_arrival(spark):
    rows = [
        (0, 0, 30, wire("u1", gender="female")),
        (1, 0, 10, wire("u1", gender="male")),          # earlier timestamp wins
        (0, 1, 5, wire("u2", gender="x" * 11)),          # too wide
        (0, 2, 6, wire("u3")),                          # already stored
        (0, 3, 7, b'{"gender": "male"}'),               # null key
        (0, 4, 8, wire("u4", nationality="n" * 50)),    # exactly at width
    ]
    decoded = messages.decode_values(topic_df(spark, rows))
    stored = spark.createDataFrame([("u3", None, None, None, "u3", None, "male", "DE")], USER.spark_schema)
    rejects, added, counts = star.plan_load(star.project(decoded, USER), stored, USER)
    added_rows = {r["user_id"]: r for r in added.collect()}
    assert set(added_rows) == {"u1", "u4"}
    assert added_rows["u1"]["gender"] == "male"
    assert {r["reason"] for r in rejects.collect()} == {"too_wide", "null_key"}
    c = counts.first().asDict()
    assert c == {"table_name": "user", "input_rows": 6, "too_wide": 1, "null_key": 1, "skipped": 2, "added": 2}
    final = star.load_table(decoded, stored, USER)
    assert final.count() == 3 and final.select("user_id").distinct().count() == 3
    assert final.filter("user_id = 'u3'").first()["nationality"] == "DE"


def test_widths_count_characters_not_bytes(spark):
    # 20 non-ASCII characters fit a width of 20 although they take 40 bytes.
    rows = [(0, 0, 0, wire("u1", phone="é" * 20)), (0, 1, 1, wire("u2", phone="é" * 21))]
    decoded = messages.decode_values(topic_df(spark, rows))
    empty = spark.createDataFrame([], CONTACT.spark_schema)
    _, added, counts = star.plan_load(star.project(decoded, CONTACT), empty, CONTACT)
    assert counts.first()["too_wide"] == 1
    assert added.count() == 1


def test_joining_the_six_tables_restores_clean_records(spark, tmp_path):
    import datetime as dt
    import os

    from starload.plans import loads
    from starload.schemas import DIMENSIONS, USER_REFERENCES, WIRE_FIELDS
    from tests.helpers import body, profile, responses_df

    # Invented clean profiles whose derived keys are all distinct.
    bodies = [body(profile(f"user-{i}", phone=f"555-{i:04d}", email=f"p{i}@example.com",
                           **{"location.street.number": 100 + i, "dob.date": f"1980-01-{i + 1:02d}T00:00:00.000Z",
                              "registered.date": f"2010-02-{i + 1:02d}T00:00:00.000Z"}))
              for i in range(12)]
    folder = str(tmp_path / "landed")
    responses_df(spark, bodies).write.parquet(os.path.join(folder, "api_responses.parquet"))
    target = str(tmp_path / "warehouse")
    users = loads.responses_to_warehouse(spark, folder, target=target)
    tables = {t.name: spark.read.parquet(os.path.join(target, t.name)) for t in DIMENSIONS}
    rebuilt = users
    for _, key, dim in USER_REFERENCES:
        rebuilt = rebuilt.join(tables[dim.name], key, "left")
    got = {r["user_id"]: r for r in rebuilt.collect()}
    assert len(got) == 12
    for i in range(12):
        row = got[f"user-{i}"]
        assert row["street"] == f"{100 + i} High Street"
        assert row["phone"] == f"555-{i:04d}" and row["email"] == f"p{i}@example.com"
        assert row["dob"] == dt.date(1980, 1, i + 1) and row["registered_date"] == dt.date(2010, 2, i + 1)
        assert row["years_since_registration"] == 16 and row["age"] == 36
        assert None not in [row[f] for f in WIRE_FIELDS if f in row.asDict()]
