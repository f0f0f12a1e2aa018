import json

from pyspark.sql import functions as F

from starload.operators import quality, responses
from starload.schemas import WIRE_FIELDS
from tests.helpers import body, profile, responses_df

YEAR = 2026


def _outcomes(spark, bodies):
    df = responses_df(spark, bodies)
    checked = quality.validate_profiles(responses.profile_fields(df, YEAR))
    return {r["response_id"]: (r["reject_reason"], r["missing_fields"]) for r in checked.collect()}


def test_valid_profile_flattens_to_wire_record(spark):
    df = responses_df(spark, [body(profile("u-1"))])
    row = responses.wire_columns(responses.flatten_profiles(df, YEAR)).first().asDict()
    assert list(row)[1:] == list(WIRE_FIELDS)
    assert row["user_id"] == row["login_id"] == "u-1"
    assert row["street"] == "12 High Street"
    assert row["years_since_registration"] == 11
    assert row["age"] == 36
    import hashlib
    assert row["location_id"] == hashlib.md5("12 High Street AB1 2CD".encode()).hexdigest()
    assert row["contact_id"] == hashlib.md5(b"555-0001").hexdigest()


def test_rules_apply_in_order(spark):
    cases = [
        body(profile()),                                                  # 0 valid
        "<html>502 Bad Gateway</html>",                                  # 1 not JSON
        '{"results": [{"gender": "x"',                                   # 2 truncated
        '{"results": []}',                                               # 3 empty
        json.dumps({"error": "x"}),                                      # 4 error document
        body(profile(**{"dob.age": "36"})),                              # 5 age as text
        body(profile(**{"dob.age": 36.5})),                              # 6 fractional age
        body(profile(**{"registered.date": "2015-07-08T09:10:11Z"})),    # 7 no fraction
        body(profile(email=None)),                                       # 8 null email
        body(profile(**{"location.street.number": None})),               # 9 null street number
        body(profile(**{"dob.age": -1, "email": "no-at"})),              # 10 first failure wins
        body(profile(**{"location.coordinates.latitude": "north"})),     # 11 not a number
        body(profile(**{"location.coordinates.latitude": "91.5", "location.coordinates.longitude": "east"})),
        body(profile(**{"location.coordinates.latitude": "NaN"})),       # 13 NaN
        body(profile(**{"location.coordinates.latitude": "90", "location.coordinates.longitude": "-180",
                        "dob.age": 0})),                                 # 14 inclusive bounds
        body(profile(email="no-at")),                                    # 15 no @
        body(profile(**{"location.city": ""})),                          # 16 empty string is present
        body(profile(**{"login.salt": ...})),                            # 17 absent key reads as null
        body(profile(email={"a": 1})),                                   # 18 object where a leaf is read
        body(profile("first"), profile("second", email=None)),           # 19 only results[0] counts
        "[1, 2]",                                                        # 20 not an object
        body(profile(**{"dob.age": 3_000_000_000})),                     # 21 beyond 32 bits
        body(profile(**{"location.postcode": 12345})),                   # 22 numbers become text
    ]
    got = _outcomes(spark, cases)
    assert got[0] == (None, [])
    for i in (1, 2, 3, 4, 5, 6, 18, 20, 21):
        assert got[i][0] == "malformed_response", i
    assert got[7][0] == "bad_registered_date"
    assert got[8] == ("missing_field", ["email"])
    assert got[9] == ("missing_field", ["street"])
    assert got[10][0] == "invalid_age"
    assert got[11][0] == "bad_coordinates"
    assert got[12][0] == "invalid_coordinates"
    assert got[13][0] == "invalid_coordinates"
    assert got[14] == (None, [])
    assert got[15][0] == "invalid_email"
    assert got[16] == (None, [])
    assert got[17] == ("missing_field", ["salt"])
    assert got[19] == (None, [])
    assert got[22] == (None, [])


def test_scan_and_first_result(spark):
    df = responses_df(spark, [body(profile("a"), profile("b")), '{"results": []}', json.dumps({"error": "down"}),
                              "junk", '{"results": [7]}'])
    scan = {r["response_id"]: r for r in responses.scan_responses(df).collect()}
    assert (scan[0]["parsed"], scan[0]["result_count"], scan[0]["error"]) == (True, 2, None)
    assert (scan[1]["parsed"], scan[1]["result_count"]) == (True, 0)
    assert (scan[2]["result_count"], scan[2]["error"]) == (None, "down")
    assert (scan[3]["parsed"], scan[3]["result_count"]) == (False, None)
    first = {r["response_id"]: r for r in responses.first_result(df).collect()}
    assert set(first) == {0, 4}
    assert (first[0]["uuid"], first[0]["dropped"]) == ("a", 1)
    assert first[4]["uuid"] is None


def test_checks_only_flattened_rows(spark):
    df = responses_df(spark, [body(profile(**{"location.coordinates.latitude": " 1.5 "})), "junk",
                              body(profile(phone=None, **{"location.city": None}))])
    flat = responses.flatten_profiles(df, YEAR)
    coords = {r["response_id"]: r for r in quality.check_coordinates(flat).collect()}
    assert set(coords) == {0, 2}
    assert coords[0]["latitude"] == 1.5 and coords[0]["result"] == "ok"
    nulls = {r["response_id"]: r for r in quality.check_not_null(flat).collect()}
    assert nulls[2]["missing_fields"] == ["city", "phone"] and not nulls[2]["complete"]
    assert nulls[0]["complete"]


def test_valid_plus_rejects_cover_every_response(spark, sf0001):
    from starload.plans import responses as jobs
    validated = jobs.validate_profiles(spark, sf0001)
    total = validated.count()
    valid = validated.filter(F.col("reject_reason").isNull()).count()
    rejects = jobs.rejects_report(spark, sf0001).count()
    assert valid + rejects == total
    assert validated.select("response_id").distinct().count() == total
