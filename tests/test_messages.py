from pyspark.sql import functions as F

from starload.operators import messages
from starload.schemas import WIRE_FIELDS
from tests.helpers import topic_df, wire


def _decode(spark, values):
    rows = [(0, i, i, v) for i, v in enumerate(values)]
    out = messages.decode_values(topic_df(spark, rows)).orderBy("offset").collect()
    return [r.asDict() for r in out]


def test_decoder_cases(spark):
    values = [b'{"user_id":-9223372036854775807,"age":3}', b'{"user_id":"x","age":"30"}',
              b'{"user_id":"x","age":30.5}', b'{"user_id":"x","age":3000000000}',
              b'{"user_id":{"z":1},"q":1}', b'{"USER_ID":"x"}', b'{}', b'{"user_id":"x"', b'junk',
              b'null', b'[{"user_id":"x"}]', b'', None]
    got = _decode(spark, values)
    assert (got[0]["user_id"], got[0]["age"], got[0]["corrupt"]) == ("-9223372036854775807", 3, False)
    for i in (1, 2, 3):
        assert (got[i]["user_id"], got[i]["age"], got[i]["corrupt"]) == ("x", None, True)
    assert (got[4]["user_id"], got[4]["corrupt"]) == ('{"z":1}', False)
    assert (got[5]["user_id"], got[5]["corrupt"]) == (None, False)
    assert (got[6]["user_id"], got[6]["corrupt"]) == (None, False)
    for i in (7, 8, 9, 10):
        assert got[i]["user_id"] is None and got[i]["corrupt"], i
    for i in (11, 12):
        assert got[i]["user_id"] is None and not got[i]["corrupt"], i
    assert len(got) == len(values)


def test_decode_after_encode_is_identity(spark):
    # Invented records, including non-ASCII text and nulls.
    values = [wire("a"), wire("b", city="Łódź Ωmega", email=None, age=None), wire("c", street='quote " and \\')]
    decoded = messages.decode_values(topic_df(spark, [(0, i, i, v) for i, v in enumerate(values)]))
    again = messages.decode_values(messages.encode_values(decoded, keep=("partition", "offset", "timestamp")))
    a = {r["offset"]: tuple(r[f] for f in WIRE_FIELDS) for r in decoded.collect()}
    b = {r["offset"]: tuple(r[f] for f in WIRE_FIELDS) for r in again.collect()}
    assert a == b


def test_one_parse_per_decode(spark):
    decoded = messages.decode_values(topic_df(spark, [(0, 0, 0, wire("a"))]))
    plan = decoded.filter(F.col("user_id").isNotNull() & (F.col("age") > 3))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
