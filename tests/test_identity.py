from starload.operators import identity, messages
from tests.helpers import topic_df, wire


def test_components_match_union_find(spark):
    # Invented users: a chain a-b-c through phone then email, a shared phone
    # for d..h, and a loner.
    recs = [
        wire("a", phone="P1", email="A@x", location_id=None),
        wire("b", phone="P1", email=" a@X ", location_id=None),
        wire("c", phone="P2", email="a@x", location_id=None),
        *[wire(u, phone="SHARED", email=None, location_id=None) for u in "defgh"],
        wire("z", phone=None, email=None, location_id=None),
        wire("y", phone="P9", email=None, location_id="L1"),
        wire("x", phone="P8", email=None, location_id="L1"),
    ]
    decoded = messages.decode_values(topic_df(spark, [(0, i, i, v) for i, v in enumerate(recs)]))
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.identity_clusters(decoded).collect()}
    assert got["a"] == got["b"] == got["c"] == ("a", 3)
    assert all(got[u] == ("d", 5) for u in "defgh")
    assert got["z"] == ("z", 1)
    assert got["x"] == got["y"] == ("x", 2)
