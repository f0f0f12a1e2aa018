import random

import pandas as pd
from pyspark.sql import functions as F

from starload.operators import sequence


def _data(spark, n=3000, seed=3):
    rng = random.Random(seed)
    # One hot group holds about a third of the rows, plus many small groups.
    rows = []
    for i in range(n):
        g = "hot" if rng.random() < 0.34 else f"g{rng.randrange(200)}"
        rows.append((g, rng.randrange(10_000), i, rng.choice([None, rng.randrange(100)])))
    return spark.createDataFrame(rows, "g STRING, t INT, id INT, v INT"), pd.DataFrame(rows, columns=["g", "t", "id", "v"])


def test_with_previous_matches_brute_force(spark):
    df, pdf = _data(spark)
    got = sequence.with_previous(df, ["g"], ["t", "id"], ["v", "id"], chunks=7).toPandas()
    pdf = pdf.sort_values(["g", "t", "id"])
    pdf["prev_id"] = pdf.groupby("g")["id"].shift(1)
    merged = got.merge(pdf[["id", "prev_id"]], on="id", suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert (merged["prev_id"].fillna(-1) == merged["prev_id_want"].fillna(-1)).all()
    assert (merged["has_prev"] == merged["prev_id_want"].notna()).all()


def test_running_max_and_sum_match_brute_force(spark):
    df, pdf = _data(spark)
    got = sequence.running_aggregate(df, ["g"], ["t", "id"], F.col("v"), "m", how="max", inclusive=False, chunks=7)
    got = got.toPandas().set_index("id")["m"]
    pdf = pdf.sort_values(["g", "t", "id"])
    want = pdf.groupby("g")["v"].transform(lambda s: s.shift(1).expanding().max())
    want.index = pdf["id"]
    assert ((got.reindex(want.index).fillna(-1)) == want.fillna(-1)).all()
    summed = sequence.running_aggregate(df, ["g"], ["t", "id"], F.lit(1), "n", how="sum", chunks=5).toPandas()
    pdf["n"] = pdf.groupby("g").cumcount() + 1
    merged = summed.merge(pdf[["id", "n"]], on="id", suffixes=("", "_want"))
    assert (merged["n"] == merged["n_want"]).all()
