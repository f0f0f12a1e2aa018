"""Jobs over the odd tables (nulls, repeated rows, repeated keys): each
runs, and keyed results hold every key once."""

import os

import pytest
from pyspark.sql import functions as F

from starload.plans import loads, responses


def test_valid_plus_rejects_cover_every_odd_response(spark, data_root):
    folder = os.path.join(data_root, "odd")
    distinct = spark.read.parquet(os.path.join(folder, "api_responses.parquet")).select("response_id").distinct().count()
    checked = responses.validate_profiles(spark, folder)
    assert checked.count() == distinct
    assert checked.filter(F.col("reject_reason").isNull()).count() + responses.rejects_report(spark, folder).count() == distinct
