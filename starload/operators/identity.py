"""Identity clusters: users linked by shared attributes.

Users are never paired with each other: each attribute value links its users to
the smallest of them, one link a user, so a phone that a million users share
gives a million links and not their pairs. The clusters are the connected
components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starload.operators.components import connected_components


def components(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every user with the smallest user id of its component.

    ``users`` has one column ``user_id`` (distinct); ``edges`` has
    ``user_id, node`` (distinct, no nulls). Returns ``user_id, cluster_id``.
    """
    first = edges.groupBy("node").agg(F.min("user_id").alias("first"))
    links = edges.join(first, "node").filter("user_id != first").select("user_id", "first").distinct()
    found = connected_components(links).withColumnsRenamed({"node": "user_id", "component": "cluster_id"})
    return users.join(found, "user_id", "left").select("user_id", F.coalesce("cluster_id", "user_id").alias("cluster_id"))


def identity_edges(decoded: DataFrame) -> DataFrame:
    """Distinct (user, attribute) links: exact phone, trimmed lower-cased
    email, location key. Null values link nothing."""
    rows = decoded.filter(F.col("user_id").isNotNull())
    email = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    links = rows.select("user_id", F.explode(F.array(
        F.when(F.col("phone").isNotNull(), F.concat(F.lit("phone:"), F.col("phone"))),
        F.when(F.col("email").isNotNull(), F.concat(F.lit("email:"), email)),
        F.when(F.col("location_id").isNotNull(), F.concat(F.lit("location:"), F.col("location_id"))),
    )).alias("node"))
    return links.filter(F.col("node").isNotNull()).distinct()


def identity_clusters(decoded: DataFrame) -> DataFrame:
    """``user_id, cluster_id, cluster_size`` for every distinct user id."""
    users = decoded.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    labels = components(users, identity_edges(decoded))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size")
