"""Which fields JSON documents hold, at any depth.

Documents are walked level by level as VARIANT values. All of a document's
values on one level stay in its row as an array, so the walk shuffles nothing;
only the distinct paths and types of each document are counted. A plan walks
``LEVELS`` levels at once. What lies deeper is written and walked on from there,
so documents of usual depth take one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from starload.operators.fence import fence
from starload.session import work_root

LEVELS = 8


def _members(node: Column) -> Column:
    """The values one level below ``node``, each with its path."""
    path, value = node["path"], node["value"]
    named = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    listed = F.try_variant_get(value, "$", "array<variant>")
    nothing = F.array().cast("array<struct<path:string,value:variant>>")
    return F.coalesce(
        F.transform(named, lambda m: F.struct(F.coalesce(F.concat(path, F.lit("."), m["key"]), m["key"]).alias("path"),
                                              m["value"].alias("value"))),
        F.transform(listed, lambda v: F.struct(F.concat(path, F.lit("[]")).alias("path"), v.alias("value"))), nothing)


def _type(value: Column) -> Column:
    """JSON type of a variant. A number without a fraction is an integer, however it is written."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    fraction = F.when(kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "string").rlike(r"\.\d*[1-9]")).otherwise(
        number != F.floor(number))
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(F.coalesce(fraction, F.lit(False)), "fraction").otherwise("integer"))


def json_paths(documents: DataFrame, keep: list[str]) -> DataFrame:
    """``path, json_type`` once for each document that has such a value, with the
    columns ``keep``. ``documents`` has the variant ``doc``.

    Member names are joined by points, and ``[]`` stands for a step into an
    array. The document itself has no row, and one that is null has none at all.
    """
    work_root(documents.sparkSession)
    nodes = documents.filter(F.col("doc").isNotNull()).select(
        *keep, F.array(F.struct(F.lit(None).cast("string").alias("path"), F.col("doc").alias("value"))).alias("nodes"))
    found = []
    while True:
        seen = []
        for level in range(LEVELS):
            nodes = fence(nodes.select(*keep, *seen, F.flatten(F.transform("nodes", _members)).alias("nodes")))
            shape = F.array_distinct(F.transform("nodes", lambda n: F.struct(
                n["path"].alias("path"), _type(n["value"]).alias("json_type"))))
            nodes = nodes.select(*keep, *seen, shape.alias(f"_{level}"), "nodes")
            seen.append(f"_{level}")
        nodes = nodes.checkpoint()
        found.append(nodes.select(*keep, F.inline(F.array_distinct(F.flatten(F.array(*seen))))))
        nodes = nodes.filter(F.size("nodes") > 0).select(*keep, "nodes")
        if nodes.isEmpty():  # a name with points in it can look like a path found further up
            return found[0] if len(found) == 1 else reduce(DataFrame.unionByName, found).distinct()
