"""Deal rows out to shards through a weighted tree of regions, racks and shards.

A row walks down the tree: at each level every child draws a number from the
row's key and the child's name, divided by the child's weight, and the smallest
draw wins. A draw depends on nothing but the key, the child and its weight, so
a change of one weight moves rows only into or out of the subtrees that carry
it. A region that is added takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starload.operators.sequence import running_aggregate

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2

Tree = dict[int, dict[int, dict[int, float]]]


def even_tree(shards: int) -> Tree:
    """``{region: {rack: {shard: weight}}}`` for equal shards numbered from 0:
    full racks and regions first, the rest in a last, smaller region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(rack // RACKS_PER_REGION, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _node(name: int, weight: float, children: Column | None = None) -> Column:
    fields = [F.lit(name).alias("name"), F.lit(float(weight)).alias("weight")]
    return F.struct(*fields, *([children.alias("children")] if children is not None else []))


def _winner(key: Column, level: int, children: Column) -> Column:
    """The child with the smallest exponential draw at its weight's rate."""
    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["name"]), 11)
        return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / child["weight"]).alias("draw"),
                        child.alias("child"))
    return F.array_min(F.transform(children, draw))["child"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` draws. Shards of weight 0 take nothing."""
    def total(node) -> float:
        return sum(map(total, node.values())) if isinstance(node, dict) else node

    regions = F.array(*[
        _node(region, total(racks), F.array(*[
            _node(rack, total(shards), F.array(*[_node(s, w) for s, w in shards.items() if w > 0]))
            for rack, shards in racks.items() if total(shards) > 0]))
        for region, racks in tree.items() if total(racks) > 0])
    region = _winner(key, 0, regions)
    rack = _winner(key, 1, region["children"])
    return _winner(key, 2, rack["children"])["name"]


def shard_rows(docs: DataFrame, tree: Tree, grown: Tree | None = None,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row of ``docs`` in a shard.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard``, ``slot`` (gapless from 0 in each shard, in key order) and
    ``grown_shard``, the shard under the ``grown`` tree (null without one).
    Only these columns travel; other columns of ``docs`` are ignored, whatever
    their names. A null text has size 8 and checksum 0. Equal keys share a
    shard and take slots of their own. A row without a key draws by its text's
    checksum and size. An empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key), (F.octet_length(content) + 8).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"))
    draw_key = (F.when(F.col(key).isNull(), F.xxhash64("text_crc32", "size"))
                .otherwise(F.xxhash64(F.col(key))))
    placed = (rows.withColumn("_draw", draw_key)
              .withColumns({"shard": shard_of(F.col("_draw"), tree),
                            "grown_shard": shard_of(F.col("_draw"), grown) if grown else F.lit(None).cast("int")})
              .drop("_draw"))
    numbered = running_aggregate(placed, ["shard"], [key, "text_crc32", "size"], F.lit(1), "slot", how="sum")
    return numbered.select(key, "size", "text_crc32", "shard", (F.col("slot") - 1).cast("long").alias("slot"),
                           "grown_shard")
