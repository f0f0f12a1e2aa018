"""Changes to data that is already stored: new keys, and the removal of people.

Each job writes new versions of whole tables under a root folder and then
switches readers to them (see ``sources.versions``). The first job under a root
starts from the landed tables, which are never changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starload.functions import location_key, text_key
from starload.operators.messages import decode_values
from starload.operators.responses import parse_documents
from starload.schemas import CONTACT, LOCATION, STAR_TABLES, USER, USER_REFERENCES, StarTable
from starload.session import new_run_dir
from starload.sources.landed import table_path
from starload.sources.versions import (
    current_tables, publish_tables, read_current, read_manifest, switch_tables, write_manifest, write_versions,
)

RETIRED_TOPIC = "profiles_created_test"


def _versioned(spark: SparkSession, folder: str, root: str, names: list[str]) -> None:
    if not current_tables(spark, root):
        switch_tables(spark, root, {name: table_path(folder, name) for name in names})


# ------------------------------------------------------------------- new keys

def with_stable_keys(rows: DataFrame, t: StarTable, key: Column) -> tuple[DataFrame, DataFrame]:
    """Rows under ``key`` instead of their own key, one for each, and the moves
    ``old_key, new_key`` of those that changed.

    A row whose ``key`` is null keeps its own. Of rows that come together, the
    one that had the key already stays, else the one with the smallest old key;
    a row without a digest of its own stays only if there is no other.
    """
    own, others = F.col(t.key), t.column_names[1:]
    keyed = rows.withColumn("_new", F.coalesce(key, own)).withColumn("_bare", key.isNull())
    rank = F.struct("_bare", F.col("_new") != own, own)
    merged = keyed.groupBy("_new").agg(F.min_by(F.struct(*others), rank).alias("_row")).select(
        F.col("_new").alias(t.key), "_row.*")
    moves = keyed.filter(F.col("_new") != own).select(own.alias("old_key"), F.col("_new").alias("new_key"))
    return merged, moves


def rekey_tables(spark: SparkSession, root: str) -> bool:
    """Move the current locations and contacts under ``root`` to stable keys.

    Both tables, the users with redirected references, and the maps from old to
    new keys (``location_keys`` and ``contact_keys``, over all moves so far) are
    switched together. False, and nothing changes, if all keys are stable.
    """
    users, new, any_moves = read_current(spark, root, USER.stored_name), {}, False
    for t, key in ((LOCATION, location_key("street", "postcode")), (CONTACT, text_key("phone"))):
        merged, moves = with_stable_keys(read_current(spark, root, t.stored_name), t, key)
        moves = moves.checkpoint()
        any_moves = any_moves or not moves.isEmpty()
        following = moves.select(F.col("old_key").alias(t.key), F.col("new_key").alias("_moved"))
        users = users.join(following, t.key, "left").withColumn(t.key, F.coalesce("_moved", t.key)).drop("_moved")
        known = f"{t.name}_keys"
        if known in current_tables(spark, root):
            earlier = read_current(spark, root, known).withColumnRenamed("new_key", t.key).join(following, t.key, "left")
            moves = earlier.select("old_key", F.coalesce("_moved", t.key).alias("new_key")).unionByName(
                moves.join(earlier.select("old_key"), "old_key", "left_anti"))
        new |= {t.stored_name: merged, known: moves}
    if any_moves:
        publish_tables(spark, root, new | {USER.stored_name: users.select(*USER.column_names)})
    return any_moves


def rekey_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Give stored locations and contacts the keys that new profiles get, so that
    the same place or phone is stored once, and return every user with both."""
    root = root or new_run_dir(spark, "rekey")
    _versioned(spark, folder, root, [t.stored_name for t in (USER, LOCATION, CONTACT)])
    rekey_tables(spark, root)
    user = read_current(spark, root, USER.stored_name).select("user_id", LOCATION.key, CONTACT.key)
    for t in (LOCATION, CONTACT):
        user = user.join(read_current(spark, root, t.stored_name).select(*t.column_names), t.key, "left")
    return user.select("user_id", *LOCATION.column_names, *CONTACT.column_names)


# ---------------------------------------------------------- removal of people

#: What names a record of each table that holds personal data.
RECORD_KEYS: dict[str, tuple[str, ...]] = {
    "api_responses": ("response_id",), "topic_messages": ("topic", "partition", "offset"),
    **{t.stored_name: (t.key,) for t in STAR_TABLES},
}


def _record_key(table: str) -> Column:
    return F.concat_ws("/", *[F.col(c).cast("string") for c in RECORD_KEYS[table]])


def _valid_text(c: str) -> Column:
    return F.try_validate_utf8(F.col(c).cast("string"))


def people_on_topic(messages: DataFrame, topic: str) -> DataFrame:
    """``user_id`` of everybody with a readable message on ``topic``."""
    own = messages.filter(F.col("topic") == topic).select(_valid_text("value").cast("binary").alias("value"))
    return decode_values(own, ()).select("user_id").filter("user_id is not null").distinct()


def personal_records(spark: SparkSession, root: str, people: DataFrame) -> DataFrame:
    """``table_name, record_key`` of every current record that tells of ``people``.

    Responses count if any of their profiles has such an id, messages if their
    user or their key is one. Of the other tables' rows, those go that only such
    users refer to.
    """
    ids = people.select(F.col("user_id").alias("_id")).filter("_id is not null").distinct()

    def naming(table: str, rows: DataFrame, names: Column) -> DataFrame:
        """Records of ``table`` for which one of the ``names`` is a person's id."""
        return (rows.select(_record_key(table).alias("record_key"), F.explode(names).alias("_id"))
                .join(ids, "_id", "left_semi").select(F.lit(table).alias("table_name"), "record_key").distinct())

    documents = parse_documents(read_current(spark, root, "api_responses")).filter("is_object")
    profiles = F.try_variant_get("doc", "$.results", "array<variant>")
    messages = read_current(spark, root, "topic_messages").withColumn("value", _valid_text("value").cast("binary"))
    decoded = decode_values(messages.withColumn("_key", _valid_text("key")), (*RECORD_KEYS["topic_messages"], "_key"))
    users = read_current(spark, root, USER.stored_name)
    found = [naming("api_responses", documents, F.transform(profiles, lambda p: F.try_variant_get(p, "$.login.uuid", "string"))),
             naming("topic_messages", decoded, F.array("user_id", "_key"))]
    marked = users.join(ids.withColumn("_gone", F.lit(True)), F.col("user_id") == F.col("_id"), "left")
    for _, reference, t in USER_REFERENCES:
        rows = read_current(spark, root, t.stored_name).select(t.key)
        if t.key == "login_id":
            found.append(naming(t.stored_name, rows, F.array(t.key)))
            continue
        left = marked.groupBy(F.col(reference).alias(t.key)).agg(F.every(F.coalesce("_gone", F.lit(False))).alias("_only"))
        found.append(rows.join(left.filter("_only"), t.key, "left_semi").select(
            F.lit(t.stored_name).alias("table_name"), F.col(t.key).alias("record_key")))
    return reduce(DataFrame.unionByName, [*found, naming(USER.stored_name, users, F.array("user_id"))])


def finish_erasure(spark: SparkSession, root: str) -> DataFrame | None:
    """Rewrite each table that the open erasure has not reached yet, without its
    records, and return them. None if no erasure is open."""
    journal = f"{root}/_erasure"
    number, state = read_manifest(spark, journal)
    if not state.get("records"):
        return None
    records = spark.read.parquet(state["records"])
    for table in RECORD_KEYS:
        if table not in state["done"]:
            gone = records.filter(F.col("table_name") == table).select(F.col("record_key").alias("_record"))
            kept = read_current(spark, root, table).join(gone, _record_key(table) == F.col("_record"), "left_anti")
            publish_tables(spark, root, {table: kept})
            state = state | {"done": [*state["done"], table]}
            write_manifest(spark, journal, number, state)
            number = read_manifest(spark, journal)[0]
    write_manifest(spark, journal, number, {})
    return records


def erase_people(spark: SparkSession, root: str, people: DataFrame) -> DataFrame:
    """Erase ``people`` (``user_id``) from all current tables under ``root`` and
    return the erased records, ``table_name, record_key``.

    What is to go is listed in a journal before any table changes. A table is
    replaced only when its new version is complete, and an erasure that was
    interrupted is finished first, from its own list. Old versions still hold the
    erased records until they are cleaned up.
    """
    interrupted = finish_erasure(spark, root)
    path = write_versions(root, {"erased": personal_records(spark, root, people)})["erased"]
    records = spark.read.parquet(path)
    if not records.isEmpty():
        write_manifest(spark, f"{root}/_erasure", read_manifest(spark, f"{root}/_erasure")[0], {"records": path, "done": []})
        finish_erasure(spark, root)
    return records if interrupted is None else records.unionByName(interrupted)


def erase_users(spark: SparkSession, folder: str, root: str | None = None, topic: str = RETIRED_TOPIC) -> DataFrame:
    """Erase everybody who has a message on ``topic`` from responses, messages
    and warehouse, and list what was erased."""
    root = root or new_run_dir(spark, "erasure")
    _versioned(spark, folder, root, list(RECORD_KEYS))
    return erase_people(spark, root, people_on_topic(read_current(spark, root, "topic_messages"), topic))
