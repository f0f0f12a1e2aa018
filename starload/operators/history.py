"""Per-user histories: current profile, versions, re-fetch changes and
message sessions.

Everything ordered per user goes through ``sequence``, which stays balanced
when one user sends a large share of all messages. The current profile is
kept as a merge log: each merged batch contributes one partial row per
user, and the current table is their fold (latest version by arrival order,
message counts summed). Both parts are associative, so any split of the
input into batches folds to the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starload.functions import null_safe_differs, whole_seconds_between
from starload.operators import sequence
from starload.schemas import ARRIVAL_ORDER, WIRE_FIELDS
from starload.sources.topic_folder import (
    BATCH_COLUMN, fold_batches, live_batches, path_exists, read_batches, write_batch,
)

# Attributes whose change starts a new profile version.
TRACKED_FIELDS: tuple[str, ...] = (
    "gender", "nationality", "street", "city", "state", "country", "postcode",
    "phone", "cell", "email", "username", "age",
)

_PROFILE = [c for c in WIRE_FIELDS if c != "user_id"]


def sound_messages(decoded: DataFrame) -> DataFrame:
    """Decoded messages that carry a user and decoded cleanly."""
    return decoded.filter(~F.col("corrupt") & F.col("user_id").isNotNull())


def latest_partials(decoded: DataFrame) -> DataFrame:
    """One partial row per user for a batch of decoded messages: its latest
    message (by timestamp, partition, offset) and its message count."""
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    latest = F.struct(*[F.col(c) for c in _PROFILE], *[F.col(c) for c in ARRIVAL_ORDER])
    return (sound_messages(decoded).groupBy("user_id")
            .agg(F.max_by(latest, arrival).alias("_latest"), F.count(F.lit(1)).alias("messages")))


def fold_latest(partials: DataFrame) -> DataFrame:
    """Current profile per user from any number of partial rows."""
    arrival = F.struct(*[F.col(f"_latest.{c}") for c in ARRIVAL_ORDER])
    return _profiles(partials.groupBy("user_id").agg(
        F.max_by(F.col("_latest"), arrival).alias("_latest"),
        F.sum("messages").cast("bigint").alias("messages")))


def _profiles(folded: DataFrame) -> DataFrame:
    return folded.select(
        "user_id", *[F.col(f"_latest.{c}").alias(c) for c in _PROFILE],
        F.col("_latest.timestamp").alias("last_seen"), "messages",
    ).select(*WIRE_FIELDS, "last_seen", "messages")


def merge_latest(table_path: str, decoded_batch: DataFrame, batch_id: int) -> bool:
    """Merge one batch into the current-profile table at ``table_path``.

    The table is a merge log; batch ``batch_id`` is written at most once,
    so merging the same batch again changes nothing. Read the table with
    ``read_latest``.
    """
    return write_batch(latest_partials(decoded_batch), table_path, batch_id)


def read_latest(spark, table_path: str) -> DataFrame:
    """Current profile per user. A compacted log without later merges holds one
    row per user already and is read as it is."""
    rows = read_batches(spark, table_path).drop(BATCH_COLUMN)
    return fold_latest(rows) if live_batches(spark, table_path) else _profiles(rows)


def compact_latest(spark, table_path: str) -> bool:
    """Fold the merge log into one row per user. Later merges go on from there,
    and merging a folded batch again still changes nothing."""
    arrival = F.struct(*[F.col(f"_latest.{c}") for c in ARRIVAL_ORDER])

    def one_per_user(partials: DataFrame) -> DataFrame:
        return partials.groupBy("user_id").agg(
            F.max_by("_latest", arrival).alias("_latest"), F.sum("messages").cast("bigint").alias("messages"),
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN))

    return fold_batches(spark, table_path, live_batches(spark, table_path), one_per_user)


def _changed(names: tuple[str, ...] | list[str]) -> Column:
    return F.array_compact(F.array(*[
        F.when(null_safe_differs(F.col(f), F.col(f"prev_{f}")), F.lit(f)) for f in names]))


def _versions_from(rows: DataFrame) -> DataFrame:
    """Versions of ``rows`` (``user_id``, arrival columns, tracked fields and
    ``_base``, the number of versions that precede the rows of a user).

    A row starts a version when it is a user's first row or its tracked
    values differ from the previous row's. Returns the version rows with
    ``_first`` (arrival of the version's first message), numbered from
    ``_base + 1``, each closed by the next version's start.
    """
    order = list(ARRIVAL_ORDER)
    paired = sequence.with_previous(rows, ["user_id"], order, list(TRACKED_FIELDS))
    starts = paired.filter(~F.col("has_prev") | (F.size(_changed(TRACKED_FIELDS)) > 0)).select(rows.columns)
    numbered = sequence.running_aggregate(starts, ["user_id"], order, F.lit(1), "_n", how="sum")
    numbered = numbered.withColumn("version", (F.col("_base") + F.col("_n")).cast("int"))
    following = numbered.select("user_id", (F.col("version") - 1).alias("version"),
                                F.col("timestamp").alias("valid_to"))
    return (numbered.join(following, ["user_id", "version"], "left")
            .select("user_id", "version", F.col("timestamp").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *TRACKED_FIELDS,
                    F.struct(*[F.col(c) for c in ARRIVAL_ORDER]).alias("_first")))


def profile_versions(decoded: DataFrame) -> DataFrame:
    """Dated version history per user: a version starts with each message
    whose tracked attributes differ from the previous message's."""
    msgs = sound_messages(decoded).select("user_id", *ARRIVAL_ORDER, *TRACKED_FIELDS)
    return _versions_from(msgs.withColumn("_base", F.lit(0))).drop("_first")


def refetch_changes(flat: DataFrame) -> DataFrame:
    """For users fetched more than once, the wire fields that changed between
    consecutive fetches (in response id order)."""
    rows = flat.filter(F.col("user_id").isNotNull()).select("response_id", *WIRE_FIELDS)
    paired = sequence.with_previous(rows, ["user_id"], ["response_id"], ["response_id", *_PROFILE])
    changed = _changed(_PROFILE)
    return (paired.filter(F.col("has_prev"))
            .select("user_id", "response_id", F.col("prev_response_id").alias("previous_response_id"),
                    changed.alias("changed_fields"))
            .filter(F.size("changed_fields") > 0))


def message_sessions(decoded: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each user's messages separated by at least ``gap_seconds``."""
    msgs = decoded.filter(F.col("user_id").isNotNull()).select("user_id", *ARRIVAL_ORDER)
    order = list(ARRIVAL_ORDER)
    paired = sequence.with_previous(msgs, ["user_id"], order, ["timestamp"])
    gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    starts = paired.withColumn("_start", ~F.col("has_prev") | (gap >= F.lit(gap_seconds * 1_000_000)))
    sessions = sequence.running_aggregate(starts, ["user_id"], order,
                                          F.when(F.col("_start"), F.col("timestamp")), "session_start", how="max")
    return (sessions.groupBy("user_id", "session_start")
            .agg(F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("messages")))


def first_appearance_after(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """For each response (``response_id, user_id, fetched_at``), the first
    message timestamp of the same user at or after ``fetched_at``.

    An as-of lookup without a range join: responses and messages are
    interleaved per user in descending time (messages before responses at
    equal times), and a running minimum of message times gives each response
    its answer.
    """
    tagged = (responses.select("user_id", F.col("fetched_at").alias("_t"), F.lit(1).alias("_kind"),
                               "response_id", "fetched_at", F.lit(None).cast("timestamp").alias("_msg"))
              .unionByName(messages.select("user_id", F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"),
                                           F.lit(None).cast("bigint").alias("response_id"),
                                           F.lit(None).cast("timestamp").alias("fetched_at"),
                                           F.col("timestamp").alias("_msg"))))
    tagged = tagged.withColumn("_desc", -F.unix_micros("_t"))
    scanned = sequence.running_aggregate(tagged, ["user_id"], ["_desc", "_kind", "response_id"],
                                         F.col("_msg"), "first_message", how="min")
    return (scanned.filter(F.col("_kind") == 1)
            .select("response_id", "user_id", "fetched_at", "first_message",
                    whole_seconds_between(F.col("fetched_at"), F.col("first_message")).alias("latency_seconds")))


def merge_history(table_path: str, archive: DataFrame, batch: DataFrame, batch_id: int) -> bool:
    """Merge one batch of decoded messages into a version history table.

    ``archive`` holds every decoded message merged so far, this batch
    included, each position once. For each user in ``batch``, ``t0`` is its
    earliest new message and ``k`` the stored version that ``t0`` falls in
    (the last one starting at or before it). Every message of a version
    carries the same tracked values, so the versions from ``k`` on follow
    from one seed row (``k``'s values at ``k``'s start) plus the archived
    messages at or after ``t0``: a message arriving in order re-reads only
    the batch, and a late one re-reads only what came after it, never the
    user's whole history. The rewritten versions (``k`` onwards, closing
    the previous current version) are written as batch ``batch_id`` of the
    history log, at most once. Read the table with ``read_history``.
    """
    spark = batch.sparkSession
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    new = sound_messages(batch)
    t0 = new.groupBy("user_id").agg(F.min(arrival).alias("_t0"))
    earliest = t0.agg(F.min("_t0.timestamp")).scalar()
    current = _current_versions(spark, table_path)
    if current is None:
        seeds = None
    else:
        containing = (current.join(t0, "user_id").filter(F.col("_first") <= F.col("_t0"))
                      .groupBy("user_id")
                      .agg(F.max_by(F.struct("version", "_first", *TRACKED_FIELDS), F.col("version")).alias("_k")))
        seeds = containing.select("user_id", *[F.col(f"_k._first.{c}").alias(c) for c in ARRIVAL_ORDER],
                                  *[F.col(f"_k.{c}").alias(c) for c in TRACKED_FIELDS],
                                  (F.col("_k.version") - 1).alias("_base"))
    fresh = (sound_messages(archive).filter(F.col("timestamp") >= earliest)
             .join(t0, "user_id").filter(arrival >= F.col("_t0"))
             .select("user_id", *ARRIVAL_ORDER, *TRACKED_FIELDS, F.lit(None).cast("int").alias("_base")))
    rows = fresh if seeds is None else seeds.unionByName(fresh)
    base = rows.groupBy("user_id").agg(F.coalesce(F.max("_base"), F.lit(0)).alias("_user_base"))
    rows = rows.drop("_base").join(base, "user_id").withColumnRenamed("_user_base", "_base")
    return write_batch(_versions_from(rows), table_path, batch_id)


def _current_versions(spark, table_path: str) -> DataFrame | None:
    """Newest row per (user, version) of a history log, hidden columns kept."""
    if not path_exists(spark, table_path):
        return None
    log = spark.read.parquet(table_path)
    cols = [c for c in log.columns if c not in ("user_id", "version", BATCH_COLUMN)]
    newest = log.groupBy("user_id", "version").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(BATCH_COLUMN)).alias("_row"))
    return newest.select("user_id", "version", *[F.col(f"_row.{c}").alias(c) for c in cols])


def read_history(spark, table_path: str) -> DataFrame:
    """Current version history: the newest row of every (user, version)."""
    current = _current_versions(spark, table_path)
    return current.select("user_id", "version", "valid_from", "valid_to", "is_current", *TRACKED_FIELDS)
