"""Jobs over the landed message topic.

Most reports start from ``decoded``: messages of the profile topic, each
(partition, offset) once, decoded into wire records. Aggregations group on
keys after a map-side combine, so hot users, phones or payloads reach each
reducer as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starload.functions import char_length, null_safe_differs, utc_day, utc_hour, whole_seconds_between
from starload.operators import messages, sequence
from starload.schemas import CONTACT, PROFILE_TOPIC, REPORT_ORDER
from starload.session import new_run_dir
from starload.sources.landed import distinct_positions, read_stored, read_table, read_topic
from starload.sources.versions import publish_tables, read_current

POSITION = ("partition", "offset", "timestamp")


def decoded(spark: SparkSession, folder: str, keep: tuple[str, ...] = POSITION,
            topic: str = PROFILE_TOPIC) -> DataFrame:
    """Profile-topic messages, each position once, decoded into wire records."""
    return messages.decode_values(read_topic(spark, folder, topic), keep)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile-topic message as a wire record, undecodable ones included."""
    return decoded(spark, folder)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Sound decoded records serialised back into message values."""
    records = decoded(spark, folder).filter(~F.col("corrupt") & F.col("user_id").isNotNull())
    return messages.encode_values(records)


# ---------------------------------------------------------------- positions

def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: rows, distinct offsets, re-landed rows, offset
    range, missing offsets, time range and null values.

    Positions are first reduced to one row each (balanced: the shuffle key
    is the whole position), then summed per partition with a map-side
    combine, so a busy partition costs no more than a quiet one.
    """
    rows = read_table(spark, folder, "topic_messages")
    per_position = (rows.groupBy("topic", "partition", "offset")
                    .agg(F.count(F.lit(1)).alias("copies"),
                         F.min("timestamp").alias("ts_min"),
                         F.max("timestamp").alias("ts_max"),
                         F.max(F.col("value").isNull().cast("int")).alias("null_value")))
    summary = (per_position.groupBy("topic", "partition")
               .agg(F.sum("copies").cast("bigint").alias("rows"),
                    F.count(F.lit(1)).alias("messages"),
                    F.min("offset").alias("min_offset"),
                    F.max("offset").alias("max_offset"),
                    F.min("ts_min").alias("first_ts"),
                    F.max("ts_max").alias("last_ts"),
                    F.sum("null_value").cast("bigint").alias("null_values")))
    return summary.select(
        "topic", "partition", "rows", "messages",
        (F.col("rows") - F.col("messages")).alias("relanded"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        "first_ts", "last_ts", "null_values",
    )


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each run of absent offsets inside every topic partition."""
    offsets = read_table(spark, folder, "topic_messages").select("topic", "partition", "offset").distinct()
    paired = sequence.with_previous(offsets, ["topic", "partition"], ["offset"], ["offset"])
    gaps = paired.filter(F.col("has_prev") & (F.col("offset") - F.col("prev_offset") > 1))
    return gaps.select(
        "topic", "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def late_messages(spark: SparkSession, folder: str, lateness_seconds: int = 3600) -> DataFrame:
    """Messages whose timestamp is more than ``lateness_seconds`` behind the
    newest timestamp among earlier offsets of the same topic partition."""
    rows = distinct_positions(read_table(spark, folder, "topic_messages")).select(
        "topic", "partition", "offset", "timestamp")
    scanned = sequence.running_aggregate(rows, ["topic", "partition"], ["offset"], F.col("timestamp"),
                                         "prior_max", how="max", inclusive=False)
    behind = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return (scanned.filter(F.col("prior_max").isNotNull() & (behind > F.lit(lateness_seconds * 1_000_000)))
            .select("topic", "partition", "offset", "timestamp", "prior_max",
                    whole_seconds_between(F.col("timestamp"), F.col("prior_max")).alias("late_seconds")))


def dedupe_landed_messages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Compact the landed topic so each position holds one row.

    The compacted topic becomes the current version of the table ``topic`` under
    ``target`` (a fresh folder under the work root when not given) once it is
    complete, so readers never see a partial one. The old version is left in place.
    """
    root = target or new_run_dir(spark, "topic-compacted")
    publish_tables(spark, root, {"topic": distinct_positions(read_table(spark, folder, "topic_messages"))})
    return read_current(spark, root, "topic")


# ----------------------------------------------------------------- payloads

def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads found at two or more positions (retries, resends, replays).

    Grouping is on the value bytes themselves; the value is decoded only
    once per duplicated payload, after the aggregation.
    """
    msgs = read_topic(spark, folder).filter(F.col("value").isNotNull())
    groups = (msgs.groupBy("value")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min("timestamp").alias("first_seen"),
                   F.max("timestamp").alias("last_seen"))
              .filter(F.col("copies") >= 2))
    users = messages.decode_values(groups, keep=("value", "copies", "first_seen", "last_seen"))
    return users.select(F.md5("value").alias("payload_md5"), "copies", "first_seen", "last_seen", "user_id")


def top_message_users(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` users with most messages, ties by user_id, with their share.

    Per-user counts combine on the map side; the top ``k`` are taken per
    partition and merged; the total is a scalar subquery over the same
    per-user counts, so no join is needed.
    """
    counted = decoded(spark, folder).filter(F.col("user_id").isNotNull())
    per_user = counted.groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    total = per_user.agg(F.sum("messages")).scalar()
    top = per_user.orderBy(F.desc("messages"), F.asc("user_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("user_id"))))
    return ranked.select(F.col("rank").cast("int"), "user_id", "messages",
                         (F.col("messages") / total).alias("share"))


def shared_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contact keys used by two or more users, with their phones and emails."""
    rows = decoded(spark, folder).filter(F.col("user_id").isNotNull() & F.col("contact_id").isNotNull())
    return (rows.groupBy("contact_id")
            .agg(F.countDistinct("user_id").alias("users"),
                 F.countDistinct("phone").alias("phones"),
                 F.countDistinct("email").alias("emails"))
            .filter(F.col("users") >= 2))


# Derived keys and the text each is derived from.
def _key_sources() -> list[tuple[str, str, Column]]:
    return [
        ("dob", "dob_id", F.col("dob")),
        ("registered", "registered_id", F.col("registered_date")),
        ("contact", "contact_id", F.col("phone")),
        ("location", "location_id", F.concat(F.col("street"), F.lit(" "), F.col("postcode"))),
    ]


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Source texts that arrived with more than one derived key."""
    rows = decoded(spark, folder)
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("key_kind"), text.alias("source_text"), F.col(key).alias("key"))
        for kind, key, text in _key_sources()])).alias("p")).select("p.*")
    pairs = pairs.filter(F.col("key").isNotNull() & F.col("source_text").isNotNull())
    return (pairs.groupBy("key_kind", "source_text")
            .agg(F.countDistinct("key").alias("distinct_keys"), F.count(F.lit(1)).alias("messages"))
            .filter(F.col("distinct_keys") >= 2))


def key_format(c: Column) -> Column:
    """``digest`` (32 lower-case hex), ``number`` (signed, 1-19 digits), ``null`` or ``other``."""
    return (F.when(c.isNull(), F.lit("null"))
            .when(c.rlike(r"^[0-9a-f]{32}\z"), F.lit("digest"))
            .when(c.rlike(r"^-?[0-9]{1,19}\z"), F.lit("number"))
            .otherwise(F.lit("other")))


def key_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per derived-key column and key format."""
    rows = decoded(spark, folder)
    keys = ("dob_id", "registered_id", "location_id", "contact_id")
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_column"), key_format(F.col(k)).alias("format")) for k in keys
    ])).alias("k")).select("k.*")
    return stacked.groupBy("key_column", "format").agg(F.count(F.lit(1)).alias("messages"))


def hourly_message_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, distinct users, corrupt and null-valued messages per UTC hour."""
    rows = decoded(spark, folder, keep=("partition", "offset", "timestamp", "value"))
    return (rows.groupBy(utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("user_id").alias("users"),
                 F.count(F.when(F.col("corrupt"), 1)).alias("corrupt"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values")))


def contact_email_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose email differs from the stored contact row's email.

    The join is on the stored table's unique key; a contact key shared by
    many messages is a skewed join key, which adaptive execution splits.
    """
    rows = decoded(spark, folder).filter(F.col("contact_id").isNotNull())
    stored = read_stored(spark, folder, CONTACT).select("contact_id", F.col("email").alias("stored_email"))
    joined = rows.join(stored, "contact_id", "inner")
    return (joined.filter(null_safe_differs(F.col("email"), F.col("stored_email")))
            .select("partition", "offset", "user_id", "contact_id",
                    F.col("email").alias("message_email"), "stored_email"))


def width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per star table and text column: projected rows longer than the width."""
    rows = decoded(spark, folder)
    checks = []
    for table in REPORT_ORDER:
        for c in table.text_columns:
            length = char_length(c.name)
            checks.append(F.when(length > F.lit(c.width), F.struct(
                F.lit(table.name).alias("table_name"), F.lit(c.name).alias("column_name"),
                F.lit(c.width).alias("width"), length.alias("length"))))
    violations = rows.select(F.explode(F.array_compact(F.array(*checks))).alias("v")).select("v.*")
    return (violations.groupBy("table_name", "column_name", "width")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("length").cast("int").alias("max_length"))
            .select("table_name", "column_name", F.col("width").cast("int"), "rows", "max_length"))


def warehouse_topic_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users on the topic only, stored only, or both."""
    topic_users = (decoded(spark, folder).filter(F.col("user_id").isNotNull())
                   .select("user_id").distinct().withColumn("_t", F.lit(True)))
    stored_users = read_table(spark, folder, "dw_user").select("user_id").distinct().withColumn("_s", F.lit(True))
    both = topic_users.join(stored_users, "user_id", "full_outer")
    category = (F.when(F.col("_t") & F.col("_s"), F.lit("both"))
                .when(F.col("_t"), F.lit("topic_only"))
                .otherwise(F.lit("stored_only")))
    return both.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("users"))


# ------------------------------------------------------------- estimates

def approx_distinct_users_daily(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct users per UTC day estimated with mergeable HLL sketches.

    Sketches are built per day with a map-side combine and could be merged
    further (per week, per month) without rereading the messages.
    """
    rows = decoded(spark, folder).filter(F.col("user_id").isNotNull())
    per_day = (rows.groupBy(utc_day("timestamp").alias("day"))
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.hll_sketch_agg("user_id", lg_config_k).alias("_sketch")))
    return per_day.select("day", "messages", F.hll_sketch_estimate("_sketch").cast("bigint").alias("users_estimate"))


PERCENTILES = (0.25, 0.5, 0.75, 0.99)


def approx_age_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Age percentiles from a mergeable quantile summary (rank error at most
    ``1/accuracy`` of the count); each reported age occurs in the input."""
    ages = decoded(spark, folder).filter(F.col("age").isNotNull())
    summary = ages.agg(F.percentile_approx("age", list(PERCENTILES), accuracy).alias("_ages"),
                       F.count(F.lit(1)).alias("messages"))
    zipped = summary.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in PERCENTILES]).alias("p"), F.col("_ages").alias("age")))
        .alias("z"), "messages")
    return zipped.select(F.col("z.p").cast("double").alias("p"), F.col("z.age").cast("int").alias("age"), "messages")


def approx_frequent_phones(spark: SparkSession, folder: str, support: float = 0.0015) -> DataFrame:
    """Phones carried by at least ``support`` of the messages that carry one.

    Counts are exact: a grouped count with a map-side combine already keeps
    only one partial row per phone and map task, so no sketch is needed to
    bound the error. The total is a scalar subquery over the same counts.
    """
    rows = decoded(spark, folder).filter(F.col("phone").isNotNull())
    per_phone = rows.groupBy("phone").agg(F.count(F.lit(1)).alias("messages_estimate"))
    total = per_phone.agg(F.sum("messages_estimate")).scalar()
    return per_phone.filter(F.col("messages_estimate") >= total * F.lit(support))


# The same results stated in SQL (DuckDB, over the landed tables as views of the same names)
# stating the position audits' results; tests compare the jobs with it.

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS rows, count(DISTINCT "offset")::BIGINT AS messages,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS relanded,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       timezone('UTC', min("timestamp")) AS first_ts, timezone('UTC', max("timestamp")) AS last_ts,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END)::BIGINT AS null_values
FROM topic_messages GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, ("offset" - prev - 1)::BIGINT AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages))
WHERE "offset" - prev > 1
"""

LATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", timezone('UTC', ts) AS "timestamp", timezone('UTC', prior_max) AS prior_max,
       CAST(floor((epoch_us(prior_max) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS late_seconds
FROM (SELECT topic, "partition", "offset", ts,
             max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM topic_messages))
WHERE epoch_us(prior_max) - epoch_us(ts) > 3600000000
"""
