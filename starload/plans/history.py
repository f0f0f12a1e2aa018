"""Jobs over per-user histories on the topic and in landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.operators import history, quality, responses
from starload.plans.responses import AS_OF_YEAR
from starload.plans.topic import decoded
from starload.session import new_run_dir
from starload.sources.landed import read_responses


def latest_profile_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the topic into a current-profile table (one merge, batch 0) and
    return the table: each user's latest version and message count."""
    table = table or f"{new_run_dir(spark, 'current-profile')}/profiles"
    history.merge_latest(table, decoded(spark, folder), 0)
    return history.read_latest(spark, table)


def profile_history_scd2(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Dated versions of each user's tracked attributes, maintained by
    merging the topic into a history table (one merge, batch 0)."""
    table = table or f"{new_run_dir(spark, 'profile-history')}/history"
    messages = decoded(spark, folder)
    history.merge_history(table, messages, messages, 0)
    return history.read_history(spark, table)


def profile_refetch_changes(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Fields that changed between consecutive fetches of the same person."""
    return history.refetch_changes(responses.flatten_profiles(read_responses(spark, folder), as_of_year))


def user_message_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's messages grouped into sessions split by silences."""
    return history.message_sessions(decoded(spark, folder), gap_seconds)


def publish_latency(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Time from each valid landed response to its user's first message."""
    fields = responses.profile_fields(read_responses(spark, folder), as_of_year)
    valid = (quality.with_reject_reason(fields).filter(F.col("reject_reason").isNull())
             .select("response_id", "user_id", "fetched_at"))
    msgs = decoded(spark, folder).filter(F.col("user_id").isNotNull()).select("user_id", "timestamp")
    return history.first_appearance_after(valid, msgs)
