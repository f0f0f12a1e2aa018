"""Plan shape of the batch jobs: everything stays in the JVM (no Python
UDF), no cartesian or nested-loop join, and scans read only needed columns."""

import pytest

from starload.plans import history, loads, responses, steps, topic, warehouse

JOBS = [
    responses.response_scan, responses.first_result, responses.flatten_profile, responses.validate_profiles,
    responses.check_not_null, responses.check_coordinates, responses.rejects_report,
    responses.missing_field_frequency, responses.reject_reason_daily, responses.reject_rate_by_nationality,
    topic.decode_messages, topic.encode_messages, topic.partition_offset_summary, topic.duplicate_payloads,
    topic.top_message_users, topic.shared_contacts, topic.key_conflicts, topic.key_format_audit,
    topic.hourly_message_volume, topic.contact_email_mismatch, topic.width_violations,
    topic.warehouse_topic_reconcile, topic.approx_distinct_users_daily, topic.approx_age_percentiles,
    topic.approx_frequent_phones, loads.load_user, loads.load_contact, loads.load_register,
    warehouse.rebuild_profiles, warehouse.dangling_references, warehouse.orphan_dimension_rows,
    warehouse.stored_column_profile, warehouse.geo_grid_density, warehouse.email_domain_counts,
    history.user_message_sessions, history.publish_latency, steps.enforce_primary_key_step,
]

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word


def test_decode_reads_only_needed_columns(spark, sf0001):
    plan = topic.top_message_users(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("timestampType" not in s and "key#" not in s for s in scans)
    assert all("topic#" in s and "profiles_created" in s for s in scans)
