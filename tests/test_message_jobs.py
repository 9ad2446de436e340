"""Message jobs compared with their DuckDB statements at two scales and on odd data."""

from __future__ import annotations

import pytest

from strata.jobs import messages as M
from tests.compare import assert_same_rows

CASES = [
    ("event_time_partitions", M.event_time_partitions, M.EVENT_TIME_PARTITIONS_SQL),
    ("ingest_time_partitions", M.ingest_time_partitions, M.INGEST_TIME_PARTITIONS_SQL),
    ("audit_timestamp", M.audit_timestamp, M.AUDIT_TIMESTAMP_SQL),
    ("trim_columns", M.trim_columns, M.TRIM_COLUMNS_SQL),
    ("drop_null_keys", M.drop_null_keys, M.DROP_NULL_KEYS_SQL),
    ("standardize_codes", M.standardize_codes, M.STANDARDIZE_CODES_SQL),
    ("dedupe_redelivered", M.dedupe_redelivered, M.DEDUPE_REDELIVERED_SQL),
    ("partitions_touched_by_batch", M.partitions_touched_by_batch, M.PARTITIONS_TOUCHED_BY_BATCH_SQL),
    ("late_arrival_profile", M.late_arrival_profile, M.LATE_ARRIVAL_PROFILE_SQL),
    ("last_state", M.last_state, M.LAST_STATE_SQL),
    ("last_state_as_of", M.last_state_as_of, M.LAST_STATE_AS_OF_SQL),
    ("peak_per_key_bucket", M.peak_per_key_bucket, M.PEAK_PER_KEY_BUCKET_SQL),
    ("top_n_per_group", M.top_n_per_group, M.TOP_N_PER_GROUP_SQL),
    ("fastest_vehicles", M.fastest_vehicles, M.FASTEST_VEHICLES_SQL),
    ("fastest_vehicles_by_date_hour", M.fastest_vehicles_by_date_hour, M.FASTEST_VEHICLES_BY_DATE_HOUR_SQL),
    ("sorted_report", M.sorted_report, M.SORTED_REPORT_SQL),
    ("regex_violations", M.regex_violations, M.REGEX_VIOLATIONS_SQL),
    ("injection_findings_summary", M.injection_findings_summary, M.INJECTION_FINDINGS_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_silver_clean_matches_sql(spark, mid_dir):
    df = M.silver_clean(spark, mid_dir)
    cols = [c for c in df.columns if c != "silver_processing_time"]
    assert_same_rows(df, mid_dir, M.SILVER_CLEAN_SQL, cols)
    assert df.select("silver_processing_time").distinct().count() == 1
