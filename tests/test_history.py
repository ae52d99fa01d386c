"""Batch journal views against DuckDB statements."""

from __future__ import annotations

import pytest

from seedbed.operators import history
from seedbed.plans import history as jobs
from tests.conftest import assert_same

CASES = [
    (jobs.movement_report, history.MOVEMENT_REPORT_SQL, True),
    (jobs.movement_detail, history.MOVEMENT_DETAIL_SQL, True),
    (jobs.write_off_history, history.WRITE_OFF_HISTORY_SQL, False),
    (jobs.batch_timeline, history.BATCH_TIMELINE_SQL, False),
    (jobs.history_bounds, history.HISTORY_BOUNDS_SQL, False),
    (jobs.dedupe_history, history.DEDUPE_HISTORY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_job_matches_sql(spark, sf001, duck001, job, sql, ordered):
    assert_same(job(spark, sf001), duck001, sql, ordered)


def test_copies_keep_lowest_id_and_nulls_match(spark):
    rows = [(5, 1, None, "defect"), (3, 1, None, "defect"), (9, 1, None, "defect"), (4, 1, 2, "defect"),
            (6, 2, None, "receive")]
    df = spark.createDataFrame(rows, "id bigint, batch_id bigint, inventory_id bigint, action_type string")
    got = sorted((r.id, r.kept_id) for r in history.dedupe_history(df).collect())
    assert got == [(5, 3), (9, 3)]
    kept = sorted(r.id for r in history.history_without_copies(df, history.dedupe_history(df)).collect())
    assert kept == [3, 4, 6]
