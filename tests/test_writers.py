"""Jobs that write tables: results land where asked and read back equal."""

from __future__ import annotations

import os

import pytest

from seedbed.plans import greenhouse, reports, run
from seedbed.sources.sinks import write_table


def test_write_report_as_table(spark, sf001, tmp_path):
    out = str(tmp_path / "scorecard")
    write_table(reports.location_scorecard(spark, sf001), out)
    assert spark.read.parquet(out).count() == reports.location_scorecard(spark, sf001).count()


def test_reconcile_writes_outputs_and_fails_on_warnings(spark, sf001, tmp_path):
    out = str(tmp_path / "reconcile")
    try:
        greenhouse.run_reconcile(spark, sf001, out)
        warned = False
    except greenhouse.ReconcileWarning:
        warned = True
    warnings = spark.read.parquet(os.path.join(out, "warnings")).count()
    assert warned == (warnings > 0)
    assert spark.read.parquet(os.path.join(out, "buckets")).where("quantity <= 0").count() == 0


def total_history(spark, folder):
    return spark.read.parquet(f"{folder}/seedling_history.parquet").count()


def test_command_line_runner(spark, sf001, tmp_path):
    out = str(tmp_path / "cli")
    run.main(["orders.order_summary", sf001, out])
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(AttributeError):
        run.main(["orders.no_such_job", sf001, out])
