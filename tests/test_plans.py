"""Physical plans of the flagship jobs: built-in expressions only, no pair joins."""

from __future__ import annotations

import pytest

from milepost import jobs
from milepost.plans import runs
from milepost.sources import files
from milepost.sources.tables import Tables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["term_awards", "esol_awards", "abe_awards", "ahs_awards", "ahs_prefix_matches"])
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_lookups_are_broadcast(spark):
    plan = _plan(jobs.class_course_versions(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.registration_dates(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<student_id:string,section_id:string,action:string,log_date:string>" in plan
    df = jobs.passed_courses(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "attendance_date" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_allocation_trims_passes_before_the_shuffle(spark):
    assert "WindowGroupLimit" in _plan(jobs.ahs_awards(spark, data_dir("sf0.01")))


def _reads(plan: str, column: str) -> int:
    return sum("FileScan parquet" in line and f"{column}:" in line.split("ReadSchema")[-1] for line in plan.splitlines())


def test_designations_start_from_the_written_spells(spark, tmp_path, monkeypatch):
    plans, write = {}, files.write_keyed

    def noted(session, df, keys, target, mode="overwrite"):
        plans[target.rsplit("/", 1)[-1]] = _plan(df)
        write(session, df, keys, target, mode)

    monkeypatch.setattr(files, "write_keyed", noted)
    runs.award_calculation_run(Tables.from_path(spark, data_dir("sf0.001")), str(tmp_path))
    assert _reads(plans["spells"], "state_term") == 1
    assert _reads(plans["designations"], "state_term") == 0


def test_late_data_reads_enrolled_classes_once_for_each_side(spark):
    assert _reads(_plan(jobs.late_data_award_changes(spark, data_dir("sf0.01"))), "txn_type") == 2


def test_repeated_classes_go_before_the_join_to_registrations(spark):
    plan = jobs.yearly_level_gain_report(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Join Inner, ((student_id"):].splitlines()[1]
    assert "Aggregate" in below


def test_class_outcomes_search_the_tests_once(spark):
    assert _reads(_plan(jobs.class_gain_outcomes(spark, data_dir("sf0.01"))), "test_type") == 2  # for the weaker skill, and for gains
