"""Error reports, the checked store and outputs that are replaced safely. All bad rows are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from milepost.plans import input_store, runs
from milepost.plans.award_runs import AwardRuns
from milepost.sources import files
from milepost.sources.slots import Slots
from milepost.streaming import registration
from tests.helpers import rows_of
from tests.synthetic import Facts

S, T = "000000001", 20171


def good() -> Facts:
    facts = Facts().enroll(S, "ENG1101", T, "1", "20160829", grade="A", grade_date="20161201")
    facts.enroll(S, "MTH0120", 20162, "2", "20160111")
    facts.test(S, "TABE", "9M", "MA", "3.0", "20160801").reported_enrollment(S, 20162, "13201", "2")
    return facts.reported_award(S, 20162, "1532010200", "B")


def problems(errors):
    return sorted((r["table_name"], r["column_name"], r["problem"], r["value"], r["fails"]) for r in errors.collect())


def bad_grade_date(f):
    f.enroll(S, "ENG1101", 20081, "3", "20080829", grade="F", grade_date="20080230")


def bad_log_date(f):
    f.rows["class_log"].append((S, "9", "D", "00000000"))


def bad_test_date(f):
    f.test(S, "PERT", None, None, "1", "")


def no_grade_date(f):
    f.enroll(S, "ENG1102", T, "4", "20160829", grade="a ", grade_date=None)


FAILING = {
    bad_grade_date: ("classes", "grade_date", "bad_date", "20080230", True),
    bad_log_date: ("class_log", "log_date", "bad_date", "00000000", True),
    bad_test_date: ("assessments", "test_date", "bad_date", "", True),
    no_grade_date: ("classes", "grade_date", "no_grade_date", None, True),
}


def spoiled() -> Facts:
    facts = good()
    for spoil in FAILING:
        spoil(facts)
    facts.enroll("  ", "ENG1101", T, "5", "20161399").enroll(S, "ENG1101", 19991, "6", "20160829")
    facts.rows["reported_awards"] += [(S, "999", "1532010200", "C", "E")] * 2 + [(None, "999", "1532010200", "C", "E")]
    facts.rows["reported_enrollments"].append((S, "x1", "13201", "2"))
    return facts


def test_refresh_stores_good_rows_and_keeps_the_others(spark, tmp_path):
    store, tables = str(tmp_path), spoiled().tables(spark)
    counts = {(r["table_name"], r["outcome"]): r["row_count"] for r in input_store.refresh(tables, store).collect()}
    assert counts == {
        ("classes", "stored"): 2, ("classes", "bad_date"): 1, ("classes", "no_grade_date"): 1, ("classes", "blank_student"): 1,
        ("classes", "unknown_term"): 1, ("class_log", "stored"): 5, ("class_log", "bad_date"): 1, ("class_log", "blank_student"): 1,
        ("assessments", "stored"): 1, ("assessments", "bad_date"): 1, ("reported_enrollments", "stored"): 1,
        ("reported_enrollments", "unknown_term"): 1, ("reported_awards", "stored"): 1, ("reported_awards", "unknown_term"): 2,
        ("reported_awards", "blank_student"): 1,
    }
    assert input_store.quarantine(tables, store, "assessments").first()["test_date"] == ""
    stored = AwardRuns(input_store.stored_tables(tables, store), [T]).awards()
    assert rows_of(stored) == rows_of(AwardRuns(good().tables(spark), [T]).awards())
    assert sum(rows_of(stored).values()) == 1


def test_failed_refresh_keeps_the_old_store(spark, tmp_path, monkeypatch):
    store, tables = str(tmp_path), good().tables(spark)
    input_store.refresh(tables, store)
    before = rows_of(input_store.stored_tables(tables, store).classes)
    whole = input_store.stored_rows
    monkeypatch.setattr(input_store, "stored_rows", lambda *a: whole(*a).limit(0))
    with pytest.raises(ValueError, match="the last store stays in use"):
        input_store.refresh(tables, store)
    monkeypatch.setattr(input_store, "stored_rows", whole)
    assert rows_of(input_store.stored_tables(tables, store).classes) == before
    for _ in range(2):  # a rerun replaces, and never appends
        input_store.refresh(tables, store)
        assert rows_of(input_store.stored_tables(tables, store).classes) == before


def test_repeated_key_leaves_the_old_table(spark, tmp_path):
    columns, computed = "student_id string, program string", spark.sparkContext.accumulator(0)
    files.write_keyed(spark, spark.createDataFrame([("1", "ESOL")], columns), ["student_id"], f"{tmp_path}/t")
    twice = spark.createDataFrame([("2", "ABE"), ("2", "ESOL")], columns)
    for mode in ("overwrite", "append"):
        with pytest.raises(ValueError, match="duplicate key"):
            files.write_keyed(spark, twice, ["student_id"], f"{tmp_path}/t", mode)
        assert rows_of(spark.read.parquet(f"{tmp_path}/t")) == Counter([("1", "ESOL")])

    @F.udf("string")
    def counted(x):
        computed.add(1)
        return x

    new = spark.createDataFrame([(str(i), "ABE") for i in range(7)], columns).select(counted("student_id").alias("student_id"), "program")
    files.write_keyed(spark, new, ["student_id"], f"{tmp_path}/t")
    assert computed.value == 7


def test_snapshot_of_an_empty_report(spark, tmp_path):
    facts = Facts().enroll(S, "ENG1101", T, "1", "20160829")
    found = runs.term_report_snapshot(facts.tables(spark), f"{tmp_path}/s")
    assert found.count() == 0 and "term_number" in found.columns


# Merging the results of a stream


def add_log(spark, folder, i):
    rows = [(f"{i % 3}", "1", "A", f"201608{i + 1:02d}")]
    spark.createDataFrame(rows, "student_id string, section_id string, action string, log_date string").coalesce(1).write.parquet(f"{folder}/log/{i}")


def run_stream(spark, folder):
    query = registration.start_registration_stream(
        spark, f"{folder}/log/*", f"{folder}/dates", f"{folder}/checkpoint", max_files_per_trigger=1, merge_every=3
    )
    query.awaitTermination()
    found = registration.current_registration_dates(spark, f"{folder}/dates").collect()
    return {r["student_id"]: r["registration_date"].day for r in found}


def test_stream_merges_finished_batches(spark, tmp_path):
    folder = str(tmp_path)
    for i in range(7):
        add_log(spark, folder, i)
    assert run_stream(spark, folder) == {"0": 7, "1": 5, "2": 6}
    merged = Slots(spark, f"{folder}/dates/merged")
    assert merged.version == 5
    newer = [n for n in os.listdir(f"{folder}/dates/after=5") if n.startswith("batch_id")]
    assert newer == ["batch_id=6"]


def test_stop_while_merging_loses_nothing(spark, tmp_path, monkeypatch):
    folder, publish = str(tmp_path), Slots.publish
    for i in range(4):
        add_log(spark, folder, i)

    def stopped(self, version):
        raise OSError("stopped while merging")

    monkeypatch.setattr(Slots, "publish", stopped)
    with pytest.raises(Exception, match="stopped while merging"):
        run_stream(spark, folder)
    monkeypatch.setattr(Slots, "publish", publish)
    assert run_stream(spark, folder) == {"0": 4, "1": 2, "2": 3}
