"""Bad and unusual input: it must fail the job or be reported, whatever a job reads of it.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import shutil
from datetime import date

import pytest

from milepost import jobs
from milepost.functions.widths import cp1252_storable
from milepost.plans.awards import TermRun
from milepost.plans.reports import award_counts, class_gain_outcomes, student_award_ledger
from milepost.sources.files import read_award_feed
from tests.synthetic import Facts

S = "000000001"
T = 20171


def _drop_with_bad_date(facts: Facts) -> None:
    facts.rows["class_log"].append((S, "22222", "D", "20160231"))


@pytest.mark.parametrize(
    "spoil",
    [
        _drop_with_bad_date,
        lambda f: f.enroll(S, "XXX0001", 20152, "33333", "20150901", grade="A", grade_date="20160231"),
        lambda f: f.test(S, "OTHER", "1", None, "5.0", "20160231"),
    ],
    ids=["drop action", "class outside the programs", "other test type"],
)
def test_bad_date_fails_the_run(spark, spoil):
    facts = Facts().enroll(S, "MTH0120", T, "11111", "20160829")
    spoil(facts)
    with pytest.raises(Exception, match="20160231"):
        TermRun(facts.tables(spark), T).awards().collect()


def test_last_character_counts_for_the_code_page(spark):
    rows = [("plain",), ("\x85",), ("a\x85",), ("a\u2028",), ("a\n",), ("€",)]
    df = spark.createDataFrame(rows, "v string")
    assert [r[0] for r in df.select(cp1252_storable(df["v"])).collect()] == [True, False, False, False, True, True]


def test_malformed_feed_line_fails_a_count(spark, tmp_path):
    (tmp_path / "feed.csv").write_text('student_id,type,letter,term\r\n"1","ABE","A","20171"\r\n"2","ABE","A"\r\n')
    with pytest.raises(Exception):
        read_award_feed(spark, str(tmp_path / "feed.csv")).groupBy().count().collect()


def test_class_without_subject_keeps_its_window_and_matches_no_test(spark):
    facts = Facts().enroll(S, "MTH0120", T, "11111", "20160829")
    facts.test(S, "TABE", "9M", None, "3.0", "20160801").test(S, "TABE", "9M", None, "6.2", "20161115")
    tables = facts.tables(spark)
    subjects = [("MTH0120", None, "2"), ("MTH0120", "MA", "2")]
    tables._raw["course_subjects"] = spark.createDataFrame(subjects, "course_id string, subject string, level_code string")
    run = TermRun(tables, T)
    assert run.abe_windows().count() == 2 and run.abe_qualified().count() == 0
    assert [r["outcome"] for r in class_gain_outcomes(tables, T).collect()] == ["no_pretest"] * 2


def _log(spark, folder, rows, mode="overwrite"):
    columns = "student_id string, section_id string, action string, log_date string"
    spark.createDataFrame(rows, columns).coalesce(1).write.mode(mode).parquet(f"{folder}/class_log.parquet")


def test_stream_follows_a_rewritten_log(spark, tmp_path):
    source = str(tmp_path)
    dates = lambda: {(r[0], r[1]): r[2] for r in jobs.registration_dates_streaming(spark, source).collect()}
    _log(spark, source, [(S, "11111", "D", "20160801")])
    assert dates() == {}
    _log(spark, source, [(S, "11111", "A", "20160801")], "append")
    assert dates() == {(S, "11111"): date(2016, 8, 1)}
    _log(spark, source, [(S, "11111", "A", "20160701"), ("000000002", "11111", "A", "20160702")])
    new = {(S, "11111"): date(2016, 7, 1), ("000000002", "11111"): date(2016, 7, 2)}
    assert dates() == new
    assert dates() == new


def test_stream_follows_a_single_file_that_is_replaced(spark, tmp_path):
    for day in ("20160801", "20160701"):
        _log(spark, tmp_path / day, [(S, "11111", "A", day)])
        part = next(p for p in os.listdir(tmp_path / day / "class_log.parquet") if p.startswith("part-"))
        shutil.copyfile(tmp_path / day / "class_log.parquet" / part, tmp_path / "class_log.parquet")
        found = jobs.registration_dates_streaming(spark, str(tmp_path)).collect()
        assert [r["registration_date"].strftime("%Y%m%d") for r in found] == [day]


def test_ledger_and_counts(spark):
    """A gain in term 20171, one letter held in the spell and one from a program left long ago."""
    facts = Facts().enroll(S, "MTH0120", T, "11111", "20160829")
    facts.test(S, "TABE", "9M", "MA", "3.0", "20160801").test(S, "TABE", "9M", "MA", "6.2", "20161115")
    facts.reported_award(S, 20152, "1533010200", " a ").reported_award(S, 20152, "1532010200", "Z")
    facts.reported_award(S, 20152, "1532010300", "B")
    run = TermRun(facts.tables(spark), T)
    awards = run.awards()
    ledger = student_award_ledger(run).collect()
    old = {(r["cip_code"], r["letter"], r["rule"], r["term"], r["completion_date"]) for r in ledger if r["status"] == "reported"}
    assert old == {("1533010200", "A", "L9", 20152, None), ("1532010300", "B", None, 20152, None)}
    new = {(r["letter"], r["rule"], r["term"]) for r in ledger if r["status"] == "new"}
    assert new and new == {(r["letter"], r["program"], r["term"]) for r in awards.collect()}
    twice = award_counts(awards.union(awards)).collect()
    assert {(r["letter"], r["awards"], r["students"]) for r in twice} == {(x[0], 2, 1) for x in new}


def test_empty_range_of_terms_is_named(spark):
    from milepost.plans.award_runs import awards_for_terms

    with pytest.raises(ValueError, match="20172..20171"):
        awards_for_terms(Facts().tables(spark), 20172, 20171)
