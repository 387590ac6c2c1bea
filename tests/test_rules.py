"""Worked cases of the award rules, on small made-up data sets.

Term 20171 has reporting year 2016 and the next term begins 2017-01-09.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from milepost.operators import spells
from milepost.plans.awards import TermRun
from tests.synthetic import Facts

S = "000000001"
T = 20171


def _awards(df):
    return sorted((r["letter"], r["completion_date"]) for r in df.collect())


# Spell starts


@pytest.mark.parametrize(
    "history, abe, esol",
    [
        ([], 20171, 20171),
        ([(20162, 2015), (20161, 2015)], 20161, 20161),
        ([(20152, 2014)], 20171, 20171),
        ([(20161, 2015), (20151, 2014)], 20151, 20171),
        ([(20161, 2015), (20141, 2013)], 20161, 20171),
        ([(20163, 2016), (20152, 2014)], 20163, 20171),
    ],
)
def test_spell_starts(spark, history, abe, esol):
    rows = [(S, t, y) for t, y in history] or [(S, None, None)]
    hist = spark.createDataFrame(rows, "student_id string, term int, reporting_year int")
    assert spells.spell_starts_gap(hist, T, 2016).collect()[0]["start_term"] == abe
    assert spells.spell_starts_recent(hist, T, 2016).collect()[0]["start_term"] == esol


# ABE level gains: an MA class at level code 2 (band 2.0 to 3.9).


def _abe(spark, pretest=("3.0", "20160801"), posttest=("6.2", "20161115"), extra=(), setup=None,
         subject="MA", course="MTH0120"):
    facts = Facts().enroll(S, course, T, "11111", "20160829")
    form = "9M"
    if pretest:
        facts.test(S, "TABE", form, subject, pretest[0], pretest[1])
    if posttest:
        facts.test(S, "TABE", form, subject, posttest[0], posttest[1])
    for score, day in extra:
        facts.test(S, "TABE", form, subject, score, day)
    if setup:
        setup(facts)
    return _awards(TermRun(facts.tables(spark), T).awards("ABE"))


def test_abe_base_case(spark):
    assert _abe(spark) == [("B", date(2016, 11, 15)), ("C", date(2016, 11, 15))]


@pytest.mark.parametrize(
    "posttest, letters",
    [("3.9", []), ("5.9", ["B"]), ("6.2", ["B", "C"])],
)
def test_abe_posttest_bounds(spark, posttest, letters):
    assert [a[0] for a in _abe(spark, posttest=(posttest, "20161115"))] == letters


@pytest.mark.parametrize("pretest", ["2.0", "3.9"])
def test_abe_pretest_on_band_edge_fails(spark, pretest):
    assert _abe(spark, pretest=(pretest, "20160801")) == []


@pytest.mark.parametrize("day, letters", [("20150829", ["B", "C"]), ("20150828", [])])
def test_abe_pretest_lookback(spark, day, letters):
    assert [a[0] for a in _abe(spark, pretest=("3.0", day))] == letters


def test_abe_last_test_counts_not_best(spark):
    assert _abe(spark, extra=[("3.5", "20161201")]) == []


@pytest.mark.parametrize("day, letters", [("20170109", ["B", "C"]), ("20170110", [])])
def test_abe_window_ends_at_next_term(spark, day, letters):
    assert [a[0] for a in _abe(spark, posttest=("6.2", day))] == letters


def test_abe_held_letter_in_spell(spark):
    def setup(f):
        f.reported_enrollment(S, 20162, "13201", "2").reported_award(S, 20162, "1532010200", "B")

    assert [a[0] for a in _abe(spark, setup=setup)] == ["C"]


def test_abe_held_letter_before_spell(spark):
    def setup(f):
        f.reported_enrollment(S, 20152, "13201", "2").reported_award(S, 20152, "1532010200", "B")

    assert [a[0] for a in _abe(spark, setup=setup)] == ["B", "C"]


def test_abe_language_letters(spark):
    got = _abe(spark, posttest=("9.0", "20161115"), subject="LA", course="LNG0120")
    assert [a[0] for a in got] == ["K", "M", "N"]


def test_abe_second_class_ends_first_window(spark):
    def setup(f):
        f.enroll(S, "MTH0140", T, "22222", "20161001")

    assert _abe(spark, setup=setup) == []


def test_letter_of_two_classes_goes_to_the_first(spark):
    def setup(f):
        f.enroll(S, "MTH0120", T, "22222", "20161001")

    first = _abe(spark, setup=setup, extra=[("6.2", "20160915")])
    assert first == [("B", date(2016, 9, 15)), ("C", date(2016, 9, 15))]
    # without the first class's post-test, the second class earns both
    assert _abe(spark, setup=setup) == [("B", date(2016, 11, 15)), ("C", date(2016, 11, 15))]


# ESOL designation


def _esol_designation(spark, reading, listening, history_term=None):
    facts = Facts().enroll(S, "ESL0300", T, "33333", "20160829")
    if reading is not None:
        facts.test(S, "CASA", "081R", "RD", reading, "20160801")
    if listening is not None:
        facts.test(S, "CASA", "081L", "LS", listening, "20160802")
    if history_term:
        facts.enroll(S, "ESL0300", history_term, "44444", "20160111")
        facts.reported_enrollment(S, history_term, "13204", "D")
    rows = TermRun(facts.tables(spark), T).designations.collect()
    return rows[0]["designation"] if rows else None


@pytest.mark.parametrize(
    "reading, listening, history, expected",
    [
        (200, 190, None, "L"),
        (190, 190, None, "R"),
        (200, None, None, "R"),
        (None, 190, None, "L"),
    ],
)
def test_esol_designation(spark, reading, listening, history, expected):
    assert _esol_designation(spark, reading, listening, history) == expected


def test_esol_designation_forced_for_older_spell(spark):
    facts = Facts().enroll(S, "ESL0300", T, "33333", "20160829")
    facts.enroll(S, "ESL0300", 20162, "44444", "20160111").reported_enrollment(S, 20162, "13204", "D")
    facts.test(S, "CASA", "081R", "RD", 200, "20160105").test(S, "CASA", "081L", "LS", 190, "20160106")
    run = TermRun(facts.tables(spark), T)
    assert run.esol_spells.collect()[0]["start_term"] == 20162
    assert run.designations.collect()[0]["designation"] == "R"


def test_esol_no_baseline_no_designation(spark):
    facts = Facts().enroll(S, "ESL0300", T, "33333", "20160829")
    facts.test(S, "CASA", "081R", "RD", 200, "20160901")
    assert TermRun(facts.tables(spark), T).designations.count() == 0


# ESOL post-test window start


def _esol_window_case():
    facts = Facts().enroll(S, "ESL0200", 20162, "55555", "20160111")
    facts.reported_enrollment(S, 20162, "13204", "C")
    facts.enroll(S, "ESL0200", T, "66666", "20160829")
    facts.test(S, "CASA", "081R", "RD", 185, "20160105").test(S, "CASA", "082R", "RD", 195, "20160501")
    return facts


def test_esol_history_position_window(spark):
    run = TermRun(_esol_window_case().tables(spark), T)
    assert _awards(run.awards("ESOL")) == [("B", date(2016, 5, 1))]


def test_esol_own_window(spark):
    run = TermRun(_esol_window_case().tables(spark), T)
    assert _awards(run.awards("ESOL", window_start="own")) == []


# Course-based awards


def test_ahs_ordered_allocation(spark):
    facts = Facts()
    for course, day, section in [("ENG1101", "20161201", "1"), ("LIT1201", "20161202", "2"),
                                 ("ENG1102", "20161203", "3")]:
        facts.enroll(S, course, T, section, "20160829", grade="A", grade_date=day)
    facts.reported_award(S, 20162, "1532010202", "A")
    got = _awards(TermRun(facts.tables(spark), T).awards("AHS"))
    assert got == [("B", date(2016, 12, 1)), ("C", date(2016, 12, 2))]


def test_ahs_dropped_class_with_pass_counts(spark):
    facts = Facts().enroll(S, "ENG1101", T, "1", "20160829", txn="D", grade="a ", grade_date="20161201")
    assert [a[0] for a in _awards(TermRun(facts.tables(spark), T).awards("AHS"))] == ["A"]


def test_completion_blocked_by_letter_under_any_code(spark):
    facts = Facts().enroll(S, "APR2001", T, "1", "20160829", grade="A", grade_date="20161201")
    facts.reported_award(S, 20162, "1532010200", "A")
    assert TermRun(facts.tables(spark), T).awards("L9").count() == 0


@pytest.mark.parametrize("second_date, expected", [("20161215", 2), ("20161201", 1)])
def test_completion_grade_dates(spark, second_date, expected):
    facts = Facts().enroll(S, "APR2001", T, "1", "20160829", grade="A", grade_date="20161201")
    facts.enroll(S, "APR2001", T, "2", "20160829", grade="S", grade_date=second_date)
    awards = TermRun(facts.tables(spark), T).awards("L9")
    assert awards.where(F.col("letter") == "A").count() == expected


def test_failing_grade_earns_nothing(spark):
    facts = Facts().enroll(S, "APR2001", T, "1", "20160829", grade="F", grade_date="20161201")
    assert TermRun(facts.tables(spark), T).awards().count() == 0


def test_pass_without_grade_date_fails(spark):
    facts = Facts().enroll(S, "APR2001", T, "1", "20160829", grade="A", grade_date=None)
    with pytest.raises(Exception, match="without grade date"):
        TermRun(facts.tables(spark), T).awards().collect()


def test_missing_term_fails(spark):
    with pytest.raises(ValueError, match="30001"):
        TermRun(Facts().tables(spark), 30001).awards()


def test_invalid_test_date_fails_naming_it(spark):
    facts = Facts().enroll(S, "MTH0120", T, "1", "20160829")
    facts.test(S, "TABE", "9M", "MA", "3.0", "20160231")
    with pytest.raises(Exception, match="20160231"):
        TermRun(facts.tables(spark), T).awards("ABE").collect()


def test_abe_level_outside_range_fails(spark):
    facts = Facts().enroll(S, "MTH0150", T, "1", "20160829")
    raw_subjects = spark.createDataFrame(
        [("MTH0150", "MA", "7")], "course_id string, subject string, level_code string"
    )
    tables = facts.tables(spark)
    tables._raw["course_subjects"] = raw_subjects
    tables._raw["courses"] = spark.createDataFrame(
        [("MTH0150", "13201", "20081", "")], "course_id string, ics string, eff_term string, end_term string"
    )
    with pytest.raises(Exception, match="outside 1..4"):
        TermRun(tables, T).abe_enrollments.collect()
