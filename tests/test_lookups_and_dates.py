"""Worked cases of terms, course versions, registrations and test forms, on made-up rows."""

from __future__ import annotations

from datetime import date

import pytest

from milepost.operators import assessment, calendar, enrollment
from milepost.plans.award_runs import awards_for_terms
from tests.helpers import rows_of, tuples
from tests.synthetic import Facts

S = "000000001"


def test_versions_count_from_their_first_to_their_last_term(spark):
    versions = [("X1", "old", 20101, 20161), ("X1", "new", 20162, 99999), ("X1", "both", 20161, 20162), ("X1", "open", 20101, None), ("X2", "x", 20101, 99999)]
    courses = spark.createDataFrame(versions, "course_id string, ics string, eff_term int, end_term int")
    terms = [20093, 20101, 20161, 20162, 20171]
    rows = [(i, S, "X1", t) for i, t in enumerate(terms)]
    classes = spark.createDataFrame(rows, "class_isn long, student_id string, course_id string, term int")
    found = enrollment.class_course_versions(classes, courses)
    expected = [(20101, "old"), (20161, "old"), (20161, "both"), (20162, "new"), (20162, "both"), (20171, "new")]
    assert rows_of(found, ["term", "ics"]) == tuples(expected)


def test_last_add_of_a_section_counts(spark):
    first, late, dropped = date(2016, 8, 29), date(2016, 9, 12), date(2016, 10, 1)
    log = [(S, "1", "A", late), (S, "1", "A", first), (S, "1", "A", late), (S, "1", "D", dropped), (S, "2", "A", first), (S, "3", "D", dropped)]
    found = enrollment.registration_dates(spark.createDataFrame(log, "student_id string, section_id string, action string, log_date date"))
    assert rows_of(found) == tuples([(S, "1", late), (S, "2", first)])


def test_form_with_both_letters_counts_for_either_skill(spark):
    tests = [(who, isn, form, 200, date(2016, 9, isn)) for who in ("a", "b", "c") for isn, form in enumerate(["081R", "081L", "LR1", "900"], start=1)]
    casas = spark.createDataFrame(tests, "student_id string, subtest_isn int, form string, score int, test_date date")
    designated = spark.createDataFrame([("a", "R"), ("b", "L")], "student_id string, designation string")
    found = assessment.designated_tests(designated, casas)
    assert rows_of(found, ["student_id", "subtest_isn"]) == tuples([("a", 1), ("a", 3), ("b", 2), ("b", 3)])


def test_reported_terms_are_numbered_without_gaps(spark):
    facts = Facts()
    for term in (20171, 20152, 20171, 20163):
        facts.reported_enrollment(S, term, "13204", "C")
    facts.rows["reported_enrollments"].append((S, "999", "13204", "C"))  # a state code of no term
    tables = facts.tables(spark)
    found = calendar.reported_terms(tables.reported_enrollments, tables.calendar)
    assert rows_of(found, ["term_number", "term", "state_term"]) == tuples([(1, 20152, 315), (2, 20163, 116), (3, 20171, 216)])


# Terms dated by a table of sessions


def sessions_of(spark, rows):
    return spark.createDataFrame(rows, "session_key string, begin_date date, end_date date")


def test_dates_of_the_main_session(spark):
    begin, end = date(2016, 8, 1), date(2016, 12, 1)
    rows = [("20171 1", begin, end), ("20171 1 ", begin, end), ("20171 2", end, end), ("20172 1", end, None)]
    dated = Facts().tables(spark).with_session_dates(sessions_of(spark, rows)).calendar
    found = calendar.term_bounds(dated).where("term BETWEEN 20171 AND 20173")
    assert rows_of(found) == tuples([(20171, begin, end, end), (20172, end, None, None), (20173, None, None, None)])


def test_session_with_two_begin_dates_fails(spark):
    rows = [("20171 1", date(2016, 8, d), None) for d in (1, 2)]
    with pytest.raises(Exception, match="session has more than one begin_date: 20171 1"):
        Facts().tables(spark).with_session_dates(sessions_of(spark, rows)).calendar.collect()


def test_awards_follow_the_dates_of_sessions(spark):
    facts = Facts().enroll(S, "MTH0120", 20171, "1", "20160829")
    tables = facts.test(S, "TABE", "9M", "MA", "3.0", "20160801").test(S, "TABE", "9M", "MA", "6.2", "20170120").tables(spark)
    later = sessions_of(spark, [("20171 1", date(2016, 8, 29), None), ("20172 1", date(2017, 1, 30), None)])
    assert awards_for_terms(tables, 20171, 20171).count() == 0  # the next term begins on 9 January
    assert awards_for_terms(tables.with_session_dates(later), 20171, 20171).count() == 2
