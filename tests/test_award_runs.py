"""Awards over several terms and under changed rules: worked cases on made-up data, and the stored tables.

Changed rules are checked against the reference SQL with the same change made in its text.
"""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from milepost import jobs
from milepost.config import ALTERNATIVE_RULES
from milepost.plans import reports
from milepost.plans.award_runs import awards_for_terms
from milepost.sources.tables import Tables
from milepost.sql import award_rules_clause, reference_sql
from tests.conftest import data_dir
from tests.helpers import rows_of
from tests.synthetic import Facts
from tests.test_reference_sql import _duck

S, T = "000000001", 20171
AWARDS = ["student_id", "cip_code", "letter", "completion_date", "program"]


# Ranges of terms


def test_next_ladder_letter_in_a_later_term(spark):
    facts = Facts()
    passes = [("ENG1101", 20163, "20160701"), ("ENG1101", 20171, "20161201"), ("ENG1101", 20172, "20170401"), ("LIT1201", 20172, "20170402")]
    for section, (course, term, day) in enumerate(passes):
        facts.enroll(S, course, term, str(section), "20160601", grade="A", grade_date=day)
    facts.reported_award(S, 20171, "1532010202", "C")  # held from the next term on
    found = awards_for_terms(facts.tables(spark), 20163, 20172).select("term", "letter").collect()
    assert sorted(map(tuple, found)) == [(20163, "A"), (20171, "B")]


def test_level_letter_goes_to_the_first_term_only(spark):
    facts = Facts()
    facts.enroll(S, "MTH0120", 20171, "1", "20160829").enroll(S, "MTH0120", 20172, "2", "20170109")
    for score, day in [("3.0", "20160801"), ("6.2", "20161101"), ("6.2", "20170401")]:
        facts.test(S, "TABE", "9M", "MA", score, day)
    tables = facts.tables(spark)
    alone = {r["letter"] for r in awards_for_terms(tables, 20172, 20172).collect()}
    assert alone == {"B", "C"}
    both = awards_for_terms(tables, 20171, 20172).select("term", "letter").collect()
    assert sorted(map(tuple, both)) == [(20171, "B"), (20171, "C")]


def test_completed_course_earns_its_letter_in_each_term(spark):
    facts = Facts()
    for term, day in [(20171, "20161201"), (20172, "20170401")]:
        facts.enroll(S, "APR2001", term, str(term), "20160829", grade="A", grade_date=day)
    found = awards_for_terms(facts.tables(spark), 20171, 20172).where(F.col("letter") == "A")
    assert sorted(r["term"] for r in found.collect()) == [20171, 20172]


def test_one_plan_reads_each_table_a_few_times(spark):
    df = jobs.awards_for_terms(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    reads = {t: len(re.findall(rf"/{t}\.parquet", plan)) for t in ("classes", "class_log", "assessments", "reported_enrollments")}
    assert reads["classes"] <= 4 and reads["class_log"] <= 2 and reads["assessments"] <= 2 and reads["reported_enrollments"] <= 1


# Changed rules


def changes(facts, spark, scenario):
    found = reports.policy_changes(facts.tables(spark), T, {scenario: ALTERNATIVE_RULES[scenario]})
    return sorted((r["letter"], r["change"], r["completion_date"]) for r in found.collect())


def test_pretest_on_the_edge_of_its_band(spark):
    facts = Facts().enroll(S, "MTH0120", T, "1", "20160829")
    facts.test(S, "TABE", "9M", "MA", "2.0", "20160801").test(S, "TABE", "9M", "MA", "4.0", "20161115")
    assert changes(facts, spark, "inclusive_bands") == [("B", "gained", date(2016, 11, 15))]
    assert changes(facts, spark, "esol_lookback") == []


def test_esol_pretest_twelve_months_back(spark):
    facts = Facts().enroll(S, "ESL0300", T, "1", "20160829")
    facts.test(S, "CASA", "081R", "RD", 195, "20150910").test(S, "CASA", "081R", "RD", 205, "20161101")
    assert changes(facts, spark, "esol_lookback") == [("C", "gained", date(2016, 11, 1))]


def test_letter_reported_under_another_code(spark):
    facts = Facts().enroll(S, "APR2001", T, "1", "20160829", grade="A", grade_date="20161201")
    facts.reported_award(S, 20162, "1532010200", "A")
    assert ("A", "gained", date(2016, 12, 1)) in changes(facts, spark, "completion_cip")


def test_esol_spell_that_reaches_back_over_an_old_year(spark):
    # Reported in every year since 2014. By the rule in force a report two years old ends the spell, so the letter
    # of last year no longer counts as held; by the other rule the spell is unbroken.
    facts = Facts().enroll(S, "ESL0300", T, "1", "20160829").enroll(S, "ESL0300", 20152, "2", "20150112")
    facts.reported_enrollment(S, 20152, "13204", "D").reported_enrollment(S, 20161, "13204", "D")
    facts.reported_award(S, 20161, "1532010300", "C")
    for score, day in [(195, "20150105"), (195, "20160801"), (205, "20161101")]:
        facts.test(S, "CASA", "081R", "RD", score, day)
    assert changes(facts, spark, "esol_spell") == [("C", "lost", date(2016, 11, 1))]


def changed_sql(scenario: str) -> str:
    """The reference rules with one rule changed in their text."""
    sql = award_rules_clause()
    if scenario == "esol_lookback":
        return sql.replace("INTERVAL 11 MONTH", "INTERVAL 12 MONTH")
    if scenario == "inclusive_bands":
        return sql.replace("t.score > b.lo AND t.score < b.hi", "t.score >= b.lo AND t.score <= b.hi")
    if scenario == "completion_cip":
        held = "SELECT DISTINCT student_id, cip_code, upper(trim(letter)) AS letter FROM rawd WHERE term < 20171"
        sql = re.sub(r"SELECT DISTINCT student_id, upper\(trim\(letter\)\) AS letter FROM rawd WHERE term < 20171", held, sql)
        return sql.replace("FROM comp_held h WHERE", "FROM comp_held h WHERE h.cip_code = k.cip_code AND")
    abe = sql[sql.index("abe_lag AS (") : sql.index("esol_sdate AS (")]
    start, end = sql.index("esol_spell AS ("), sql.index("abe_lag AS (")
    return sql[:start] + abe.replace("abe_", "esol_") + sql[end:]


@pytest.mark.parametrize("scenario", sorted(ALTERNATIVE_RULES))
def test_changed_rules_match_the_changed_sql(spark, scenario):
    con, select = _duck(data_dir("sf0.01")), reference_sql("term_awards").removeprefix(award_rules_clause())
    columns = ", ".join(AWARDS)
    before, after = (set(con.sql(f"SELECT {columns} FROM ({rules}{select})").fetchall()) for rules in (award_rules_clause(), changed_sql(scenario)))
    tables = Tables.from_path(spark, data_dir("sf0.01"))
    found = reports.policy_changes(tables, T, {scenario: ALTERNATIVE_RULES[scenario]}).select(*AWARDS, "change").collect()
    assert {tuple(r) for r in found} == {(*a, "gained") for a in after - before} | {(*a, "lost") for a in before - after}
    assert len(found) == len(before ^ after)


def test_all_alternatives_in_one_plan(spark):
    tables = Tables.from_path(spark, data_dir("sf0.01"))
    together = reports.policy_changes(tables, T, ALTERNATIVE_RULES)
    alone = [reports.policy_changes(tables, T, {n: r}) for n, r in ALTERNATIVE_RULES.items()]
    assert rows_of(together) == sum((rows_of(a) for a in alone), start=rows_of(together.limit(0)))


# Reports on a term's classes and awards


def test_outcomes_of_classes(spark):
    facts = Facts()
    cases = {  # pretest, post-test, letter held
        "no_pretest": (None, "6.2", None), "no_posttest": ("3.0", None, None), "no_gain": ("3.0", "3.5", None),
        "held": ("3.0", "4.0", "B"), "awarded": ("3.0", "6.2", "B"),
    }
    for i, (pretest, posttest, letter) in enumerate(cases.values()):
        student = f"00000001{i}"
        facts.enroll(student, "MTH0120", T, "1", "20160829").enroll(student, "MTH0120", 20162, "2", "20160111")
        facts.reported_enrollment(student, 20162, "13201", "2")
        if pretest:
            facts.test(student, "TABE", "9M", "MA", pretest, "20160801")
        if posttest:
            facts.test(student, "TABE", "9M", "MA", posttest, "20161115")
        if letter:
            facts.reported_award(student, 20162, "1532010200", letter)
    facts.enroll("000000020", "ESL0300", T, "1", "20160829")  # never tested, so without a designated skill
    found = {r["student_id"]: (r["outcome"], r["awards"]) for r in reports.class_gain_outcomes(facts.tables(spark), T).collect()}
    assert found == {f"00000001{i}": (o, int(o == "awarded")) for i, o in enumerate(cases)} | {"000000020": ("no_pretest", 0)}


def test_letter_of_an_earlier_class_counts_as_held(spark):
    facts = Facts().enroll(S, "MTH0120", T, "1", "20160829").enroll(S, "MTH0120", T, "2", "20161101")
    for score, day in [("3.0", "20160801"), ("4.0", "20161001"), ("4.1", "20161201")]:
        facts.test(S, "TABE", "9M", "MA", score, day)
    found = reports.class_gain_outcomes(facts.tables(spark), T).select("position", "outcome", "awards").collect()
    assert sorted(map(tuple, found)) == [(1, "awarded", 1), (2, "held", 0)]


def test_reconciliation_statuses(spark):
    facts = Facts()
    for i in range(3):  # three computed awards: reported on time (and again later), late, and not at all
        facts.enroll(f"00000003{i}", "ENG1101", T, "1", "20160829", grade="A", grade_date="20161201")
    facts.reported_award("000000030", T, "1532010202", "a ").reported_award("000000030", T, "1532010202", "A")
    facts.reported_award("000000030", 20172, "1532010202", "A").reported_award("000000031", 20172, "1532010202", "A")
    facts.reported_award("000000033", T, "1532010300", "B").reported_award("000000034", 20172, "1532010300", "B")
    facts.reported_award("000000035", T, "1532010300", "Z").reported_award("000000036", T, "9999999999", "A")
    found = reports.report_reconciliation(facts.tables(spark), T).select("student_id", "status", "reported_term").collect()
    assert sorted(map(tuple, found)) == [
        ("000000030", "on_time", T), ("000000031", "late", 20172), ("000000032", "unreported", None), ("000000033", "not_computed", T)
    ]


def test_awards_after_late_data(spark):
    facts = Facts().enroll(S, "MTH0120", T, "1", "20160829")  # the last test in the window lowers the score later on
    facts.test(S, "TABE", "9M", "MA", "3.0", "20160801").test(S, "TABE", "9M", "MA", "4.0", "20161101")
    facts.test(S, "TABE", "9M", "MA", "3.5", "20170105")
    facts.enroll("000000002", "ENG1101", T, "1", "20160829", grade="A", grade_date="20170301")
    facts.enroll("000000003", "ENG1101", T, "1", "20160829", grade="A", grade_date="20161201")
    found = lambda day=None: sorted(
        (r["student_id"][-1], r["letter"], r["change"]) for r in reports.late_data_changes(facts.tables(spark), T, day).collect()
    )
    assert found() == [("2", "A", "gained")]
    assert found(date(2017, 1, 1)) == [("1", "B", "lost"), ("2", "A", "gained")]
    assert found(date(2018, 1, 1)) == []


def test_yearly_gains_count_each_student_once(spark):
    facts = Facts()
    for i, posttest in enumerate(["4.0", "3.5", None]):
        student = f"00000004{i}"
        facts.enroll(student, "MTH0120", T, "1", "20160829").enroll(student, "MTH0140", 20172, "2", "20170110")
        facts.test(student, "TABE", "9M", "MA", "3.0", "20160801")
        if posttest:
            facts.test(student, "TABE", "9M", "MA", posttest, "20161115")
    row = reports.yearly_level_gains(facts.tables(spark), 2016).collect()
    assert [tuple(r) for r in row] == [("ABE", "MA", 1, 3, 3, 2, 1, 1 / 3)]


def test_eligibility_gives_the_first_reason(spark):
    facts = Facts()
    cases = [
        ("MTH0120", {}, ("considered", "not_passed")),
        ("MTH0120", {"txn": "D", "grade": "A"}, ("not_added", "no_letter")),
        ("ENG1101", {"grade": "A"}, (None, "no_grade_date")),
        ("ENG1101", {"grade": "A", "grade_date": "20161201"}, (None, "considered")),
        ("NONE999", {"grade": "A", "grade_date": "20161201"}, ("no_version", "no_letter")),
        ("MTH0120", {"section": "unlogged"}, ("no_registration", "not_passed")),
    ]
    for i, (course, more, _) in enumerate(cases):
        facts.enroll(S, course, T, more.pop("section", str(i)), "20160829", **more)
    facts.rows["class_log"].pop()
    found = reports.class_award_eligibility(facts.tables(spark), T).orderBy("class_isn").collect()
    for (_, _, (gain, passed)), row in zip(cases, found, strict=True):
        assert gain in (None, row["gain_status"]) and row["pass_status"] == passed
