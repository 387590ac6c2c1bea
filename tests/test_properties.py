"""Laws of the award rules: a student's awards depend only on that student's rows.

Reordering rows, changing partitioning or adding another student must not
change anyone's awards, and no ESOL, ABE or AHS letter is awarded twice or
while it is already held.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from milepost.plans.awards import TermRun
from milepost.sources.schemas import FACT_TABLES, LOOKUP_TABLES
from milepost.sources.tables import Tables, read_table
from tests.conftest import data_dir
from tests.helpers import rows_of
from tests.synthetic import Facts


@pytest.fixture(scope="module")
def raw(spark):
    folder = data_dir("sf0.01")
    return {name: read_table(spark, folder, name) for name in LOOKUP_TABLES + FACT_TABLES}


@pytest.fixture(scope="module")
def baseline(spark, raw):
    return rows_of(TermRun(Tables(spark, dict(raw))).awards())


def test_row_order_and_partitioning_do_not_matter(spark, raw, baseline):
    shuffled = dict(raw)
    for name in FACT_TABLES:
        shuffled[name] = raw[name].repartition(5).orderBy(F.rand(seed=11))
    assert rows_of(TermRun(Tables(spark, shuffled)).awards()) == baseline


def test_another_student_changes_nothing_for_others(spark, raw, baseline):
    # A made-up student with an ESOL class, tests and a course pass in term 20171.
    extra = Facts()
    extra.enroll("999999999", "ESL0300", 20171, "77777", "20160829")
    extra.enroll("999999999", "APR2001", 20171, "77778", "20160829", grade="A", grade_date="20161201")
    extra.test("999999999", "CASA", "081R", "RD", 205, "20160801")
    extra.test("999999999", "CASA", "081R", "RD", 230, "20161101")
    more = dict(raw)
    for name, rows in extra.rows.items():
        if rows:
            more[name] = raw[name].unionByName(spark.createDataFrame(rows, raw[name].schema))
    got = TermRun(Tables(spark, more)).awards()
    others = rows_of(got.where(F.col("student_id") != "999999999"))
    assert others == baseline
    assert got.where(F.col("student_id") == "999999999").count() > 0


def test_no_level_or_ahs_letter_twice_or_held(spark, raw):
    run = TermRun(Tables(spark, dict(raw)))
    awards = run.awards().where(F.col("program").isin("ESOL", "ABE", "AHS"))
    assert awards.groupBy("student_id", "cip_code", "letter").count().where("count > 1").count() == 0
    for program, held in (("ESOL", run.esol_held), ("ABE", run.abe_held), ("AHS", run.ahs_held)):
        mine = awards.where(F.col("program") == program)
        assert mine.join(held, ["student_id", "letter"], "left_semi").count() == 0


def test_at_most_one_ahs_award_per_pass(spark, raw):
    run = TermRun(Tables(spark, dict(raw)))
    ahs = run.awards("AHS")
    per_pass = ahs.groupBy("student_id", "completion_date").count()
    passes = run.ahs_passes.groupBy("student_id", F.col("grade_date").alias("completion_date")).count()
    over = per_pass.join(passes.withColumnRenamed("count", "passes"), ["student_id", "completion_date"])
    assert over.where(F.col("count") > F.col("passes")).count() == 0


def test_classes_are_numbered_in_class_order(spark):
    # One made-up student with many enrollments over several years, plus a second student.
    from datetime import date, timedelta

    from pyspark.sql import Window

    from milepost.operators.gains import CLASS_ORDER, number_in_class_order

    rows = []
    for i in range(400):
        day = date(2012, 1, 1) + timedelta(days=(i * 7) % 1500)
        rows.append(("000000001", f"C{i % 9}", 20171, f"{i:05d}", day, None, "B", 0, None))
    rows.append(("000000002", "C1", 20171, "00001", date(2016, 8, 29), None, "B", 0, None))
    enr = spark.createDataFrame(
        rows,
        "student_id string, course_id string, term int, section_id string, registration_date date, "
        "attendance_date date, level_code string, level int, grade_date date",
    )
    got = number_in_class_order(enr, ("student_id",))
    order = [F.col(c).asc_nulls_first() for c in CLASS_ORDER + ("term", "attendance_date")]
    w = Window.partitionBy("student_id").orderBy(*order)
    expected = enr.withColumn("position", F.row_number().over(w).cast("int")).withColumn(
        "next_registration", F.lead("registration_date").over(w)
    )
    cols = ["student_id", "section_id", "position", "next_registration"]
    assert rows_of(got, cols) == rows_of(expected, cols)


def test_many_passes_of_one_course_award_like_few(spark):
    # A made-up student passing the same two courses many times in one term.
    facts = Facts()
    for i in range(60):
        facts.enroll("000000001", "ENG1101", 20171, f"{i:05d}", "20160829", grade="A",
                     grade_date=f"201610{(i % 28) + 1:02d}")
    facts.enroll("000000001", "LIT1201", 20171, "99999", "20160829", grade="A", grade_date="20161002")
    got = sorted((r["letter"], str(r["completion_date"])) for r in TermRun(facts.tables(spark)).awards("AHS").collect())
    assert got == [("A", "2016-10-01"), ("B", "2016-10-02"), ("C", "2016-10-02")]


def test_sweeps_match_brute_force(spark):
    # One made-up student with many windows and test days, checked against plain Python.
    import random
    from datetime import date, timedelta
    from decimal import Decimal

    from milepost import config
    from milepost.operators.gains import latest_posttests, pretest_qualified, test_days

    rnd = random.Random(3)
    base = date(2015, 1, 1)
    tests = [("000000001", "MA", base + timedelta(days=rnd.randrange(700)), Decimal(rnd.randrange(1, 89)) / 10)
             for _ in range(300)]
    windows = []
    for i in range(40):
        reg = base + timedelta(days=rnd.randrange(300, 700))
        windows.append(("000000001", "MA", i + 1, "C", "S", "2", rnd.randrange(4), reg, reg,
                        reg + timedelta(days=rnd.randrange(0, 120))))
    tdf = spark.createDataFrame(tests, "student_id string, subject string, test_date date, score decimal(6,2)")
    wdf = spark.createDataFrame(
        windows,
        "student_id string, subject string, position int, course_id string, section_id string, "
        "level_code string, level int, registration_date date, window_start date, window_end date",
    )
    days = test_days(tdf, ("student_id", "subject"), config.ABE_BANDS)
    keys = ("student_id", "subject")

    def band(score):
        for b in config.ABE_BANDS:
            if b.lower < score < b.upper:
                return b.level
        return None

    def months_back(d, m):
        y, mo = divmod(d.year * 12 + d.month - 1 - m, 12)
        import calendar
        return date(y, mo + 1, min(d.day, calendar.monthrange(y, mo + 1)[1]))

    best = {}
    for _, _, d, s in tests:
        best[d] = max(best.get(d, s), s)
    qualified = {w[2] for w in windows
                 if any(band(s) == w[6] and months_back(w[7], 12) <= d <= w[7] for _, _, d, s in tests)}
    got_q = {r["position"] for r in pretest_qualified(wdf, days, keys, 12).collect()}
    assert got_q == qualified
    expected_post = {}
    for w in windows:
        inside = [d for d in best if w[8] <= d <= w[9]]
        if inside:
            last = max(inside)
            expected_post[w[2]] = (last, best[last])
    got_p = {r["position"]: (r["posttest_date"], r["posttest_score"]) for r in latest_posttests(wdf, days, keys).collect()}
    assert got_p == expected_post
