"""Reports on awards: counts by term, a comparison of window rules, and each student's letters."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost import config
from milepost.config import ABE, APPRENTICESHIP, ESOL, WORKPLACE, AwardRules
from milepost.functions.columns import letter_key
from milepost.operators import allocation, calendar, completion, enrollment
from milepost.operators.rule_sets import RuleSets
from milepost.plans.award_runs import AWARD_COLUMNS, AwardRuns, known_terms
from milepost.plans.awards import TermRun
from milepost.sources.tables import Tables

DATED_AWARD = ("student_id", "cip_code", "letter", "completion_date", "program")
WINDOW_RULES = {"own": "own", "history": "history_position"}


def award_counts(awards: DataFrame) -> DataFrame:
    """Rows and distinct students per term, program and letter."""
    return awards.groupBy("term", "program", "cip_code", "letter").agg(
        F.count("*").alias("awards"), F.count_distinct("student_id").alias("students")
    )


def esol_awards_by_window_rule(tables: Tables, first: int, last: int) -> DataFrame:
    """ESOL awards of each term of a range, once for each rule on where post-test windows start."""
    rules = {name: replace(config.RULES, esol=replace(ESOL, window_start=start)) for name, start in WINDOW_RULES.items()}
    earned = AwardRuns(tables, known_terms(tables, first, last), rules).earned
    return earned.where(F.col("program") == "ESOL").select(*AWARD_COLUMNS, F.col("scenario").alias("window_rule"))


def student_award_ledger(run: TermRun) -> DataFrame:
    """Every letter reported before the run's term and every letter newly earned in it.

    rule says by which rule a reported letter counts as held; it is NULL if none does, for example for a
    letter from before the student's current enrollment spell.
    """
    keys = ["student_id", "cip_code", "letter"]
    reported = (
        run.tables.reported_awards.where(F.col("term") < run.term)
        .select("student_id", "cip_code", letter_key("letter").alias("letter"), "term")
        .where(F.col("letter") != "Z")
        .groupBy(*keys)
        .agg(F.max("term").alias("term"))
    )
    held = reduce(
        DataFrame.unionByName,
        [
            letters.select("student_id", F.lit(rule.cip_code).alias("cip_code"), "letter", F.lit(rule.name).alias("held_by"))
            for letters, rule in ((run.esol_held, ESOL), (run.abe_held, ABE))
        ],
    ).distinct()
    always = {config.CIP_AHS: "AHS", APPRENTICESHIP.cip_code: "L9", WORKPLACE.cip_code: "LE"}
    by_code = reduce(lambda c, x: c.when(F.col("cip_code") == x[0], x[1]), always.items(), F.when(F.lit(False), ""))
    old = reported.join(held, keys, "left").select(
        *keys,
        F.lit("reported").alias("status"),
        F.coalesce("held_by", by_code).alias("rule"),
        "term",
        F.lit(None).cast("date").alias("completion_date"),
    )
    new = run.awards().select(*keys, F.lit("new").alias("status"), F.col("program").alias("rule"), "term", "completion_date")
    return old.unionByName(new)


def policy_changes(tables: Tables, term: int, alternatives: dict[str, AwardRules]) -> DataFrame:
    """Awards of a term that the rules in force and an alternative rule set don't share.

    change is `gained` where only the alternative (scenario) gives an award, and `lost` where only the rules in
    force do. An award whose date moves is lost with the old date and gained with the new one. All rule sets
    run in one plan.
    """
    awards = AwardRuns(tables, [term], {"": config.RULES, **alternatives}).earned
    given = awards.groupBy(*DATED_AWARD).agg(F.collect_set("scenario").alias("by"))
    now = F.array_contains("by", "")
    other = given.select("*", F.explode(F.lit(list(alternatives))).alias("scenario")).where(now != F.expr("array_contains(by, scenario)"))
    change = F.when(now, "lost").otherwise("gained")
    return other.select("scenario", *DATED_AWARD, change.alias("change"))


def late_data_changes(tables: Tables, term: int, cutoff: date | None = None) -> DataFrame:
    """Awards of a term that changed because of grades, registrations or tests dated after the cutoff.

    change is `gained` where only the data of today give an award, and `lost` where only those known on the
    cutoff did. The cutoff is the next term's first day unless another is given.
    """
    cutoff = cutoff or calendar.term_parameters(tables.calendar, term).next_begin_date
    dated = {"classes": "grade_date", "class_log": "log_date", "assessments": "test_date"}
    known = {name: getattr(tables, name).where(F.col(c).isNull() | (F.col(c) <= F.lit(cutoff))) for name, c in dated.items()}
    today, before = (AwardRuns(t, [term]).awards().select(*DATED_AWARD) for t in (tables, tables.with_typed(**known)))
    sides = today.withColumn("today", F.lit(True)).unionByName(before.withColumn("today", F.lit(False)))
    given = sides.groupBy(*DATED_AWARD).agg(F.max("today").alias("now"), F.min("today").alias("always"))
    return given.where("now = always").select(*DATED_AWARD, F.when(F.col("now"), "gained").otherwise("lost").alias("change"))


def yearly_level_gains(tables: Tables, year: int) -> DataFrame:
    """Students tested and advanced in a reporting year, by program, subject and the level they entered at.

    A student's entry level is that of the first class of the year, per subject. Letters held before count as
    gains too. ABE classes without a subject form a group of their own.
    """
    terms = [r["term"] for r in tables.calendar.where(F.col("reporting_year") == year).select("term").orderBy("term").collect()]
    if not terms:
        raise ValueError(f"the term calendar has no terms of reporting year {year}")
    first = F.struct("registration_date", "section_id", "course_id", "level_code")
    reached = {"pretested": F.col("pretest").isNotNull(), "posttested": F.col("posttest").isNotNull(), "gained": F.size("letters") > 0}
    students = AwardRuns(tables, terms).tested_windows.groupBy("program", "subject", "student_id").agg(
        F.min_by("level", first).alias("level"), *[F.max(c).alias(name) for name, c in reached.items()]
    )
    counts = students.groupBy("program", "subject", "level").agg(
        F.count("*").alias("students"), *[F.count_if(name).alias(name) for name in reached]
    )
    return counts.withColumn("gain_rate", F.col("gained") / F.col("students"))


def enrollment_persistence(tables: Tables, gap_years: int = 2) -> DataFrame:
    """Periods of continuous enrollment by program and starting year.

    A period ends before a term whose reporting year is gap_years or more above that of the student's term
    before. returned counts those that are not the student's first, continued those that reach a later year,
    and awarded those with a letter reported during the period.
    """
    reported = tables.reported_enrollments.where(F.col("term").isNotNull()).select("student_id", enrollment.reported_program().alias("program"), "term")
    history = reported.where(F.col("program").isNotNull()).distinct().join(tables.calendar.select("term", "reporting_year"), "term")
    student = Window.partitionBy("student_id", "program").orderBy("term")
    starts = F.coalesce(F.col("reporting_year") - F.lag("reporting_year").over(student) >= gap_years, F.lit(True))
    numbered = history.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(student))
    periods = numbered.groupBy("student_id", "program", "period").agg(
        F.min("term").alias("first_term"), F.max("term").alias("last_term"),
        F.min_by("reporting_year", "term").alias("start_year"), F.max("reporting_year").alias("end_year"),
    )
    program = F.when(F.col("cip_code") == ESOL.cip_code, ESOL.name).when(F.col("cip_code") == ABE.cip_code, ABE.name)
    letters = tables.reported_awards.where(letter_key("letter") != config.NO_AWARD_LETTER).select("student_id", program.alias("program"), "term")
    with_letters = periods.join(letters.distinct(), ["student_id", "program"], "left").groupBy(*periods.columns).agg(
        F.coalesce(F.max(F.col("term").between(F.col("first_term"), F.col("last_term"))), F.lit(False)).alias("awarded")
    )
    return with_letters.groupBy("program", "start_year").agg(
        F.count("*").alias("spells"), F.count_if(F.col("period") > 1).alias("returned"),
        F.count_if(F.col("end_year") > F.col("start_year")).alias("continued"), F.count_if("awarded").alias("awarded"),
    )


def class_award_eligibility(tables: Tables, term: int) -> DataFrame:
    """Whether the award rules consider each class of a term, or the first reason why they pass it over.

    gain_status is about level gains and pass_status about awards for passed courses. All that matters about a
    course is gathered from the lookup tables first, as a list of facts.
    """
    t, at = tables, F.lit(term)
    in_force = t.courses.where(enrollment.in_force(at, F.col("eff_term"), F.col("end_term")))
    ladder_courses = allocation.course_candidates(t.courses, t.award_catalog, [term])
    lists = {
        "version": in_force,
        "esol": in_force.where(F.col("ics").isin(*config.ICS_ESOL)),
        "abe": in_force.where(F.col("ics").isin(*config.ICS_ABE)),
        "esol_level": enrollment.initial_levels(t.award_catalog).where(enrollment.in_force(at, F.col("eff_term"), F.col("end_term"))),
        "abe_level": t.course_subjects.where(enrollment.has_abe_level()),
        "letter": ladder_courses.select("course_id").unionByName(RuleSets({"": config.RULES}).completion_letters(t.award_catalog).select("course_id")),
    }
    facts = reduce(DataFrame.unionByName, [rows.select("course_id", F.lit(name).alias("fact")) for name, rows in lists.items()])
    by_course = facts.groupBy("course_id").agg(F.collect_set("fact").alias("facts"))
    passing = completion.passing_grades(t.codes, t.code_attributes).withColumn("passing", F.lit(True))
    classes = (
        t.classes.where(F.col("term") == term).join(by_course, "course_id", "left").join(passing, "grade", "left")
        .join(enrollment.registration_dates(t.class_log).withColumn("registered", F.lit(True)), ["student_id", "section_id"], "left")
    )
    has = lambda name: F.coalesce(F.array_contains("facts", name), F.lit(False))
    gain = (
        F.when(~F.coalesce(F.col("txn_type") == "A", F.lit(False)), "not_added").when(~has("version"), "no_version")
        .when(~has("esol") & ~has("abe"), "other_category").when(F.col("registered").isNull(), "no_registration")
        .when(~(has("esol") & has("esol_level")) & ~(has("abe") & has("abe_level")), "no_level").otherwise("considered")
    )
    passed = (
        F.when(F.col("passing").isNull(), "not_passed").when(~has("letter"), "no_letter")
        .when(F.col("grade_date").isNull(), "no_grade_date").otherwise("considered")
    )
    return classes.select("class_isn", "student_id", "course_id", "section_id", gain.alias("gain_status"), passed.alias("pass_status"))


def class_gain_outcomes(tables: Tables, term: int) -> DataFrame:
    """What became of each ESOL and ABE class of a term, and how many awards it earned.

    outcome is the first that applies: no_pretest, no_posttest, no_gain, held (all letters gained were held, or
    went to an earlier class) or awarded.
    """
    missing = (
        F.when(F.col("pretest").isNull(), "no_pretest").when(F.col("posttest").isNull(), "no_posttest")
        .when(F.size("letters") == 0, "no_gain")
    )
    classes = AwardRuns(tables, [term]).class_awards(F.struct("course_id", "section_id", "level", missing.alias("missing")))
    outcome = F.coalesce("missing", F.when(F.col("awards") == 0, "held").otherwise("awarded"))
    return classes.select(
        "program", "student_id", "subject", "position", "course_id", "section_id", "level", outcome.alias("outcome"), "awards"
    )


def report_reconciliation(tables: Tables, term: int) -> DataFrame:
    """Compare a term's computed awards with what was reported to the state for it and for later terms.

    status is on_time (computed, reported for the term), late (computed, reported for later terms only),
    unreported (computed only) or not_computed (reported for the term only). reported_term is the earliest
    report from the term on.
    """
    keys = ["student_id", "cip_code", "letter"]
    codes = [p.cip_code for p in (ESOL, ABE, APPRENTICESHIP, WORKPLACE)] + [config.CIP_AHS]
    letter = F.upper(F.replace(F.col("letter"), F.lit(" "), F.lit("")))
    reports = tables.reported_awards.withColumn("letter", letter).where(
        (F.col("term") >= term) & (F.col("letter") != config.NO_AWARD_LETTER) & F.col("cip_code").isin(codes)
    )
    reported = reports.groupBy(*keys).agg(F.min("term").alias("reported_term"))
    computed = AwardRuns(tables, [term]).awards().groupBy(*keys).agg(F.min("completion_date").alias("completion_date"))
    both = computed.join(reported, keys, "full").where(F.col("completion_date").isNotNull() | (F.col("reported_term") == term))
    status = (
        F.when(F.col("completion_date").isNull(), "not_computed").when(F.col("reported_term") == term, "on_time")
        .when(F.col("reported_term").isNotNull(), "late").otherwise("unreported")
    )
    return both.select(*keys, status.alias("status"), "reported_term", "completion_date")
