"""Batch jobs: one function per result, each taking (spark, source[, term]).

`source` is a folder holding the input tables as Parquet files named after
the tables. Every job reads the whole tables it needs and returns a lazy
DataFrame; jobs that write (staging tables, award file, load table,
snapshot) write under the session's shared output folder and return what
they wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from milepost import config
from milepost.operators import calendar, enrollment, load
from milepost.plans import input_store, reports, runs
from milepost.plans.award_runs import awards_for_terms as _awards_for_terms
from milepost.plans.awards import TermRun
from milepost.sources.tables import Tables
from milepost.streaming import registration

T = config.DEFAULT_TERM


def _run(spark: SparkSession, source: str, term: int = T) -> TermRun:
    return TermRun(Tables.from_path(spark, source), term)


# Typed loads


def load_classes(spark: SparkSession, source: str) -> DataFrame:
    return Tables.from_path(spark, source).classes


def load_class_log(spark: SparkSession, source: str) -> DataFrame:
    return Tables.from_path(spark, source).class_log


def load_assessments(spark: SparkSession, source: str) -> DataFrame:
    return Tables.from_path(spark, source).assessments


def load_courses(spark: SparkSession, source: str) -> DataFrame:
    return Tables.from_path(spark, source).courses


def load_award_catalog(spark: SparkSession, source: str) -> DataFrame:
    return Tables.from_path(spark, source).award_catalog


def load_reported_enrollments(spark: SparkSession, source: str) -> DataFrame:
    return Tables.from_path(spark, source).reported_enrollments


def load_reported_awards(spark: SparkSession, source: str) -> DataFrame:
    return Tables.from_path(spark, source).reported_awards


# Calendar and code tables


def term_calendar(spark: SparkSession, source: str) -> DataFrame:
    return Tables.from_path(spark, source).calendar


def term_bounds(spark: SparkSession, source: str) -> DataFrame:
    return calendar.term_bounds(Tables.from_path(spark, source).calendar)


def reported_terms(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.from_path(spark, source)
    return calendar.reported_terms(t.reported_enrollments, t.calendar)


def passing_grades(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).passing_grades


# Enrollments


def registration_dates(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).registrations


def class_course_versions(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.from_path(spark, source)
    return enrollment.class_course_versions(t.classes, t.courses)


def esol_enrollments(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).esol_enrollments


def abe_enrollments(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).abe_enrollments


def esol_enrollment_history(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).esol_history


def abe_enrollment_history(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).abe_history


def esol_spell_starts(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).esol_spells


def abe_spell_starts(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).abe_spells


def esol_spell_start_dates(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).esol_start_dates


# Assessments


def valid_casas_assessments(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).casas


def valid_tabe_assessments(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).tabe


def esol_baseline_scores(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).baseline


def esol_designations(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).designations


def designated_tests(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).designated_tests


# Level gains


def esol_course_windows(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).esol_windows()


def abe_course_windows(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).abe_windows()


def esol_pretest_qualified(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).esol_qualified()


def abe_pretest_qualified(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).abe_qualified()


def esol_latest_posttests(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).esol_posttests()


def abe_latest_posttests(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).abe_posttests()


def esol_level_gains(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).esol_gains()


def abe_level_gains(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).abe_gains()


# Held awards


def esol_held_awards(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).esol_held


def abe_held_awards(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).abe_held


def ahs_held_awards(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).ahs_held


def completion_held_letters(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).completion_held


# Course-based awards


def passed_courses(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).passed


def ahs_award_ladders(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).ladders


def ahs_prefix_matches(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).prefix_matches


# The award rules


def esol_awards(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).awards("ESOL")


def esol_awards_own_window(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).awards("ESOL", window_start="own")


def abe_awards(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).awards("ABE")


def ahs_awards(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).awards("AHS")


def apprenticeship_completion_awards(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).awards("L9")


def workplace_completion_awards(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).awards("LE")


def term_awards(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    return _run(spark, source, term).awards()


def awards_for_terms(spark: SparkSession, source: str, first: int = 20163, last: int = 20172) -> DataFrame:
    return _awards_for_terms(Tables.from_path(spark, source), first, last)


def award_counts_by_term(spark: SparkSession, source: str, first: int = 20163, last: int = 20172) -> DataFrame:
    """New awards and awarded students per term, program and letter, as filed at the end of a term."""
    return reports.award_counts(awards_for_terms(spark, source, first, last))


def esol_awards_for_terms(spark: SparkSession, source: str, first: int = 20163, last: int = 20172) -> DataFrame:
    """ESOL awards over a range of terms under both window rules, to compare them."""
    return reports.esol_awards_by_window_rule(Tables.from_path(spark, source), first, last)


def student_award_ledger(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    """Each student's letters: reported before the term, and newly earned in it."""
    return reports.student_award_ledger(_run(spark, source, term))


def award_policy_changes(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    """A term's awards that would be gained or lost under each rule change under discussion."""
    return reports.policy_changes(Tables.from_path(spark, source), term, config.ALTERNATIVE_RULES)


def class_gain_outcomes(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    """What became of each ESOL and ABE class of a term."""
    return reports.class_gain_outcomes(Tables.from_path(spark, source), term)


def award_report_reconciliation(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    """A term's computed awards beside those reported to the state."""
    return reports.report_reconciliation(Tables.from_path(spark, source), term)


def late_data_award_changes(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    """A term's awards to correct with the state, because data arrived after the term was filed."""
    return reports.late_data_changes(Tables.from_path(spark, source), term)


def yearly_level_gain_report(spark: SparkSession, source: str, year: int = 2016) -> DataFrame:
    """Students tested and advanced in a reporting year, by program, subject and entry level."""
    return reports.yearly_level_gains(Tables.from_path(spark, source), year)


def enrollment_persistence(spark: SparkSession, source: str) -> DataFrame:
    """Periods of continuous enrollment by program and starting year."""
    return reports.enrollment_persistence(Tables.from_path(spark, source))


def class_award_eligibility(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    """Whether the award rules consider each class of a term, or why not."""
    return reports.class_award_eligibility(Tables.from_path(spark, source), term)


# Jobs that write


def _source_key(source: str) -> str:
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]


def _target(spark: SparkSession, source: str, job: str) -> str:
    """The output folder of a job, one for each source."""
    return f"{runs.output_root(spark)}/{job}/{_source_key(source)}"


def award_calculation_run(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    target = _target(spark, source, f"award_calculation_run/{term}")
    return runs.award_calculation_run(Tables.from_path(spark, source), target, term)


def write_spells(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    target = _target(spark, source, f"spells/{term}")
    return runs.write_spells(Tables.from_path(spark, source), target, term)


def write_designations(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    target = _target(spark, source, f"designations/{term}")
    return runs.write_designations(Tables.from_path(spark, source), target, term)


def partial_build_load(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    target = _target(spark, source, f"partial_build_load/{term}")
    return runs.partial_build_load(Tables.from_path(spark, source), target, term)


def award_feed_load(spark: SparkSession, source: str) -> DataFrame:
    target = _target(spark, source, "award_feed_load")
    return runs.award_feed_load(spark, Tables.from_path(spark, source).award_feed, target)


def write_award_load(spark: SparkSession, source: str) -> DataFrame:
    target = _target(spark, source, "write_award_load")
    return runs.write_award_load(spark, Tables.from_path(spark, source).award_feed, target)


def term_report_snapshot(spark: SparkSession, source: str) -> DataFrame:
    target = _target(spark, source, "term_report_snapshot")
    return runs.term_report_snapshot(Tables.from_path(spark, source), target)


def award_input_errors(spark: SparkSession, source: str, term: int = T) -> DataFrame:
    """Every input row that a term's awards would fail on or ignore, kept in an error table."""
    target = _target(spark, source, f"award_input_errors/{term}")
    return runs.award_input_errors(Tables.from_path(spark, source), target, term)


def award_inputs_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Check the growing tables and store their good rows for award runs; rows by table and outcome."""
    return input_store.refresh(Tables.from_path(spark, source), _target(spark, source, "award_inputs"))


# Award feed mapping


def normalized_feed_ids(spark: SparkSession, source: str) -> DataFrame:
    return load.normalize_student_ids(Tables.from_path(spark, source).award_feed)


def load_columns_from_feed(spark: SparkSession, source: str) -> DataFrame:
    return load.derive_load_columns(normalized_feed_ids(spark, source))


def feed_width_violations(spark: SparkSession, source: str) -> DataFrame:
    return load.width_violations(normalized_feed_ids(spark, source))



# Streaming


def registration_dates_streaming(spark: SparkSession, source: str) -> DataFrame:
    """Registration dates from the registration log read as a stream of appended files.

    State and output live under the shared output folder, keyed by the
    source, so a rerun resumes where the last run stopped. If a file that
    was read before has changed or is gone, the log is read anew.
    """
    base = f"{runs.output_root(spark)}/registration_dates_stream/{_source_key(source)}"
    log_files = f"{source.rstrip('/')}/class_log[.]parquet"
    run = registration.current_run(spark, log_files, f"{base}/files")
    return registration.registration_dates_streaming(spark, log_files, f"{base}/{run}/dates", f"{base}/{run}/checkpoint")
