"""New awards of several terms, under one or more sets of rules, as one plan.

A run is a term under a set of rules. Nothing loops over runs: terms and rule sets are columns of the class
windows, and everything that does not depend on them (registration dates, test days, reported letters) is
computed once for all runs. ESOL and ABE classes go through the same steps together and differ only in the
values of their rules.

Awards made for an earlier term of the range count as held in later ones. For ESOL and ABE that leaves the
first term in which a student earns a letter. Adult-high-school letters are allotted in order, so there one
fold over each student's passes carries the letters held from term to term.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost import config
from milepost.config import AwardRules
from milepost.functions.columns import letter_key
from milepost.operators import allocation, calendar, completion, enrollment, gains, spells
from milepost.operators.rule_sets import RuleSets
from milepost.sources.tables import Tables

AWARD_COLUMNS = ("student_id", "cip_code", "letter", "completion_date", "program", "term")
#: A student's tests of one skill: the subject in ABE, the designated skill in ESOL.
SKILL = ("student_id", "program", "skill")


class AwardRuns:
    """The awards of a list of terms under each of the named rule sets.

    Fails, naming the term, if a term or the one after it is missing from the calendar. A class that needs a
    course level outside 1 to 4 fails it too, in whatever term it is.
    """

    def __init__(
        self,
        tables: Tables,
        terms: list[int],
        rules: dict[str, AwardRules] | None = None,
        cutover: int = config.DEFAULT_TERM,
    ):
        self.tables, self.terms, self.cutover = tables, terms, cutover
        self.rules = RuleSets(rules or {"": config.RULES})
        for term in {min(terms), max(terms)}:
            calendar.term_parameters(tables.calendar, term)

    def in_range(self, term: str = "term") -> Column:
        return F.col(term).isin(self.terms)

    @cached_property
    def calendar(self) -> DataFrame:
        bounds = calendar.term_bounds(self.tables.calendar).select("term", "next_begin_date")
        years = self.tables.calendar.select("term", "reporting_year")
        return bounds.join(years, "term").where(self.in_range())

    # Classes and their windows

    @cached_property
    def enrollments(self) -> DataFrame:
        """ESOL enrollments of all terms and ABE enrollments of the range.

        ABE enrollments of other terms stay in as far as their level is bad, so that they fail the job.
        """
        t = self.tables
        registrations = enrollment.registration_dates(t.class_log)
        classes = t.classes.where(F.col("txn_type") == "A")
        placed = enrollment.placed_classes(classes, t.courses, t.award_catalog, t.course_subjects)
        needed = placed.where((F.col("program") == "ESOL") | self.in_range() | ~enrollment.has_abe_level())
        level = F.when(F.col("program") == "ESOL", enrollment.esol_level(F.col("level_code"))).otherwise(enrollment.abe_level())
        # Repeated classes go before the join, whose tasks then hold less at a time; each has one registration at most.
        return needed.distinct().join(registrations, ["student_id", "section_id"]).withColumn("level", level)

    @cached_property
    def windows(self) -> DataFrame:
        """The range's classes with their post-test windows and current spells, once for each rule set."""
        numbered = gains.number_in_history(self.enrollments, self.in_range()).withColumn("any_esol", F.size("esol_terms") > 0)
        with_spells = spells.with_spell_starts(numbered.join(self.calendar, "term"), self.reported_terms)
        return self.rules.applied_to(with_spells).select(
            "scenario", "term", "program", "student_id", "subject", "position", "course_id", "section_id", "level_code", "level",
            "registration_date", "pretest_months", "band_set", "esol_start",
            F.expr("get(filter(esol_terms, x -> x.term = esol_start), 0)").alias("esol_first"),
            F.when(F.col("program") == "ESOL", F.col("esol_start")).otherwise(F.least("abe_start", "esol_start")).alias("held_from"),
            F.when(F.col("window_rule") == "own", F.col("registration_date")).otherwise(F.col("history_start")).alias("window_start"),
            F.coalesce("next_registration", "next_begin_date").alias("window_end"),
        )

    @cached_property
    def reported_terms(self) -> DataFrame:
        """Each student's terms in the state's reports, by program, with their reporting years."""
        reported = self.tables.reported_enrollments.select("student_id", "term", enrollment.reported_program().alias("program"))
        known = reported.where(F.col("program").isNotNull() & F.col("term").isNotNull()).distinct()
        return known.join(self.tables.calendar.select("term", "reporting_year"), "term")

    # Tests

    @cached_property
    def test_days(self) -> DataFrame:
        """The best score of each student, skill and day, and the level bands that the day's scores lie in.

        ESOL tests without an R in their form have a skill of their own, OTHER: they count as listening tests
        when the weaker skill is determined.
        """
        form, program = F.col("form"), F.when(F.col("test_type") == "CASA", "ESOL").when(F.col("test_type") == "TABE", "ABE")
        letters = F.array(
            F.when(form.contains("R"), "R").otherwise("OTHER"), F.when(form.contains("L"), "L")
        )
        valid = self.tables.assessments.where((F.col("score") > 0) & program.isNotNull()).select(
            "student_id", program.alias("program"), "test_date", "score",
            F.explode(F.when(program == "ESOL", letters).otherwise(F.array("subject"))).alias("skill"),
        )
        return valid.where(F.col("skill").isNotNull()).groupBy(*SKILL, "test_date").agg(
            F.max("score").alias("score"), F.bit_or(self.rules.bands_of("score")).alias("bands")
        )

    @cached_property
    def designated_windows(self) -> DataFrame:
        """All windows with the skill whose tests count: in ESOL the weaker one, R or L, when the current spell began.

        The spell begins at the first registration in its first term.
        """
        tests = self.test_days.where((F.col("program") == "ESOL") & F.col("skill").isin("R", "OTHER"))
        latest = F.struct(F.col("test_date").alias("d"), F.col("score").alias("s"))
        carried = tests.select(
            "student_id", F.col("test_date").alias("t_date"),
            F.when(F.col("skill") == "R", latest).alias("reading"), F.when(F.col("skill") != "R", latest).alias("listening"),
        )
        at_start = gains.latest_before(self.windows, carried, ["student_id"], "esol_first.start_date", ["reading", "listening"])
        reading, listening = F.col("reading.s"), F.col("listening.s")
        tested = F.col("esol_first").isNotNull() & (reading.isNotNull() | listening.isNotNull())
        older = (F.col("term") >= self.cutover) & (F.col("esol_start") < self.cutover)
        weaker = F.when(older, "R").when(reading.isNull() | (listening < reading), "L").otherwise("R")
        skill = F.when(F.col("program") == "ESOL", F.when(tested, weaker)).otherwise(F.col("subject"))
        return at_start.withColumn("skill", skill).drop("esol_first", "reading", "listening")

    # Level gains

    @cached_property
    def tested_windows(self) -> DataFrame:
        """All windows with the day of the pretest, the post-test and the letters gained, null where there is none."""
        # A window looks for tests twice, from its registration and from its end, in one pass over the tests.
        looks = self.designated_windows.select("*", F.posexplode(F.array("registration_date", "window_end")).alias("look", "look_date"))
        pretests = self.rules.by_band("test_date", "bands")
        days = self.test_days.select(
            *SKILL, F.col("test_date").alias("t_date"), F.struct(F.col("test_date").alias("day"), "score").alias("posttest"),
            *[c.alias(name) for name, c in pretests.items()],
        )
        found = gains.latest_before(looks, days, list(SKILL), "look_date", ["posttest", *pretests])
        window = Window.partitionBy(*SKILL, "scenario", "term", "subject", "position")
        in_band = found.withColumn("pretest", F.max(F.when(F.col("look") == 0, self.rules.of_own_band())).over(window))
        tested = in_band.where("look = 1").drop("look", "look_date", *pretests).withColumn(
            "pretest", F.expr("IF(pretest >= add_months(registration_date, -pretest_months), pretest, NULL)")
        ).withColumn("posttest", F.expr("IF(pretest IS NOT NULL AND posttest.day >= window_start, posttest, NULL)"))
        return tested.withColumn("letters", self.rules.letters_gained("posttest.score"))

    @cached_property
    def gained_letters(self) -> DataFrame:
        """Candidates for ESOL and ABE awards: a row for each class and letter."""
        return self._candidates(self.tested_windows)

    def _candidates(self, windows: DataFrame, *more: str) -> DataFrame:
        return windows.select(
            "scenario", "term", "program", self.rules.cip_code().alias("cip_code"), "student_id", F.explode("letters").alias("letter"),
            F.col("posttest.day").alias("completion_date"), "subject", "position", "held_from", F.lit(True).alias("own_code"),
            F.lit(None).cast("struct<term:int,day:date>").alias("occasion"), *more,
        )

    # Awards

    @cached_property
    def earned(self) -> DataFrame:
        """All awards but those of the adult high school, each with the subject and position of its class.

        A student earns a level's letter once, by the first class of the first term. A completed course earns
        its letters on each occasion.
        """
        return self._first_earned(self.gained_letters.unionByName(self.completed_letters))

    def _first_earned(self, candidates: DataFrame, *apart: str) -> DataFrame:
        """The first of the candidates for each award that isn't held; candidates that differ in `apart` don't compete."""
        award, keys = F.struct("term", "completion_date", "subject", "position"), ("scenario", "program", "cip_code", "student_id", "letter")
        first = self._not_held(candidates).groupBy(*keys, "occasion", *apart).agg(
            F.min_by(award, F.struct("term", "position")).alias("first")
        )
        return first.select(*keys, *apart, "first.*")

    def class_awards(self, about: Column) -> DataFrame:
        """Each class window with what `about`, a struct, says of it, and the number of awards that it earned.

        Among the candidates each class also stands for itself, without a letter, so the tests are searched only once.
        """
        itself = F.array(F.lit(None).cast("string"))
        classes = self.tested_windows.withColumns({"about": about, "letters": F.concat(itself, "letters")})
        gained = self._candidates(classes, "about").withColumn(
            "itself", F.when(F.col("letter").isNull(), F.struct("term", "subject", "position", "about"))
        )
        rows = self._first_earned(gained.drop("about").unionByName(self.completed_letters, allowMissingColumns=True), "itself")
        keys = ("scenario", "term", "program", "student_id", "subject", "position")
        return rows.where(F.col("position").isNotNull()).groupBy(*keys).agg(
            F.max("itself.about").alias("about"), F.count("letter").cast("int").alias("awards")
        ).select(*keys, "about.*", "awards")

    def _not_held(self, candidates: DataFrame) -> DataFrame:
        """Candidates whose letter was not reported between held_from and the run's term.

        Only reports under the award's own code count if own_code is set. ESOL letters reported as course
        completions (LE), or without a submission type, don't count for ESOL.
        """
        level_report = F.coalesce(F.col("submission_type") != "LE", F.lit(False))
        reports = self.tables.reported_awards.where(F.col("term").isNotNull()).select(
            "student_id", letter_key("letter").alias("letter"), F.col("cip_code").alias("r_code"), F.col("term").alias("r_term"),
            level_report.alias("r_level"),
        ).distinct().alias("r")
        c = candidates.alias("c")
        held = (
            (F.col("c.student_id") == F.col("r.student_id")) & (F.col("c.letter") == F.col("r.letter"))
            & (F.col("r_term") >= F.col("held_from")) & (F.col("r_term") < F.col("c.term"))
            & (~F.col("own_code") | (F.col("r_code") == F.col("c.cip_code"))) & ((F.col("program") != "ESOL") | F.col("r_level"))
        )
        return c.join(reports, held, "left_anti")

    # Awards for passed courses

    @cached_property
    def passed(self) -> DataFrame:
        t = self.tables
        return completion.passed_in_terms(t.classes, completion.passing_grades(t.codes, t.code_attributes), self.terms)

    @cached_property
    def completed_letters(self) -> DataFrame:
        """Candidates for completion awards: the letters of passed catalog courses."""
        letters = self.rules.completion_letters(self.tables.award_catalog)
        return self.passed.join(letters, "course_id").select(
            "scenario", "term", "program", "cip_code", "student_id", "letter", F.col("grade_date").alias("completion_date"),
            F.lit(None).cast("string").alias("subject"), F.lit(None).cast("int").alias("position"), F.lit(0).alias("held_from"), "own_code",
            F.struct("term", F.col("grade_date").alias("day")).alias("occasion"),
        )

    @cached_property
    def ahs_awards(self) -> DataFrame:
        """Adult-high-school awards, which are the same under all rule sets."""
        t = self.tables
        return allocation.allocate_letters(self.passed, allocation.course_candidates(t.courses, t.award_catalog, self.terms), t.reported_awards)

    def awards(self) -> DataFrame:
        """All awards: scenario and the columns of AWARD_COLUMNS."""
        ahs = self.ahs_awards.withColumn("scenario", F.explode(F.lit(list(self.rules.names))))
        return self.earned.select("scenario", *AWARD_COLUMNS).unionByName(ahs)


def known_terms(tables: Tables, first: int, last: int) -> list[int]:
    """The terms of a range in order; fails if there are none, or if one or the term after last is missing."""
    terms, t = [], first
    while t <= last:  # three terms a year; the summer term is followed by the next fall
        terms.append(t)
        t = t + 8 if t % 10 == 3 else t + 1
    if not terms:
        raise ValueError(f"the range {first}..{last} has no terms")
    missing = sorted(set(terms) - set(calendar.terms_between(tables.calendar, first, last)))
    if missing:
        raise ValueError(f"terms {missing} of the range {first}..{last} are missing from the term calendar")
    return terms


def awards_for_terms(tables: Tables, first: int, last: int) -> DataFrame:
    """New awards of each term from first to last; those of earlier terms of the range count as held."""
    return AwardRuns(tables, known_terms(tables, first, last)).awards().select(*AWARD_COLUMNS)
