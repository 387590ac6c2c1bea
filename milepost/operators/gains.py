"""Level-gain operators shared by the ESOL and ABE rules.

A class earns levels when a pretest before registration falls strictly
inside its level's band and the last test in its post-test window scores
above one or more band upper bounds. The steps are:

1. `course_windows`: order the term's classes and give each a window.
2. `test_days`: reduce sittings to one row per student (and skill) and day,
   carrying the day's best score and a bit mask of the band levels the day's
   scores fall in.
3. `pretest_qualified`: range semi join of windows to pretest days.
4. `latest_posttests`: interval join of windows to test days, keeping the last.
5. `level_gains`: threshold crossing against the constant band table.

Both range joins run as as-of sweeps (one date-ordered pass per student)
rather than as equi-joins with a range filter, so no window is ever paired
with every test day of its student.

Step 2 bounds what any one student brings to the joins of steps 3 and 4 by
the number of days in the calendar, so a placeholder student with a large
share of all sittings does not turn into one oversized join task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.config import Band

# Order of a student's classes: registration date, then section, course,
# level code and grade date; term and attendance date only break exact ties.
CLASS_ORDER = ("registration_date", "section_id", "course_id", "level_code", "grade_date")
_TIE_BREAK = ("term", "attendance_date")

_SCORE = "decimal(6,2)"
# Highest band level any program uses; level masks hold bits 0.._MAX_LEVEL.
_MAX_LEVEL = 7


def _inside(score: str, band: Band) -> str:
    return f"(CAST({band.lower} AS {_SCORE}) < {score} AND {score} < CAST({band.upper} AS {_SCORE}))"


def number_in_class_order(enrollments: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Number each key's enrollments 1..n in class order, with the next one's registration date.

    Adds `position` and `next_registration` (NULL for the last). Enrollments whose key holds a NULL are
    numbered together like any others.
    """
    order = [F.col(c).asc_nulls_first() for c in CLASS_ORDER + _TIE_BREAK]
    classes = Window.partitionBy(*keys).orderBy(*order)
    return enrollments.select(
        "*",
        F.row_number().over(classes).alias("position"),
        F.lead("registration_date").over(classes).alias("next_registration"),
    )


def number_in_history(enrollments: DataFrame, wanted: Column) -> DataFrame:
    """Number each student's enrollments within their term, and look up what their history says.

    Returns the wanted enrollments (a condition on the term) with `position` and `next_registration` per program,
    subject and term; `history_start`, the registration date of the student's i-th class of the program over all
    terms, for the i-th class of a term; and `esol_terms`, the student's terms with ESOL enrollments, each with its
    first registration date as start_date. All of it takes one shuffle by student.
    """
    by_student = enrollments.repartition("student_id")
    overall = number_in_class_order(by_student, ("student_id", "program")).withColumnRenamed("position", "_overall")
    in_term = ("student_id", "program", "subject", "term")
    numbered = number_in_class_order(overall.drop("next_registration"), in_term).withColumn(
        "_first", F.min("registration_date").over(Window.partitionBy(*in_term))
    )
    # Each class stands in the list where its date is kept. Wanted ones stand there again, in full, where they look one up.
    listed = numbered.withColumn("_looks", F.explode(F.when(wanted, F.lit([False, True])).otherwise(F.lit([False]))))
    looks, esol_term = F.col("_looks"), (F.col("program") == "ESOL") & (F.col("position") == 1)
    short = listed.select(
        "student_id", "program", "_looks",
        F.when(looks, F.col("position")).otherwise(F.col("_overall")).alias("_at"),
        F.when(~looks, F.struct("_overall", "registration_date")).alias("_kept"),
        F.when(~looks & esol_term, F.struct("term", F.col("_first").alias("start_date"))).alias("_esol_term"),
        F.when(looks, F.struct(*enrollments.columns, "position", "next_registration")).alias("_class"),
    )
    so_far = Window.partitionBy("student_id", "program").orderBy("_at", "_looks").rowsBetween(Window.unboundedPreceding, 0)
    found = short.withColumn("history_start", F.max("_kept").over(so_far)["registration_date"]).withColumn(
        "esol_terms", F.collect_list("_esol_term").over(Window.partitionBy("student_id"))
    )
    return found.where("_looks").select("_class.*", "history_start", "esol_terms")


def course_windows(
    enrollments: DataFrame,
    term: int,
    next_begin_date: date,
    keys: tuple[str, ...],
    start: str = "own",
) -> DataFrame:
    """Post-test window of each term-T enrollment.

    Per `keys` (student, or student and subject), the term's enrollments are
    numbered 1..n in class order. The window ends at the next enrollment's
    registration, or at the next term's first day for the last one; both
    ends are inclusive. With start="own" the window starts at the class's
    own registration; with start="history_position" the i-th class of the
    term starts at the registration date of the student's i-th class over
    all terms.
    """
    current = number_in_class_order(enrollments.where(F.col("term") == F.lit(term)), keys).withColumn(
        "window_end", F.coalesce(F.col("next_registration"), F.lit(next_begin_date))
    )
    if start == "own":
        windows = current.withColumn("window_start", F.col("registration_date"))
    elif start == "history_position":
        history = number_in_class_order(enrollments, keys).select(
            *keys, "position", F.col("registration_date").alias("window_start")
        )
        windows = current.join(history, [*keys, "position"])
    else:
        raise ValueError(f"unknown window start {start!r}")
    return windows.select(
        *keys,
        "position",
        "course_id",
        "section_id",
        "level_code",
        "level",
        "registration_date",
        "window_start",
        "window_end",
    )


def level_mask(score: str, bands: tuple[Band, ...]) -> Column:
    """Bit mask with bit j set when the score column lies strictly inside band j (0 if none)."""
    cases = " ".join(f"WHEN {_inside(score, b)} THEN {1 << b.level}" for b in bands)
    return F.expr(f"CASE {cases} ELSE 0 END")


def mask_levels(mask: str) -> Column:
    """The levels whose bits are set in a level-mask column, as an array."""
    return F.expr(f"filter(sequence(0, {_MAX_LEVEL}), j -> (({mask} >> j) & 1) = 1)")


def test_days(tests: DataFrame, keys: tuple[str, ...], bands: tuple[Band, ...]) -> DataFrame:
    """One row per keys and test day: the day's best score and a mask of its band levels.

    Both aggregates are fixed-width (max, bit_or), so this is a hash
    aggregate that combines map-side before the shuffle. Tests without a key (a subject) match no class.
    """
    return tests.dropna(subset=list(keys)).groupBy(*keys, "test_date").agg(
        F.max("score").alias("score"),
        F.bit_or(level_mask("score", bands)).alias("levels"),
    )


def designated_test_days(
    casas: DataFrame, designated: DataFrame, bands: tuple[Band, ...]
) -> DataFrame:
    """Test days of designated ESOL students, counting only forms that hold the letter.

    Sittings are reduced per student, day and form letters before the join
    to the designations, then once more per student and day after it.
    """
    has_r = F.coalesce(F.col("form").contains("R"), F.lit(False))
    has_l = F.coalesce(F.col("form").contains("L"), F.lit(False))
    by_form = (
        casas.withColumn("has_r", has_r)
        .withColumn("has_l", has_l)
        .groupBy("student_id", "test_date", "has_r", "has_l")
        .agg(
            F.max("score").alias("score"),
            F.bit_or(level_mask("score", bands)).alias("levels"),
        )
    )
    matching = by_form.join(designated, "student_id").where(
        ((F.col("designation") == "R") & F.col("has_r"))
        | ((F.col("designation") == "L") & F.col("has_l"))
    )
    return matching.groupBy("student_id", "test_date").agg(
        F.max("score").alias("score"),
        F.bit_or("levels").alias("levels"),
    )


def latest_before(windows: DataFrame, tests: DataFrame, keys: list[str], at: str, carried: list[str]) -> DataFrame:
    """As-of sweep: give each window row the latest test values on or before its date `at`.

    Test rows (`t_date` and the `carried` columns) and window rows are put in one frame and ordered by date
    per key, tests before windows on the same day (ends are inclusive). A running max of each carried column
    brings the latest value to each window row, so a carried struct starts with the test date. Nothing is
    paired: every row is visited once in date order, so a key with many windows and many test days costs their
    sum, not their product. Windows with no test before them, or with a NULL key, get NULL.
    """
    # A window's other columns travel as one struct, so that test rows, which are many, hold one NULL for all of them.
    payload = F.struct(*[c for c in windows.columns if c not in keys])
    window_rows = windows.select(
        *keys,
        F.col(at).alias("_at"),
        F.lit(1).alias("_kind"),
        *[F.lit(None).cast(tests.schema[c].dataType).alias(c) for c in carried],
        payload.alias("_window"),
    )
    test_rows = tests.select(
        *keys,
        F.col("t_date").alias("_at"),
        F.lit(0).alias("_kind"),
        *carried,
        F.lit(None).cast(window_rows.schema["_window"].dataType).alias("_window"),
    )
    so_far = Window.partitionBy(*keys).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = test_rows.unionByName(window_rows).withColumns({c: F.max(c).over(so_far) for c in carried})
    return swept.where(F.col("_kind") == 1).select(
        *[c if c in keys else F.col("_window")[c].alias(c) for c in windows.columns], *carried
    )


def pretest_qualified(
    windows: DataFrame, days: DataFrame, keys: tuple[str, ...], months: int
) -> DataFrame:
    """Range semi join: windows with a pretest day in the class's band.

    The pretest may be any day from `months` before registration (a missing
    day clamps to the month's end) through registration. Test days are
    expanded to the band levels they hold, and an as-of sweep per key and
    level finds the latest such day on or before registration; the window
    qualifies if that day is inside the look-back.
    """
    pretests = days.select(
        *keys, "test_date", F.explode(mask_levels("levels")).alias("level")
    ).select(*keys, "level", F.col("test_date").alias("t_date"), F.struct(F.col("test_date").alias("d")).alias("pre"))
    swept = latest_before(windows, pretests, [*keys, "level"], "registration_date", ["pre"])
    lower = F.add_months(F.col("registration_date"), -months)
    return swept.where(F.col("pre.d") >= lower).select(*windows.columns)


def latest_posttests(windows: DataFrame, days: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Interval join: the last test day inside each window (the last, not the best).

    An as-of sweep finds the latest test day on or before the window's end;
    it is the post-test if it is not before the window's start. Test days
    are unique per key and a day's score is already its best. Windows with
    no test day inside are absent.
    """
    tests = days.select(
        *keys, F.col("test_date").alias("t_date"),
        F.struct(F.col("test_date").alias("d"), F.col("score").alias("s")).alias("post"),
    )
    swept = latest_before(windows, tests, list(keys), "window_end", ["post"])
    inside = swept.where(F.col("post.d") >= F.col("window_start"))
    return inside.select(
        *windows.columns,
        F.col("post.s").alias("posttest_score"),
        F.col("post.d").alias("posttest_date"),
    )


def level_gains(
    posttests: DataFrame, steps: list[tuple], keys: tuple[str, ...]
) -> DataFrame:
    """Threshold crossing: every level from the class's own up whose upper bound
    the post-test score strictly exceeds.

    `steps` lists (subject or None, level, upper bound, letter); it is a
    constant, so the crossing is an explode and a filter with no join.
    """
    entries = ", ".join(
        "named_struct('subject', {}, 'j', {}, 'upper', CAST({} AS {}), 'letter', '{}')".format(
            "CAST(NULL AS STRING)" if subject is None else f"'{subject}'", level, upper, _SCORE, letter
        )
        for subject, level, upper, letter in steps
    )
    table = F.expr(f"array({entries})")
    exploded = posttests.select("*", F.explode(table).alias("step"))
    passed = (F.col("step.j") >= F.col("level")) & (F.col("step.upper") < F.col("posttest_score"))
    if "subject" in keys:
        passed = passed & (F.col("step.subject") == F.col("subject"))
    return exploded.where(passed).select(
        *keys,
        "position",
        F.col("step.letter").alias("letter"),
        F.col("posttest_date").alias("completion_date"),
    )
