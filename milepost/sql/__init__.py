"""Reference SQL of the jobs, for checking them against an independent engine.

`award_rules_20171.sql` states the normalized inputs and every intermediate
of the award rules for term 20171 as one SQL WITH clause over the stored
tables (registered under their own names). `REFERENCE_SELECTS` finishes it
with one SELECT per job, giving that job's rows for its default parameters.
The statements run on DuckDB; the test suite compares them with the jobs.
"""

from __future__ import annotations

from pathlib import Path

_AWARD_RULES = Path(__file__).with_name("award_rules_20171.sql")

_CP1252 = "'^[\\x{00}-\\x{7F}\\x{A0}-\\x{FF}€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]*$'"

# Final SELECT of each job over the WITH clause, keyed by job name.
REFERENCE_SELECTS = {
    "load_classes": "SELECT * FROM cls",
    "load_class_log": "SELECT * FROM logs",
    "load_assessments": "SELECT * FROM asmt",
    "load_courses": "SELECT * FROM crs",
    "load_award_catalog": "SELECT * FROM cat",
    "load_reported_enrollments": "SELECT * FROM renr",
    "load_reported_awards": "SELECT * FROM rawd",
    "term_calendar": "SELECT * FROM cal",
    "term_bounds": "SELECT * FROM bounds",
    "reported_terms": (
        "SELECT CAST(row_number() OVER (ORDER BY t.term) AS INTEGER) AS term_number, t.term, c.state_term,"
        " b.begin_date, b.end_date, b.next_begin_date"
        " FROM (SELECT DISTINCT term FROM renr WHERE term IS NOT NULL) t"
        " JOIN cal c ON c.term = t.term JOIN bounds b ON b.term = t.term"
    ),
    "passing_grades": "SELECT grade FROM passing",
    "registration_dates": "SELECT * FROM reg",
    "class_course_versions": "SELECT * FROM ccv",
    "esol_enrollments": "SELECT * FROM esol_enr",
    "abe_enrollments": "SELECT * FROM abe_enr",
    "esol_enrollment_history": "SELECT * FROM esol_hist",
    "abe_enrollment_history": "SELECT * FROM abe_hist",
    "esol_spell_starts": "SELECT * FROM esol_spell",
    "abe_spell_starts": "SELECT * FROM abe_spell",
    "esol_spell_start_dates": "SELECT * FROM esol_sdate",
    "valid_casas_assessments": "SELECT * FROM casas",
    "valid_tabe_assessments": "SELECT * FROM tabe",
    "esol_baseline_scores": "SELECT * FROM baseline",
    "esol_designations": "SELECT * FROM desig",
    "designated_tests": "SELECT * FROM dtests",
    "esol_course_windows": "SELECT * FROM esol_win",
    "abe_course_windows": "SELECT * FROM abe_win",
    "esol_pretest_qualified": "SELECT * FROM esol_qual",
    "abe_pretest_qualified": "SELECT * FROM abe_qual",
    "esol_latest_posttests": "SELECT * FROM esol_post",
    "abe_latest_posttests": "SELECT * FROM abe_post",
    "esol_level_gains": "SELECT * FROM esol_gain",
    "abe_level_gains": "SELECT * FROM abe_gain",
    "esol_held_awards": "SELECT * FROM esol_held",
    "abe_held_awards": "SELECT * FROM abe_held",
    "ahs_held_awards": "SELECT * FROM ahs_held",
    "completion_held_letters": "SELECT * FROM comp_held",
    "passed_courses": "SELECT * FROM passed",
    "ahs_award_ladders": "SELECT * FROM ladders",
    "ahs_prefix_matches": "SELECT * FROM prefix_match",
    "esol_awards": "SELECT * FROM esol_award",
    "esol_awards_own_window": "SELECT * FROM esol_award_own",
    "abe_awards": "SELECT * FROM abe_award",
    "ahs_awards": "SELECT * FROM ahs_award",
    "apprenticeship_completion_awards": "SELECT * FROM l9_award",
    "workplace_completion_awards": "SELECT * FROM le_award",
    "term_awards": (
        "SELECT * FROM esol_award UNION ALL SELECT * FROM abe_award UNION ALL SELECT * FROM ahs_award"
        " UNION ALL SELECT * FROM l9_award UNION ALL SELECT * FROM le_award"
    ),
    "class_gain_outcomes": (
        "SELECT w.program, w.student_id, w.subject, w.position, w.course_id, w.section_id, w.level,"
        " CASE WHEN q.position IS NULL THEN 'no_pretest' WHEN p.position IS NULL THEN 'no_posttest'"
        " WHEN g.position IS NULL THEN 'no_gain' WHEN a.awards IS NULL THEN 'held' ELSE 'awarded' END AS outcome,"
        " coalesce(a.awards, 0)::INTEGER AS awards"
        " FROM (SELECT 'ESOL' AS program, NULL AS subject, * EXCLUDE (level_code) FROM esol_win"
        "  UNION ALL BY NAME SELECT 'ABE' AS program, * EXCLUDE (level_code) FROM abe_win) w"
        " LEFT JOIN (SELECT 'ESOL' AS program, student_id, NULL AS subject, position FROM esol_qual"
        "  UNION ALL SELECT 'ABE', student_id, subject, position FROM abe_qual) q"
        "  ON (q.program, q.student_id, q.position) = (w.program, w.student_id, w.position) AND q.subject IS NOT DISTINCT FROM w.subject"
        " LEFT JOIN (SELECT 'ESOL' AS program, student_id, NULL AS subject, position FROM esol_post"
        "  UNION ALL SELECT 'ABE', student_id, subject, position FROM abe_post) p"
        "  ON (p.program, p.student_id, p.position) = (w.program, w.student_id, w.position) AND p.subject IS NOT DISTINCT FROM w.subject"
        " LEFT JOIN (SELECT DISTINCT 'ESOL' AS program, student_id, NULL AS subject, position FROM esol_gain"
        "  UNION ALL SELECT DISTINCT 'ABE', student_id, subject, position FROM abe_gain) g"
        "  ON (g.program, g.student_id, g.position) = (w.program, w.student_id, w.position) AND g.subject IS NOT DISTINCT FROM w.subject"
        " LEFT JOIN (SELECT program, student_id, subject, position, count(*) AS awards FROM ("
        "  SELECT 'ESOL' AS program, student_id, NULL AS subject, letter, min(position) AS position FROM esol_gain"
        "   WHERE (student_id, letter) NOT IN (SELECT (student_id, letter) FROM esol_held) GROUP BY student_id, letter"
        "  UNION ALL SELECT 'ABE', student_id, subject, letter, min(position) FROM abe_gain"
        "   WHERE (student_id, letter) NOT IN (SELECT (student_id, letter) FROM abe_held) GROUP BY student_id, subject, letter"
        "  ) GROUP BY ALL) a"
        "  ON (a.program, a.student_id, a.position) = (w.program, w.student_id, w.position) AND a.subject IS NOT DISTINCT FROM w.subject"
    ),
    "award_report_reconciliation": (
        "SELECT coalesce(c.student_id, r.student_id) AS student_id, coalesce(c.cip_code, r.cip_code) AS cip_code,"
        " coalesce(c.letter, r.letter) AS letter, r.term AS reported_term, c.completion_date,"
        " CASE WHEN c.letter IS NULL THEN 'not_computed' WHEN r.letter IS NULL THEN 'unreported'"
        " WHEN r.term = 20171 THEN 'on_time' ELSE 'late' END AS status"
        " FROM (SELECT student_id, cip_code, letter, min(completion_date) AS completion_date FROM ("
        "  SELECT * FROM esol_award UNION ALL SELECT * FROM abe_award UNION ALL SELECT * FROM ahs_award"
        "  UNION ALL SELECT * FROM l9_award UNION ALL SELECT * FROM le_award) GROUP BY ALL) c"
        " FULL JOIN (SELECT student_id, cip_code, upper(replace(letter, ' ', '')) AS letter, min(term) AS term FROM rawd"
        "  WHERE term >= 20171 AND upper(replace(letter, ' ', '')) <> 'Z'"
        "  AND cip_code IN ('1532010300', '1532010200', '1532010202', '1533010200', '1532010303') GROUP BY ALL) r"
        "  ON (r.student_id, r.cip_code, r.letter) = (c.student_id, c.cip_code, c.letter)"
        " WHERE c.letter IS NOT NULL OR r.term = 20171"
    ),
    "enrollment_persistence": (
        "SELECT program, year AS start_year, count(*) AS spells, count(*) FILTER (n > 1) AS returned,"
        " count(*) FILTER (last_year > year) AS continued, count(*) FILTER (awarded) AS awarded FROM ("
        " SELECT s.*, EXISTS (SELECT 1 FROM rawd r WHERE r.student_id = s.student_id AND upper(trim(r.letter)) <> 'Z'"
        "  AND r.cip_code = CASE s.program WHEN 'ESOL' THEN '1532010300' ELSE '1532010200' END"
        "  AND r.term BETWEEN s.first_term AND s.last_term) AS awarded"
        " FROM (SELECT student_id, program, n, min(term) AS first_term, max(term) AS last_term, min(y) AS year, max(y) AS last_year"
        "  FROM (SELECT *, sum(fresh) OVER (PARTITION BY student_id, program ORDER BY term) AS n"
        "   FROM (SELECT *, CASE WHEN y - lag(y) OVER (PARTITION BY student_id, program ORDER BY term) < 2 THEN 0 ELSE 1 END AS fresh"
        "    FROM (SELECT DISTINCT e.student_id, e.term, c.reporting_year AS y,"
        "      CASE WHEN e.ics = '13204' AND e.level_code NOT IN ('H', 'K', 'L', 'M', 'X') THEN 'ESOL'"
        "       WHEN e.ics IN ('13104', '13201', '13202', '13203') THEN 'ABE' END AS program"
        "     FROM renr e JOIN cal c ON c.term = e.term) WHERE program IS NOT NULL)) GROUP BY student_id, program, n) s)"
        " GROUP BY program, year"
    ),
    "award_calculation_run": (
        "SELECT student_id, cip_code, letter, completion_date FROM ("
        "SELECT * FROM esol_award UNION ALL SELECT * FROM abe_award UNION ALL SELECT * FROM ahs_award"
        " UNION ALL SELECT * FROM l9_award UNION ALL SELECT * FROM le_award)"
    ),
    "partial_build_load": (
        "SELECT student_id AS STDNT_ID,"
        " CASE WHEN program = 'AHS' THEN 'LS' WHEN starts_with(program, 'ABE') THEN 'LA' ELSE 'LE' END AS COMP_POINT_TY,"
        " cip_code AS CIP_CD, letter AS COMP_POINT_ID, '20171' AS TRM_YR_RPTD, 'Z' AS APPRENTICE_YN,"
        " CASE WHEN program = 'AHS' THEN '7517' WHEN program = 'ABE' THEN '8555' ELSE '8500' END AS PGM_CD"
        " FROM (SELECT * FROM esol_award UNION ALL SELECT * FROM abe_award UNION ALL SELECT * FROM ahs_award"
        " UNION ALL SELECT * FROM l9_award UNION ALL SELECT * FROM le_award)"
    ),
    "write_spells": (
        "SELECT student_id, 'ESOL' AS program, start_term FROM esol_spell"
        " UNION ALL SELECT student_id, 'ABE' AS program, start_term FROM abe_spell"
    ),
    "write_designations": "SELECT * FROM desig",
    "normalized_feed_ids": "SELECT * FROM nfeed",
    "load_columns_from_feed": "SELECT * FROM feed_cols",
    "award_feed_load": "SELECT * FROM feed_cols",
    "write_award_load": (
        "SELECT *, NULL::INTEGER AS ISN_ST_OCP_LCP_STDNT_A, NULL::INTEGER AS HOLD, NULL::VARCHAR AS TRM_YR,"
        " NULL::VARCHAR AS COMPL_DT, NULL::VARCHAR AS ADD_DATE, NULL::VARCHAR AS ADD_TIME,"
        " NULL::VARCHAR AS ADD_USER_ID, NULL::VARCHAR AS ADD_PGM, NULL::VARCHAR AS MAINT_DATE,"
        " NULL::VARCHAR AS MAINT_TIME, NULL::VARCHAR AS MAINT_USER_ID, NULL::VARCHAR AS MAINT_PGM FROM feed_cols"
    ),
    "feed_width_violations": (
        "SELECT x.c AS column_name, x.v AS value, CAST(length(x.v) AS INTEGER) AS length FROM ("
        " SELECT unnest([{'c': 'student_id', 'v': student_id, 'w': 9}, {'c': 'type', 'v': type, 'w': 50},"
        " {'c': 'letter', 'v': letter, 'w': 2}, {'c': 'term', 'v': term, 'w': 5},"
        " {'c': 'STDNT_ID', 'v': student_id, 'w': 9},"
        " {'c': 'COMP_POINT_TY', 'v': CASE WHEN type = 'AHS' THEN 'LS' WHEN starts_with(type, 'ABE') THEN 'LA'"
        " ELSE 'LE' END, 'w': 2},"
        " {'c': 'CIP_CD', 'v': CASE WHEN type = 'AHS' THEN '1532010202' WHEN type = 'ABE' THEN '1532010200'"
        " ELSE '1532010301' END, 'w': 10},"
        " {'c': 'COMP_POINT_ID', 'v': letter, 'w': 2}, {'c': 'TRM_YR_RPTD', 'v': term, 'w': 5},"
        " {'c': 'APPRENTICE_YN', 'v': 'Z', 'w': 1},"
        " {'c': 'PGM_CD', 'v': CASE WHEN type = 'AHS' THEN '7517' WHEN type = 'ABE' THEN '8555' ELSE '8500' END,"
        " 'w': 4}]) AS x FROM nfeed)"
        " WHERE length(x.v) > x.w OR NOT regexp_matches(x.v, " + _CP1252 + ")"
    ),
}


def award_rules_clause() -> str:
    """The shared WITH clause (normalized inputs and rule intermediates for term 20171)."""
    return _AWARD_RULES.read_text()


def reference_sql(name: str) -> str:
    """Complete reference statement of one job."""
    return award_rules_clause() + REFERENCE_SELECTS[name] + "\n"
