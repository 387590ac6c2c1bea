-- Award rules for reporting term 20171 (cutover 20171), stated as plain SQL
-- over the stored tables: normalized inputs, then every intermediate of the
-- five rules. Each reference query appends one final SELECT to this clause.
WITH RECURSIVE
cal AS (
    SELECT CAST(trim(term) AS INTEGER) AS term,
           CASE CAST(trim(term) AS INTEGER) % 10
               WHEN 1 THEN 200 + (CAST(trim(term) AS INTEGER) // 10 - 1) % 100
               WHEN 2 THEN 300 + (CAST(trim(term) AS INTEGER) // 10) % 100
               ELSE 100 + (CAST(trim(term) AS INTEGER) // 10) % 100 END AS state_term,
           CAST(substr(reporting_year, 1, 4) AS INTEGER) AS reporting_year,
           CASE WHEN CAST(trim(term) AS INTEGER) % 10 = 3 THEN CAST(trim(term) AS INTEGER) + 8
                ELSE CAST(trim(term) AS INTEGER) + 1 END AS next_term,
           begin_date, end_date
    FROM terms
),
bounds AS (
    SELECT c.term, c.begin_date, c.end_date, n.begin_date AS next_begin_date
    FROM cal c LEFT JOIN cal n ON n.term = c.next_term
),
tp AS (
    SELECT c.reporting_year AS y, b.next_begin_date AS next_begin
    FROM cal c JOIN bounds b ON b.term = c.term WHERE c.term = 20171
),
crs AS (
    SELECT upper(rtrim(course_id)) AS course_id, trim(ics) AS ics,
           CAST(trim(eff_term) AS INTEGER) AS eff_term,
           CASE WHEN end_term IS NULL THEN NULL WHEN trim(end_term) = '' THEN 99999
                ELSE CAST(trim(end_term) AS INTEGER) END AS end_term
    FROM courses
),
cat AS (
    SELECT upper(rtrim(course_id)) AS course_id, upper(rtrim(point_type)) AS point_type,
           upper(rtrim(letter)) AS letter, seq, trim(cip_code) AS cip_code,
           upper(rtrim(level_code)) AS level_code, CAST(trim(eff_term) AS INTEGER) AS eff_term,
           CASE WHEN end_term IS NULL THEN NULL WHEN trim(end_term) = '' THEN 99999
                ELSE CAST(trim(end_term) AS INTEGER) END AS end_term
    FROM award_catalog
),
subj AS (
    SELECT upper(rtrim(course_id)) AS course_id, upper(rtrim(subject)) AS subject,
           upper(rtrim(level_code)) AS level_code
    FROM course_subjects
),
cls AS (
    SELECT class_isn, trim(student_id) AS student_id, upper(rtrim(course_id)) AS course_id,
           CAST(trim(term) AS INTEGER) AS term, trim(section_id) AS section_id,
           upper(rtrim(txn_type)) AS txn_type,
           CASE WHEN regexp_matches(attendance_date, '^[0-9]{8}$')
                THEN CAST(try_strptime(attendance_date, '%Y%m%d') AS DATE) END AS attendance_date,
           upper(rtrim(grade)) AS grade,
           CAST(strptime(grade_date, '%Y%m%d') AS DATE) AS grade_date
    FROM classes WHERE trim(student_id) <> ''
),
logs AS (
    SELECT trim(student_id) AS student_id, trim(section_id) AS section_id,
           upper(rtrim(action)) AS action, CAST(strptime(log_date, '%Y%m%d') AS DATE) AS log_date
    FROM class_log WHERE trim(student_id) <> ''
),
asmt AS (
    SELECT subtest_isn, trim(student_id) AS student_id, upper(rtrim(test_type)) AS test_type,
           upper(rtrim(form)) AS form, upper(rtrim(subject)) AS subject,
           CAST(score AS DECIMAL(6, 2)) AS score, CAST(strptime(test_date, '%Y%m%d') AS DATE) AS test_date
    FROM assessments WHERE trim(student_id) <> ''
),
renr AS (
    SELECT trim(r.student_id) AS student_id, CAST(trim(r.state_term) AS INTEGER) AS state_term,
           c.term, trim(r.ics) AS ics, upper(rtrim(r.level_code)) AS level_code
    FROM reported_enrollments r LEFT JOIN cal c ON c.state_term = CAST(trim(r.state_term) AS INTEGER)
    WHERE trim(r.student_id) <> ''
),
rawd AS (
    SELECT trim(r.student_id) AS student_id, CAST(trim(r.state_term) AS INTEGER) AS state_term,
           c.term, trim(r.cip_code) AS cip_code, upper(rtrim(r.letter)) AS letter,
           upper(rtrim(r.submission_type)) AS submission_type
    FROM reported_awards r LEFT JOIN cal c ON c.state_term = CAST(trim(r.state_term) AS INTEGER)
    WHERE trim(r.student_id) <> ''
),
esol_band(level, lo, hi, letter) AS (
    VALUES (0, 0, 179, 'A'), (1, 180, 190, 'B'), (2, 191, 200, 'C'),
           (3, 201, 210, 'D'), (4, 211, 220, 'E'), (5, 221, 235, 'F')
),
abe_band(subject, level, lo, hi, letter) AS (
    VALUES ('MA', 0, 0.0, 1.9, 'A'), ('MA', 1, 2.0, 3.9, 'B'), ('MA', 2, 4.0, 5.9, 'C'), ('MA', 3, 6.0, 8.9, 'D'),
           ('RE', 0, 0.0, 1.9, 'E'), ('RE', 1, 2.0, 3.9, 'F'), ('RE', 2, 4.0, 5.9, 'G'), ('RE', 3, 6.0, 8.9, 'H'),
           ('LA', 0, 0.0, 1.9, 'J'), ('LA', 1, 2.0, 3.9, 'K'), ('LA', 2, 4.0, 5.9, 'M'), ('LA', 3, 6.0, 8.9, 'N')
),
reg AS (
    SELECT student_id, section_id, max(log_date) AS registration_date
    FROM logs WHERE action = 'A' GROUP BY student_id, section_id
),
ccv AS (
    SELECT c.class_isn, c.student_id, c.course_id, c.term, v.ics, v.eff_term
    FROM cls c JOIN crs v ON v.course_id = c.course_id AND v.eff_term <= c.term AND c.term <= v.end_term
),
esol_enr AS (
    SELECT DISTINCT c.student_id, c.course_id, c.term, c.section_id, r.registration_date,
           c.attendance_date, a.level_code,
           CASE a.level_code WHEN 'B' THEN 0 WHEN 'C' THEN 1 WHEN 'D' THEN 2 WHEN 'E' THEN 3
                WHEN 'F' THEN 4 WHEN 'G' THEN 5 ELSE 0 END AS level,
           c.grade_date
    FROM cls c
    JOIN reg r ON r.student_id = c.student_id AND r.section_id = c.section_id
    JOIN cat a ON a.course_id = c.course_id AND a.point_type = 'AF'
              AND a.eff_term <= c.term AND c.term <= a.end_term
              AND a.level_code IS NOT NULL AND a.level_code NOT IN ('H', 'K', 'L', 'M', 'X')
    WHERE c.txn_type = 'A'
      AND EXISTS (SELECT 1 FROM crs v WHERE v.course_id = c.course_id AND v.ics = '13204'
                  AND v.eff_term <= c.term AND c.term <= v.end_term)
),
abe_enr AS (
    SELECT DISTINCT c.student_id, c.course_id, c.term, c.section_id, r.registration_date,
           c.attendance_date, s.subject, s.level_code, CAST(s.level_code AS INTEGER) - 1 AS level,
           c.grade_date
    FROM cls c
    JOIN reg r ON r.student_id = c.student_id AND r.section_id = c.section_id
    JOIN subj s ON s.course_id = c.course_id
    WHERE c.txn_type = 'A'
      AND EXISTS (SELECT 1 FROM crs v WHERE v.course_id = c.course_id
                  AND v.ics IN ('13104', '13201', '13202', '13203')
                  AND v.eff_term <= c.term AND c.term <= v.end_term)
),
esol_hist AS (
    SELECT s.student_id, h.term, h.reporting_year
    FROM (SELECT DISTINCT student_id FROM esol_enr) s
    LEFT JOIN (SELECT DISTINCT r.student_id, r.term, c.reporting_year
               FROM renr r JOIN cal c ON c.term = r.term
               WHERE r.ics = '13204' AND r.level_code IS NOT NULL
                 AND r.level_code NOT IN ('H', 'K', 'L', 'M', 'X') AND r.term < 20171) h
      ON h.student_id = s.student_id
),
abe_hist AS (
    SELECT s.student_id, h.term, h.reporting_year
    FROM (SELECT DISTINCT student_id FROM abe_enr) s
    LEFT JOIN (SELECT DISTINCT r.student_id, r.term, c.reporting_year
               FROM renr r JOIN cal c ON c.term = r.term
               WHERE r.ics IN ('13104', '13201', '13202', '13203') AND r.term < 20171) h
      ON h.student_id = s.student_id
),
esol_spell AS (
    SELECT student_id,
           CASE WHEN count(term) = 0 OR bool_or(reporting_year <= (SELECT y FROM tp) - 2) THEN 20171
                ELSE min(term) END AS start_term
    FROM esol_hist GROUP BY student_id
),
abe_lag AS (
    SELECT student_id, term, reporting_year,
           lag(reporting_year) OVER (PARTITION BY student_id ORDER BY term DESC) AS newer_year
    FROM abe_hist WHERE term IS NOT NULL
),
abe_break AS (
    -- the newest term before which the walk from the newest term stops
    SELECT student_id, max(term) AS cut FROM abe_lag
    WHERE newer_year - reporting_year >= 2 GROUP BY student_id
),
abe_spell AS (
    SELECT s.student_id,
           CASE WHEN m.newest IS NULL OR m.newest <= (SELECT y FROM tp) - 2 THEN 20171
                ELSE m.run_start END AS start_term
    FROM (SELECT DISTINCT student_id FROM abe_hist) s
    LEFT JOIN (SELECT l.student_id, max(l.reporting_year) AS newest,
                      min(CASE WHEN b.cut IS NULL OR l.term > b.cut THEN l.term END) AS run_start
               FROM abe_lag l LEFT JOIN abe_break b ON b.student_id = l.student_id
               GROUP BY l.student_id) m ON m.student_id = s.student_id
),
esol_sdate AS (
    SELECT sp.student_id, min(e.registration_date) AS start_date
    FROM esol_spell sp JOIN esol_enr e ON e.student_id = sp.student_id AND e.term = sp.start_term
    GROUP BY sp.student_id
),
casas AS (
    SELECT subtest_isn, student_id, form, score, test_date,
           CASE WHEN form LIKE '%R%' THEN 'R' ELSE 'L' END AS modality
    FROM asmt WHERE test_type = 'CASA' AND score > 0
),
tabe AS (
    SELECT DISTINCT student_id, form, subject, score, test_date
    FROM asmt WHERE test_type = 'TABE' AND score > 0
),
baseline AS (
    SELECT student_id, modality, score, test_date FROM (
        SELECT c.student_id, c.modality, c.score, c.test_date,
               row_number() OVER (PARTITION BY c.student_id, c.modality
                                  ORDER BY c.test_date DESC, c.score DESC) AS rn
        FROM casas c JOIN esol_sdate d ON d.student_id = c.student_id AND c.test_date <= d.start_date
    ) WHERE rn = 1
),
desig AS (
    SELECT b.student_id,
           CASE WHEN sp.start_term < 20171 THEN 'R'
                WHEN max(b.score) FILTER (WHERE b.modality = 'R') IS NULL THEN 'L'
                WHEN max(b.score) FILTER (WHERE b.modality = 'L') IS NULL THEN 'R'
                WHEN max(b.score) FILTER (WHERE b.modality = 'L') < max(b.score) FILTER (WHERE b.modality = 'R') THEN 'L'
                ELSE 'R' END AS designation
    FROM baseline b LEFT JOIN esol_spell sp ON sp.student_id = b.student_id
    GROUP BY b.student_id, sp.start_term
),
dtests AS (
    SELECT c.student_id, c.subtest_isn, c.score, c.test_date
    FROM casas c JOIN desig d ON d.student_id = c.student_id
    WHERE c.form LIKE '%' || d.designation || '%'
),
esol_all AS (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY registration_date, section_id, course_id,
               level_code, grade_date NULLS FIRST, term, attendance_date NULLS FIRST) AS pos
    FROM esol_enr
),
esol_cur AS (
    SELECT *, row_number() OVER w AS position, lead(registration_date) OVER w AS nxt
    FROM esol_enr WHERE term = 20171
    WINDOW w AS (PARTITION BY student_id ORDER BY registration_date, section_id, course_id,
                 level_code, grade_date NULLS FIRST, term, attendance_date NULLS FIRST)
),
esol_win AS (
    SELECT c.student_id, CAST(c.position AS INTEGER) AS position, c.course_id, c.section_id, c.level_code,
           c.level, c.registration_date, a.registration_date AS window_start,
           coalesce(c.nxt, (SELECT next_begin FROM tp)) AS window_end
    FROM esol_cur c JOIN esol_all a ON a.student_id = c.student_id AND a.pos = c.position
),
esol_win_own AS (
    SELECT student_id, CAST(position AS INTEGER) AS position, course_id, section_id, level_code, level,
           registration_date, registration_date AS window_start,
           coalesce(nxt, (SELECT next_begin FROM tp)) AS window_end
    FROM esol_cur
),
esol_qual AS (
    SELECT w.* FROM esol_win w
    WHERE EXISTS (SELECT 1 FROM dtests t JOIN esol_band b ON b.level = w.level
                  WHERE t.student_id = w.student_id
                    AND t.test_date BETWEEN CAST(w.registration_date - INTERVAL 11 MONTH AS DATE) AND w.registration_date
                    AND t.score > b.lo AND t.score < b.hi)
),
esol_qual_own AS (
    SELECT w.* FROM esol_win_own w
    WHERE EXISTS (SELECT 1 FROM dtests t JOIN esol_band b ON b.level = w.level
                  WHERE t.student_id = w.student_id
                    AND t.test_date BETWEEN CAST(w.registration_date - INTERVAL 11 MONTH AS DATE) AND w.registration_date
                    AND t.score > b.lo AND t.score < b.hi)
),
esol_post AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT w.*, t.score AS posttest_score, t.test_date AS posttest_date,
               row_number() OVER (PARTITION BY w.student_id, w.position ORDER BY t.test_date DESC, t.score DESC) AS rn
        FROM esol_qual w JOIN dtests t ON t.student_id = w.student_id
                                      AND t.test_date BETWEEN w.window_start AND w.window_end
    ) WHERE rn = 1
),
esol_post_own AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT w.*, t.score AS posttest_score, t.test_date AS posttest_date,
               row_number() OVER (PARTITION BY w.student_id, w.position ORDER BY t.test_date DESC, t.score DESC) AS rn
        FROM esol_qual_own w JOIN dtests t ON t.student_id = w.student_id
                                          AND t.test_date BETWEEN w.window_start AND w.window_end
    ) WHERE rn = 1
),
esol_gain AS (
    SELECT p.student_id, p.position, b.letter, p.posttest_date AS completion_date
    FROM esol_post p JOIN esol_band b ON b.level >= p.level AND b.hi < p.posttest_score
),
esol_gain_own AS (
    SELECT p.student_id, p.position, b.letter, p.posttest_date AS completion_date
    FROM esol_post_own p JOIN esol_band b ON b.level >= p.level AND b.hi < p.posttest_score
),
esol_held AS (
    SELECT DISTINCT r.student_id, upper(trim(r.letter)) AS letter
    FROM rawd r JOIN esol_spell s ON s.student_id = r.student_id
    WHERE r.cip_code = '1532010300' AND upper(trim(r.letter)) <> 'Z'
      AND r.submission_type IS NOT NULL AND r.submission_type <> 'LE'
      AND r.term >= s.start_term AND r.term < 20171
),
esol_award AS (
    SELECT student_id, '1532010300' AS cip_code, letter, completion_date, 'ESOL' AS program, 20171 AS term
    FROM (SELECT g.*, row_number() OVER (PARTITION BY g.student_id, g.letter ORDER BY g.position) AS rn
          FROM esol_gain g
          WHERE NOT EXISTS (SELECT 1 FROM esol_held h WHERE h.student_id = g.student_id AND h.letter = g.letter))
    WHERE rn = 1
),
esol_award_own AS (
    SELECT student_id, '1532010300' AS cip_code, letter, completion_date, 'ESOL' AS program, 20171 AS term
    FROM (SELECT g.*, row_number() OVER (PARTITION BY g.student_id, g.letter ORDER BY g.position) AS rn
          FROM esol_gain_own g
          WHERE NOT EXISTS (SELECT 1 FROM esol_held h WHERE h.student_id = g.student_id AND h.letter = g.letter))
    WHERE rn = 1
),
abe_cur AS (
    SELECT *, row_number() OVER w AS position, lead(registration_date) OVER w AS nxt
    FROM abe_enr WHERE term = 20171
    WINDOW w AS (PARTITION BY student_id, subject ORDER BY registration_date, section_id, course_id,
                 level_code, grade_date NULLS FIRST, term, attendance_date NULLS FIRST)
),
abe_win AS (
    SELECT student_id, subject, CAST(position AS INTEGER) AS position, course_id, section_id, level_code, level,
           registration_date, registration_date AS window_start,
           coalesce(nxt, (SELECT next_begin FROM tp)) AS window_end
    FROM abe_cur
),
abe_qual AS (
    SELECT w.* FROM abe_win w
    WHERE EXISTS (SELECT 1 FROM tabe t JOIN abe_band b ON b.subject = w.subject AND b.level = w.level
                  WHERE t.student_id = w.student_id AND t.subject = w.subject
                    AND t.test_date BETWEEN CAST(w.registration_date - INTERVAL 12 MONTH AS DATE) AND w.registration_date
                    AND t.score > b.lo AND t.score < b.hi)
),
abe_post AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT w.*, t.score AS posttest_score, t.test_date AS posttest_date,
               row_number() OVER (PARTITION BY w.student_id, w.subject, w.position
                                  ORDER BY t.test_date DESC, t.score DESC) AS rn
        FROM abe_qual w JOIN tabe t ON t.student_id = w.student_id AND t.subject = w.subject
                                   AND t.test_date BETWEEN w.window_start AND w.window_end
    ) WHERE rn = 1
),
abe_gain AS (
    SELECT p.student_id, p.subject, p.position, b.letter, p.posttest_date AS completion_date
    FROM abe_post p JOIN abe_band b ON b.subject = p.subject AND b.level >= p.level AND b.hi < p.posttest_score
),
abe_start AS (
    SELECT coalesce(a.student_id, e.student_id) AS student_id,
           least(coalesce(a.start_term, e.start_term), coalesce(e.start_term, a.start_term)) AS start_term
    FROM abe_spell a FULL OUTER JOIN esol_spell e ON e.student_id = a.student_id
),
abe_held AS (
    SELECT DISTINCT r.student_id, upper(trim(r.letter)) AS letter
    FROM rawd r JOIN abe_start s ON s.student_id = r.student_id
    WHERE r.cip_code = '1532010200' AND upper(trim(r.letter)) <> 'Z'
      AND r.term >= s.start_term AND r.term < 20171
),
abe_award AS (
    SELECT student_id, '1532010200' AS cip_code, letter, completion_date, 'ABE' AS program, 20171 AS term
    FROM (SELECT g.*, row_number() OVER (PARTITION BY g.student_id, g.letter ORDER BY g.position) AS rn
          FROM abe_gain g
          WHERE NOT EXISTS (SELECT 1 FROM abe_held h WHERE h.student_id = g.student_id AND h.letter = g.letter))
    WHERE rn = 1
),
passing AS (
    SELECT DISTINCT upper(rtrim(c.code)) AS grade FROM codes c
    WHERE upper(rtrim(c.table_name)) = 'GRADE'
      AND EXISTS (SELECT 1 FROM code_attributes a
                  WHERE a.code_id = c.code_id AND a.position = 8 AND upper(trim(a.value)) = 'Y')
),
passed AS (
    SELECT DISTINCT student_id, course_id, grade_date FROM cls
    WHERE term = 20171 AND grade IN (SELECT grade FROM passing)
),
ladder_slot AS (
    SELECT replace(course_id, '*', '') AS prefix, seq, max(letter) AS letter FROM cat
    WHERE point_type = 'LS' AND eff_term <= 20171 AND 20171 <= end_term
      AND letter IS NOT NULL AND seq IS NOT NULL
    GROUP BY replace(course_id, '*', ''), seq
),
ladders AS (
    SELECT prefix, list(letter ORDER BY seq) AS letters FROM ladder_slot GROUP BY prefix
),
ahs_pass AS (
    SELECT * FROM passed p
    WHERE EXISTS (SELECT 1 FROM crs v WHERE v.course_id = p.course_id AND v.ics = '13202')
),
prefix_match AS (
    SELECT DISTINCT p.course_id, l.prefix
    FROM (SELECT DISTINCT course_id FROM ahs_pass) p JOIN ladders l ON starts_with(p.course_id, l.prefix)
),
cands AS (
    SELECT m.course_id, flatten(list(l.letters ORDER BY l.prefix)) AS candidates
    FROM prefix_match m JOIN ladders l ON l.prefix = m.prefix GROUP BY m.course_id
),
ahs_held AS (
    SELECT DISTINCT student_id, upper(trim(letter)) AS letter FROM rawd
    WHERE cip_code = '1532010202' AND upper(trim(letter)) <> 'Z' AND term < 20171
),
ahs_seq AS (
    SELECT p.student_id, p.course_id, p.grade_date, c.candidates,
           row_number() OVER (PARTITION BY p.student_id ORDER BY p.grade_date, p.course_id) AS k
    FROM ahs_pass p JOIN cands c ON c.course_id = p.course_id
),
ahs_fold(student_id, k, held, letter, completion_date) AS (
    SELECT s.student_id, 0,
           coalesce((SELECT list(h.letter) FROM ahs_held h WHERE h.student_id = s.student_id), []::VARCHAR[]),
           NULL::VARCHAR, NULL::DATE
    FROM (SELECT DISTINCT student_id FROM ahs_seq) s
    UNION ALL
    SELECT x.student_id, x.k, CASE WHEN x.pick IS NULL THEN x.held ELSE list_append(x.held, x.pick) END,
           x.pick, x.grade_date
    FROM (SELECT f.student_id, q.k, f.held, q.grade_date,
                 list_filter(q.candidates, lambda c: NOT list_contains(f.held, c))[1] AS pick
          FROM ahs_fold f JOIN ahs_seq q ON q.student_id = f.student_id AND q.k = f.k + 1) x
),
ahs_award AS (
    SELECT student_id, '1532010202' AS cip_code, letter, completion_date, 'AHS' AS program, 20171 AS term
    FROM ahs_fold WHERE letter IS NOT NULL
),
comp_held AS (
    SELECT DISTINCT student_id, upper(trim(letter)) AS letter FROM rawd WHERE term < 20171
),
l9_award AS (
    SELECT DISTINCT p.student_id, '1533010200' AS cip_code, k.letter, p.grade_date AS completion_date,
           'L9' AS program, 20171 AS term
    FROM passed p JOIN cat k ON k.course_id = p.course_id AND k.point_type = 'L9'
                            AND k.cip_code = '1533010200' AND k.letter IS NOT NULL
    WHERE NOT EXISTS (SELECT 1 FROM comp_held h WHERE h.student_id = p.student_id AND h.letter = k.letter)
),
le_award AS (
    SELECT DISTINCT p.student_id, '1532010303' AS cip_code, k.letter, p.grade_date AS completion_date,
           'LE' AS program, 20171 AS term
    FROM passed p JOIN cat k ON k.course_id = p.course_id AND k.point_type = 'LE'
                            AND k.cip_code = '1532010303' AND k.letter IS NOT NULL
    WHERE NOT EXISTS (SELECT 1 FROM comp_held h WHERE h.student_id = p.student_id AND h.letter = k.letter)
),
nfeed AS (
    SELECT CASE WHEN starts_with(student_id, 'D') THEN right(student_id, 9) ELSE student_id END AS student_id,
           type, letter, term
    FROM award_feed
),
feed_cols AS (
    SELECT student_id AS STDNT_ID,
           CASE WHEN type = 'AHS' THEN 'LS' WHEN starts_with(type, 'ABE') THEN 'LA' ELSE 'LE' END AS COMP_POINT_TY,
           CASE WHEN type = 'AHS' THEN '1532010202' WHEN type = 'ABE' THEN '1532010200' ELSE '1532010301' END AS CIP_CD,
           letter AS COMP_POINT_ID, term AS TRM_YR_RPTD, 'Z' AS APPRENTICE_YN,
           CASE WHEN type = 'AHS' THEN '7517' WHEN type = 'ABE' THEN '8555' ELSE '8500' END AS PGM_CD
    FROM nfeed
)
