"""Reference SQL (DuckDB dialect) for the main reports, used to test them.

Each statement reads the raw tables as views named after them and states what
a report returns in plain SQL, independent of the Spark operators. Shared
steps are written once as common table expressions and prefixed to the
statements that need them.
"""

from __future__ import annotations

from lectern.functions.text import BLANK_TOKENS

_BLANK_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in BLANK_TOKENS)

# Unicode-aware whitespace for trimming (RE2 \s is ASCII only).
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _blank(expr: str) -> str:
    return f"(CASE WHEN ({expr}) IN ({_BLANK_LIST}) THEN NULL ELSE ({expr}) END)"


def _strip(expr: str) -> str:
    return f"regexp_replace(({expr}), '^{_WS}+|{_WS}+$', '', 'g')"


def _plain(expr: str) -> str:
    t = _strip(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


_CLOCK = r"\s*[+-]?[0-9]{1,9}\s*(:\s*[+-]?[0-9]{1,9}\s*){0,2}"


def _clock_part(expr: str, i: int) -> str:
    return f"CAST(regexp_replace(string_split({expr}, ':')[{i}], '\\s', '', 'g') AS BIGINT)"


def _seconds(expr: str) -> str:
    p1, p2, p3 = (_clock_part(expr, i) for i in (1, 2, 3))
    return (
        f"(CASE WHEN {expr} IS NULL THEN 0 WHEN regexp_full_match({expr}, '{_CLOCK}') THEN "
        f"(CASE len(string_split({expr}, ':')) WHEN 1 THEN {p1} WHEN 2 THEN {p1} * 60 + {p2} "
        f"ELSE ({p1} * 60 + {p2}) * 60 + {p3} END) END)"
    )


def _clock_ok(expr: str) -> str:
    return f"({expr} IS NULL OR regexp_full_match({expr}, '{_CLOCK}'))"


def _category(expr: str) -> str:
    b = _strip(f"regexp_replace({expr}, '\\([0-9]+\\)$', '')")
    return (
        f"(CASE WHEN contains({b}, ':') THEN {_strip(f'split_part({b}, chr(58), 1)')} "
        f"WHEN contains({b}, '-') THEN {_strip(f'split_part({b}, chr(45), 1)')} "
        f"ELSE regexp_extract({b}, '^(\\S*)', 1) END)"
    )


_NOT_TEST = "NOT coalesce(contains(first_cell, 'Student, Test'), false)"

# Typed viewing records of valid files with seconds, ratio and validity.
VIEW_RECORDS_CTE = f"""
vf AS (
  SELECT log_id, course_id, exported_at, received_at,
         list_position(header, 'Media Name') AS p1, list_position(header, 'Duration') AS p2,
         list_position(header, 'User Name') AS p3, list_position(header, 'Total View Time') AS p4,
         list_position(header, 'Average View Time') AS p5
  FROM view_log_files),
vv AS (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY exported_at, log_id) AS file_seq
  FROM vf
  WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND p3 IS NOT NULL AND p4 IS NOT NULL AND p5 IS NOT NULL),
vr AS (SELECT DISTINCT log_id, line_no, fields FROM view_rows),
rec AS (
  SELECT vv.course_id, vr.log_id, vr.line_no, vv.file_seq, vv.exported_at, vv.received_at,
         {_blank('vr.fields[vv.p1]')} AS media_name, {_blank('vr.fields[vv.p2]')} AS duration,
         {_blank('vr.fields[vv.p3]')} AS user_name, {_blank('vr.fields[vv.p4]')} AS total_view_time,
         {_blank('vr.fields[vv.p5]')} AS average_view_time
  FROM vr JOIN vv ON vr.log_id = vv.log_id),
sec0 AS (
  SELECT *, {_seconds('duration')} AS duration_s, {_seconds('total_view_time')} AS total_s,
         {_seconds('average_view_time')} AS avg_s,
         {_clock_ok('duration')} AND {_clock_ok('total_view_time')} AND {_clock_ok('average_view_time')} AS valid_times
  FROM rec),
sec AS (
  SELECT *, CASE WHEN duration_s <> 0 THEN total_s / duration_s END AS view_ratio FROM sec0),
mi AS (SELECT * FROM sec WHERE valid_times AND media_name IS NOT NULL)"""

# Per-video metrics and natural positions.
MEDIA_CTE = """,
m AS (
  SELECT course_id, media_name,
         first(duration_s ORDER BY exported_at, log_id, line_no) AS video_duration_s,
         count(DISTINCT user_name) AS unique_viewers,
         coalesce(avg(view_ratio), 0) AS avg_view_pct,
         CASE WHEN sum(duration_s) <> 0 THEN sum(total_s) / sum(duration_s) END AS total_view_pct,
         sum(total_s) AS total_view_time_s, avg(avg_s) AS avg_view_time_s, avg(total_s) AS avg_total_view_time_s
  FROM mi GROUP BY course_id, media_name),
mk AS (
  SELECT *, regexp_split_to_array(lower(media_name), '[0-9]+') AS tx,
         regexp_extract_all(media_name, '[0-9]+') AS dg
  FROM m),
mo AS (
  SELECT *, row_number() OVER (
           PARTITION BY course_id
           ORDER BY list_transform(range(1, len(tx) + 1),
                      lambda i: {'t': tx[i], 'l': coalesce(length(ltrim(dg[i], '0')), -1),
                            'd': coalesce(ltrim(dg[i], '0'), '')}),
                    media_name) AS position
  FROM mk),
mf AS (
  SELECT course_id, count(*) AS n, avg(video_duration_s) AS d, avg(unique_viewers) AS u,
         avg(avg_view_pct) AS a, avg(total_view_pct) AS t, avg(total_view_time_s) AS tt,
         avg(avg_view_time_s) AS av, avg(avg_total_view_time_s) AS att
  FROM mo GROUP BY course_id),
ms AS (
  SELECT course_id, CAST(position AS INTEGER) AS position, 'media' AS row_kind, media_name AS media_title,
         CAST(video_duration_s AS DOUBLE) AS video_duration_s, CAST(unique_viewers AS DOUBLE) AS unique_viewers,
         CAST(avg_view_pct AS DOUBLE) AS avg_view_pct, CAST(total_view_pct AS DOUBLE) AS total_view_pct,
         CAST(total_view_time_s AS DOUBLE) AS total_view_time_s, CAST(avg_view_time_s AS DOUBLE) AS avg_view_time_s,
         CAST(avg_total_view_time_s AS DOUBLE) AS avg_total_view_time_s
  FROM mo
  UNION ALL
  SELECT course_id, CAST(n + 1 AS INTEGER), 'grand_total', 'Grand Total', d, u, a, t, tt, av, att FROM mf
  UNION ALL
  SELECT course_id, CAST(n + 2 AS INTEGER), 'average', 'Average Video Length and Watch Time',
         d, NULL, a, t, tt, av, att FROM mf)"""

# Cleaned gradebook cells, roster, assignment columns and scores.
GRADEBOOK_CTE = f"""
gf AS (
  SELECT gradebook_id, course_id, exported_at, header,
         list_position(header, 'Section') AS p_sec, list_position(header, 'Final Grade') AS p_fg
  FROM gradebook_files),
gr AS (SELECT DISTINCT gradebook_id, row_no, fields FROM gradebook_rows),
grec AS (
  SELECT gf.course_id, gr.gradebook_id, gr.row_no, gr.fields, gf.header, gf.exported_at, gf.p_sec, gf.p_fg,
         {_blank('gr.fields[1]')} AS first_cell
  FROM gr JOIN gf ON gr.gradebook_id = gf.gradebook_id),
gi AS (
  SELECT course_id, gradebook_id, exported_at, row_no, fields, header, first_cell,
         unnest(range(1, len(header) + 1)) AS i
  FROM grec),
cells AS (
  SELECT course_id, gradebook_id, exported_at, row_no, CAST(i - 1 AS INTEGER) AS col_ord,
         header[i] AS header_name, {_blank('fields[i]')} AS raw, first_cell
  FROM gi),
f1 AS (
  SELECT * FROM cells
  WHERE {_NOT_TEST}
    AND NOT coalesce(header_name IN ('Student', 'ID', 'SIS User ID', 'SIS Login ID', 'Current Grade',
                                     'Unposted Current Grade', 'Unposted Final Grade'), false)),
prof AS (
  SELECT gradebook_id, col_ord, any_value(header_name) AS header_name,
         max(CASE WHEN row_no = 1 THEN raw END) AS points_raw,
         coalesce(bool_or(row_no >= 2 AND coalesce({_plain('raw')}, 0) <> 0), false) AS has_score
  FROM f1 GROUP BY gradebook_id, col_ord),
kept AS (
  SELECT * FROM prof WHERE has_score OR coalesce(header_name IN ('Section', 'Final Grade'), false)),
clean AS (
  SELECT f1.* FROM f1 JOIN kept ON f1.gradebook_id = kept.gradebook_id AND f1.col_ord = kept.col_ord),
live AS (SELECT DISTINCT gradebook_id FROM kept),
st AS (
  SELECT course_id, gradebook_id, row_no, first_cell AS student,
         {_blank('fields[p_sec]')} AS section, {_blank('fields[p_fg]')} AS final_grade,
         p_sec IS NOT NULL AS has_section, p_fg IS NOT NULL AS has_final_grade
  FROM grec
  WHERE row_no >= 2 AND {_NOT_TEST} AND gradebook_id IN (SELECT gradebook_id FROM live)),
asg AS (
  SELECT gradebook_id, col_ord, header_name AS assignment, points_raw,
         CASE WHEN {_plain('points_raw')} <> 0 THEN {_plain('points_raw')} END AS points,
         {_category('header_name')} AS category,
         regexp_replace(header_name, '\\([0-9]+\\)$', '') AS label
  FROM prof
  WHERE has_score AND NOT coalesce(header_name IN ('Section', 'Final Grade'), false)),
sc0 AS (
  SELECT c.course_id, c.gradebook_id, c.row_no, c.col_ord, c.first_cell, c.raw, a.points,
         {_plain(f"replace({_strip('c.raw')}, '%', '')")} AS score,
         coalesce(upper({_strip('c.raw')}) IN ('EX', 'EXCUSED'), false) AS excused
  FROM f1 c JOIN asg a ON c.gradebook_id = a.gradebook_id AND c.col_ord = a.col_ord
  WHERE c.row_no >= 2),
sc AS (
  SELECT sc0.*, score / points * 100 AS pct, score IS NULL AS missing,
         st.section, st.has_section, st.final_grade
  FROM sc0 JOIN st ON sc0.gradebook_id = st.gradebook_id AND sc0.row_no = st.row_no)"""

# Report path: filled, coerced values and points per assignment column.
REPORT_CTE = f""",
rv AS (
  SELECT c.gradebook_id, c.row_no, c.col_ord, c.raw,
         CASE WHEN c.raw IS NULL OR {_strip('c.raw')} = '' THEN '0' ELSE c.raw END AS filled
  FROM clean c JOIN asg a ON c.gradebook_id = a.gradebook_id AND c.col_ord = a.col_ord
  WHERE c.row_no >= 1),
rc AS (
  SELECT *, {_plain("replace(filled, ',', '')")} AS value FROM rv),
rp AS (
  SELECT gradebook_id, col_ord,
         max(CASE WHEN row_no = 1 THEN raw END) AS praw,
         max(CASE WHEN row_no = 1 THEN value END) AS pval,
         max(CASE WHEN row_no = 1 AND value IS NULL THEN filled END) AS ptext,
         max(CASE WHEN row_no >= 2 THEN value END) AS top
  FROM rc GROUP BY gradebook_id, col_ord),
pts AS (
  SELECT gradebook_id, col_ord,
         CASE WHEN coalesce(contains(praw, '(read only)'), false) THEN top ELSE pval END AS points,
         CASE WHEN coalesce(contains(praw, '(read only)'), false)
              THEN (CASE WHEN top IS NULL THEN praw END) ELSE ptext END AS points_text,
         coalesce(contains(praw, '(read only)'), false) AND top IS NOT NULL AS inferred
  FROM rp)"""

VIEW_LOG_HEADER_AUDIT = """
SELECT log_id, course_id, file_name, missing_columns, len(missing_columns) = 0 AS valid
FROM (
  SELECT log_id, course_id, file_name,
         list_filter(['Media Name', 'Duration', 'User Name', 'Total View Time', 'Average View Time'],
                     lambda c: list_position(header, c) IS NULL) AS missing_columns
  FROM view_log_files)
"""

VIEW_LOG_INGEST = f"""
WITH {VIEW_RECORDS_CTE}
SELECT course_id, log_id, line_no, CAST(file_seq AS INTEGER) AS file_seq, exported_at, received_at,
       media_name, duration, user_name, total_view_time, average_view_time
FROM rec
"""

VIEW_SECONDS = f"""
WITH {VIEW_RECORDS_CTE}
SELECT course_id, log_id, line_no, duration_s, total_s, avg_s, view_ratio, valid_times FROM sec
"""

MEDIA_SUMMARY = f"""
WITH {VIEW_RECORDS_CTE}{MEDIA_CTE}
SELECT * FROM ms
"""

MEDIA_VIEW_PCT = f"""
WITH {VIEW_RECORDS_CTE}{MEDIA_CTE}
SELECT course_id, media_name AS media_title, avg_view_pct, total_view_pct FROM m
"""

MEDIA_UNIQUE_VIEWERS = f"""
WITH {VIEW_RECORDS_CTE}
SELECT course_id, media_name AS media_title, count(DISTINCT user_name) AS unique_viewers, count(*) AS records
FROM mi GROUP BY course_id, media_name
"""

MEDIA_FIRST_DURATION = f"""
WITH {VIEW_RECORDS_CTE}
SELECT course_id, media_name AS media_title,
       first(duration_s ORDER BY file_seq, line_no) AS video_duration_s,
       count(DISTINCT duration_s) AS distinct_durations
FROM mi GROUP BY course_id, media_name
"""

MEDIA_NATURAL_ORDER = f"""
WITH {VIEW_RECORDS_CTE}{MEDIA_CTE}
SELECT course_id, media_name AS media_title, CAST(position AS INTEGER) AS position FROM mo
"""

COURSE_VIEW_TOTALS = f"""
WITH {VIEW_RECORDS_CTE},
fa AS (
  SELECT course_id,
         count(*) FILTER (WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND p3 IS NOT NULL AND p4 IS NOT NULL
                          AND p5 IS NOT NULL) AS valid_files,
         count(*) FILTER (WHERE p1 IS NULL OR p2 IS NULL OR p3 IS NULL OR p4 IS NULL OR p5 IS NULL) AS invalid_files
  FROM vf GROUP BY course_id),
ra AS (
  SELECT course_id, count(*) AS records, count(*) FILTER (WHERE NOT valid_times) AS rejected,
         count(DISTINCT media_name) FILTER (WHERE valid_times) AS videos,
         count(DISTINCT user_name) FILTER (WHERE valid_times) AS viewers,
         sum(total_s) FILTER (WHERE valid_times) AS total_view_time_s
  FROM sec GROUP BY course_id)
SELECT c.course_id, coalesce(valid_files, 0) AS valid_files, coalesce(invalid_files, 0) AS invalid_files,
       coalesce(records, 0) AS records, coalesce(rejected, 0) AS rejected, coalesce(videos, 0) AS videos,
       coalesce(viewers, 0) AS viewers, CAST(coalesce(total_view_time_s, 0) AS BIGINT) AS total_view_time_s
FROM courses c LEFT JOIN fa ON c.course_id = fa.course_id LEFT JOIN ra ON c.course_id = ra.course_id
"""

LATE_VIEW_LOGS = """
SELECT f.log_id, f.course_id, f.exported_at, f.received_at, count(*) AS overtaken_by,
       CAST(trunc(epoch_us(f.received_at) / 1e6 - epoch_us(f.exported_at) / 1e6) AS BIGINT) AS delay_s
FROM view_log_files f JOIN view_log_files g
  ON g.course_id = f.course_id AND g.received_at < f.received_at
 AND (g.exported_at > f.exported_at OR (g.exported_at = f.exported_at AND g.log_id > f.log_id))
GROUP BY f.log_id, f.course_id, f.exported_at, f.received_at
"""

GRADEBOOK_INGEST = f"""
WITH {GRADEBOOK_CTE}
SELECT course_id, gradebook_id, exported_at, row_no, col_ord, header_name AS header, raw, first_cell FROM cells
"""

GRADEBOOK_CLEAN = f"""
WITH {GRADEBOOK_CTE}
SELECT course_id, gradebook_id, row_no, col_ord, header_name AS header, raw, first_cell FROM clean
"""

GRADEBOOK_STUDENTS = f"""
WITH {GRADEBOOK_CTE}
SELECT course_id, gradebook_id, row_no, student, section, final_grade FROM st
"""

GRADEBOOK_ASSIGNMENTS = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, col_ord, assignment, points_raw, points, category, label, left(label, 18) AS short_label
FROM asg
"""

GRADEBOOK_SCORES = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, row_no, col_ord, score, pct, missing, excused FROM sc
"""

ASSIGNMENT_MEANS = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, col_ord, avg(coalesce(pct, 0)) AS incl_missing, avg(pct) AS excl_missing
FROM sc GROUP BY gradebook_id, col_ord
"""

ASSIGNMENT_CORRELATIONS = f"""
WITH {GRADEBOOK_CTE},
done AS (SELECT gradebook_id, row_no, col_ord, pct FROM sc WHERE pct IS NOT NULL AND pct <> 0),
cols AS (
  SELECT gradebook_id, col_ord FROM asg
  WHERE gradebook_id IN (SELECT gradebook_id FROM st)
    AND gradebook_id IN (SELECT gradebook_id FROM asg GROUP BY gradebook_id HAVING count(*) >= 2)),
pairs AS (
  SELECT a.gradebook_id, a.col_ord AS col_a, b.col_ord AS col_b, a.pct AS x, b.pct AS y
  FROM done a JOIN done b ON a.gradebook_id = b.gradebook_id AND a.row_no = b.row_no),
stats AS (
  SELECT gradebook_id, col_a, col_b, count(*) AS n,
         CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
              THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r
  FROM pairs GROUP BY gradebook_id, col_a, col_b)
SELECT a.gradebook_id, a.col_ord AS col_a, b.col_ord AS col_b, coalesce(s.n, 0) AS n,
       CASE WHEN s.r IS NULL THEN NULL WHEN a.col_ord = b.col_ord THEN 1.0
            ELSE greatest(least(s.r, 1.0), -1.0) END AS r
FROM cols a JOIN cols b ON a.gradebook_id = b.gradebook_id
LEFT JOIN stats s ON s.gradebook_id = a.gradebook_id AND s.col_a = a.col_ord AND s.col_b = b.col_ord
"""

GRADEBOOK_KPIS = f"""
WITH {GRADEBOOK_CTE},
ks AS (
  SELECT * FROM st WHERE NOT has_section OR coalesce(section = 'North', false)),
kc AS (
  SELECT a.gradebook_id, a.col_ord FROM asg a
  WHERE a.category IN ('Quiz', 'HW')
     OR NOT EXISTS (SELECT 1 FROM asg b WHERE b.gradebook_id = a.gradebook_id AND b.category IN ('Quiz', 'HW'))),
g AS (SELECT gradebook_id, bool_or(has_final_grade) AS has_fg FROM st GROUP BY gradebook_id),
kk AS (
  SELECT gradebook_id, count(*) AS students,
         count(DISTINCT final_grade) + max(CASE WHEN final_grade IS NULL THEN 1 ELSE 0 END) AS distinct_grades,
         count(*) FILTER (WHERE final_grade = 'F') AS f_exact
  FROM ks GROUP BY gradebook_id),
na AS (SELECT gradebook_id, count(*) AS assignments FROM kc GROUP BY gradebook_id)
SELECT g.gradebook_id, coalesce(kk.students, 0) AS students, coalesce(na.assignments, 0) AS assignments,
       CASE WHEN g.has_fg THEN coalesce(kk.distinct_grades, 0) END AS distinct_grades,
       CASE WHEN g.has_fg THEN coalesce(kk.f_exact, 0) END AS f_exact
FROM g LEFT JOIN kk ON g.gradebook_id = kk.gradebook_id LEFT JOIN na ON g.gradebook_id = na.gradebook_id
"""

REPORT_POINTS = f"""
WITH {GRADEBOOK_CTE}{REPORT_CTE}
SELECT gradebook_id, col_ord, points, points_text, inferred FROM pts
"""

REPORT_AVERAGES = f"""
WITH {GRADEBOOK_CTE}{REPORT_CTE},
av AS (
  SELECT p.gradebook_id, p.col_ord,
         CASE WHEN p.points <> 0 THEN avg(r.value) / p.points END AS average,
         CASE WHEN p.points <> 0 THEN avg(r.value) FILTER (WHERE r.value > 0) / p.points END AS avg_nonzero
  FROM pts p LEFT JOIN rc r ON r.gradebook_id = p.gradebook_id AND r.col_ord = p.col_ord AND r.row_no >= 2
  GROUP BY p.gradebook_id, p.col_ord, p.points)
SELECT gradebook_id, col_ord, average, avg_nonzero,
       CASE WHEN round(average, 12) > 0.9 THEN 'green' WHEN round(average, 12) >= 0.8 THEN 'yellow'
            WHEN round(average, 12) < 0.8 THEN 'red' END AS average_band,
       CASE WHEN round(avg_nonzero, 12) > 0.9 THEN 'green' WHEN round(avg_nonzero, 12) >= 0.8 THEN 'yellow'
            WHEN round(avg_nonzero, 12) < 0.8 THEN 'red' END AS avg_nonzero_band
FROM av
"""

REPORT_FAIL_RATE = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, count(*) AS students, count(*) FILTER (WHERE upper(final_grade) = 'F') AS f_count,
       count(*) FILTER (WHERE upper(final_grade) = 'F') / count(*) AS f_rate
FROM st WHERE has_final_grade GROUP BY gradebook_id
"""

MISSING_WORK_BY_ASSIGNMENT = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, col_ord, count(*) AS students,
       count(*) FILTER (WHERE missing AND NOT excused) AS missing,
       count(*) FILTER (WHERE excused) AS excused,
       count(*) FILTER (WHERE score = 0) AS zeros,
       (count(*) FILTER (WHERE missing AND NOT excused) + count(*) FILTER (WHERE excused)) / count(*) AS missing_rate
FROM sc GROUP BY gradebook_id, col_ord
"""

SCORE_HISTOGRAM = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, col_ord,
       CAST(CASE WHEN pct < 0 THEN 0 WHEN pct >= 100 THEN 10 ELSE floor(pct / 10) END AS INTEGER) AS bucket,
       count(*) AS cells
FROM sc WHERE pct IS NOT NULL GROUP BY ALL
"""

TERM_FAIL_RATES = f"""
WITH {GRADEBOOK_CTE},
fr AS (
  SELECT gradebook_id, count(*) AS students, count(*) FILTER (WHERE upper(final_grade) = 'F') AS f_count
  FROM st WHERE has_final_grade GROUP BY gradebook_id),
latest AS (
  SELECT course_id, arg_max(gradebook_id, (exported_at, gradebook_id)) AS gradebook_id
  FROM gradebook_files GROUP BY course_id),
pc AS (
  SELECT c.term_code, fr.students, fr.f_count
  FROM courses c JOIN latest l ON c.course_id = l.course_id JOIN fr ON fr.gradebook_id = l.gradebook_id),
pt AS (
  SELECT term_code, count(*) AS courses, sum(students) AS students, sum(f_count) AS f_count
  FROM pc GROUP BY term_code)
SELECT t.term_code, coalesce(pt.courses, 0) AS courses, CAST(coalesce(pt.students, 0) AS BIGINT) AS students,
       CAST(coalesce(pt.f_count, 0) AS BIGINT) AS f_count,
       CASE WHEN coalesce(pt.students, 0) > 0 THEN pt.f_count / pt.students END AS f_rate
FROM course_terms t LEFT JOIN pt ON t.term_code = pt.term_code
"""

STUDENT_LATEST_STANDING = f"""
WITH {GRADEBOOK_CTE},
cand AS (
  SELECT course_id, {_strip(_blank('fields[list_position(header, ' + "'ID'" + ')]'))} AS student_id,
         first_cell AS student, {_blank('fields[p_sec]')} AS section,
         {_plain(_blank('fields[list_position(header, ' + "'Current Score'" + ')]'))} AS current_score,
         {_blank('fields[p_fg]')} AS final_grade, gradebook_id, exported_at, row_no
  FROM grec WHERE row_no >= 2 AND {_NOT_TEST}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY course_id, student_id
                               ORDER BY exported_at DESC, gradebook_id DESC, row_no) AS rk
  FROM cand WHERE student_id IS NOT NULL AND student_id <> '')
SELECT course_id, student_id, student, section, current_score, final_grade, gradebook_id, exported_at
FROM ranked WHERE rk = 1
"""

VIEW_TIME_REJECTS = f"""
WITH {VIEW_RECORDS_CTE}
SELECT course_id, log_id, line_no,
       list_filter([CASE WHEN NOT {_clock_ok('duration')} THEN 'Duration' END,
                    CASE WHEN NOT {_clock_ok('total_view_time')} THEN 'Total View Time' END,
                    CASE WHEN NOT {_clock_ok('average_view_time')} THEN 'Average View Time' END],
                   lambda x: x IS NOT NULL) AS bad_columns,
       duration, total_view_time, average_view_time
FROM sec WHERE NOT valid_times
"""

VIEW_LOG_REPEAT_LINES = f"""
WITH {VIEW_RECORDS_CTE}
SELECT log_id, media_name, duration, user_name, total_view_time, average_view_time,
       count(DISTINCT line_no) AS lines, min(line_no) AS first_line
FROM rec GROUP BY log_id, media_name, duration, user_name, total_view_time, average_view_time
HAVING count(DISTINCT line_no) >= 2
"""

MEDIA_FOOTERS = f"""
WITH {VIEW_RECORDS_CTE}{MEDIA_CTE}
SELECT course_id, row_kind, media_title, video_duration_s, unique_viewers, avg_view_pct, total_view_pct,
       total_view_time_s, avg_view_time_s, avg_total_view_time_s
FROM ms WHERE row_kind <> 'media'
"""

MEDIA_ENGAGEMENT_SERIES = f"""
WITH {VIEW_RECORDS_CTE}{MEDIA_CTE}
SELECT course_id, position, media_title, avg_view_pct, CAST(unique_viewers AS BIGINT) AS unique_viewers
FROM ms WHERE row_kind = 'media'
"""

MEDIA_RELATIVE_SCALE = f"""
WITH {VIEW_RECORDS_CTE}{MEDIA_CTE},
t AS (
  SELECT *, min(video_duration_s) OVER w AS d0, max(video_duration_s) OVER w AS d1,
         min(avg_view_pct) OVER w AS p0, max(avg_view_pct) OVER w AS p1
  FROM ms WHERE row_kind = 'media' WINDOW w AS (PARTITION BY course_id))
SELECT course_id, position, media_title,
       CASE WHEN d1 <> d0 THEN (video_duration_s - d0) / (d1 - d0) END AS duration_scale,
       CASE WHEN p1 <> p0 THEN (avg_view_pct - p0) / (p1 - p0) END AS view_pct_scale
FROM t
"""

MEDIA_TOP_VIEWED = f"""
WITH {VIEW_RECORDS_CTE}{MEDIA_CTE},
t AS (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY unique_viewers DESC, position) AS rk
  FROM ms WHERE row_kind = 'media')
SELECT course_id, CAST(rk AS INTEGER) AS rank, media_title, CAST(unique_viewers AS BIGINT) AS unique_viewers,
       avg_view_pct, position
FROM t WHERE rk <= 5
"""

MEDIA_DURATION_CONFLICTS = f"""
WITH {VIEW_RECORDS_CTE},
ft AS (
  SELECT course_id, media_name, first(duration_s ORDER BY file_seq, line_no) AS reported
  FROM mi GROUP BY course_id, media_name HAVING count(DISTINCT duration_s) >= 2)
SELECT mi.course_id, mi.media_name AS media_title, mi.duration_s, count(*) AS records,
       any_value(mi.duration_s = ft.reported) AS is_reported
FROM mi JOIN ft ON mi.course_id = ft.course_id AND mi.media_name = ft.media_name
GROUP BY mi.course_id, mi.media_name, mi.duration_s
"""

MEDIA_VIEW_RATIO_HISTOGRAM = f"""
WITH {VIEW_RECORDS_CTE},
b AS (
  SELECT course_id, media_name,
         CAST(CASE WHEN view_ratio >= 1 THEN 10 ELSE floor(view_ratio * 10) END AS INTEGER) AS bucket, count(*) AS records
  FROM mi WHERE view_ratio IS NOT NULL GROUP BY ALL)
SELECT course_id, media_name AS media_title, bucket, records,
       records / sum(records) OVER (PARTITION BY course_id, media_name) AS share
FROM b
"""

MEDIA_VIEW_TIME_STATS = f"""
WITH {VIEW_RECORDS_CTE}
SELECT course_id, media_name AS media_title, CAST(sum(total_s) AS BIGINT) AS total_view_time_s,
       avg(avg_s) AS avg_view_time_s, avg(total_s) AS avg_total_view_time_s
FROM mi GROUP BY course_id, media_name
"""

VIEWER_ENGAGEMENT = f"""
WITH {VIEW_RECORDS_CTE}
SELECT course_id, user_name, count(DISTINCT media_name) AS videos, count(*) AS records,
       CAST(sum(total_s) AS BIGINT) AS total_view_time_s, avg(view_ratio) AS mean_view_ratio
FROM sec WHERE valid_times AND user_name IS NOT NULL GROUP BY course_id, user_name
"""

_COURSE_TOTALS_CTE = """,
ra AS (
  SELECT course_id, count(*) AS records,
         count(DISTINCT media_name) FILTER (WHERE valid_times) AS videos,
         count(DISTINCT user_name) FILTER (WHERE valid_times) AS viewers,
         sum(total_s) FILTER (WHERE valid_times) AS total_view_time_s
  FROM sec GROUP BY course_id),
gt AS (SELECT course_id, avg_view_pct AS grand FROM ms WHERE row_kind = 'grand_total'),
nv AS (SELECT course_id, count(*) AS videos FROM ms WHERE row_kind = 'media' GROUP BY course_id)"""

TERM_ENGAGEMENT = f"""
WITH {VIEW_RECORDS_CTE}{MEDIA_CTE}{_COURSE_TOTALS_CTE},
pc AS (
  SELECT c.term_code, nv.videos, ra.records, ra.total_view_time_s, gt.grand
  FROM courses c LEFT JOIN nv ON c.course_id = nv.course_id LEFT JOIN ra ON c.course_id = ra.course_id
  LEFT JOIN gt ON c.course_id = gt.course_id),
pt AS (
  SELECT term_code, count(*) FILTER (WHERE coalesce(videos, 0) > 0) AS courses_with_views,
         sum(videos) AS videos, sum(records) AS records, sum(total_view_time_s) AS tv, avg(grand) AS g
  FROM pc GROUP BY term_code)
SELECT t.term_code, coalesce(pt.courses_with_views, 0) AS courses_with_views,
       CAST(coalesce(pt.videos, 0) AS BIGINT) AS videos, CAST(coalesce(pt.records, 0) AS BIGINT) AS records,
       CAST(coalesce(pt.tv, 0) AS BIGINT) AS total_view_time_s, pt.g AS mean_avg_view_pct
FROM course_terms t LEFT JOIN pt ON t.term_code = pt.term_code
"""

COURSE_ENGAGEMENT_SCORECARD = f"""
WITH {VIEW_RECORDS_CTE}{MEDIA_CTE}{_COURSE_TOTALS_CTE}, {GRADEBOOK_CTE},
latest AS (
  SELECT course_id, arg_max(gradebook_id, (exported_at, gradebook_id)) AS gradebook_id
  FROM gradebook_files GROUP BY course_id),
ro AS (
  SELECT gradebook_id, count(*) AS n,
         CASE WHEN bool_or(has_final_grade) THEN count(*) FILTER (WHERE upper(final_grade) = 'F') / count(*) END AS f_rate
  FROM st GROUP BY gradebook_id)
SELECT c.course_id, coalesce(ra.videos, 0) AS videos, coalesce(ra.viewers, 0) AS viewers,
       CAST(coalesce(ra.total_view_time_s, 0) AS BIGINT) AS total_view_time_s, gt.grand AS mean_avg_view_pct,
       CASE WHEN l.gradebook_id IS NOT NULL THEN coalesce(ro.n, 0) END AS students, ro.f_rate
FROM courses c LEFT JOIN ra ON c.course_id = ra.course_id LEFT JOIN gt ON c.course_id = gt.course_id
LEFT JOIN latest l ON c.course_id = l.course_id LEFT JOIN ro ON ro.gradebook_id = l.gradebook_id
"""

DROP_TEST_STUDENTS = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, row_no, col_ord, header_name AS header, raw, first_cell FROM cells WHERE {_NOT_TEST}
"""

DROP_IDENTITY_COLUMNS = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, row_no, col_ord, header_name AS header, raw, first_cell FROM cells
WHERE NOT coalesce(header_name IN ('Student', 'ID', 'SIS User ID', 'SIS Login ID', 'Current Grade',
                                   'Unposted Current Grade', 'Unposted Final Grade'), false)
"""

DROP_EMPTY_COLUMNS = f"""
WITH {GRADEBOOK_CTE},
nt AS (SELECT * FROM cells WHERE {_NOT_TEST}),
kc AS (
  SELECT gradebook_id, col_ord FROM nt GROUP BY gradebook_id, col_ord
  HAVING coalesce(bool_or(row_no >= 2 AND coalesce({_plain('raw')}, 0) <> 0), false)
      OR coalesce(bool_or(header_name IN ('Section', 'Final Grade')), false))
SELECT nt.gradebook_id, nt.row_no, nt.col_ord, nt.header_name AS header, nt.raw, nt.first_cell
FROM nt JOIN kc ON nt.gradebook_id = kc.gradebook_id AND nt.col_ord = kc.col_ord
"""

ASSIGNMENT_CATEGORIES = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, col_ord, assignment, category FROM asg
"""

ASSIGNMENT_LABELS = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, col_ord, label, left(label, 18) AS short_label FROM asg
"""

GRADEBOOK_PREVIEW = f"""
WITH {GRADEBOOK_CTE},
lr AS (
  SELECT gradebook_id, row_no, row_number() OVER (PARTITION BY gradebook_id ORDER BY row_no) AS rk
  FROM grec WHERE {_NOT_TEST} AND gradebook_id IN (SELECT gradebook_id FROM live))
SELECT c.gradebook_id, c.row_no, c.col_ord, c.header_name AS header, c.raw
FROM clean c JOIN lr ON c.gradebook_id = lr.gradebook_id AND c.row_no = lr.row_no WHERE lr.rk <= 20
"""

GRADEBOOK_FILE_AUDIT = f"""
WITH pr AS (
  SELECT gradebook_id, row_no, count(*) AS copies, min(len(fields)) AS nf, any_value(fields[1]) AS f0
  FROM gradebook_rows GROUP BY gradebook_id, row_no),
p2 AS (
  SELECT pr.*, {_blank('pr.f0')} AS fc, len(g.header) AS hl
  FROM pr JOIN gradebook_files g ON pr.gradebook_id = g.gradebook_id),
ag AS (
  SELECT gradebook_id, count(*) AS records, sum(copies) - count(*) AS redelivered,
         count(*) FILTER (WHERE nf < hl) AS truncated,
         count(*) FILTER (WHERE row_no >= 2) AS student_records,
         count(*) FILTER (WHERE row_no >= 2 AND coalesce(contains(fc, 'Student, Test'), false)) AS test_students,
         coalesce(bool_or(row_no = 1 AND coalesce({_strip('fc')} = 'Points Possible', false)), false) AS points_row_ok
  FROM p2 GROUP BY gradebook_id),
rp AS (
  SELECT gradebook_id, count(*) AS repeated_names FROM (
    SELECT gradebook_id, fc FROM p2
    WHERE row_no >= 2 AND NOT coalesce(contains(fc, 'Student, Test'), false) AND fc IS NOT NULL
    GROUP BY gradebook_id, fc HAVING count(*) >= 2) GROUP BY gradebook_id)
SELECT f.gradebook_id, f.course_id, coalesce(records, 0) AS records, CAST(coalesce(redelivered, 0) AS BIGINT) AS redelivered,
       coalesce(truncated, 0) AS truncated, coalesce(student_records, 0) AS student_records,
       coalesce(test_students, 0) AS test_students, coalesce(repeated_names, 0) AS repeated_names,
       coalesce(points_row_ok, false) AS points_row_ok,
       list_position(f.header, 'Final Grade') IS NOT NULL AS has_final_grade,
       list_position(f.header, 'Section') IS NOT NULL AS has_section,
       coalesce(points_row_ok, false) AND coalesce(student_records, 0) > coalesce(test_students, 0) AS usable
FROM gradebook_files f LEFT JOIN ag ON f.gradebook_id = ag.gradebook_id LEFT JOIN rp ON f.gradebook_id = rp.gradebook_id
"""

SECTION_FILTER = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, row_no, col_ord, score, pct, missing, excused FROM sc
WHERE NOT has_section OR coalesce(section = 'North', false)
"""

_CATEGORY_KEPT = """,
kcat AS (
  SELECT a.gradebook_id, a.col_ord, a.category FROM asg a
  WHERE coalesce(a.category IN ('Quiz', 'HW'), false)
     OR NOT EXISTS (SELECT 1 FROM asg b WHERE b.gradebook_id = a.gradebook_id AND b.category IN ('Quiz', 'HW')))"""

CATEGORY_FILTER = f"""
WITH {GRADEBOOK_CTE}{_CATEGORY_KEPT}
SELECT gradebook_id, col_ord, category FROM kcat
"""

ASSIGNMENT_RANKING = f"""
WITH {GRADEBOOK_CTE},
mn AS (
  SELECT gradebook_id, col_ord, avg(coalesce(pct, 0)) AS incl_missing, avg(pct) AS excl_missing
  FROM sc GROUP BY gradebook_id, col_ord)
SELECT mn.gradebook_id,
       CAST(row_number() OVER (PARTITION BY mn.gradebook_id ORDER BY incl_missing, mn.col_ord) AS INTEGER) AS position,
       mn.col_ord, a.label, incl_missing, excl_missing
FROM mn JOIN asg a ON mn.gradebook_id = a.gradebook_id AND mn.col_ord = a.col_ord
"""

STATUS_MATRIX = f"""
WITH {GRADEBOOK_CTE}
SELECT sc.gradebook_id, sc.row_no, sc.first_cell AS student, sc.col_ord, a.label,
       CASE WHEN excused THEN 0.5 WHEN missing THEN 1.0 ELSE 0.0 END AS status
FROM sc JOIN asg a ON sc.gradebook_id = a.gradebook_id AND sc.col_ord = a.col_ord
"""

STUDENT_TRAJECTORIES = f"""
WITH {GRADEBOOK_CTE},
names AS (
  SELECT DISTINCT student FROM (
    SELECT student, row_number() OVER (PARTITION BY gradebook_id ORDER BY row_no) AS rk FROM st)
  WHERE rk <= 2 AND student IS NOT NULL),
picks AS (
  SELECT gradebook_id, student, min(row_no) AS row_no FROM st WHERE student IN (SELECT student FROM names)
  GROUP BY gradebook_id, student)
SELECT p.gradebook_id, p.student, p.row_no, sc.col_ord, a.label, sc.pct
FROM picks p JOIN sc ON sc.gradebook_id = p.gradebook_id AND sc.row_no = p.row_no
JOIN asg a ON a.gradebook_id = sc.gradebook_id AND a.col_ord = sc.col_ord
"""

FILTER_OPTIONS = f"""
WITH {GRADEBOOK_CTE},
secs AS (SELECT DISTINCT gradebook_id, section AS value FROM st WHERE section IS NOT NULL AND section <> ''),
cats AS (SELECT DISTINCT gradebook_id, category AS value FROM asg)
SELECT gradebook_id, 'section' AS facet,
       CAST(row_number() OVER (PARTITION BY gradebook_id ORDER BY value) AS INTEGER) AS position, value FROM secs
UNION ALL
SELECT gradebook_id, 'category', CAST(row_number() OVER (PARTITION BY gradebook_id ORDER BY value) AS INTEGER), value
FROM cats
UNION ALL
SELECT gradebook_id, 'student', CAST(row_number() OVER (PARTITION BY gradebook_id ORDER BY row_no) AS INTEGER), student
FROM st WHERE student IS NOT NULL
"""

CATEGORY_MEANS = f"""
WITH {GRADEBOOK_CTE}
SELECT sc.gradebook_id, a.category, count(DISTINCT sc.col_ord) AS assignments, count(*) AS cells,
       avg(coalesce(pct, 0)) AS incl_missing, avg(pct) AS excl_missing
FROM sc JOIN asg a ON sc.gradebook_id = a.gradebook_id AND sc.col_ord = a.col_ord
GROUP BY sc.gradebook_id, a.category
"""

MISSING_WORK_BY_STUDENT = f"""
WITH {GRADEBOOK_CTE},
w AS (
  SELECT gradebook_id, row_no, count(*) AS assignments,
         count(*) FILTER (WHERE missing AND NOT excused) AS missing,
         count(*) FILTER (WHERE excused) AS excused, count(*) FILTER (WHERE score = 0) AS zeros
  FROM sc GROUP BY gradebook_id, row_no)
SELECT st.gradebook_id, st.row_no, st.student, coalesce(assignments, 0) AS assignments,
       coalesce(missing, 0) AS missing, coalesce(excused, 0) AS excused, coalesce(zeros, 0) AS zeros
FROM st LEFT JOIN w ON st.gradebook_id = w.gradebook_id AND st.row_no = w.row_no
"""

SECTION_ASSIGNMENT_MEANS = f"""
WITH {GRADEBOOK_CTE},
ns AS (SELECT gradebook_id, section, count(*) AS students FROM st
       WHERE has_section AND section IS NOT NULL GROUP BY gradebook_id, section)
SELECT sc.gradebook_id, sc.section, sc.col_ord, any_value(ns.students) AS students,
       avg(coalesce(pct, 0)) AS incl_missing, avg(pct) AS excl_missing
FROM sc JOIN ns ON sc.gradebook_id = ns.gradebook_id AND sc.section = ns.section
GROUP BY sc.gradebook_id, sc.section, sc.col_ord
"""

GRADEBOOK_DASHBOARD = f"""
WITH {GRADEBOOK_CTE}{_CATEGORY_KEPT},
ks AS (SELECT * FROM sc WHERE NOT has_section OR coalesce(section = 'North', false)),
mn AS (SELECT gradebook_id, col_ord, avg(coalesce(pct, 0)) AS incl_missing, avg(pct) AS excl_missing
       FROM ks GROUP BY gradebook_id, col_ord),
kst AS (SELECT * FROM st WHERE NOT has_section OR coalesce(section = 'North', false)),
kp AS (
  SELECT g.gradebook_id, count(kst.row_no) AS students,
         CASE WHEN bool_or(g.has_final_grade) THEN count(*) FILTER (WHERE kst.final_grade = 'F') END AS f_exact
  FROM (SELECT DISTINCT gradebook_id, has_final_grade FROM st) g
  LEFT JOIN kst ON g.gradebook_id = kst.gradebook_id GROUP BY g.gradebook_id)
SELECT k.gradebook_id, k.col_ord,
       CAST(row_number() OVER (PARTITION BY k.gradebook_id ORDER BY mn.incl_missing NULLS FIRST, k.col_ord) AS INTEGER) AS position,
       mn.incl_missing, mn.excl_missing, kp.students, kp.f_exact
FROM kcat k JOIN kp ON k.gradebook_id = kp.gradebook_id
LEFT JOIN mn ON k.gradebook_id = mn.gradebook_id AND k.col_ord = mn.col_ord
"""

REPORT_FILL_BLANKS = f"""
WITH {GRADEBOOK_CTE}{REPORT_CTE}
SELECT gradebook_id, row_no, col_ord, raw, filled FROM rv
"""

REPORT_COERCE_VALUES = f"""
WITH {GRADEBOOK_CTE}{REPORT_CTE}
SELECT gradebook_id, row_no, col_ord, value, CASE WHEN value IS NULL THEN filled END AS text FROM rc
"""

ASSIGNMENT_BAND_COUNTS = f"""
WITH {GRADEBOOK_CTE}{REPORT_CTE},
av AS (
  SELECT p.gradebook_id, p.col_ord,
         CASE WHEN p.points <> 0 THEN avg(r.value) / p.points END AS average,
         CASE WHEN p.points <> 0 THEN avg(r.value) FILTER (WHERE r.value > 0) / p.points END AS avg_nonzero
  FROM pts p LEFT JOIN rc r ON r.gradebook_id = p.gradebook_id AND r.col_ord = p.col_ord AND r.row_no >= 2
  GROUP BY p.gradebook_id, p.col_ord, p.points),
bands AS (
  SELECT gradebook_id, 'average' AS measure,
         CASE WHEN round(average, 12) > 0.9 THEN 'green' WHEN round(average, 12) >= 0.8 THEN 'yellow'
              WHEN round(average, 12) < 0.8 THEN 'red' ELSE 'none' END AS band FROM av
  UNION ALL
  SELECT gradebook_id, 'avg_nonzero',
         CASE WHEN round(avg_nonzero, 12) > 0.9 THEN 'green' WHEN round(avg_nonzero, 12) >= 0.8 THEN 'yellow'
              WHEN round(avg_nonzero, 12) < 0.8 THEN 'red' ELSE 'none' END FROM av)
SELECT gradebook_id, measure, band, count(*) AS assignments FROM bands GROUP BY ALL
"""

SECTION_FAIL_RATES = f"""
WITH {GRADEBOOK_CTE}
SELECT gradebook_id, section, count(*) AS students, count(*) FILTER (WHERE upper(final_grade) = 'F') AS f_count,
       count(*) FILTER (WHERE upper(final_grade) = 'F') / count(*) AS f_rate
FROM st WHERE has_final_grade AND has_section GROUP BY gradebook_id, section
"""

MEDIA_REPORT_EXPORT = f"""
WITH {VIEW_RECORDS_CTE}{MEDIA_CTE},
x AS (
  SELECT *, CAST(trunc(total_view_time_s) AS BIGINT) AS n1, CAST(trunc(avg_view_time_s) AS BIGINT) AS n2,
         CAST(trunc(avg_total_view_time_s) AS BIGINT) AS n3
  FROM ms)
SELECT course_id, position, row_kind, media_title,
       coalesce(CAST(trunc(video_duration_s) AS BIGINT), 0) / 86400.0 AS duration_day,
       unique_viewers, avg_view_pct, total_view_pct,
       {{clock_n1}} AS total_view_time, {{clock_n2}} AS avg_view_time, {{clock_n3}} AS avg_total_view_time
FROM x
"""


def _clock_sql(n: str) -> str:
    d = f"floor({n} / 86400)"
    r = f"({n} - 86400 * {d})"
    hms = f"printf('%d:%02d:%02d', CAST(floor({r} / 3600) AS BIGINT), CAST(floor(({r} % 3600) / 60) AS BIGINT), CAST({r} % 60 AS BIGINT))"
    prefix = (f"CASE WHEN {d} = 0 THEN '' WHEN abs({d}) = 1 THEN printf('%d day, ', CAST({d} AS BIGINT)) "
              f"ELSE printf('%d days, ', CAST({d} AS BIGINT)) END")
    return f"(CASE WHEN {n} IS NULL THEN '' ELSE {prefix} || {hms} END)"


MEDIA_REPORT_EXPORT = MEDIA_REPORT_EXPORT.replace("{clock_n1}", _clock_sql("n1")).replace(
    "{clock_n2}", _clock_sql("n2")).replace("{clock_n3}", _clock_sql("n3"))

FINAL_GRADE_DISTRIBUTION = f"""
WITH {GRADEBOOK_CTE},
g AS (SELECT gradebook_id, final_grade, count(*) AS students FROM st WHERE has_final_grade GROUP BY ALL)
SELECT gradebook_id, final_grade, students, students / sum(students) OVER (PARTITION BY gradebook_id) AS share FROM g
"""

ASSIGNMENT_ADDITIONS = f"""
WITH {GRADEBOOK_CTE},
ex AS (
  SELECT gradebook_id, course_id, exported_at,
         lag(gradebook_id) OVER (PARTITION BY course_id ORDER BY exported_at, gradebook_id) AS previous_gradebook_id
  FROM gradebook_files)
SELECT ex.course_id, a.gradebook_id, ex.previous_gradebook_id, ex.exported_at, a.col_ord, a.assignment
FROM asg a JOIN ex ON a.gradebook_id = ex.gradebook_id
WHERE NOT EXISTS (SELECT 1 FROM asg p WHERE p.gradebook_id = ex.previous_gradebook_id AND p.assignment = a.assignment)
"""

GRADEBOOK_REPORT = f"""
WITH {GRADEBOOK_CTE}{REPORT_CTE},
pos AS (
  SELECT gradebook_id, row_no, row_number() OVER (PARTITION BY gradebook_id ORDER BY row_no) + 1 AS position
  FROM st),
nst AS (SELECT gradebook_id, count(*) AS n FROM st GROUP BY gradebook_id),
books AS (SELECT DISTINCT c.gradebook_id, coalesce(nst.n, 0) AS n
          FROM clean c LEFT JOIN nst ON c.gradebook_id = nst.gradebook_id),
roles AS (SELECT * FROM clean WHERE coalesce(header_name IN ('Section', 'Final Grade'), false) AND row_no >= 1),
av AS (
  SELECT p.gradebook_id, p.col_ord,
         CASE WHEN p.points <> 0 THEN avg(r.value) / p.points END AS average,
         CASE WHEN p.points <> 0 THEN avg(r.value) FILTER (WHERE r.value > 0) / p.points END AS avg_nonzero
  FROM pts p LEFT JOIN rc r ON r.gradebook_id = p.gradebook_id AND r.col_ord = p.col_ord AND r.row_no >= 2
  GROUP BY p.gradebook_id, p.col_ord, p.points),
fg AS (
  SELECT gradebook_id, min(col_ord) AS col_ord FROM clean WHERE header_name = 'Final Grade' GROUP BY gradebook_id),
fr AS (
  SELECT gradebook_id, count(*) AS students, count(*) FILTER (WHERE upper(final_grade) = 'F') AS f_count
  FROM st WHERE has_final_grade GROUP BY gradebook_id),
hdr AS (SELECT DISTINCT gradebook_id, col_ord, header_name FROM clean)
SELECT p.gradebook_id, 1 AS position, 'Points Possible' AS row_title, p.col_ord, a.assignment AS header,
       p.points AS value, p.points_text AS text, NULL AS band
FROM pts p JOIN asg a ON p.gradebook_id = a.gradebook_id AND p.col_ord = a.col_ord
UNION ALL
SELECT gradebook_id, 1, 'Points Possible', col_ord, header_name, NULL, raw, NULL FROM roles WHERE row_no = 1
UNION ALL
SELECT r.gradebook_id, pos.position, NULL, r.col_ord, a.assignment, r.value,
       CASE WHEN r.value IS NULL THEN r.filled END, NULL
FROM rc r JOIN pos ON r.gradebook_id = pos.gradebook_id AND r.row_no = pos.row_no
JOIN asg a ON r.gradebook_id = a.gradebook_id AND r.col_ord = a.col_ord
UNION ALL
SELECT r.gradebook_id, pos.position, NULL, r.col_ord, r.header_name, NULL, r.raw, NULL
FROM roles r JOIN pos ON r.gradebook_id = pos.gradebook_id AND r.row_no = pos.row_no
UNION ALL
SELECT av.gradebook_id, b.n + 2, 'Average', av.col_ord, h.header_name, av.average, NULL,
       CASE WHEN round(average, 12) > 0.9 THEN 'green' WHEN round(average, 12) >= 0.8 THEN 'yellow'
            WHEN round(average, 12) < 0.8 THEN 'red' END
FROM av JOIN books b ON av.gradebook_id = b.gradebook_id
JOIN hdr h ON av.gradebook_id = h.gradebook_id AND av.col_ord = h.col_ord
UNION ALL
SELECT av.gradebook_id, b.n + 3, 'Average Excluding Zeros', av.col_ord, h.header_name, av.avg_nonzero, NULL,
       CASE WHEN round(avg_nonzero, 12) > 0.9 THEN 'green' WHEN round(avg_nonzero, 12) >= 0.8 THEN 'yellow'
            WHEN round(avg_nonzero, 12) < 0.8 THEN 'red' END
FROM av JOIN books b ON av.gradebook_id = b.gradebook_id
JOIN hdr h ON av.gradebook_id = h.gradebook_id AND av.col_ord = h.col_ord
UNION ALL
SELECT fr.gradebook_id, fr.students + 4, 'Count of F', fg.col_ord, 'Final Grade', fr.f_count, NULL, NULL
FROM fr JOIN fg ON fr.gradebook_id = fg.gradebook_id
UNION ALL
SELECT fr.gradebook_id, fr.students + 5, 'Percent of F', fg.col_ord, 'Final Grade', fr.f_count / fr.students, NULL, NULL
FROM fr JOIN fg ON fr.gradebook_id = fg.gradebook_id
"""

STUDENT_SCORE_HISTORY = f"""
WITH {GRADEBOOK_CTE},
cand AS (
  SELECT course_id, {_strip(_blank('fields[list_position(header, ' + "'ID'" + ')]'))} AS student_id,
         first_cell AS student,
         {_plain(_blank('fields[list_position(header, ' + "'Current Score'" + ')]'))} AS current_score,
         {_blank('fields[p_fg]')} AS final_grade, gradebook_id, exported_at, row_no
  FROM grec WHERE row_no >= 2 AND {_NOT_TEST}),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY course_id, student_id, gradebook_id ORDER BY row_no) AS k
  FROM cand WHERE student_id IS NOT NULL AND student_id <> ''),
one AS (SELECT * FROM firsts WHERE k = 1)
SELECT course_id, student_id, gradebook_id, exported_at,
       CAST(row_number() OVER w AS INTEGER) AS export_seq, student, current_score, final_grade,
       current_score - lag(current_score) OVER w AS score_change
FROM one WINDOW w AS (PARTITION BY course_id, student_id ORDER BY exported_at, gradebook_id)
"""

# Reference SQL by report name.
# Current standing, and the viewing of the names linked to each student ID.
_NAME_KEY = f"nullif(lower({_strip('user_name')}), '')"
STUDENTS_CTE = f""",
standing AS (
  SELECT * FROM (
    SELECT course_id, {_strip(_blank('fields[list_position(header, ' + "'ID'" + ')]'))} AS student_id,
           first_cell AS student, {_blank('fields[p_sec]')} AS section,
           {_plain(_blank('fields[list_position(header, ' + "'Current Score'" + ')]'))} AS current_score,
           {_blank('fields[p_fg]')} AS final_grade, gradebook_id, exported_at, row_no
    FROM grec WHERE row_no >= 2 AND {_NOT_TEST})
  WHERE student_id <> ''
  QUALIFY row_number() OVER (PARTITION BY course_id, student_id ORDER BY exported_at DESC, gradebook_id DESC, row_no) = 1),
links AS (
  SELECT DISTINCT course_id, {_NAME_KEY} AS name_key, {_strip('student_id')} AS student_id
  FROM roster WHERE {_NAME_KEY} IS NOT NULL AND {_strip('student_id')} <> ''),
watched AS (
  SELECT l.course_id, l.student_id, count(DISTINCT s.media_name) AS videos, coalesce(sum(s.total_s), 0) AS total_view_time_s
  FROM links l
  LEFT JOIN (SELECT course_id, {_NAME_KEY} AS name_key, media_name, total_s FROM sec WHERE valid_times) s
    ON s.course_id = l.course_id AND s.name_key = l.name_key
  GROUP BY l.course_id, l.student_id)"""

STUDENT_PROFILES = f"""
WITH {VIEW_RECORDS_CTE}, {GRADEBOOK_CTE}{STUDENTS_CTE},
work AS (
  SELECT st.gradebook_id, st.row_no, avg(pct) AS mean_pct, count(sc.row_no) AS assignments,
         count(*) FILTER (WHERE sc.missing AND NOT sc.excused) AS missing, count(*) FILTER (WHERE sc.excused) AS excused
  FROM st LEFT JOIN sc ON sc.gradebook_id = st.gradebook_id AND sc.row_no = st.row_no
  GROUP BY st.gradebook_id, st.row_no)
SELECT s.course_id, s.student_id, s.student, s.section, s.current_score, s.final_grade,
       CASE WHEN s.current_score IS NOT NULL
            THEN 1 + (SELECT count(*) FROM standing o WHERE o.course_id = s.course_id AND o.current_score > s.current_score)
       END AS class_rank,
       w.mean_pct, w.assignments, w.missing, w.excused, v.student_id IS NOT NULL AS on_roster,
       coalesce(v.videos, 0) AS videos, CAST(coalesce(v.total_view_time_s, 0) AS BIGINT) AS total_view_time_s,
       (SELECT count(DISTINCT media_name) FROM mi WHERE mi.course_id = s.course_id) AS course_videos
FROM standing s
LEFT JOIN work w ON w.gradebook_id = s.gradebook_id AND w.row_no = s.row_no
LEFT JOIN watched v ON v.course_id = s.course_id AND v.student_id = s.student_id
"""

COURSE_ENGAGEMENT_EFFECT = f"""
WITH {VIEW_RECORDS_CTE}, {GRADEBOOK_CTE}{STUDENTS_CTE},
o AS (
  SELECT s.course_id, s.current_score AS y, s.final_grade, v.total_view_time_s AS t,
         CASE WHEN s.current_score IS NOT NULL THEN v.total_view_time_s END AS x
  FROM standing s JOIN watched v ON v.course_id = s.course_id AND v.student_id = s.student_id)
SELECT course_id, count(*) AS students, count(y) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r,
       avg(t) FILTER (WHERE upper(final_grade) = 'F') AS mean_view_time_f_s,
       avg(t) FILTER (WHERE upper(final_grade) <> 'F') AS mean_view_time_other_s
FROM o GROUP BY course_id
"""

# Every choice is answered on its own, by filtering students and columns.
DASHBOARD_CHOICES = f"""
WITH {GRADEBOOK_CTE},
s AS (
  SELECT DISTINCT course_id, gradebook_id, section AS pick FROM st WHERE section <> ''
  UNION ALL SELECT DISTINCT course_id, gradebook_id, NULL FROM st),
c AS (
  SELECT DISTINCT gradebook_id, category AS pick FROM asg WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT gradebook_id, NULL FROM st),
people AS (
  SELECT s.gradebook_id, s.pick, count(*) AS students,
         CASE WHEN bool_or(has_final_grade)
              THEN count(DISTINCT final_grade) + max(CASE WHEN final_grade IS NULL THEN 1 ELSE 0 END) END AS distinct_grades,
         CASE WHEN bool_or(has_final_grade) THEN count(*) FILTER (WHERE final_grade = 'F') END AS f_exact
  FROM s JOIN st ON st.gradebook_id = s.gradebook_id AND (s.pick IS NULL OR st.section = s.pick)
  GROUP BY s.gradebook_id, s.pick),
cols AS (
  SELECT c.gradebook_id, c.pick, count(asg.col_ord) AS assignments
  FROM c LEFT JOIN asg ON asg.gradebook_id = c.gradebook_id AND (c.pick IS NULL OR asg.category = c.pick)
  GROUP BY c.gradebook_id, c.pick),
marks AS (SELECT sc.*, asg.category FROM sc JOIN asg ON asg.gradebook_id = sc.gradebook_id AND asg.col_ord = sc.col_ord)
SELECT s.course_id, s.gradebook_id, s.pick AS section, c.pick AS category, any_value(p.students) AS students,
       any_value(cols.assignments) AS assignments, any_value(p.distinct_grades) AS distinct_grades,
       any_value(p.f_exact) AS f_exact, count(*) FILTER (WHERE m.missing AND NOT m.excused) AS missing,
       count(*) FILTER (WHERE m.excused) AS excused,
       avg(coalesce(m.pct, 0)) FILTER (WHERE m.row_no IS NOT NULL) AS incl_missing, avg(m.pct) AS excl_missing
FROM s JOIN c ON c.gradebook_id = s.gradebook_id
JOIN people p ON p.gradebook_id = s.gradebook_id AND p.pick IS NOT DISTINCT FROM s.pick
JOIN cols ON cols.gradebook_id = c.gradebook_id AND cols.pick IS NOT DISTINCT FROM c.pick
LEFT JOIN marks m ON m.gradebook_id = s.gradebook_id AND (s.pick IS NULL OR m.section = s.pick)
                 AND (c.pick IS NULL OR m.category = c.pick)
GROUP BY s.course_id, s.gradebook_id, s.pick, c.pick
"""

REFERENCE_SQL = {
    "view_log_header_audit": VIEW_LOG_HEADER_AUDIT,
    "view_log_ingest": VIEW_LOG_INGEST,
    "view_seconds": VIEW_SECONDS,
    "media_summary": MEDIA_SUMMARY,
    "media_view_pct": MEDIA_VIEW_PCT,
    "media_unique_viewers": MEDIA_UNIQUE_VIEWERS,
    "media_first_duration": MEDIA_FIRST_DURATION,
    "media_natural_order": MEDIA_NATURAL_ORDER,
    "course_view_totals": COURSE_VIEW_TOTALS,
    "late_view_logs": LATE_VIEW_LOGS,
    "gradebook_ingest": GRADEBOOK_INGEST,
    "gradebook_clean": GRADEBOOK_CLEAN,
    "gradebook_students": GRADEBOOK_STUDENTS,
    "gradebook_assignments": GRADEBOOK_ASSIGNMENTS,
    "gradebook_scores": GRADEBOOK_SCORES,
    "assignment_means": ASSIGNMENT_MEANS,
    "assignment_correlations": ASSIGNMENT_CORRELATIONS,
    "gradebook_kpis": GRADEBOOK_KPIS,
    "report_points": REPORT_POINTS,
    "report_averages": REPORT_AVERAGES,
    "report_fail_rate": REPORT_FAIL_RATE,
    "missing_work_by_assignment": MISSING_WORK_BY_ASSIGNMENT,
    "score_histogram": SCORE_HISTOGRAM,
    "term_fail_rates": TERM_FAIL_RATES,
    "student_latest_standing": STUDENT_LATEST_STANDING,
    "view_time_rejects": VIEW_TIME_REJECTS,
    "view_log_repeat_lines": VIEW_LOG_REPEAT_LINES,
    "media_footers": MEDIA_FOOTERS,
    "media_engagement_series": MEDIA_ENGAGEMENT_SERIES,
    "media_relative_scale": MEDIA_RELATIVE_SCALE,
    "media_top_viewed": MEDIA_TOP_VIEWED,
    "media_duration_conflicts": MEDIA_DURATION_CONFLICTS,
    "media_view_ratio_histogram": MEDIA_VIEW_RATIO_HISTOGRAM,
    "media_view_time_stats": MEDIA_VIEW_TIME_STATS,
    "media_report_export": MEDIA_REPORT_EXPORT,
    "viewer_engagement": VIEWER_ENGAGEMENT,
    "term_engagement": TERM_ENGAGEMENT,
    "course_engagement_scorecard": COURSE_ENGAGEMENT_SCORECARD,
    "drop_test_students": DROP_TEST_STUDENTS,
    "drop_identity_columns": DROP_IDENTITY_COLUMNS,
    "drop_empty_columns": DROP_EMPTY_COLUMNS,
    "assignment_categories": ASSIGNMENT_CATEGORIES,
    "assignment_labels": ASSIGNMENT_LABELS,
    "gradebook_preview": GRADEBOOK_PREVIEW,
    "gradebook_file_audit": GRADEBOOK_FILE_AUDIT,
    "section_filter": SECTION_FILTER,
    "category_filter": CATEGORY_FILTER,
    "assignment_ranking": ASSIGNMENT_RANKING,
    "status_matrix": STATUS_MATRIX,
    "student_trajectories": STUDENT_TRAJECTORIES,
    "filter_options": FILTER_OPTIONS,
    "category_means": CATEGORY_MEANS,
    "missing_work_by_student": MISSING_WORK_BY_STUDENT,
    "section_assignment_means": SECTION_ASSIGNMENT_MEANS,
    "gradebook_dashboard": GRADEBOOK_DASHBOARD,
    "report_fill_blanks": REPORT_FILL_BLANKS,
    "report_coerce_values": REPORT_COERCE_VALUES,
    "assignment_band_counts": ASSIGNMENT_BAND_COUNTS,
    "section_fail_rates": SECTION_FAIL_RATES,
    "final_grade_distribution": FINAL_GRADE_DISTRIBUTION,
    "assignment_additions": ASSIGNMENT_ADDITIONS,
    "gradebook_report": GRADEBOOK_REPORT,
    "student_score_history": STUDENT_SCORE_HISTORY,
    "student_profiles": STUDENT_PROFILES,
    "course_engagement_effect": COURSE_ENGAGEMENT_EFFECT,
    "dashboard_choices": DASHBOARD_CHOICES,
    # Streams end equal to the batch reports over the same files.
    "media_summary_stream": MEDIA_SUMMARY,
    "gradebook_ingest_stream": GRADEBOOK_INGEST,
}
