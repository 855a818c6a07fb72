"""The Students tables and reports stated in plain SQL (DuckDB dialect), over ``student_records``.

Small-data statements of what the Spark jobs of the same names return, used to check them.
"""

from __future__ import annotations

from normkit.plans.sales_sql import NON_WS, WS

PAIRING_SQL = """
pairing AS (
  SELECT *, CASE
    WHEN Exams IS NULL OR Scores IS NULL THEN 'null_field'
    WHEN len(s) > 1 AND len(s) <> len(e) THEN 'count_mismatch'
    WHEN len(list_filter(s, lambda x: NOT regexp_full_match(x, '[0-9]+'))) > 0 THEN 'bad_score'
  END AS reason
  FROM (SELECT StudentID, Exams, Scores, string_split(Exams, ', ') AS e, string_split(Scores, ', ') AS s
        FROM student_records)
)"""

EXAM_SCORES_SQL = (
    PAIRING_SQL
    + f""",
exam_scores AS (
  SELECT StudentID, regexp_extract(e[i], '^({NON_WS}*)', 1) AS Exam,
    CAST(CASE WHEN len(s) = 1 THEN s[1] ELSE s[i] END AS BIGINT) AS Score
  FROM (SELECT *, unnest(generate_series(1, len(e))) AS i FROM pairing WHERE reason IS NULL)
)"""
)

EXAMS_SQL = f"""
exam_rows AS (
  SELECT DISTINCT t[1] AS Exam,
    CASE WHEN regexp_full_match(y, '[+-]?[0-9]{{1,18}}') THEN CAST(y AS BIGINT) END AS Year
  FROM (SELECT t, replace(replace(t[2], '(', ''), ')', '') AS y
        FROM (SELECT regexp_extract_all(item, '{NON_WS}+') AS t
              FROM (SELECT unnest(string_split(Exams, ',')) AS item FROM student_records WHERE Exams IS NOT NULL)))
  WHERE t[1] IS NOT NULL
)"""

STUDENTS_SQL = f"""
student_rows AS (
  SELECT StudentID, CASE WHEN rest <> '' THEN rest END AS First_Name,
    CASE WHEN head <> '' THEN replace(head, ',', '') END AS Last_Name, Degree
  FROM (SELECT StudentID, Degree, regexp_extract(Name, '^{WS}*({NON_WS}+)', 1) AS head,
          regexp_extract(Name, '(?s)^{WS}*{NON_WS}+{WS}+(.*)$', 1) AS rest
        FROM student_records)
)"""

DEGREES = """
SELECT Degree, row_number() OVER (ORDER BY first_id) AS seq
FROM (SELECT Degree, min(StudentID) AS first_id FROM student_records GROUP BY Degree)
"""

EXAMS = "WITH " + EXAMS_SQL + "\nSELECT Exam, Year FROM exam_rows ORDER BY Exam\n"
EXAMS_BY_YEAR = "WITH " + EXAMS_SQL + "\nSELECT Exam, Year FROM exam_rows ORDER BY Year, Exam\n"
STUDENTS = "WITH " + STUDENTS_SQL + "\nSELECT StudentID, First_Name, Last_Name, Degree FROM student_rows\n"
STUDENT_EXAM_SCORES = "WITH " + EXAM_SCORES_SQL + "\nSELECT StudentID, Exam, Score FROM exam_scores\n"
STUDENT_TRANSCRIPTS = (
    "WITH "
    + PAIRING_SQL
    + ","
    + STUDENTS_SQL
    + f""",
taken AS (
  SELECT StudentID, regexp_extract(item, '^({NON_WS}*)', 1) AS Exam, CASE WHEN regexp_full_match(y, '[+-]?[0-9]{{1,18}}') THEN CAST(y AS BIGINT) END AS Year, Score
  FROM (SELECT StudentID, item, replace(replace(regexp_extract_all(item, '{NON_WS}+')[2], '(', ''), ')', '') AS y, Score
        FROM (SELECT StudentID, e[i] AS item, CAST(CASE WHEN len(s) = 1 THEN s[1] ELSE s[i] END AS BIGINT) AS Score
              FROM (SELECT *, unnest(generate_series(1, len(e))) AS i FROM pairing WHERE reason IS NULL)))
)
SELECT t.StudentID, First_Name, Last_Name, Degree, Exam, Year, Score, count(*) OVER (PARTITION BY Exam, Year) AS takers,
  avg(Score) OVER (PARTITION BY Exam, Year) AS mean_score, rank() OVER (PARTITION BY Exam, Year ORDER BY Score DESC) AS score_rank
FROM taken t JOIN student_rows r ON t.StudentID = r.StudentID
"""
)
STUDENT_BAD_ROWS = "WITH " + PAIRING_SQL + "\nSELECT StudentID, reason, Exams, Scores FROM pairing WHERE reason IS NOT NULL\n"

DEGREE_COUNTS = """
SELECT Degree, count(*) AS Count FROM student_records WHERE Degree IS NOT NULL GROUP BY Degree ORDER BY Degree DESC
"""

EXAM_AVERAGES = (
    "WITH "
    + EXAM_SCORES_SQL
    + ","
    + EXAMS_SQL
    + """
SELECT s.Exam, CAST(trunc(y.year_mean) AS BIGINT) AS Year, round_even(s.m * 100, 0) / 100 AS average
FROM (SELECT Exam, avg(Score) AS m FROM exam_scores GROUP BY Exam) s
LEFT JOIN (SELECT Exam, avg(Year) AS year_mean FROM exam_rows GROUP BY Exam) y ON s.Exam = y.Exam
ORDER BY s.m DESC
"""
)

DEGREE_AVERAGES = (
    "WITH "
    + EXAM_SCORES_SQL
    + """
SELECT r.Degree, round_even(avg(x.Score) * 100, 0) / 100 AS Average
FROM exam_scores x JOIN student_records r ON x.StudentID = r.StudentID
WHERE r.Degree IS NOT NULL GROUP BY r.Degree ORDER BY r.Degree
"""
)

TOP_STUDENTS = (
    "WITH "
    + EXAM_SCORES_SQL
    + ","
    + STUDENTS_SQL
    + """
SELECT b.StudentID, st.First_Name, st.Last_Name, st.Degree, round_even(b.m * 100, 0) / 100 AS average
FROM (SELECT StudentID, avg(Score) AS m FROM exam_scores GROUP BY StudentID ORDER BY m DESC, StudentID LIMIT 10) b
JOIN student_rows st ON b.StudentID = st.StudentID
ORDER BY b.m DESC, b.StudentID
"""
)

LOAD_STUDENTS_COUNTS = (
    "WITH "
    + EXAM_SCORES_SQL
    + ","
    + EXAMS_SQL
    + """
SELECT 'degrees' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT Degree FROM student_records)
UNION ALL SELECT 'exams', count(*) FROM exam_rows
UNION ALL SELECT 'students', count(*) FROM student_records
UNION ALL SELECT 'student_exam_scores', count(*) FROM exam_scores
"""
)
