"""The gradebook steps stated in plain SQL (DuckDB dialect), over ``roster``, ``raw_scores``,
``score_params`` and ``gradebook_rows``.

Small-data statements of what the Spark jobs of the same names return, used to check them.
Weights are written as doubles and the weighted sum keeps the same grouping as the Spark
expression, so both sides round the same double.
"""

from __future__ import annotations

from normkit.plans.sales_sql import WS

HOMEWORK = ["Hw1", "Hw2", "Hw3", "Hw4", "Hw5"]
EXAMS = ["Exam1", "Exam2", "Exam3", "Exam4"]
SCORES = HOMEWORK + EXAMS
FLAG = "AI_ISSUE"


def _param(column: str, field: str) -> str:
    return f"(SELECT CAST({field} AS DOUBLE) FROM score_params WHERE column_name = '{column}')"


def _max(column: str) -> str:
    return _param(column, "max_points")


def _strip(expr: str) -> str:
    return f"regexp_replace(regexp_replace({expr}, '^{WS}+', ''), '{WS}+$', '')"


def _round0(expr: str) -> str:
    return f"round_even({expr}, 0)"


def _round2(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def _grade(weights: dict[str, str]) -> str:
    hw = " + ".join(HOMEWORK)
    ex = " + ".join(EXAMS[:3])
    return _round0(f"{weights['Hw1']} * ({hw}) + {weights['Exam1']} * ({ex}) + {weights['Exam4']} * Exam4")


DEFAULT_WEIGHTS = {"Hw1": "CAST(0.05 AS DOUBLE)", "Exam1": "CAST(0.2 AS DOUBLE)", "Exam4": "CAST(0.15 AS DOUBLE)"}
TABLE_WEIGHTS = {c: _param(c, "weight") for c in ("Hw1", "Exam1", "Exam4")}


def _letter(grade: str) -> str:
    return (
        f"CASE WHEN {grade} >= 80 THEN 'A' WHEN {grade} >= 70 THEN 'B' WHEN {grade} >= 50 THEN 'C' "
        f"WHEN {grade} >= 40 THEN 'D' ELSE 'F' END"
    )


USERS_SQL = f"""
users AS (
  SELECT row_key,
    CASE WHEN full_name IS NOT NULL THEN lower(substr(first_name, 1, 2))
      || CAST(1000 + ((row_key % 8999) + 8999) % 8999 AS VARCHAR) END AS username,
    CASE WHEN full_name IS NOT NULL THEN first_name END AS first_name,
    CASE WHEN full_name IS NOT NULL THEN last_name END AS last_name
  FROM (SELECT row_key, full_name,
          CASE WHEN instr(s, ' ') > 0 THEN split_part(s, ' ', 1) ELSE s END AS first_name,
          CASE WHEN instr(s, ' ') > 0 THEN substr(s, instr(s, ' ') + 1) ELSE '' END AS last_name
        FROM (SELECT row_key, full_name, {_strip('full_name')} AS s FROM roster))
)"""

CLIPPED_SQL = (
    "clipped AS (SELECT row_key, "
    + ", ".join(
        f"CASE WHEN {c} IS NOT NULL THEN {_round0(f'least(greatest(CAST({c} AS DOUBLE), 0.0), {_max(c)})')} END AS {c}"
        for c in SCORES
    )
    + " FROM raw_scores)"
)

PERCENT_SQL = (
    "percent AS (SELECT coalesce(c.row_key, u.row_key) AS row_key, u.username, u.first_name, u.last_name, "
    + ", ".join(f"{_round0(f'c.{c} / {_max(c)} * 100.0')} AS {c}" for c in SCORES)
    + ", c.row_key IS NOT NULL AS has_scores FROM clipped c FULL OUTER JOIN users u ON c.row_key = u.row_key)"
)

DERIVE_USERNAMES = "WITH " + USERS_SQL + "\nSELECT row_key, username, first_name, last_name FROM users\n"
CLIP_SCORES = "WITH " + CLIPPED_SQL + "\nSELECT * FROM clipped\n"

PROFILE_SCORES = (
    "WITH "
    + CLIPPED_SQL
    + ",\nstats AS ("
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i} AS ord, avg({c}) AS m, stddev_samp({c}) AS s, "
        f"{_param(c, 'expected_mean')} AS mt, {_param(c, 'expected_std')} AS st FROM clipped"
        for i, c in enumerate(SCORES)
    )
    + ")\nSELECT column_name, "
    + ", ".join(
        [
            f"{_round2('m')} AS mean",
            f"{_round2('s')} AS std",
            f"{_round2('mt')} AS mean_theoretical",
            f"{_round2('st')} AS std_theoretical",
            f"{_round2('abs(m - mt)')} AS abs_mean_diff",
            f"{_round2('abs(s - st)')} AS abs_std_diff",
        ]
    )
    + " FROM stats ORDER BY ord\n"
)

SCALE_SCORES = (
    "WITH "
    + USERS_SQL
    + ",\n"
    + CLIPPED_SQL
    + ",\n"
    + PERCENT_SQL
    + "\nSELECT row_key, username, first_name, last_name, "
    + ", ".join(SCORES)
    + " FROM percent\n"
)

GRADE_FROM_POINTS = (
    "WITH "
    + USERS_SQL
    + ",\n"
    + CLIPPED_SQL
    + ",\n"
    + PERCENT_SQL
    + f"""
SELECT row_key, first_name, last_name, Grade, {_letter('Grade')} AS LetterGrade
FROM (SELECT row_key, first_name, last_name, {_grade(TABLE_WEIGHTS)} AS Grade FROM percent WHERE has_scores)
"""
)

FLAGGED_ROWS = (
    "SELECT * FROM (SELECT row_no, username, first_name, last_name, CAST("
    + " + ".join(f"CAST(coalesce({c} = '{FLAG}', false) AS INTEGER)" for c in SCORES)
    + " AS BIGINT) AS AI_Count FROM gradebook_rows) WHERE AI_Count > 0\n"
)

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _cell(c: str) -> str:
    t = _strip(f"CAST({c} AS VARCHAR)")
    return (
        f"CASE WHEN {c} = '{FLAG}' THEN 0.0 WHEN {c} IS NULL OR {t} = '' THEN NULL "
        f"WHEN regexp_full_match({t}, '{_NUMBER}') THEN CAST({t} AS DOUBLE) END"
    )


def _invalid(c: str) -> str:
    t = _strip(f"CAST({c} AS VARCHAR)")
    return f"({c} IS NOT NULL AND {t} <> '' AND {c} <> '{FLAG}' AND NOT regexp_full_match({t}, '{_NUMBER}'))"


def _group_mean(cols: list[str]) -> str:
    total = "0.0"
    for c in cols:
        total = f"({total} + coalesce({c}, 0.0))"
    count = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in cols)
    return f"CASE WHEN ({count}) > 0 THEN {total} / ({count}) END"


IMPUTED_SQL = (
    "parsed AS (SELECT row_no, username, first_name, last_name, "
    + ", ".join(f"{_cell(c)} AS {c}" for c in SCORES)
    + " FROM gradebook_rows WHERE NOT ("
    + " OR ".join(_invalid(c) for c in SCORES)
    + ")),\nmeans AS (SELECT *, "
    + f"{_group_mean(HOMEWORK)} AS hw_mean, {_group_mean(EXAMS)} AS ex_mean FROM parsed),\n"
    + "imputed AS (SELECT row_no, username, first_name, last_name, "
    + ", ".join(f"{_round0(f'coalesce({c}, ' + ('hw_mean' if c in HOMEWORK else 'ex_mean') + ')')} AS {c}" for c in SCORES)
    + " FROM means),\n"
    + f"graded AS (SELECT *, {_grade(DEFAULT_WEIGHTS)} AS Grade FROM imputed)"
)

IMPUTE_ROW_MEAN = "WITH " + IMPUTED_SQL + "\nSELECT row_no, username, first_name, last_name, " + ", ".join(SCORES) + " FROM imputed\n"
WEIGHTED_GRADE = "WITH " + IMPUTED_SQL + "\nSELECT row_no, Grade FROM graded\n"
LETTER_GRADE = "WITH " + IMPUTED_SQL + f"\nSELECT row_no, Grade, {_letter('Grade')} AS LetterGrade FROM graded\n"

_REPORT_NUMBERS = SCORES + ["Grade"]
GRADE_REPORT = (
    "WITH "
    + IMPUTED_SQL
    + "\nSELECT 'student' AS row_label, row_no, username, first_name, last_name, "
    + ", ".join(_REPORT_NUMBERS)
    + f", {_letter('Grade')} AS LetterGrade FROM graded\n"
    + "UNION ALL SELECT 'mean', NULL, NULL, NULL, NULL, "
    + ", ".join(_round0(f"avg({c})") for c in _REPORT_NUMBERS)
    + ", NULL FROM graded\n"
    + "UNION ALL SELECT 'std', NULL, NULL, NULL, NULL, "
    + ", ".join(_round0(f"stddev_samp({c})") for c in _REPORT_NUMBERS)
    + ", NULL FROM graded\n"
)
