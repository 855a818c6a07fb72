"""Variant results stated in plain SQL (DuckDB dialect), over ``vcf_lines`` and ``predictor_weights``.

Small-data statements of what the Spark jobs of the same names return, used to check them. INFO
items are unnested with their positions; "last item wins" is ``arg_max(value, position)``.
Map-valued results (parsed and typed records) are checked by other means.
"""

from __future__ import annotations

from normkit.plans.sales_sql import WS
from normkit.plans.variants import PREDICTORS

_D = "[0-9]+(_[0-9]+)*"
INT_RE = f"[+-]?{_D}"
FLOAT_RE = f"[+-]?({_D}(\\.({_D})?)?|\\.{_D})([eE][+-]?{_D})?|(?i:[+-]?(nan|inf|infinity))"
QUAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _type_code(expr: str) -> str:
    s = f"regexp_replace(regexp_replace({expr}, '^{WS}+', ''), '{WS}+$', '')"
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL WHEN regexp_full_match({s}, '{INT_RE}') THEN 0 "
        f"WHEN regexp_full_match({s}, '{FLOAT_RE}') THEN 1 ELSE 2 END"
    )


def _type_name(code: str) -> str:
    return f"['int', 'float', 'str'][coalesce({code}, 0) + 1]"


RECORDS_SQL = f"""
rec AS (
  SELECT file_id, line_no, line, string_split(line, chr(9)) AS f FROM vcf_lines
  WHERE NOT starts_with(line, '##') AND NOT starts_with(line, '#CHROM') AND line <> ''
),
rclass AS (
  SELECT *, CASE
    WHEN len(f) < 8 THEN 'short_record'
    WHEN NOT regexp_full_match(f[2], '[0-9]+') THEN 'bad_pos'
    WHEN f[6] <> '.' AND NOT regexp_full_match(f[6], '{QUAL_RE}') THEN 'bad_qual'
  END AS structural
  FROM rec
),
good AS (SELECT * FROM rclass WHERE structural IS NULL),
items AS (
  SELECT file_id, line_no, unnest(string_split(f[8], ';')) AS it, unnest(generate_series(1, len(string_split(f[8], ';')))) AS pos
  FROM good
),
valued AS (
  SELECT file_id, line_no, pos, it, substr(it, 1, instr(it, '=') - 1) AS key, substr(it, instr(it, '=') + 1) AS value
  FROM items WHERE instr(it, '=') > 0 AND substr(it, instr(it, '=') + 1) <> '.'
),
unknown AS (
  SELECT DISTINCT file_id, line_no FROM valued v
  WHERE key IN (SELECT predictor FROM predictor_weights)
    AND NOT EXISTS (SELECT 1 FROM predictor_weights w WHERE w.predictor = v.key AND w.code = v.value)
),
headers AS (
  SELECT file_id, string_split(arg_max(line, line_no), chr(9))[10:] AS samples
  FROM vcf_lines WHERE starts_with(line, '#CHROM') GROUP BY file_id
)"""

VCF_BAD_LINES = (
    "WITH "
    + RECORDS_SQL
    + """
SELECT r.file_id, r.line_no,
  CASE WHEN r.structural IS NOT NULL THEN r.structural ELSE 'unknown_predictor_code' END AS reason, r.line
FROM rclass r LEFT JOIN unknown u ON r.file_id = u.file_id AND r.line_no = u.line_no
WHERE r.structural IS NOT NULL OR u.file_id IS NOT NULL
"""
)

INFO_STRINGS = "WITH " + RECORDS_SQL + "\nSELECT file_id, line_no, f[8] AS INFO FROM good\n"

PARSE_SAMPLES = (
    "WITH "
    + RECORDS_SQL
    + """,
with_names AS (
  SELECT g.file_id, g.line_no, g.f, coalesce(h.samples, CAST([] AS VARCHAR[])) AS samples
  FROM good g LEFT JOIN headers h ON g.file_id = h.file_id
),
sample_fields AS (
  SELECT file_id, line_no, string_split(f[9], ':') AS k, samples[j] AS sample, string_split(f[9 + j], ':') AS v
  FROM (SELECT *, unnest(generate_series(1, least(len(samples), greatest(len(f) - 9, 0)))) AS j FROM with_names)
  WHERE f[9] IS NOT NULL
)
SELECT file_id, line_no, sample, k[i] AS format_key, v[i] AS value
FROM (SELECT *, unnest(generate_series(1, least(len(k), len(v)))) AS i FROM sample_fields)
"""
)

INFO_VALUE_CATALOG = "WITH " + RECORDS_SQL + "\nSELECT DISTINCT key, value FROM valued\n"

INFER_INFO_TYPES = (
    "WITH "
    + RECORDS_SQL
    + f"\nSELECT key, {_type_name('max(' + _type_code('value') + ')')} AS data_type FROM valued GROUP BY key\n"
)

_FIXED = ["CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO"]


def _column_type(index: int, column: str) -> str:
    value = f"f[{index + 1}]"
    code = f"CASE WHEN {value} <> '.' THEN {_type_code(value)} END"
    return f"SELECT '{column}' AS column_name, {_type_name('max(' + code + ')')} AS data_type FROM good"


INFER_COLUMN_TYPES = "WITH " + RECORDS_SQL + "\n" + "\nUNION ALL ".join(_column_type(i, c) for i, c in enumerate(_FIXED)) + "\n"


def _scores(items_cte: str, pos_type: str) -> str:
    columns = ", ".join(f"max(CASE WHEN p.key = '{p}' THEN p.code END) AS {p}" for p in PREDICTORS)
    picked = ", ".join(f"s.{p}" for p in PREDICTORS)
    pos = "TRY_CAST(g.f[2] AS BIGINT)" if pos_type == "bigint" else "g.f[2]"
    return f""",
{items_cte},
last_code AS (
  SELECT file_id, line_no, key, arg_max(value, pos) AS code FROM scored_items
  WHERE key IN (SELECT predictor FROM predictor_weights) GROUP BY file_id, line_no, key
),
per_record AS (
  SELECT p.file_id, p.line_no, {columns}, sum(w.weight) AS sum_predictor_values
  FROM last_code p LEFT JOIN predictor_weights w ON w.predictor = p.key AND w.code = p.code
  GROUP BY p.file_id, p.line_no
)
SELECT s.file_id, s.line_no, g.f[1] AS CHROM, {pos} AS POS, g.f[4] AS REF, g.f[5] AS ALT, {picked},
  CAST(s.sum_predictor_values AS DOUBLE) AS sum_predictor_values
FROM per_record s JOIN good g ON s.file_id = g.file_id AND s.line_no = g.line_no
WHERE NOT EXISTS (SELECT 1 FROM unknown u WHERE u.file_id = s.file_id AND u.line_no = s.line_no)
"""


PREDICTOR_SCORES = "WITH " + RECORDS_SQL + _scores("scored_items AS (SELECT * FROM valued)", "bigint")

_MERGED_ITEMS = (
    "scored_items AS (SELECT file_id, line_no, key, value, min(pos) AS pos FROM valued GROUP BY file_id, line_no, key, value)"
)
PREDICTOR_SCORES_GZIP = "WITH " + RECORDS_SQL + _scores(_MERGED_ITEMS, "string")
POSITIVE_PREDICTOR_SCORES = "SELECT * FROM (" + PREDICTOR_SCORES_GZIP + ") WHERE sum_predictor_values > 0\n"

INGEST_VCF_SUMMARY = (
    "WITH "
    + RECORDS_SQL
    + """
SELECT fl.file_id, coalesce(len(h.samples), 0) AS samples,
  count(r.line_no) FILTER (WHERE r.structural IS NULL) AS records,
  count(r.line_no) FILTER (WHERE r.structural IS NOT NULL) AS bad_records
FROM (SELECT DISTINCT file_id FROM vcf_lines) fl
LEFT JOIN rclass r ON fl.file_id = r.file_id
LEFT JOIN headers h ON fl.file_id = h.file_id
GROUP BY fl.file_id, h.samples
"""
)
