"""Every job with an SQL statement of its result returns the same rows as that statement run by
DuckDB over the same tables, on the smallest scale and on the table copy with odd rows; ordered
reports also come back in their stated order."""

from __future__ import annotations

import os

import pytest
from sql_compare import assert_same_rows, duck_views

from normkit import jobs
from normkit.plans import gradebook_sql, sales_sql, students_sql, variants_sql

# (job, statement, columns the output must be ordered by: name and whether descending)
CASES = [
    (jobs.scan_sheet, sales_sql.SCAN_SHEET, []),
    (jobs.sheet_bad_lines, sales_sql.SHEET_BAD_LINES, []),
    (jobs.scan_ordered_lines, sales_sql.SCAN_ORDERED_LINES, []),
    (jobs.explode_order_items, sales_sql.EXPLODE_ORDER_ITEMS, []),
    (jobs.split_customer_names, sales_sql.SPLIT_CUSTOMER_NAMES, []),
    (jobs.dim_region, sales_sql.DIM_REGION, []),
    (jobs.dim_country, sales_sql.DIM_COUNTRY, []),
    (jobs.dim_customer, sales_sql.DIM_CUSTOMER, []),
    (jobs.dim_category, sales_sql.DIM_CATEGORY, []),
    (jobs.dim_product, sales_sql.DIM_PRODUCT, []),
    (jobs.fact_order_detail, sales_sql.FACT_ORDER_DETAIL, []),
    (jobs.build_sales_model, sales_sql.MODEL_ROW_COUNTS, []),
    (jobs.key_lookups, sales_sql.KEY_LOOKUPS, []),
    (jobs.check_constraints, sales_sql.CHECK_CONSTRAINTS, []),
    (jobs.cascade_delete_region, sales_sql.CASCADE_DELETE_NORTHERN_REACH, []),
    (jobs.order_lines_flat, sales_sql.ORDER_LINES_FLAT, []),
    (jobs.customer_order_lines, sales_sql.CUSTOMER_ORDER_LINES, []),
    (jobs.customer_total, sales_sql.CUSTOMER_TOTAL, []),
    (jobs.customer_totals, sales_sql.CUSTOMER_TOTALS, [("Total", True)]),
    (jobs.region_totals, sales_sql.REGION_TOTALS, [("Total", True)]),
    (jobs.country_totals, sales_sql.COUNTRY_TOTALS, [("CountryTotal", True)]),
    (jobs.country_rank_in_region, sales_sql.COUNTRY_RANK_IN_REGION, [("Region", False)]),
    (jobs.top_country_per_region, sales_sql.TOP_COUNTRY_PER_REGION, [("Region", False)]),
    (jobs.quarterly_customer_sales, sales_sql.QUARTERLY_CUSTOMER_SALES, [("Year", False), ("Quarter", False)]),
    (jobs.top_customers_per_quarter, sales_sql.TOP_CUSTOMERS_PER_QUARTER, [("Year", False), ("Quarter", False)]),
    (jobs.monthly_sales_rank, sales_sql.MONTHLY_SALES_RANK, [("TotalRank", False)]),
    (jobs.longest_order_gap, sales_sql.LONGEST_ORDER_GAP, [("MaxDaysWithoutOrder", True), ("CustomerID", True)]),
    (jobs.query_sales_model, sales_sql.REGION_LINES, []),
    (jobs.degrees, students_sql.DEGREES, []),
    (jobs.student_transcripts, students_sql.STUDENT_TRANSCRIPTS, []),
    (jobs.exams, students_sql.EXAMS, [("Exam", False)]),
    (jobs.exams_by_year, students_sql.EXAMS_BY_YEAR, [("Year", False), ("Exam", False)]),
    (jobs.students, students_sql.STUDENTS, []),
    (jobs.student_exam_scores, students_sql.STUDENT_EXAM_SCORES, []),
    (jobs.student_bad_rows, students_sql.STUDENT_BAD_ROWS, []),
    (jobs.degree_counts, students_sql.DEGREE_COUNTS, [("Degree", True)]),
    (jobs.exam_averages, students_sql.EXAM_AVERAGES, []),
    (jobs.degree_averages, students_sql.DEGREE_AVERAGES, [("Degree", False)]),
    (jobs.top_students, students_sql.TOP_STUDENTS, []),
    (jobs.load_students, students_sql.LOAD_STUDENTS_COUNTS, []),
    (jobs.derive_usernames, gradebook_sql.DERIVE_USERNAMES, []),
    (jobs.clip_scores, gradebook_sql.CLIP_SCORES, []),
    (jobs.profile_scores, gradebook_sql.PROFILE_SCORES, []),
    (jobs.scale_scores, gradebook_sql.SCALE_SCORES, []),
    (jobs.grade_from_points, gradebook_sql.GRADE_FROM_POINTS, []),
    (jobs.flagged_rows, gradebook_sql.FLAGGED_ROWS, []),
    (jobs.impute_row_mean, gradebook_sql.IMPUTE_ROW_MEAN, []),
    (jobs.weighted_grade, gradebook_sql.WEIGHTED_GRADE, []),
    (jobs.letter_grade, gradebook_sql.LETTER_GRADE, []),
    (jobs.grade_report, gradebook_sql.GRADE_REPORT, []),
    (jobs.vcf_bad_lines, variants_sql.VCF_BAD_LINES, []),
    (jobs.info_strings, variants_sql.INFO_STRINGS, []),
    (jobs.parse_samples, variants_sql.PARSE_SAMPLES, []),
    (jobs.info_value_catalog, variants_sql.INFO_VALUE_CATALOG, []),
    (jobs.infer_info_types, variants_sql.INFER_INFO_TYPES, []),
    (jobs.infer_column_types, variants_sql.INFER_COLUMN_TYPES, []),
    (jobs.predictor_scores, variants_sql.PREDICTOR_SCORES, []),
    (jobs.predictor_scores_gzip, variants_sql.PREDICTOR_SCORES_GZIP, []),
    (jobs.positive_predictor_scores, variants_sql.POSITIVE_PREDICTOR_SCORES, []),
    (jobs.ingest_vcf, variants_sql.INGEST_VCF_SUMMARY, []),
]

FOLDERS = ["sf0.001", "odd"]


def _ordered(rows, columns, order):
    idx = [columns.index(c) for c, _ in order]
    for prev, cur in zip(rows, rows[1:]):
        for i, (_, desc) in zip(idx, order):
            a, b = prev[i], cur[i]
            if a == b:
                continue
            if a is None or b is None:
                break
            assert (a > b) if desc else (a < b), f"{order} broken between {prev} and {cur}"
            break


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, order):
    path = os.path.join(data_root, folder)
    df = job(spark, path)
    rows = df.collect()
    rel = duck_views(path).sql(sql)
    assert df.columns == rel.columns
    assert_same_rows(rows, rel.fetchall())
    if order:
        _ordered(rows, df.columns, order)
