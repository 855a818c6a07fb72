"""Plan checks: no job runs Python code per row, and scans read only the columns they use."""

from __future__ import annotations

import os

import pytest

from normkit import jobs
from normkit.sources.vcf import parse_variants

JOBS = [
    jobs.region_totals, jobs.longest_order_gap, jobs.top_customers_per_quarter, jobs.student_exam_scores,
    jobs.top_students, jobs.grade_report, jobs.grade_from_points, jobs.type_variants, jobs.predictor_scores,
    jobs.find_variants, jobs.infer_info_types,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, data_root, job, capsys):
    job(spark, os.path.join(data_root, "sf0.001")).explain(mode="formatted")
    plan = capsys.readouterr().out
    for op in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan


def test_reports_prune_columns(spark, data_root, capsys):
    jobs.exam_averages(spark, os.path.join(data_root, "sf0.001")).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<Exams:string,Scores:string" in plan or "ReadSchema: struct<StudentID:bigint,Exams:string,Scores:string>" in plan
    assert "Name:string" not in plan and "Degree:string" not in plan


def test_records_of_call_files_stay_in_place(spark, data_root, capsys):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "vcf_lines.parquet"))
    parse_variants(lines).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning(file_id" not in plan
