"""Stored variant records: adding call files step by step equals reading them all at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from normkit import jobs
from normkit.operators.publish import TableSet
from normkit.plans import variants as vc


def rows_of(df):
    return sorted(str(row.asDict(recursive=True)) for row in df.collect())


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    data_dir, store = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("variants"))
    lines = spark.read.parquet(f"{data_dir}/vcf_lines.parquet")
    early = F.col("line").startswith("#") | (F.col("line_no") % 3 > 0)
    jobs.add_vcf_lines(spark, lines.filter(early), store)
    jobs.add_vcf_lines(spark, lines, store)
    return data_dir, store, lines


def test_two_deliveries_equal_one(spark, folders):
    data_dir, store, lines = folders
    held = TableSet(spark, store).tables()
    assert rows_of(held["info_types"]) == rows_of(jobs.infer_info_types(spark, data_dir))
    typed = vc.type_variants(held["records"], vc.read_catalogue(held["info_types"]))
    assert rows_of(typed) == rows_of(jobs.type_variants(spark, data_dir))
    again = jobs.add_vcf_lines(spark, lines, store)
    assert again.filter("retyped_records > 0 OR type_before IS DISTINCT FROM type_after").count() == 0
    assert TableSet(spark, store).tables()["records"].count() == held["records"].count()


def test_a_wider_value_retypes_earlier_records(spark, tmp_path):
    head = ["##made up for this test", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"]
    site = "1\t{}\t.\tA\tC\t.\tPASS\t{}"

    def lines(file_id, *infos):
        text = [*head, *(site.format(n, info) for n, info in enumerate(infos, 1))]
        return spark.createDataFrame([(file_id, n, line) for n, line in enumerate(text)], "file_id string, line_no bigint, line string")

    first = jobs.add_vcf_lines(spark, lines("a", "AF=0.500;DP=7", "AF=0.25", "DP=8"), str(tmp_path)).collect()
    assert {tuple(row) for row in first} == {("AF", None, "float", 0), ("DP", None, "int", 0)}
    second = jobs.add_vcf_lines(spark, lines("b", "AF=0.1,0.2;DP=9;NEW=x"), str(tmp_path)).collect()
    assert {tuple(row) for row in second} == {("AF", "float", "str", 2), ("DP", "int", "int", 0), ("NEW", None, "str", 0)}
    found = jobs.find_stored_site(spark, str(tmp_path), "1", 1, "A", "C").orderBy("file_id").collect()
    assert [row.info_str for row in found] == [{"AF": "0.500"}, {"AF": "0.1,0.2"}]


def test_lookups_skip_other_sites_and_equal_those_from_lines(spark, folders):
    data_dir, store, _ = folders
    hit = jobs.find_variants(spark, data_dir).first()
    site = (hit.CHROM, hit.POS, hit.REF, hit.ALT)
    found = jobs.find_stored_site(spark, store, *site)
    assert rows_of(found) == rows_of(jobs.find_variant_site(spark, data_dir, *site))
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    assert f"EqualTo(site_pos,{hit.POS})" in plan and f"EqualTo(CHROM,{hit.CHROM})" in plan
    matches = jobs.find_variants(spark, data_dir).groupBy("probe_id").count().collect()
    listed = {row.probe_id: row.records for row in jobs.report_site_list(spark, data_dir, store).collect()}
    assert {probe: n for probe, n in listed.items() if n} == {row["probe_id"]: row["count"] for row in matches}


def test_a_table_is_made_from_those_written_before_it(spark, tmp_path):
    store = TableSet(spark, str(tmp_path))
    written = store.publish({"rows": spark.range(3), "counts": lambda made: made["rows"].groupBy().count()})
    assert written["counts"].first()[0] == store.tables()["counts"].first()[0] == 3
