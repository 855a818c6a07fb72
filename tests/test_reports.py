"""Reports worked out by hand on small inputs, and jobs on raw files. All rows are made up for the test."""

from __future__ import annotations

import csv
import datetime
import gzip

import pytest

from normkit import jobs
from normkit.plans import cohort, gradebook
from normkit.plans import sales_model as sm
from normkit.plans import sales_reports as sr
from normkit.sources import sheet, vcf

SHEET = [
    "\t".join(sheet.SHEET_FIELDS),
    'Ann Lee\t1 "Road"\tNA\tLand\tNorth\tPen;Ink\tOffice;Art\tStuff;Oil\t12.5;3\t2;1\t20200115;20210301',
    "Bo\t2 Street\tTown\tLand\tNorth\tPen;Pen\tOffice;Office\tThings;Things\t12.50;13\t1;4\t20200401;20200101",
    "Cy\t3 Lane\tTown\tLand\tNorth\tPen\tOffice\tStuff\t13\tmany\t20200401",
]
CALLS = [
    "##fileformat=VCFv4.2",
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1\tS2\tS3",
    "1\t10\t.\tA\tC\t50\tPASS\tSIFT_pred=D;Gene.refGene=G1,G2\tGT:DP\t0/1:10\t1|1:20\t./.",
    "1\t10\t.\tA\tC\t50\tPASS\tSIFT_pred=D;Gene.refGene=G1,G2\tGT:DP\t0/1:10\t1|1:20\t./.",
    "1\t10\t.\tA\tC,G\t50\t.\tSIFT_pred=D;Gene.refGene=G1\tDP:GT\t.:2/1\t7:0|0\t5",
    "chr1\t20\t.\tT\t.\t.\tPASS\tSIFT_pred=T\tGT\t0/0\t0/3",
]
CODES = {"SIFT_pred": {"D": 1.0, "T": 0.0}}


@pytest.fixture(scope="module")
def sheets(spark):
    when = datetime.datetime(2020, 6, 1)
    rows = [("a.tsv", n, when, line) for n, line in enumerate(SHEET)]
    return spark.createDataFrame(rows, "file_id string, line_no bigint, loaded_at timestamp, line string")


@pytest.fixture(scope="module")
def calls(spark):
    return spark.createDataFrame([("f", n, line) for n, line in enumerate(CALLS)], "file_id string, line_no bigint, line string")


def _rows(df):
    return {tuple(row) for row in df.collect()}


def test_sales_reports(sheets):
    model = sm.build_model(sheets)
    # Pen has the price texts 12.5, 12.50 and 13; the last in sorted order is charged.
    assert _rows(sr.sales_by_product_category(model)) == {("Office", 2020, 7, 91.0), ("Art", 2021, 1, 3.0)}
    assert _rows(sr.reconcile_product_prices(sheets)) == {("Pen", 2, 89.5, 91.0)}
    spans = _rows(sr.customer_first_last_order(model).drop("CustomerID", "LastName"))
    day = datetime.date
    assert spans == {("Ann", day(2020, 1, 15), day(2021, 3, 1), 2), ("Bo", day(2020, 1, 1), day(2020, 4, 1), 2)}


def test_cohort_reports(calls):
    parsed = vcf.parse_variants(calls)
    assert _rows(cohort.site_summary(parsed)) == {("1", 3, 2, 2 / 3), ("chr1", 1, 1, 1.0)}
    # The repeated line counts once for frequencies; A and A,G style records both feed the shared allele.
    assert _rows(cohort.allele_frequency(calls)) == {("1", 10, "A", "C", 4, 8, 0.5), ("1", 10, "A", "G", 1, 4, 0.25)}
    assert _rows(cohort.sample_call_quality(parsed, vcf.file_headers(calls))) == {
        ("f", "S1", 4, 0, 1, 3, 0, 1.0, 10.0),
        ("f", "S2", 4, 0, 1, 1, 2, 1.0, 47 / 3),
        ("f", "S3", 3, 3, 0, 0, 0, 0.0, 5.0),
    }
    assert _rows(cohort.gene_burden(parsed, CODES)) == {("G1", 2, 1.0, 2), ("G2", 1, 1.0, 2)}


def test_sheet_files_load_from_a_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.tsv").write_bytes("\r\n".join(SHEET).encode())
    (tmp_path / "in" / "b.tsv").write_text(SHEET[0] + "\n")
    found = jobs.load_sheet_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {(r[0].rsplit("/", 1)[1], *r[1:]) for r in found} == {("a.tsv", 3, 1, 4, 94.0), ("b.tsv", 0, 0, 0, 0.0)}
    assert spark.read.parquet(str(tmp_path / "out" / "OrderDetail")).count() == 4
    assert spark.read.parquet(str(tmp_path / "out" / "_quarantine" / "sheet_bad_lines")).first().reason == "bad_quantity"


def test_call_files_score_alike_plain_and_gzipped(spark, tmp_path):
    text = "".join(line + "\n" for line in CALLS).encode()
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.vcf").write_bytes(text)
    (tmp_path / "in" / "b.vcf.gz").write_bytes(gzip.compress(text))
    weights = spark.createDataFrame([("SIFT_pred", "D", 1.0), ("SIFT_pred", "T", 0.0)], "predictor string, code string, weight double")
    weights.write.parquet(str(tmp_path / "weights"))
    found = jobs.score_vcf_folder(spark, str(tmp_path / "in"), str(tmp_path / "weights"), str(tmp_path / "out"))
    assert _rows(found) == {("1", 10, "A", "C", 1.0, 4, 2), ("1", 10, "A", "C,G", 1.0, 2, 2)}


def test_gradebook_csv_keeps_names_and_finds_outliers(spark, tmp_path):
    names = ['O"Neil, Jr', " padded ", "back\\slash", "two\nlines", "", "plain\\"]
    fields = ["row_no", "username", "first_name", "last_name", *gradebook.SCORE_COLUMNS]
    scores = [["80"] * 8 + ["AI_ISSUE"], ["", *["70"] * 8], *[["75"] * 9] * 4]
    with open(tmp_path / "book.csv", "w", newline="") as out:
        writer = csv.writer(out, quoting=csv.QUOTE_NOTNULL)
        writer.writerows([fields, *([n, f"u{n}", name, name, *row] for n, (name, row) in enumerate(zip(names, scores)))])
    found = {r.row_no: r for r in jobs.grade_csv_export(spark, str(tmp_path / "book.csv")).collect()}
    assert [found[n].first_name for n in range(6)] == names
    assert [found[n].AI_Count for n in range(6)] == [1, 0, 0, 0, 0, 0] and found[1].Grade == 70.0
    book = spark.createDataFrame([(n, "u", "f", "l", *["90" if n else "10"] * 9) for n in range(9)], fields)
    assert [r.row_no for r in gradebook.gradebook_outliers(book).collect()] == [0]
    assert gradebook.gradebook_outliers(book.filter("row_no > 0")).count() == 0
