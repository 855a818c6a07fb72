"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads whole tables from ``data_dir`` (``<name>.parquet``) and returns a DataFrame;
jobs that publish output take an ``out_dir`` and default to a fresh folder under the session's
checkpoint folder. Run one from the command line with ``python -m normkit <job> <data_dir>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normkit.plans import sales_model as sm
from normkit.plans import sales_reports as sr
from normkit.session import scratch_path
from normkit.sources import sheet
from normkit.sources.tables import read_table, spread

DEFAULT_CUSTOMER = "Harbor Supply Collective"
DEFAULT_REGION = "Northern Reach"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "sheet_lines"), "file_id", "line_no")


def _model(spark: SparkSession, data_dir: str) -> sm.SalesModel:
    return sm.build_model(_lines(spark, data_dir))


# --- sales: sheets and tables -------------------------------------------------------------

def scan_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet.scan_sheet(_lines(spark, data_dir))


def sheet_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet.sheet_bad_lines(_lines(spark, data_dir))


def scan_ordered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet.scan_ordered_lines(_lines(spark, data_dir))


def explode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet.explode_order_items(_lines(spark, data_dir))


def split_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet.split_customer_names(_lines(spark, data_dir))


def _publish(spark: SparkSession, df: DataFrame, table: str, out_dir: str | None) -> DataFrame:
    """Write one table to ``<out_dir>/<table>`` (replacing an earlier copy) and read it back."""
    from normkit.operators.publish import write_tables

    out_dir = out_dir or scratch_path(spark, "sales-tables")
    return spark.read.parquet(write_tables({table: df}, out_dir)[table])


def dim_region(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _publish(spark, sm.dim_region(_lines(spark, data_dir)), "Region", out_dir)


def dim_country(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _publish(spark, sm.dim_country(_lines(spark, data_dir)), "Country", out_dir)


def dim_customer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _publish(spark, sm.dim_customer(_lines(spark, data_dir)), "Customer", out_dir)


def dim_category(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _publish(spark, sm.dim_category(_lines(spark, data_dir)), "ProductCategory", out_dir)


def dim_product(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _publish(spark, sm.dim_product(_lines(spark, data_dir)), "Product", out_dir)


def fact_order_detail(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _publish(spark, _model(spark, data_dir).OrderDetail, "OrderDetail", out_dir)


def build_sales_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, check and publish the six tables (and the quarantined lines) in ``out_dir``.

    Constraints are checked on the checkpointed tables before anything is written; a violation
    raises and publishes nothing. The tables change together: a rerun replaces them all, and a stop
    before its end leaves those of the run before.
    """
    from normkit.operators.publish import table_counts

    written = publish_sheet_lines(spark, _lines(spark, data_dir), out_dir or scratch_path(spark, "sales-model"))
    return table_counts({name: written[name] for name in sm.TABLES})


def publish_sheet_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Build the sales model from sheet lines and publish it, once its keys are checked; returns the tables."""
    from normkit.operators.publish import TableSet

    m = sm.build_model(lines)
    _require_sound(m.tables())
    files = lines.select("file_id").distinct()
    return TableSet(spark, out_dir).publish(
        {**m.tables(), "NaturalKey": m.keys, "SourceFile": files, "sheet_bad_lines": m.bad_lines}
    )


def _require_sound(tables: dict[str, DataFrame]) -> None:
    bad = sr.model_constraints(tables).filter("violations > 0").collect()
    if bad:
        raise ValueError(f"sales tables violate constraints: {[r.asDict() for r in bad]}")


def add_sheet_lines(spark: SparkSession, lines: DataFrame, model_dir: str) -> DataFrame:
    """Add the files among ``lines`` that a published model does not hold yet: ``table_name, rows_before,
    rows_added``.

    Rows already published keep their ids and values and are not written again. A file counts as a whole:
    once it was added, its lines are never read again.
    """
    from normkit.operators.publish import TableSet, table_counts

    model = TableSet(spark, model_dir)
    held = model.tables()
    new = lines.join(held["SourceFile"], "file_id", "left_anti")
    rows = sm.additions(new, held)
    # Only new order lines need a look: those published before still find the rows they refer to.
    _require_sound({name: rows[name] if name == "OrderDetail" else held[name].unionByName(rows[name]) for name in sm.TABLES})
    files = new.select("file_id").distinct()
    rows |= {"SourceFile": files, "sheet_bad_lines": sheet.sheet_bad_lines(new)}
    added = model.publish(rows, add=list(rows))
    before = table_counts({name: held[name] for name in sm.TABLES}, "rows_before")
    return before.join(table_counts({name: added[name] for name in sm.TABLES}, "rows_added"), "table_name")


def load_sheet_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of raw sales sheets: write what ``build_sales_model`` writes, return totals per file."""
    from normkit.sources.text_files import read_text_lines

    lines = read_text_lines(spark, folder)
    publish_sheet_lines(spark, lines, out_dir or scratch_path(spark, "sales-model"))
    return sr.file_totals(lines, sm.build_model(lines))


def add_sheet_files(spark: SparkSession, folder: str, model_dir: str) -> DataFrame:
    """Add the new ones of a folder of raw sales sheets to a published model."""
    from normkit.sources.text_files import read_text_lines

    return add_sheet_lines(spark, read_text_lines(spark, folder), model_dir)


def report_stored_model(spark: SparkSession, model_dir: str, out_dir: str | None = None, customer_name: str = DEFAULT_CUSTOMER) -> DataFrame:
    """Write all sales reports from a published model, without its sheets: ``report, row_count, Total``.

    The reports change together, like the model's tables; ``Total`` adds up a report's column of that name.
    """
    from normkit.operators.publish import TableSet

    m = sm.SalesModel.stored(TableSet(spark, model_dir).tables())
    reports = TableSet(spark, out_dir or scratch_path(spark, "sales-reports")).publish(sr.all_reports(m, customer_name))
    return sr.report_totals(reports)


def key_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.key_lookups(_model(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.model_constraints(_model(spark, data_dir).tables())


def cascade_delete_region(
    spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION, out_dir: str | None = None
) -> DataFrame:
    """Delete a region and its descendants, rewrite the six tables, report what remains."""
    from normkit.operators.publish import row_counts, write_tables

    out_dir = out_dir or scratch_path(spark, "sales-after-delete")
    remaining = sr.delete_region(_model(spark, data_dir), region)
    return row_counts(spark, write_tables(remaining, out_dir))


# --- sales: reports -----------------------------------------------------------------------

def order_lines_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.order_lines_flat(_model(spark, data_dir))


def customer_order_lines(spark: SparkSession, data_dir: str, customer_name: str = DEFAULT_CUSTOMER) -> DataFrame:
    return sr.customer_order_lines(sm.build_model(_lines(spark, data_dir), customer_name), customer_name)


def customer_total(spark: SparkSession, data_dir: str, customer_name: str = DEFAULT_CUSTOMER) -> DataFrame:
    return sr.customer_total(sm.build_model(_lines(spark, data_dir), customer_name), customer_name)


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.customer_totals(_model(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.region_totals(_model(spark, data_dir))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.country_totals(_model(spark, data_dir))


def country_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.country_rank_in_region(_model(spark, data_dir))


def top_country_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.top_country_per_region(_model(spark, data_dir))


def quarterly_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.quarterly_customer_sales(_model(spark, data_dir))


def top_customers_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.top_customers_per_quarter(_model(spark, data_dir))


def monthly_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.monthly_sales_rank(_model(spark, data_dir))


def sales_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.sales_by_product_category(_model(spark, data_dir))


def customer_first_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.customer_first_last_order(_model(spark, data_dir))


def reconcile_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.reconcile_product_prices(_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.products_bought_together(_model(spark, data_dir))


def longest_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.longest_order_gap(_model(spark, data_dir))


REGION_LINES_SQL = """
SELECT r.Region, COUNT(*) AS order_lines, SUM(o.QuantityOrdered) AS units
FROM OrderDetail o
JOIN Customer c ON o.CustomerID = c.CustomerID
JOIN Country n ON c.CountryID = n.CountryID
JOIN Region r ON n.RegionID = r.RegionID
WHERE o.QuantityOrdered >= :min_quantity
GROUP BY r.Region
"""


def query_sales_model(
    spark: SparkSession, data_dir: str, sql: str = REGION_LINES_SQL, args: dict | None = None
) -> DataFrame:
    """A user's SQL with bound parameters over the six tables (default: lines and units per region)."""
    return sr.query_model(spark, _model(spark, data_dir), sql, args if args is not None else {"min_quantity": 1})


# --- students -----------------------------------------------------------------------------

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_records")


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import students as st

    return st.degrees(_records(spark, data_dir))


def exams(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import students as st

    return st.exams(_records(spark, data_dir))


def exams_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import students as st

    return st.exams_by_year(_records(spark, data_dir))


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import students as st

    return st.students(_records(spark, data_dir))


def student_exam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import students as st

    return st.student_exam_scores(_records(spark, data_dir))


def student_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import students as st

    return st.student_bad_rows(_records(spark, data_dir))


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import students as st

    return st.student_transcripts(_records(spark, data_dir))


def degree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import students as st

    return st.degree_counts(_records(spark, data_dir))


def exam_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import students as st

    return st.exam_averages(_records(spark, data_dir))


def degree_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import students as st

    return st.degree_averages(_records(spark, data_dir))


def top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import students as st

    return st.top_students(_records(spark, data_dir))


def load_students(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write degrees, exams, students and student_exam_scores (and the quarantined rows)."""
    from normkit.operators.publish import row_counts, write_tables
    from normkit.plans import students as st

    out_dir = out_dir or scratch_path(spark, "students")
    records = _records(spark, data_dir)
    paths = write_tables(st.student_tables(records), out_dir)
    write_tables({"student_bad_rows": st.student_bad_rows(records)}, f"{out_dir.rstrip('/')}/_quarantine")
    return row_counts(spark, paths)


# --- gradebook ----------------------------------------------------------------------------

def _params(spark: SparkSession, data_dir: str):
    from normkit.plans.gradebook import ScoreParams

    return ScoreParams.from_table(read_table(spark, data_dir, "score_params"))


def derive_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import gradebook as gb

    return gb.derive_usernames(read_table(spark, data_dir, "roster"))


def clip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import gradebook as gb

    return gb.clip_scores(read_table(spark, data_dir, "raw_scores"), _params(spark, data_dir))


def profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import gradebook as gb

    p = _params(spark, data_dir)
    return gb.profile_scores(gb.clip_scores(read_table(spark, data_dir, "raw_scores"), p), p)


def scale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import gradebook as gb

    p = _params(spark, data_dir)
    clipped = gb.clip_scores(read_table(spark, data_dir, "raw_scores"), p)
    return gb.scale_scores(clipped, gb.derive_usernames(read_table(spark, data_dir, "roster")), p)


def grade_from_points(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import gradebook as gb

    return gb.grade_from_points(
        read_table(spark, data_dir, "raw_scores"), read_table(spark, data_dir, "roster"), _params(spark, data_dir)
    )


def _book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gradebook export with every score column read as text."""
    from normkit.plans.gradebook import SCORE_COLUMNS

    book = read_table(spark, data_dir, "gradebook_rows")
    return book.select(*[book[c].cast("string").alias(c) if c in SCORE_COLUMNS else book[c] for c in book.columns])


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import gradebook as gb

    return gb.flagged_rows(_book(spark, data_dir))


def impute_row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import gradebook as gb

    return gb.impute_row_mean(_book(spark, data_dir))


def weighted_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import gradebook as gb

    return gb.weighted_grade(_book(spark, data_dir))


def letter_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import gradebook as gb

    return gb.letter_grade(_book(spark, data_dir))


def grade_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the finished gradebook, write it (replacing an earlier copy) and return what was written."""
    from normkit.plans import gradebook as gb

    out_dir = out_dir or scratch_path(spark, "grade-report")
    report = gb.grade_report(_book(spark, data_dir))
    report.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def gradebook_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import gradebook as gb

    return gb.gradebook_outliers(_book(spark, data_dir))


def grade_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Grade a gradebook from its CSV export: a file or a folder of them."""
    from normkit.plans import gradebook as gb
    from normkit.sources.text_files import read_gradebook_csv

    book = read_gradebook_csv(spark, path, gb.SCORE_COLUMNS)
    return gb.grade_sheet(book.withColumn("row_no", book["row_no"].cast("bigint")))


# --- variants -----------------------------------------------------------------------------

def _vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    # Parsing a call file line (about 150 INFO items) is CPU-heavy: use every core.
    return spread(read_table(spark, data_dir, "vcf_lines"), "file_id", "line_no")


def _codes(spark: SparkSession, data_dir: str):
    from normkit.sources.vcf import predictor_codes

    return predictor_codes(read_table(spark, data_dir, "predictor_weights"))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.sources.vcf import parse_variants as parse

    return parse(_vcf(spark, data_dir))


def _catalogue(parsed: DataFrame) -> dict[str, str]:
    from normkit.plans import variants as vc

    return vc.read_catalogue(vc.infer_info_types(parsed))


def parse_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir)


def vcf_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.sources.vcf import vcf_bad_lines as bad

    return bad(_vcf(spark, data_dir), _codes(spark, data_dir))


def parse_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import variants as vc

    return vc.parse_samples(_parsed(spark, data_dir))


def info_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import variants as vc

    return vc.info_strings(_parsed(spark, data_dir))


def info_value_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import variants as vc

    return vc.info_value_catalog(_parsed(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import variants as vc

    return vc.infer_column_types(_parsed(spark, data_dir))


def infer_info_types(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import variants as vc

    return vc.infer_info_types(_parsed(spark, data_dir))


def approx_info_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import variants as vc

    return vc.approx_info_distinct(_parsed(spark, data_dir))


def type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import variants as vc

    parsed = _parsed(spark, data_dir)
    return vc.type_variants(parsed, _catalogue(parsed))


def variant_json_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed records as JSON Lines to a fresh folder and read them back with the typed schema."""
    from normkit.sources.jsonl import read_jsonl, write_jsonl
    from normkit.plans import variants as vc

    out_dir = out_dir or scratch_path(spark, "typed-variants")
    write_jsonl(type_variants(spark, data_dir), out_dir)
    return read_jsonl(spark, out_dir, vc.TYPED_SCHEMA)


def find_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import variants as vc

    parsed = _parsed(spark, data_dir)
    return vc.find_variants(parsed, read_table(spark, data_dir, "variant_probes"), _catalogue(parsed))


def find_variant_site(spark: SparkSession, data_dir: str, chrom: str, pos: int, ref: str, alt: str) -> DataFrame:
    from normkit.plans import variants as vc

    parsed = _parsed(spark, data_dir)
    return vc.find_variant_site(parsed, _catalogue(parsed), chrom, pos, ref, alt)


def predictor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import variants as vc

    return vc.predictor_scores(_parsed(spark, data_dir), _codes(spark, data_dir))


def predictor_scores_gzip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the call files in one pass (no type catalogue), save as JSON Lines, return what was saved."""
    from normkit.sources.jsonl import read_jsonl, write_jsonl
    from normkit.plans import variants as vc

    out_dir = out_dir or scratch_path(spark, "predictor-scores")
    write_jsonl(vc.predictor_scores_untyped(_parsed(spark, data_dir), _codes(spark, data_dir)), out_dir)
    return read_jsonl(spark, out_dir, vc.UNTYPED_SCORE_SCHEMA)


def positive_predictor_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The one-pass scores above zero, saved as JSON Lines."""
    from normkit.sources.jsonl import read_jsonl, write_jsonl
    from normkit.plans import variants as vc

    out_dir = out_dir or scratch_path(spark, "positive-scores")
    scores = vc.predictor_scores_untyped(_parsed(spark, data_dir), _codes(spark, data_dir))
    write_jsonl(vc.positive_scores(scores), out_dir)
    return read_jsonl(spark, out_dir, vc.UNTYPED_SCORE_SCHEMA)


def ingest_vcf(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, infer INFO types, cast and write typed records (JSON Lines), the type catalogue and
    the quarantined records; returns per-file sample, record and bad-record counts."""
    from normkit.plans import variants as vc
    from normkit.sources.jsonl import write_jsonl
    from normkit.sources import vcf

    out_dir = (out_dir or scratch_path(spark, "ingest-vcf")).rstrip("/")
    lines = _vcf(spark, data_dir)
    codes = _codes(spark, data_dir)
    parsed = vcf.parse_variants(lines)
    info_types = vc.infer_info_types(parsed)
    info_types.write.mode("overwrite").parquet(f"{out_dir}/info_types")
    catalogue = vc.read_catalogue(spark.read.parquet(f"{out_dir}/info_types"))
    write_jsonl(vc.type_variants(parsed, catalogue), f"{out_dir}/records")
    vcf.vcf_bad_lines(lines, codes).write.mode("overwrite").parquet(f"{out_dir}/_quarantine")
    return vcf.file_summary(lines)


def score_vcf_folder(spark: SparkSession, folder: str, weights_path: str, out_dir: str | None = None) -> DataFrame:
    """Damaging sites of a folder of call files, plain or gzipped: one row per site with its top score.

    Saves the positive scores per record as JSON Lines and the quarantined records beside them.
    """
    from normkit.plans import cohort
    from normkit.plans import variants as vc
    from normkit.sources import vcf
    from normkit.sources.jsonl import read_jsonl, write_jsonl
    from normkit.sources.text_files import read_text_lines

    out_dir = (out_dir or scratch_path(spark, "folder-scores")).rstrip("/")
    lines, codes = read_text_lines(spark, folder), vcf.predictor_codes(spark.read.parquet(weights_path))
    scores = vc.positive_scores(vc.predictor_scores_untyped(vcf.parse_variants(lines), codes))
    write_jsonl(scores, f"{out_dir}/scores")
    vcf.vcf_bad_lines(lines, codes).write.mode("overwrite").parquet(f"{out_dir}/_quarantine")
    return cohort.scored_sites(read_jsonl(spark, f"{out_dir}/scores", vc.UNTYPED_SCORE_SCHEMA))


def variant_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import cohort

    return cohort.site_summary(_parsed(spark, data_dir))


def sample_call_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import cohort
    from normkit.sources.vcf import file_headers

    return cohort.sample_call_quality(_parsed(spark, data_dir), file_headers(_vcf(spark, data_dir)))


def cohort_allele_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import cohort

    return cohort.allele_frequency(_vcf(spark, data_dir))


def gene_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    from normkit.plans import cohort

    return cohort.gene_burden(_parsed(spark, data_dir), _codes(spark, data_dir))


def add_vcf_lines(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Add call file lines to the records stored in ``store_dir``; returns how the types of INFO keys changed."""
    from normkit.operators.publish import TableSet
    from normkit.plans import variant_store

    return variant_store.add_lines(TableSet(spark, store_dir), lines)


def add_vcf_files(spark: SparkSession, folder: str, store_dir: str) -> DataFrame:
    """Add a folder of call files, plain or gzipped, to the records stored in ``store_dir``."""
    from normkit.sources.text_files import read_text_lines

    return add_vcf_lines(spark, read_text_lines(spark, folder), store_dir)


def find_stored_site(spark: SparkSession, store_dir: str, chrom: str, pos: int, ref: str, alt: str) -> DataFrame:
    """Look a site up in stored records; only the parts of the files that may hold it are read."""
    from normkit.operators.publish import TableSet
    from normkit.plans import variant_store

    return variant_store.find_site(TableSet(spark, store_dir), chrom, pos, ref, alt)


def report_site_list(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Answer the sites in ``variant_probes`` from stored records."""
    from normkit.operators.publish import TableSet
    from normkit.plans import variant_store

    return variant_store.site_list(TableSet(spark, store_dir), read_table(spark, data_dir, "variant_probes"), _codes(spark, data_dir))
