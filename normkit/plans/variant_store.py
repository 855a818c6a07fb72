"""Variant records kept between runs, so that lookups and additions don't parse old call files again.

The store is a :class:`~normkit.operators.publish.TableSet` of three tables: ``records`` as parsed, with
their INFO text, in site order; ``info_types``, the widest value class of every INFO key so far; and
``vcf_bad_lines``. Values are typed when they are read, by the catalogue of that moment: a key whose type
widens through a later file changes all earlier values with it, and no record is written again.

As records lie in site order, the ranges that Parquet keeps for each part of a file let a lookup skip all
parts that cannot hold its site.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normkit.functions.records import key_records
from normkit.functions.valuetype import TYPE_NAMES, type_name
from normkit.operators.publish import TableSet
from normkit.plans.cohort import carriers
from normkit.plans.variants import find_variant_site, infer_info_types, predictor_scores, read_catalogue
from normkit.sources.vcf import parse_variants, vcf_bad_lines

LINE = ["file_id", "line_no"]
SITE = ["CHROM", "site_pos", "REF", "ALT"]


def _widest(types: DataFrame) -> DataFrame:
    """``key, data_type`` with the widest of each key's types."""
    code = F.array_position(F.array(*map(F.lit, TYPE_NAMES)), F.col("data_type")) - 1
    return types.groupBy("key").agg(F.max(code.cast("int")).alias("code")).select("key", type_name(F.col("code")).alias("data_type"))


def add_lines(store: TableSet, lines: DataFrame, codes: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Add the lines of call files, with their headers, that the store does not hold yet.

    Returns ``key, type_before, type_after, retyped_records`` of every INFO key: how its type changed, and
    how many earlier records that concerns.
    """
    held = store.tables()
    parsed, bad = parse_variants(lines), vcf_bad_lines(lines, codes)
    if held:
        parsed = parsed.join(held["records"].select(LINE), LINE, "left_anti")
        bad = bad.join(held["vcf_bad_lines"].select(LINE), LINE, "left_anti")
    placed = parsed.withColumn("site_pos", F.col("POS").try_cast("bigint"))
    ordered = placed.repartitionByRange("CHROM", "site_pos").sortWithinPartitions("CHROM", "site_pos")

    def types(written: dict[str, DataFrame]) -> DataFrame:
        new = infer_info_types(written["records"])
        return _widest(new.unionByName(held["info_types"])) if held else new

    written = store.publish({"records": ordered, "vcf_bad_lines": bad, "info_types": types}, add=("records", "vcf_bad_lines"))
    after = written["info_types"].withColumnRenamed("data_type", "type_after")
    if not held:
        return after.select("key", F.lit(None).cast("string").alias("type_before"), "type_after", F.lit(0).cast("bigint").alias("retyped_records"))
    known = after.join(held["info_types"].withColumnRenamed("data_type", "type_before"), "key", "left")
    widened = known.filter("type_before <> type_after").select("key")
    keys = held["records"].select("INFO").mapInArrow(key_records, "key string, records bigint")
    retyped = keys.join(widened, "key").groupBy("key").agg(F.sum("records").alias("retyped_records"))
    return known.join(retyped, "key", "left").select("key", "type_before", "type_after", F.coalesce("retyped_records", F.lit(0)).alias("retyped_records"))


def find_site(store: TableSet, chrom: str, pos: int, ref: str, alt: str) -> DataFrame:
    """The records of one site, as :func:`normkit.plans.variants.find_variant_site` gives them."""
    held = store.tables()
    near = held["records"].filter((F.col("CHROM") == chrom) & (F.col("site_pos") == pos))
    return find_variant_site(near, read_catalogue(held["info_types"]), chrom, pos, ref, alt)


def site_list(store: TableSet, probes: DataFrame, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """For each probe: matching records, their files, the samples that carry the variant, and the top score."""
    sites = probes.select("probe_id", "CHROM", F.col("POS").cast("bigint").alias("site_pos"), "REF", "ALT")
    found = store.tables()["records"].join(sites.select(SITE).distinct(), SITE, "left_semi")
    seen = found.groupBy(SITE).agg(F.count("*").alias("records"), F.count_distinct("file_id").alias("files"))
    carried = found.select(*SITE, "file_id", F.explode(carriers()).alias("sample")).groupBy(SITE)
    carried = carried.agg(F.count_distinct("file_id", "sample").alias("carriers"))
    scored = predictor_scores(found, weights).withColumnRenamed("POS", "site_pos").groupBy(SITE)
    scored = scored.agg(F.max("sum_predictor_values").alias("top_score"))
    joined = sites.join(seen, SITE, "left").join(carried, SITE, "left").join(scored, SITE, "left")
    return joined.select("probe_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("records", "files", "carriers")), "top_score")
