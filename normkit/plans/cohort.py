"""Reports over all samples of all call files: sites, allele frequencies, call quality and genes.

Genotypes are read from the raw sample fields: only the ``GT`` and ``DP`` values are taken out, so no
report builds the typed sample maps. A genotype's alleles stand between ``/`` or ``|``; ``0`` is the
reference and ``k`` the k-th alternative allele.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normkit.functions.info import item_texts
from normkit.functions.text import split_items
from normkit.plans.variants import positive_scores, predictor_scores_untyped
from normkit.sources.vcf import parse_variants

SITE = ["CHROM", "POS", "REF", "ALT"]
GENE_KEY = "Gene.refGene"


def _position() -> Column:
    return F.col("POS").try_cast("bigint")


def _sample_value(field: Column, key: str) -> Column:
    """A sample field's value for a ``FORMAT`` key (the last one if it repeats), or null."""
    values = split_items(field, ":")
    keys = F.slice(split_items("FORMAT", ":"), 1, F.size(values))
    from_end = F.array_position(F.reverse(keys), key)
    return F.when(from_end > 0, F.get(values, (F.size(keys) - from_end).cast("int")))


def _alleles(genotype: Column) -> Column:
    return F.split(genotype, "[/|]", -1)


def carriers() -> Column:
    """Names of a parsed record's samples whose genotype holds an alternative allele."""
    carries = lambda name, field: F.exists(_alleles(_sample_value(field, "GT")), lambda a: a.rlike("^0*[1-9][0-9]*$"))
    return F.map_keys(F.map_filter("SAMPLE_RAW", carries))


def site_summary(parsed: DataFrame) -> DataFrame:
    """Per chromosome: records, distinct sites and the share of records that pass all filters."""
    return parsed.groupBy("CHROM").agg(
        F.count("*").alias("records"),
        F.count_distinct(F.struct(_position().alias("POS"), "REF", "ALT")).alias("sites"),
        (F.count_if(F.col("FILTER") == "PASS") / F.count("*")).alias("pass_share"),
    )


def sample_call_quality(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file and sample: genotype counts, call rate and mean depth; ``headers`` names the samples."""
    fields = parsed.select("file_id", "FORMAT", F.explode("SAMPLE_RAW").alias("sample", "field"))
    calls = fields.select(
        "file_id", "sample", _alleles(_sample_value(F.col("field"), "GT")).alias("alleles"),
        _sample_value(F.col("field"), "DP").alias("depth"),
    )
    first = F.get("alleles", 0)
    kind = (
        F.when(F.col("alleles").isNull() | F.exists("alleles", lambda a: a.isin("", ".")), "missing")
        .when(F.size(F.array_distinct("alleles")) > 1, "het")
        .when(first == "0", "hom_ref")
        .otherwise("hom_alt")
    )
    kinds = ["missing", "hom_ref", "het", "hom_alt"]
    counted = calls.withColumn("kind", kind).groupBy("file_id", "sample").agg(
        F.count("*").alias("records"),
        *[F.count_if(F.col("kind") == name).alias(name) for name in kinds],
        F.avg(F.when(F.col("depth").rlike("^[0-9]+$"), F.col("depth").try_cast("double"))).alias("mean_depth"),
    )
    samples = headers.select("file_id", F.explode(F.array_distinct("samples")).alias("sample"))
    known = samples.join(counted, ["file_id", "sample"], "left").fillna(0, ["records", *kinds])
    rate = F.try_divide(F.col("records") - F.col("missing"), F.col("records"))
    return known.select("file_id", "sample", "records", *kinds, rate.alias("call_rate"), "mean_depth")


def allele_frequency(lines: DataFrame) -> DataFrame:
    """``AC``, ``AN`` and ``AF`` of every alternative allele; repeated lines of a file count once.

    Each record shrinks to its allele counts before the first shuffle, with a digest in place of its
    line to find repeats.
    """
    parsed = parse_variants(lines, [F.sha2("line", 256).alias("digest")])
    genotypes = F.transform(F.map_values("SAMPLE_RAW"), lambda field: _sample_value(field, "GT"))
    called = parsed.select(
        "file_id", "digest", "CHROM", _position().alias("POS"), "REF", F.split("ALT", ",", -1).alias("alts"),
        F.flatten(F.transform(F.filter(genotypes, lambda gt: gt.isNotNull()), _alleles)).alias("calls"),
    )
    index = F.transform("calls", lambda call: F.when(call.rlike("^(0|[1-9][0-9]*)$"), call.try_cast("int")))
    called = called.withColumn("named", F.filter(index, lambda k: k <= F.size("alts")))
    called = called.withColumn(
        "named_alts", F.transform(F.filter("named", lambda k: k > 0), lambda k: F.get("alts", k - 1))
    )
    counts = F.transform(
        F.array_distinct("alts"),
        lambda alt: F.struct(
            alt.alias("ALT"), F.size(F.filter("named_alts", lambda named: named == alt)).alias("ac"), F.size("named").alias("an")
        ),
    )
    records = called.select("file_id", "digest", "CHROM", "POS", "REF", counts.alias("counts"))
    alleles = records.dropDuplicates(["file_id", "digest"]).select("CHROM", "POS", "REF", F.inline("counts"))
    summed = alleles.filter("ALT <> '.'").groupBy(*SITE).agg(F.sum("ac").alias("AC"), F.sum("an").alias("AN"))
    return summed.withColumn("AF", F.try_divide("AC", "AN"))


def scored_sites(scores: DataFrame) -> DataFrame:
    """Per site: the top score of its records, their number and the number of their files."""
    return scores.groupBy("CHROM", _position().alias("POS"), "REF", "ALT").agg(
        F.max("sum_predictor_values").alias("score"), F.count("*").alias("records"), F.count_distinct("file_id").alias("files")
    )


def gene_burden(parsed: DataFrame, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Per gene: damaging sites, top predictor score and carriers, most sites first."""
    item = F.try_element_at(item_texts(F.col("INFO"), [GENE_KEY]), F.lit(-1))
    genes = F.array_distinct(F.split(F.substring(item, len(GENE_KEY) + 2, 2**31 - 1), ",", -1))
    known = parsed.withColumns({"genes": genes, "carriers": carriers()})
    hits = positive_scores(predictor_scores_untyped(known, weights, carry=["genes", "carriers"]))
    site = F.struct("CHROM", _position().alias("POS"), "REF", "ALT").alias("site")
    rows = hits.select("file_id", site, "sum_predictor_values", "carriers", F.explode("genes").alias("gene")).filter("gene <> ''")
    rows = rows.select("*", F.explode_outer("carriers").alias("sample"))
    return (
        rows.groupBy("gene")
        .agg(
            F.count_distinct("site").alias("sites"),
            F.max("sum_predictor_values").alias("top_score"),
            F.count_distinct(F.when(F.col("sample").isNotNull(), F.struct("file_id", "sample"))).alias("carriers"),
        )
        .orderBy(F.desc("sites"))
    )
