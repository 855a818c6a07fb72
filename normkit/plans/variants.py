"""Variant records: profiling and typing of INFO annotations, lookups and predictor scores.

The type of an INFO key is the widest value class (int < float < str) over the whole data set,
so typing takes two passes: one builds the key catalogue (only one row per key and task is
shuffled), and one casts every record where it lies, by the catalogue. The catalogue has one row per
distinct key, a schema-sized table, and is the only data that reaches the driver.

Predictor scoring needs only the eleven predictor keys, so it picks their items out of INFO
before doing anything per key, and never needs the catalogue.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from normkit.functions.info import item_texts, split_item_texts, with_last_wins
from normkit.functions.records import RAW_FIELDS, typed_maps, widest_codes
from normkit.functions.text import split_items
from normkit.functions.valuetype import type_code, type_name
from normkit.sources.vcf import FIXED_FIELDS

# The INFO keys kept by site lookups.
STANDARD_INFO_KEYS = [
    "1000g2015aug_afr", "1000g2015aug_all", "1000g2015aug_amr", "1000g2015aug_eur", "1000g2015aug_sas",
    "AC", "AF", "AN", "ANNOVAR_DATE", "BaseQRankSum", "CADD13_PHRED", "CADD13_RawScore", "ClippingRankSum",
    "DP", "Eigen", "ExcessHet", "FS", "Func.ensGene", "Func.refGene", "Gene.ensGene", "Gene.refGene",
    "GeneDetail.ensGene", "GeneDetail.refGene", "Kaviar_AC", "Kaviar_AF", "Kaviar_AN", "MLEAC", "MLEAF",
    "MQ", "MQRankSum", "QD", "ReadPosRankSum", "SOR", "VQSLOD", "avsnp150", "culprit", "cytoBand",
    "gnomAD_genome_AFR", "gnomAD_genome_ALL", "gnomAD_genome_AMR", "gnomAD_genome_ASJ", "gnomAD_genome_EAS",
    "gnomAD_genome_FIN", "gnomAD_genome_NFE", "gnomAD_genome_OTH", "snp138NonFlagged",
]

# The eleven deleteriousness predictors, in output column order.
PREDICTORS = [
    "SIFT_pred", "LRT_pred", "MutationTaster_pred", "MutationAssessor_pred", "FATHMM_pred", "PROVEAN_pred",
    "MetaSVM_pred", "MetaLR_pred", "Polyphen2_HDIV_pred", "Polyphen2_HVAR_pred", "fathmm_MKL_coding_pred",
]

_TYPED_MAPS = (
    "info_int map<string,bigint>, info_float map<string,double>, info_str map<string,string>, "
    "SAMPLE map<string,map<string,string>>"
)
TYPED_SCHEMA = (
    "file_id string, line_no bigint, CHROM string, POS bigint, ID string, REF string, ALT string, "
    "QUAL double, FILTER string, " + _TYPED_MAPS
)

UNTYPED_SCORE_SCHEMA = (
    "file_id string, line_no bigint, CHROM string, POS string, REF string, ALT string, "
    + ", ".join(f"{p} string" for p in PREDICTORS)
    + ", sum_predictor_values double"
)


def info_strings(parsed: DataFrame) -> DataFrame:
    return parsed.select("file_id", "line_no", "INFO")


def parse_samples(parsed: DataFrame) -> DataFrame:
    """One row per (record, sample, format key): FORMAT and the sample field split on ``:`` and
    paired up to the shorter list."""
    rows = parsed.filter(F.col("FORMAT").isNotNull()).select(
        "file_id", "line_no", split_items("FORMAT", ":").alias("_keys"), F.explode("SAMPLE_RAW").alias("sample", "_field")
    )
    vals = split_items("_field", ":")
    n = F.least(F.size("_keys"), F.size(vals))
    pairs = F.arrays_zip(F.slice("_keys", 1, n).alias("format_key"), F.slice(vals, 1, n).alias("value"))
    return rows.select("file_id", "line_no", "sample", F.inline(pairs)).select(
        "file_id", "line_no", "sample", "format_key", "value"
    )


def _exploded_items(parsed: DataFrame) -> DataFrame:
    """``key, value`` of every valued INFO item."""
    item = F.col("item")
    key = F.substring_index(item, "=", 1)
    value = item.substr(F.length(key) + 2, F.length(item))
    items = parsed.select(F.explode(split_items("INFO", ";")).alias("item")).filter(item.contains("="))
    return items.select(key.alias("key"), value.alias("value")).filter("value <> '.'")


def info_value_catalog(parsed: DataFrame) -> DataFrame:
    """Distinct ``(key, value)`` over all valued INFO items (flags and ``.`` dropped)."""
    return _exploded_items(parsed).distinct()


def infer_info_types(parsed: DataFrame) -> DataFrame:
    """``key, data_type``: the widest value class of each valued INFO key over all records.

    Each task sends on one row per key, however many records it reads.
    """
    codes = parsed.select("INFO").mapInArrow(widest_codes, "key string, code int")
    return codes.groupBy("key").agg(F.max("code").alias("code")).select("key", type_name(F.col("code")).alias("data_type"))


def approx_info_distinct(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values per INFO key (HyperLogLog++), for profiling large call sets."""
    return (
        _exploded_items(parsed)
        .groupBy("key")
        .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_values"))
    )


def infer_column_types(parsed: DataFrame) -> DataFrame:
    """``column_name, data_type`` for the eight fixed columns, nulls and ``.`` ignored, one pass."""
    codes = parsed.agg(
        *[F.max(F.when(F.col(c) != ".", type_code(F.col(c)))).alias(c) for c in FIXED_FIELDS]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), type_name(F.col(c)).alias("data_type")) for c in FIXED_FIELDS])
    return codes.select(F.inline(rows))


def read_catalogue(info_types: DataFrame) -> dict[str, str]:
    """Bring the key catalogue to the driver: one row per distinct INFO key, however many records.

    Every task that types records receives it.
    """
    return {r["key"]: r["data_type"] for r in info_types.collect()}


def type_variants(parsed: DataFrame, catalogue: Mapping[str, str], carry: Sequence[str] = ()) -> DataFrame:
    """Typed records: POS as a long, QUAL as a double (null for ``.``), INFO split by key type into
    ``info_int``, ``info_float`` and ``info_str`` (last valued item of a key wins), and SAMPLE as
    sample name to format key to value. Columns named in ``carry`` are passed through first."""
    staged = parsed.select(
        *carry,
        "file_id",
        "line_no",
        "CHROM",
        F.col("POS").try_cast("bigint").alias("POS"),
        "ID",
        "REF",
        "ALT",
        F.when(F.col("QUAL") != ".", F.col("QUAL").try_cast("double")).alias("QUAL"),
        "FILTER",
        *RAW_FIELDS,
    )
    schema = StructType([*staged.schema[: -len(RAW_FIELDS)], *StructType.fromDDL(_TYPED_MAPS)])
    return staged.mapInArrow(typed_maps(dict(catalogue)), schema)


def restrict_info(typed: DataFrame, keys: Sequence[str] = STANDARD_INFO_KEYS) -> DataFrame:
    keep = list(keys)
    return (
        typed.withColumn("info_int", F.map_filter("info_int", lambda k, v: k.isin(keep)))
        .withColumn("info_float", F.map_filter("info_float", lambda k, v: k.isin(keep)))
        .withColumn("info_str", F.map_filter("info_str", lambda k, v: k.isin(keep)))
    )


def find_variants(parsed: DataFrame, probes: DataFrame, catalogue: Mapping[str, str]) -> DataFrame:
    """Every record matching a probe on exact CHROM, REF, ALT and POS, INFO cut to the standard keys.

    Probes meet the untyped records first, so only matching records are typed; repeated records
    and repeated probes each give a row.
    """
    p = probes.select("probe_id", "CHROM", F.col("POS").cast("bigint").alias("_pos"), "REF", "ALT")
    matched = parsed.withColumn("_pos", F.col("POS").try_cast("bigint")).join(p, ["CHROM", "REF", "ALT", "_pos"])
    return restrict_info(type_variants(matched, catalogue, carry=["probe_id"]))


def find_variant_site(parsed: DataFrame, catalogue: Mapping[str, str], chrom: str, pos: int, ref: str, alt: str) -> DataFrame:
    """The records of one site, INFO cut to the standard keys; the filter reaches the scan of the
    parsed records before any typing."""
    site = (
        (F.col("CHROM") == F.lit(chrom))
        & (F.col("POS").try_cast("bigint") == F.lit(int(pos)))
        & (F.col("REF") == F.lit(ref))
        & (F.col("ALT") == F.lit(alt))
    )
    return restrict_info(type_variants(parsed.filter(site), catalogue))


# --- predictor scores ---------------------------------------------------------------------

PREDICTOR_COLUMNS = ["file_id", "line_no", "CHROM", "POS", "REF", "ALT", *PREDICTORS, "sum_predictor_values"]


def _with_predictor_map(df: DataFrame, predictors: Sequence[str], merge_identical: bool) -> DataFrame:
    """Adds ``_pred``: predictor to code, the last valued item of each predictor key winning;
    with ``merge_identical`` repeated identical items count once, at their first place."""
    texts = item_texts(F.col("INFO"), predictors)
    if merge_identical:
        texts = F.array_distinct(texts)
    # Records without any predictor item are dropped here, on the extracted texts, so the filter
    # that Catalyst pushes towards the scan is one regular expression, not the whole map.
    staged = df.withColumn("_pred_texts", texts).filter(F.size("_pred_texts") > 0)
    keys, values = split_item_texts(F.col("_pred_texts"))
    return with_last_wins(staged, keys, values, "_pred").drop("_pred_texts")


def _score(
    df: DataFrame, weights: Mapping[str, Mapping[str, float]], predictors: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """From a ``_pred`` map (predictor to code) to one column per predictor and the weight sum."""
    weight_of = F.create_map(
        *[x for p in sorted(weights) for c in sorted(weights[p]) for x in (F.lit(f"{p}={c}"), F.lit(float(weights[p][c])))]
    )
    code = {p: F.try_element_at(F.col("_pred"), F.lit(p)) for p in predictors}
    total = None
    for p in predictors:
        w = F.coalesce(F.try_element_at(weight_of, F.concat(F.lit(p + "="), code[p])), F.lit(0.0))
        total = w if total is None else total + w
    return (
        df.select(
            "file_id", "line_no", "CHROM", "POS", "REF", "ALT",
            *[code[p].alias(p) for p in predictors],
            total.alias("sum_predictor_values"),
            *carry,
        )
    )


def predictor_scores(
    parsed: DataFrame,
    weights: Mapping[str, Mapping[str, float]],
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Records with at least one predictor present, one column per predictor code and the sum of
    the code weights. A predictor's code is the last valued item of its key, as in the typed INFO
    (predictor codes are text, so they are never re-typed). Records carrying an unknown code are
    left out (they are quarantined), so every present code has a weight."""
    from normkit.sources.vcf import unknown_code_expr

    keep = parsed.filter(~unknown_code_expr(F.col("INFO"), weights)).select(
        "file_id", "line_no", "CHROM", F.col("POS").try_cast("bigint").alias("POS"), "REF", "ALT", "INFO"
    )
    return _score(_with_predictor_map(keep, list(weights), merge_identical=False), weights, predictors)


def predictor_scores_untyped(
    parsed: DataFrame,
    weights: Mapping[str, Mapping[str, float]],
    predictors: Sequence[str] = PREDICTORS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One-pass scores without a type catalogue: POS stays text, identical items are merged
    keeping the first before the last item of each key wins (``K=A;K=B;K=A`` gives ``B``). Columns
    named in ``carry`` are passed through last."""
    from normkit.sources.vcf import unknown_code_expr

    keep = parsed.filter(~unknown_code_expr(F.col("INFO"), weights)).select(
        "file_id", "line_no", "CHROM", "POS", "REF", "ALT", "INFO", *carry
    )
    return _score(_with_predictor_map(keep, list(weights), merge_identical=True), weights, predictors, carry)


def positive_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("sum_predictor_values") > 0)
