"""Variant call files as text lines: ``file_id, line_no, loaded_at, line``.

``##`` lines are meta data, the ``#CHROM`` line names the columns and, from its tenth field on,
the samples of its file; every other non-empty line is a tab-separated record. Each file's
header is found by a filter and one aggregate per file, then joined back on ``file_id``: one row
per file, which adaptive execution broadcasts once it has measured it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normkit.functions.info import item_texts, last_wins_map
from normkit.session import scratch_path

FIXED_FIELDS = ["CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO"]
POS_PATTERN = r"^\d+$"
QUAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"

# Reasons a record is quarantined, in the order they are tested. The first three exclude the
# record everywhere; an unknown predictor code only excludes it from predictor scoring.
STRUCTURAL_REASONS = ["short_record", "bad_pos", "bad_qual"]
PREDICTOR_REASON = "unknown_predictor_code"


def is_meta(line: Column) -> Column:
    return line.startswith("##")


def is_header(line: Column) -> Column:
    return line.startswith("#CHROM")


def is_record(line: Column) -> Column:
    return ~is_meta(line) & ~is_header(line) & (line != "")


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_id, samples``: the sample names of each file's ``#CHROM`` line (the last one if a
    file repeats it)."""
    headers = lines.filter(is_header(F.col("line"))).groupBy("file_id").agg(
        F.max_by("line", "line_no").alias("_header")
    )
    parts = F.split(F.col("_header"), "\t", -1)
    return headers.select("file_id", F.slice(parts, 10, F.greatest(F.size(parts) - 9, F.lit(0))).alias("samples"))


def stored_headers(lines: DataFrame) -> DataFrame:
    """:func:`file_headers`, written and read back.

    Their true size is known then. The planner broadcasts them to the records, which stay where they
    were read, instead of moving all records by file; only headers beyond its limit are joined by a shuffle.
    """
    headers = file_headers(lines)
    path = scratch_path(lines.sparkSession, "vcf-headers")
    headers.write.parquet(path)
    return lines.sparkSession.read.schema(headers.schema).parquet(path)


def _records(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), "\t", -1)
    return lines.filter(is_record(F.col("line"))).select("file_id", "line_no", "line", fields.alias("_f"))


def _structural_reason() -> Column:
    """Why a record line can't be parsed; only the text before its INFO is looked at."""
    start = F.split(F.substring_index("line", "\t", 6), "\t", -1)
    pos, qual = F.get(start, 1), F.get(start, 5)
    return (
        F.when(~F.col("line").rlike(r"^(?:[^\t]*\t){%d}" % (len(FIXED_FIELDS) - 1)), F.lit("short_record"))
        .when(~pos.rlike(POS_PATTERN), F.lit("bad_pos"))
        .when((qual != ".") & ~qual.rlike(QUAL_PATTERN), F.lit("bad_qual"))
    )


def predictor_codes(weights: DataFrame) -> dict[str, dict[str, float]]:
    """``predictor -> {code: weight}`` from a ``predictor, code, weight`` table.

    The table is a list of known codes, which does not grow with the records; it is read once on the
    driver and used as literal expressions in every task.
    """
    rows = weights.select("predictor", "code", "weight").distinct().collect()
    out: dict[str, dict[str, float]] = {}
    for r in rows:
        out.setdefault(r["predictor"], {})[r["code"]] = float(r["weight"])
    return out


def unknown_code_expr(info: Column, codes: Mapping[str, Mapping[str, float]]) -> Column:
    """True when a predictor key carries a value (other than ``.``) outside its known codes.

    The predictor items are pulled out as ``key=value`` texts and compared with the known
    ``predictor=code`` texts by ``array_except``, all native.
    """
    known = F.array(*[F.lit(f"{p}={c}") for p in sorted(codes) for c in sorted(codes[p])])
    return F.size(F.array_except(item_texts(info, list(codes)), known)) > 0


def classify_vcf_records(lines: DataFrame, codes: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Every record line with its tab fields ``_f`` and ``reason`` (null when good)."""
    df = _records(lines)
    reason = _structural_reason()
    if codes:
        reason = reason.when(unknown_code_expr(F.get("_f", 7), codes), F.lit(PREDICTOR_REASON))
    return df.withColumn("reason", reason)


def vcf_bad_lines(lines: DataFrame, codes: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Quarantined records: ``file_id, line_no, reason, line``."""
    return classify_vcf_records(lines, codes).filter(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", "line"
    )


def parse_variants(lines: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """Good records: the eight fixed fields verbatim, ``FORMAT`` (null if absent) and
    ``SAMPLE_RAW``, sample name to field text, paired up to the shorter of names and fields. Of a
    sample named twice in the header, the last field counts. ``carry`` adds columns made from ``line``."""
    good = classify_vcf_records(lines).filter(F.col("reason").isNull())
    joined = good.join(stored_headers(lines), "file_id", "left")
    names = F.coalesce(F.col("samples"), F.array().cast("array<string>"))
    k = F.least(F.size(names), F.greatest(F.size("_f") - 9, F.lit(0)))
    sample_raw = last_wins_map(F.slice(names, 1, k), F.slice(F.col("_f"), 10, k))
    return joined.select(
        "file_id",
        "line_no",
        *[F.get("_f", i).alias(name) for i, name in enumerate(FIXED_FIELDS)],
        F.get("_f", 8).alias("FORMAT"),
        sample_raw.alias("SAMPLE_RAW"),
        *carry,
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: ``samples`` in its header, good ``records`` and structurally ``bad_records``,
    counted in one aggregate over the lines (records with unknown predictor codes are good)."""
    rec, bad = is_record(F.col("line")), _structural_reason().isNotNull()
    stats = lines.groupBy("file_id").agg(
        F.count_if(rec & ~bad).cast("bigint").alias("records"), F.count_if(rec & bad).cast("bigint").alias("bad_records")
    )
    return stats.join(file_headers(lines), "file_id", "left").select(
        "file_id",
        F.coalesce(F.size("samples"), F.lit(0)).cast("bigint").alias("samples"),
        "records",
        "bad_records",
    )
