"""Variant parsing, typing, lookup and scoring: hand-made records for the edge rules, and a
plain-Python reading of the smallest table as the expected typed records."""

from __future__ import annotations

import os
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from normkit import jobs
from normkit.functions.info import item_texts
from normkit.functions.records import key_records
from normkit.functions.valuetype import type_code
from normkit.plans import variants as vc
from normkit.sources import vcf

HEADER = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1\tS2"
WEIGHTS = {
    "SIFT_pred": {"D": 1.0, "T": 0.0},
    "MutationAssessor_pred": {"H": 1.0, "M": 0.5, "L": 0.25, "N": 0.0},
    "Polyphen2_HDIV_pred": {"D": 1.0, "P": 0.5, "B": 0.0},
}


def _lines(spark, records):
    # Made-up call file for the test: meta line, header, then the given records.
    rows = [("f.vcf", 0, "##fileformat=VCFv4.2"), ("f.vcf", 1, HEADER)]
    rows += [("f.vcf", i + 2, r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "file_id string, line_no bigint, line string")


def _rec(pos, info, qual="50", fmt="GT:AD:DP", samples=("0/1:3,4:7", "./.")):
    fields = ["1", str(pos), ".", "A", "C", qual, "PASS", info]
    if fmt is not None:
        fields += [fmt, *samples]
    return "\t".join(fields)


@pytest.fixture(scope="module")
def edge_lines(spark):
    return _lines(
        spark,
        [
            _rec(10, "K=A;K=B;K=A;K=.;DB;N=1_000;X=1e3;E=;SIFT_pred=D;MutationAssessor_pred=L;Polyphen2_HDIV_pred=P"),
            _rec(20, "SIFT_pred=T", qual="."),
            _rec(30, "SIFT_pred=d"),
            _rec(40, "SIFT_pred=D;SIFT_pred=T;SIFT_pred=D", fmt=None),
            "1\t50\t.\tA\tC\t9",
            _rec(60, "N=2.5;X=NA"),
        ],
    )


def test_bad_records_and_reasons(spark, edge_lines):
    bad = {r["line_no"]: r["reason"] for r in vcf.vcf_bad_lines(edge_lines, WEIGHTS).collect()}
    assert bad == {4: "unknown_predictor_code", 6: "short_record"}


def test_samples_pair_up_to_the_shorter_list(spark, edge_lines):
    rows = vc.parse_samples(vcf.parse_variants(edge_lines)).filter("line_no = 2").collect()
    got = sorted((r["sample"], r["format_key"], r["value"]) for r in rows)
    assert got == [("S1", "AD", "3,4"), ("S1", "DP", "7"), ("S1", "GT", "0/1"), ("S2", "GT", "./.")]


def test_types_last_item_wins_and_empty_samples(spark, edge_lines):
    parsed = vcf.parse_variants(edge_lines)
    catalogue = vc.read_catalogue(vc.infer_info_types(parsed))
    assert catalogue["N"] == "float" and catalogue["X"] == "str" and catalogue["E"] == "str" and catalogue["K"] == "str"
    assert "DB" not in catalogue
    typed = {r["line_no"]: r for r in vc.type_variants(parsed, catalogue).collect()}
    assert typed[2]["info_str"]["K"] == "A"
    assert typed[2]["info_float"]["N"] == 1000.0
    assert typed[3]["QUAL"] is None
    assert typed[5]["SAMPLE"] == {}
    assert typed[2]["SAMPLE"]["S2"] == {"GT": "./."}


def test_predictor_sums(spark, edge_lines):
    parsed = vcf.parse_variants(edge_lines)
    typed = {r["line_no"]: r["sum_predictor_values"] for r in vc.predictor_scores(parsed, WEIGHTS).collect()}
    assert typed == {2: 1.75, 3: 0.0, 5: 1.0}
    one_pass = {r["line_no"]: r for r in vc.predictor_scores_untyped(parsed, WEIGHTS).collect()}
    assert one_pass[5]["SIFT_pred"] == "T" and one_pass[5]["sum_predictor_values"] == 0.0
    positive = {r["line_no"] for r in vc.positive_scores(vc.predictor_scores_untyped(parsed, WEIGHTS)).collect()}
    assert positive == {2}


@pytest.mark.parametrize(
    "value,expected",
    [("12", "int"), ("1_000", "int"), (" -7 ", "int"), ("1e3", "float"), (".5", "float"), ("5.", "float"),
     ("nan", "float"), ("-Infinity", "float"), ("1d", "str"), ("", "str"), ("NA", "str"), ("1__0", "str")],
)
def test_value_classes(spark, value, expected):
    from normkit.functions.valuetype import type_code, type_name

    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(type_name(type_code(F.col("v")))).first()[0] == expected


# --- plain-Python reading of the smallest table ---------------------------------------------

WS = " \t\n\r\x0b\x0c"
INT_RE = re.compile(r"[+-]?\d+(?:_\d+)*")
FLOAT_RE = re.compile(r"[+-]?(?:\d+(?:_\d+)*(?:\.(?:\d+(?:_\d+)*)?)?|\.\d+(?:_\d+)*)(?:[eE][+-]?\d+(?:_\d+)*)?")


def _code(v):
    s = v.strip(WS)
    if INT_RE.fullmatch(s):
        return 0
    if FLOAT_RE.fullmatch(s) or s.lower().lstrip("+-") in ("nan", "inf", "infinity"):
        return 1
    return 2


def _items(info):
    out = []
    for it in info.split(";"):
        if "=" in it:
            k, v = it.split("=", 1)
            if v != ".":
                out.append((k, v))
    return out


def _expected_typed(folder):
    t = pq.read_table(os.path.join(folder, "vcf_lines.parquet")).to_pylist()
    headers = {}
    for r in sorted(t, key=lambda r: r["line_no"]):
        if r["line"].startswith("#CHROM"):
            headers[r["file_id"]] = r["line"].split("\t")[9:]
    recs = []
    for r in t:
        line = r["line"]
        if line.startswith("##") or line.startswith("#CHROM") or line == "":
            continue
        f = line.split("\t")
        if len(f) < 8 or not re.fullmatch(r"\d+", f[1]):
            continue
        if f[5] != "." and not re.fullmatch(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?", f[5]):
            continue
        recs.append((r, f))
    types = {}
    for _, f in recs:
        for k, v in _items(f[7]):
            types[k] = max(types.get(k, 0), _code(v))
    expected = {}
    for r, f in recs:
        info = dict(_items(f[7]))
        names = headers.get(r["file_id"], [])
        samples = {}
        if len(f) > 8:
            keys = f[8].split(":")
            for name, field in zip(names, f[9:]):
                samples[name] = dict(zip(keys, field.split(":")))
        expected[(r["file_id"], r["line_no"])] = {
            "POS": int(f[1]),
            "QUAL": None if f[5] == "." else float(f[5]),
            "info_int": {k: int(v.strip(WS).replace("_", "")) for k, v in info.items() if types[k] == 0},
            "info_float": {k: float(v.strip(WS).replace("_", "")) for k, v in info.items() if types[k] == 1},
            "info_str": {k: v for k, v in info.items() if types[k] == 2},
            "SAMPLE": samples,
        }
    return expected


def test_type_variants_matches_plain_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    expected = _expected_typed(folder)
    got = {(r["file_id"], r["line_no"]): r for r in jobs.type_variants(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, exp in expected.items():
        row = got[key]
        for col, value in exp.items():
            assert row[col] == value, (key, col)


def test_json_round_trip_is_lossless(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    typed = jobs.type_variants(spark, folder)
    back = jobs.variant_json_roundtrip(spark, folder)
    assert back.schema == typed.schema
    key = ["file_id", "line_no"]
    a = {tuple(r[k] for k in key): r.asDict() for r in typed.collect()}
    b = {tuple(r[k] for k in key): r.asDict() for r in back.collect()}
    assert a == b


def test_find_variants_matches_a_plain_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    typed = jobs.type_variants(spark, folder).collect()
    probes = pq.read_table(os.path.join(folder, "variant_probes.parquet")).to_pylist()
    keep = set(vc.STANDARD_INFO_KEYS)
    expected = sorted(
        (p["probe_id"], t["file_id"], t["line_no"], tuple(sorted((k, v) for k, v in t["info_str"].items() if k in keep)))
        for p in probes
        for t in typed
        if (t["CHROM"], t["POS"], t["REF"], t["ALT"]) == (p["CHROM"], p["POS"], p["REF"], p["ALT"])
    )
    got = sorted(
        (r["probe_id"], r["file_id"], r["line_no"], tuple(sorted(r["info_str"].items())))
        for r in jobs.find_variants(spark, folder).collect()
    )
    assert got == expected and got


def test_approximate_distinct_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r["key"]: r["n"] for r in jobs.info_value_catalog(spark, folder).groupBy("key").agg(F.count("*").alias("n")).collect()}
    approx = {r["key"]: r["approx_values"] for r in jobs.approx_info_distinct(spark, folder).collect()}
    assert set(approx) == set(exact)
    off = [k for k in exact if abs(approx[k] - exact[k]) > 0.05 * exact[k]]
    assert len(off) <= 0.05 * len(exact)


def test_many_info_keys_and_a_sample_named_twice(spark):
    info = ";".join(f"K{n}={n}" for n in range(10_001))
    texts = ["#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1\tS1", f"1\t5\t.\tA\tC\t.\tPASS\t{info}\tGT\t0/0\t0/1"]
    lines = spark.createDataFrame([("wide.vcf", n, None, text) for n, text in enumerate(texts)], "file_id string, line_no bigint, loaded_at timestamp, line string")
    parsed = vcf.parse_variants(lines)
    row = vc.type_variants(parsed, vc.read_catalogue(vc.infer_info_types(parsed))).first()
    assert row["info_int"] == {f"K{n}": n for n in range(10_001)}
    assert row["SAMPLE"] == {"S1": {"GT": "0/1"}}


def test_long_texts_are_typed_in_linear_time(spark):
    # Made-up text: trimming it would search each of its blanks to the end.
    text = "a" + " " * 300_000 + "b"
    began = time.monotonic()
    row = spark.createDataFrame([(text,), ("7 ",)], "v string").select(F.max(type_code(F.col("v")))).first()
    assert row[0] == 2 and time.monotonic() - began < 20


def test_many_items_with_a_repeated_key_are_typed_in_linear_time(spark):
    info = ";".join([*(f"K{n}={n}" for n in range(60_000)), "K0=1_5"])
    parsed = vcf.parse_variants(_lines(spark, [_rec(10, info)]))
    began = time.monotonic()
    typed = vc.type_variants(parsed, {f"K{n}": "int" for n in range(60_000)})
    row = typed.select(F.size("info_int"), F.element_at("info_int", "K0")).first()
    assert tuple(row) == (60_000, 15) and time.monotonic() - began < 20


def test_items_of_chosen_keys_are_whole_items(spark):
    info = "SIFT_pred=D;XSIFT_pred=T;SIFT_pred=.;SIFT_pred;SIFT_pred=a=.;K=SIFT_pred=T;SIFT_pred="
    texts = spark.createDataFrame([(info,), (None,)], "info string").select(item_texts(F.col("info"), ["SIFT_pred", "LRT_pred"]))
    assert [row[0] for row in texts.collect()] == [["SIFT_pred=D", "SIFT_pred=a=.", "SIFT_pred="], None]


def test_records_of_each_key_and_repeated_keys(spark, edge_lines):
    parsed = vcf.parse_variants(edge_lines)
    counts = parsed.coalesce(1).select("INFO").mapInArrow(key_records, "key string, records bigint").collect()
    assert {r["key"]: r["records"] for r in counts} == {
        "K": 1, "N": 2, "X": 2, "E": 1, "SIFT_pred": 4, "MutationAssessor_pred": 1, "Polyphen2_HDIV_pred": 1,
    }
    twice = vcf.parse_variants(_lines(spark, [_rec(10, "A=1;B=2;A=3;C=4", fmt="GT:DP:GT", samples=("0/0:5:0/1", "1/1")), _rec(20, "A=5")]))
    rows = vc.type_variants(twice, {"A": "int", "B": "int", "C": "int"}).withColumn("keys", F.map_keys("info_int")).orderBy("POS").collect()
    assert [(r["keys"], r["info_int"]) for r in rows] == [(["C", "A", "B"], {"A": 3, "B": 2, "C": 4}), (["A"], {"A": 5})]
    assert rows[0]["SAMPLE"] == {"S1": {"GT": "0/1", "DP": "5"}, "S2": {"GT": "1/1"}}
