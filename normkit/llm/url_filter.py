"""URL filter with redirect equivalence.

Rules allow or block a host, its subdomains and all paths that start with the rule's path; the rule
with the longest text decides. URLs that redirect to each other or name each other as canonical are
aliases: connected components over those edges carry a block to every alias, so a blocked site does
not come back under another address. A URL's own rule goes before what its aliases say, which makes
an explicit allow hold. Targets are read as browsers read them: character references are decoded, and
relative addresses start from the page's base address. An alias need not be a page itself to carry a block.

Defined results: a null URL, or one without ``://``, has an empty host and path and is allowed;
repeated rows get the same verdict; without pages the result is empty.
"""

from __future__ import annotations

import html
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from normkit.llm.components import connected_components
from normkit.llm.stored import stored

#: A tag's attributes may stand in any order, so the tag is found first and its target second.
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_of(url: Column) -> Column:
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """What redirects tell apart: the URL without its fragment, scheme and host in lower case, no path as ``/``."""
    start = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(_lower(start), F.when((start != "") & ~rest.startswith("/"), "/").otherwise(""), rest)


@F.arrow_udf(StringType())
def _resolved(pages: pa.Array, bases: pa.Array, targets: pa.Array) -> pa.Array:
    """Full address of each page's target; null if it has none that can be read."""

    def resolve(page: str, base: str, target: str) -> str | None:
        try:
            full = urljoin(urljoin(page, html.unescape(base)), html.unescape(target))
        except ValueError:
            return None
        return full if "://" in full else None

    return pa.array(map(resolve, pages.to_pylist(), bases.to_pylist(), targets.to_pylist()), pa.string())


def declared_aliases(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``from_url, to_url`` of the canonical links and refresh redirects in the pages."""
    targets = F.array(*(F.regexp_extract(html_col, pattern, 1) for pattern in (_CANONICAL, _REFRESH)))
    base = F.regexp_extract(html_col, _BASE, 1).alias("base")
    found = pages.select(F.col(url_col).alias("from_url"), base, F.explode(targets).alias("to"))
    found = found.filter("to <> '' AND from_url IS NOT NULL")
    return found.select("from_url", _resolved("from_url", "base", "to").alias("to_url")).filter("to_url IS NOT NULL")


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` of the distinct URLs that a rule fits; ``rules`` has verdict, host, path."""
    hosts = F.expr("transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))")
    named = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).distinct()
    tails = named.select("url", F.col("path").alias("_path"), F.explode(hosts).alias("host"))
    fitting = tails.join(rules, "host").filter(F.col("_path").startswith(F.col("path")))
    rule = F.struct(F.length(F.concat("host", "path")), (F.col("verdict") == "allow"), F.concat("host", "path").alias("rule"), "verdict")
    best = fitting.groupBy("url").agg(F.max(rule).alias("best"))
    return best.select("url", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to pages; ``aliases`` has ``from_url, to_url``."""
    edges = stored(aliases.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")), "aliases")
    groups = stored(connected_components(edges), "alias-groups")
    members = pages.select(F.col(url_col).alias("url")).unionAll(aliases.select("to_url")).unionAll(aliases.select("from_url")).distinct()
    ruled = stored(apply_rules(members, rules), "ruled-urls")
    blocked = ruled.filter("verdict = 'block'").select(address(F.col("url")).alias("node"))
    bad = groups.join(blocked.distinct(), "node").select("component").distinct()
    banned = groups.join(bad, "component", "left_semi").select(F.col("node").alias("_node"), F.lit(True).alias("_banned"))
    plain = pages.drop("host", "path", "rule", "verdict")
    own = ruled.select(F.col("url").alias("_url"), "rule", F.col("verdict").alias("_own"))
    judged = plain.join(own, F.col(url_col) == F.col("_url"), "left")
    judged = judged.join(banned, address(F.col(url_col)) == F.col("_node"), "left")
    inherited = F.when(F.col("_banned"), "block").otherwise("allow")
    return judged.withColumns(
        {"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col)), "verdict": F.coalesce("_own", inherited)}
    ).drop("_url", "_own", "_node", "_banned")
