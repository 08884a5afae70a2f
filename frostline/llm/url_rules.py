"""Judging URLs by host and path rules.

A rule has a host, a path and a verdict. It fits a URL if the URL's host is the rule's host or a subdomain of
it, and the URL's path starts with the rule's path. The longest rule that fits decides.

Each URL is expanded into expressions: every suffix of its host, cut at dots, with every prefix of its path, cut
at slashes, as deep as the rules go. A rule is filed under the expression that ends at its path's last slash.
Expressions and rules meet in an equi-join on the first 32 bits of their SHA-256; what meets is confirmed with the SHA-256 of
the whole rule, and the best confirmed rule of each URL is a grouped maximum. The
rules' side of the join has a fixed number of bytes a row and no text, and is broadcast while it has few rows.

Defined results: a missing URL, or one without ``://``, has an empty host and path and gets the default verdict;
repeated rows are judged one by one; rules with a missing part never fit; of equal rules that disagree,
``block`` wins; other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.common import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
RULES = "host string, path string, verdict string"

#: Rules of the stored query: a general licence for .com, with exceptions for one site's English part.
SITE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_DIGEST = "sha2(concat_ws(' ', {host}, {path}), 256)"
_SHORT = f"left({_DIGEST}, 8)"


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A-Z in lower case) and ``path``, both empty where there is none."""
    after = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    rest = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase), "path": path})


def _filed(rules: DataFrame) -> DataFrame:
    """Rules under the hash of their expression, with the digest and the lengths that confirm them."""
    usable = rules.dropna(subset=["host", "path", "verdict"])
    expression = F.regexp_extract("path", r"^(?s).*/", 0)
    return usable.withColumn("filed", expression).select(
        F.expr(_SHORT.format(host="host", path="filed")).alias("short"),
        F.expr(_DIGEST.format(host="host", path="path")).alias("digest"),
        F.length("host").alias("host_size"),
        F.length("path").alias("path_size"),
        (F.col("verdict") == BLOCK).alias("blocks"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): page_id, url, host, path, rule, verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). ``rule`` is the deciding rule's host and
    path, or null if none fits; the verdict is then ``default``.
    """
    depth = rules.agg(
        F.max(F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))).alias("dots"),
        F.max(F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).alias("slashes"),
    ).first()
    dots, slashes = depth["dots"] or 0, depth["slashes"] or 0
    # the row number tells repeated rows apart; it stays with its row until the winners are found
    urls = with_host_and_path(pages.select("page_id", "url")).withColumn("row", F.monotonically_increasing_id())
    hosts = F.expr(f"array_distinct(transform(sequence(1, {dots + 1}), k -> substring_index(host, '.', -k)))")
    cuts = F.expr(f"sequence(0, least({slashes}, length(path) - length(replace(path, '/', ''))))")
    expanded = (
        urls.withColumn("suffix", F.explode(hosts))
        .withColumn("cut", F.explode(cuts))
        .withColumn("prefix", F.expr("CASE WHEN cut = 0 THEN '' ELSE substring_index(path, '/', cut) || '/' END"))
        .withColumn("short", F.expr(_SHORT.format(host="suffix", path="prefix")))
    )
    met = expanded.join(broadcast_if_small(_filed(rules)), "short", "left")
    whole = _DIGEST.format(host="suffix", path="left(path, path_size)")
    confirmed = (F.col("host_size") == F.length("suffix")) & (F.expr(whole) == F.col("digest"))
    # precedence in one number: the rule's whole length, then its host's, then block before allow
    rank = F.expr("shiftleft(CAST(host_size + path_size AS BIGINT), 32) + 2L * host_size + CAST(blocks AS INT)")
    best = met.groupBy("row", "page_id", "url", "host", "path").agg(F.max(F.when(confirmed, rank)).alias("best"))
    host_size = F.expr("CAST((best & 4294967295L) DIV 2 AS INT)")
    path_size = F.expr("CAST(shiftright(best, 32) AS INT)") - host_size
    verdict = F.when(F.col("best").isNull(), default).when(F.col("best") % 2 == 1, BLOCK).otherwise(ALLOW)
    rule = F.when(F.col("best").isNotNull(), F.concat(F.right("host", host_size), F.left("path", path_size)))
    return best.select("page_id", "url", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Every page judged by the site rules."""
    rules = pages.sparkSession.createDataFrame(SITE_RULES, RULES)
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
