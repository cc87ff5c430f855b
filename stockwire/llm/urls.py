"""URL parsing and allow/block rule matching."""

import string
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    greatest,
    lit,
    nvl,
    regexp_extract,
    startswith,
    substring_index,
    translate,
)

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class UrlRule(NamedTuple):
    """An allow or block rule for a `path` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract `host` (ASCII-lowercased), `path` and `query`; all empty if null or without `://`."""
    host, path, query = (
        regexp_extract(nvl(url, lit("")), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return {"host": host, "path": path, "query": query}


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest `rule` matching each `host` and `path` and its `verdict`, or nulls if none.

    Block rules win ties. The rules are passed as an argument, so they fit in memory. They are
    broadcast-joined once per host depth, which avoids shuffling or duplicating URL rows.
    """
    spark = urls.sparkSession
    rules_by_depth = defaultdict(lambda: defaultdict(list))
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {verdict}")
        rules_by_depth[host.count(".") + 1][host].append(
            (len(host + path), verdict, host + path, path)
        )
    rule_type = "struct<length: int, verdict: string, rule: string, path: string>"
    urls = urls.withColumn("_best", lit(None).cast(rule_type))
    for depth, rules_by_host in rules_by_depth.items():
        lookup = spark.createDataFrame(
            rules_by_host.items(), f"_host string, _rules array<{rule_type}>"
        )
        host_matches = substring_index("host", ".", -depth) == col("_host")
        matching_rules = F.filter(
            "_rules", lambda rule: startswith("path", rule["path"])
        )
        urls = (
            urls.join(broadcast(lookup), host_matches, "left")
            .withColumn("_best", greatest("_best", array_max(matching_rules)))
            .drop(*lookup.columns)
        )
    best_match = {name: col("_best")[name] for name in ("rule", "verdict")}
    return urls.withColumns(best_match).drop("_best")
