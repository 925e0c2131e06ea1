"""Allow and block rules for web addresses, found by a sorted sweep over reversed hosts.

The labels of a host in reverse order, each closed by a dot, are its key:
``www.example.com`` becomes ``com.example.www.``.  A host and all its
subdomains then fill one interval of the sorted keys.  Intervals of different
rules lie apart or inside one another, so a sweep in key order needs only the
stack of the rules that are open at a point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What becomes of addresses that no rule fits.
DEFAULT_VERDICT = "allow"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.coalesce(F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def reversed_host(host: Column) -> Column:
    """The sort key of a host."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def open_rules(rules: DataFrame) -> DataFrame:
    """(key, stack): the points of the sorted keys where the open rules change.

    ``rules`` has host, path and verdict.  A rule host opens at its own key
    with its rules and those of the hosts around it, and closes at the key
    with its last dot replaced by the next character, with the outer rules only.
    """
    named = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                          "verdict").where("host is not null and verdict is not null"))
    by_host = named.groupBy("host").agg(F.collect_set(F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"), "path", "verdict")).alias("own"))
    labels = F.split("host", r"\.")
    around = by_host.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("outer"))
    stacks = (around.join(by_host.select(F.col("host").alias("outer"), "own"), "outer")
              .groupBy("host").agg(
                  F.flatten(F.collect_list("own")).alias("inside"),
                  F.flatten(F.collect_list(F.when(F.col("outer") != F.col("host"), F.col("own")))).alias("outside")))
    key = reversed_host(F.col("host"))
    return stacks.select(F.explode(F.array(
        F.struct(key.alias("key"), F.col("inside").alias("stack")),
        F.struct(F.regexp_replace(key, r"\.$", "/").alias("key"), F.col("outside").alias("stack")))).alias("p")).select("p.*")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", slices: int | None = None) -> DataFrame:
    """Every row with ``host``, ``path``, ``rule`` and ``verdict`` of its address.

    A rule fits its host and all subdomains if the address's path starts with
    the rule's path.  Of several that fit the longest wins, then the one with
    the longer host, then the greater verdict in text order; without any,
    ``rule`` is null and the verdict is ``DEFAULT_VERDICT``.  Null addresses and
    those without ``://`` have an empty host and path.  Columns of the input
    with one of the four names are replaced.

    The rows are dealt evenly over ``slices`` (the session's shuffle partitions
    if not given), each with the whole list of change points, and one sort
    serves the sweep.  Frequent hosts and suffixes are spread like all others.
    """
    slices = slices or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col(url_col))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(
        F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"),
        F.pmod(F.xxhash64(*[c for c, kind in pages.dtypes if "map<" not in kind]), F.lit(slices)).alias("slice"),
        reversed_host(host).alias("key"))
    points = open_rules(rules).withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    sweep = Window.partitionBy("slice").orderBy("key", F.col("row").isNotNull())
    swept = (rows.unionByName(points, allowMissingColumns=True)
             .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("row is not null"))
    best = F.array_max(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])))
    return swept.withColumn("best", best).select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
