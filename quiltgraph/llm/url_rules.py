"""Allow and block rules for URLs, applied by a sort-merge range join.

A host is written backwards (``m.example.net`` becomes ``net.example.m.``), so a rule for a host
and all its subdomains covers one interval of the sorted hosts, and intervals are either nested or
apart. Rules and URLs are sorted together. Where an interval opens or closes, the stack of rules
in force changes; each URL takes the stack that was set last before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiltgraph.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def backwards(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def stack_changes(rules: DataFrame) -> DataFrame:
    """Where the rules in force change: ``(key, stack)``.

    ``stack`` lists the rules of the innermost open host first, longer paths before shorter ones.
    An interval opens at its host's key; it closes at the same key with the last ``.`` raised to
    the next character, and the stack of the surrounding host returns.
    """
    own = (rules.filter((F.col("host") != "") & F.col("path").isNotNull())
           .groupBy("host").agg(F.sort_array(F.collect_set(F.struct(
               F.length("path").alias("length"), "path", "verdict")), asc=False).alias("own")))
    labels = F.split("host", r"\.")
    above = (own.select("host", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("up", "outer")))
    nested = (above.join(own.select(F.col("host").alias("outer"), "own"), "outer")
              .withColumn("own", F.transform("own", lambda r: F.struct(
                  F.col("outer").alias("host"), r["path"].alias("path"),
                  r["verdict"].alias("verdict"))))
              .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("up", "own"))).alias("s")))
    key = backwards(F.col("host"))
    opens = nested.select(key.alias("key"), F.flatten("s.own").alias("stack"))
    closes = nested.withColumn("key", key).select(
        F.expr("concat(substring(key, 1, length(key) - 1), '/')").alias("key"),
        F.flatten(F.expr("slice(s.own, 2, size(s))")).alias("stack"))
    return opens.unionByName(closes)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``(host, path, verdict)``. A rule fits its host and all subdomains if the URL's
    path starts with the rule's path; the rule with the longest host wins, then the longest path.
    ``rule`` is its host and path joined, or null where none fits and ``default`` is the verdict.
    A null URL, or one without ``://``, has an empty host and path. Repeated rows stay. Columns of
    ``pages`` with these names are replaced.
    """
    judged = (pages.drop("rule", "verdict").withColumn("host", host_of(F.col(url_col)))
              .withColumn("path", path_of(F.col(url_col))))
    packed = judged.select(backwards(F.col("host")).alias("key"), F.lit(1).alias("kind"),
                           F.struct(*[F.col(f"`{c}`") for c in judged.columns]).alias("row"))
    changes = stack_changes(rules).withColumn("kind", F.lit(0))
    # Sorted by host, then by a hash, so that pages of one common host fill several partitions.
    events = (packed.unionByName(changes, allowMissingColumns=True)
              .withColumn("spread", F.when(F.col("kind") == 1, F.xxhash64("row"))))
    order = stored(events.repartitionByRange("key", "kind", "spread")
                   .sortWithinPartitions("key", "kind", "spread"), "url-order")
    swept = order.select("*", F.col("_metadata.file_name").alias("file"),
                         F.col("_metadata.row_index").alias("at"))
    # The stack at the start of a file is the last one set in the files before it.
    earlier = Window.orderBy("first_key", "first_kind", "first_spread").rowsBetween(
        Window.unboundedPreceding, -1)
    first = F.min(F.struct("key", "kind", "spread"))
    starts = (swept.groupBy("file")
              .agg(first.alias("first"),
                   F.max_by("stack", F.when(F.col("kind") == 0, F.col("at"))).alias("last"))
              .select("file", "last", F.col("first.key").alias("first_key"),
                      F.col("first.kind").alias("first_kind"),
                      F.col("first.spread").alias("first_spread"))
              .select("file", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    so_far = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    found = (swept.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far))
             .filter("kind = 1").join(starts, "file")
             .withColumn("stack", F.coalesce("stack", "carried"))
             .withColumn("won", F.get(F.filter(
                 "stack", lambda r: F.startswith(F.col("row.path"), r["path"])), F.lit(0))))
    return (found.select("row.*", F.concat("won.host", "won.path").alias("rule"),
                         F.coalesce("won.verdict", F.lit(default)).alias("verdict")))
