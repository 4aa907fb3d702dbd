"""Judging URLs by host and path rules with a sort-merge range join.

Hosts are compared from the right, so a host is turned around and closed with a
dot: ``a.example.net`` becomes ``net.example.a.``. A rule for a host then covers
one interval of keys, which holds the host and all its subdomains, and the
intervals of two rules either nest or do not touch. Keys are cut into ranges of
similar size at sampled splitters; each rule goes to the ranges that its
interval meets. Within a range rules and URLs are sorted together and one sweep
keeps the hosts that are open at the current key on a stack, each with its rules
by path. A URL looks its path up once for each length that the paths of a host
have, so a host with very many rules costs no more than one with a few.

A splitter is a key together with a hash of the row, so a host that has a large
part of all URLs is divided over several ranges.

Defined cases: a null URL, or one without ``://``, has an empty host and path.
A rule without a host applies to every URL, also to those. Of several rules that
fit, the one with the longest host and path together wins, then the one with
the longer host, then ``block``. Repeated URLs each get their own row. Without
rules, or where none fits, the rule is null and the verdict the default. Other
columns of the table play no part.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.common import read_corpus

BLOCK, ALLOW = "block", "allow"

# Verdict of a URL that no rule fits.
DEFAULT_VERDICT = ALLOW

# (verdict, host and path): the rules that run_judge_urls applies.
RULES = [(BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/")]

# URLs sampled for each range when the splitters are chosen.
SAMPLES_PER_RANGE = 50


def lower_ascii(text: F.Column) -> F.Column:
    """``text`` with A-Z in lower case and everything else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: F.Column) -> F.Column:
    """Host of a URL, A-Z lower-cased; empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def path_of(url: F.Column) -> F.Column:
    """Path of a URL, from the host to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def host_key(host: F.Column) -> F.Column:
    """``a.example.net`` as ``net.example.a.``; an empty host as an empty key."""
    turned = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
    return F.when(host == "", F.lit("")).otherwise(turned)


def rule_intervals(rules: DataFrame) -> DataFrame:
    """``(low, high, host, path, verdict)`` from ``rules(verdict, rule)``, whose
    ``rule`` is a host and a path. Keys from ``low`` up to but not including
    ``high`` belong to the host and its subdomains."""
    parts = rules.where(F.col("rule").isNotNull()).select(
        F.coalesce("verdict", F.lit(BLOCK)).alias("verdict"),
        lower_ascii(F.regexp_extract("rule", r"^([^/]*)", 1)).alias("host"),
        F.regexp_extract("rule", r"^[^/]*((?s:.*))$", 1).alias("path"),
    )
    low = host_key(F.col("host"))
    # "/" follows "." in the order of bytes, so it closes the interval of all keys that start with the host's.
    high = F.when(F.col("host") == "", F.lit(None)).otherwise(F.concat(F.expr("substring(low, 1, length(low) - 1)"), F.lit("/")))
    return parts.distinct().withColumn("low", low).withColumn("high", high)


def splitters(urls: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """At most ``ranges - 1`` (key, hash) pairs that cut ``urls`` into parts of similar size."""
    count = urls.count()
    if ranges < 2 or not count:
        return []
    share = min(1.0, SAMPLES_PER_RANGE * ranges / count)
    picked = urls.where(F.pmod(F.xxhash64("spread", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = sorted((row["key"], row["spread"]) for row in picked.select("key", "spread").collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


class OpenHost:
    """A host on the stack: where its interval ends, and the verdicts of its paths."""

    def __init__(self, high: str | None, host: str):
        self.high, self.host = high, host
        self.verdicts: dict[str, str] = {}
        self.lengths: list[int] = []

    def add(self, path: str, verdict: str) -> None:
        at = bisect.bisect_left(self.lengths, len(path))
        if self.lengths[at : at + 1] != [len(path)]:
            self.lengths.insert(at, len(path))
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict

    def longest(self, path: str) -> str | None:
        """The longest path of a rule that ``path`` starts with."""
        known = bisect.bisect_right(self.lengths, len(path))
        starts = (path[:length] for length in reversed(self.lengths[:known]))
        return next((start for start in starts if start in self.verdicts), None)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill in ``rule`` and ``verdict`` of URLs, which come sorted by (range,
    key) with the rules that start at a key before its URLs."""
    current = None
    stack: list[OpenHost] = []
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in ("range", "key", "high", "host", "path", "verdict")}
        is_rule = batch.column("is_rule").to_pylist()
        rules, verdicts = [], []
        for i, (part, key, high, host, path, verdict) in enumerate(zip(*columns.values())):
            if part != current:
                current, stack = part, []
            while stack and stack[-1].high is not None and stack[-1].high <= key:
                stack.pop()
            if is_rule[i]:
                if not stack or stack[-1].host != host:
                    stack.append(OpenHost(high, host))
                stack[-1].add(path, verdict)
                continue
            fits = [(opened, start) for opened in stack if (start := opened.longest(path)) is not None]
            best = max(fits, key=lambda fit: (len(fit[0].host) + len(fit[1]), len(fit[0].host)), default=None)
            rules.append(best and best[0].host + best[1])
            verdicts.append(best and best[0].verdicts[best[1]])
        urls = batch.filter(pa.array([not rule for rule in is_rule], pa.bool_()))
        found = [pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
        yield pa.RecordBatch.from_arrays(
            [urls.column("page_id"), urls.column("host"), urls.column("path"), *found],
            ["page_id", "host", "path", "rule", "verdict"],
        )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = DEFAULT_VERDICT,
    ranges: int | None = None,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has the columns ``verdict`` (``block`` or ``allow``) and ``rule``
    (a host with a path, like ``example.net/en/``) and can be of any size.
    ``ranges`` is the number of parts that are swept on their own, by default
    twice the number of shuffle partitions.
    """
    session = pages.sparkSession
    ranges = ranges or 2 * int(session.conf.get("spark.sql.shuffle.partitions"))
    url = F.col(url_column)
    urls = pages.select(F.col(id_column).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"), url.alias("url"))
    urls = urls.select(
        "page_id", "host", "path", host_key(F.col("host")).alias("key"), F.xxhash64("page_id", "url").alias("spread")
    )
    cuts = splitters(urls, ranges)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, spreads: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_right(cuts, pair) for pair in zip(keys, spreads)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_met(lows: pd.Series, highs: pd.Series) -> pd.Series:
        first = [bisect.bisect_left(cuts, (low,)) for low in lows]
        last = [len(cuts) if high is None else bisect.bisect_left(cuts, (high,)) for high in highs]
        return pd.Series([list(range(start, end + 1)) for start, end in zip(first, last)])

    empty = F.lit(None).cast("string")
    id_type = urls.schema["page_id"].dataType.simpleString()
    placed_urls = urls.select(
        range_of("key", "spread").alias("range"), "key", F.lit(False).alias("is_rule"), "page_id",
        empty.alias("high"), "host", "path", empty.alias("verdict"),
    )
    placed_rules = rule_intervals(rules).select(
        F.explode(ranges_met("low", "high")).alias("range"), F.col("low").alias("key"), F.lit(True).alias("is_rule"),
        F.lit(None).cast(id_type).alias("page_id"), "high", "host", "path", "verdict",
    )
    together = placed_rules.unionByName(placed_urls).repartition("range")
    # Rules come before the URLs of their key, the wider host first.
    ordered = together.sortWithinPartitions("range", "key", F.col("is_rule").desc())
    judged = ordered.mapInArrow(_sweep, f"page_id {id_type}, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages`` under ``RULES``."""
    rules = spark.createDataFrame(RULES, "verdict string, rule string")
    return judge_urls(read_corpus(spark, tables_dir, "pages"), rules)
