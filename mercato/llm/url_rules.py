"""Judging URLs by host and path rules with a sort-merge range join.

A host's labels are reversed (net/example/blog/), so that a rule's host and all its subdomains
form one interval of keys. URLs are sorted by key within their partition, and one sweep over URLs
and rules keeps a stack of the rules whose interval holds the current key. Nested intervals are
nested hosts. Of the stacked rules whose path starts the URL's path, the longest wins.

The URLs are not shuffled, so a host may hold any share of them. Rules are sent to the tasks in
sorted blocks of at most RULES_AT_ONCE; each further block is one more sweep.

A null URL, or one without ://, has an empty host and path and fits no rule. Input columns with
the names of results are replaced by them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULES_AT_ONCE = 200_000


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL column; empty where there is none."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a slash, which no host holds."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


class Sweep:
    """Rules in key order, and the stack of those that hold the keys asked for, which must ascend."""

    def __init__(self, rules: list[tuple[str, str, str, str]]):
        """rules: key, host, path and verdict, sorted."""
        self.hosts: list[tuple[str, str, dict[str, str]]] = []
        for key, host, path, verdict in rules:
            if not self.hosts or self.hosts[-1][0] != key:
                self.hosts.append((key, host, {}))
            self.hosts[-1][2][path] = verdict
        self.keys = [k for k, _, _ in self.hosts]
        self.next, self.stack = 0, []

    def advance(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()
        end = bisect_left(self.keys, key, self.next)
        if end < len(self.keys) and self.keys[end] == key:
            end += 1
        for i in range(self.next, end):
            rule, host, paths = self.hosts[i]
            if key.startswith(rule):
                self.stack.append((rule, host, paths, sorted({len(p) for p in paths}, reverse=True)))
        self.next = end

    def longest(self, path: str) -> tuple[int, str, str] | None:
        """Size, rule and verdict of the longest stacked rule that the path fits.

        The size orders rules by length, and equally long ones by the length of their host.
        """
        best = None
        for _, host, paths, lengths in self.stack:
            fits = next((path[:n] for n in lengths if len(path) >= n and path[:n] in paths), None)
            if fits is not None:
                size = (len(host) + len(fits) << 32) + len(host)
                if best is None or size > best[0]:
                    best = size, host + fits, paths[fits]
        return best


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The rows, with host, path, rule (null if none fits) and verdict.

    rules: host, path, verdict. A rule fits its host and all subdomains if the URL's path starts
    with its path. Of rules that differ in their verdict only, the last one by name counts.
    """
    added = ["host", "path", "rule", "verdict"]
    host, path = host_and_path(url)
    rows = pages.select(
        F.struct("*").dropFields(*added).alias("page"),
        host_key(host).alias("key"),
        host.alias("host"),
        path.alias("path"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(default).alias("verdict"),
        F.lit(-1).cast("long").alias("length"),
    ).sortWithinPartitions("key")
    schema = T.StructType(rows.schema.fields)
    for f in schema.fields:
        f.nullable = True
    keyed = rules.select(host_key(F.col("host")).alias("key"), "host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
    once = keyed.filter("host IS NOT NULL").groupBy("key", "host", "path").agg(F.max("verdict").alias("verdict"))
    ordered = once.orderBy("key", "path").toLocalIterator()
    while block := [tuple(r) for r in islice(ordered, RULES_AT_ONCE)]:
        rows = rows.mapInArrow(_sweeping(rows.sparkSession.sparkContext.broadcast(block)), schema)
    return rows.select("page.*", *added)


def _sweeping(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep = Sweep(shared.value)
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            names = ("key", "path", "length", "rule", "verdict")
            found = []
            for key, path, length, rule, verdict in zip(*(columns[n].to_pylist() for n in names), strict=True):
                sweep.advance(key)
                best = sweep.longest(path) if key != "/" else None
                found.append(best if best and best[0] > length else (length, rule, verdict))
            new = list(zip(*found, strict=True)) or [[], [], []]
            columns |= {"length": pa.array(new[0], pa.int64()), "rule": pa.array(new[1], pa.string()), "verdict": pa.array(new[2], pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run
