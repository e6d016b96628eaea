"""URL allow and block rules, matched all at once by a bit-parallel wildcard automaton."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillcast.llm.common import utf8

#: Stands between host and path; UTF-8 text never has this byte.
BORDER = b"\xff"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains and a path prefix; ``*`` stands for any run of characters, in a host or path."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class Automaton:
    """Shift-And masks of all rules, one bit for each character of a rule, over as many words as it takes."""

    def __init__(self, rules: list[Rule]):
        steps: list[tuple[int, int]] = []  # of each bit: the byte it takes (-1: start), and what it may wait for
        self.starts, self.ends = [], []
        for rule in rules:
            self.starts.append(len(steps))
            steps.append((-1, 1))
            for part, wait in ((b"." + rule.host.encode() + BORDER, 1), (rule.path.encode(), 2)):
                for byte in part:
                    if byte == ord("*"):
                        steps[-1] = (steps[-1][0], max(wait, steps[-1][1]))
                    else:
                        steps.append((byte, 0))
            self.ends.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        self.takes = np.zeros((256, self.words), np.uint64)
        self.waits = np.zeros((256, self.words), np.uint64)
        for k, (byte, wait) in enumerate(steps):
            bit = np.uint64(1 << k % 64)
            if byte >= 0:
                self.takes[byte, k // 64] |= bit
            if wait:
                self.waits[:, k // 64] |= bit
                if wait == 1:
                    self.waits[BORDER[0], k // 64] &= ~bit
        self.first = self.mask(self.starts)

    def mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for k in bits:
            out[k // 64] |= np.uint64(1 << k % 64)
        return out

    def matches(self, hosts: list[bytes], paths: list[bytes]) -> np.ndarray:
        """Whether each rule fits each host and path: all addresses advance together, a byte at a time."""
        addresses = [b"." + host + BORDER + path for host, path in zip(hosts, paths)]
        sizes = np.array([len(a) for a in addresses])
        begins, text = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(addresses), np.uint8)
        seen = np.zeros((len(addresses), self.words), np.uint64)
        alive, state, step = np.arange(len(addresses)), np.tile(self.first, (len(addresses), 1)), 0
        while len(alive):
            going = (sizes[alive] > step) & state.any(axis=1)
            alive, state = alive[going], state[going]
            byte = text[begins[alive] + step]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = moved & self.takes[byte] | state & self.waits[byte]
            seen[alive] |= state
            step += 1
        ends = np.array(self.ends)
        return seen[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1) == 1


def judged(pages: DataFrame, rules: list[Rule], default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """The verdict of the longest fitting rule on every URL, or ``default`` where none fits.

    Of fitting rules of equal length, the one with the longer host wins, then one that
    blocks. Returns the identifier, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``. A URL that is null or has no ``://`` has an empty host and path, which no
    rule fits. Repeated rows are judged each; other columns of ``pages`` are not read.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.text), -len(r.host), r.verdict != "block"))
    rows = pages.select(F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    schema = StructType([*rows.schema, StructField("at", IntegerType())])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(ranked)
        for batch in batches:
            fits = automaton.matches(utf8(batch.column(1)), utf8(batch.column(2)))
            at = pa.array(fits.argmax(axis=1).astype(np.int32), mask=~fits.any(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, at], schema.names)

    pick = lambda values: F.get(F.array(*map(F.lit, values)), "at")
    return rows.mapInArrow(matched, schema).select(
        F.col("id").alias(id_column), "host", "path", pick([r.text for r in ranked]).alias("rule"),
        F.coalesce(pick([r.verdict for r in ranked]), F.lit(default)).alias("verdict"))


#: Which crawled pages may be used.
PAGE_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """``pages`` judged by ``PAGE_RULES``; pages that no rule names are allowed."""
    return judged(spark.read.parquet(f"{tables}/pages.parquet"), PAGE_RULES)


#: The same result in DuckDB.
PAGE_VERDICTS_SQL = r"""
WITH u AS (
  SELECT page_id, translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path
  FROM pages),
r(verdict, host, path) AS (VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
  ('allow', 'com', '/fr/'), ('block', 'com', '/de/'))
SELECT page_id, host, path,
  (SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM r WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)) AS rule,
  coalesce((SELECT arg_max(r.verdict, length(r.host || r.path)) FROM r WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)), 'allow') AS verdict
FROM u
"""
