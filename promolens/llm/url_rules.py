"""Allowing and blocking web addresses by a large list of rules.

A rule is a host and the start of a path, like ``example.org/es/``, and holds
for the host's subdomains too; or it is a word without a ``/``, which decides on
every host that has it between dots and hyphens, where no rule of the first
kind fits.  A rule's 64-bit digest goes into a sorted array in a
file that each Python worker maps into memory, with the rules' texts in a
second file beside it.  All digests that an address could match are looked up
at once by binary search, and the stored text settles each hit, so colliding
digests never give a wrong verdict.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from promolens.llm.common import packed, unpacked

ALLOW, BLOCK = "allow", "block"
# Words of hosts that offer no text worth having: adult, gambling, medicine
# sales, advertising and tracking, spam and malicious software.
BLOCKED_WORDS = [
    "adult", "escort", "porn", "sex", "xxx",
    "bet", "bets", "betting", "bingo", "casino", "gambling", "jackpot", "lottery", "poker", "roulette", "slots",
    "cialis", "pharmacy", "pill", "pills", "viagra",
    "ads", "adserver", "adtrack", "banner", "banners", "popup", "track", "tracker", "tracking",
    "malware", "phishing", "spam", "warez",
]
# Rules in one pair of files; a longer list makes more of them.
RULES_PER_FILE = 10_000_000


class DigestArray:
    """Rules in a pair of mapped files: sorted digests with offsets, and texts."""

    def __init__(self, path: str):
        self.entries = np.load(f"{path}.npy", mmap_mode="r")
        self.digests = self.entries["digest"]
        self.texts = np.memmap(f"{path}.txt", np.uint8, "r") if len(self.entries) else b""

    @staticmethod
    def write(path: str, rules: Iterable[tuple[str, str]]) -> list[int]:
        """Store (rule, verdict) pairs; returns the lengths that the rules' paths have."""
        entries, lengths, end = [], set(), 0
        with open(f"{path}.txt", "wb") as texts:
            for rule, verdict in rules:
                text = rule.encode()
                texts.write(text)
                entries.append((xxh64_intdigest(text), end, len(text), verdict == BLOCK))
                end += len(text)
                if "/" in rule:
                    lengths.add(len(rule) - rule.find("/"))
        kind = [("digest", "u8"), ("start", "u8"), ("length", "u4"), ("block", "?")]
        np.save(f"{path}.npy", np.sort(np.array(entries, kind), order="digest"))
        return sorted(lengths)

    def verdicts(self, rules: list[bytes]) -> np.ndarray:
        """For each possible rule: 1 if it is stored and blocks, 0 if it allows, -1 if it isn't stored."""
        wanted = np.fromiter(map(xxh64_intdigest, rules), np.uint64, len(rules))
        found = np.full(len(rules), -1, np.int8)
        at = np.searchsorted(self.digests, wanted)
        open_ = np.flatnonzero(at < len(self.digests))
        while len(open_):  # one step on for each digest that is stored more than once
            open_ = open_[self.digests[at[open_]] == wanted[open_]]
            for i in open_:
                _, start, length, block = self.entries[at[i]]
                if bytes(self.texts[int(start):int(start) + int(length)]) == rules[i]:
                    found[i] = max(found[i], int(block))
            at[open_] += 1
            open_ = open_[at[open_] < len(self.digests)]
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the first ``/ ? #`` (A-Z in lower case), and the path from there up to ``? #``.

    Both are empty for a null address and for one without ``://``.
    """
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """All rules that would fit an address, the longest first."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    fitting = [h + path[:n] for h in hosts for n in lengths if h and n <= len(path)]
    return sorted(fitting, key=len, reverse=True)


def store_rules(spark: SparkSession, rules: DataFrame) -> list[tuple[str, list[int]]]:
    """Pack ``rules`` (``rule, verdict``) into files that Spark hands to every executor.

    Rules pass through the session one by one and are never all in its memory;
    null and empty ones are left out.
    """
    wanted = rules.filter("rule != ''").select("rule", "verdict").distinct().orderBy("rule", "verdict")
    rows, stored = wanted.toLocalIterator(prefetchPartitions=True), []
    folder = tempfile.mkdtemp(prefix="url-rules-")
    more = True
    while more:
        name, taken = f"rules-{uuid.uuid4().hex}", 0

        def some() -> Iterator[tuple[str, str]]:
            nonlocal taken
            for row in rows:
                taken += 1
                yield row.rule, row.verdict
                if taken == RULES_PER_FILE:
                    return

        lengths = DigestArray.write(os.path.join(folder, name), some())
        more = taken == RULES_PER_FILE
        for end in (".npy", ".txt"):
            spark.sparkContext.addFile(os.path.join(folder, name + end))
        stored.append((name, lengths))
    return stored


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``rules`` has ``rule`` (host and start of a path, joined) and ``verdict``
    (``allow`` or ``block``).  The longest rule that fits decides; if a rule is
    listed with both verdicts, it blocks.  Where none fits, ``rule`` is null; a
    word of the host decides (to block, if several do), and without one the
    verdict is ``otherwise``.  That holds for null and malformed addresses too,
    whose host and path are empty.
    """
    stored = store_rules(pages.sparkSession, rules)
    lengths = sorted({n for _, some in stored for n in some})
    arrays: list[DigestArray] = []

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        if not arrays:
            arrays.extend(DigestArray(SparkFiles.get(f"{name}.npy")[:-4]) for name, _ in stored)
        fitting = [candidates(h, p, lengths) for h, p in zip(hosts, paths)]
        words = [re.split("[.-]", h) for h in hosts]
        probes = [c.encode() for some in zip(fitting, words) for kind in some for c in kind]
        found = np.max([a.verdicts(probes) for a in arrays], axis=0)
        out, at = [], 0
        for some, named in zip(fitting, words):
            by_rule, by_word = found[at:at + len(some)], found[at + len(some):(at := at + len(some) + len(named))]
            if (by_rule >= 0).any():
                first = int((by_rule >= 0).argmax())
                out.append((some[first], BLOCK if by_rule[first] else ALLOW))
            else:
                out.append((None, {1: BLOCK, 0: ALLOW, -1: otherwise}[int(by_word.max())]))
        return pd.DataFrame(out, columns=["rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    found = pages.select(packed(pages), host.alias("host"), path.alias("path")).withColumn("judged", judged("host", "path"))
    return unpacked(found, host=F.col("host"), path=F.col("path"), rule=F.col("judged.rule"), verdict=F.col("judged.verdict"))
