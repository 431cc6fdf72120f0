"""Allow or block URLs by wildcard rules, all rules at once.

The rules are packed into one bit string of 64-bit words, a bit per pattern
position. One pass over a URL's symbols shifts the bits, masks them by symbol and
keeps those at a star (the Shift-And automaton), so the cost depends on the
number of words, not on the number of rules. URLs of a batch advance together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Symbols are bytes; this one stands between host and path, where no byte can imitate it.
BOUNDARY = 256


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the start of a path, as in ``example.org/en/``; ``*`` and ``?`` are wildcards.

    It fits the host, all its subdomains and every path with that start.
    """

    site: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class Automaton:
    """Bit masks of a list of rules, and their simulation over many URLs at a time."""

    def __init__(self, sites: list[str]) -> None:
        symbols = [self._symbols(site) for site in sites]
        self.words = max(1, -(-sum(len(s) + 1 for s in symbols) // 64))
        self.accepts = np.full((257, self.words), 0, np.uint64)
        self.stays, self.begins, self.final = (np.zeros(self.words, np.uint64) for _ in range(3))
        self.ends: list[tuple[int, np.uint64]] = []
        at = 0
        for pattern in symbols:
            # The first bit of a rule is always on: a host may have any labels before the rule's own.
            self._set(self.begins, at)
            for symbol in pattern:
                if symbol == "*":
                    self._set(self.stays, at)
                    continue
                at += 1
                for code in range(256) if symbol == "?" else (symbol,):
                    self._set(self.accepts[code], at)
            self._set(self.stays, at)
            self.ends.append((at // 64, np.uint64(1 << (at % 64))))
            at += 1

    @staticmethod
    def _symbols(site: str) -> list:
        host, slash, path = site.partition("/")
        before, after = ([c if c in "*?" else b for c in part for b in c.encode()]
                         for part in (host.lower(), slash + path))
        return [ord("."), *before, BOUNDARY, *after]

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= np.uint64(1 << (bit % 64))

    def matches(self, hosts: list[bytes], paths: list[bytes]) -> np.ndarray:
        """Whether each URL (row) fits each rule (column)."""
        lengths = np.array([len(h) + len(p) + 2 for h, p in zip(hosts, paths)])
        order = np.argsort(-lengths, kind="stable")
        starts = np.r_[0, np.cumsum(lengths[order])[:-1]]
        text = np.concatenate([np.r_[np.uint16(ord(".")), np.frombuffer(hosts[i], np.uint8), np.uint16(BOUNDARY),
                                     np.frombuffer(paths[i], np.uint8)] for i in order])
        state = np.tile(self.begins, (len(hosts), 1))
        live = np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
        for step, n in enumerate(live):
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.accepts[text[starts[:n] + step]]) | (now & self.stays) | self.begins
        found = np.empty((len(hosts), len(self.ends)), bool)
        found[order] = np.stack([(state[:, w] & bit) != 0 for w, bit in self.ends], axis=1)
        return found


def judged_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow", page_id: str = "page_id",
                url: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it; the first of equally long ones wins.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (null
    if none fits) and ``verdict`` (then ``otherwise``). A URL that is null or has
    no ``://`` has an empty host and path, which no rule fits. Other columns are
    not read; an empty table gives no rows.
    """
    ranked = sorted(rules, key=lambda r: -len(r.site))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton([r.site for r in ranked])
        sites = pa.array([r.site for r in ranked] + [None], pa.string())
        verdicts = pa.array([r.verdict for r in ranked] + [otherwise])
        for batch in batches:
            if not len(batch):
                continue
            hosts, paths = (batch.column(c).cast(pa.binary()).to_pylist() for c in ("host", "path"))
            found = automaton.matches(hosts, paths)
            best = pa.array(np.where(found.any(axis=1), found.argmax(axis=1), len(ranked)))
            yield pa.RecordBatch.from_arrays([*batch.columns, sites.take(best), verdicts.take(best)],
                                             ["page_id", "host", "path", "rule", "verdict"])

    parts = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
    kind = dict(parts.dtypes)["page_id"]
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
