"""Find credentials in texts, and link their parts when they stand close together."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds that count on their own: pattern, and how long the given group must be.
STRONG = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}

# Kinds that mean something only beside their complements: an id, a key and the service they open.
WEAK = {
    "id": re.compile(r"""(?<![A-Za-z0-9_])(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.A | re.I),
    "key": re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{24,}={0,2}"),
    # What "assign" leaves out because the value is short or broken by other characters.
    "short": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[^\s"'<>,;]+""", re.A | re.I),
    "endpoint": re.compile(r"(?:https?|wss?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+"),
}

KINDS = [*STRONG, *WEAK]

# What each found kind can stand for when parts are linked.
ROLES = {"access": "id", "id": "id", "assign": "key", "hex": "key", "key": "key", "short": "key", "endpoint": "endpoint"}

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    return [
        (m.start(), m.end(), kind)
        for kind, (pattern, group, least) in STRONG.items()
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]


class Intervals:
    """Spans that can be asked for the gap to the nearest of them."""

    def __init__(self, spans: list[Span]):
        spans = sorted(spans)
        self.starts = [s for s, _, _ in spans]
        self.reached = list(accumulate((e for _, e, _ in spans), max))

    def gap(self, span: Span) -> float:
        """Characters between ``span`` and the nearest interval, negative where they overlap."""
        after = bisect_left(self.starts, span[1])
        before = span[0] - self.reached[after - 1] if after else float("inf")
        return min(before, self.starts[after] - span[1] if after < len(self.starts) else float("inf"))


def linked_spans(text: str, strong: list[Span], reach: int) -> list[Span]:
    """Weak spans that belong to a credential.

    Paragraphs, parted by blank lines, are the scopes.  Within one, ids and
    keys are joined where at most ``reach`` characters lie between them, and
    endpoints with both.  A weak part without its complement is not reported.
    """
    known = Intervals(strong)
    weak = [(m.start(), m.end(), kind) for kind, pattern in WEAK.items() for m in pattern.finditer(text)]
    weak = [w for w in weak if known.gap(w) >= 0]
    if not weak:
        return []
    breaks = [m.start() for m in re.finditer(r"\n[ \t\r]*\n", text)]
    scopes: dict[int, list[Span]] = {}
    for span in strong + weak:
        scopes.setdefault(bisect_left(breaks, span[0]), []).append(span)
    linked = []
    for spans in scopes.values():
        parts = {role: Intervals([s for s in spans if ROLES[s[2]] == role]) for role in ("id", "key")}
        complements = {"id": ["key"], "key": ["id"], "endpoint": ["id", "key"]}
        linked += [s for s in spans if s[2] in WEAK and all(parts[r].gap(s) <= reach for r in complements[ROLES[s[2]]])]
    return linked


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` by start, then in the order of :data:`KINDS`, comma-joined."""
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1])))


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Credentials in each text; one row per row of ``docs``.

    Returns ``doc`` (the row, as a struct), ``n_assign``, ``n_access``,
    ``n_hex``, ``strong`` and ``spans``.  The last two list spans as
    ``kind:start:end`` in code points, end exclusive: the patterns that count
    alone, and these with the weak parts (ids, keys, endpoints) that stand
    within ``reach`` characters of their complement in the same paragraph.
    Null and empty texts have none.  Whole texts are searched.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, strong string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                strong = strong_spans(text or "")
                kinds = [s[2] for s in strong]
                found = joined(strong + linked_spans(text or "", strong, reach))
                rows.append((*(kinds.count(k) for k in STRONG), joined(strong), found))
            yield pd.DataFrame(rows, columns=[f"n_{k}" for k in STRONG] + ["strong", "spans"])

    return docs.select(F.struct("*").alias("doc"), scan("text").alias("found")).select("doc", "found.*")
