"""URL filtering by a broadcast trie of reversed host labels and path segments.

Each rule names a host and a path, for instance ``example.org/es/``. Going down the trie by
``org``, ``example`` and then along the path finds every rule that fits a URL; the longest
one decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULE_BYTES = 64 << 20


@dataclass
class Node:
    """One host label or path segment, with the rules that end in it."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    partial: list[tuple[str, str, str]] = field(default_factory=list)  # segment start, rule, verdict


def build_trie(rules: Iterable[tuple[str, str, str]]) -> Node:
    """A trie of (host, path, verdict) rules; a path begins with ``/`` or is empty.

    A rule's last segment may be cut short: ``/en/1`` fits ``/en/17``. Of two verdicts for
    the same rule, the first counts. Hosts compare without regard to ASCII case.
    """
    root, size = Node(), 0
    for host, path, verdict in rules:
        size += len(host) + len(path)
        if size > MAX_RULE_BYTES:
            raise ValueError("the rules are too many to broadcast; filter by host in several passes")
        node = root
        for label in reversed(_lower(host).split(".")) if host else ():
            node = node.labels.setdefault(label, Node())
        *whole, last = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        if not any(last == known for known, _, _ in node.partial):
            node.partial.append((last, f"{_lower(host)}{path}", verdict))
            node.partial.sort(key=lambda entry: -len(entry[0]))
    return root


def _lower(text: str) -> str:
    return "".join(chr(ord(sign) + 32) if "A" <= sign <= "Z" else sign for sign in text)


def longest_rule(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule that fits, with its verdict.

    A more specific host beats a longer path, as it makes the longer rule in the trie.
    """
    ways, node = [root], root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        ways.append(node)
    segments = path.split("/")
    for start in reversed(ways):
        best, node = None, start
        for segment in segments:
            best = next((entry for entry in node.partial if segment.startswith(entry[0])), best)
            node = node.segments.get(segment)
            if node is None:
                break
        if best is not None:
            return best[1], best[2]
    return None


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the path, in ASCII lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its leading ``/``, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of each row.

    Returns ``page_id`` and those four columns, one row per row of ``pages``. Where no rule
    fits, as for null or malformed URLs under host rules, ``rule`` is null and the verdict is
    ``default``. Other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_rule(shared.value, host, path) or (None, default) for host, path in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return parts.withColumn("found", judge("host", "path")).select("page_id", "host", "path", "found.*")
