"""Allow and block rules for URLs, looked up in a trie of host labels and path segments.

Hosts are stored by their labels from the right (``org``, ``example``, ``www``), so one
walk meets every rule of the host's parent domains; below each host hang the rules'
path segments.  The longest rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass
class Node:
    """One trie node; ``rule`` is the (text, verdict) that ends here."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    partial: dict[str, tuple[str, str]] = field(default_factory=dict)
    rule: tuple[str, str] | None = None


def build_trie(rules: Iterable[tuple[str, str]]) -> Node:
    """Trie of (rule, verdict) pairs; a rule reads ``host/path``, such as ``example.org/en/``.

    A rule fits its host and every subdomain when the URL's path starts with the rule's
    path.  The path after the last slash may end inside a segment.  Of equal rules that
    disagree, ``allow`` wins.
    """
    root = Node()
    for text, verdict in sorted(set(rules), reverse=True):
        host, _, path = text.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, rest = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        if rest:
            node.partial[rest] = (text, verdict)
        else:
            node.rule = (text, verdict)
    return root


def longest_match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule that fits, by its number of characters, or None."""
    best: tuple[str, str] | None = None
    segments = path[1:].split("/")

    def consider(rule: tuple[str, str] | None) -> None:
        nonlocal best
        if rule and (best is None or len(rule[0]) > len(best[0])):
            best = rule

    node = root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        if not path.startswith("/"):
            continue  # every rule's path starts with a slash
        below = node
        for i, segment in enumerate(segments):
            consider(below.rule)
            for start, rule in below.partial.items():
                if segment.startswith(start):
                    consider(rule)
            if i == len(segments) - 1:
                break  # a segment is complete only when a slash follows it
            below = below.segments.get(segment)
            if below is None:
                break
    return best


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, up to ``?``, ``#`` or the end; empty when there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_url(host: Column, path: Column, rules: Iterable[tuple[str, str]], default: str = ALLOW) -> Column:
    """Struct (rule, verdict) of a URL; without a fitting rule, null and ``default``.

    The rule list is a parameter of the job and travels with the task.  URLs that are
    null or have no host meet no rule.
    """
    trie = build_trie(rules)

    @F.arrow_udf("rule string, verdict string")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [longest_match(trie, h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array([m and m[0] for m in found], pa.string()), pa.array([m[1] if m else default for m in found], pa.string())],
            ["rule", "verdict"])

    return judge(host, path)
