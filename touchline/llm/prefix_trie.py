"""The trie of conversation openings, with subtree totals by the Euler tour technique.

Every distinct sequence of first turns is a node.  A node is entered before and left after its
subtree, so the tour of all nodes is one linked list of enter and exit arcs.  The list is
ranked in the cluster: tasks follow it as far as it stays among their own nodes, the runs
they find are joined by pointer doubling, and each arc then knows what lies before it.  The
total over a subtree is the difference between its two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NODES_AT_ONCE = 200_000
SIBLING_BITS = 8
IDS_AT_ONCE = 1 << 16
BROADCAST_RUNS = 100_000

_SUMS = ("arcs", "leaves", "saved")
_STEPS = "conv long, depth long, a long, b long, up_a long, up_b long, branch long, chars long, ends boolean"
_WALKED = ("conv long, depth long, up long, n_convs long, n_children long, a long, b long, "
           "enter_run string, enter_arcs long, enter_leaves long, enter_saved long, "
           "exit_run string, exit_arcs long, exit_leaves long, exit_saved long, "
           "runs array<struct<run: string, next: string, arcs: bigint, leaves: bigint, saved: bigint>>")


def _steps(chats: DataFrame) -> DataFrame:
    """One row per conversation and node on its path, the root first.

    A node's key (a, b) is a 128-bit digest of its turns, and ``branch`` half of its first turn's.
    """
    names = [column.split()[0] for column in _STEPS.split(", ")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                rows = []
                for conv, roles, texts in zip(*(c.slice(start, 64).to_pylist() for c in batch.columns), strict=True):
                    up, branch = b"", 0
                    for depth in range(len(roles) + 1):
                        role, text = (roles[depth - 1], texts[depth - 1]) if depth else ("", "")
                        said = f"{len(role)} {role}{text}".encode() if depth else b""
                        key = hashlib.blake2b(up + said, digest_size=16).digest()
                        a, b = np.frombuffer(key, np.int64).tolist()
                        branch = a if depth == 1 else branch
                        rows.append((conv, depth, a, b, *(np.frombuffer(up, np.int64).tolist() or (None, None)), branch, len(text),
                                     depth == len(roles)))
                        up = key
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], schema=schema)

    schema = pa.schema([(n, pa.bool_() if n == "ends" else pa.int64()) for n in names])
    return chats.mapInArrow(walk, _STEPS)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids (a, b, conv) of every key, in numerical order.

    Ids are joined to long texts where they are sorted, however many share a key; the digest
    then takes these texts one after another.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, conv = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero(np.concatenate([[True], (np.diff(a) != 0) | (np.diff(b) != 0)])) if len(a) else []
            bounds = [*cuts, len(a)]
            pieces = [(i, min(i + IDS_AT_ONCE, stop)) for start, stop in zip(bounds, bounds[1:]) for i in range(start, stop, IDS_AT_ONCE)]
            first = np.array([i for i, _ in pieces], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first]), pa.array(conv[first]), pa.array(
                [",".join(map(str, conv[i:j].tolist())) for i, j in pieces], pa.string())], ["a", "b", "conv", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
                if key != (a, b):
                    if key:
                        done.append({"a": key[0], "b": key[1], "ends_sha256": state.hexdigest()})
                    key, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if key:
            yield pa.RecordBatch.from_pylist([{"a": key[0], "b": key[1], "ends_sha256": state.hexdigest()}])

    texts = ends.repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv").mapInArrow(
        join, "a long, b long, conv long, ids string")
    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "conv").mapInArrow(digest, "a long, b long, ends_sha256 string")


def _linked(nodes: DataFrame) -> DataFrame:
    """Nodes with the ids of their parent (up), first child and next sibling.

    (conv, depth) names a node, conv being its smallest member.  Siblings have no member in
    common, so a group of neighbouring ids holds few of them, whatever their number.
    """
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("up"))
    nodes = nodes.join(parents, ["up_a", "up_b"], "left").drop("up_a", "up_b").withColumn("near", F.shiftright("conv", SIBLING_BITS))
    family = ["up", "depth"]
    groups = nodes.groupBy(*family, "near").agg(F.min("conv").alias("first"), F.count("*").alias("n"))
    following = groups.select(*family, "near", F.lead("first").over(Window.partitionBy(*family).orderBy("near")).alias("later"))
    children = groups.filter("up IS NOT NULL").groupBy(*family).agg(F.min("first").alias("child"), F.sum("n").alias("n_children"))
    children = children.select(F.col("up").alias("conv"), (F.col("depth") - 1).alias("depth"), "child", "n_children")
    sibling = F.lead("conv").over(Window.partitionBy(*family, "near").orderBy("conv"))
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"g.{c}")) for c in (*family, "near")]
    nodes = nodes.withColumn("sibling", sibling).alias("n").join(following.alias("g"), same, "left").select(
        "n.*", F.coalesce("n.sibling", "g.later").alias("after")).drop("sibling", "near")
    return nodes.join(children, ["conv", "depth"], "left").fillna(0, ["n_children"])


def _walk(linked: DataFrame) -> DataFrame:
    """Follow the tour inside portions of nodes.

    Every node gets, for both arcs, the run it is in and the sums over the run's arcs before
    it.  The first node of a portion carries the portion's runs with their sums and next arc.
    """

    def portion(table: pa.Table) -> pa.RecordBatch:
        conv, depth, up, after, child, convs, chars = (table[c].to_pylist() for c in (
            "conv", "depth", "up", "after", "child", "n_convs", "chars"))
        place = {node: i for i, node in enumerate(zip(conv, depth, strict=True))}
        following = []  # of the arcs 2i (enter) and 2i + 1 (exit) of node i: (conv, depth, is exit) or none
        for i in range(len(conv)):
            following.append((conv[i], depth[i], 1) if child[i] is None else (child[i], depth[i] + 1, 0))
            following.append((after[i], depth[i], 0) if after[i] is not None else (up[i], depth[i] - 1, 1) if depth[i] else None)
        at = [None if arc is None or arc[:2] not in place else 2 * place[arc[:2]] + arc[2] for arc in following]
        heads = set(range(len(at))) - set(at)
        sums, runs = [None] * len(at), []
        name = lambda arc: None if arc is None else f"{arc[0]}/{2 * arc[1] + arc[2]}"
        for head in heads:
            run = name((conv[head // 2], depth[head // 2], head % 2))
            arc, arcs, leaves, saved = head, 0, 0, 0
            while arc is not None:
                sums[arc] = (run, arcs, leaves, saved)
                arcs, last = arcs + 1, arc
                if arc % 2 == 0:
                    leaves += child[arc // 2] is None
                    saved += (convs[arc // 2] - 1) * chars[arc // 2]
                arc = at[arc]
            runs.append({"run": run, "next": name(following[last]), "arcs": arcs, "leaves": leaves, "saved": saved})
        both = [pa.array(c) for side in (0, 1) for c in zip(*sums[side::2], strict=True)]
        carried = pa.array([runs] + [None] * (len(conv) - 1), pa.list_(pa.struct(
            [("run", pa.string()), ("next", pa.string()), *((n, pa.int64()) for n in ("arcs", "leaves", "saved"))])))
        own = [table[c].combine_chunks() for c in ("conv", "depth", "up", "n_convs", "n_children", "a", "b")]
        return pa.RecordBatch.from_arrays([*own, *both, carried], names)

    names = [column.split()[0] for column in _WALKED.split(", runs ")[0].split(", ")] + ["runs"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= NODES_AT_ONCE:
                yield portion(pa.Table.from_batches(held))
                held = []
        if sum(map(len, held)):
            yield portion(pa.Table.from_batches(held))

    near = linked.repartitionByRange("branch", "conv").sortWithinPartitions("branch", "conv", "depth")
    return near.mapInArrow(walk, _WALKED)


def _rank(runs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Sums over each run and all that follow it, by pointer doubling, and how to join them.

    After k rounds a run's sums cover the 2**k runs from it on.  Runs are counted first: up to
    ``BROADCAST_RUNS`` are sent to all tasks, more are shuffled.
    """
    runs = runs.checkpoint()
    count = runs.count()
    offered = F.broadcast if count <= BROADCAST_RUNS else lambda table: table
    tasks = max(runs.sparkSession.sparkContext.defaultParallelism, count // BROADCAST_RUNS)
    while not runs.filter("next IS NOT NULL").isEmpty():
        further = runs.select(F.col("run").alias("next"), F.col("next").alias("then"), *(F.col(c).alias(f"{c}_on") for c in _SUMS))
        moved = runs.filter("next IS NOT NULL").join(offered(further), "next").select(
            "run", F.col("then").alias("next"), *((F.col(c) + F.col(f"{c}_on")).alias(c) for c in _SUMS))
        runs = runs.filter("next IS NULL").unionByName(moved).coalesce(tasks).checkpoint()
    return runs, offered


def conversation_trie(chats: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """Every distinct opening of the conversations, with its place in the trie.

    ``chats`` has one row per id, with an array of turns (role, text); null roles and texts
    are empty, null turns are none, and rows without an id take no part.  A node's columns:

    * conv_id (its smallest member), depth (number of turns), parent_conv_id (null for the root);
    * n_convs (conversations that begin so), n_children, n_leaves (childless nodes in its subtree);
    * saved_tokens: over its subtree, the characters of each node's last text, once for every
      conversation but the first: what sharing the openings saves;
    * ends_sha256: digest of the comma-joined ids of conversations that end there;
    * entered, left: positions of its two arcs in the tour.  A node lies in another's subtree
      if its positions lie between the other's.

    Without conversations there are no nodes.
    """
    said = lambda part: F.transform(F.coalesce(F.col(turns_col), F.array()), lambda t: F.coalesce(t[part], F.lit("")))
    steps = _steps(chats.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), said("role").alias("roles"), said("text").alias("texts"))).checkpoint()
    same = lambda column: F.min(column).alias(column)  # equal in all rows of a node
    nodes = steps.groupBy("a", "b").agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *map(
        same, ("depth", "up_a", "up_b", "branch", "chars"))).checkpoint()
    walked = _walk(_linked(nodes)).checkpoint()
    ranked, offered = _rank(walked.select(F.inline("runs")))
    total = 2 * walked.count()
    side = lambda name: offered(ranked.select(F.col("run").alias(f"{name}_run"), *(F.col(c).alias(f"{name}_{c}_left") for c in _SUMS)))
    left = lambda name, value: F.col(f"{name}_{value}_left") - F.col(f"{name}_{value}")
    nodes = walked.drop("runs").join(side("enter"), "enter_run").join(side("exit"), "exit_run")
    nodes = nodes.join(_id_digests(steps.filter("ends").select("a", "b", "conv")), ["a", "b"], "left")
    return nodes.select(
        F.col("conv").alias(id_col), "depth", F.col("up").alias(f"parent_{id_col}"), "n_convs", "n_children",
        (left("enter", "leaves") - left("exit", "leaves")).alias("n_leaves"),
        (left("enter", "saved") - left("exit", "saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        (total - left("enter", "arcs")).alias("entered"), (total - left("exit", "arcs")).alias("left"))
