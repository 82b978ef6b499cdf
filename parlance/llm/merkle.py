"""A content-addressed manifest of a dataset: a Merkle tree, and proofs for its rows.

Rows are leaves. In each group they are ordered, and every ``FANOUT`` neighbours get
one node above them until one node is left, the group's top. The tops are joined to
the root in the same way. Nodes are stored as records from a digest to the digests
below it.

A proof is what one row needs to arrive at the root again: the other digests of each
run on its way. Requests for rows descend from the root. The digits of a row's rank
choose the children; the ones not chosen are collected. Rows below the same node
share the way down to it, so they travel together and only part at the last step.

Everything runs as built-in functions. No group has to fit into one task, and a
record holds at most ``FANOUT`` digests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.session import work_dir

FANOUT = 8
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*[p.cast("binary") for p in parts]), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """One digest for a row: every value with its length in bytes, ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def with_ranks(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Append ``rank`` (from 0, nulls first) and ``n`` (rows) within each ``group``.

    Rows are sorted over all tasks by range. A row's rank is its place in its task
    plus the rows of its group in the tasks before, so one group may hold all rows.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("at", 33)
    of_group = Window.partitionBy(group)
    before = F.sum("held").over(of_group.orderBy("part")) - F.col("held") - F.col("first")
    parts = (placed.groupBy(group, part.alias("part")).agg(F.count("*").alias("held"), F.min("at").alias("first"))
             .select(group, "part", before.alias("shift"), F.sum("held").over(of_group).alias("n")))
    met = placed.withColumn("part", part).join(parts, [group, "part"])
    return met.select(*rows.columns, (F.col("at") + F.col("shift")).alias("rank"), "n")


@dataclass
class Tree:
    """``levels`` holds the records of each level from the first one above the leaves:
    group, rank, digest, children. ``tops`` holds group, height and digest."""

    levels: list[DataFrame]
    tops: DataFrame


def build_tree(leaves: DataFrame, folder: str) -> Tree:
    """Trees over ``leaves`` (group, rank, n, digest), one for each group; levels are written to ``folder``."""
    spark = leaves.sparkSession
    most = leaves.agg(F.max("n")).first()[0] or 0
    level, nodes, levels = 0, leaves, []
    top = lambda: nodes.where("n = 1").select("group", F.lit(level).alias("height"), "digest")
    tops = top()
    while most > 1:
        level, most = level + 1, -(-most // FANOUT)
        runs = nodes.where("n > 1").groupBy("group", F.floor(F.col("rank") / FANOUT).alias("rank")).agg(
            F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        runs.select("group", "rank", F.ceil(F.col("n") / FANOUT).alias("n"), "children",
                    digest(F.array_join("children", "")).alias("digest")).write.parquet(f"{folder}/{level}")
        nodes = spark.read.parquet(f"{folder}/{level}")
        levels.append(nodes)
        tops = tops.union(top())
    return Tree(levels, tops)


def descend(tree: Tree, requests: DataFrame, entry: DataFrame) -> DataFrame:
    """Append ``path`` to ``requests`` (group, rank, ...): the unchosen digests from the root down.

    ``entry`` has the path from the root to each group's top (group, path).
    """
    wanted = requests.select("group", "rank")
    tops = tree.tops.join(entry, "group").checkpoint()  # one row for each group, needed on every level
    on_way = None
    for level in range(len(tree.levels), 0, -1):
        here = tops.where(F.col("height") == level).select("group", F.lit(0).cast("long").alias("rank"), "digest", "path")
        here = here if on_way is None else here.union(on_way)
        # A digest may stand in several places; what lies below it is the same.
        records = tree.levels[level - 1].select("digest", "children").dropDuplicates(["digest"])
        opened = here.join(records, "digest").select("group", F.col("rank").alias("above"), "children", "path")
        span = FANOUT ** (level - 1)
        below = requests if level == 1 else wanted.select(
            "group", F.floor(F.col("rank") / span).alias("rank")).distinct()
        digit = (F.col("rank") % FANOUT).cast("int")
        others = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                          F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"))
        met = below.withColumn("above", F.floor(F.col("rank") / FANOUT)).join(opened, ["group", "above"])
        path = F.array_append("path", others).cast(PATH).alias("path")
        on_way = met.select(*below.columns, path) if level == 1 else met.select(
            "group", "rank", F.get("children", digit).alias("digest"), path)
    alone = requests.join(tops.where("height = 0").select("group", "path"), "group").select(*requests.columns, "path")
    return alone if on_way is None else alone.union(on_way)


def prove_rows(rows: DataFrame, group_col: str, order_col: str, digest_col: str) -> DataFrame:
    """Append ``subroot``, ``root`` and ``path`` to every row.

    Groups are ordered by ``group_col``, their rows by ``order_col``; nulls come first
    and null is a group of its own. Rows that are equal in both are ordered by digest.
    ``path`` holds the digests needed on the way from the row to the root, nearest
    first, as one text before and one after the row's own node on each level. An empty
    table gives no rows. Input columns of these names are replaced.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "merkle")
    made = {"subroot", "root", "path"}
    kept = [c for c in rows.columns if c.lower() not in made]
    packed = rows.select(rows[group_col].alias("key"), rows[order_col].alias("place"), rows[digest_col].alias("digest"),
                         F.struct(*[rows[c] for c in kept]).alias("row"), F.monotonically_increasing_id().alias("tie")).checkpoint()
    one = F.lit(0).alias("whole")
    groups = with_ranks(packed.select("key").distinct().select("key", one), "whole", ["key"]).select(
        "key", F.col("rank").alias("group")).checkpoint()
    grouped = packed.join(groups, packed["key"].eqNullSafe(groups["key"])).select("group", "place", "digest", "tie", "row")
    leaves = with_ranks(grouped, "group", ["place", "digest", "tie"]).select("group", "rank", "n", "digest", "row").checkpoint()

    trees = build_tree(leaves, f"{folder}/groups")
    tops = trees.tops.select(F.lit(0).cast("long").alias("group"), F.col("group").alias("rank"), "digest")
    upper = build_tree(tops.withColumn("n", F.lit(groups.count()).cast("long")), f"{folder}/root")
    root = next((r["digest"] for r in upper.tops.collect()), None)  # one row, none for an empty table
    entry = descend(upper, tops, upper.tops.select("group", F.array().cast(PATH).alias("path"))).select(
        F.col("rank").alias("group"), F.col("digest").alias("subroot"), "path")
    found = descend(trees, leaves.select("group", "rank", "row"), entry.drop("subroot"))
    return found.join(entry.select("group", "subroot"), "group").select(
        "row.*", "subroot", F.lit(root).alias("root"), F.reverse("path").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf arrives at with the digests of ``path``."""
    return F.aggregate(path, leaf, lambda own, level: digest(level["before"], own, level["after"]))


def siblings(path: Column) -> Column:
    """All digests of a path in order, as one text."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")
