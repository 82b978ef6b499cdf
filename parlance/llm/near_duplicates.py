"""Groups of documents that share most of their five-word shingles.

1. Every text becomes its shingle set and some MinHash bands; equal sets are one.
2. Sets that agree in a band meet at the smallest set of that band, so any two
   similar sets are together in the group of some such leader.
3. Inside groups, signature trees find the links. Groups are dealt in chunks of
   bounded size that all hold the leader. Sets linked to the leader are together
   already; only the others are compared with the remaining chunks.
4. Connected components over the links give the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.llm.arrow import add_columns
from parlance.llm.components import connected_components
from parlance.llm.shingle_sets import band_keys, set_key, shingle_set
from parlance.llm.signature_trees import Similar

CHUNK = 512  # sets of one group that meet in one task

FEATURES = T.StructType([T.StructField("n", T.LongType(), False), T.StructField("key", T.BinaryType()),
                         T.StructField("bands", T.ArrayType(T.LongType(), False))])


def _features(texts: list[str | None]) -> list[pa.Array]:
    sets = [shingle_set(t) for t in texts]
    return [pa.array([len(s) for s in sets], pa.int64()),
            pa.array([set_key(s) if len(s) else None for s in sets], pa.binary()),
            pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))]


def _link_chunk(table: pa.Table) -> pa.Table:
    """Links inside one chunk, and which sets the leader's group lacks (``apart``)."""
    keys = table.column("key").to_pylist()
    similar = Similar([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()])
    leader = keys.index(table.column("leader")[0].as_py())
    for i in range(len(keys)):
        similar.link(leader, i)
    tree = similar.tree(np.arange(len(keys)))
    similar.join(tree, tree)
    return _links(keys, similar.group, leader)


def _links(keys: list[bytes], group: np.ndarray, leader: int | None) -> pa.Table:
    apart = [False] * len(keys) if leader is None else (group != group[leader]).tolist()
    return pa.table({"a": pa.array(keys, pa.binary()), "b": pa.array([keys[g] for g in group], pa.binary()),
                     "apart": pa.array(apart, pa.bool_())})


def _link_across(table: pa.Table) -> pa.Table:
    """Links between the sets apart from the leader in one chunk and all sets of another."""
    keys, guests = table.column("key").to_pylist(), np.array(table.column("guest").to_pylist(), bool)
    similar = Similar([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()])
    if guests.any() and not guests.all():
        similar.join(similar.tree(np.flatnonzero(guests)), similar.tree(np.flatnonzero(~guests)))
    return _links(keys, similar.group, None).drop_columns("apart")


def _with_sets(texts: DataFrame) -> DataFrame:
    """Shingle hashes (little-endian, sorted) beside the key of each text."""
    return add_columns(texts, "text", T.StructType([T.StructField("shingles", T.BinaryType(), False)]),
                       lambda: lambda values: [pa.array([shingle_set(t).tobytes() for t in values], pa.binary())]
                       ).select("key", "shingles")


def _maybe_among(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str, bits: int = 26) -> DataFrame:
    """``rows`` without most of those whose key is not among the wanted ones.

    A bitmap of fixed size marks the hashes of the wanted keys; it goes to every task, so
    rows are left out before they are shuffled. Some others share a mark and stay.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << bits))
    marks = wanted.select(place(wanted_key).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks"))
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    met = rows.join(F.broadcast(marks), F.bitmap_bucket_number(place(key)) == F.col("part"))
    return met.where(F.call_function("shiftright", byte, (at % 8).cast("int")) % 2 == 1).select(*rows.columns)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the smallest id that links reach.
    Null texts and texts without words have no shingles and stay alone. Rows with
    equal texts are always together; a null id never names a component that has
    another id. One row comes back for each input row.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    texts = texts.withColumn("text_key", F.unhex(F.md5(F.col("text").cast("binary"))))
    rows = add_columns(texts, "text", FEATURES, lambda: _features).drop("text").checkpoint()

    banded = rows.where("key IS NOT NULL").select("key", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("key").alias("leader"), F.max("key").alias("last")).where("leader <> last")
    met = banded.join(leaders, "band").select("leader", "key").distinct().checkpoint()
    wanted = (rows.join(met.select("key").distinct(), "key", "left_semi")
              .groupBy("key").agg(F.min("text_key").alias("wanted_text")).checkpoint())
    # One text for each wanted set; only those are turned into shingles again.
    found = (_maybe_among(texts.select("text", "text_key"), "text_key", wanted, "wanted_text").join(wanted, F.col("text_key") == F.col("wanted_text"))
             .dropDuplicates(["key"]).select("key", "text"))
    sets = _with_sets(found).checkpoint()

    sizes = met.groupBy("leader").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    dealt = met.where("key <> leader").join(sizes, "leader").select(
        "leader", "key", "chunks", F.pmod(F.xxhash64("key"), "chunks").alias("chunk"))
    hosts = sizes.select("leader", F.col("leader").alias("key"), "chunks", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
    members = dealt.union(hosts).join(sets, "key")
    links = members.groupBy("leader", "chunk").applyInArrow(
        lambda key, table: _link_chunk(table).append_column("leader", pa.array([key[0].as_py()] * len(table), pa.binary()))
        .append_column("chunk", pa.array([key[1].as_py()] * len(table), pa.int64())),
        "a binary, b binary, apart boolean, leader binary, chunk long").checkpoint()

    # Sets apart from their leader still have to meet the other chunks of the group.
    apart = links.where("apart").join(sizes.where("chunks > 1"), "leader").select(
        "leader", F.col("a").alias("key"), F.col("chunk").alias("home"), "chunks")
    guests = apart.select("leader", "key", "home", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), F.lit(True).alias("guest")).where("chunk <> home")
    residents = (dealt.where("chunks > 1").join(apart.select("leader", "home").distinct(), "leader")
                 .where("chunk <> home").select("leader", "key", "home", "chunk", F.lit(False).alias("guest")))
    across = guests.union(residents).join(sets, "key").groupBy("leader", "home", "chunk").applyInArrow(
        _link_across, "a binary, b binary")

    components = connected_components(links.select("a", "b").union(across))
    first = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("id"))
    labelled = first.join(components, first["key"] == components["node"], "left").select(
        "key", "id", F.coalesce("component", "key").alias("component"))
    least = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    named = labelled.join(least, "component").select("key", "component_id")
    return rows.join(named, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
