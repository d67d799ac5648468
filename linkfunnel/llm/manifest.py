"""A tamper-evident manifest of a corpus: a Merkle tree whose nodes are stored by digest.

Rows are leaves. The leaves of each part (a language, say) stand in a fixed
order, and every FANOUT consecutive nodes are hashed into one above them until
a single node is left, the part's subroot. The subroots form one more tree in
the same way; its top is the root, which vouches for every row.

Each inner node is stored as a record from its digest to its children's. A
proof for a row is found by walking down from the root: the digits of the
row's rank, in base FANOUT, name the child to take, and the other children
are collected. Read from the bottom up they are all that is needed to compute
the root from the row. Rows that share a part of the way walk it together, so
proofs for all rows cost little more than reading the tree once.

Texts are read once and never shuffled, only their digests are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkfunnel.llm.storage import stored

FANOUT = 8
PATH = "array<struct<before:string,after:string>>"


class Manifest(NamedTuple):
    """``leaves``: part, rank and the rows' own columns; ``records``: height, digest, children; ``tops``: part, height, path, subroot, root."""

    leaves: DataFrame
    records: DataFrame
    tops: DataFrame


def row_digest(*values: Column) -> Column:
    """SHA-256, as hex, of the values in order: each its length in bytes, a colon and the value, or ``-`` when null."""
    texts = [value.cast("string") for value in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``rank`` (from 0) within its ``part`` and ``size``, the part's number of rows.

    Rows are sorted over all tasks by part and ``order`` and written; a row's
    rank is its place in its file plus the rows of its part in earlier files.
    So no part has to fit in one task.
    """
    keys = [F.col(name).asc_nulls_first() for name in ("part", *order)]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys), "ordered")
    placed = placed.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    runs = placed.groupBy("part", "file").agg(F.min("row").alias("first"), F.count("*").alias("n"), F.min(F.struct(*order)).alias("low"))
    whole = Window.partitionBy("part")
    earlier = whole.orderBy("low", "file").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")
    shifts = runs.select("part", "file", before.alias("shift"), F.sum("n").over(whole).alias("size"))
    return placed.join(shifts, ["part", "file"]).withColumn("rank", F.col("row") + F.col("shift")).drop("file", "row", "shift")


def grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash ``nodes (part, size, rank, digest)`` upwards; returns the records and each part's top ``(part, height, digest)``."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    records, tops, height = [], [nodes.where("size = 1").select("part", F.lit(0).alias("height"), "digest")], 0
    while largest > 1:
        height, largest = height + 1, -(-largest // FANOUT)
        size = F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size")
        run = nodes.where("size > 1").groupBy("part", size, F.expr(f"rank div {FANOUT}").alias("rank"))
        listed = run.agg(F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        level = stored(listed.withColumn("digest", F.sha2(F.concat_ws("", "children"), 256)), "nodes")
        records.append(level.select(F.lit(height).alias("height"), "digest", "children"))
        tops.append(level.where("size = 1").select("part", F.lit(height).alias("height"), "digest"))
        nodes = level
    none = nodes.sparkSession.createDataFrame([], "height int, digest string, children array<string>")
    return _union([none, *records]), _union(tops)


def _union(frames: list[DataFrame]) -> DataFrame:
    total = frames[0]
    for frame in frames[1:]:
        total = total.unionByName(frame)
    return total


def build(rows: DataFrame, part: str, order: list[str], digest: str) -> Manifest:
    """Build the manifest of ``rows``, whose ``digest`` column holds the leaves.

    The leaves of a part stand in ascending ``order``, nulls first and equal
    ones by digest. Rows whose ``part`` is null form the first part. Repeated
    rows are leaves of their own; no rows give empty tables.
    """
    # A key that is never null and sorts like the part itself, null first.
    key = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = ranked(rows.withColumn("part", key), [*order, digest])
    records, subroots = grow(leaves.select("part", "size", "rank", F.col(digest).alias("digest")))
    subroots = stored(subroots, "subroots")
    upper = ranked(subroots.select(F.lit("").alias("part"), F.col("part").alias("below"), "height", "digest"), ["below"])
    upper_records, root = grow(upper)
    start = root.select("part", "height", F.array().cast(PATH).alias("path"), "digest", F.col("digest").alias("root"))
    asked = upper.select("part", "rank", "below", F.col("height").alias("below_height"))
    found = descend(upper_records, start, asked, ["below", "below_height"], ["root"])
    tops = found.select(
        F.col("below").alias("part"), F.col("below_height").alias("height"), "path", "digest", F.col("digest").alias("subroot"), "root"
    )
    return Manifest(leaves, records, stored(tops, "tops"))


def descend(records: DataFrame, tops: DataFrame, asked: DataFrame, own: list[str], carried: list[str]) -> DataFrame:
    """Walk from ``tops`` to the ``asked (part, rank)`` leaves, one level after the other.

    Returns the asked rows' ``own`` columns, the columns ``carried`` from the
    top, the leaf's ``digest`` and its ``path``: from the top down, the
    digests before and after the child that was taken.
    """
    heights = [row["height"] for row in tops.select("height").distinct().collect()]
    inner = ["part", "rank", "path", "digest", *carried]
    frontier = None
    for height in range(max(heights, default=0), 0, -1):
        start = tops.where(F.col("height") == height).withColumn("rank", F.lit(0).cast("long")).select(inner)
        frontier = start if frontier is None else frontier.unionByName(start)
        children = records.where(F.col("height") == height).select("digest", "children").dropDuplicates(["digest"])
        opened = frontier.join(children, "digest").withColumnRenamed("rank", "above").drop("digest")
        # Ranks at the level below; rows that share the way so far ask once.
        below = asked if height == 1 else asked.select("part", F.expr(f"rank div {FANOUT ** (height - 1)}").alias("rank")).distinct()
        step = below.withColumn("above", F.expr(f"rank div {FANOUT}")).join(opened, ["part", "above"])
        taken = (F.col("rank") % FANOUT).cast("int")
        before = F.concat_ws("", F.slice("children", F.lit(1), taken))
        after = F.concat_ws("", F.slice("children", taken + 2, F.lit(FANOUT)))
        path = F.concat("path", F.array(F.struct(before.alias("before"), after.alias("after"))).cast(PATH)).alias("path")
        kept = own if height == 1 else ["part", "rank"]
        frontier = step.select(*kept, path, F.get("children", taken).alias("digest"), *carried)
    # The only leaf of a part is its top.
    single = asked.join(tops.where("height = 0"), "part").select(*own, "path", "digest", *carried)
    return single if frontier is None else frontier.select(single.columns).unionByName(single)


def proofs(manifest: Manifest, asked: DataFrame, own: list[str]) -> DataFrame:
    """Find the proofs of the ``asked`` leaves (``part``, ``rank`` and the ``own`` columns to return).

    Adds ``digest``, ``path``, ``subroot`` and ``root``.
    """
    return descend(manifest.records, manifest.tops, asked.select("part", "rank", *own), own, ["subroot", "root"])


def siblings(path: Column) -> Column:
    """The other digests on a row's way to the root, from the bottom up, joined."""
    return F.array_join(F.transform(F.reverse(path), lambda step: F.concat(step["before"], step["after"])), "")


def folded(path: Column, leaf: Column) -> Column:
    """The root that follows from ``leaf`` and its siblings."""
    return F.aggregate(F.reverse(path), leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
