"""Near-duplicate documents by one-permutation MinHash with optimal densification.

One hash of a document's word shingles is cut into bins; the smallest hash of
each bin is its signature. Empty bins borrow from a bin that a fixed random
sequence names, the same for all documents. Bands of bins give buckets, and
the members of a bucket are compared with its centres first (a star), so the
number of candidate pairs grows with the documents, not with their pairs.
Members of buckets that this leaves in several groups are then joined exactly,
by their rarest shingles. Candidates are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.graph import components
from linkfunnel.llm.membership import with_keys
from linkfunnel.llm.prefix_filter import SLOT_BITS, may_be_similar, prefix_size, slot, slot_totals
from linkfunnel.llm.storage import stored
from linkfunnel.llm.tokens import gather
from linkfunnel.llm.words import HASH_BITS, chunks, distinct_sets, mix, position_weights, shingles, text_bytes, words

WIDTH = 5
BINS = 378
MISSED = 2e-5
EMPTY = np.uint64(2**63)
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, one row after another, and the rows' offsets."""
    row, h = distinct_sets(*shingles(words(*text_bytes(column), lower=True), WIDTH))
    return h, np.searchsorted(row, np.arange(len(column) + 1))


def signatures(h: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The rows' MinHash signatures; rows without shingles keep EMPTY in every bin."""
    n = len(offsets) - 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    cell = row * BINS + ((h >> np.uint64(HASH_BITS - 32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    # Hashes are sorted, so the first of each bin is its smallest.
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]
    found = np.full(n * BINS, EMPTY)
    found[cell[first]] = h[first]
    filled = found != EMPTY
    empty = np.flatnonzero(~filled & np.repeat(np.diff(offsets) > 0, BINS))
    bins = np.arange(BINS, dtype=np.uint64)
    attempt = 0
    while len(empty):
        attempt += 1
        lender = (mix(bins + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
        source = empty - empty % BINS + lender[empty % BINS]
        good = filled[source]
        found[empty[good]] = found[source[good]]
        empty = empty[~good]
    return found.reshape(n, BINS)


def band_rows(percent: int) -> int:
    """The most bins a band can have for sets of this similarity to share one, but for a chance of MISSED."""
    fit = (n for n in range(1, BINS + 1) if BINS % n == 0 and (1 - (percent / 100) ** n) ** (BINS // n) < MISSED)
    return max(fit, default=1)


def sign(docs: DataFrame, percent: int) -> DataFrame:
    """Each document's number of shingles, a 128-bit key of its shingle set, and its band hashes."""

    rows = band_rows(percent)
    n_bands = BINS // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = position_weights(rows)
        for batch in chunks(batches, size=1 << 20):
            h, offsets = shingle_sets(batch.column("text"))
            n = batch.num_rows
            found = signatures(h, offsets).reshape(n, n_bands, rows)
            bands = mix((found * weights).sum(axis=2, dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64))
            size = np.diff(offsets)
            total = [np.concatenate(([np.uint64(0)], np.cumsum(mix(h + np.uint64(salt)), dtype=np.uint64))) for salt in (1, 2)]
            keys = [(t[offsets[1:]] - t[offsets[:-1]]).view(np.int64) for t in total]
            listed = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum((size > 0) * n_bands))), pa.int32()),
                pa.array(bands[size > 0].ravel().view(np.int64)),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(keys[0]), pa.array(keys[1]), listed],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SIGNATURE_SCHEMA)


def bucket_members(bands: DataFrame) -> DataFrame:
    """The members of each shared bucket, with its centres (its smallest id and two drawn by hash) and its size ``n``."""
    buckets = bands.select(F.explode("bands").alias("bucket"), "node")
    drawn = [F.min(F.struct(F.xxhash64("node", "bucket", F.lit(i)), "node")).getField("node") for i in (1, 2)]
    centres = buckets.groupBy("bucket").agg(F.array_distinct(F.array(F.min("node"), *drawn)).alias("centres"), F.count("*").alias("n"))
    return buckets.join(centres.where("n > 1"), "bucket")


def candidates(members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each bucket's members with its centres."""
    paired = members.select("node", F.explode("centres").alias("centre"))
    return paired.where("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def divided(members: DataFrame, reached: DataFrame) -> DataFrame:
    """Members ``(node, component)`` of buckets where two that are no centres may be linked and not yet connected."""
    crowded = members.where(F.col("n") > F.size("centres") + 1).select("bucket", "node")
    crowded = crowded.join(reached, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    apart = crowded.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return crowded.join(apart.select("bucket"), "bucket", "left_semi").select("node", "component").distinct()


def rare_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """The first shingles by rarity of each set ``(node, component, shingles)``, enough to meet every similar set.

    ``short`` marks those that are enough where the other set is no smaller.
    """

    def sets_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of all rows, and the slot of each."""
        h = np.frombuffer(b"".join(value.as_buffer() for value in batch.column("shingles")), "<u8")
        return h, slot(h << np.uint64(64 - HASH_BITS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in chunks(batches, "shingles"):
            total += np.bincount(sets_of(batch)[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["slot", "n"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "shingles"):
            h, slots = sets_of(batch)
            size = pc.binary_length(batch.column("shingles")).to_numpy().astype(np.int64) // 8
            start = np.cumsum(size) - size
            # Hashes are in order already, which settles ties.
            h = h[np.lexsort((counts[slots], np.repeat(np.arange(len(size)), size)))]
            taken = prefix_size(size, percent)
            row, found = np.repeat(np.arange(len(size)), taken), gather(start, taken)
            at = found - start[row]
            # Two sets have at least 2 * percent / (100 + percent) of the smaller one in common.
            short = at <= (size + (-2 * percent * size) // (100 + percent))[row]
            columns = [batch.column(x).take(pa.array(row)) for x in ("node", "component")]
            columns += [pa.array(x) for x in (size[row], at, h[found].view(np.int64), short)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "component", "size", "at", "token", "short"])

    counts = slot_totals(sets.select("shingles").mapInArrow(count, "slot int, n long"))
    return sets.select("node", "component", "shingles").mapInArrow(
        first, "node long, component long, size long, at long, token long, short boolean"
    )


def pairs_between(tokens: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components that may be similar, by the tokens they share.

    Components are paired for each token before their members are, so the
    members of one large component are never paired with each other.
    """

    def bounds(rows: DataFrame) -> DataFrame:
        # The smallest size and the most tokens left of any member: what rules these out rules out all.
        least = F.min("size")
        return rows.groupBy("token", "component").agg(least.alias("size"), (least - F.max(F.col("size") - F.col("at"))).alias("at"))

    near = may_be_similar(percent) & (F.col("a.token") == F.col("b.token"))
    apart = F.col("a.component") != F.col("b.component")
    small = tokens.where("short")
    met = bounds(small).alias("a").join(bounds(tokens).alias("b"), near & apart).select("b.*", F.col("a.component").alias("own"))
    smaller = small.alias("a").join(met.alias("b"), near & (F.col("a.component") == F.col("b.own")))
    smaller = smaller.select("a.token", "a.node", "a.size", "a.at", "b.component")
    ordered = F.struct("a.size", "a.node") < F.struct("b.size", "b.node")
    found = smaller.alias("a").join(tokens.alias("b"), near & ordered & (F.col("a.component") == F.col("b.component")))
    return found.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def similar_sets(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets ``left`` and ``right`` have ``100 * intersection >= percent * union``."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), "<u8"), np.frombuffer(y.as_buffer(), "<u8")
                both = len(x) + len(y)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    keep.append(False)
                    continue
                merged = np.sort(np.concatenate((x, y)))
                common = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * common >= percent * (both - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "left", "right").mapInArrow(similar, "a long, b long")


def full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the documents among ``ids``, as ``(node, shingles)``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            h, offsets = shingle_sets(batch.column("text"))
            raw = h.astype("<u8").tobytes()
            sets = [raw[8 * a : 8 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["node", "shingles"])

    wanted = with_keys(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ids)
    return wanted.mapInArrow(hashed, "node long, shingles binary")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have ``100 * intersection >= percent * union``."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return similar_sets(pairs.join(left, "a").join(right, "b"), percent)


def linked(bands: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The connected documents of ``bands (node, bands)``, as ``(node, component)``.

    Links with the buckets' centres come first. Where they leave a bucket in
    several components, its members are joined by their rare shingles.
    """
    members = stored(bucket_members(bands), "bucket-members")
    pairs = stored(candidates(members), "candidates")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(full_sets(docs, stored(ends, "candidate-ids")), "shingle-sets")
    reached = components(confirm(pairs, sets, percent))
    apart = stored(divided(members, reached), "divided-buckets")
    if apart.isEmpty():
        return reached
    tokens = stored(rare_tokens(sets.join(apart, "node"), percent), "rare-shingles")
    more = stored(confirm(stored(pairs_between(tokens, percent), "candidates"), sets, percent), "further-links")
    if more.isEmpty():
        return reached
    return components(more.union(reached.select("node", "component")))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that are linked by near-equal sets of 5-word shingles.

    Returns ``doc_id, n_shingles, component_id, kept`` per document:
    ``component_id`` is the smallest ``doc_id`` reachable over links, and only
    that document is ``kept``. Texts are compared in lower case (A-Z); one with
    under five words is a single shingle. Texts without words, null ones
    included, are linked with nothing and kept. ``doc_id`` must be unique and
    not null for rows to be told apart; rows with a null id are kept with a
    null component. Other columns are ignored.

    Equal sets are merged first, so a group of copies costs one signature.
    A pair at ``percent`` shares a bucket with a chance over 99.998 %, and
    every similar pair that shares one is in one group.
    """
    signed = stored(sign(docs, percent), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    key = ["n_shingles", "set_a", "set_b"]
    first = stored(full.groupBy(*key).agg(F.min("doc_id").alias("node")), "distinct-sets")
    bands = full.join(first.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    reached = linked(bands.select(F.col("doc_id").alias("node"), "bands"), docs, percent)
    classes = first.join(reached, "node", "left").select(*key, F.coalesce("component", "node").alias("class"))
    grouped = signed.drop("bands").join(classes, key, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("class")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    return grouped.select("doc_id", "n_shingles", component).withColumn(
        "kept", F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))
    )
