"""Near-duplicate lines, found by an exact set-similarity join, and their removal.

A line's tokens are its distinct 5-word shingles, ordered from rare to common.
Two similar lines share one of their first few tokens (prefix filter; how many
is in ``text_prefix_size``), have similar sizes (length filter), and enough
tokens left after the first shared one (positional filter). A 64-bit parity of
each set rules out most other pairs: every token that only one of two sets has
changes one bit. Pairs that pass are compared in full, by their text.

Tokens are counted over all texts, in a table of fixed size whose slots several
tokens share; any fixed order gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkfunnel.llm.membership import numbered, own, split_by_keys, unused
from linkfunnel.llm.near_duplicates import WIDTH
from linkfunnel.llm.prefix_filter import SLOT_BITS, may_be_similar, new_shingles, slot, slot_totals, text_prefix_size
from linkfunnel.llm.storage import settled, stored
from linkfunnel.llm.tokens import gather
from linkfunnel.llm.words import Words, chunks, mix, shingles, text_bytes, words

FEW_LINES = 100
LINE_SCHEMA = "doc_id long, line int, line_set long, size int, parity long, prefix array<long>"


def line_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Row and number in its text of each line that has a word, and all words with the index of their line."""
    data, offsets = text_bytes(column)
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == 10
    begins[offsets] = True
    start = np.flatnonzero(begins[:-1])
    found = words(data, offsets, lower=True)
    line = np.searchsorted(start, found.start, "right") - 1
    new = np.diff(line, prepend=-1) > 0
    lines = line[new]
    row = np.searchsorted(offsets, start, "right") - 1
    number = lines - np.searchsorted(row, row[lines])
    return row[lines], number, found._replace(row=np.cumsum(new) - 1)


def rare_first(line: np.ndarray, h: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Where the distinct shingles of each line are, in order of the rank of their slot and then their hash."""
    if not len(h):
        return np.empty(0, np.int64)
    # Line, rank and as much of the hash as fits are sorted as one integer.
    bits = int(line[-1]).bit_length()
    key = (line << 64 - bits if bits else line).astype(np.uint64)
    key |= rank[slot(h)] << np.uint64(64 - SLOT_BITS - bits)
    key |= h << np.uint64(SLOT_BITS) >> np.uint64(SLOT_BITS + bits)
    order = np.argsort(key)
    key, sorted_h = key[order], h[order]
    same = key[1:] == key[:-1]
    if (same & (sorted_h[1:] != sorted_h[:-1])).any():
        order = np.lexsort((h, rank[slot(h)], line))
        same = (line[order][1:] == line[order][:-1]) & (h[order][1:] == h[order][:-1])
    return order[np.append(True, ~same)]


def set_keys(h: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each set of shingles, the same for equal sets."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(h), dtype=np.uint64)))
    return mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def token_counts(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each slot occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in chunks(batches):
            total += np.bincount(slot(shingles(words(*text_bytes(batch.column("text")), lower=True), WIDTH)[1]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["slot", "n"])

    return slot_totals(docs.select("text").mapInArrow(count, "slot int, n long"))


def sign_lines(docs: DataFrame, percent: int) -> DataFrame:
    """Each line that has a word, with the key of its token set, its size and its first tokens by rarity.

    Where a task meets the same set again, it leaves the tokens out.
    """
    rank = np.empty(1 << SLOT_BITS, np.uint64)
    rank[np.argsort(token_counts(docs), kind="stable")] = np.arange(1 << SLOT_BITS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in chunks(batches):
            row, number, found = line_words(batch.column("text"))
            line, h = shingles(found, WIDTH)
            order = rare_first(line, h, rank)
            place = order - np.searchsorted(line, np.arange(len(row)))[line[order]]
            offsets = np.append(0, np.cumsum(np.bincount(line[order], minlength=len(row))))
            h = h[order]
            size = np.diff(offsets)
            key = set_keys(h, offsets)
            new = np.zeros(len(key), bool)
            new[np.unique(key, return_index=True)[1]] = True
            new &= np.array([k not in met for k in key.tolist()], bool)
            met.update(key[new].tolist())
            parity = np.bitwise_xor.reduceat(np.uint64(1) << (h & np.uint64(63)), offsets[:-1]) if len(h) else h
            leaps = new_shingles(found.row, found.hash, len(row), WIDTH)
            taken = np.where(new, text_prefix_size(place, offsets, leaps, percent), 0)
            prefix = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(taken)), pa.int32()), pa.array(h[gather(offsets[:-1], taken)].view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(number, pa.int32()),
                    pa.array(key),
                    pa.array(size, pa.int32()),
                    pa.array(parity.view(np.int64)),
                    prefix,
                ],
                ["doc_id", "line", "line_set", "size", "parity", "prefix"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, LINE_SCHEMA)


def shared_tokens(lines: DataFrame) -> DataFrame:
    """The prefix tokens that several different token sets have, once for each set."""
    tokens = lines.select(F.posexplode("prefix").alias("at", "token"), "line_set")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        held = pa.Table.from_batches(held)
        token, line_set = held["token"].to_numpy(), held["line_set"].to_numpy()
        order = np.lexsort((line_set, token))
        token, line_set = token[order], line_set[order]
        same = token[1:] == token[:-1]
        new = np.append(True, ~same | (line_set[1:] != line_set[:-1]))[: len(order)]
        order, token = order[new], token[new]
        same = token[1:] == token[:-1]
        shared = np.append(False, same) | np.append(same, False)
        yield from held.take(pa.array(order[shared[: len(order)]])).to_batches(1 << 16)

    return tokens.repartition("token").mapInArrow(meet, "at int, token long, line_set long")


def line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The lines at ``places (line_set, doc_id, line)``, as ``(line_set, text)``.

    Where several texts have one id, their other lines there come along.
    """
    # Single lines are joined, not whole texts, under one number for text and line.
    number = F.xxhash64("doc_id", "line").alias("doc_id")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    places = places.select(number, "line_set")
    return split_by_keys(texts.select(number, "text"), places)[0].join(places, "doc_id").select("line_set", "text")


def similar_lines(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of token sets with ``100 * intersection >= percent * union``.

    ``left`` and ``right`` are their lines; a line with another token set is passed over.
    """

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "left"):
            n = batch.num_rows
            sides = [shingles(words(*text_bytes(batch.column(x)), lower=True), WIDTH) for x in ("left", "right")]
            # Rows of the left lines are even, those of the right ones odd.
            row = np.concatenate([2 * sides[0][0], 2 * sides[1][0] + 1])
            h = np.concatenate([sides[0][1], sides[1][1]])
            order = np.lexsort((row, h, row // 2))
            row, h = row[order], h[order]
            distinct = np.append(True, (row[1:] != row[:-1]) | (h[1:] != h[:-1]))[: len(h)]
            row, h = row[distinct], h[distinct]
            common = np.bincount(row[1:][(row[1:] // 2 == row[:-1] // 2) & (h[1:] == h[:-1])] // 2, minlength=n)
            union = np.bincount(row // 2, minlength=n) - common
            order = np.argsort(row, kind="stable")
            key = set_keys(h[order], np.searchsorted(row[order], np.arange(2 * n + 1)))
            own = (key[::2] == batch.column("a").to_numpy()) & (key[1::2] == batch.column("b").to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(own & (100 * common >= percent * union)))

    return pairs.select("a", "b", "left", "right").mapInArrow(similar, "a long, b long")


def later_sets(docs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Token sets (``line_set``) that are similar to another one whose first line comes earlier.

    One earlier partner is enough, so each set is first compared with the
    earliest set of each of its tokens. Only sets without a match there are
    compared with all earlier sets that share a token. A large group of near
    copies thus costs about one comparison for each member.
    """
    place = F.struct("doc_id", "line")
    first = lines.groupBy("line_set").agg(F.min(place).alias("first"), *(F.first(x).alias(x) for x in ("size", "parity")))
    members = stored(shared_tokens(lines).join(first, "line_set"), "line-tokens")
    earliest = members.groupBy("token").agg(F.min(F.struct("first", "line_set", "size", "at", "parity")).alias("_")).select("token", "_.*")
    differing = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    near = may_be_similar(percent) & ((100 + percent) * differing <= (100 - percent) * (F.col("a.size") + F.col("b.size")))
    earlier = (F.col("a.token") == F.col("b.token")) & (F.col("a.first") < F.col("b.first")) & near
    pair = [F.col(f"{x}.{y}").alias(z) for x in "ab" for y, z in (("line_set", x), ("first", f"first_{x}"))]

    def similar(pairs: DataFrame) -> DataFrame:
        ends = F.explode(F.array(*(F.struct(F.col(x).alias("line_set"), f"first_{x}.doc_id", f"first_{x}.line") for x in "ab")))
        places = stored(pairs.select(ends.alias("_")).select("_.*").distinct(), "line-places")
        texts = stored(line_texts(docs, places), "line-texts")
        left, right = (texts.select(F.col("line_set").alias(x), F.col("text").alias(y)) for x, y in (("a", "left"), ("b", "right")))
        same = similar_lines(pairs.select("a", "b").join(left, "a").join(right, "b"), percent)
        return stored(same.select(F.col("b").alias("line_set")).distinct(), "later-lines")

    met = stored(members.alias("b").join(earliest.alias("a"), earlier).select(pair).distinct(), "line-pairs")
    matched = similar(met)
    alone = members.join(matched, "line_set", "left_anti")
    rest = alone.alias("b").join(members.alias("a"), earlier).select(pair).distinct().join(met, ["a", "b"], "left_anti")
    return matched.union(similar(stored(rest, "line-pairs")))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines to remove, as ``(doc_id, line)``: those that are similar to an earlier line.

    Lines are in order of ``doc_id`` and their number in the text (from 0).
    A line under five words is a single shingle, so only its repeats are removed.
    Lines without words are never removed.
    """
    lines = stored(sign_lines(docs.where("doc_id is not null"), percent), "lines")
    later = later_sets(docs, lines, percent).withColumn("later", F.lit(True))
    place = F.struct("doc_id", "line")
    # Stored, so that the join below can split the rows of a very frequent line.
    first = stored(lines.groupBy("line_set").agg(F.min(place).alias("first"), F.count("*").alias("n")), "line-sets")
    again = first.join(later, "line_set", "left").where("n > 1 or later")
    found = lines.select("doc_id", "line", "line_set").join(again, "line_set")
    return found.where(F.col("later") | (place != F.col("first"))).select("doc_id", "line").distinct()


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove from every text the lines that nearly repeat an earlier line of any text.

    All rows and columns stay; ``text`` loses the lines, and
    ``n_removed_lines`` tells how many. The similarity is Jaccard's over
    5-word shingles in lower case (A-Z), ``percent`` at least. Null texts and
    rows with a null ``doc_id`` stay as they are. Rows that share a ``doc_id``
    lose the same line numbers.
    """
    gone, key = unused(docs, "gone"), unused(docs, "key")
    build = lambda: repeated_lines(docs, percent).groupBy(F.col("doc_id").alias(key)).agg(F.sort_array(F.collect_list("line")).alias(gone))
    removed = settled("removed-lines", build)
    docs = docs.select([column for column, name in zip(own(docs), docs.columns, strict=True) if name != "n_removed_lines"])
    touched, others = split_by_keys(docs, removed.select(F.col(key).alias("doc_id")))
    joined = touched.join(removed, F.col("doc_id").cast("long") == F.col(key), "left").drop(key)
    names = docs.columns
    place = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts, count = batch.column(place).to_pylist(), np.zeros(batch.num_rows, np.int32)
            for i, lines in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if lines and texts[i] is not None:
                    before, dropped = texts[i].split("\n"), set(lines)
                    left = [line for k, line in enumerate(before) if k not in dropped]
                    texts[i], count[i] = "\n".join(left), len(before) - len(left)
            columns = [*batch.columns[:-1], pa.array(count)]
            columns[place] = pa.array(texts, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_removed_lines"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_removed_lines", T.IntegerType())])
    # Few lines are quickly looked for in place; many would take their number times the text's lines.
    many = F.coalesce(F.size(gone) > FEW_LINES, F.lit(False))
    before = F.split("text", "\n")
    left = F.filter(before, lambda _, i: ~F.array_contains(gone, i))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    count = F.when(F.col(gone).isNull() | F.col("text").isNull(), 0).otherwise(F.size(before) - F.size(left))
    few = joined.where(~many).withColumns({"text": text, "n_removed_lines": count}).drop(gone)
    return few.union(numbered(joined.where(many)).mapInArrow(cut, schema)).union(others.withColumn("n_removed_lines", F.lit(0)))
