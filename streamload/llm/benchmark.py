"""Benchmark decontamination by greedy string tiling.

A test item leaked into a document may have been cut up and put in another
order, so one long common substring proves little.  Documents and items are
joined on shared seeds of a few words; for each pair, the longest common runs
of words are marked as tiles again and again, none overlapping another, and
the share of the item under tiles decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamload.llm.frames import materialize
from streamload.sources.tables import read_table

# ASCII characters other than letters and digits part words.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# How far a seed is shifted for each of its places in the filter.
_PROBES = np.array([0, 17, 34], np.uint64)
_BIT = np.left_shift(1, np.arange(8)).astype(np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
# A rolling hash over words: modulus and base of the Karp-Rabin search.
_PRIME, _RADIX = (1 << 61) - 1, 1_000_003


def words(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation, in UTF-8."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()


def seeds(tokens: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` words."""
    if len(tokens) < length:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    n, out = len(tokens) - length + 1, np.zeros(len(tokens) - length + 1, np.uint64)
    for i in range(length):
        out = (out ^ codes[i:i + n]) * _BASE
        out ^= out >> np.uint64(29)
    return out


class SeedFilter:
    """A Bloom filter of seeds whose size is fixed, whatever the number of items."""

    def __init__(self, bits: int, pages: list[tuple[int, bytes]]):
        """``pages``: (number, bitmap) as Spark's bitmap aggregation returns them."""
        self.mask = np.uint64((1 << bits) - 1)
        self.bitmap = np.zeros((1 << bits) // 8, np.uint8)
        for number, page in pages:
            self.bitmap[(number - 1) * 4096:number * 4096] = np.frombuffer(page, np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the seeds that may be an item's."""
        at = None
        for shift in _PROBES:
            slot = ((hashes if at is None else hashes[at]) >> shift) & self.mask
            hit = np.flatnonzero(self.bitmap[slot >> np.uint64(3)] & _BIT[slot & np.uint64(7)])
            at = hit if at is None else at[hit]
        return at


def _item_seeds(length: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = words(text)
                found = seeds(tokens, length)
                slots = (found[:, None] >> _PROBES) & np.uint64((1 << bits) - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array([item] * len(found), pa.int64()),
                    pa.array(found.view(np.int64)), pa.array(slots.tolist(), pa.list_(pa.int64())),
                    pa.array([len(tokens)] * len(found), pa.int32())], ["item", "seed", "slots", "size"])
    return run


def _passages(length: int, known: SeedFilter):
    """The stretches of a document that runs of ``length`` words which may come from an item cover; no two share a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, texts, found = [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                tokens = words(text)
                hashes = seeds(tokens, length)
                at = known(hashes)
                for part in np.split(at, np.flatnonzero(np.diff(at) >= length) + 1) if len(at) else []:
                    ids.append(i)
                    starts.append(int(part[0]))
                    texts.append(b" ".join(tokens[part[0]:part[-1] + length]).decode())
                    found.append(np.unique(hashes[part]).view(np.int64).tolist())
            if ids:
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(ids)), pa.array(starts, pa.int32()), pa.array(texts),
                    pa.array(found, pa.list_(pa.int64()))], ["id", "start", "words", "seeds"])
    return run


def tiles(item: list, text: list, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in item, start in text, length) of each tile of at least ``least`` words.

    Running Karp-Rabin: runs of the length now sought are hashed on both sides
    over unmarked words only; matches are extended, marked longest first, and
    the length sought is lowered until it falls below ``least``.  ``None`` in
    ``text`` matches nothing.  Among equally long tiles the earliest wins.
    """
    free_item, free_text = [True] * len(item), [t is not None for t in text]
    found, sought = [], max(least, min(len(item), len(text)))
    while True:
        # Longest first; what longer tiles leave of a match is put back in its new place.
        matches = [(-size, i, t) for size, i, t in _matches(item, text, free_item, free_text, sought)]
        heapify(matches)
        while matches:
            size, i, t = heappop(matches)
            free = [free_item[i + k] and free_text[t + k] for k in range(-size)]
            if all(free):
                found.append((i, t, -size))
                free_item[i:i - size] = [False] * -size
                free_text[t:t - size] = [False] * -size
                continue
            at = 0
            for is_free, run in groupby(free):
                n = len(list(run))
                if is_free and n >= sought:
                    heappush(matches, (-n, i + at, t + at))
                at += n
        if sought == least:
            return sorted(found)
        sought = max(least, sought // 2)


def _hashes(tokens: list, free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """(start, rolling hash) of every run of ``size`` unmarked words."""
    drop, value, run = pow(_RADIX, size, _PRIME), 0, 0
    for i, token in enumerate(tokens):
        if not free[i]:
            value = run = 0
            continue
        value = (value * _RADIX + crc32(token) + 1) % _PRIME
        run += 1
        if run > size:
            value = (value - (crc32(tokens[i - size]) + 1) * drop) % _PRIME
        if run >= size:
            yield i - size + 1, value


def _matches(item, text, free_item, free_text, size: int) -> list[tuple[int, int, int]]:
    """Maximal common runs of at least ``size`` unmarked words: (length, start in item, start in text)."""
    index: dict[int, list[int]] = {}
    for i, value in _hashes(item, free_item, size):
        index.setdefault(value, []).append(i)
    out, covered = [], {}
    for t, value in _hashes(text, free_text, size) if index else ():
        for i in index.get(value, ()):
            if covered.get(i - t, -1) > t or item[i:i + size] != text[t:t + size]:
                continue
            k = size
            while i + k < len(item) and t + k < len(text) and free_item[i + k] and free_text[t + k] and item[i + k] == text[t + k]:
                k += 1
            covered[i - t] = t + k
            out.append((k, i, t))
    return out


def _coverage(length: int):
    @F.arrow_udf("covered int, tiles array<struct<item_start:int,start:int,length:int>>")
    def cover(items: pa.Array, passages: pa.Array) -> pa.Array:
        out = []
        for item, found in zip(items.to_pylist(), passages.to_pylist()):
            item, text, places = words(item), [], []
            for p in sorted(found, key=lambda p: p["start"]):
                tokens = p["words"].encode().split()
                text += [*tokens, None]
                places += range(p["start"], p["start"] + len(tokens) + 1)
            marked = tiles(item, text, length)
            out.append({"covered": sum(size for *_, size in marked),
                        "tiles": [{"item_start": i, "start": places[t], "length": size} for i, t, size in marked]})
        return pa.array(out, pa.struct([("covered", pa.int32()), ("tiles", pa.list_(pa.struct([
            ("item_start", pa.int32()), ("start", pa.int32()), ("length", pa.int32())])))]))
    return cover


def _shared_seeds(held: DataFrame, item_seeds: DataFrame, length: int, coverage: float) -> DataFrame:
    """Documents and items with enough seeds in common: ``id``, ``item``, ``size`` and the ``starts`` of the passages.

    Tiles that cover enough of an item hold a certain number of its seeds.  One
    fewer may be left out, and every such document still has one of the rest.
    Those that most passages hold are left out, and looked up only for the
    pairs that the others give.
    """
    def enough(n: Column) -> Column:
        return n * length >= F.col("size") * coverage
    commonest = Window.partitionBy("item").orderBy(F.desc("passages"), "seed")
    places = (item_seeds.groupBy("item", "size", "seed").agg(F.count(F.lit(1)).alias("n"))
              .join(held.groupBy("seed").agg(F.count(F.lit(1)).alias("passages")), "seed")
              .withColumn("upto", F.sum("n").over(commonest)).withColumn("common", ~enough(F.col("upto")))
              .withColumn("left", F.coalesce(F.max(F.when(F.col("common"), F.col("upto"))).over(Window.partitionBy("item")), F.lit(0))))
    places = materialize(places.select("item", "size", "seed", "n", "common", "left"))

    def met(matches: DataFrame) -> DataFrame:
        return matches.groupBy("id", "item", "size").agg(
            F.sum("n").alias("n"), F.max("left").alias("left"), F.collect_set("start").alias("starts"))
    pairs = materialize(met(held.join(places.where("NOT common"), "seed")).where(enough(F.col("n") + F.col("left"))))
    more = met(pairs.select("id", "item").join(places.where("common"), "item").join(held, ["id", "seed"]))
    return pairs.unionByName(more).groupBy("id", "item", "size").agg(
        F.sum("n").alias("n"), F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts")).where(enough(F.col("n"))).drop("n")


def leaked_items(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", length: int = 5, coverage: float = 0.8, filter_bits: int = 24) -> DataFrame:
    """Benchmark items that documents contain, whole or in pieces of any order.

    One row per (document, item) with at least ``coverage`` of the item's words
    under tiles of at least ``length`` words: ``id``, ``item_id``,
    ``coverage``, ``item_words`` and ``tiles`` (starts counted in words).
    Words are compared without case and ASCII punctuation.

    Rows with a NULL or blank text or a NULL id have no match; items shorter
    than ``length`` words are too short to tell and match nothing; a repeated
    item id is one item per text; empty tables give no rows.

    Documents are read once.  A filter of 2**filter_bits bits (2 MB by
    default), broadcast whatever the benchmark's size, lets through only
    passages that may come from an item; these are joined on their seeds, so a
    passage quoted by very many documents costs a few rows in each.  Stock
    phrases, which many items and documents share, are left out of that join.
    """
    spark = docs.sparkSession
    known = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where(
        "item IS NOT NULL AND text IS NOT NULL").distinct()
    item_seeds = materialize(known.withColumn("key", F.xxhash64("item", "text")).select("key", "text").mapInArrow(
        _item_seeds(length, filter_bits), "item bigint, seed bigint, slots array<bigint>, size int"))
    slots = item_seeds.select(F.explode("slots").alias("slot"))
    pages = slots.groupBy(F.bitmap_bucket_number(F.col("slot") + 1).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1)).alias("bits"))
    flt = SeedFilter(filter_bits, [(r.page, bytes(r.bits)) for r in pages.collect()])

    passages = materialize(docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL").mapInArrow(
        _passages(length, flt), f"id {docs.schema[id].dataType.simpleString()}, start int, words string, seeds array<bigint>"))
    shared = _shared_seeds(passages.select("id", "start", F.explode("seeds").alias("seed")), item_seeds, length, coverage)
    pairs = (shared.select("id", "item", "size", F.explode("starts").alias("start")).join(passages, ["id", "start"])
             .groupBy("id", "item", "size").agg(F.collect_set(F.struct("start", "words")).alias("passages")))
    texts = known.select(F.xxhash64("item", "text").alias("item"), F.col("item").alias("name"), F.col("text").alias("item_text"))
    tiled = pairs.join(texts, "item").withColumn("match", _coverage(length)("item_text", "passages"))
    share = F.col("match.covered") / F.col("size")
    return tiled.where(share >= coverage).select(
        F.col("id").alias(id), F.col("name").alias(item_id), share.alias("coverage"), F.col("size").alias("item_words"),
        F.col("match.tiles").alias("tiles"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the tiles that prove it."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
