"""Near duplicates by SimHash fingerprints and deletion-variant signatures.

Two 64-bit fingerprints that differ in at most d bits are found without
comparing all pairs.  The bits are cut into d // 2 + 1 segments, so at least
one segment differs in at most one bit; every fingerprint is listed under each
segment with each of its bits left out, and candidates share a listing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamload.llm.frames import components, materialize
from streamload.sources.tables import read_table

SEED = 42
# Shingles whose bits are counted at a time, to bound memory on very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text: a bit is set when more than half of the hashed shingles have it.

    Words are runs of non-blanks with A-Z lower-cased; a text with fewer words
    than a shingle is hashed whole, and one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - shingle + 1)
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:min(n, at + BLOCK)].tolist(), ends[at + min(shingle, len(words)) - 1:][:BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        counts += _bit_counts(hashes)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit, lowest first.

    Eight one-byte counters are added at a time; 255 hashes cannot overflow them.
    """
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def fingerprints(shingle: int):
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t, shingle) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))
    return of


def _listings(segments: int):
    """List each (key, fingerprint, free) under one-bit-less variants of its free bits.

    ``free`` marks the bits that the key does not fix yet.  The new key also
    depends on the old one, and the bits of the chosen segment stop being free.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, prints, free = (batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in range(3))
            for mask in np.unique(free):
                mine = free == mask
                open_bits = np.array([b for b in range(64) if int(mask) >> b & 1], np.uint64)
                for part in np.array_split(open_bits, segments):
                    segment = np.bitwise_or.reduce(np.uint64(1) << part) if len(part) else np.uint64(0)
                    for bit in part:
                        fixed = prints[mine] & (segment & ~(np.uint64(1) << bit))
                        yield pa.RecordBatch.from_arrays([
                            pa.array(_mix(_mix(key[mine] + bit) ^ fixed ^ segment).view(np.int64)),
                            pa.array(prints[mine].view(np.int64)),
                            pa.array(np.full(mine.sum(), mask & ~segment).view(np.int64))], ["key", "print", "free"])
    return run


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between distinct fingerprints at most ``distance`` bits apart, just enough to connect what they connect."""
    left, links = prints.view(np.uint64), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            found, left = left[near], left[~near]
            links += [(one.view(np.int64), other) for other in found.view(np.int64)]
            reached += list(found)
    return links


def _verify(distance: int, most: int):
    """Link the fingerprints under each key; a key with more than ``most`` is passed on, to be listed more finely.

    Rows arrive sorted by key.  Output: (a, b, free): links have a NULL
    ``free``; rows passed on have the key in ``a`` and the fingerprint in ``b``.
    A key without open bits is never passed on: its fingerprints differ only
    in the few bits left out on the way, so they are few.
    """
    def rows(a, b, free) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(free, pa.int64())],
                                          ["a", "b", "free"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passing = np.empty((3, 0), np.int64), None
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            if passing is not None:  # more of a large key
                same = held[0] == passing
                if same.any():
                    yield rows(held[0][same], held[1][same], held[2][same])
                    held = held[:, ~same]
                if not held.shape[1]:
                    continue
                passing = None
            last = np.searchsorted(held[0], held[0][-1])
            yield from groups(held[:, :last])
            held = held[:, last:]
            if held.shape[1] > most and held[2][0]:
                passing = held[0][0]
                yield rows(*held)
                held = held[:, :0]
        yield from groups(held)

    def groups(held: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys = held[0]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0)) if len(keys) else keys
        sizes = np.diff(starts, append=len(keys))
        links = []
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            part = held[:, start:start + size]
            if size > most and part[2][0]:
                yield rows(*part)
            elif size == 2:
                a, b = int(part[1][0]), int(part[1][1])
                if a != b and ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count() <= distance:
                    links.append((a, b))
            else:
                links += forest(np.unique(part[1]), distance)
        if links:
            a, b = zip(*links)
            yield rows(a, b, [None] * len(a))
    return run


def near_links(prints: DataFrame, distance: int = 2, most: int = 1 << 16) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) at most ``distance`` bits apart.

    Fingerprints that share a listing are compared within one task if there
    are at most ``most`` of them.  A fuller listing is listed again by the bits
    its key leaves open, which halves them each time for distances up to 3: a
    second listing leaves 16 bits open besides two left out, so it cannot hold
    more than 2**18 distinct fingerprints.  No link is lost at any step.
    """
    segments = distance // 2 + 1
    rows = prints.select(F.lit(0).cast("bigint").alias("key"), "print", F.lit(-1).cast("bigint").alias("free"))
    found = None
    while True:
        listed = rows.mapInArrow(_listings(segments), "key bigint, print bigint, free bigint")
        sorted_ = listed.repartition("key").sortWithinPartitions("key")
        checked = materialize(sorted_.mapInArrow(_verify(distance, most), "a bigint, b bigint, free bigint"))
        links = checked.where("free IS NULL").select("a", "b")
        found = links if found is None else found.union(links)
        rows = checked.where("free IS NOT NULL").select(
            F.col("a").alias("key"), F.col("b").alias("print"), "free")
        if rows.isEmpty():
            return found


def simhash_components(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                       distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most ``distance`` bits.

    One row per input row: ``id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in the group.  NULL and blank texts have
    fingerprint zero and are linked like any other.  Rows that repeat an id
    keep a row each; NULL ids take part but never name a group unless all of
    its ids are NULL.  An empty table gives no rows.

    Copies share a fingerprint, so groups are formed between distinct
    fingerprints and however many copies one has, it is handled once.
    """
    marked = materialize(docs.select(F.col(id).alias("id"), fingerprints(shingle)(F.col(text)).alias("print")))
    nodes = marked.groupBy("print").agg(F.min("id").alias("least"))
    roots = components(near_links(nodes.select("print"), distance))
    rooted = nodes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select(
        "print", "component_id")
    return marked.join(named, "print").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash and the smallest document reachable through near copies."""
    return simhash_components(read_table(spark, folder, "documents"), shingle=3, distance=2)
