"""Repeated passages by content-defined chunks.

A gear hash rolls over the words of a document; a chunk ends where the hash is
smallest among its neighbours.  The cuts depend on nearby words only, so an
insertion moves no others, and a passage found in two documents falls into the
same chunks in both.  Equal digests mark repeated chunks, and neighbouring
ones join into passages.  Where long chunks could hide a passage, windows that
begin or end at a cut are compared too, and text that repeats every few words,
which has no smallest hash, is cut by a rule of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamload.llm.spans import gathered
from streamload.sources.tables import read_table
from streamload.workspace import run_folder

# Words on either side among which a cut's hash is the smallest.
REACH = 3


def gear(codes: np.ndarray) -> np.ndarray:
    """Rolling hash over the last four words: each step shifts the older words and adds the new one."""
    h = codes * np.uint64(0x9E3779B97F4A7C15)
    for step in (1, 2):
        older = np.concatenate([np.zeros(step, np.uint64), h[:-step]])
        h = h + (older << np.uint64(step))
    return h


def chunk_ends(words: list[bytes], reach: int = REACH) -> np.ndarray:
    """Index after the last word of each chunk."""
    h = gear(np.fromiter(map(crc32, words), np.uint64, len(words)))
    cut = np.ones(len(h), bool)
    cut[:reach] = cut[len(h) - reach:] = False
    for step in range(1, reach + 1):  # of equal hashes no one is the smallest
        cut[step:] &= h[step:] < h[:-step]
        cut[:-step] &= h[:-step] < h[step:]
    return np.append(np.flatnonzero(cut) + 1, len(words))


def windows(ends: np.ndarray, least: int) -> np.ndarray:
    """Where windows of ``least`` words begin that find what whole chunks may miss.

    Of a passage of at least 2 * ``least`` + 3 words, less than ``least`` lie
    in whole chunks only if the chunks across its two rims have ``least`` - 3
    words together.  Then a window on one side of its first cut lies inside it.
    """
    sizes, cuts = np.diff(ends, prepend=0), ends[:-1]
    longest = np.zeros(len(cuts), np.int64)  # of the chunks that begin fewer than least words after the cut
    for step in range(min(len(cuts), least // (REACH + 1) + 1)):
        n = len(cuts) - step
        near = cuts[step:] - cuts[:n] < least
        longest[:n] = np.maximum(longest[:n], np.where(near, sizes[step + 1:], 0))
    before = sizes[:-1]
    right = cuts[(before + longest >= least - 3) & (cuts + least <= ends[-1])]
    left = cuts[(before >= least - 5) & (cuts >= least)] - least
    return np.union1d(left, right)


def unbroken(words: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
    """(start, size, seed of the digest) of the parts of a chunk too long for a smallest hash to be in reach.

    A part ends at any hash that no neighbour undercuts.  Equal parts are told
    apart by their number, so that a run of one word does not repeat itself but
    matches a run elsewhere as far as both go.  Of equal windows the first counts.
    """
    h = gear(np.fromiter(map(crc32, words), np.uint64, len(words)))
    low = np.flatnonzero((h[1:-1] <= h[:-2]) & (h[1:-1] <= h[2:])) + 2
    borders = [0, *low.tolist(), len(words)]
    seen: dict[tuple, int] = {}
    for a, b in zip(borders, borders[1:]):
        part = tuple(words[a:b])
        seen[part] = seen.get(part, 0) + 1
        yield a, b - a, seen[part] + 2
    met = set()
    for a in borders[1:-1]:
        window = tuple(words[a:a + least])
        if len(window) == least and window not in met:
            met.add(window)
            yield a, least, 2


def _pieces(words: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and seed of all that is compared of a text: its chunks, and windows where these may not do."""
    ends = chunk_ends(words)
    first, extra = np.concatenate([[0], ends[:-1]]), windows(ends, least)
    sizes = ends - first
    whole = sizes < 2 * least - 4
    starts = np.concatenate([first[whole], extra])
    seeds = np.repeat([0, 1], [whole.sum(), len(extra)])
    sizes = np.concatenate([sizes[whole], np.full(len(extra), least)])
    for a, b in zip(first[~whole].tolist(), ends[~whole].tolist()):
        more = np.array(list(unbroken(words[a:b], least)), np.int64)
        starts, sizes, seeds = (np.concatenate(p) for p in ((starts, more[:, 0] + a), (sizes, more[:, 1]), (seeds, more[:, 2])))
    return starts, sizes, seeds


def _chunks(least: int):
    """(row, id, digest, start, size in words) of every chunk and window."""
    digest = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, starts, sizes = [], [], [], []
            for row, text in enumerate(batch.column(2).cast(pa.large_binary()).to_pylist()):
                words = (text or b"").split()
                if not words:
                    continue
                first, size, seeds = _pieces(words, least)
                joined = b" ".join(words)
                at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
                digests += [digest(joined[a:b], seed) for a, b, seed in zip(
                    at[first].tolist(), (at[first + size] - 1).tolist(), seeds.tolist())]
                rows.append(np.full(len(first), row))
                starts.append(first)
                sizes.append(size)
            if rows:
                index = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(index), batch.column(1).take(index), pa.array(np.array(digests, np.uint64).view(np.int64)),
                    pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(sizes).astype(np.int32))],
                    ["row", "id", "digest", "start", "size"])
    return run


def _between(ranges: Column, size: Column) -> Column:
    """What sorted ranges leave free of the numbers from 0 to ``size``."""
    def step(at: Column, x: Column) -> tuple[Column, Column]:
        return F.greatest(at, x["end"]), F.when(x["start"] > at, F.struct(at.alias("start"), x["start"].alias("end")))
    return gathered(F.concat(ranges, F.array(F.struct(size.alias("start"), size.alias("end")))), "struct<start:int,end:int>", step)


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", least: int = 24) -> DataFrame:
    """Passages that occur more than once in the corpus, at every place where they do.

    One row per place: ``id``, ``start`` and ``words`` (counted in
    blank-separated words), ``copies`` (how often the most frequent chunk of
    the passage occurs) and ``first``, false for what occurred earlier.  A
    passage that is new in part has a row for each part, so a cleaner that drops
    all that is not ``first`` keeps every text once.  Earlier means a smaller
    id, then a smaller start; NULL ids come before others.

    Chunks at the rim of a passage differ from copy to copy, so what is found
    of a passage is mostly up to about ten words shorter on either side than what
    is shared; ``least`` is the number of words that must be found, which they
    are of every passage of at least 2 * ``least`` + 3 words.  Blanks are
    ignored.  NULL, empty and blank texts and an empty table have no passages;
    repeated rows and rows with NULL ids take part like any other.
    """
    spark = docs.sparkSession
    stored = run_folder(spark, "chunks")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    # Ids are stored with the row numbers: a second reading of the documents may number them differently.
    texts.mapInArrow(_chunks(least), f"row bigint, id {kind}, digest bigint, start int, size int").write.option(
        "compression", "zstd").parquet(stored)
    chunks = spark.read.parquet(stored)
    places = F.struct("id", "row", "start")
    repeated = chunks.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min(places).alias("earliest")).where("copies > 1")
    found = chunks.join(repeated, "digest").select(
        "row", "start", "size", "copies", F.col("earliest").eqNullSafe(places).alias("first"))
    order = Window.partitionBy("row").orderBy("start", "size")
    end = F.col("start") + F.col("size")
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = found.withColumn("gap", F.coalesce(F.col("start") > reached, F.lit(True)))
    old = F.collect_list(F.when(~F.col("first"), F.struct("start", end.alias("end"))))
    passages = (joined.withColumn("run", F.sum(F.col("gap").cast("int")).over(order)).groupBy("row", "run")
                .agg(F.min("start").alias("from"), (F.max(end) - F.min("start")).alias("size"), F.max("copies").alias("copies"), old.alias("old"))
                .where(F.col("size") >= least))
    inside = F.transform(F.array_sort("old"), lambda x: F.struct((x["start"] - F.col("from")).alias("start"), (x["end"] - F.col("from")).alias("end")))
    split = passages.withColumn("new", _between(inside, F.col("size"))).withColumn("old", _between(F.col("new"), F.col("size")))
    parts = split.select("row", "from", "copies", F.explode(F.concat(*[F.transform(c, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.lit(c == "new").alias("first"))) for c in ("new", "old")])).alias("part"))
    return parts.join(chunks.where("start = 0").select("row", "id").dropDuplicates(["row"]), "row").select(
        F.col("id").alias(id), (F.col("from") + F.col("part.start")).alias("start"),
        (F.col("part.end") - F.col("part.start")).cast("bigint").alias("words"), "copies", "part.first")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that documents repeat from one another, wherever it stands."""
    return repeated_passages(read_table(spark, folder, "documents"))
