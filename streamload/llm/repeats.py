"""Periodic passages: stretches of a text that repeat themselves, with any period.

A loop in generated or badly extracted text may repeat every word or every ten
thousand.  Documents are cut into overlapping tiles, a set of them for every
octave of periods, whose length grows with the periods sought; each tile is
solved by itself.  Between two boundaries a period of that octave apart, the
Z-functions of the words after and before a boundary tell how far every period
holds around it.  What a border of tiles cut in two is stitched by document
and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamload.llm.frames import BLANKS, distinct_words, whole_text

# A passage counts from so many words on, if it holds its period twice.
LEAST = 12
# Periods below this are found by comparing neighbours directly.
SHORT = 16
# The first tiles cover all periods below SMALL; each later octave has tiles of its own.
SMALL = 1 << 12
# Words solved together.
CHUNK = 1 << 22
_MIX = np.uint64(0x9E3779B97F4A7C15)
_RUN = "struct<start:int,period:int,length:int>"


def _scales(n: int) -> Iterator[tuple[int, int, int, int]]:
    """Lowest and highest period, core and overlap of the tiles that a text of ``n`` words needs."""
    low, high = 1, SMALL
    while 2 * low <= n:
        yield low, high, 4 * high, 2 * high
        low, high = high, 2 * high


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words as numbers, cut into tiles: (text, low, high, start, words)."""
    for batch in batches:
        first = 0
        for words, codes, borders in distinct_words(batch.column(1)):
            filled = np.array([len(w) > 0 for w in words], bool)[codes]
            codes, borders = codes[filled].astype(np.int32), np.concatenate([[0], np.cumsum(filled)])[borders]
            rows, spans = [], []
            for i in np.flatnonzero(np.diff(borders) >= LEAST).tolist():
                lo, hi = int(borders[i]), int(borders[i + 1])
                for low, high, core, overlap in _scales(hi - lo):
                    for start in range(0, max(hi - lo - overlap, 1), core):
                        rows.append((first + i, low, high, start))
                        spans.append(codes[lo + start:min(lo + start + core + overlap, hi)])
            if rows:
                text, low, high, start = map(np.array, zip(*rows))
                ends = np.cumsum([0] + [len(s) for s in spans])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text)), *[pa.array(x, pa.int32()) for x in (low, high, start)],
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(spans)))],
                    ["text", "low", "high", "start", "words"])
            first += len(borders) - 1


def z_function(words: np.ndarray) -> np.ndarray:
    """For every position but the first, how many words from there on equal the first words."""
    w, n, out = words.tolist(), len(words), [0] * len(words)
    left = right = 0
    for i in np.flatnonzero(words[1:] == words[:1]).tolist():  # elsewhere nothing matches
        i += 1
        size = min(right - i, out[i - left]) if i < right else 0
        if i + size >= right:
            while i + size < n and w[i + size] == w[size]:
                size += 1
            left, right = i, i + size
        out[i] = size
    return np.array(out, np.int64)


def _powers(z: np.ndarray, upto: int) -> np.ndarray:
    """Which of the first words, by their number, are a shorter word sequence repeated."""
    power = np.zeros(upto, bool)
    for root in (np.flatnonzero(z[1:upto] >= np.arange(1, upto)[:len(z) - 1]) + 1).tolist():
        if not power[root]:
            power[2 * root:z[root] + root + 1:root] = True
    return power


def _around(words: np.ndarray, at: int, octave: int) -> np.ndarray:
    """Periods from ``octave`` to twice that which hold around ``at``: rows of (period, from, to).

    A period q holds at i if words i and i+q are equal.  Ranges are followed for
    ``octave`` words either way, as the next boundary goes on from there.
    """
    after = words[at:at + 3 * octave]
    before = words[max(at - octave, 0):at]
    forward = z_function(after)
    near = after[:2 * octave]
    backward = z_function(np.concatenate([before[::-1], [-1], near[::-1]]))
    periods = np.arange(octave, min(2 * octave, len(near)))
    right = np.minimum(forward[periods], octave)
    left = backward[len(before) + 1 + len(near) - periods]
    use = ((left + right >= periods) | (left == octave) | (right == octave)) & ~_powers(forward, 2 * octave)[periods]
    return np.stack([periods[use], at - left[use], at + right[use]], 1)


def _joined(found: np.ndarray) -> np.ndarray:
    """Ranges (period, from, to) that overlap or touch made one, and those too short for their period left out."""
    found = found[np.lexsort([found[:, 1], found[:, 0]])]
    width = int(found[:, 2].max(initial=0)) + 1
    reached = np.maximum.accumulate(found[:, 0] * width + found[:, 2])
    opens = np.flatnonzero(np.concatenate([[True], (found[:, 0] * width + found[:, 1])[1:] > reached[:-1]])[:len(found)])
    merged = np.stack([found[opens, 0], found[opens, 1], np.maximum.reduceat(found[:, 2], opens)], 1) if len(found) else found
    return merged[merged[:, 2] - merged[:, 1] >= np.maximum(merged[:, 0], LEAST - merged[:, 0])]


def periodic(words: np.ndarray, high: int, low: int = 1) -> np.ndarray:
    """Where periods from ``low`` to below ``high`` hold long enough, smallest periods only: rows of (period, from, to)."""
    n, found, seen = len(words), [np.empty((0, 3), np.int64)], np.empty(0, np.int64)
    for period in range(low, min(SHORT, high, n)):
        same = np.flatnonzero(np.diff(np.concatenate([[False], words[period:] == words[:-period], [False]]))).reshape(-1, 2)
        same = same[same[:, 1] - same[:, 0] >= max(period, LEAST - period)]
        key = same[:, 0] * (n + 1) + same[:, 1] + period  # the same stretch with a smaller period
        new = ~np.isin(key, seen)
        seen = np.concatenate([seen, key[new]])
        found.append(np.column_stack([np.full(new.sum(), period), same[new]]))
    # Around a boundary within a range of 16 or more, 8 words on one side repeat after the period.
    grams = np.zeros(n + 8, np.uint64)
    padded = np.concatenate([words, -2 - np.arange(16)]).astype(np.uint64)
    for i in range(8):
        grams = (grams ^ padded[i:i + n + 8]) * _MIX
        grams ^= grams >> np.uint64(29)
    octave = max(low, SHORT)
    while octave < high and octave < n:
        blocks = -(-n // octave)
        hot = np.zeros(blocks, bool)
        for shift in (0, 8):
            row = np.zeros(blocks * octave, np.uint64)
            row[shift:n] = grams[:n - shift]
            row = row.reshape(blocks, octave)
            hot[:-1] |= (row[1:] == row[:-1, :1]).any(1)
        found += [_around(words, int(block) * octave, octave) for block in np.flatnonzero(hot)]
        octave *= 2
    return _joined(np.concatenate(found))


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The periodic ranges of every tile, as (text, period, start, end) with positions in the document."""
    for batch in batches:
        high = batch.column(2).to_numpy()
        sizes = pc.list_value_length(batch.column(4)).to_numpy()
        words = batch.column(4).flatten().to_numpy()
        ends = np.cumsum(sizes)
        # Tiles of one octave are solved side by side; numbered words keep them apart.
        group = high.astype(np.int64) << 32 | ends // CHUNK
        for key in np.unique(group):
            rows = np.flatnonzero(group == key)
            borders = np.concatenate([[0], np.cumsum(sizes[rows])])
            joined = np.concatenate([words[ends[r] - sizes[r]:ends[r]] for r in rows]).astype(np.int64)
            joined += np.repeat(np.arange(len(rows)) << 32, sizes[rows])
            found = periodic(joined, int(high[rows[0]]), int(batch.column(1)[int(rows[0])].as_py()))
            if len(found):
                tile = np.searchsorted(borders, found[:, 1], "right") - 1
                moved = batch.column(3).to_numpy()[rows[tile]] - borders[tile]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows[tile])),
                    *[pa.array(x.astype(np.int32)) for x in (found[:, 0], found[:, 1] + moved, found[:, 2] + moved)]],
                    ["text", "period", "start", "end"])


def stitched(parts: DataFrame) -> DataFrame:
    """Join the ranges of a text and period that overlap, and list each text's runs by start and period."""
    order = Window.partitionBy("text", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reached.isNull() | (F.col("start") > reached)).cast("int")
    numbered = parts.distinct().withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
    runs = numbered.groupBy("text", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    run = F.struct("start", "period", (F.col("end") - F.col("start") + F.col("period")).alias("length")).cast(_RUN)
    return runs.groupBy("text").agg(F.array_sort(F.collect_list(run)).alias("runs"))


@F.arrow_udf(T.StringType())
def _kept_words(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    """The texts without the words from each begin to its end."""
    out = []
    for text, begin, end in zip(texts.cast(pa.binary()).to_pylist(), begins, ends):
        if text is None:
            out.append(None)
            continue
        words = text.split()
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, begin.values.to_numpy(), 1)
        np.add.at(depth, end.values.to_numpy(), -1)
        out.append(b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]).decode())
    return pa.array(out, pa.string())


def find_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", tasks: int | None = None) -> DataFrame:
    """Every document's periodic passages: ``id``, ``runs`` and ``collapsed``, per input row.

    Words are parted by blanks and numbered from 0.  A run (start, period,
    length) is a stretch of at least 12 words in which words a period apart are
    equal, which holds its smallest period twice or more and cannot be made longer.
    ``collapsed`` is the text with each run cut to its first period, words
    joined by one space.  NULL counts as empty, and a text without runs has an
    empty array; repeated rows and NULL ids do not matter.

    Only ranges of words travel, by a digest of id and text, so that copies of
    one text are spread like others.  For corpora of very long texts, ``tasks``
    deals the tiles out over so many tasks first.
    """
    body = docs.select(F.col(id).alias("id"), whole_text(text).alias("text"))
    digest = F.unhex(F.md5(F.concat_ws(" ", F.col("id").cast("string"), "text").cast("binary")))
    tiles = body.select(digest.alias("key"), "text").mapInArrow(_tiles, "text binary, low int, high int, start int, words array<int>")
    if tasks:
        tiles = tiles.repartition(tasks, "text", "high", "start")
    runs = stitched(tiles.mapInArrow(_solved, "text binary, period int, start int, end int")).withColumnRenamed("text", "key")
    found = body.withColumn("key", digest).join(runs, "key", "left")
    again = F.transform("runs", lambda r: r["start"] + r["period"])
    end = F.transform("runs", lambda r: r["start"] + r["length"])
    cut = _kept_words(F.when(F.col("runs").isNotNull(), F.col("text")), again, end)
    spaced = F.regexp_replace(F.btrim("text", F.lit(" \t\n\v\f\r")), BLANKS, " ")
    return found.select(F.col("id").alias(id), F.coalesce("runs", F.array().cast(f"array<{_RUN}>")).alias("runs"),
                        F.coalesce(cut, spaced).alias("collapsed"))


def repetition_report(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How repetitive each document is: its runs, the longest of them, and digests of all runs and of the collapsed text."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")

    def digest(value: str | Column) -> Column:
        return F.sha2(F.col(value) if isinstance(value, str) else value, 256)
    found = find_runs(docs, id, text).withColumn("longest", F.when(F.size("runs") > 0, longest))
    size, period = (-F.col("longest.size")).cast("long"), F.col("longest.period").cast("long")
    return found.select(
        F.col(id), F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").cast("long").alias("start"), size.alias("length"),
        period.alias("period"), F.floor(F.lit(1000) * size / period).alias("exponent_milli"),
        digest(listed).alias("runs_sha256"), digest("collapsed").alias("collapsed_sha256"))
