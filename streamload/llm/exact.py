"""Exact duplicates by an exchange of compressed fingerprints.

Most documents of a corpus are unique, so their texts need not travel to be
compared.  Each task sends sorted 48-bit fingerprints, Golomb-Rice coded, to
the owners of the fingerprint ranges; owners answer with bitmaps that mark
where fingerprints met more than once; only documents under a marked bit are
suspects, and only their texts are shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamload.llm.frames import BLANKS, whole_text
from streamload.sources.tables import read_table

PRINT_BITS = 48
# Bits of the duplicate bitmap held by one row of the answer.
BLOCK_BITS = 15
# Fingerprints that a task gathers before it codes and sends them.
RUN = 1 << 20


def single_spaced(text: str) -> Column:
    """The text with every run of blanks as one space; NULL counts as empty."""
    return F.regexp_replace(whole_text(text), BLANKS, " ")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted, distinct, non-negative integers as gaps: ``k``, the quotients in unary, the ``k`` low bits of each."""
    gaps = np.diff(values, prepend=0)
    k = max(0, int(np.log2(max(1.0, 0.69 * gaps.mean()))))
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    low = (gaps[:, None] >> np.arange(k)) & 1
    return k, np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(n: int, k: int, unary: bytes, low: bytes) -> np.ndarray:
    """The ``n`` integers that ``golomb_encode`` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1) << k
    if k:
        bits = np.unpackbits(np.frombuffer(low, np.uint8), count=n * k).reshape(n, k)
        gaps += bits.astype(np.int64) @ (np.int64(1) << np.arange(k))
    return np.cumsum(gaps)


def _send(owner_bits: int):
    """Code each run of fingerprints for its owners; a fingerprint repeated within the run is sent once, marked."""
    def code(prints: np.ndarray) -> pa.RecordBatch:
        distinct, counts = np.unique(prints, return_counts=True)
        owners, first = np.unique(distinct >> (PRINT_BITS - owner_bits), return_index=True)
        rows = []
        for owner, lo, hi in zip(owners, first, [*first[1:], len(distinct)]):
            k, unary, low = golomb_encode(distinct[lo:hi] & ((1 << (PRINT_BITS - owner_bits)) - 1))
            rows.append({"owner": int(owner), "n": int(hi - lo), "k": k, "unary": unary, "low": low,
                         "repeated": np.packbits(counts[lo:hi] > 1).tobytes()})
        return pa.RecordBatch.from_pylist(rows, schema=_SENT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            n += len(held[-1])
            if n >= RUN:
                yield code(np.concatenate(held))
                held, n = [], 0
        if n:
            yield code(np.concatenate(held))
    return run


_SENT = pa.schema([("owner", pa.int32()), ("n", pa.int32()), ("k", pa.int32()), ("unary", pa.binary()),
                   ("low", pa.binary()), ("repeated", pa.binary())])


def _answer(owner_bits: int, filter_bits: int):
    """An owner's bitmap rows: the blocks of its range in which a fingerprint occurs more than once."""
    def run(sent: pd.DataFrame) -> pd.DataFrame:
        prints = np.concatenate([golomb_decode(r.n, r.k, r.unary, r.low) for r in sent.itertuples()])
        repeated = np.concatenate([np.unpackbits(np.frombuffer(r.repeated, np.uint8), count=r.n)
                                   for r in sent.itertuples()])
        distinct, at, counts = np.unique(prints, return_inverse=True, return_counts=True)
        twice = distinct[(counts > 1) | (np.bincount(at, repeated) > 0)]
        base = int(sent.owner.iloc[0]) << (PRINT_BITS - owner_bits)
        slots = np.unique((twice + base) >> (PRINT_BITS - filter_bits))
        blocks, first = np.unique(slots >> BLOCK_BITS, return_index=True)
        words = []
        for part in np.split(slots & ((1 << BLOCK_BITS) - 1), first[1:]) if len(slots) else []:
            bits = np.zeros(1 << BLOCK_BITS, np.uint8)
            bits[part] = 1
            words.append(np.packbits(bits, bitorder="little").view("<i8"))
        return pd.DataFrame({"block": blocks.astype(np.int64), "bits": pd.Series(words, dtype=object)})
    return run


def exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", carry: Sequence[str] = (),
                 filter_bits: int = 26) -> DataFrame:
    """Find documents whose texts are equal once runs of blanks count as one space.

    One row per input row: ``id``, ``keep_id`` (smallest id among the equal
    texts), ``group_size``, ``kept``, ``text_sha256`` (of the normalised text),
    and a struct ``row`` with the columns named in ``carry``.

    NULL text counts as empty.  Rows that repeat an id together with its text
    are all kept if that id is; a NULL id never wins against another id, and
    rows that all have NULL ids are kept.  An empty table gives no rows.

    ``filter_bits``: the duplicate bitmap has 2**filter_bits bits whatever the
    size of the corpus (8 MB by default) and is broadcast.  Two fingerprints
    under one bit only cost the shuffle of a text that turns out unique; raise
    it when repeated texts outnumber a tenth of the bits.

    A group of copies is aggregated on every task before the shuffle, and
    copies find their group by a join that Spark splits when skewed, so a text
    that makes up a third of the corpus stays spread out.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owner_bits = min((partitions - 1).bit_length(), filter_bits - BLOCK_BITS)
    row = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(None).cast("struct<none:int>")
    texts = docs.select(F.col(id).alias("id"), single_spaced(text).alias("norm"), row.alias("row"))
    fingerprint = F.shiftrightunsigned(F.xxhash64("norm"), 64 - PRINT_BITS)

    sent = texts.select(fingerprint.alias("print")).mapInArrow(
        _send(owner_bits), "owner int, n int, k int, unary binary, low binary, repeated binary")
    marked = sent.groupBy("owner").applyInPandas(_answer(owner_bits, filter_bits), "block bigint, bits array<bigint>")

    slot = F.shiftright(fingerprint, PRINT_BITS - filter_bits)
    within = slot.bitwiseAND((1 << BLOCK_BITS) - 1)
    bit = F.getbit(F.element_at("bits", (F.shiftright(within, 6) + 1).cast("int")), within.bitwiseAND(63).cast("int"))
    flagged = (texts.withColumn("slot", F.shiftright(slot, BLOCK_BITS))
               .join(F.broadcast(marked), F.col("slot") == F.col("block"), "left")
               .select("id", "norm", "row", F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"),
                       (F.coalesce(bit, F.lit(0)) == 1).alias("suspect")))

    alone = flagged.where("NOT suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256", "row")
    suspects = flagged.where("suspect")
    groups = suspects.groupBy("text_sha256", "norm").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).drop("norm")
    met = suspects.drop("norm").join(groups, "text_sha256").select(*alone.columns)
    return alone.union(met).select(
        F.col("id").alias(id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", "row")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and the digest of its text."""
    return exact_copies(read_table(spark, folder, "documents")).drop("row")
