"""Packing of tokenised documents into training sequences along a space-filling curve.

Documents that read alike should share a sequence.  Each document becomes a
hashed word-piece vector, projected to a few dimensions; its place on a
Hilbert curve through that space orders the corpus, and sequences are cut one
after another from the stream of tokens in that order, so nothing is padded.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import partial
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamload.llm.frames import distinct_words, materialize
from streamload.sources.tables import read_table
from streamload.workspace import run_folder

# The hashed vector's length, the dimensions it is projected to, and bits of the curve per dimension.
VECTOR, DIMENSIONS, CURVE_BITS = 4096, 4, 10
# Words whose ids a task remembers before it starts afresh.
REMEMBERED = 1 << 20
# Byte-level vocabularies write each byte as a letter: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordIds(dict):
    """Token ids of blank-separated words as packed bytes, remembered from word to word.

    For lower-casing tokenizers that never join what blanks part, so that a
    text's ids are its words' ids in a row.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        super().__init__()
        self.tokenizer, self.dtype = tokenizer, dtype
        self.pack = partial(array, "H" if dtype == "<u2" else "I")
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if word.isalpha() and word.islower():
            ids = self.pack([t.id for t in self.tokenize(text)]).tobytes()
        elif len(text) > 1 and text[-1] in ".," and text[-2].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]  # a stop or comma after a letter is a token of its own
        elif text.isalpha() and "Σ" not in text and is_normalized("NFC", text):  # that capital has two small forms
            small = text.lower()
            if small != text:
                ids = self[small.encode()]
            else:
                ids = self.pack([t.id for t in self.tokenize(word.decode("latin-1").translate(_BYTE_LETTERS))]).tobytes()
        else:
            ids = self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for words, codes, borders in distinct_words(texts):
            packed = [self[w] for w in words]
            ids = np.frombuffer(b"".join(packed), self.dtype)
            lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // np.dtype(self.dtype).itemsize
            firsts, n = np.cumsum(lengths) - lengths, lengths[codes]
            ends = np.concatenate([[0], np.cumsum(n)])
            stream = ids[np.repeat(firsts[codes] - ends[:-1], n) + np.arange(ends[-1])]
            yield from np.split(stream, ends[borders[1:-1]])


def _encode(vocabulary: str, end_id: int, dtype: str):
    """A column function: text to struct(ids, tokens, vector)."""
    state: dict[str, WordIds] = {}

    @F.arrow_udf("ids binary, tokens int, vector array<float>")
    def encode(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if not state:
            state["words"] = WordIds(Tokenizer.from_str(vocabulary), dtype)
        end = np.array([end_id], dtype)
        project = np.random.default_rng(7).standard_normal((VECTOR, DIMENSIONS), np.float32)
        arrays = [np.concatenate([ids, end]) for ids in state["words"].texts(texts)]
        # The product of the hashed vector and the projection, without writing out the vector's many zeros.
        vectors = [project[a * np.uint32(0x9E3779B1) >> np.uint32(20)].mean(axis=0) for a in arrays]
        return pa.StructArray.from_arrays([
            pa.array([a.tobytes() for a in arrays], pa.binary()), pa.array([len(a) for a in arrays], pa.int32()),
            pa.array([v.tolist() for v in vectors], pa.list_(pa.float32()))], ["ids", "tokens", "vector"])
    return encode


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points (a row each, whole coordinates of so many bits)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations of each level
        low = q - 1
        for i in range(n):
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & q, low, swap)
            x[i] ^= swap if i else 0
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def _places(means: list[float], spreads: list[float]):
    """A column function: vector to its place on the curve, each dimension spread evenly over the curve's cells."""
    @F.arrow_udf("bigint")
    def place(vectors: pa.Array) -> pa.Array:
        x = (np.array(vectors.to_pylist(), np.float64).reshape(-1, DIMENSIONS) - means) / spreads
        even = 1 / (1 + np.exp(-1.702 * x))  # close to the normal distribution function
        return pa.array(hilbert(np.minimum(even * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS))
    return place


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens before each row within its task, in the order the rows arrive."""
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        tokens = batch.column(1).to_numpy().astype(np.int64)
        before = total + np.cumsum(tokens) - tokens
        total += int(tokens.sum())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(tokens), part, np.int32)), batch.column(1),
                                          pa.array(before)], ["row", "part", "tokens", "before"])


def borders(total: int, length: int) -> list[int]:
    """Where the sequences after the last full one begin: the rest is cut at powers of two, which need no padding."""
    at, out = total // length * length, []
    for size in (1 << b for b in range(length.bit_length() - 1, -1, -1)):
        while total - at >= size:
            out.append(at)
            at += size
    return [*out, total]


def _cut(total: int, length: int, dtype: str):
    """Split each document's ids at the borders of the sequences its tokens fall into."""
    tail = np.array(borders(total, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (ids, at) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                ids = np.frombuffer(ids, dtype).astype("<u4")
                done = 0
                while done < len(ids):
                    if at + done < tail[0]:
                        sequence, offset = divmod(at + done, length)
                        room = length - offset
                    else:
                        k = int(np.searchsorted(tail, at + done, "right")) - 1
                        sequence, offset = int(tail[0]) // length + k, at + done - int(tail[k])
                        room = int(tail[k + 1]) - at - done
                    piece = ids[done:done + room]
                    rows.append((i, done, len(piece), piece.tobytes(), len(ids), sequence, offset))
                    done += len(piece)
            index, *columns = zip(*rows) if rows else [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(index, pa.int64())),
                 *[pa.array(c, pa.binary() if k == 2 else pa.int64()) for k, c in enumerate(columns)]],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", length: int = 4096,
         end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens (a power of two).

    One row per piece of a document: ``id``, ``start`` (tokens of the document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Every
    document ends with ``end_id``, so a NULL or empty text is one token long.
    All sequences are full; what is left at the end is cut at powers of two.
    Rows with NULL or repeated ids are packed like any other; an empty table
    gives no rows.

    ``vocabulary`` is the JSON text of a tokenizer that never joins what
    blanks part.  Texts are encoded once; the ids are stored in the session's
    checkpoint folder while the order is found from a few numbers a document.
    """
    spark = docs.sparkSession
    wide = Tokenizer.from_str(vocabulary).get_vocab_size() > 1 << 16 or end_id >= 1 << 16
    dtype = "<u4" if wide else "<u2"
    stored = run_folder(spark, "packing")
    encoded = docs.select(F.col(id).alias("id"), _encode(vocabulary, end_id, dtype)(F.col(text)).alias("e"))
    (encoded.select("id", F.monotonically_increasing_id().alias("row"), "e.*")
     .write.option("compression", "zstd").parquet(stored))
    rows = spark.read.parquet(stored)

    axes = [F.element_at("vector", i + 1) for i in range(DIMENSIONS)]
    found = rows.agg(*[F.avg(a) for a in axes], *[F.stddev_pop(a) for a in axes]).first()
    if found[0] is None:
        return _pieces(rows.select("id", "ids", F.lit(0).cast("bigint").alias("at")), 0, length, dtype, id)
    place = _places(list(found[:DIMENSIONS]), [s or 1.0 for s in found[DIMENSIONS:]])
    ordered = (rows.select("row", "tokens", place("vector").alias("place")).repartitionByRange("place", "row")
               .sortWithinPartitions("place", "row").select("row", "tokens"))
    running = materialize(ordered.mapInArrow(_running, "row bigint, part int, tokens int, before bigint"))
    # One row per task of the ordering.
    parts = running.groupBy("part").agg(F.sum("tokens").alias("n"))
    bases = parts.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    total = parts.agg(F.sum("n")).first()[0]
    placed = running.join(F.broadcast(bases), "part").select("row", (F.col("base") + F.col("before")).alias("at"))
    return _pieces(rows.select("row", "id", "ids").join(placed, "row").select("id", "ids", "at"), total, length, dtype, id)


def _pieces(placed: DataFrame, total: int, length: int, dtype: str, id: str) -> DataFrame:
    kind = placed.schema["id"].dataType.simpleString()
    return placed.mapInArrow(_cut(total, length, dtype), f"id {kind}, start bigint, length bigint, ids binary, "
                             "doc_tokens bigint, sequence_id bigint, offset bigint").withColumnRenamed("id", id)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its token ids."""
    pieces = pack(read_table(spark, folder, "documents"), read_vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
