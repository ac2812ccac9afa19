"""Language identification as inference of a mixture of languages.

Every word of a document is taken to come from one language, whose letter
trigrams give the word its likelihood.  Expectation-maximisation finds the
proportions in which the languages explain the document best, and a penalty
on every further language decides how many of them it really holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamload.sources.tables import read_table

# Trigrams of bytes are counted in this many hashed buckets.
BUCKETS = 1 << 16
# Texts are processed in pieces of about this many bytes, to bound memory.
PIECE = 1 << 21
UNDETERMINED = "und"

# Bytes that separate words: everything in ASCII that is not a letter.
_LETTER = np.array([(65 <= b <= 90) or (97 <= b <= 122) or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)


def _trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of lower-cased words framed by blanks, one per letter byte, and where each word starts."""
    letter = np.concatenate([[False], _LETTER[data], [False]])
    code = np.where(letter, np.concatenate([[0], _LOWER[data], [0]]), 32).astype(np.uint32)
    grams = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA6B) + code[2:] * np.uint32(0xC2B2AE35)
    inside = letter[1:-1]
    starts = np.flatnonzero(inside & ~letter[:-2])
    return (grams >> np.uint32(16))[inside], np.cumsum(inside)[starts] - 1


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of one task's training rows (lang, text)."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            grams, _ = _trigrams(_bytes(text))
            counts[lang] = counts.get(lang, 0) + np.bincount(grams, minlength=BUCKETS)
    for lang, of in counts.items():
        seen = np.flatnonzero(of)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen.astype(np.int32)),
                                          pa.array(of[seen].astype(np.int64))], ["lang", "gram", "n"])


class LanguageModel:
    """Trigram log-likelihoods of the learned languages; ``languages`` are in alphabetical order."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.5
        self.log = np.ascontiguousarray(np.log(smoothed / smoothed.sum(axis=0)).T.astype(np.float32))

    def words(self, data: np.ndarray) -> np.ndarray:
        """Likelihood of each word (column) under each language (row), relative to the word's best."""
        grams, starts = _trigrams(data)
        if not len(starts):
            return np.empty((len(self.languages), 0), np.float32)
        log = np.stack([np.add.reduceat(own[grams], starts) for own in self.log])
        return np.exp(np.maximum(log - log.max(axis=0), np.float32(-20)))


def train(labelled: DataFrame, documents_per_language: int = 5000) -> LanguageModel:
    """Learn from rows (id, lang, text) with a language and a text.

    ``documents_per_language`` bounds the sample: about so many rows of each
    language are read, picked by a hash of their id; whole texts are counted.
    """
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("rows") < documents_per_language)
    rows = (sample.select("lang", "text").mapInArrow(_count, "lang string, gram int, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list(F.struct("gram", "n")).alias("grams")).orderBy("lang").collect())
    counts = np.zeros((BUCKETS, len(rows)))
    for i, row in enumerate(rows):
        grams = np.array(row.grams, np.int64).reshape(-1, 2)
        counts[grams[:, 0], i] = grams[:, 1]
    return LanguageModel([r.lang for r in rows], counts)


def _fit(likely: np.ndarray, starts: np.ndarray, sizes: np.ndarray, weights: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Mixture weights per document after so many rounds, and the log-likelihood they reach.

    Arrays hold one row per language; languages of weight zero keep it.
    """
    for _ in range(rounds):
        joint = likely * np.repeat(weights, sizes, axis=1)
        joint /= joint.sum(axis=0) + np.float32(1e-30)
        weights = np.add.reduceat(joint, starts, axis=1) / sizes.astype(np.float32)
    total = (likely * np.repeat(weights, sizes, axis=1)).sum(axis=0)
    return weights, np.add.reduceat(np.log(total + np.float32(1e-30)), starts, dtype=np.float64)


def mixtures(likely: np.ndarray, starts: np.ndarray, rounds: int = 8, penalty: float = 3.0) -> np.ndarray:
    """Proportions of the languages in each document, zero for those outside its selected set.

    ``likely`` has a row per language and a column per word; ``starts`` says
    where each document's words begin.  From all languages, the weakest is
    taken out again and again; of the sets met, the one with the highest
    log-likelihood less ``penalty * log(words)`` per language wins.
    """
    sizes = np.diff(starts, append=likely.shape[1])
    active = np.ones((len(likely), len(starts)), np.float32)
    best, chosen = np.full(len(starts), -np.inf), active
    for count in range(len(likely), 0, -1):
        weights, reached = _fit(likely, starts, sizes, active / active.sum(axis=0), rounds if count > 1 else 0)
        value = reached - penalty * count * np.log(sizes + 1.0)
        better = value >= best
        best, chosen = np.where(better, value, best), np.where(better, weights, chosen)
        weakest = np.where(active > 0, weights, np.inf).argmin(axis=0)
        active[weakest, np.arange(len(starts))] = 0
    return chosen.T


def identify(model: LanguageModel):
    """A column function: text to struct(lang, score, languages, shares)."""
    def of_texts(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        held, starts, index, n, size = [], [], [], 0, 0

        def flush():
            yield from zip(index, mixtures(np.concatenate(held, axis=1), np.array(starts)))
        for i, text in enumerate(texts):
            words = model.words(_bytes(text))
            if not words.shape[1] or not any(c.isalpha() for c in text):
                continue
            held.append(words)
            starts.append(n)
            index.append(i)
            n += words.shape[1]
            size += len(text)
            if size > PIECE:
                yield from flush()
                held, starts, index, n, size = [], [], [], 0, 0
        if held:
            yield from flush()

    @F.arrow_udf("lang string, score double, languages array<string>, shares array<double>")
    def guess(texts: pa.Array) -> pa.Array:
        out = [{"lang": UNDETERMINED, "score": 0.0, "languages": [], "shares": []} for _ in range(len(texts))]
        if model.languages:
            for i, shares in of_texts(texts.to_pylist()):
                order = np.lexsort((np.arange(len(shares)), -shares))
                order = order[shares[order] > 0]
                out[i] = {"lang": model.languages[order[0]], "score": min(1.0, float(shares[order[0]])),
                          "languages": [model.languages[j] for j in order], "shares": shares[order].tolist()}
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()),
                                        ("languages", pa.list_(pa.string())), ("shares", pa.list_(pa.float64()))]))
    return guess


def held_out(id: str) -> Column:
    """A third of the documents, by their id: never learned from."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 3 == 1


def identified(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", into: str = "language") -> DataFrame:
    """``docs`` with a struct ``into`` (lang, score, languages, shares), learned from its own labelled rows.

    Rows with a NULL text, id or language and held-out rows are not learned
    from.  ``lang`` is ``und`` with score 0 for a NULL text, one without any
    letter, or when there is nothing to learn from.  Ties go to the language
    first in the alphabet.  Existing columns keep their names and values,
    except one named ``into``, which is replaced.
    """
    labelled = docs.select(F.col(id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("id").isNotNull() & ~held_out("id"))
    return docs.withColumn(into, identify(train(labelled))(F.col(text)))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, with the languages found in it and their shares."""
    docs = identified(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return docs.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(True)).alias("held_out"),
                       F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
                       F.col("language.languages").alias("languages"), F.col("language.shares").alias("shares"))
