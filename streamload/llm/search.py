"""Ranked search of a corpus for stated queries, exact to the last digit.

Every task searches its own documents term by term.  An item's rarest term
comes first and opens an accumulator for each document that holds it.  Once
the terms still to come could not lift a new document to the k-th best partial
score, no accumulators are opened any more: common words, which nearly every
document holds, only update those that may still win.  Spark then merges the
best of all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamload.llm.frames import distinct_words
from streamload.sources.tables import read_table

# Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are put in lower case.
_FOLDED = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
# Characters of queries that are looked up in one pass over the documents.
BLOCK = 1 << 22
# Rows of the statistics that are not about a term.
_DOCUMENTS, _LENGTH = -1, -2


def folded(texts: pa.Array) -> pa.Array:
    """The texts with terms in lower case and everything else as blanks; NULL as the empty text."""
    texts = pc.fill_null(texts, "")
    _, borders, letters = texts.buffers()
    blanked = pa.py_buffer(letters.to_pybytes().translate(_FOLDED)) if letters else None
    return pa.Array.from_buffers(texts.type, len(texts), [None, borders, blanked], offset=texts.offset)


class Queries:
    """A block of queries: their terms, numbered, and how often each query has which."""

    def __init__(self, texts: list[str | None]):
        self.number: dict[bytes, int] = {}
        self.terms = [{self.number.setdefault(t, len(self.number)): n for t, n in Counter(text.split()).items()}
                      for text in folded(pa.array(texts, pa.string())).cast(pa.binary()).to_pylist()]

    def counted(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per stretch of texts: the first one's place, every text's length in terms, and (text, term, occurrences)."""
        first = 0
        for words, codes, borders in distinct_words(folded(texts)):
            known = np.array([self.number.get(w, -1) for w in words], np.int64)
            filled = np.concatenate([[0], np.cumsum(np.array([len(w) > 0 for w in words], np.int64)[codes])])
            at = np.flatnonzero(known[codes] >= 0)
            text = np.searchsorted(borders, at, "right") - 1
            pairs, times = np.unique(text * len(self.number) + known[codes[at]], return_counts=True)
            yield first, np.diff(filled[borders]), *np.divmod(pairs, max(len(self.number), 1)), times
            first += len(borders) - 1


def _statistics(queries: Queries):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(queries.number), np.int64)
        documents = length = 0
        for batch in batches:
            for _, sizes, _, terms, _ in queries.counted(batch.column(0)):
                found += np.bincount(terms, minlength=len(found))
                documents, length = documents + int((sizes > 0).sum()), length + int(sizes.sum())
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[_DOCUMENTS, _LENGTH], held]).astype(np.int64)),
                                          pa.array(np.concatenate([[documents, length], found[held]]).astype(np.int64))], ["term", "n"])
    return run


class Postings:
    """For one stretch of documents: which hold a term, and what each occurrence count is worth."""

    def __init__(self, terms: int, text: np.ndarray, term: np.ndarray, worth: np.ndarray):
        order = np.argsort(term, kind="stable")
        self.text, self.worth = text[order], worth[order]
        self.borders = np.searchsorted(term[order], np.arange(terms + 1))
        self.highest = np.zeros(terms, np.int64)
        np.maximum.at(self.highest, term, worth)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.borders[term], self.borders[term + 1])
        return self.text[part], self.worth[part]


def scores(postings: Postings, terms: np.ndarray, weights: np.ndarray, texts: int, k: int, reached: int) -> np.ndarray:
    """Scores of the texts that may be among the ``k`` best; the others have less than the k-th.

    ``terms`` come rarest first; ``reached`` is a score that ``k`` other texts are known to have.
    """
    rest = np.cumsum((weights * postings.highest[terms])[::-1])[::-1]
    total, alive = np.zeros(texts, np.int64), None
    for term, weight, left in zip(terms, weights, rest):
        if alive is None:
            if texts >= k:
                reached = max(reached, int(np.partition(total, texts - k)[texts - k]))
            if left < reached:
                alive = (total > 0) & (total + left >= reached)
        text, worth = postings.of(term)
        if alive is not None:
            held = alive[text]
            text, worth = text[held], worth[held]
        total[text] += weight * worth
    return total if alive is None else np.where(alive, total, 0)


def _best(queries: Queries, ids: pa.Array, found: dict[int, int], k: int):
    """The ``k`` best documents of a task for each query."""
    documents, length = found[_DOCUMENTS], found[_LENGTH]
    weight = {t: floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for t, n in found.items() if t >= 0}
    plans = []
    for terms in queries.terms:
        order = sorted((t for t in terms if t in weight), key=lambda t: (found[t], t))
        plans.append((np.array(order, np.int64), np.array([weight[t] * terms[t] for t in order], np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(plans)
        for batch in batches:
            names = batch.column(0).to_numpy()
            for first, sizes, text, term, times in queries.counted(batch.column(1)):
                spread = 25 + 75 * sizes * documents // max(length, 1)
                postings = Postings(len(queries.number), text, term, 1_000_000_000 * times // (1000 * times + 8 * spread[text]))
                for i, (terms, weights) in enumerate(plans):
                    points, known = best[i]
                    reached = int(points[-1]) if len(points) == k else 0
                    total = scores(postings, terms, weights, len(sizes), k, reached)
                    at = np.flatnonzero(total >= max(reached, 1))
                    if len(at):
                        points, known = np.concatenate([points, total[at]]), np.concatenate([known, names[first + at]])
                        order = np.lexsort([known, -points])[:k]
                        best[i] = points[order], known[order]
        item = np.repeat(np.arange(len(best)), [len(points) for points, _ in best])
        if len(item):
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(np.concatenate([d for _, d in best])),
                                              pa.array(np.concatenate([p for p, _ in best]))], ["item", "doc", "score"])
    return run


def ranked(docs: DataFrame, items: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest scores for each item: item, ``rank`` from 1, document id and ``score``.

    Scores are BM25 with k1 = 0.8 and b = 0.75 in whole numbers, so that every
    run and every split of the corpus gives the same ones; equal scores are
    ranked by id.  ``id`` is an integer column.  Documents with NULL as id count
    in the statistics but are not listed; NULL texts hold no terms; documents that repeat
    an id or text are ranked like any other.  Items need a column ``text``;
    repeated rows of items count once, and an item without terms in the corpus,
    or any item against an empty table, has no rows.

    Items are looked up in blocks of a bounded size, each in two passes over
    the documents: one for the statistics, one for the scores.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item).alias("item"), F.col("text").alias("text")).distinct()
    size = asked.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    parts, found = size // BLOCK + 1, []
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        queries = Queries(block["text"].to_pylist())
        counts = docs.select(F.col(text).alias("text")).mapInArrow(_statistics(queries), "term long, n long")
        statistics = {_DOCUMENTS: 0, _LENGTH: 0} | {r.term: r.n for r in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        named = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
        kind = asked.schema["item"].dataType.simpleString()
        found.append(named.mapInArrow(_best(queries, block["item"].combine_chunks(), statistics, k), f"item {kind}, doc long, score long"))
    results = found[0]
    for more in found[1:]:
        results = results.unionAll(more)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("item").alias(item), "rank", F.col("doc").alias(id), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return ranked(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
