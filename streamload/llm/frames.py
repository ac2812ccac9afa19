"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamload.workspace import materialize

# Blanks as the operators see them: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
# Bytes of text whose words are looked up together.
PIECE = 1 << 23


def whole_text(text: str) -> Column:
    """The text column as it is, NULL as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def free_name(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column of ``docs`` has it in any case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not among ``dropped``; rows with a NULL key stay.

    Spark broadcasts the dropped keys when it measures them as small and
    shuffles both sides otherwise.
    """
    return docs.join(dropped.select(F.col(key)).distinct(), key, "left_anti").select(*docs.columns)


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected ``links`` (a, b): one row (node, root) per node that has a link.

    The root is the smallest node of the component.  Each pass points every
    node's neighbours at the smallest node seen from there, first the larger
    neighbours, then the smaller ones, so a chain shrinks by a constant factor
    a pass.  Only minima and joins on node ids are used, which aggregate or
    split when a node has very many links.
    """
    edges = materialize(_pairs(links.select("a", "b")))
    before = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        edges = materialize(_smaller(_larger(edges)))


def _pairs(edges: DataFrame) -> DataFrame:
    """Distinct links with the larger node first, self-links removed."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return _pairs(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _pairs(moved.union(least.select("a", F.col("m").alias("b"))))


def distinct_words(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """The blank-separated words of consecutive texts, each distinct word once per ``PIECE`` of text.

    Gives (distinct words, index of every word in them, where each text's words
    begin and the last one's end).  NULL is an empty text.  An empty word may
    stand for blanks at either end of a text.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PIECE, prepend=0))
    for lo, hi in zip([0, *cuts], [*cuts, len(texts)]):
        if hi > lo:
            lists = pc.ascii_split_whitespace(pc.fill_null(texts[lo:hi], ""))
            words = lists.flatten().dictionary_encode()
            borders = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
            yield words.dictionary.cast(pa.binary()).to_pylist(), words.indices.to_numpy(), borders
