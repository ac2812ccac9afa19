"""Token counts of a unigram tokenizer without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; dynamic
programming then carries, for each position, only the best score so far and
the number of pieces that reach it.
"""

from __future__ import annotations

import os

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from streamload.llm.frames import distinct_words
from streamload.sources.tables import read_table

# What an unknown character costs below the lowest score in the vocabulary.
UNKNOWN_PENALTY = 10.0
# Marks the start of a word in the vocabulary.
WORD_START = "▁"
REMEMBERED = 1 << 20


class PieceCounts(dict):
    """Pieces in the best segmentation of a word, remembered from word to word.

    Of segmentations with equal scores, the one whose last piece is longest
    wins, at every position.  A character outside the vocabulary counts as one
    piece per UTF-8 byte if the vocabulary has byte pieces; otherwise
    neighbouring unknown characters are one piece.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        pieces = {piece for piece, _ in vocabulary}
        self.bytes = all(f"<0x{b:02X}>" in pieces for b in range(256))

    def __missing__(self, word: bytes) -> int:
        count = self.count(WORD_START + word.decode("utf-8", "replace")) if word else 0
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 64:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        n = len(text)
        scores, counts, unknown = [0.0] + [None] * n, [0] * (n + 1), [False] * (n + 1)
        done = 0

        def close(upto: int) -> None:
            """Let unknown characters reach the positions no single-character piece ends at."""
            nonlocal done
            while done < upto:
                done += 1
                if not single[done]:
                    score = scores[done - 1] + self.unknown
                    if scores[done] is None or score > scores[done]:
                        scores[done], unknown[done] = score, True
                        counts[done] = counts[done - 1] + (len(text[done - 1].encode()) if self.bytes else not unknown[done - 1])
        single = [False] * (n + 1)
        for last, (size, value) in self.matches.iter(text):  # by end; longest first
            end = last + 1
            close(end - 1)
            single[end] |= size == 1
            score = scores[end - size] + value
            if scores[end] is None or score > scores[end]:
                scores[end], counts[end], unknown[end] = score, counts[end - size] + 1, False
        close(n)
        return counts[n]


def _counter(vocabulary: list[tuple[str, float]]):
    state: dict[str, PieceCounts] = {}

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if not state:
            state["pieces"] = PieceCounts(vocabulary)
        out = []
        for words, codes, borders in distinct_words(texts):
            counts = np.array([state["pieces"][w] for w in words], np.int64)
            total = np.concatenate([[0], np.cumsum(counts[codes])])
            out.append(total[borders[1:]] - total[borders[:-1]])
        return pa.array(np.concatenate(out) if out else np.empty(0, np.int64))
    return count


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]], id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``tokens``, the unigram tokens of the whole text, per input row.

    Words are parted by blanks and each starts with the word-start mark.  NULL,
    empty and blank texts have 0 tokens; repeated rows and NULL ids are counted
    like any other.  ``vocabulary`` lists pieces with their scores.
    """
    return docs.select(F.col(id), _counter(vocabulary)(F.col(text)).alias("tokens"))


def read_pieces(name: str, folder: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, to plan a training budget."""
    return token_counts(read_table(spark, folder, "documents"), read_pieces("piece_bpe_32k.model"))
