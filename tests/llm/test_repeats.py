import hashlib
import random

import numpy as np

from streamload.llm import repeats


def plain(words):
    """Runs by comparing every word with the one a period later, for every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            e = i
            while e + q < len(words) and words[e] == words[e + q]:
                e += 1
            if e + q - i >= max(12, 2 * q):
                found.setdefault((i, e + q - i), q)  # the smallest period comes first
            i = e + 1
    return sorted((start, q, size) for (start, size), q in found.items())


def collapse(words, runs):
    dropped = {i for start, q, size in runs for i in range(start + q, start + size)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts(rng):
    out = ["", None, " \t\n", "a " * 11, "a " * 12, "a\v\fb " * 6, "x " * 300, "a b c " * 20, "ab " * 5 + "c d e f " * 3]
    for _ in range(120):
        letters = rng.choice(["ab", "abc", "abcdefghijklmnopqrstuvwxyz"])
        words = rng.choices(letters, k=rng.randint(1, 150))
        for _ in range(rng.randint(0, 3)):  # repeat a part, perhaps within another
            at, size = rng.randrange(len(words)), rng.randint(1, 70)
            words[at:at + size] = (words[at:at + size] * 4)[:rng.randint(1, 4 * size)]
        out.append(rng.choice([" ", "\n", "  "]).join(words))
    return out


def test_same_as_comparing_all_periods(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, t, 1) for i, t in enumerate(texts(rng) + texts(rng)[:20] * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    for tasks in (None, 4):
        got = {r.doc_id: r for r in repeats.find_runs(docs, tasks=tasks).collect()}
        assert len(got) == len(rows)
        for i, text, _ in rows:
            words = [w.decode() for w in (text or "").encode().split()]
            expected = plain(words)
            assert [tuple(r) for r in got[i].runs] == expected, text
            assert got[i].collapsed == collapse(words, expected), text


def test_tiles_of_long_texts(monkeypatch):
    """Runs over many tiles and octaves come out whole."""
    import pyarrow as pa
    monkeypatch.setattr(repeats, "SMALL", 32)
    rng = random.Random(5)
    for _ in range(40):
        words = rng.choices("ab" if rng.random() < .3 else [f"w{i}" for i in range(500)], k=rng.randint(200, 3000))
        at, size = rng.randrange(len(words) // 2), rng.randint(1, 600)
        words[at:at + size] = words[at:at + size] * rng.randint(1, 5)
        batch = pa.RecordBatch.from_arrays([pa.array([b"x"]), pa.array([" ".join(words)])], ["key", "text"])
        tiles = list(repeats._tiles(iter([batch])))
        parts = {tuple(r.values())[1:] for b in repeats._solved(iter(tiles)) for r in b.to_pylist()}
        ranges = repeats._joined(np.array(sorted(parts), np.int64).reshape(-1, 3))
        assert sorted((s, q, e - s + q) for q, s, e in ranges.tolist()) == plain(words)


def test_report(spark):
    docs = spark.createDataFrame([(1, "one " + "to be or not " * 5), (2, None)], "doc_id long, text string")
    first, second = repeats.repetition_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 1, 1, 20, 4, 5000)
    assert first.runs_sha256 == hashlib.sha256(b"1,20,4\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"one to be or not").hexdigest()
    assert tuple(second) == (2, 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
    assert repeats.repetition_report(docs.limit(0)).count() == 0
