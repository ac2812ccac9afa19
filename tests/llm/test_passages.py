import random
from collections import Counter

from streamload.llm.passages import _pieces, repeated_passages


def test_finds_planted_passages_and_leaves_clean_texts_alone(spark):
    rng = random.Random(3)

    def fresh(n):
        return " ".join("w%d" % rng.randrange(100_000) for _ in range(n))
    shared = fresh(60)
    rows = [(1, fresh(200) + " " + shared + "\n" + fresh(90)), (2, shared + " " + fresh(300)), (3, fresh(500)),
            (4, fresh(30)), (5, None), (6, ""), (7, " \t"), (8, "same " * 5000), (None, fresh(41) + "  " + shared),
            (9, "x" * 100_000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(3)
    got = {r.doc_id: r for r in repeated_passages(df).collect()}
    assert set(got) == {1, 2, None}
    for key, begin in ((1, 200), (2, 0), (None, 41)):
        r = got[key]
        assert begin <= r.start <= begin + 20 and r.start + r.words <= begin + 60 and r.copies == 3
    assert sum(r.first for r in got.values()) == 1
    assert repeated_passages(df.limit(0)).count() == 0


def test_whole_copies(spark):
    text = " ".join("v%d" % i for i in range(80))
    got = repeated_passages(spark.createDataFrame([(1, text), (2, text), (2, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.words, r.copies) for r in got) == [(1, 0, 80, 3), (2, 0, 80, 3), (2, 0, 80, 3)]
    assert sum(r.first for r in got) == 1


def test_dropping_what_is_not_first_keeps_every_text_once(spark):
    """Passages that go on from one another, in rows that do not follow the ids."""
    rng = random.Random(11)

    def fresh(n):
        return ["w%d" % rng.randrange(10**9) for _ in range(n)]
    a, b, c, d = (fresh(80) for _ in range(4))
    texts = {9: a + b, 1: b + c, 5: fresh(70) + b + c + d, 3: c + d, 7: d + a + fresh(20), None: fresh(30) + d}
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string").coalesce(1)
    kept = {i: set(range(len(t))) for i, t in texts.items()}
    for r in repeated_passages(df).collect():
        if not r.first:
            kept[r.doc_id] -= set(range(r.start, r.start + r.words))
    left = Counter(texts[i][k] for i, at in kept.items() for k in at)
    assert set(left) == {w for t in texts.values() for w in t}
    for part in (a, b, c, d):  # chunks at the rim of a passage differ from copy to copy
        assert all(left[w] == 1 for w in part[12:-12])
    assert all(w in {texts[None][k] for k in kept[None]} for w in d) and all(w in {texts[1][k] for k in kept[1]} for w in b)


def test_ids_stay_with_their_texts_when_the_input_is_split_anew(spark, tmp_path):
    texts = [" ".join("t%d_%d" % (i % 300, k) for k in range(60)) for i in range(400)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "docs"))
    found = repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "5000")
        got = sorted(r.doc_id for r in found.collect())
    finally:
        spark.conf.set(setting, before)
    assert got == [*range(100), *range(300, 400)]


def test_finds_text_that_repeats_every_few_words(spark):
    rng = random.Random(5)

    def fresh(n):
        return " ".join("w%d" % rng.randrange(100_000) for _ in range(n))
    runs = ["ha " * 60, "tick tock " * 150, "one two three " * 20, "a a a a b c " * 10]
    rows = [(10 * i + k, f"{fresh(50)} {run} {fresh(50 + k)}") for i, run in enumerate(runs) for k in range(2)]
    rows.append((99, fresh(40) + " alone" * 300 + " " + fresh(40)))
    got = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got) == {i for i, _ in rows} - {99}
    for i, run in enumerate(runs):
        for k in range(2):
            r, n = got[10 * i + k], len(run.split())
            assert 50 <= r.start and r.start + r.words <= 50 + n and r.words >= n - 20


def test_no_shared_passage_of_51_words_is_missed():
    rng = random.Random(7)

    def fresh(n):
        return [b"%d" % rng.randrange(100_000) for _ in range(n)]

    def pieces(words):
        return {(seed, *words[a:a + n]): (a, a + n) for a, n, seed in zip(*(x.tolist() for x in _pieces(words, 24)))}
    for _ in range(5000):
        shared = fresh(51)
        one, two = pieces(fresh(60) + shared + fresh(60)), pieces(fresh(45) + shared + fresh(70))
        found = [one[p] for p in one.keys() & two.keys() if one[p][0] >= 60 and one[p][1] <= 111]
        assert found and max(b for _, b in found) - min(a for a, _ in found) >= 24
