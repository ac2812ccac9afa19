import random

import numpy as np
import pytest
import xxhash

from streamload.llm.frames import components
from streamload.llm.simhash import fingerprint, near_links, simhash_components


def plain_fingerprint(text):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, distance):
    """Smallest index reachable over pairs at most ``distance`` bits apart, by comparing all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "Été ICI là bas", "a b c " * 30_000, "x y z \x0b w"])
def test_fingerprint_matches_definition(text):
    assert fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("distance,most", [(2, 2048), (2, 16), (1, 2048), (3, 2048)])
def test_links_connect_what_all_pairs_connect(spark, distance, most):
    rng = random.Random(distance)
    base = [rng.getrandbits(64) for _ in range(12)]
    near = [b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(6)]
    dense = [base[0] ^ (1 << b) for b in range(0, 64, 2)]
    values = sorted({*base, *near, *dense, 0, (1 << 64) - 1})
    links = near_links(spark.createDataFrame([(signed(v),) for v in values], "print long"), distance, most).collect()
    label = {v: v for v in values}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x
    for a, b in links:
        a, b = a % (1 << 64), b % (1 << 64)
        assert (a ^ b).bit_count() <= distance
        label[root(a)] = root(b)
    want = roots(values, distance)
    assert len({root(v) for v in values}) == len(set(want))
    assert all(root(v) == root(values[w]) for v, w in zip(values, want))


def test_components_with_odd_rows(spark):
    rng = random.Random(1)
    words = ["w%d" % i for i in range(500)]
    long = " ".join(rng.choice(words) for _ in range(3000))
    rows = [(9, long), (4, long + " end"), (7, long.upper()), (5, None), (8, ""), (11, "alone here"), (11, "alone here"),
            (None, "nobody else has this"), (12, "other words in another text")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, print int")
    got = simhash_components(df).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = roots(prints, 2)
    want = sorted((str(i), f"{p:016x}", str(min((j for (j, _), h in zip(rows, groups) if h == g and j is not None), default=None)))
                  for (i, _), p, g in zip(rows, prints, groups))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want
    assert simhash_components(df.limit(0)).count() == 0


def test_component_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in np.random.default_rng(0).permutation(60).tolist()]
    star = [(1000, i) for i in range(1001, 1100)]
    got = {r.node: r.root for r in components(spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 1000 for i in range(1001, 1100)}}
