import random
import re

from streamload.llm import personal

# Addresses and numbers made up for the test.
STRICT = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([ -]?[0-9])+",
          r"\+[0-9][ ().0-9-]+[0-9]"]
ODD = [None, "", "a@b.c_d@e.f x@y", "me@host.example.com### a..b@c-d.e.f.", "1.2.3.4.5.6.7.8 256.1.1.1 007.0255.1.1 1.2.3", "4111 1111-1111 1111",
       "4111  1111 1111 1111", "41111111111111111111 4111111111111111 12", "+1 (555) 010-2030 and +1-5 +12345678", "+4 ((((( 12345678 9 ", "é+49 30 1234567.",
       "++1 555 0102 030", "a" * 60_000, "1" * 60_000, "1 " * 30_000, "+1" + "(" * 30_000, "a@" + "b." * 20_000, "\U0001f600 a@b.de 5500005555555559"]


def luhn(text):
    digits = [int(c) for c in text if c in "0123456789"][::-1]
    return sum(digits[0::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def plain(text):
    out = []
    for kind, pattern in enumerate(STRICT):
        for m in re.finditer(pattern, text or ""):
            digits = sum(c in "0123456789" for c in m[0])
            if [True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 12 <= digits <= 19 and luhn(m[0]), 9 <= digits <= 15][kind]:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_strict_forms(spark):
    rng = random.Random(1)
    drawn = ["".join(rng.choices(["0", "4", "12", "255", " ", ".", "-", "+", "@", "(", ")", "a", "_"], k=rng.randint(5, 80))) for _ in range(1500)]
    rows = [(i, t, 1) for i, t in enumerate(ODD + drawn)]
    df = spark.createDataFrame(rows, "doc_id long, text string, known int")
    for r in personal.find_personal(df).collect():
        text = rows[r.doc_id][1]
        assert [(s.start, s.kind, s.end) for s in r.known] == plain(text), text[:200]
        assert all(s.text == text[s.start:s.end] for s in r.spans)
        assert {tuple(s) for s in r.known} <= {tuple(s) for s in r.spans}
    assert personal.find_personal(df.limit(0)).count() == 0


def number(rng, valid):
    while True:
        digits = "4" + "".join(rng.choices("0123456789", k=15))
        if luhn(digits) == valid:
            return digits


def test_trees_find_what_strict_forms_miss(spark):
    """Numbers that run into each other are found again; numbers with a wrong check digit are left alone."""
    rng = random.Random(2)
    texts, missed, harmless = [], [], []
    for i in range(900):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        card = number(rng, True)
        texts.append(rng.choice([f"word {phone} word", f"word {card} word", f"word {number(rng, False)} word", f"chapter {i} of 2024"]))
        if i % 30 == 0:
            missed.append(len(texts))
            texts.append(f"word {phone} {card} word")
        if i % 30 == 1:
            harmless.append(len(texts))
            texts.append(f"order {number(rng, False)} shipped")
    got = {r.doc_id: r for r in personal.find_personal(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all([s.text for s in got[i].spans] == re.findall(r"\+1 \S+ \S+|\d{16}", texts[i]) for i in missed)
    assert not any(got[i].spans for i in harmless)
