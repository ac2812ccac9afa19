"""Secrets in texts: known forms, and strings too random to be language.

Besides passwords set in plain text, access keys and long hexadecimal strings,
every long unbroken string is put through a battery of randomness tests for
the encoding it seems to use.  Strings of language fail it; which failures
count is decided for the whole corpus by false-discovery control, separately
for each range of lengths, as longer strings are easier to tell apart.

All of it is column expressions: no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamload.llm.frames import materialize, whole_text
from streamload.llm.spans import placed, with_value
from streamload.sources.tables import read_table

# Kind, pattern, and the pattern group that must have so many characters.
ASSIGNED = ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = ("access", r"AKIA[A-Z0-9]+", 0, 18)
HEX = ("hex", r"[0-9a-f]{16,}", 0, 16)
KINDS = [ASSIGNED, ACCESS, HEX]
# Strings tested for randomness, of at least 20 characters: shorter ones say too little.
UNBROKEN = ("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)


def spans(text: Column, form: tuple[str, str, int, int], kind: int) -> Column:
    """Where the pattern matches, leftmost first and without overlaps, in characters; short matches left out."""
    _, pattern, group, least = form
    long = F.filter(placed(text, pattern, group), lambda s: F.length(s["part"]) >= least)
    return F.transform(long, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["text"].alias("text")))


def alphabet(text: Column) -> Column:
    """The characters of the encoding that a string seems to use, in the order of their values."""
    digits, small, capital = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(text.rlike("^[0-9]+$"), digits).when(text.rlike("^[0-9a-f]+$"), digits + small[:6])
            .when(text.rlike("^[0-9A-F]+$"), digits + capital[:6]).when(text.rlike("^[A-Z2-7]+=*$"), capital + "234567")
            .otherwise(F.concat(F.when(text.rlike("[A-Z]"), capital).otherwise(""), F.when(text.rlike("[a-z]"), small).otherwise(""),
                                F.when(text.rlike("[0-9]"), digits).otherwise(""), F.when(text.rlike("[+/_-]"), "+/-_").otherwise(""))))


def _tail(z: Column) -> Column:
    """Probability of a standard normal value above ``z``, within 0.0002, and never 0."""
    return F.greatest(F.lit(1e-30), 1 / (1 + F.exp(F.least(F.lit(60.0), 1.5976 * z + 0.07056 * z * z * z))))


def randomness(text: Column) -> Column:
    """How often a truly random string of the same encoding would look as irregular as this one (0 to 1).

    The least of three tests, corrected for their number: chi-squared of the
    characters' counts against equal shares, the number of runs in the upper
    and lower half of the alphabet, and the correlation of neighbours.
    """
    def walk(s: Column, value: Column) -> Column:
        upper = value * 2 > s["k"]
        return F.struct(s["k"], value.alias("last"), (s["changes"] + (upper != (s["last"] * 2 > s["k"])).cast("double")).alias("changes"),
                        (s["upper"] + upper.cast("double")).alias("upper"), (s["sum"] + value).alias("sum"),
                        (s["squares"] + value * value).alias("squares"), (s["products"] + value * s["last"]).alias("products"))

    def tests(x: Column) -> Column:
        n, k = F.length(x["body"]).cast("double"), F.greatest(F.length(x["letters"]), F.lit(2)).cast("double")
        counts = F.transform(_characters(x["letters"]), lambda c: n - F.length(F.replace(x["body"], c, F.lit(""))))
        squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
        uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        values = F.transform(_characters(x["body"]), lambda c: F.position(c, x["letters"]).cast("double") - 0.5)
        zero = F.lit(0.0)
        start = F.struct(k.alias("k"), F.element_at(values, 1).alias("last"), zero.alias("changes"), zero.alias("upper"),
                         zero.alias("sum"), zero.alias("squares"), zero.alias("products"))

        def order(s: Column) -> Column:
            both = 2 * s["upper"] * (n - s["upper"])
            spread = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
            runs = (s["changes"] + 1 - (1 + both / n)) / spread
            level = s["sum"] * s["sum"] / n
            serial = (s["products"] - level) / F.greatest(s["squares"] - level, F.lit(1e-9)) * F.sqrt(n)
            return F.least(F.lit(1.0), 3 * F.least(_tail(uneven), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial))))
        return with_value(F.aggregate(values, start, walk), order)
    return with_value(F.struct(F.regexp_replace(text, "=+$", "").alias("body"), alphabet(text).alias("letters")), tests)


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def length_band(length: Column) -> Column:
    """Strings are judged among others of similar length; each band is 1.4 times as long as the one before."""
    return F.floor(F.log2(length.cast("double")) * 2).cast("int")


def discovery_limits(tested: DataFrame, rate: float) -> dict[int, float]:
    """Per length band, the probability up to which strings are declared not random.

    Benjamini-Hochberg over all rows (band, p): of the strings so declared, at
    most the share ``rate`` is random in truth.  Only counts per band and tenth
    of a power of ten are ranked, a few thousand rows for any corpus.
    """
    step = F.ceil(F.log10("p") * 10).cast("int")
    counts = tested.groupBy("band", step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    up, whole = Window.partitionBy("band").orderBy("step"), Window.partitionBy("band")
    ranked = counts.select("band", F.pow(F.lit(10.0), F.col("step") / 10).alias("p"), F.sum("n").over(up).alias("rank"),
                           F.sum("n").over(whole).alias("all"))
    rows = ranked.where(F.col("p") <= F.col("rank") / F.col("all") * rate).groupBy("band").agg(F.max("p").alias("limit"))
    return {r.band: r.limit for r in rows.collect()}


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", rate: float = 0.05) -> DataFrame:
    """Spans of likely secrets: ``id``, ``known`` and ``spans`` per input row.

    Both are arrays of (start, kind, end, text) in the order of start and kind;
    ``known`` has the spans of known forms only (kinds 0 to 2, see ``KINDS``),
    ``spans`` also those that look random (kind 3).  Positions count
    characters.  NULL and empty texts, and texts without secrets, have empty
    arrays; repeated rows and NULL ids are scanned like any other.

    Texts are scanned once; what was found is kept in the checkpoint folder
    while the limits for randomness are derived from the whole corpus.
    """
    body = whole_text(text)
    known = F.concat(*[spans(body, form, kind) for kind, form in enumerate(KINDS)])
    tested = F.transform(spans(body, UNBROKEN, len(KINDS)), lambda s: F.struct(
        s.alias("span"), length_band(F.length(s["text"])).alias("band"), randomness(s["text"]).alias("p")))
    found = materialize(docs.select(F.col(id).alias("id"), F.array_sort(known).alias("known"), tested.alias("tested")))
    limits = discovery_limits(found.select(F.inline("tested")).select("band", "p"), rate)
    limit = F.create_map(*[F.lit(x) for pair in {-1: 0.0, **limits}.items() for x in pair])
    random = F.transform(F.filter("tested", lambda t: t["p"] > F.coalesce(F.element_at(limit, t["band"]), F.lit(0.0))), lambda t: t["span"])
    return found.select(F.col("id").alias(id), "known", F.array_sort(F.concat("known", random)).alias("spans"))


def _listed(found: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(form[0]) for form in [*KINDS, UNBROKEN]])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """What every document holds of secrets, without repeating them."""
    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint")
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_listed("known").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
