"""Personal data in texts: strict forms, and look-alikes that boosted trees judge by shape and surroundings.

Addresses, card and phone numbers in their strict forms always count.  Strict
patterns miss some: a number that runs into the next one, a phone number
without its country code, an address spelled to dodge collectors.  So broad
patterns propose candidates, and trees learn from the corpus which shapes, in
which surroundings, are the real thing: a proposal is a true one if it
disappears once the strict finds are blanked out.  On documents held out, a
threshold for each kind is set so that enough of what it lets through is true.

All of it is DataFrame code: no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamload.llm.frames import materialize
from streamload.llm.spans import gathered, placed, with_value
from streamload.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
# Strict forms. Possessive quantifiers and look-behinds keep long unbroken texts linear; the look-behinds come after the
# first digit, so that letters are passed over quickly.
STRICT = [
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
# Broad forms, which may run into each other.
BROAD = [
    (0, r"(?i)(?<![a-z0-9_.%+-])[a-z0-9_.%+-]++\x20?(?:@|[(\[]at[)\]])\x20?(?:[a-z0-9-]++(?:\.|\x20?[(\[]dot[)\]]\x20?)){1,5}[a-z]{2,12}+"),
    (1, r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    (2, r"[0-9](?<![0-9]{2})(?:[0-9]{3}(?:[\x20-][0-9]{4}){2}[\x20-][0-9]{1,7}|[0-9]{3}[\x20-][0-9]{6}[\x20-][0-9]{5}|[0-9]{11,18})(?![0-9])"),
    (3, r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,5}\)|[0-9]{1,5})(?:[\x20.-]?[0-9]{2,4}){2,3}(?![0-9])"),
    (3, r"[(0-9](?<![0-9+(][(0-9])(?:(?<=\()[0-9]{2,5}\)|(?<=[0-9])[0-9]{1,4})[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])"),
]
# What the trees see of a candidate, each with the number of its values. A shape is all of them in one number.
FEATURES = [("form", len(BROAD)), ("digits", 21), ("groups", 8), ("brackets", 2), ("valid", 2), ("before", 4), ("after", 4), ("named", 2)]
# No form fits a text without one of these.
_MARKS = r"[0-9@]|[(\[][Aa][Tt][)\]]"
_CUES = [r"e-?mail|contact|write to", r"\bip\b|host|server|address", r"card|visa|credit|account", r"phone|tel|call|fax|mobile"]

_SPAN = "struct<start:int,kind:int,end:int,text:string>"
_CANDIDATE = "struct<start:int,kind:int,end:int,text:string,shape:int>"


def _octets(text: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return text.rlike(rf"^{part}(\.{part}){{3}}$")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of a text end in the right check digit."""
    def check(plain: Column) -> Column:
        doubled = F.translate(plain, "0123456789", "0246813579")
        places = F.sequence(F.lit(1), F.greatest(F.length(plain), F.lit(1)))
        total = F.aggregate(places, F.lit(0), lambda s, i: s + F.coalesce(
            F.substring(F.when(i % 2 == 0, doubled).otherwise(plain), i, F.lit(1)).try_cast("int"), F.lit(0)))
        return total % 10 == 0
    return with_value(F.reverse(_digits(text)), check)


def _true(kind: int, text: Column) -> Column:
    """Whether a match of the kind's strict pattern is one."""
    digits = F.length(_digits(text))
    return [F.lit(True), _octets(text), luhn(text), digits.between(9, 15)][kind]


def strict_spans(text: Column, kind: int) -> Column:
    """Where personal data of one kind stands in its strict form."""
    return F.transform(F.filter(placed(text, STRICT[kind]), lambda s: _true(kind, s["text"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["text"].alias("text")))


def blanked(text: Column, kind: int) -> Column:
    """The text with as many blanks where the strict form of a kind stands."""
    found = F.regexp_extract_all(text, F.lit(STRICT[kind]), F.lit(0))
    parts = F.arrays_zip(F.split(text, STRICT[kind], -1).alias("gap"), found.alias("found"))
    filled = F.transform(parts, lambda x: F.concat(x["gap"], F.when(x["found"].isNull(), "").when(
        _true(kind, x["found"]), F.repeat(F.lit(" "), F.length(x["found"]))).otherwise(x["found"])))
    return F.when(text.rlike(STRICT[kind]), F.array_join(filled, "")).otherwise(text)


def _shape(form: int, x: Column) -> Column:
    """All features of a candidate in one number."""
    kind, text = BROAD[form][0], x["text"]
    end, start = F.right(x["before"], F.lit(1)), F.left(x["after"], F.lit(1))

    def beside(character: Column) -> Column:
        return F.when(character.rlike(r"^\s?$"), 0).when(character.rlike(r"^[\p{L}0-9_]$"), 1).when(character.rlike("""^["'=:/]$"""), 2).otherwise(3)
    valid = [text.rlike(r"@.*\.[A-Za-z]{2,12}$"), _octets(text), luhn(text), F.length(_digits(text)).between(9, 15)][kind]
    values = [F.lit(form), F.least(F.length(_digits(text)), F.lit(20)),
              F.least(F.size(F.split(text, "[^0-9]+", -1)), F.lit(7)), F.contains(text, F.lit("(")).cast("int"), valid.cast("int"),
              beside(end), beside(start), x["before"].rlike("(?i)" + _CUES[kind]).cast("int")]
    return reduce(lambda number, feature: number * feature[0][1] + feature[1], zip(FEATURES, values), F.lit(0))


def candidates(text: Column, form: int) -> Column:
    """What a broad pattern proposes, with its shape."""
    return F.transform(placed(text, BROAD[form][1], near=24), lambda x: F.struct(
        x["start"].alias("start"), F.lit(BROAD[form][0]).alias("kind"), x["end"].alias("end"), x["text"].alias("text"), _shape(form, x).alias("shape")))


def _features(shape: str) -> list[Column]:
    """The features that ``_shape`` put into a number."""
    columns, rest = [], F.col(shape)
    for name, size in reversed(FEATURES):
        columns.append((rest % size).cast("double").alias(name))
        rest = F.floor(rest / size)
    return columns


def accepted_shapes(counts: DataFrame, precision: float, trees: int = 10) -> list[int]:
    """Shapes to redact beyond the strict forms, from how many candidates of each are true.

    ``counts`` has ``shape``, ``held_out``, ``true`` and ``false``: a row per
    shape and side, fewer than the product of the features' values.  Trees
    are fitted on one side; on the other, the lowest score is sought for each
    form above which the share ``precision`` of candidates is true.
    """
    both = [F.struct(F.lit(1.0).alias("label"), F.col("true").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), F.col("false").cast("double").alias("weight"))]
    vectors = VectorAssembler(inputCols=[name for name, _ in FEATURES], outputCol="features")
    rows = counts.where("NOT held_out").select("shape", F.explode(F.array(*both)).alias("side")).select("side.*", *_features("shape")).where("weight > 0")
    fitted = vectors.transform(rows.coalesce(1))
    if fitted.select("label").distinct().count() < 2:
        return []
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, weightCol="weight", minInstancesPerNode=1, seed=1).fit(fitted)
    shapes = counts.groupBy("shape").agg(*[F.sum(F.when(F.col("held_out"), F.col(c)).otherwise(0)).alias(c) for c in ("true", "false")])
    scored = model.transform(vectors.transform(shapes.select("*", *_features("shape")))).select(
        "shape", "form", "true", "false", vector_to_array("probability")[1].alias("score"))
    above = Window.partitionBy("form").orderBy(F.desc("score"))
    share = F.try_divide(F.sum("true").over(above), F.sum(F.col("true") + F.col("false")).over(above))
    limits = scored.withColumn("share", share).where(F.col("share") >= precision).groupBy("form").agg(F.min("score").alias("limit"))
    return [r.shape for r in scored.join(limits, "form").where("score >= limit AND score >= 0.5").select("shape").collect()]


def find_personal(docs: DataFrame, id: str = "doc_id", text: str = "text", precision: float = 0.9) -> DataFrame:
    """Spans of personal data: ``id``, ``known`` and ``spans`` per input row.

    Both are arrays of (start, kind, end, text) in the order of start and kind;
    kinds are numbered as in ``KINDS``.  ``known`` has strict forms only,
    ``spans`` also the candidates that the trees accept, of which the leftmost
    is taken where some overlap.  Positions count characters.  NULL and empty
    texts have empty arrays; repeated rows and NULL ids are scanned like any
    other, and a corpus without strict finds to learn from gets no others.

    Texts are scanned once; what was found is kept in the checkpoint folder
    while the trees learn from counts of shapes over the whole corpus.
    """
    body = docs.select(F.col(id).alias("id"), F.when(F.col(text).rlike(_MARKS), F.col(text)).otherwise("").alias("text"))
    blank = {kind: blanked(F.col("text"), kind) for kind in range(len(KINDS))}
    ready = body.select("id", "text", *[blank[kind].alias(f"blank{kind}") for kind in blank])
    found = materialize(ready.select(
        "id", (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("held_out"),
        F.array_sort(F.concat(*[strict_spans(F.col("text"), kind) for kind in range(len(KINDS))])).alias("known"),
        F.concat(*[F.transform(candidates(F.col("text"), form), lambda c: c["shape"]) for form in range(len(BROAD))]).alias("all"),
        F.concat(*[candidates(F.col(f"blank{kind}"), form) for form, (kind, _) in enumerate(BROAD)]).alias("rest")))
    proposed = found.select("held_out", F.explode("all").alias("shape")).groupBy("shape", "held_out").agg(F.count(F.lit(1)).alias("n"))
    left = found.select("held_out", F.explode("rest.shape").alias("shape")).groupBy("shape", "held_out").agg(F.count(F.lit(1)).alias("m"))
    counts = proposed.join(left, ["shape", "held_out"], "left").select(
        "shape", "held_out", F.greatest(F.col("n") - F.coalesce("m", F.lit(0)), F.lit(0)).alias("true"), F.coalesce("m", F.lit(0)).alias("false"))
    shapes = F.array(*map(F.lit, accepted_shapes(materialize(counts), precision))).cast("array<int>")

    def step(at: Column, c: Column) -> tuple[Column, Column]:
        free = c["start"] >= at
        return F.when(free, c["end"]).otherwise(at), F.when(free, F.struct(*[c[name].alias(name) for name in ("start", "kind", "end", "text")]))
    taken = F.array_sort(F.filter("rest", lambda c: F.array_contains(shapes, c["shape"])))
    more = F.when(F.size("rest") > 0, gathered(taken, _SPAN, step)).otherwise(F.array().cast(f"array<{_SPAN}>"))
    return found.select(F.col("id").alias(id), "known", F.array_sort(F.concat("known", more)).alias("spans"))


def _listed(found: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_personal(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data every document holds and where, without repeating it."""
    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    found = find_personal(read_table(spark, folder, "documents"))
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(_listed("known").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
