"""URL filter rules, found by their rarest word.

Running every rule's regular expression on every URL does not scale.  Each
rule is listed under the rarest of the words that any URL it fits must hold;
a URL's words fetch the rules listed under them, and only those are run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamload.sources.tables import read_table

# Hosts and sections with a decision of their own: (rule, verdict). A rule fits its host and all subdomains.
SITES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
# What unwanted sites call themselves, by category. A hyphen may be left out: free-bets also stands for freebets.
UNWANTED = {
    "gambling": """casino casinos casino-bonus casino-online online-casino online-casinos best-casino best-casinos live-casino bet bets
        betting bet-online online-bets online-betting free-bet free-bets sport-bets sports-bet sports-bets sports-betting betting-odds
        betting-tips bookie bookies bookmaker bookmakers sportsbook sportsbooks gamble gambling online-gambling poker online-poker
        video-poker roulette blackjack baccarat jackpot jackpots slots online-slots free-slots slot-machine slot-machines free-spins""",
    "adult": """porn porno pornography free-porn porn-tube porn-videos porn-hd xxx xxx-videos sex-cam sex-cams sex-chat sex-tube
        sex-videos sex-shop live-sex free-sex nude nudes nudity hentai erotic erotica escort-girls escort-service milf milfs camgirl
        camgirls cam-girls live-cams hookup hookups striptease""",
    "pharmacy": """viagra cialis levitra tramadol xanax cheap-pills cheap-pill cheap-meds cheap-drugs cheap-viagra cheap-cialis
        cheap-pharmacy buy-pills buy-meds buy-viagra buy-cialis buy-xanax buy-tramadol discount-pills discount-meds online-pills
        pills-online meds-online diet-pills no-prescription without-prescription""",
    "spam": """spam link-farm link-farms seo-links buy-links buy-backlinks buy-followers buy-likes get-rich get-rich-quick
        make-money-fast easy-money fast-cash payday-loan payday-loans replica-watches replica-bags free-iphone free-gift-cards
        warez keygen keygens cracked-software""",
    "ads": """adserver adservers adserving adservice adtrack adtracker adtracking adclick adclicks popunder popunders banner-ads
        pop-ads click-ads track-ads""",
}


def named(rule: str, name: str, then: str = "(?![a-z0-9])") -> tuple[str, str, list[str], str]:
    """Block hosts with the words of ``name``, joined by hyphens, wherever ``then`` fits what follows."""
    return rule, "block", name.split("-"), rf"^[^/]*(?<![a-z0-9]){name}{then}"


# (rule, verdict, words it needs, pattern on host and path). A rule has a line for each spelling, since every URL
# that a pattern fits must hold all of its words.
PATTERNS = [named(rule, spelling) for rule, names in UNWANTED.items() for name in names.split()
            for spelling in sorted({name, name.replace("-", "")})]
PATTERNS += [named("ads", name, "-(track|serv|click|deliver|network|exchange)") for name in ("ad", "ads")]
# Words that also name schooling, health and care.
PATTERNS += [named("adult", name, "(?![a-z0-9]|-(and|care|children|day|ed|education|health|learn|literacy|nursing|offen|school|"
                   "services|social|therapy|training))") for name in ("adult", "sex")]


def address(url: str) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty for NULL or without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), 0))


def _table(spark: SparkSession, names: list[str], rows: list[tuple]) -> DataFrame:
    """A few constant rows as a table."""
    def value(v):
        return F.array(*map(F.lit, v)) if isinstance(v, list) else F.lit(v)
    return spark.range(1).select(F.inline(F.array(*[F.struct(*[value(v).alias(n) for n, v in zip(names, row)]) for row in rows])))


def site_rules(spark: SparkSession, sites: list[tuple[str, str]]) -> DataFrame:
    """Rules for hosts with their subdomains and a beginning of the path; the longest that fits wins."""
    df = _table(spark, ["rule", "verdict"], sites)
    return df.select("rule", "verdict", words(F.regexp_replace("rule", "/[^/]*$", "/")).alias("words"),
                     F.concat(F.lit(r"^([^/]*\.)?\Q"), "rule", F.lit(r"\E")).alias("pattern"),
                     F.lit(1).alias("rank"), F.lit(True).alias("site"))


def pattern_rules(spark: SparkSession, patterns: list[tuple[str, str, list[str], str]]) -> DataFrame:
    """Rules by regular expression on host and path, with the words each cannot fit without."""
    df = _table(spark, ["rule", "verdict", "words", "pattern"], patterns)
    return df.select("*", F.lit(0).alias("rank"), F.lit(False).alias("site"))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Judge every distinct URL: ``url``, ``host``, ``path``, ``rule``, ``site`` and ``verdict``.

    ``rules`` has ``rule``, ``verdict``, ``words`` (all of which a fitting
    host and path hold), ``pattern``, ``rank`` and ``site``; a rule may have
    several rows with different patterns.  Of the rules that
    fit, the highest rank wins, then the longest rule, then the first in the
    alphabet.  ``rule`` is NULL and the verdict ``allow`` where none fits, which includes a
    NULL URL.  An empty table gives no rows; so many pages with one URL count once.
    """
    host, path = address(url)
    urls = pages.select(F.col(url).alias("url"), host.alias("host"), path.alias("path")).distinct()
    at = F.concat("host", "path")
    listed = urls.select("url", at.alias("at"), F.explode(words(at)).alias("word"))
    needed = rules.select("rule", "pattern", F.explode("words").alias("word"))
    # How often the rules' own words occur: one row per word, however large the corpus.
    common = listed.join(F.broadcast(needed.select("word").distinct()), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = (needed.join(common, "word", "left").groupBy("rule", "pattern")
              .agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word")))
    candidates = listed.join(rules.join(rarest, ["rule", "pattern"]), "word").where(F.expr("at RLIKE pattern"))
    best = candidates.groupBy("url").agg(F.min_by(
        F.struct("rule", "verdict", "site"), F.struct(-F.col("rank"), -F.length("rule"), "rule")).alias("best"))
    return urls.join(best, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.site", F.lit(False)).alias("site"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by its address, with the site rule that says so."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = site_rules(spark, SITES).unionByName(pattern_rules(spark, PATTERNS))
    judged = filter_urls(pages, rules)
    same = pages["url"].eqNullSafe(judged["url"])
    return pages.join(judged, same).select(
        "page_id", "host", "path", F.when(F.col("site"), F.col("rule")).alias("rule"), "verdict",
        F.when(~F.col("site"), F.col("rule")).alias("pattern_rule"))
