"""Allow or block web addresses by pattern rules.

Every rule is a regular expression over ``host + path`` and names words that
each address it fits must contain.  The rule is indexed by the one of them that
is rarest among the addresses at hand; an address looks up its own words in the
index, and only the rules found this way run their expression.  The cost
follows the number of plausible rules, not the length of the rule list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A pattern with its verdict; of several that fit, the highest ``priority`` wins, then the first name.

    ``words`` are lower-case runs of letters and digits that stand between
    other signs in every address the pattern fits.
    """

    name: str | None
    verdict: str
    pattern: str
    words: tuple[str, ...]
    priority: int


def address_rule(verdict: str, address: str) -> UrlRule:
    """A rule for a host, its subdomains and the paths below a prefix, as in ``example.net/en/``; longer ones win."""
    host, slash, rest = address.partition("/")
    path = slash + rest
    # The last word of an open-ended prefix may go on in the address, so it cannot be looked up.
    closed = re.sub(r"[A-Za-z0-9]+\Z", "", path)
    words = tuple(dict.fromkeys(re.findall(_WORD, f"{host} {closed}".lower())))
    return UrlRule(address, verdict, rf"\A([^/]*\.)?{re.escape(host)}{re.escape(path)}", words, len(address))


def word_rule(verdict: str, word: str) -> UrlRule:
    """A nameless rule for addresses with a word anywhere in host or path; any address rule overrides it."""
    return UrlRule(None, verdict, rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word,), 0)


def host_word_rule(verdict: str, word: str) -> UrlRule:
    """Like ``word_rule``, for a word in the host alone."""
    return UrlRule(None, verdict, rf"(?i)\A[^/]*(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word,), 0)


def phrase_rule(verdict: str, phrase: str) -> UrlRule:
    """Like ``word_rule``, for words that follow each other with only signs between them, as in ``/free-spins/``."""
    words = phrase.lower().split()
    pattern = "[^a-z0-9]+".join(map(re.escape, words))
    return UrlRule(None, verdict, rf"(?i)(?<![a-z0-9]){pattern}(?![a-z0-9])", tuple(dict.fromkeys(words)), 0)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _words(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(address, _UPPER, _LOWER), F.lit(f"({_WORD})"), F.lit(1)))


def _index(spark: SparkSession, addresses: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Rules by the rarest of their words among the addresses."""
    listed = spark.createDataFrame(pa.table({"word": sorted({w for r in rules for w in r.words})}))
    counted = addresses.select(F.explode("words").alias("word")).join(listed, "word").groupBy("word").count().collect()
    uses = {r["word"]: r["count"] for r in counted}
    return spark.createDataFrame(
        pa.table(
            {
                "word": [min(r.words, key=lambda w: (uses.get(w, 0), w)) for r in rules],
                "pattern": [r.pattern for r in rules],
                "priority": pa.array([r.priority for r in rules], pa.int32()),
                "rule": pa.array([r.name for r in rules], pa.string()),
                "verdict": [r.verdict for r in rules],
            }
        )
    )


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """All columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    Without a fitting rule, as for a null or malformed address, ``rule`` is null
    and ``verdict`` the default.  ``rule`` is also null where a nameless rule
    decides.  Columns that already have one of the four names are replaced;
    repeated rows stay.  Each distinct address is judged once.
    """
    rules = list(rules)
    if any(not r.words for r in rules):
        raise ValueError("every rule needs a word that its addresses contain")
    url = F.col(url_col)
    split = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    if not rules:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    address = F.concat(host_of(url), path_of(url))
    addresses = pages.select(address.alias("address")).where("address != ''").distinct().withColumn("words", _words(F.col("address")))
    candidates = addresses.select("address", F.explode("words").alias("word")).join(_index(pages.sparkSession, addresses, rules), "word")
    judged = (
        candidates.where(F.rlike("address", F.col("pattern")))
        .groupBy("address")
        .agg(F.min(F.struct((-F.col("priority")).alias("order"), "rule", "verdict")).alias("_judged"))
        .withColumnRenamed("address", "_address")
    )
    found = split.join(judged, F.concat("host", "path") == F.col("_address"), "left")
    decided = {"rule": F.col("_judged.rule"), "verdict": F.coalesce("_judged.verdict", F.lit(default))}
    return found.withColumns(decided).drop("_address", "_judged")


# Words of hosts that sell bets or medicine, the usual sources of spam pages.
SPAM_WORDS = ("bets", "betting", "casino", "pharmacy", "pills", "poker", "porn", "viagra", "xxx")

# Words that mark a whole site where its host has them.  Paths use many of them innocently, as in /adult-education/.
SITE_WORDS = {
    "adult": "adult adults camgirls erotic erotica escorts fetish hentai hookup milf nsfw nude nudes porno pornography sex sexcam sexy xxxvideos",
    "advertising and tracking": (
        "ads adserver adservers adserving adsrv adtech advert advertising adverts banners clicktrack "
        "popads popunder popup popups retargeting telemetry tracker trackers tracking"
    ),
    "spam": "backlinks clickbait giveaway giveaways linkfarm spam spammer spammers spammy",
    "betting": "bet bingo blackjack bookie bookies bookmaker bookmakers casinos gamble gambling jackpot jackpots lotto roulette slots sportsbook wager",
    "medicine": "cialis drugstore kamagra levitra meds painkillers pharmacies phentermine pill tramadol valium xanax",
}

# Words that are innocent alone but mark an unwanted page where they follow each other, in host or path.
PHRASES = {
    "adult": (
        "adult chat, adult dating, adult movies, adult toys, adult video, adult videos, amateur cams, cam girls, casual hookups, "
        "escort service, free cams, hot singles, live cams, live girls, naked girls, singles near you, strip show, webcam girls"
    ),
    "advertising and tracking": (
        "ad click, ad redirect, ad serve, ad server, affiliate click, affiliate redirect, banner ad, banner click, click redirect, "
        "click track, conversion pixel, impression pixel, open pixel, pop up ads, sponsored links, track click, track open, web beacon"
    ),
    "spam": (
        "article spinner, bulk email, buy followers, buy likes, buy reviews, cheap essays, cheap seo, claim your prize, cracked apk, "
        "cracked software, crack download, easy money online, essay writing service, fake diploma, fast cash loans, free gift card, "
        "free gift cards, get rich quick, instant loan approval, keygen download, make money fast, make money online, miracle cure, "
        "no credit check, payday loan, payday loans, replica handbags, replica watches, serial key, work from home jobs, you have won"
    ),
    "betting": (
        "bet online, bonus spins, deposit bonus, fixed matches, free bet, free chips, free spins, high roller, live dealer, match odds, "
        "online slots, scratch cards, slot machine, slot machines, sports bets, video slots"
    ),
    "medicine": (
        "buy antibiotics, buy steroids, cheap drugs, diet drops, discount drugs, drugs online, hair loss cure, male enhancement, "
        "no prescription, order drugs, prescription free, testosterone booster, weight loss tea, without prescription"
    ),
}

EXAMPLE_RULES = (
    address_rule(BLOCK, "net/"),
    address_rule(ALLOW, "example.net/en/"),
    address_rule(BLOCK, "example.com/de/"),
    address_rule(ALLOW, "org/fr/"),
)


def unwanted_rules() -> list[UrlRule]:
    """Rules that block unwanted pages and sites of every category."""
    rules = [word_rule(BLOCK, w) for w in SPAM_WORDS]
    rules += [host_word_rule(BLOCK, w) for words in SITE_WORDS.values() for w in words.split()]
    return rules + [phrase_rule(BLOCK, p) for phrases in PHRASES.values() for p in phrases.split(", ")]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every address of ``pages``: address rules first, else words and phrases that mark unwanted pages."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, [*EXAMPLE_RULES, *unwanted_rules()]).select("page_id", "host", "path", "rule", "verdict")
