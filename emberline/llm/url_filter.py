"""Allow or block pages by their addresses: host rules first, then a classifier over segmented names.

Host names run words together.  A unigram Viterbi search splits each part of a
host into the likeliest words, with word frequencies from the addresses
themselves, and multinomial naive Bayes judges the words of host and path.  The
classifier needs no labelled pages: hosts that hold one of a few seed words
teach it what unwanted addresses look like, and it finds others by the words
they share with them.

Addresses are dealt to blocks; each block sends the words it may need, gets
their values back and judges its addresses.  So every word counts, however rare,
and the words need not fit in one place.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from emberline.llm.frames import materialize

#: ``host/path`` prefixes and what happens to pages below them; the longest that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words that mark a host as unwanted.
SEEDS = (
    "ads", "adult", "bet", "bets", "betting", "bingo", "casino", "escort", "gambling", "hacked", "jackpot", "loan", "loans", "lottery", "malware", "phishing",
    "pills", "poker", "porn", "replica", "roulette", "sex", "slots", "spam", "track", "tracker", "tracking", "viagra", "warez", "xxx",
)
#: Other words common in host names, so that they are split off whole.
COMMON = (
    "best", "blog", "buy", "cheap", "club", "farm", "free", "game", "games", "get", "home", "live", "news", "online", "play", "shop", "site", "store", "top", "win", "world", "x",
)
#: How often a listed word counts as seen, beside its real occurrences.
LISTED = 50
LONGEST = 24
#: Bytes of addresses in a block, about.
BLOCK_BYTES = 1 << 20


def parts(url: Column) -> tuple[Column, Column]:
    """Host, with ASCII letters lower-cased, and path of an address; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is ``host`` or above it and whose path begins ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def split_name(name: str, log_count: dict[str, float], unknown: float) -> list[str]:
    """The likeliest words that make up ``name``; unknown words cost more the longer they are."""
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        score, start = max(
            (best[i] + log_count.get(name[i:end], unknown - 2.5 * (end - i)), i) for i in range(max(0, end - LONGEST), end)
        )
        best.append(score)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def _letter_runs(name: Column) -> Column:
    return F.filter(F.split(F.lower(name), r"[^\p{L}]+"), lambda w: F.length(w) > 0)


def _answered(rows: DataFrame, asked: DataFrame, values: DataFrame):
    """``rows`` by block, beside the ``values`` of the words that each block asks for."""
    replies = asked.distinct().join(values, "word").select((F.col("block") + 0).alias("block"), "word", "value")
    return rows.groupBy("block").cogroup(replies.groupBy("block"))


def _values(replies: pa.Table) -> dict[str, float]:
    return dict(zip(replies.column("word").to_pylist(), replies.column("value").to_pylist()))


def _with_host_words(rows: DataFrame) -> DataFrame:
    """``rows`` with ``in_host``, the words of the host, by their frequencies in all paths and the listed words."""
    listed = rows.sparkSession.createDataFrame([(w, LISTED) for w in SEEDS + COMMON], "word string, n long")
    seen = rows.select(F.explode(_letter_runs(F.col("path"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = materialize(seen.unionByName(listed).groupBy("word").agg(F.sum("n").alias("n")), "path-words")
    total = math.log(counts.agg(F.sum("n")).first()[0])

    rows = rows.withColumn("names", _letter_runs(F.col("host")))
    names = rows.select("block", F.explode("names").alias("name")).distinct()
    ends = names.select("block", "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("first"))
    size = F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length("name") - F.col("first") + 1))
    asked = ends.select("block", "name", "first", F.explode(size).alias("size")).select("block", F.substring("name", F.col("first"), F.col("size")).alias("word"))

    def split_hosts(table: pa.Table, replies: pa.Table) -> pa.Table:
        log_count = _values(replies)
        names = table.column("names").to_pylist()
        known = {name: split_name(name, log_count, -total) for name in set().union(*names)}
        return table.drop_columns(["names"]).append_column("in_host", pa.array([[w for name in some for w in known[name]] for some in names], pa.list_(pa.string())))

    schema = StructType([f for f in rows.schema if f.name != "names"]).add("in_host", ArrayType(StringType()))
    return _answered(rows, asked, counts.select("word", (F.ln("n") - total).alias("value"))).applyInArrow(split_hosts, schema)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, id_col: str = "page_id", url_col: str = "url", smoothing: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of ``pages``.

    ``verdict`` is ``allow`` or ``block``: the rule's where one fits, else the
    classifier's.  ``score`` is the classifier's log odds for blocking, also
    where a rule decides.  An address that is null or has no ``://`` has an
    empty host and path, and the classifier allows it.  Null and repeated ids
    are kept as they are; an empty table gives no rows.
    """
    host, path = parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    blocks = (rows.agg(F.sum(F.octet_length("host").cast("long") + F.octet_length("path"))).first()[0] or 0) // BLOCK_BYTES + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("page_id", "path"), F.lit(blocks)))
    worded = materialize(_with_host_words(rows), "host-words").withColumn("words", F.concat("in_host", _letter_runs(F.col("path"))))
    seeded = worded.select("words", F.arrays_overlap("in_host", F.array(*map(F.lit, SEEDS))).cast("long").alias("bad"))
    counts = materialize(seeded.select(F.explode("words").alias("word"), "bad").groupBy("word").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")), "address-words")
    n_bad, n = seeded.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
    distinct, all_bad, all_words = counts.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    bad, good = (math.log(smoothing * distinct + x) if distinct else 0.0 for x in (all_bad, all_words - all_bad))
    odds = counts.select("word", (F.ln(F.col("bad") + smoothing) - bad - F.ln(F.col("n") - F.col("bad") + smoothing) + good).alias("value"))
    prior = math.log((n_bad + smoothing) / (n - n_bad + smoothing))

    def log_odds(table: pa.Table, replies: pa.Table) -> pa.Table:
        value = _values(replies)
        scores = [prior + sum(value[w] for w in words) for words in table.column("words").to_pylist()]
        return table.drop_columns(["block", "words"]).append_column("score", pa.array(scores, pa.float64()))

    judged = worded.select("block", "page_id", "host", "path", "words")
    schema = StructType([f for f in judged.schema if f.name not in ("block", "words")]).add("score", DoubleType())
    scored = _answered(judged, judged.select("block", F.explode("words").alias("word")), odds).applyInArrow(log_odds, schema)
    scored = scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when((F.col("host") != "") & (F.col("score") > 0), "block").otherwise("allow")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
