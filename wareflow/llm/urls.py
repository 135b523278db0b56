"""URL verdicts for crawled pages: explicit host and path rules first, then a learned filter.

The learned part is a logistic regression on hashed character trigrams of the
host and the path, fitted from a small table of labelled URLs.  Everything runs
as DataFrame and Spark ML stages inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.session import run_scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host and path prefix, verdict); the longest rule that fits a URL wins.
DEFAULT_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

# Words of invented hosts that the seed table blocks or allows.
BLOCKED_WORDS = ["spam", "farm-links", "cheap-pills", "pills", "viagra", "cheap-watches", "replica-bags", "casino", "casino-bonus",
                 "jackpot", "poker-win", "slots", "betting", "adult-chat", "xxx-videos", "porn", "sexcam", "escort", "seo-links",
                 "buy-followers", "free-money", "payday-loans", "crypto-doubler", "keygen", "warez", "torrent-crack"]
ALLOWED_WORDS = ["news", "library", "gardening", "weather", "history", "school", "recipes", "museum", "cycling", "docs", "nation",
                 "university", "science", "travel", "health", "theatre", "poetry", "football", "railway", "city-council", "parliament",
                 "hospital", "kitchen", "mountains", "birdwatching", "astronomy", "chess", "orchestra", "farming", "links-golf",
                 "mother-and-child", "northern-stations", "heating", "reading", "stone-houses", "forest", "gathering", "thesis", "orient",
                 "notions", "wheat", "another-thing", "bookshop", "cooking", "observer", "island", "winter", "tea-house", "printing",
                 "the-thread", "lantern", "bridges", "inland-sea", "translation", "theory", "hands-on", "shore", "erosion", "blending"]
PLACES = ["https://www.{}.example.com/en/{}", "http://{}.example.net/de/{}", "https://blog.{}.example.com/{}.html",
          "http://m.{}.example.net/fr/{}?page=2", "https://the-{}.example.com/es/{}", "http://{}-online.example.net/en/{}"]


def labelled_urls() -> list[tuple[str, int]]:
    """The seed table that the filter is fitted from: every word in every place, with its label (1: block)."""
    words = [(word, 1) for word in BLOCKED_WORDS] + [(word, 0) for word in ALLOWED_WORDS]
    return [(place.format(word, (7 * i + 31 * k) % 500), label) for i, (word, label) in enumerate(words) for k, place in enumerate(PLACES)]


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule covering the host (or a parent domain) and the start of the path, else null.

    ``rules`` is a short list kept by hand; it becomes one expression, not a join.
    """
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        domain, slash, prefix = rule.partition("/")
        same_host = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(same_host & path.startswith(slash + prefix), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def trigrams(text: Column, tag: str) -> Column:
    """Character trigrams of a padded text, each marked with the part of the URL it comes from."""
    padded = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(tag), F.substring(padded, i, F.lit(3))))


def with_url_parts(df: DataFrame, url: str = "url") -> DataFrame:
    return df.select("*", host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))


def fit_url_filter(labelled: DataFrame, features: int = 1 << 14, reg: float = 0.01) -> PipelineModel:
    """Fit the filter from a small table of ``url`` and ``label`` (1: block, 0: allow).

    The model is stored and read again: a fresh one keeps its training summary, and with
    it the session, which can't be sent to tasks once a write has been observed.
    """
    path = run_scratch(labelled.sparkSession, "url-filter")
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
              LogisticRegression(regParam=reg, maxIter=50)]
    Pipeline(stages=stages).fit(_grams(with_url_parts(labelled)).select("grams", "label")).write().save(path)
    return PipelineModel.load(path)


def _grams(df: DataFrame) -> DataFrame:
    return df.withColumn("grams", F.concat(trigrams(F.col("host"), "h:"), trigrams(F.col("path"), "p:")))


def judge_urls(pages: DataFrame, key: str, model: PipelineModel, rules: list[tuple[str, str]],
               threshold: float = 0.5) -> DataFrame:
    """Verdict per page: that of the longest fitting rule, else the fitted filter's.

    Returns ``key``, host, path, rule (null where none fits), verdict and the
    filter's block_score (0 to 1).  A null URL, or one without ``://``, has an
    empty host and path and is judged on those.  Repeated rows are judged alike;
    other columns of ``pages`` are not read.
    """
    parts = with_url_parts(pages.select(key, "url"))
    scored = model.transform(_grams(parts))
    judged = scored.select(key, "host", "path",
                           matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
                           vector_to_array("probability")[1].alias("block_score"))
    said = reduce(lambda when, r: when.when(F.col("rule") == r[0], F.lit(r[1])), rules[1:],
                  F.when(F.col("rule") == rules[0][0], F.lit(rules[0][1]))) if rules else F.lit(None)
    learned = F.when(F.col("block_score") >= threshold, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(key, "host", "path", "rule", F.coalesce(said, learned).alias("verdict"), "block_score")


def run_judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page of ``pages`` by its URL."""
    labelled = spark.createDataFrame(labelled_urls(), "url string, label int")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages, "page_id", fit_url_filter(labelled), DEFAULT_RULES)
