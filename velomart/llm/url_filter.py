"""URL filtering by host and path rules, and by a learned score where no rule fits.

The score is a logistic regression on hashed letter n-grams of host and path, trained from
a small table of labelled URLs. It is applied as plain SQL expressions: the weights
become one array, so judging a URL takes no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 4
BUCKETS = 1024

#: Rules as (verdict, host, start of the path).
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

#: Invented URLs of unwanted sites, for training.
BLOCKED = [
    "http://cheap-pills-online.test/buy/viagra", "http://www.best-pills.test/order", "http://pills-discount.test/cheap/meds",
    "http://spam-offers.test/win", "http://seo-spam.test/links", "http://link-farm.test/page1", "http://content-farm.test/spam/9",
    "http://adult-cams.test/live", "http://www.adult-dating.test/join", "http://xxx-adult.test/videos", "http://hot-xxx.test/free",
    "http://free-porn.test/watch", "http://porn-tube.test/hd", "http://casino-bonus.test/play", "http://online-casino.test/slots",
    "http://betting-casino.test/jackpot", "http://payday-loans.test/apply", "http://fast-loans.test/cash", "http://replica-watches.test/sale",
    "http://free-money.test/now", "http://malware-download.test/crack", "http://warez-crack.test/keygen",
    "http://ads-tracker.test/pixel", "http://track-ads.test/click", "http://free-bets-today.test/odds",
]

#: Invented URLs of ordinary sites, for training.
ALLOWED = [
    "http://www.city-library.test/opening-hours", "http://news.daily-post.test/en/politics", "http://blog.gardener.test/2020/tulips",
    "http://docs.parser.test/reference/api", "http://university.test/physics/course", "http://www.weather.test/de/berlin",
    "http://museum.test/exhibitions/spring", "http://recipes.kitchen.test/soup", "http://m.football.test/results",
    "http://www.trains.test/fr/horaires", "http://wiki.history.test/rome", "http://forum.cycling.test/thread/812",
    "http://shop.books.test/novels", "http://health.clinic.test/es/contacto", "http://science.journal.test/issue/4",
    "http://music.festival.test/tickets", "http://maps.hiking.test/alps", "http://blog.travel.test/en/lisbon",
    "http://school.test/timetable", "http://www.theatre.test/en/582", "http://m.thornton.test/fr/19", "http://tionshire.test/es/744",
    "http://blog.therapy.test/en/31", "http://www.northern.test/de/200",
    "http://archive.letters.test/1890", "http://www.observatory.test/en/moon", "http://blog.threads.test/es/5",
    "http://m.theory.test/en/901", "http://parliament.test/debates", "http://www.hospital.test/visitors",
    "http://birds.atlas.test/owl", "http://orchestra.test/season", "http://www.harbour.test/de/tides", "",
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _buckets(host: str, path: str) -> Column:
    """Bucket of each n-gram of ``^host/path$``."""
    address = f"concat('^', {host}, {path}, '$')"
    return F.expr(f"transform(sequence(1, greatest(1, length({address}) - {GRAM - 1})), "
                  f"i -> cast(pmod(xxhash64(substring({address}, i, {GRAM})), {BUCKETS}) AS int))")


def train(urls: DataFrame) -> tuple[float, list[float]]:
    """Intercept and bucket weights learned from ``url`` and ``label`` (1: unwanted)."""
    counts = F.expr(f"transform(sequence(0, {BUCKETS - 1}), b -> cast(array_contains(grams, cast(b AS int)) AS double))")
    rows = (
        urls.select(F.col("label").cast("double").alias("label"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("grams", _buckets("host", "path")).select("label", array_to_vector(counts).alias("features"))
    )
    model = LogisticRegression(regParam=0.02, standardization=False, maxIter=50).fit(rows)
    return float(model.intercept), [float(w) for w in model.coefficients]


def labelled_urls(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(u, 1) for u in BLOCKED] + [(u, 0) for u in ALLOWED], "url string, label int")


def judge_urls(pages: DataFrame, model: tuple[float, list[float]], rules: list[tuple[str, str, str]] | None = None,
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to each row.

    A rule fits its host and all subdomains if the path starts with the rule's. The
    longest fitting rule decides; without one, a ``score`` of a half or more blocks. A null
    URL, or one without ``://``, has an empty host and path and is scored like any other.
    Input columns named like an added one are replaced.
    """
    intercept, weights = model
    added = ["host", "path", "rule", "score", "verdict"]
    url = F.col(url_col)
    judged = pages.withColumns({"__host": host_of(url), "__path": path_of(url)})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, host, start in sorted(RULES if rules is None else rules, key=lambda r: len(r[1] + r[2])):
        fits = (F.concat(F.lit("."), F.col("__host")).endswith(f".{host}")) & F.col("__path").startswith(start)
        rule, verdict = F.when(fits, host + start).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    total = F.aggregate(F.array_distinct(_buckets("__host", "__path")), F.lit(intercept),
                        lambda sum_, b: sum_ + F.get(F.lit(weights), b))
    judged = judged.withColumns({"__rule": rule, "__score": 1 / (1 + F.exp(-total)), "__verdict": verdict}).withColumn(
        "__verdict", F.coalesce("__verdict", F.when(F.col("__score") >= 0.5, "block").otherwise("allow")))
    kept = [c for c in pages.columns if c not in added]
    return judged.select(*kept, *[F.col(f"__{c}").alias(c) for c in added])
