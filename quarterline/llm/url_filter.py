"""URL filter: block and allow rules first, a character model for all other URLs.

Rules name a host and the start of a path. The longest rule that fits a URL
decides. URLs that no rule covers are judged by logistic regression on hashed
character n-grams of host and path, trained from a small table of labelled
URLs. Everything runs as DataFrame expressions and Spark's own ML stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm.rows import ascii_lower, staged, table

# Verdict and rule; a rule is a host, with its subdomains, and the start of a path.
HOST_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

NGRAM = 4
FEATURES = 1 << 14
# At most so many labelled URLs are used to train, chosen by their hash.
TRAINING_URLS = 20_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a NULL URL or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    same = (F.col("host") == host) | F.col("host").endswith("." + host)
    return same & F.col("path").startswith(slash + path)


def longest_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as struct (rule, verdict), else NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    return F.coalesce(F.lit(None).cast("struct<rule:string,verdict:string>"), *[
        F.when(_fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, rule in ordered])


def _ngrams(text: Column, mark: str) -> Column:
    """Character n-grams of ``text`` between bounds; ``mark`` keeps those of host and path apart."""
    bounded = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(bounded) - NGRAM + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(bounded, i, F.lit(NGRAM))))


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("url_grams", F.concat(_ngrams(F.col("host"), "h"), _ngrams(F.col("path"), "p")))


def train_url_model(labelled: DataFrame, max_urls: int = TRAINING_URLS) -> PipelineModel | None:
    """Fit the character model on ``labelled``: host, path and ``blocked`` (0 or 1).

    Repeated URLs count once; rows without a label are left out. With more than
    ``max_urls`` URLs, those with the smallest hashes are used. No labelled URL
    gives no model.
    """
    sample = (labelled.dropna(subset=["blocked"]).groupBy("host", "path").agg(F.max("blocked").cast("double").alias("label"))
              .orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_urls))
    sample = staged(_with_grams(sample), "labelled-urls")
    if not sample.head(1):
        return None
    hashing = HashingTF(numFeatures=FEATURES, inputCol="url_grams", outputCol="url_features", binary=True)
    model = LogisticRegression(featuresCol="url_features", labelCol="label", regParam=0.001, maxIter=50,
                               probabilityCol="url_probability", rawPredictionCol="url_raw", predictionCol="url_blocked")
    return PipelineModel([hashing, model.fit(hashing.transform(sample))])


def filter_urls(urls: DataFrame, labelled: DataFrame | None = None, rules: Sequence[tuple[str, str]] = HOST_RULES,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per URL: ``id_col``, host, path, rule (or NULL), verdict (block or allow).

    ``labelled`` holds columns host, path and blocked; without it, the URLs that
    a rule decides teach the model, so that it carries the rules over to similar
    hosts and paths. A NULL URL and one without ``://`` have an empty host and
    path. Repeated rows are judged alike. With no labelled URL at all, a URL
    without a rule is allowed. Other columns of ``urls`` are not read.
    """
    host, path = url_parts(F.col("url"))
    parts = (urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
             .select("id", host.alias("host"), path.alias("path")).withColumn("found", longest_rule(rules)))
    if labelled is None:
        labelled = parts.filter("found is not null").select(
            "host", "path", (F.col("found.verdict") == "block").cast("int").alias("blocked"))
    model = train_url_model(labelled)
    if model is None:
        judged = parts.withColumn("url_blocked", F.lit(0.0))
    else:
        judged = model.transform(_with_grams(parts))
    learned = F.when(F.col("url_blocked") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", learned).alias("verdict"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every row of table ``pages``."""
    return filter_urls(table(spark, folder, "pages"))
