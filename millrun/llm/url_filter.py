"""URL filtering: host and path rules first, gradient-boosted trees on lexical features for the rest.

The rules label every URL they fit.  The trees learn from a bounded sample of
those labelled URLs and judge the URLs that no rule fits.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digits", "hyphens", "parameters",
            "entropy", "suffix_share", "suffix_blocked"]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits ``host`` or a parent domain of it and starts ``path``; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        fits.append(F.when(own & F.startswith(F.col("path"), F.lit(slash + path)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def entropy(text: Column) -> Column:
    """Bits per character of a string's own character distribution."""
    n = F.length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(
        F.length(c) > 0, (n - F.length(F.replace(text, c, F.lit("")))) / n).otherwise(0.0))
    return F.coalesce(F.aggregate(shares, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
                      F.lit(0.0))


def described(urls: DataFrame) -> DataFrame:
    """Adds the lexical features that need the URL alone, and its ``suffix`` (the host's last label)."""
    url = F.coalesce("url", F.lit(""))
    share = lambda pattern: F.regexp_count(url, F.lit(pattern)) / F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "host_depth": F.regexp_count("host", F.lit(r"\.")), "path_depth": F.regexp_count("path", F.lit("/")),
        "digits": share("[0-9]"), "hyphens": share("[-_]"), "parameters": F.regexp_count(url, F.lit("[?&][^?&#=]*=")),
        "entropy": entropy(url), "suffix": F.substring_index("host", ".", -1),
    })


def judge(urls: DataFrame, rules: dict[str, str], sample: int = 20_000, trees: int = 10, keep=("page_id",)) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every URL.

    Returns the ``keep`` columns with ``host``, ``path``, ``rule`` (null where
    none fits) and ``verdict``.  ``keep`` columns with these names are
    replaced.  ``rules`` maps ``host/path`` to a verdict.  About ``sample``
    URLs with a rule, drawn by a hash, train the trees; if they all have one
    verdict, every other URL gets it, and ``allow`` if there are none.  A null
    URL, or one without ``://``, has an empty host and path.
    """
    carried = [c for c in dict.fromkeys(keep) if c not in ("host", "path", "rule", "verdict")]
    named = urls.select(*[F.col(c).alias(f"_{c}") for c in carried], "url").withColumns(
        {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).withColumn("rule", fitting_rule(rules))
    ruled = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    rows = described(named.withColumn("ruled", ruled))
    total = rows.where("rule is not null").count()
    draw = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int(min(1.0, sample / max(total, 1)) * (1 << 30))
    learned = rows.where(F.col("rule").isNotNull() & draw).withColumn("label", (F.col("ruled") == "block").cast("double"))
    suffixes = learned.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("blocked"))
    known = {r.suffix: (r.n, r.blocked) for r in suffixes.collect()}  # at most ``sample`` rows
    seen, bad = sum(n for n, _ in known.values()), sum(b for _, b in known.values())
    columns = [F.col(c).alias(c[1:]) for c in named.columns if c.startswith("_")]
    if 0 < bad < seen:
        table = F.create_map(*[F.lit(x) for k, (n, b) in known.items() for x in (k, F.struct(
            F.lit(n / seen).alias("share"), F.lit((b + bad / seen) / (n + 1)).alias("blocked")))])
        own = F.element_at(table, F.col("suffix"))
        suffix = {"suffix_share": F.coalesce(own.share, F.lit(0.0)),
                  "suffix_blocked": F.coalesce(own.blocked, F.lit(bad / seen))}
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        train = vectors.transform(learned.withColumns(suffix)).select("features", "label")
        model = GBTClassifier(maxIter=trees, maxDepth=4, seed=7).fit(train)
        rows = model.transform(vectors.transform(rows.withColumns(suffix)))
        other = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    else:
        other = F.lit("block" if bad else "allow")
    return rows.select(*columns, "host", "path", "rule", F.coalesce("ruled", other).alias("verdict"))
