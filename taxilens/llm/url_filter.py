"""URL filter: listed rules first, then a tree of path templates judged by labelled purity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.text import whole

# (host, path prefix, verdict); a rule covers the host and all its subdomains.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for null or a text without `://`."""
    url = whole(url)
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def match_rules(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of the longest fitting rule and its verdict, or null."""
    def one(rule) -> Column:
        name, prefix, verdict = rule
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        return F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")))

    return F.coalesce(*[one(r) for r in sorted(rules, key=lambda r: -len(r[0] + r[1]))])


def templates(df: DataFrame, min_share: float = 0.02, min_count: int = 5) -> DataFrame:
    """Adds `_template` to rows with `_host` and `_path`.

    The tree is grown per host from segment counts: a segment that holds less than
    `min_share` of its host's paths at its depth, or fewer than `min_count`, is variable
    and becomes `*`. At most 1 / min_share segments stay fixed per host and depth.
    """
    df = df.withColumn("_segments", F.split("_path", "/"))
    seen = df.select("_host", F.posexplode("_segments").alias("depth", "segment")) \
        .groupBy("_host", "depth", "segment").agg(F.count("*").alias("n"))
    total = seen.groupBy("_host", "depth").agg(F.sum("n").alias("total"))
    fixed = seen.where(F.col("n") >= min_count).join(total, ["_host", "depth"]) \
        .where(F.col("n") >= min_share * F.col("total")) \
        .groupBy("_host").agg(F.collect_set(F.struct("depth", "segment")).alias("_fixed"))
    known = lambda s, i: F.coalesce(F.array_contains("_fixed", F.struct(i.alias("depth"), s.alias("segment"))), F.lit(False))
    return df.join(fixed, "_host", "left").withColumn("_template", F.array_join(F.transform(
        "_segments", lambda s, i: F.when(known(s, i), s).otherwise("*")), "/")).drop("_fixed", "_segments")


def template_verdicts(df: DataFrame, prior_weight: float = 4.0, alike: float = 2.0, most_blocked: float = 0.5) -> DataFrame:
    """One verdict per host and template from rows with `_blocked` (true, false, null: unlabelled).

    A template's labels are pooled with those of its siblings, equal but for their first segment,
    whose own share of blocked labels differs from its share by at most `alike` standard errors.
    Purity is the pooled share, smoothed by the share over all labels. Nothing shows which siblings
    a template without labels is like, so it is allowed.
    """
    each = df.withColumn("_branch", F.regexp_replace("_template", "^/[^/]*", "/*")) \
        .groupBy("_host", "_branch", "_template") \
        .agg(F.count("_blocked").alias("n"), F.sum(F.col("_blocked").cast("int")).alias("b")).where("n > 0")
    prior = each.agg((F.sum("b") / F.sum("n")).alias("p"))

    def agree(s: Column, t: Column) -> Column:
        share = (s["b"] + t["b"]) / (s["n"] + t["n"])
        return F.abs(s["b"] / s["n"] - t["b"] / t["n"]) <= alike * F.sqrt(share * (1 - share) * (1 / s["n"] + 1 / t["n"]))

    # At most 1 / min_share first segments are fixed per host, so a branch's list is short.
    own = F.struct("_template", "n", "b")
    near = each.groupBy("_host", "_branch").agg(F.collect_list(own).alias("_near")) \
        .select("_host", "_near", F.explode("_near").alias("_own")) \
        .withColumn("_near", F.filter("_near", lambda s: agree(s, F.col("_own"))))
    total = lambda name: F.aggregate("_near", F.lit(0).cast("long"), lambda x, s: x + s[name])
    purity = (total("b") + prior_weight * F.col("p")) / (total("n") + prior_weight)
    return near.join(F.broadcast(prior)) \
        .select("_host", "_own._template", F.when(purity > most_blocked, "block").otherwise("allow").alias("_learned"))


def judge(df: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """Adds `_host`, `_path`, `_rule` and `_verdict` to every row; the rules' verdicts are the labels."""
    host, path = parts(F.col(url))
    df = df.withColumn("_host", host).withColumn("_path", path)
    df = df.withColumn("_match", match_rules(F.col("_host"), F.col("_path"), rules))
    df = templates(df.withColumn("_blocked", F.col("_match.verdict") == "block"))
    return df.join(template_verdicts(df), ["_host", "_template"], "left") \
        .withColumn("_rule", F.col("_match.rule")) \
        .withColumn("_verdict", F.coalesce("_match.verdict", "_learned", F.lit("allow")))


def url_filter(spark, data_dir: str) -> DataFrame:
    """Every page with its host, path, fitting rule and verdict."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", *[F.col("_" + c).alias(c) for c in ("host", "path", "rule", "verdict")])
