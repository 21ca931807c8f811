"""Allow and block rules for web addresses, matched by hashed expressions.

A rule such as ``example.org/es/`` fits its host and every subdomain when the
address's path starts with the rule's path.  Each address is expanded into the
expressions that could be rules (every suffix of its host with every prefix of
its path, of the shapes that the rule table holds), the expressions are hashed,
and an equality join on short hash prefixes finds the candidates.  The full
digest confirms them, and the longest confirmed rule decides.

Addresses share hosts and path heads, so the expansion and the join run once
for each distinct (host, path head) pair; the verdicts are joined back after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import read_table

# The site rules of the ready-made report.
SITE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

# Words in a host name that mark gambling, adult and spam sites.
UNWANTED_HOST_WORDS = ["adult", "bets", "betting", "casino", "escort", "poker", "porn", "spam", "warez", "xxx"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SHORT_HASH_LENGTH = 8  # hexadecimal digits, 32 bits


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    unwanted_words: list[str] = UNWANTED_HOST_WORDS,
    url: str = "url",
) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``host_word``.

    ``rules`` has the columns ``rule`` (host, then ``/`` and a path prefix) and
    ``verdict`` (``allow`` or ``block``).  The longest fitting rule wins; of
    equally long ones with different verdicts, ``block``.  Without a rule, an
    address is blocked when a hyphen- or dot-separated word of its host is in
    ``unwanted_words`` (given back as ``host_word``), and allowed otherwise.
    A NULL address, or one without ``://``, has an empty host and path and no
    rule, so it is allowed.  Repeated rows stay.  Columns of ``pages`` that have
    the name of an added column are replaced.

    The distinct (label count, path length) shapes of the rules are read to the
    driver; their number is bounded by the depth of host names times the length
    of the longest rule path.
    """
    rules = rules.select(
        "rule",
        "verdict",
        F.substring_index("rule", "/", 1).alias("rule_host"),
        F.expr("substring(rule, locate('/', rule))").alias("rule_path"),
    ).where(F.col("rule").contains("/"))
    shape = [F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("path_length")]
    shapes = sorted(map(tuple, rules.select(*shape).distinct().collect()))
    head_length = max([n for _, n in shapes], default=0)

    added = ["host", "path", "rule", "verdict", "host_word"]
    judged = pages.withColumns({"__host": url_host(F.col(url)), "__path": url_path(F.col(url))})
    judged = judged.drop(*[c for c in added if c != url]).withColumn("__head", F.substring("__path", 1, head_length))
    addresses = judged.select("__host", "__head").distinct()

    host_labels = F.split("__host", r"\.")
    site_expressions = [
        F.when(
            (F.size(host_labels) >= labels) & (F.length("__head") >= length),
            F.concat(
                F.array_join(F.slice(host_labels, F.size(host_labels) - labels + 1, labels), "."),
                F.substring("__head", 1, length),
            ),
        )
        for labels, length in shapes
    ]
    # A word expression has no slash, so it never equals a site rule.
    word_expressions = F.transform(F.split("__host", "[.-]"), lambda word: F.concat(F.lit("word:"), word))
    expressions = F.array_compact(F.concat(F.array(*site_expressions).cast("array<string>"), word_expressions))

    known = rules.select("rule", "verdict").unionByName(_word_rules(pages.sparkSession, unwanted_words))
    known = known.withColumn("rule_digest", F.sha2("rule", 256)).withColumn("short", _short("rule_digest"))
    fitting = (
        addresses.select("__host", "__head", F.explode(F.array_distinct(expressions)).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("short", _short("digest"))
        .join(known, "short")
        .where(F.col("digest") == F.col("rule_digest"))
    )
    is_site = F.col("rule").contains("/")
    best = fitting.groupBy("__host", "__head").agg(
        F.max_by(
            F.struct("rule", "verdict"),
            F.struct(is_site, F.length("rule"), F.col("verdict") == "block", "rule"),
        ).alias("best")
    )
    by_site = F.col("best.rule").contains("/")
    return judged.join(best, ["__host", "__head"], "left").select(
        *[F.col(c) for c in judged.columns if c not in ("__host", "__path", "__head")],
        F.col("__host").alias("host"),
        F.col("__path").alias("path"),
        F.when(by_site, F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.when(~by_site, F.substring_index("best.rule", ":", -1)).alias("host_word"),
    )


def _short(digest: str) -> Column:
    return F.substring(digest, 1, _SHORT_HASH_LENGTH)


def _word_rules(spark: SparkSession, words: list[str]) -> DataFrame:
    return spark.createDataFrame([(f"word:{w}", "block") for w in words], "rule string, verdict string")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page address of the ``pages`` table by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "host_word")


# The same hosts, paths and site-rule verdicts in SQL, without hashing; word rules come after site rules.
PAGE_URL_VERDICTS_SQL = r"""
WITH rules(host_end, path_start, rule, verdict) AS (VALUES
  ('org', '/', 'org/', 'allow'), ('example.org', '/es/', 'example.org/es/', 'block'),
  ('example.org', '/en/1', 'example.org/en/1', 'block'), ('com', '/fr/', 'com/fr/', 'allow'),
  ('com', '/de/', 'com/de/', 'block')),
after AS (SELECT page_id, CASE WHEN url LIKE '%://%' THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                 regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM after),
judged AS (SELECT *, (SELECT arg_max(r, length(r.rule)) FROM rules r
                      WHERE starts_with(path, r.path_start) AND (host = r.host_end OR ends_with(host, '.' || r.host_end))) AS best,
                  (SELECT max(w) FROM (SELECT unnest(regexp_split_to_array(host, '[.-]')) AS w)
                   WHERE w IN ('adult', 'bets', 'betting', 'casino', 'escort', 'poker', 'porn', 'spam', 'warez', 'xxx')) AS word FROM parts)
SELECT page_id, host, path, best.rule AS rule, coalesce(best.verdict, CASE WHEN word IS NULL THEN 'allow' ELSE 'block' END) AS verdict
FROM judged
"""
