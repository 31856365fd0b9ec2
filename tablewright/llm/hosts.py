"""URL filtering by list rules and by the reputation of hosts.

Reputation is estimated from labelled pages. A host's share of bad pages is
shrunk towards its registered domain's, that one's towards its suffix's, and
that one's towards the overall share. How strongly follows from the data: the
more the shares of hosts differ beyond chance, the less they are shrunk. A page
is blocked if even the lower bound of its host's bad share is too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.stored import stored
from tablewright.llm.words import ascii_lower

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Second labels under which countries register names, as in co.uk and com.mx.
SECOND_LABELS = tuple("ac asn co com edu go gob gouv gov govt gub gv ltd mil ne net nhs nom or org plc sch".split())
MOST_SUFFIX_LABELS = 8  # public suffixes have five at most


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    max_bad_share: float = 0.5,
    deviations: float = 1.645,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, bad_share, bad_share_low``.

    ``outcomes`` has ``page_id`` and boolean ``bad`` for labelled pages. ``rules``
    are ``(verdict, host/path)`` pairs; a rule fits its host and all subdomains
    if the path starts with the rule's, and the longest one that fits decides.
    Elsewhere the host's reputation does: ``block`` if ``bad_share_low``, the
    posterior mean less ``deviations`` posterior standard deviations, exceeds
    ``max_bad_share``.

    ``suffixes`` has a column ``suffix`` with the rules of a public suffix list, such
    as ``co.uk``, ``*.ck`` and ``!www.ck``; they tell which hosts belong to one registered
    domain. Without it, a suffix is the last label, or the last two if a two-letter
    country follows one of ``SECOND_LABELS``; suffixes by place (``city.kawasaki.jp``)
    and of hosting services (``github.io``) then count as registered domains.

    Null urls and urls without ``://`` have an empty host and path, and pages
    without a host share one reputation. A page labelled more than once counts
    once, as bad if any label says so. Outcomes without a page or with null
    ``bad`` are ignored; hosts without labelled pages take over their domain's
    share. Repeated pages each get their row.
    """
    url = F.coalesce("url", F.lit(""))
    parsed = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, URL_PARTS, 1)).alias("host"),
        F.regexp_extract(url, URL_PARTS, 2).alias("path"),
    )
    labelled = outcomes.where("bad is not null").groupBy("page_id").agg(F.max("bad").cast("long").alias("bad"))
    reputation = stored(_reputation(parsed.join(labelled, "page_id", "left"), suffixes), "hosts")
    low = F.col("mean") - deviations * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    fitting = _longest_rule(rules)
    own = F.when(low > max_bad_share, "block").otherwise("allow")
    return parsed.join(reputation, "host", "left").select(
        "page_id",
        "host",
        "path",
        fitting["rule"].alias("rule"),
        F.coalesce(fitting["verdict"], own).alias("verdict"),
        F.col("mean").alias("bad_share"),
        low.alias("bad_share_low"),
    )


def _longest_rule(rules: Sequence[tuple[str, str]]) -> Column:
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _reputation(pages: DataFrame, suffixes: DataFrame | None) -> DataFrame:
    """``host, mean, weight``: posterior bad share and the number of observations it is worth."""
    counts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("x"))
    size = F.when(_last(2).rlike(rf"^({'|'.join(SECOND_LABELS)})\.[a-z]{{2}}$"), 2).otherwise(1)
    if suffixes is not None:
        counts = stored(counts, "host-outcomes")
        counts = counts.join(_suffix_sizes(counts.select("host"), suffixes), "host", "left")
        size = F.coalesce("suffix_size", F.lit(1))
    hosts = stored(counts.select("host", _last(size + 1).alias("domain"), _last(size).alias("suffix"), "n", "x"), "host-counts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("x").alias("x")).first()
    overall = ((total.x or 0) + 0.5) / ((total.n or 0) + 1)
    suffixes = _shrunk(_summed(hosts, "suffix").withColumn("prior", F.lit(overall)))
    domains = _summed(hosts, "domain", "suffix").join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix")
    domains = _shrunk(domains)
    return _shrunk(hosts.join(domains.select("domain", F.col("mean").alias("prior")), "domain")).select(
        "host", "mean", "weight"
    )


def _last(n: Column | int) -> Column:
    """The last ``n`` labels of the host, without its port."""
    labels = F.split(F.regexp_replace("host", r":\d*$", ""), r"\.")
    n = F.lit(n) if isinstance(n, int) else n
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")


def _suffix_sizes(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``host, suffix_size``: labels of the longest suffix rule that fits; exceptions (``!``) come first."""
    n = F.col("n")
    labels = F.least(F.size(F.split("host", r"\.")), F.lit(MOST_SUFFIX_LABELS))
    ends = hosts.select("host", F.explode(F.sequence(F.lit(1), labels)).alias("n"))
    rules = F.array(
        F.struct(_last(n).alias("suffix"), n.alias("size"), F.lit(False).alias("exception")),
        F.struct(F.concat(F.lit("*."), _last(n - 1)).alias("suffix"), n.alias("size"), F.lit(False).alias("exception")),
        F.struct(F.concat(F.lit("!"), _last(n)).alias("suffix"), (n - 1).alias("size"), F.lit(True).alias("exception")),
    )
    fitting = ends.select("host", F.inline(rules)).join(suffixes.select("suffix").distinct(), "suffix")
    return fitting.groupBy("host").agg(F.max(F.struct("exception", "size"))["size"].alias("suffix_size"))


def _summed(hosts: DataFrame, *keys: str) -> DataFrame:
    return hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("x").alias("x"))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Beta-binomial posterior of each group around its ``prior`` mean; the prior's
    weight matches the variance between groups (method of moments)."""
    groups = stored(groups, "groups")
    n, x, p = F.col("n"), F.col("x"), F.col("prior")
    chance = n * p * (1 - p)
    moments = groups.agg(F.sum((x - n * p) ** 2 - chance).alias("excess"), F.sum(chance * (n - 1)).alias("scale")).first()
    alike = moments.excess / moments.scale if moments.scale else 0.0
    prior_weight = 1 / min(max(alike, 1e-3), 0.999) - 1
    return groups.withColumns({"mean": (x + prior_weight * p) / (n + prior_weight), "weight": n + prior_weight})
