"""URL filtering by host reputation, with fixed rules taking precedence.

Pages whose outcome is known (1 bad, 0 good) are counted per host.  A host's
rate of bad pages is shrunk towards that of its registered domain, the
domain's towards that of its suffix, and the suffix's towards that of all
pages: each level's posterior mean is the next one's beta prior, worth a fixed
number of pages.  A host is blocked when the lower bound of its posterior rate
is above the allowed rate, so few bad pages alone never block it.

Pages are counted before any shuffle, so a host with a third of all pages
costs one row per task.  The verdicts are joined back to the pages with each
host spread over several salts.  A url that is null or has no ``://`` has an
empty host and path; such pages form one host.  Pages without an outcome count
for nothing; repeated pages count as often as they occur; with no outcomes at
all nothing is blocked.  Other columns of the pages are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmfunnel.llm.storage import read_table, stored

SALTS = 16
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
# Second-level labels under which two-letter suffixes register domains.
SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "org"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path, without query and fragment."""
    absolute = F.instr(url, "://") > 0
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(absolute, host).otherwise(""), F.when(absolute, path).otherwise("")


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host and its public suffix; an address without dots is its own."""
    labels = F.split(host, r"\.")
    long_suffix = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(SECOND_LEVEL)
    long_suffix &= F.size(labels) > 2
    last = {n: F.substring_index(host, ".", -n) for n in (1, 2, 3)}
    return F.when(long_suffix, last[3]).otherwise(last[2]), F.when(long_suffix, last[2]).otherwise(last[1])


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the rules that fit, and its verdict; both null if none fits."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, outcome in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, outcome).otherwise(verdict)
    return found, verdict


def host_reputation(outcomes: DataFrame, *, strength: float = 20.0, deviations: float = 2.0) -> DataFrame:
    """Posterior rate of bad pages per host with its lower bound, from rows of ``url`` and ``bad`` (0, 1 or null).

    ``strength`` is the number of pages that a prior counts for.
    """
    host, _ = host_and_path(F.col("url"))
    hosts = outcomes.groupBy(host.alias("host")).agg(
        F.count("bad").alias("n_pages"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("n_bad")
    )
    domain, suffix = registered_domain(F.col("host"))
    # Written once, so that the levels above do not read the pages again.
    hosts = stored(hosts.select("*", domain.alias("domain"), suffix.alias("suffix")), "hosts")
    sums = [F.sum("n_pages").alias("n_pages"), F.sum("n_bad").alias("n_bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(((F.sum("n_bad") + 1) / (F.sum("n_pages") + 2)).alias("_prior"))

    def shrunk(prior: Column) -> Column:
        return (F.col("n_bad") + strength * prior) / (F.col("n_pages") + strength)

    suffixes = suffixes.select("suffix", shrunk(total.scalar()).alias("suffix_rate"))
    domains = domains.join(suffixes, "suffix").select("domain", "suffix_rate", shrunk(F.col("suffix_rate")).alias("domain_rate"))
    rate = shrunk(F.col("domain_rate"))
    error = F.sqrt(rate * (1 - rate) / (F.col("n_pages") + strength + 1))
    return hosts.join(domains, "domain").select(
        "host", "n_pages", "n_bad", "suffix_rate", "domain_rate", rate.alias("rate"), F.greatest(rate - deviations * error, F.lit(0.0)).alias("lower_bound")
    )


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: list[tuple[str, str]], allowed_rate: float = 0.5) -> DataFrame:
    """Each page's host, path, fitting rule and verdict; pages without a rule get their host's verdict."""
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int").alias("_salt"))
    hosts = reputation.select("host", "rate", "lower_bound", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    blocked = F.coalesce(F.col("lower_bound") > allowed_rate, F.lit(False))
    return judged.join(hosts, ["host", "_salt"], "left").select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "rate",
        "lower_bound",
    )


def junk_page(html: Column) -> Column:
    """1 for a page whose article is mostly symbols or shouting, 0 for another page with text, else null."""
    body = F.regexp_replace(F.substring_index(html, "<article>", -1), r"<[^>]*+>|&[a-z]++;", "")
    noise = F.length(body) - F.length(F.translate(body, "!#$%*|~^", ""))
    words = F.length(body) - F.length(F.translate(body, " \n", "")) + 1
    return F.when(F.length(F.trim(body)) > 0, (noise > words).cast("int"))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every page's url; a page's outcome is bad if its own article is junk."""
    pages = read_table(spark, source_dir, "pages")
    reputation = host_reputation(pages.select("url", junk_page(F.col("html")).alias("bad")))
    return judge_urls(pages, reputation, RULES)
