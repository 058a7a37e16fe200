"""Web addresses judged by rules and by a list of unwanted URLs.

A rule such as ``example.net/en/`` fits its host and all subdomains wherever
the path starts with the rule's path; the longest fitting rule decides. Every
other address is blocked if the list names it. Spellings of one page are
compared by their canonical form.

Few addresses are on a list, so most are settled by a blocked Bloom filter:
each listed URL sets eight bits of one 512-bit block, chosen by its hash. An
address whose bits are not all set is not listed. The others go to an exact
join with the list, which removes the false positives. The filter is a table
of blocks with two bytes per listed URL; Spark broadcasts it if its written
size allows and joins by block number otherwise, as it does with the list.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.materialize import materialize

WORDS = 8                # 64-bit words of a block; a URL sets one bit in each
URLS_PER_BLOCK = 32      # 16 bits per URL: about one false positive in 2,000


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the text after the first ``://`` up to ``/``, ``?`` or ``#``, in lower case, and what follows up to
    ``?`` or ``#``. Both are empty for NULL and for text without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page; NULL without a host.

    Leaves out the scheme, a leading ``www.``, the standard ports, slashes at
    the end, the fragment and campaign parameters, and sorts the parameters.
    """
    host, path = url_parts(url)
    site = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)?$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|gclid|fbclid)(=|$)")))
    parameters = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(site != "", F.concat(site, F.regexp_replace(path, "/+$", ""), parameters))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest fitting rule, or NULL. ``rules`` is a short list; single pages belong on the list of URLs."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _block(url: str, blocks: int) -> Column:
    return F.expr(f"pmod(xxhash64({url}), {blocks})")


def _bit(url: str, word: int) -> Column:
    return F.expr(f"shiftleft(1L, CAST(shiftright(xxhash64({url}, 1), {6 * word}) & 63 AS INT))")


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """(block, w0 .. w7): the filter of the column ``listed_url``, one row per block with a listed URL."""
    return listed.groupBy(_block("listed_url", blocks).alias("block")).agg(
        *[F.bit_or(_bit("listed_url", k)).alias(f"w{k}") for k in range(WORDS)])


def judge_urls(pages: DataFrame, listed: DataFrame, block: Sequence[str] = (), allow: Sequence[str] = ()) -> DataFrame:
    """(page, host, path, rule, listed, verdict): one row per row of ``pages``, whose columns are in the struct ``page``.

    ``pages`` and ``listed`` need a column ``url``. ``rule`` is NULL where none
    fits; ``listed`` says whether the list was needed and names the page;
    ``verdict`` is ``allow`` or ``block``. An address without a host fits no
    rule and is allowed. Repeated rows are judged alike and all kept; repeated,
    NULL and hostless entries of the list change nothing, and an empty list
    blocks no page.
    """
    names = materialize(listed.select(canonical_url(F.col("url")).alias("listed_url")).where("listed_url IS NOT NULL").distinct(),
                        "listed-urls")
    blocks = 1 + names.count() // URLS_PER_BLOCK
    bloom = materialize(bloom_blocks(names, blocks), "url-filter")

    host, path = url_parts(F.col("page.url"))
    parsed = pages.select(F.struct("*").alias("page")).select("page", host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*block, *allow]))
    # An address with a rule needs no lookup.
    ruled = ruled.withColumn("name", F.when(F.col("rule").isNull(), canonical_url(F.col("page.url"))))
    all_set = F.lit(True)
    for k in range(WORDS):
        all_set = all_set & (F.col(f"w{k}").bitwiseAND(_bit("name", k)) != 0)
    # Rows without a lookup are dealt by their own address, so that no join key gathers them.
    checked = ruled.join(bloom, _block("coalesce(name, page.url)", blocks) == F.col("block"), "left").select(
        *ruled.columns, F.coalesce(all_set & F.col("name").isNotNull(), F.lit(False)).alias("possible"))

    hits = checked.where("possible").join(names, F.col("name") == F.col("listed_url"), "left").withColumn(
        "listed", F.col("listed_url").isNotNull())
    others = checked.where("NOT possible").withColumn("listed", F.lit(False))
    columns = ["page", "host", "path", "rule", "listed"]
    blocked = F.col("listed") | F.coalesce(F.col("rule").isin(list(block)), F.lit(False))
    return (hits.select(*columns).unionByName(others.select(*columns))
            .withColumn("verdict", F.when(blocked, F.lit("block")).otherwise(F.lit("allow"))))
