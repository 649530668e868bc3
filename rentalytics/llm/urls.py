"""Exact membership of urls in host and path lists, by a cascade of Bloom filters.

The first filter holds the listed keys, the next one those keys of the corpus that pass it
by mistake, the third the listed keys that pass the second by mistake, and so on until none is
left. For every key of the corpus, the first filter that rejects it tells whether it is listed.
The filters are a few bits for each listed key and travel inside the query, so judging urls needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE = 32_768  # bits that one bitmap of the aggregate function holds
BITS_PER_KEY = 10
HASHES = 3
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first `://` and the next `/`, `?` or `#`, and from there to `?` or `#`."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), CAPITALS, SMALL), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, labels: int, path_lengths: Sequence[int]) -> Column:
    """Every rule text that may fit: the host's last 1 to `labels` labels, with a start of the path; longest first."""
    last = F.transform(F.sequence(F.lit(-labels), F.lit(-1)), lambda k: F.call_function("substring_index", host, F.lit("."), k))
    domains = F.array_distinct(last)
    starts = F.transform(F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    keys = F.flatten(F.transform(F.filter(domains, lambda d: d != ""), lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    longest = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.transform(longest, lambda x: x["key"])


def _places(key: Column, level: int, pages: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(pages * PAGE)) for k in range(HASHES)]


class Cascade:
    """Filters that tell listed keys from all other keys of a corpus without error."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        """`listed` and `universe` have one column, key; universe holds every key that will be asked for."""
        self.filters: list[tuple[int, Column]] = []
        inside = listed.select("key").dropna().distinct()
        outside = universe.select("key").join(inside, "key", "left_anti")
        while n := inside.count():
            level, pages = len(self.filters), max(1, -(-n * BITS_PER_KEY // PAGE))
            places = inside.select(F.explode(F.array(*_places(F.col("key"), level, pages))).alias("place"))
            bits = places.select((F.col("place") + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
            words = np.zeros(pages * PAGE // 64, np.int64)
            for page, part in bits.collect():
                words[(page - 1) * PAGE // 64 : page * PAGE // 64] = np.frombuffer(part, "<i8")
            self.filters.append((pages, F.lit(words)))
            inside, outside = outside.filter(self._passes(F.col("key"), level)), inside

    def _passes(self, key: Column, level: int) -> Column:
        pages, words = self.filters[level]
        tests = [F.getbit(F.get(words, (place / 64).cast("int")), (place % 64).cast("int")) == 1 for place in _places(key, level, pages)]
        return reduce(lambda a, b: a & b, tests)

    def holds(self, key: Column) -> Column:
        """Whether the key is listed."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self._passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The verdict on each row of `pages` (page_id, url): page_id, host, path, rule, verdict.

    `rules` has the columns rule (host, then path from its first slash) and verdict (`block` or `allow`). A rule
    fits its host and all subdomains where the url's path starts with the rule's path; the longest
    fitting rule decides, `otherwise` stands where none fits. Null urls and urls without `://`
    have an empty host and path. Other columns are ignored; repeated rows stay.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    own = F.length("rule") - F.length(F.substring_index("rule", "/", 1))
    shapes = rules.dropna(subset="rule").select(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")), own).distinct().collect()
    # No host part longer than the rules' own is ever formed, however many dots a url has.
    keys = rule_keys(F.col("host"), F.col("path"), max([n for n, _ in shapes], default=1), sorted({n for _, n in shapes}) or [0])
    keyed = parts.withColumn("keys", keys)
    universe = keyed.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct()
    block, allow = (Cascade(rules.filter(F.col("verdict") == v).select(F.col("rule").alias("key")), universe) for v in ("block", "allow"))
    found = keyed.withColumn("rule", F.get(F.filter("keys", lambda k: block.holds(k) | allow.holds(k)), F.lit(0)))
    verdict = F.when(F.col("rule").isNull(), otherwise).when(block.holds(F.col("rule")), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
