"""Vector search and url lists against brute-force versions, on rows that the tests make up."""

import numpy as np
from pyspark.sql import functions as F

from rentalytics.llm import neighbours, urls


def test_exact_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(700, 8)) * draw.uniform(0.1, 3, size=(700, 1))
    x[100:160] = x[100]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(x)] + [(1000 + k, v, "clash") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, relax=1.0, shard=200, block=20).toPandas()
    for q in range(0, 700, 20):
        score = x @ x[q]
        score[q] = -np.inf
        own = got[got.query_id == q].sort_values("rank")
        assert own.vec_id.tolist() == np.lexsort((np.arange(700), -score.round(9)))[:20].tolist()
        assert np.allclose(own.score, score[own.vec_id])
    assert set(got.query_id) == set(range(0, 700, 20))
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")], "rule string, verdict string")
    want = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://network/": ("network", "/", None, "allow"),
        "http://a.org/fr/#x": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(want)], "page_id long, url string, rule string")
    got = {r[0]: tuple(r)[1:] for r in urls.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(want.values()))
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(200_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.filter(F.xxhash64("key") % 40 == 0)
    cascade = urls.Cascade(listed, universe)
    assert len(cascade.filters) > 1
    assert universe.filter(cascade.holds(F.col("key")) != (F.xxhash64("key") % 40 == 0)).count() == 0


def test_urls_with_very_many_dots(spark):
    """Urls of a megabyte, made up for the test, are judged like others."""
    rules = spark.createDataFrame([("net/", "block"), ("a.b.org/x", "allow"), ("b.org/", "block")], "rule string, verdict string")
    rows = [(1, "http://" + "." * 1_000_000 + "net/"), (2, "http://" + "a." * 500_000 + "b.org/xy"), (3, "http://" + "a." * 500_000 + "c.b.org/xy"), (4, "http://x/" + "." * 1_000_000)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).select("page_id", "rule", "verdict").collect()
    assert sorted(map(tuple, got)) == [(1, "net/", "block"), (2, "a.b.org/x", "allow"), (3, "b.org/", "block"), (4, None, "allow")]
