"""Analytical jobs checked against brute force on the same data, or by
held-out accuracy where the result is an estimate."""

import collections
import math
import os
import re

import duckdb

from shelfmart.operators.fuzzy import fuzzy_match_brand
from shelfmart.operators.graph import connected_components
from shelfmart.plans import analytics


def test_components_match_union_find(spark, sf001):
    con = duckdb.connect()
    pairs = con.execute(f"""SELECT DISTINCT lower(trim(item_url)), trim(sku) FROM
        '{os.path.join(sf001, "grid_feed.parquet")}' WHERE item_url IS NOT NULL AND sku IS NOT NULL""").fetchall()
    urls = {r[0] for r in con.execute(f"""SELECT DISTINCT lower(trim(item_url)) FROM
        '{os.path.join(sf001, "grid_feed.parquet")}' WHERE item_url IS NOT NULL""").fetchall()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, s in pairs:
        parent[find(("u", u))] = find(("s", s))
    groups = collections.defaultdict(list)
    for u in urls:
        groups[find(("u", u))].append(u)
    skus = collections.Counter(find(("s", s)) for s in {p[1] for p in pairs})
    want = {u: (min(g), len(g), skus.get(root, 0)) for root, g in groups.items() for u in g}
    got = {r.url: (r.product_key, r.n_urls, r.n_skus) for r in analytics.product_identity_components(spark, sf001).collect()}
    assert got == want


def test_components_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x1", "x2")], "a string, b string")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert set(roots[f"n{i:03d}"] for i in range(61)) == {"n000"} and roots["x2"] == "x1"


def test_fuzzy_match_equals_brute_force(spark, sf001):
    con = duckdb.connect()
    names = [r[0] for r in con.execute(
        f"SELECT DISTINCT name FROM '{os.path.join(sf001, 'pharmacy_feed.parquet')}' WHERE name IS NOT NULL").fetchall()]
    brands = sorted({" ".join(re.findall(r"[a-z0-9]+", (r[0] or "").lower())) for r in con.execute(
        f"SELECT brand_name FROM '{os.path.join(sf001, 'brand_listings.parquet')}'").fetchall()} - {""})

    def lev(a, b):
        d = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            prev, d[0] = d[0], i
            for j, cb in enumerate(b, 1):
                prev, d[j] = d[j], min(d[j] + 1, d[j - 1] + 1, prev + (ca != cb))
        return d[-1]

    def brute(name):
        toks = re.findall(r"[a-z0-9]+", name.lower())
        best = None
        for b in brands:
            k = len(b.split())
            runs = [" ".join(toks[i:i + k]) for i in range(len(toks) - k + 1)] or [" ".join(toks)]
            s = max(math.floor(100 * (max(len(r), len(b)) - lev(r, b)) / max(len(r), len(b))) for r in runs)
            key = (-s, -len(b), b)
            best = key if best is None or key < best else best
        return (best[2], -best[0])

    got = {r.name: (r.brand, r.score) for r in analytics.fuzzy_match_brand(spark, sf001).collect()}
    assert got == {n: brute(n) for n in names}


def test_fuzzy_case_and_typos(spark):
    # made-up names and brand menu
    names = spark.createDataFrame([("DOTIBO & SONS Cream",), ("Dotbo Sons Cream",), (None,)], "name string")
    brands = spark.createDataFrame([("Dotibo & Sons",), ("  ",), ("Dot",)], "brand_name string")
    got = {r.name: (r.brand, r.score) for r in fuzzy_match_brand(names, "name", brands, "brand_name").collect()}
    assert got["DOTIBO & SONS Cream"] == ("dotibo sons", 100)
    assert got["Dotbo Sons Cream"][0] == "dotibo sons" and got["Dotbo Sons Cream"][1] >= 90
    nothing = fuzzy_match_brand(names, "name", brands.limit(0), "brand_name")
    assert {tuple(r) for r in nothing.collect()} == {("DOTIBO & SONS Cream", None, None), ("Dotbo Sons Cream", None, None)}


def test_fuzzy_large_dictionary_and_names_unlike_any_brand(spark):
    # made-up names and brand menu
    names = spark.createDataFrame([("brand59999 soap",), ("brxnd59999x soap",), ("zz",), ("***",)], "name string")
    brands = spark.range(60_000).selectExpr("concat('Brand', id) AS b").unionByName(spark.createDataFrame([("one two three",)], "b string"))
    got = {r.name: (r.brand, r.score) for r in fuzzy_match_brand(names, "name", brands, "b").collect()}
    assert got == {"brand59999 soap": ("brand59999", 100), "brxnd59999x soap": ("brand59999", 81),
                   "zz": ("one two three", 0), "***": ("one two three", 0)}


def test_approx_distinct_within_bounds(spark, sf001):
    from conftest import sql_rows

    exact = {(r[0], r[1]): r[2] for r in sql_rows(sf001, analytics.APPROX_DAILY_DISTINCT_PRODUCTS_SQL)}
    got = {(r.source, r.day): r.approx_products for r in analytics.approx_daily_distinct_products(spark, sf001).collect()}
    assert set(got) == set(exact)
    within = sum(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(abs(got[k] - n) <= 0.15 * n for k, n in exact.items())
    assert all(got[k] == n for k, n in exact.items() if n < 100)


def test_quantiles_within_rank_error(spark, sf001):
    con = duckdb.connect()
    from shelfmart import sql_fragments as q

    rows = con.execute(f"""WITH r AS (SELECT {q.ts('created_at')} AS t, lower(trim(item_url)) AS url,
        {q.cents('price')} AS price, category FROM '{os.path.join(sf001, 'grid_feed.parquet')}'),
      d AS (SELECT * FROM r WHERE t IS NOT NULL AND url IS NOT NULL AND price IS NOT NULL
            AND CAST(t AS DATE) = (SELECT max(CAST(t AS DATE)) FROM r WHERE t IS NOT NULL)),
      k AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY t DESC, price DESC, category ASC NULLS LAST) AS rn FROM d)
      SELECT trim(split_part(category, '/', 1)), list(price ORDER BY price) FROM k
      WHERE rn = 1 AND category IS NOT NULL GROUP BY 1""").fetchall()
    prices = {top: [float(p) for p in ps] for top, ps in rows}
    for r in analytics.approx_category_price_quantiles(spark, sf001).collect():
        ps = prices[r.top]
        n = len(ps)
        assert r.n_products == n
        tol = max(1, math.ceil(0.01 * n))
        for qv, frac in ((float(r.p50), 0.5), (float(r.p90), 0.9)):
            target = math.ceil(frac * n)
            ranks = [i + 1 for i, p in enumerate(ps) if p == qv]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_brand_model_held_out_accuracy(spark, sf001):
    assert analytics.brand_model_holdout_accuracy(spark, sf001) >= 0.9
    pred = analytics.brand_imputation_model(spark, sf001).collect()
    assert pred and all(p.predicted_brand for p in pred)


def test_spells_merge_order_does_not_matter(spark, tiny):
    from shelfmart.plans.spells import SpellHistory
    from shelfmart.workspace import new_workspace

    days = analytics._grid_days(spark, tiny).select("url", "day", "price")
    one = SpellHistory(spark, new_workspace(spark, "test-spells-one"))
    one.merge(days)
    split = SpellHistory(spark, new_workspace(spark, "test-spells-split"))
    for cond in ("day >= DATE'2024-04-01'", "day < DATE'2024-02-01'",
                 "day >= DATE'2024-02-01' AND day < DATE'2024-04-01'"):
        split.merge(days.where(cond))
    split.merge(days.where("day < DATE'2024-02-01'"))   # a rerun of merged days
    assert sorted(map(tuple, one.spells().collect())) == sorted(map(tuple, split.spells().collect()))


def test_forecast_and_matches(spark, tiny):
    fc = analytics.price_forecast_next_day(spark, tiny).collect()
    assert fc and all(r.forecast_day > r.last_day and r.forecast_price == r.last_price for r in fc)
    m = analytics.cross_shop_product_match(spark, tiny)
    assert m.count() == m.select("source", "url").distinct().count()


def test_sponsored_listing_found(spark, sf001):
    top = analytics.sponsored_listing_share(spark, sf001).where("rank = 1").collect()
    assert top and all(r.share > 0.05 for r in top)
