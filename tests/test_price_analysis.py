"""Product matching, the cheapest shop, the price index and false discounts, on listings and prices made up for the tests."""

import datetime as dt

import pytest

from shelfmart.operators.product_match import cheapest_shops, match_products
from shelfmart.plans.price_analysis import cheapest_shop_by_product, false_discounts, price_index
from shelfmart.workspace import read_table

LISTINGS = [
    (10, "grid", "Acme Café Soap 200g", "5"), (3, "api", "Acme Cafe Soap 200 g", "4"), (11, "store", " Acme - Café Soap, 200g ", None),
    (12, "pharmacy", "ACMEE Cafe Soap 200g", "6"), (13, "pharmacy", "Amce Cafe Soap 200g", "7"), (14, "grid", "Acme Café Soap 2x200g", "9"),
    (15, "api", "Acme Cafe Soap 500 g", "8"), (16, "grid", "Acme Cafe Soup 200g", "1"), (17, "grid", None, "1"), (18, "api", None, "1"),
    (19, "api", "500 g", "1"), (20, "store", "500g", "1"), (21, "grid", "", "1"), (22, "store", "???", "0"), (23, "grid", "Zeta Water 6 x 330ml", "0"),
    (24, "api", "Zeta Water 6x330 ml", "0"), (25, "grid", "Tea", "1"), (26, "api", "Teas", "1"),
]


def test_listings_of_one_product_share_a_key(spark):
    rows = spark.createDataFrame([(*r, "x") for r in LISTINGS], "listing_id long, source string, name string, price string, letters string")
    found = {r.listing_id: r.product_key for r in match_products(rows, "listing_id").collect()}
    assert found == {i: 3 if i in (3, 10, 11, 12, 13) else 23 if i == 24 else i for i, *_ in LISTINGS}
    matched = match_products(rows.withColumn("price", rows.price.cast("decimal(18,2)")), "listing_id")
    cheap = {r.product_key: tuple(r)[1:] for r in cheapest_shops(matched).collect()}
    assert {k: (v[0], v[1], float(v[2]), float(v[3])) for k, v in cheap.items()} == {3: (3, "api", 4, 6), 23: (2, "api", 0, 0)}
    assert cheap[3][4] == pytest.approx(100 / 3) and cheap[23][4] is None


def test_no_listing_is_lost(spark, odd):
    listings = read_table(spark, odd, "shop_listings")
    assert match_products(listings, "listing_id").count() == listings.count()
    assert cheapest_shop_by_product(spark, odd).where("n_shops < 2 OR cheapest_price > dearest_price").count() == 0


def test_index_compares_only_the_same_products(spark):
    def seen(url: str, day: str, price: str) -> tuple:
        return "grid", dt.datetime.fromisoformat(f"{day} 10:00:00"), url, price, dt.date.fromisoformat(day)

    rows = [seen("a", "2024-01-05", "10"), seen("a", "2024-01-06", "30"), seen("b", "2024-01-05", "5"), seen("a", "2024-02-01", "40"),
            seen("b", "2024-02-02", "5"), seen("new", "2024-02-02", "999"), seen("free", "2024-02-02", "0"), seen("other", "2024-04-02", "7"), seen("other", "2024-05-02", "14"), seen("a", "2024-05-09", "1")]
    prices = spark.createDataFrame([*rows, rows[0]], "source string, created_at timestamp, url string, price string, day date")
    found = {r.month.month: (r.n_matched, r.change_pct, r.price_index) for r in price_index(prices.withColumn("price", prices.price.cast("decimal(18,2)"))).collect()}
    rise = 2 ** 0.5
    assert found[1] == (0, None, 100) and found[2] == pytest.approx((2, 100 * (rise - 1), 100 * rise))
    assert found[4][:2] == (0, None) and found[4][2] == pytest.approx(100 * rise) and found[5] == pytest.approx((1, 100, 200 * rise))


def test_old_prices_are_looked_up_by_the_calendar(spark):
    rows = [("2024-01-01 08:00:00", "a", "100", None), ("2024-01-31 08:00:00", "a", "50", "KSh 120"), ("2024-02-01 08:00:00", "a", "50", "KSh 120"),
            ("2024-02-01 08:00:00", "a", "50", "KSh 90"), ("2024-03-20 08:00:00", "a", "50", "KSh 120"), ("2024-03-21 08:00:00", "a", "40", "50")]
    feed = spark.createDataFrame([*rows, rows[1]], "created_at string, item_url string, price string, prev_price string")
    found = {str(r.day): (float(r.highest_30d), r.overstated_pct) for r in false_discounts(feed).collect()}
    assert found == {"2024-01-31": (100, 20), "2024-02-01": (50, 140)}
