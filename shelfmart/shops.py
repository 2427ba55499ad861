"""Per-shop settings.

Shops are named by page layout: ``grid`` (HTML product grid), ``api`` (JSON
product API), ``store`` (HTML storefront with collections) and ``pharmacy``
(HTML inside a JSON string inside JSON).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


@dataclass(frozen=True)
class ShopSpec:
    """What differs between shops.

    ``price_rule``: ``cents`` keeps two decimals, ``units`` the integer part.
    ``category_col``: the column hashed into the category key (the API shop
    uses its full path, so fact and dimension agree).
    ``items_per_file``: records per exported feed file.
    ``feed_schema``: the declared schema of the shop's feed records.
    ``trim_cols``: text columns whose outer spaces are removed at staging.
    """

    name: str
    price_rule: str
    category_col: str | None
    base_url: str
    items_per_file: int
    feed_schema: StructType
    trim_cols: tuple[str, ...]


GRID = ShopSpec(
    name="grid",
    price_rule="cents",
    category_col="category",
    base_url="https://www.gridshop.example",
    items_per_file=1000,
    feed_schema=StructType(
        _text("created_at", "sku", "brand", "category", "name", "price", "rating", "voters",
              "prev_price", "discount", "item_url")
    ),
    trim_cols=("sku", "brand", "category", "name", "item_url"),
)

API = ShopSpec(
    name="api",
    price_rule="units",
    category_col="category_hierarchy",
    base_url="https://www.apimart.example",
    items_per_file=1000,
    feed_schema=StructType(
        _text("created_at", "source_id", "sku", "category", "name", "brand", "item_size", "price",
              "item_type", "stock_status", "no_of_stock", "category_hierarchy", "item_url",
              "origin", "supplier", "type")
        + [StructField("availability_status", BooleanType()),
           StructField("availability_max", IntegerType())]
    ),
    trim_cols=("source_id", "sku", "category", "name", "brand", "item_size", "item_type",
               "stock_status", "no_of_stock", "category_hierarchy", "item_url", "origin",
               "supplier", "type"),
)

STORE = ShopSpec(
    name="store",
    price_rule="units",
    category_col="category",
    base_url="https://www.babystore.example/collections",
    items_per_file=100,
    feed_schema=StructType(
        _text("rating", "votes", "category", "stock_status", "created_at", "name", "sku", "price",
              "item_url")
    ),
    trim_cols=("rating", "votes", "category", "stock_status", "name", "sku", "item_url"),
)

PHARMACY = ShopSpec(
    name="pharmacy",
    price_rule="cents",
    category_col="category",
    base_url="https://www.pharmacy.example",
    items_per_file=100,
    feed_schema=StructType(
        _text("created_at", "name", "brand")
        + [StructField("brand_match_ratio", IntegerType())]
        + _text("category", "link", "prev_price", "price", "item_url")
    ),
    trim_cols=("name", "brand", "category", "link", "item_url"),
)

SHOPS = {s.name: s for s in (GRID, API, STORE, PHARMACY)}
FEED_TABLES = {"grid": "grid_feed", "api": "api_feed", "store": "store_feed", "pharmacy": "pharmacy_feed"}
