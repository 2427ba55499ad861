"""Which listings are the same product, judged by their names?

Shops write one name in many ways: with or without accents, spaces, dashes and
capitals, and sometimes with a slip of the pen. A name is split into its letters and
its amounts (``500 g``, ``6 x 330ml``). Two names mean one product if the amounts agree
and the letters do too, or differ by one letter more or by two swapped ones. Such
letters become equal when at most one is left out of each, so names meet only where
they agree in that, never in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.graph import connected_components
from shelfmart.workspace import new_workspace

ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"
AMOUNT = r"\d[\d.,]*\s*(x\s*\d[\d.,]*\s*)?\p{L}*"
LEAST_LETTERS = 6  # shorter names must agree entirely


def name_parts(name: Column | str) -> tuple[Column, Column]:
    """The letters of a product name, without case, accents and spaces, and its amounts."""
    text = F.translate(F.lower(F.col(name) if isinstance(name, str) else name), ACCENTED, PLAIN)
    amounts = F.transform(F.regexp_extract_all(text, F.lit(AMOUNT), F.lit(0)), lambda a: F.regexp_replace(a, r"\s|[.,]+\s*$", ""))
    letters = F.regexp_replace(F.regexp_replace(text, AMOUNT, " "), r"\P{L}+", "")
    return letters, F.array_join(amounts, " ")


def _links(names: DataFrame) -> DataFrame:
    """Pairs of different names ``(letters, amounts, id)`` that one slip of the pen explains."""
    long = names.where(F.length("letters") >= LEAST_LETTERS)
    shorter = F.transform(F.sequence(F.lit(1), F.length("letters")), lambda i: F.concat(
        F.substring("letters", F.lit(1), i - 1), F.substring("letters", i + 1, F.length("letters"))))
    keys = F.array_distinct(F.concat(F.array("letters"), shorter))
    meeting = long.select("id", "letters", "amounts", F.explode(keys).alias("key")).repartition("amounts", "key")
    p, q = meeting.alias("p"), meeting.alias("q")
    same_letters = F.array_sort(F.split("p.letters", "")) == F.array_sort(F.split("q.letters", ""))
    return p.join(q, [F.col("p.key") == F.col("q.key"), F.col("p.amounts") == F.col("q.amounts"), F.col("p.id") < F.col("q.id"),
                      (F.length("p.letters") != F.length("q.letters")) | same_letters]).select(
        F.col("p.id").alias("a"), F.col("q.id").alias("b"))


def match_products(listings: DataFrame, id_col: str, name_col: str = "name") -> DataFrame:
    """``listings`` with a ``product_key``: the smallest id of the listings of the same product.

    Every listing has one. A name that is null or has no letters beside its amounts
    says nothing about the product, so such a listing stays alone.
    """
    letters, amounts = name_parts(name_col)
    keyed = listings.withColumns({"_letters": letters, "_amounts": amounts})
    named = keyed.where("_letters != ''").groupBy(F.col("_letters").alias("letters"), F.col("_amounts").alias("amounts")).agg(
        F.min(id_col).alias("id"))
    path = new_workspace(listings.sparkSession, "product-names")
    named.write.parquet(path)
    named = listings.sparkSession.read.parquet(path)
    roots = connected_components(_links(named)).withColumnRenamed("node", "id")
    products = named.join(roots, "id", "left").select(
        F.col("letters").alias("_letters"), F.col("amounts").alias("_amounts"), F.coalesce("root", "id").alias("product_key"))
    return keyed.join(products, ["_letters", "_amounts"], "left").withColumn(
        "product_key", F.coalesce("product_key", id_col)).select(*listings.columns, "product_key")


def cheapest_shops(listings: DataFrame) -> DataFrame:
    """Per product with a price in two shops or more: where is it cheapest, and what does that save?

    ``listings`` have ``product_key, source, price``.
    """
    shops = listings.where("price IS NOT NULL").groupBy("product_key", "source").agg(F.min("price").alias("price"))
    found = shops.groupBy("product_key").agg(
        F.count("*").alias("n_shops"), F.min(F.struct("price", "source"))["source"].alias("cheapest_source"),
        F.min("price").alias("cheapest_price"), F.max("price").alias("dearest_price")).where("n_shops >= 2")
    saving = F.try_divide((F.col("dearest_price") - F.col("cheapest_price")) * 100, F.col("dearest_price"))
    return found.withColumn("saving_pct", saving.cast("double"))
