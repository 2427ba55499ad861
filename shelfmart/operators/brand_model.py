"""Brand from product name: a learned brand-boundary model.

Shop product names start with the brand ("Acme Foods Pure Rice 2kg").
Training counts, over names whose brand is known, which word comes right
after the brand (``pure`` above) - the words that end a brand.  A name's
brand is then its first k words, choosing the k
whose following word most often ends a brand in training (ties to the
shorter).  When that text names a training brand (ignoring case) the
brand's usual spelling is returned.  Training and prediction are
aggregations and equi-joins on (word) and (brand) keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.dedupe import pick_one


def _words(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.split(F.trim(col), r"\s+")


def train(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``examples``: ``(name, brand)`` -> ``(enders, spellings)``.

    ``enders``: ``(word, n)`` how often a lower-cased word follows the brand.
    ``spellings``: ``(brand_key, brand)`` the usual spelling per lower-cased brand.
    """
    ex = examples.select("brand", F.size(_words("brand")).alias("k"), _words("name").alias("w"))
    begins = F.lower(F.array_join(F.slice("w", 1, F.col("k")), " ")) == F.lower(F.array_join(_words("brand"), " "))
    nxt = ex.where((F.size("w") > F.col("k")) & begins).select(
        F.lower(F.try_element_at("w", F.col("k") + 1)).alias("word"))
    enders = nxt.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = examples.groupBy(F.lower("brand").alias("brand_key"), "brand").agg(F.count(F.lit(1)).alias("c"))
    spellings = pick_one(counts, ["brand_key"], [("c", True, True), ("brand", False, True)]).select(
        "brand_key", "brand")
    return enders, spellings


def predict(model: tuple[DataFrame, DataFrame], names: DataFrame) -> DataFrame:
    """``names``: ``(name)`` -> ``(name, predicted_brand)``."""
    enders, spellings = model
    cand = names.select("name", _words("name").alias("w")).select(
        "name", "w", F.explode(F.sequence(F.lit(1), F.size("w"))).alias("k"))
    cand = cand.select("name", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("text"),
                       F.lower(F.try_element_at("w", F.col("k") + 1)).alias("word"))
    scored = cand.join(enders, "word", "left").select("name", "k", "text", F.coalesce("n", F.lit(0)).alias("n"))
    best = pick_one(scored, ["name"], [("n", True, True), ("k", False, True)])
    named = best.join(spellings, F.lower(best["text"]) == spellings["brand_key"], "left")
    return named.select("name", F.coalesce(spellings["brand"], best["text"]).alias("predicted_brand"))
