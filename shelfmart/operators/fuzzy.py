"""Best brand for each product name by token-run edit similarity.

Both sides are lower-cased and reduced to ASCII letters and digits, split
into tokens.  A brand of k tokens is compared with every run of k
consecutive name tokens (the whole name if shorter); a pair scores
``floor(100 * (L - e) / L)`` with e the edit distance and L the longer
length.  The name's brand is its highest-scoring brand; ties go to the
longer brand, then the alphabetically smaller.

Neither side is limited in size.  Names that hold a brand as it is are
answered by an equality join.  A pair that scores 50 or more shares two
neighbouring characters, ends included, so the next names are answered by a
join on these.  Only names that resemble no brand meet all brands, in blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.workspace import shared_dir


def _tokens(c: str) -> Column:
    return F.regexp_extract_all(F.lower(F.col(c)), F.lit("([a-z0-9]+)"), F.lit(1))


def _runs(names: DataFrame, longest: int) -> DataFrame:
    """``(name, run, k, whole)``: runs of up to ``longest`` tokens; a name without tokens is one empty run."""
    runs = F.expr(f"""CASE WHEN size(tokens) = 0 THEN array(struct('' AS run, 0 AS k)) ELSE
        flatten(transform(sequence(1, least(size(tokens), {longest})), k ->
            transform(sequence(1, size(tokens) - k + 1), i -> struct(array_join(slice(tokens, i, k), ' ') AS run, k AS k)))) END""")
    return (names.withColumn("tokens", _tokens("name")).select("name", F.size("tokens").alias("n"), F.explode(runs).alias("r"))
            .select("name", "r.run", "r.k", (F.col("r.k") == F.col("n")).alias("whole")).distinct())


def _with_pairs(rows: DataFrame, text: str) -> DataFrame:
    """Each row once per distinct pair of neighbouring characters, the ends counting as characters."""
    padded = f"concat('^', {text}, '$')"
    return rows.withColumn("pair", F.explode(F.expr(
        f"array_distinct(transform(sequence(1, length({padded}) - 1), i -> substring({padded}, i, 2)))")))


def _best(pairs: DataFrame) -> DataFrame:
    """The best brand of each name among rows of a run and a brand that may be compared."""
    comparable = (F.col("k") == F.col("brand_k")) | (F.col("whole") & (F.col("brand_k") > F.col("k")))
    longer = F.greatest(F.length("run"), F.length("brand"))
    score = F.floor(100 * (longer - F.levenshtein("run", "brand")) / longer).cast("int")
    return (pairs.where(comparable).groupBy("name")
            .agg(F.min(F.struct((-score).alias("s"), (-F.length("brand")).alias("l"), "brand")).alias("b"))
            .select("name", "b.brand", (-F.col("b.s")).alias("score")))


def fuzzy_match_brand(names: DataFrame, name_col: str, brands: DataFrame, brand_col: str) -> DataFrame:
    """``(name, brand, score)`` for each distinct non-null name; both null without any brand."""
    spark = names.sparkSession
    shared_dir(spark)
    tokens = _tokens(brand_col)
    dictionary = brands.select(F.array_join(tokens, " ").alias("brand"), F.size(tokens).alias("brand_k")).where("brand != ''").distinct()
    longest = dictionary.agg(F.max("brand_k")).first()[0]
    distinct = names.select(F.col(name_col).alias("name")).where("name IS NOT NULL").distinct()
    if longest is None:
        return distinct.select("name", F.lit(None).cast("string").alias("brand"), F.lit(None).cast("int").alias("score"))

    runs = _runs(distinct, longest)
    exact = _best(runs.join(dictionary, F.col("run") == F.col("brand"))).checkpoint()
    left = runs.join(exact, "name", "left_anti")
    near = _best(_with_pairs(left, "run").join(_with_pairs(dictionary, "brand"), "pair")).where("score >= 50").checkpoint()
    blocks = spark.sparkContext.defaultParallelism
    unlike = left.join(near, "name", "left_anti").withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"))
    every = dictionary.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return exact.unionByName(near).unionByName(_best(unlike.join(every, "block")))
