"""Jobs over the stored mart tables: joins, new-key detection and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart import sql_fragments as q
from shelfmart.operators.joins import anti_join_new_keys as new_keys_only, join_dimensions as join_dims
from shelfmart.operators.quality import (
    check_not_null as null_rows,
    check_relationships as orphan_rows,
    check_unique as repeated_values,
)
from shelfmart.plans import marts
from shelfmart.workspace import read_table


def join_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts joined to their brand and category members."""
    fact = read_table(spark, tables_dir, "price_fact")
    out = join_dims(fact, read_table(spark, tables_dir, "brand_dim"),
                    read_table(spark, tables_dir, "category_dim"))
    return out.select("source", "dateid_url_hash", "date_id", "url_hash", "price", "brand_hash",
                      "category_hash", "brand", "category", "category_1")


JOIN_DIMENSIONS_SQL = """SELECT f.source, f.dateid_url_hash, f.date_id, f.url_hash, f.price, f.brand_hash,
f.category_hash, b.brand, c.category, c.category_1
FROM price_fact f JOIN brand_dim b ON f.source = b.source AND f.brand_hash = b.brand_hash
JOIN category_dim c ON f.source = c.source AND f.category_hash = c.category_hash"""


def anti_join_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid facts of every day whose key is not yet stored."""
    candidates = marts.backfill_fact_history(spark, tables_dir)
    target = read_table(spark, tables_dir, "price_fact").where(F.col("source") == "grid")
    return new_keys_only(candidates, target, ["dateid_url_hash"])


_BACKFILL_SQL = f"""WITH p AS (
  SELECT {q.ts('created_at')} AS created_at, lower(trim(item_url)) AS url, {q.cents('price')} AS price,
         md5(trim(brand)) AS brand_hash, md5(trim(category)) AS category_hash
  FROM grid_feed
), d AS (
  SELECT *, CAST(created_at AS DATE) AS day FROM p
  WHERE created_at IS NOT NULL AND url IS NOT NULL AND price IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day, url ORDER BY created_at DESC, price DESC NULLS LAST,
         brand_hash ASC NULLS LAST, category_hash ASC NULLS LAST) AS rn FROM d
)
SELECT CAST(epoch(day) AS BIGINT) AS date_id, md5(url) AS url_hash, price, brand_hash, category_hash,
       md5(CAST(CAST(epoch(day) AS BIGINT) AS VARCHAR) || '-' || url) AS dateid_url_hash
FROM r WHERE rn = 1 AND brand_hash IS NOT NULL AND category_hash IS NOT NULL"""

BACKFILL_FACT_HISTORY_SQL = _BACKFILL_SQL

ANTI_JOIN_NEW_KEYS_SQL = f"""SELECT * FROM ({_BACKFILL_SQL}) c
WHERE c.dateid_url_hash NOT IN (SELECT dateid_url_hash FROM price_fact
                                WHERE source = 'grid' AND dateid_url_hash IS NOT NULL)"""


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts with no brand key."""
    return null_rows(read_table(spark, tables_dir, "price_fact"), "brand_hash")


CHECK_NOT_NULL_SQL = "SELECT * FROM price_fact WHERE brand_hash IS NULL"


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys stored more than once per shop."""
    return repeated_values(read_table(spark, tables_dir, "price_fact"), "dateid_url_hash", by=["source"])


CHECK_UNIQUE_SQL = """SELECT source, dateid_url_hash, count(*) AS n_rows FROM price_fact
WHERE dateid_url_hash IS NOT NULL GROUP BY source, dateid_url_hash HAVING count(*) > 1"""


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts whose brand key has no brand member."""
    return orphan_rows(read_table(spark, tables_dir, "price_fact"), "brand_hash",
                       read_table(spark, tables_dir, "brand_dim"), "brand_hash", by=["source"])


CHECK_RELATIONSHIPS_SQL = """SELECT * FROM price_fact f WHERE brand_hash IS NOT NULL AND NOT EXISTS (
SELECT 1 FROM brand_dim b WHERE b.source = f.source AND b.brand_hash = f.brand_hash)"""


_CHECK_MART_ONE = """
SELECT '{s}' AS source, 'fact' AS table_name, 'date_id' AS column_name, 'not_null' AS check_name,
  (SELECT count(*) FROM price_fact WHERE source = '{s}' AND date_id IS NULL) AS failures
UNION ALL SELECT '{s}', 'fact', 'url_hash', 'not_null', (SELECT count(*) FROM price_fact WHERE source = '{s}' AND url_hash IS NULL)
UNION ALL SELECT '{s}', 'fact', 'dateid_url_hash', 'not_null', (SELECT count(*) FROM price_fact WHERE source = '{s}' AND dateid_url_hash IS NULL)
UNION ALL SELECT '{s}', 'fact', 'brand_hash', 'not_null', (SELECT count(*) FROM price_fact WHERE source = '{s}' AND brand_hash IS NULL)
UNION ALL SELECT '{s}', 'fact', 'category_hash', 'not_null', (SELECT count(*) FROM price_fact WHERE source = '{s}' AND category_hash IS NULL)
UNION ALL SELECT '{s}', 'brand', 'brand_hash', 'not_null', (SELECT count(*) FROM brand_dim WHERE source = '{s}' AND brand_hash IS NULL)
UNION ALL SELECT '{s}', 'brand', 'brand', 'not_null', (SELECT count(*) FROM brand_dim WHERE source = '{s}' AND brand IS NULL)
UNION ALL SELECT '{s}', 'category', 'category_hash', 'not_null', (SELECT count(*) FROM category_dim WHERE source = '{s}' AND category_hash IS NULL)
UNION ALL SELECT '{s}', 'category', 'category', 'not_null', (SELECT count(*) FROM category_dim WHERE source = '{s}' AND category IS NULL)
UNION ALL SELECT '{s}', 'fact', 'dateid_url_hash', 'unique', (SELECT count(*) FROM (SELECT dateid_url_hash FROM price_fact WHERE source = '{s}' AND dateid_url_hash IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT '{s}', 'brand', 'brand_hash', 'unique', (SELECT count(*) FROM (SELECT brand_hash FROM brand_dim WHERE source = '{s}' AND brand_hash IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT '{s}', 'brand', 'brand', 'unique', (SELECT count(*) FROM (SELECT brand FROM brand_dim WHERE source = '{s}' AND brand IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT '{s}', 'category', 'category_hash', 'unique', (SELECT count(*) FROM (SELECT category_hash FROM category_dim WHERE source = '{s}' AND category_hash IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT '{s}', 'category', 'category', 'unique', (SELECT count(*) FROM (SELECT category FROM category_dim WHERE source = '{s}' AND category IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT '{s}', 'fact', 'date_id', 'relationships', (SELECT count(*) FROM price_fact WHERE source = '{s}' AND date_id IS NOT NULL
  AND date_id NOT IN (SELECT CAST(epoch(d) AS BIGINT) FROM range(DATE '2020-01-01', DATE '2024-12-01', INTERVAL 1 DAY) t(d)))
UNION ALL SELECT '{s}', 'fact', 'brand_hash', 'relationships', (SELECT count(*) FROM price_fact f WHERE source = '{s}' AND brand_hash IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM brand_dim b WHERE b.source = '{s}' AND b.brand_hash = f.brand_hash))
UNION ALL SELECT '{s}', 'fact', 'category_hash', 'relationships', (SELECT count(*) FROM price_fact f WHERE source = '{s}' AND category_hash IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_dim c WHERE c.source = '{s}' AND c.category_hash = f.category_hash))
"""

CHECK_MART_SQL = _CHECK_MART_ONE.format(s="grid") + " UNION ALL " + _CHECK_MART_ONE.format(s="api")
