"""Reading staged history with and without a date."""

from pyspark.sql import functions as F

from shelfmart.operators import brand_model
from shelfmart.plans.staging import scan_staged
from shelfmart.workspace import read_table


def test_without_a_date_every_date_is_read(spark, tiny):
    feeds = {s: read_table(spark, tiny, f"{s}_feed") for s in ("grid", "api")}
    assert scan_staged(spark, tiny).count() == sum(f.count() for f in feeds.values())
    day = feeds["grid"].select(F.min(F.substring("feed_file", 1, 8))).first()[0]
    one = scan_staged(spark, tiny, ["grid"], f"{day[:4]}-{day[4:6]}-{day[6:]}")
    assert one.count() == feeds["grid"].filter(F.col("feed_file").startswith(day)).count() > 0
    assert scan_staged(spark, tiny, []).count() == 0


def test_brands_of_many_words_are_predicted(spark):
    rows = [(f"One Two Three Four Five soap {i}", "One Two Three Four Five") for i in range(5)]
    model = brand_model.train(spark.createDataFrame(rows, "name string, brand string"))
    new = spark.createDataFrame([("One Two Three Four Five Soap bar",)], "name string")
    assert brand_model.predict(model, new).first().predicted_brand == "One Two Three Four Five"
