"""Feed files, Parquet sinks, staging partitions and warehouse loads."""

import glob
import os

import pyarrow.parquet as papq
import pytest
from pyspark.sql import functions as F

from shelfmart.plans.staging import STAGED_SCHEMAS, restage_day, stage_feed, stage_to
from shelfmart.shops import GRID
from shelfmart.sources.feeds import read_json_feed, split_records, write_json_feed
from shelfmart.sources.parquet import read_staged, sink_parquet, sink_parquet_partitioned
from shelfmart.workspace import new_workspace, read_table


def files_rows(path):
    return [papq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{path}/**/*.parquet", recursive=True)]


def test_json_feed_quarantine(spark, tmp_path):
    arrays = tmp_path / "arrays"
    arrays.mkdir()
    # made-up damaged feed files
    (arrays / "20240101-000.json").write_text(
        '[{"created_at": "2024-01-01 01:00:00", "sku": "A", "item_url": "u1", "extra": 1}, 5, {"sku": "B"}]')
    (arrays / "20240102-000.json").write_text('[{"sku": "C"},\n {"sku": ,\n {"sku": "D, {x}"}, {"sku": "cut')
    (arrays / "20240103-000.json").write_text("")
    recs, bad = read_json_feed(spark, str(arrays), GRID.feed_schema, multi_line=True)
    assert sorted((r.file_name, r.sku) for r in recs.collect()) == [("20240101-000.json", "A"),
                                                                    ("20240101-000.json", "B"),
                                                                    ("20240102-000.json", "C"),
                                                                    ("20240102-000.json", "D, {x}")]
    assert sorted((r.file_name, r.raw[:8]) for r in bad.collect()) == [("20240101-000.json", "5"),
                                                                       ("20240102-000.json", '{"sku":'),
                                                                       ("20240102-000.json", '{"sku": ')]
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "20240103-000.json").write_text('{"sku": "D"}\n{"sku": \n\n"text"\n')
    recs, bad = read_json_feed(spark, str(lines), GRID.feed_schema, multi_line=False)
    assert [r.sku for r in recs.collect()] == ["D"] and bad.count() == 2


def test_records_of_broken_arrays():
    # made-up damage: a cut record, an open text value, a bare word, text that looks like a record, nested values
    odd = r'"a, {\"sku\": 1}"'
    text = '[{"a": 1}, {"b": {"c": [2, 3]}}, {"name": "open, {"x": 1}\n, oops, {"name": ' + odd + '}, 7, "t"'
    assert split_records(text) == ['{"a": 1}', '{"b": {"c": [2, 3]}}', '{"name": "open', '{"x": 1}', "oops", '{"name": ' + odd + "}", "7", '"t"']
    assert split_records("") == split_records("[]") == split_records("[ , ]") == []
    assert split_records('{"a": ' * 3000) == ['{"a": ' * 2999 + '{"a":']


def test_feed_export_caps_and_reads_back(spark, tmp_path):
    rows = spark.range(2500).select(
        F.lit("grid").alias("source"), F.lit("2024-01-05").cast("date").alias("scrape_date"),
        F.lit("2024-01-05 10:00:00").cast("timestamp").alias("created_at"),
        F.concat(F.lit("n"), F.col("id").cast("string")).alias("name"))
    root = str(tmp_path / "feed")
    write_json_feed(rows, root, {"grid": 1000})
    files = glob.glob(f"{root}/source=grid/scrape_date=2024-01-05/*.json")
    counts = [sum(1 for _ in open(f)) for f in files]
    assert sum(counts) == 2500 and max(counts) <= 1000
    back = spark.read.schema("created_at string, name string").json(f"{root}/source=grid")
    assert back.where("created_at = '2024-01-05 10:00:00'").count() == 2500


def test_sinks_cap_rows_and_partition(spark, tmp_path):
    df = spark.range(5000).select(F.col("id"), F.expr("date_add(DATE'2024-01-01', CAST(id % 3 AS INT))").alias("d"))
    out = str(tmp_path / "flat")
    sink_parquet(df, out, max_records_per_file=700)
    assert max(files_rows(out)) <= 700 and spark.read.parquet(out).count() == 5000
    sink_parquet(df.limit(10), out, mode="append", max_records_per_file=700)
    assert spark.read.parquet(out).count() == 5010
    part = str(tmp_path / "ymd")
    sink_parquet_partitioned(df, part, ["year", "month", "day"], year_month_day=True, date_col="d",
                             max_records_per_file=1000)
    assert sorted(os.listdir(f"{part}/year=2024/month=01")) == ["day=01", "day=02", "day=03"]
    assert max(files_rows(part)) <= 1000
    sink_parquet_partitioned(df.where("id % 3 = 0").limit(5), part, ["year", "month", "day"],
                             year_month_day=True, date_col="d")
    assert spark.read.parquet(part).count() == 5000 - 1667 + 5
    with pytest.raises(ValueError):
        sink_parquet_partitioned(df, part, ["year"], year_month_day=True, date_col=None)


def test_restage_touches_one_partition(spark, tiny):
    feed = read_table(spark, tiny, "grid_feed")
    root = new_workspace(spark, "test-staged")
    stage_to(feed, "grid", root)
    before = {d: files for d, files in _partition_files(root).items()}
    day = sorted(before)[0]
    restage_day(feed, "grid", root, day[len("scrape_date="):])
    after = _partition_files(root)
    assert set(after) == set(before)
    assert all(after[d] == before[d] for d in before if d != day)
    staged = read_staged(spark, root, STAGED_SCHEMAS["grid"], ["grid"])
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, stage_feed(feed, "grid").collect()))


def _partition_files(root):
    out = {}
    for d in os.listdir(f"{root}/source=grid"):
        out[d] = sorted(os.listdir(f"{root}/source=grid/{d}"))
    return out


def test_staged_scan_prunes_partitions(spark, tiny):
    root = new_workspace(spark, "test-prune")
    stage_to(read_table(spark, tiny, "grid_feed"), "grid", root)
    df = read_staged(spark, root, STAGED_SCHEMAS["grid"], ["grid"], "2024-03-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "(source" in pruned and "(scrape_date" in pruned
    assert read_staged(spark, root, STAGED_SCHEMAS["grid"], []).count() == 0


def test_restage_from_the_days_files_only(spark, tmp_path):
    from shelfmart.plans.staging import restage_day_from_files

    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up feed files of two days; the second day's file is damaged
    (landing / "20240101-000.json").write_text('[{"created_at": "2024-01-01 01:00:00", "sku": " A ", "price": "KSh 1,000"}]')
    (landing / "20240102-000.json").write_text('[{"sku": "B"}, 7]')
    root = new_workspace(spark, "test-restage-files")
    restage_day_from_files(spark, str(landing), "grid", root, "2024-01-01")
    bad = restage_day_from_files(spark, str(landing), "grid", root, "2024-01-02")
    staged = read_staged(spark, root, STAGED_SCHEMAS["grid"], ["grid"]).collect()
    assert sorted((str(r.scrape_date), r.sku) for r in staged) == [("2024-01-01", "A"), ("2024-01-02", "B")]
    assert [r.raw for r in bad.collect()] == ["7"]


def test_stage_from_feed_files(spark, tmp_path):
    from shelfmart.plans.staging import stage_feed_files

    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up feed files, one with a bad record
    (landing / "20240105-000.json").write_text(
        '[{"created_at": "2024-01-05 01:00:00", "sku": "A", "price": "KSh 1,299", "rating": "4.5 out of 5",'
        ' "voters": "4.5 out of 5(12)", "discount": "13%"}, "oops"]')
    (landing / "20240106-000.json").write_text('[{"created_at": "junk", "sku": "B", "item_url": " u "}]')
    root = new_workspace(spark, "test-stage-files")
    quarantine = str(tmp_path / "quarantine")
    stage_feed_files(spark, str(landing), "grid", root, quarantine)
    rows = sorted(read_staged(spark, root, STAGED_SCHEMAS["grid"], ["grid"]).collect(), key=lambda r: r.sku)
    a, b = rows
    assert (str(a.scrape_date), float(a.price), a.rating, a.voters, a.discount) == ("2024-01-05", 1299.0, 4.5, 12, 13.0)
    assert str(b.created_at) == "2001-01-01 01:01:01" and b.item_url == "u"
    assert [(r.file_name, r.raw) for r in spark.read.parquet(quarantine).collect()] == [("20240105-000.json", "oops")]


def test_exported_feed_is_staged_under_its_days(spark, tmp_path):
    from shelfmart.plans.staging import stage_feed_files

    rows = [("grid", "2024-01-05", "2024-01-05 01:00:00", "A", "KSh 1,299", "u1"), ("grid", "2024-01-05", "2024-01-05 02:00:00", "B", "KSh 5", "u2"),
            ("grid", "2024-01-06", "2024-01-06 03:00:00", "A", "KSh 1,300", "u1")]
    records = spark.createDataFrame(rows, "source string, scrape_date string, created_at string, sku string, price string, item_url string")
    records = records.withColumns({"scrape_date": F.to_date("scrape_date"), "created_at": F.to_timestamp("created_at")})
    write_json_feed(records, str(tmp_path / "feed"), {"grid": 1})
    root = new_workspace(spark, "test-exported")
    stage_feed_files(spark, str(tmp_path / "feed" / "source=grid"), "grid", root, str(tmp_path / "quarantine"), multi_line=False)
    staged = read_staged(spark, root, STAGED_SCHEMAS["grid"], ["grid"]).collect()
    assert sorted((str(r.scrape_date), str(r.created_at), r.sku, float(r.price), r.item_url) for r in staged) == [
        ("2024-01-05", "2024-01-05 01:00:00", "A", 1299.0, "u1"), ("2024-01-05", "2024-01-05 02:00:00", "B", 5.0, "u2"),
        ("2024-01-06", "2024-01-06 03:00:00", "A", 1300.0, "u1")]


def test_every_row_is_staged_or_quarantined(spark, tiny, tmp_path):
    from shelfmart.plans.analytics import stage_valid_rows

    feed = read_table(spark, tiny, "grid_feed")
    bad = stage_valid_rows(feed, str(tmp_path / "staged"), str(tmp_path / "quarantine"))
    good = read_staged(spark, str(tmp_path / "staged"), STAGED_SCHEMAS["grid"], ["grid"])
    assert good.count() + bad.count() == feed.count()
    assert good.filter("price IS NULL OR item_url IS NULL").isEmpty() and bad.filter("size(reasons) = 0").isEmpty()
