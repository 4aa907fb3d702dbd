import gzip
import json
import os

from pyspark.sql import functions as F

from ridgeline.plans import logs, pageviews, weather
from ridgeline.plans.comments import subreddit_average_score
from ridgeline.sources.files import read_headerless_csv, read_json_lines, read_text_lines
from ridgeline.sources.schemas import COMMENTS, WEATHER_OBS
from ridgeline.sources.sinks import write_csv, write_json_arrays, write_json_lines, write_text_lines
from ridgeline.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_json_lines_round_trip(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "comments")
    path = write_json_lines(table, str(tmp_path / "comments"), compression="gzip")
    assert any(name.endswith(".gz") for name in os.listdir(path))
    back = read_json_lines(spark, path, COMMENTS)
    assert back.columns == table.columns and _same(back, table)
    assert _same(subreddit_average_score(back), subreddit_average_score(table))


def test_headerless_csv_round_trip(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "weather_obs")
    back = read_headerless_csv(spark, write_csv(table, str(tmp_path / "obs")), WEATHER_OBS)
    assert _same(back, table)
    assert _same(weather.daily_max_range(back), weather.daily_max_range(table))


def test_pagecount_files_keep_their_hours(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "pagecount_lines")
    by_file = {}
    for row in table.collect():
        by_file.setdefault(row["file_name"], []).append(row["line"])
    folder = tmp_path / "pagecounts"
    folder.mkdir()
    for name, lines in by_file.items():
        with gzip.open(folder / name, "wt", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    raw = read_text_lines(spark, str(folder), min_partitions=4)
    assert _same(raw, table)
    parsed, rejects = pageviews.parse_pagecounts(raw)
    assert parsed.count() + rejects.count() == table.count()
    assert _same(pageviews.hourly_max_views(parsed), pageviews.hourly_max_views(pageviews.parse_pagecounts(table)[0]))


def test_hour_in_line_layout(spark):
    rows = [("any", "20240305-08 en A 10 1"), ("any", "20240305-08 en B 12 1"), ("any", "en C 9 1")]
    parsed, rejects = pageviews.parse_pagecounts(spark.createDataFrame(rows, "file_name string, line string"), True)
    assert [tuple(r) for r in pageviews.hourly_top_page(parsed).collect()] == [("20240305-08", "B", 12)]
    assert rejects.count() == 1


def test_log_files_without_line_numbers(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "log_lines")
    folder = tmp_path / "logs"
    folder.mkdir()
    rows = table.orderBy("file_name", "line_no").collect()
    for name in {r["file_name"] for r in rows}:
        with open(folder / name.replace("/", "_"), "w", encoding="utf-8") as out:
            out.write("".join(r["line"] + "\n" for r in rows if r["file_name"] == name))
    raw = read_text_lines(spark, str(folder)).withColumn("line_no", F.lit(None).cast("long"))
    parsed, _ = logs.parse_access_log(raw.select("file_name", "line_no", "line"))
    ids = logs.with_row_ids(parsed.drop("line_no"))
    assert ids.count() == ids.select("id").distinct().count() == logs.parse_access_log(table)[0].count()


def test_text_and_array_sinks(spark, tmp_path):
    df = spark.createDataFrame([("b", 2.5, 1), ("a", None, 2), ("c", 1.0, None)], "k string, v double, n long")
    text = write_text_lines(df, str(tmp_path / "t"), ["k", "v"], sep="\t", order_by=["k"], num_files=2)
    parts = sorted(p for p in os.listdir(text) if p.startswith("part-"))
    assert len(parts) == 2
    lines = [line for p in parts for line in open(os.path.join(text, p), encoding="utf-8").read().splitlines()]
    assert lines == ["a", "b\t2.5", "c\t1.0"]
    arrays = write_json_arrays(df, str(tmp_path / "j"), ["k", "v", "n"], order_by=["k"])
    got = [json.loads(line) for p in sorted(os.listdir(arrays)) if p.startswith("part-")
           for line in open(os.path.join(arrays, p), encoding="utf-8").read().splitlines()]
    assert got == [["a", None, 2], ["b", 2.5, 1], ["c", 1.0, None]]
