"""CSV readers and writers: byte-order marks, NA, positional binding, ordered files."""

import os
import tempfile

from pyspark.sql import functions as F

from snapcount.plans import exports
from snapcount.sources import csv as C


def _write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="snapcount-csv-")
    with open(os.path.join(d, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return d


def test_bom_header_and_na(spark):
    path = _write("\ufeffk,v\n1,5\n2,NA\n3,7\n")
    df = C.read_csv_inferred(spark, path)
    assert df.columns == ["k", "v"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "int"]
    assert [tuple(r) for r in df.orderBy("k").collect()] == [(1, 5), (2, None), (3, 7)]


def test_study_csv_reader_widens_and_strips_mark(spark):
    path = _write("\ufeffgame_id,down\n2016000001,1\n2016000002,NA\n")
    df = exports.read_study_csv(spark, path)
    assert df.columns == ["game_id", "down"]
    assert dict(df.dtypes) == {"game_id": "bigint", "down": "bigint"}


def test_typed_read_binds_by_position_and_drops_malformed(spark):
    header = "game_id,pos_team,def_team,yardline_100,yds_till_first,half_sec_remaining,score_differential,pos_team_timeouts,label\n"
    body = (
        "2018000001,KST,ABC,10,5,100,0,3,run\n"
        "2018000001,KST,ABC,1O,5,100,0,3,pass\n"  # bad integer
        "2018000001,KST,ABC,10,5\n"  # too few fields
        "2018000001,KST,ABC,10,5,100,0,3,pass,x\n"  # too many fields
        "2018000002,,ABC,10,5,,0,3,punt\n"
    )
    df = C.read_csv_typed(spark, _write(header + body))
    rows = df.orderBy("game_id").collect()
    assert df.columns[-1] == "play_type"
    assert len(rows) == 2 and df.count() == 2
    assert rows[1]["pos_team"] is None and rows[1]["half_sec_remaining"] is None


def test_ordered_export_files_hold_contiguous_ranges(spark):
    rows = [(g, "T", "U", 1, 1, 1, 0, 3, "run") for g in range(100, 400) for _ in range(2)]
    df = spark.createDataFrame(rows, C.TRIMMED_SCHEMA)
    out = os.path.join(tempfile.mkdtemp(prefix="snapcount-feed-"), "files")
    back = exports.stage_test_feed(df, out, max_files=7)
    ranks = back.groupBy("file_rank").agg(F.min("game_id").alias("lo"), F.max("game_id").alias("hi"), F.count("*").alias("n")).orderBy("file_rank").collect()
    assert 1 <= len(ranks) <= 7
    assert sum(r["n"] for r in ranks) == len(rows)
    for a, b in zip(ranks, ranks[1:]):
        assert a["hi"] <= b["lo"]
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) <= 7


def test_exports_tell_null_empty_and_na_apart(spark):
    teams = ["", None, "NA", " KST ", 'a"b', "a,b", "\\"]
    rows = [(2018000001 + i, team, "U", None, 1, 1, 1, 3, "run") for i, team in enumerate(teams)]
    df = spark.createDataFrame(rows, C.TRIMMED_SCHEMA)
    out = os.path.join(tempfile.mkdtemp(prefix="snapcount-text-"), "files")
    back = exports.stage_test_feed(df, out, max_files=2).drop("file_rank").orderBy("game_id").collect()
    assert [tuple(r) for r in back] == rows


def test_trimming_keeps_text_unchanged(spark):
    teams = ["", None, "NA", " KST"]
    columns = ["game_id", "posteam", "defteam", "yardline_100", "ydstogo", "half_seconds_remaining", "score_differential", "posteam_timeouts_remaining", "play_type"]
    raw = spark.createDataFrame([(2018000001 + i, t, "U", 1, 1, 1, 1, 3, "run") for i, t in enumerate(teams)], columns)
    root = tempfile.mkdtemp(prefix="snapcount-trim-")
    C.write_csv(raw, root + "/raw")
    trimmed = exports.trim_raw_export(spark, root + "/raw", root + "/out", C.NULL_TEXT)
    assert [r.pos_team for r in trimmed.orderBy("game_id").collect()] == teams
    assert exports.reload_trimmed(spark, root + "/out").count() == len(teams)
