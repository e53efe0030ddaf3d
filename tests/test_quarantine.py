"""The raw play export is split into passed and quarantined rows without losing any."""

from pyspark.sql import functions as F

from snapcount.plans.quarantine import quarantine_raw_plays


def test_every_raw_row_is_passed_or_quarantined(spark, odd, tmp_path):
    out = str(tmp_path / "checked")
    quarantine_raw_plays(spark, odd, out)
    raw = spark.read.parquet(f"{odd}/play_by_play.parquet")
    checked = spark.read.parquet(out)
    copies = checked.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies"))).select(*raw.columns)
    assert copies.exceptAll(raw).count() == 0 and raw.exceptAll(copies).count() == 0
    assert checked.where("status = 'quarantined' and size(broken_rules) = 0 or status = 'passed' and size(broken_rules) > 0").count() == 0


def test_passed_rows_break_no_rule(spark, odd, tmp_path):
    out = str(tmp_path / "checked")
    first = {r.rule: r.n_rows for r in quarantine_raw_plays(spark, odd, out).collect()}
    again = tmp_path / "again"
    passed = spark.read.parquet(out).where("status = 'passed'")
    passed.drop("status", "broken_rules", "n_copies").write.parquet(str(again / "play_by_play.parquet"))
    spark.read.parquet(f"{odd}/games.parquet").write.parquet(str(again / "games.parquet"))
    second = {r.rule: r.n_rows for r in quarantine_raw_plays(spark, str(again)).collect()}
    assert second == dict.fromkeys(first, 0) | {"passed": first["passed"]}
