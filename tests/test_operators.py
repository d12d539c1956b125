"""Small operators checked on rows built here."""

from datetime import datetime

from pyspark.sql import functions as F

from dimflow.operators.conform import with_defaults
from dimflow.operators.governance import mask, tag, tags_of
from dimflow.sources.stage import load_history


def test_defaults_fill_only_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "id int, flag boolean")
    out = with_defaults(df, {"flag": False, "tier": "Tier-3"}).collect()[0]
    assert out["flag"] is None and out["tier"] == "Tier-3"


def test_load_history_relative_window(spark):
    rows = [("a.csv", datetime(2024, 1, 1, 0), "m", datetime(2024, 1, 1, 0)),
            ("b.csv", datetime(2024, 1, 1, 9), "m", datetime(2024, 1, 1, 9)),
            ("b.csv", datetime(2024, 1, 1, 9), "m", datetime(2024, 1, 1, 9))]
    stage = spark.createDataFrame(rows, "_stg_file_name string, _copy_data_ts timestamp_ntz, "
                                        "_stg_file_md5 string, _stg_file_load_ts timestamp_ntz")
    out = load_history(stage, hours=1, now=datetime(2024, 1, 1, 9, 30)).collect()
    assert [(r["file_name"], r["row_count"]) for r in out] == [("b.csv", 2)]


def test_tags_survive_parquet_and_masks_replace_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a@mail.example", None, "x")], "email string, mobile string, city string")
    df = tag(df, {"email": "EMAIL", "mobile": "PII"})
    path = str(tmp_path / "t")
    df.write.parquet(path)
    back = spark.read.parquet(path)
    assert tags_of(back) == {"email": "EMAIL", "mobile": "PII"}
    assert mask(back).collect()[0].asDict() == {"email": "**EMAIL**", "mobile": "**PII**", "city": "x"}
    # A cast drops the tag, which is why every layer tags after its last projection.
    assert tags_of(back.withColumn("email", F.col("email").cast("string"))) == {"mobile": "PII"}
