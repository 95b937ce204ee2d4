"""The sliced previous-row lookup equals a plain window lag, including a huge key."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridledger.operators.sequences import previous_value


def test_previous_value_matches_plain_lag(spark):
    rng = random.Random(7)
    start = datetime(2023, 1, 1)
    rows = []
    for i in range(3000):
        # Made-up sequences: one key holds most rows, NULL keys and NULL times occur.
        key = rng.choice(["HOT"] * 6 + ["A", "B", None])
        ts = None if rng.random() < 0.03 else start + timedelta(days=rng.randrange(700), hours=rng.choice([0, 12]))
        rows.append((f"id{i:05d}", key, ts, rng.randrange(2)))
    df = spark.createDataFrame(rows, "id string, k string, ts timestamp_ntz, v int")
    got = previous_value(df, "k", F.date_trunc("month", "ts"), ["ts", "id"], "v", "prev")
    w = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_first(), F.col("id").asc_nulls_first())
    expected = df.withColumn("prev", F.lag("v").over(w))
    assert sorted(map(tuple, got.select("id", "prev").collect())) == sorted(
        map(tuple, expected.select("id", "prev").collect())
    )
