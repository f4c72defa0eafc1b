from pyspark.sql import functions as F

from promolens.llm.common import lookup, stored


def test_rows_of_a_hot_key_are_dealt_out(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") + 10).alias("key"))
    facts = stored(rows.filter("key != 11").groupBy("key").agg(F.count("*").alias("n"), (F.min("id") * 2).alias("twice")), "facts")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = lookup(rows, facts, "key", "n", F.col("id"))
        plan = got._jdf.queryExecution().executedPlan().toString()
        found = {r.id: r.twice for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("_slot#") and "hashpartitioning(key" in plan
    assert all("_slot" in line for line in plan.splitlines() if "hashpartitioning(key" in line)
    assert found == {i: 0 if i % 3 == 0 else None if i == 1 else 2 * i for i in range(6000)}
