"""The joins that look for near duplicates stay off Spark's driver, however small the table seems before it is exploded."""

from pyspark.sql import functions as F

from lede.llm import simhash


def test_exploded_rows_are_not_broadcast(spark, monkeypatch):
    stages = {}

    def kept(df, name):
        stages[name] = df._jdf.queryExecution().executedPlan().toString()
        return write_stage(df, name)

    write_stage = simhash.write_stage
    monkeypatch.setattr(simhash, "write_stage", kept)
    distinct = write_stage(spark.range(3000).select(F.xxhash64("id").alias("fingerprint")), "made-up")
    links = simhash.fingerprint_links(distinct)
    stages["links"] = links._jdf.queryExecution().executedPlan().toString()
    assert [name for name, plan in stages.items() if "Generate" in plan and "BroadcastExchange" in plan] == []
