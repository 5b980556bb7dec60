import statistics


def test_global_position_many_partitions(spark):
    from sparkfold.operators.ranking import global_position
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "k").repartition(13)
    got = sorted((r.k, r.position) for r in global_position(df, "k").collect())
    assert got == [(k, i) for i, k in enumerate(range(0, 5000, 7))]


def test_global_position_many_values(spark):
    from sparkfold.operators.ranking import global_position
    df = spark.range(500_000).selectExpr("id * 3 AS k")
    got = global_position(df, "k")
    assert got.count() == 500_000
    assert got.where("position * 3 <> k").count() == 0
