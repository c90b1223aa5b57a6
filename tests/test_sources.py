"""SQL key functions and raw log-file readers."""

from martkit.functions.sql_functions import register_key_functions


def test_sql_key_functions(spark):
    register_key_functions(spark)
    row = spark.sql(
        "SELECT hash_key(array('Henderson', 'Kentucky', '42420')) AS h, business_key(array('a', 'b')) AS b, "
        "hash_key(array('a', NULL)) AS n"
    ).first()
    assert row["h"] == "048bb5619eeb50645f3e592da8488bd7"
    assert row["b"] == "a|b" and row["n"] is None
    plan = spark.sql("SELECT hash_key(array('x')) AS h")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_stream_reads_a_table_stored_as_folder(spark, small_dir, tmp_path):
    from martkit.plans import weblog

    lines = spark.read.parquet(f"{small_dir}/weblog_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/weblog_lines.parquet")
    streamed = weblog.stream_ingest_query(spark, str(tmp_path))
    assert streamed.count() == weblog.stream_ingest_query(spark, small_dir).count() == lines.count()
