"""Row numbers when the number of cores changes between two reads of a table."""

from campaignlens.llm.rows import row_number


def test_row_numbers_survive_a_change_of_cores(spark, scratch):
    spark.range(60_000).selectExpr("id", "repeat(hex(xxhash64(id)), 20) AS text").repartition(6).write.option(
        "parquet.block.size", 1 << 20).parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")

    def numbers(cores):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
        table = spark.read.parquet(f"{scratch}/docs").select("id", row_number(docs).alias("row"))
        return {r.id: r.row for r in table.collect()}, table.rdd.getNumPartitions()

    try:
        assert numbers(2) == numbers(40)
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
