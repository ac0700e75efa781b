"""Test that partitioned writes do not buffer all of a task's rows in memory."""

import pyarrow.parquet as pq

from meterhouse.sources.parquet import write_parquet

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitioned_write_uses_concurrent_writers_and_restores_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    df = session.range(60, numPartitions=1).selectExpr("id", "string(id % 20) AS part")
    writer_limits = []
    original_write = type(df.write).parquet

    def spy_write(writer, *args):
        writer_limits.append(int(session.conf.get(MAX_CONCURRENT_WRITERS_KEY)))
        original_write(writer, *args)

    monkeypatch.setattr(type(df.write), "parquet", spy_write)
    write_parquet(df, str(tmp_path / "rows"), "part")
    assert writer_limits == [16] and session.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert (
        session.read.parquet(str(tmp_path / "rows")).filter("part = id % 20").count()
        == 60
    )


def test_large_file_is_split_into_row_groups_for_parallel_reads(spark, tmp_path):
    noise_exprs = (f"xxhash64(id, {seed}) AS noise_{seed}" for seed in range(5))
    write_parquet(
        spark.range(10**6, numPartitions=1).selectExpr(*noise_exprs),
        str(tmp_path / "rows"),
    )
    (footer,) = map(pq.read_metadata, (tmp_path / "rows").glob("part-*.parquet"))
    sizes = [
        footer.row_group(group).total_byte_size
        for group in range(footer.num_row_groups)
    ]
    assert footer.num_rows == 10**6 and max(sizes) < 20 << 20
