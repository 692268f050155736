import hashlib
from riskstream.sources.synthetic import generate_transactions


def test_same_seed_same_rows_at_any_partition_count(spark):
    a = generate_transactions(spark, 2000, seed=11, partitions=1)
    b = generate_transactions(spark, 2000, seed=11, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate_transactions(spark, 2000, seed=12, partitions=1)
    assert a.exceptAll(c).count() > 0


def test_draws_reproduce_outside_spark(spark):
    row = generate_transactions(spark, 5, seed=3).collect()[4]
    h = hashlib.md5(b"3:user_id:4").hexdigest()
    assert row["user_id"] == f"user_{int(h[:8], 16) % 2000 + 1}"
    tid = hashlib.md5(b"3:transaction_id:4").hexdigest()
    assert row["transaction_id"] == f"{tid[:8]}-{tid[8:12]}-{tid[12:16]}-{tid[16:20]}-{tid[20:32]}"


def test_stream_stops_at_total_and_matches_table_draws(spark):
    import time

    from riskstream.sources.synthetic import generate_stream
    stream = generate_stream(spark, rate=0, total=50, seed=9, rows_per_batch=20)
    q = (stream.writeStream.format("memory").queryName("synthetic_probe")
         .trigger(processingTime="200 milliseconds").start())
    try:
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline and spark.table("synthetic_probe").count() < 50:
            time.sleep(0.5)
        time.sleep(1.0)
    finally:
        q.stop()
    got = spark.table("synthetic_probe")
    assert got.count() == 50
    table = generate_transactions(spark, 50, seed=9).drop("ts")
    assert got.drop("ts").exceptAll(table).count() == 0
