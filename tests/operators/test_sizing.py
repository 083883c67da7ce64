from tillhouse.operators.sizing import broadcast_if_small, fits_broadcast


def test_size_is_measured_in_uncompressed_bytes(spark):
    df = spark.range(100).selectExpr(
        "id", "repeat('é', 500) AS text", "CAST(NULL AS string) AS nothing"
    )
    assert fits_broadcast(df, limit_bytes=110_000)
    assert not fits_broadcast(df, limit_bytes=100_000)
    assert broadcast_if_small(df, limit_bytes=100_000) is df


def test_fits_broadcast_is_false_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not fits_broadcast(session.range(1))
