from riskstream.session import cluster_conf


def test_cluster_conf_scales_with_input():
    small = cluster_conf(10 * 1024 ** 2, total_cores=8)
    big = cluster_conf(100 * 1024 ** 4, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert big["spark.sql.adaptive.enabled"] == "true"
