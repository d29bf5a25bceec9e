from ledgerloom import Catalog, session
from ledgerloom.sources import storage

INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_opening_large_table_increases_initial_shuffle_partitions(
    spark, awkward_dir, configure, monkeypatch
):
    configure({INITIAL_PARTITION_NUM_KEY: "8"})
    assert "order_items" in Catalog.from_parquet(spark, awkward_dir)
    assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "8"
    for n_partitions in (500, 20):
        monkeypatch.setattr(
            storage,
            "n_bytes",
            lambda *_: n_partitions * session.STORED_BYTES_PER_PARTITION,
        )
        assert "order_items" in Catalog.from_parquet(spark, awkward_dir)
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "500"
