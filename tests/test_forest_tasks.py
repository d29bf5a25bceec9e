from ledgerloom.models.training import materialize_for_training


def test_forest_partition_count_scales_with_rows_times_trees(spark):
    training_dfs = (
        materialize_for_training(spark.range(n_rows), ["id"], trees_at_once=3000)
        for n_rows in (1000, 100_000)
    )
    assert [df.rdd.getNumPartitions() for df in training_dfs] == [8, 20]


def test_concurrent_fits_reduce_partition_count_for_small_datasets(spark):
    training_dfs = (
        materialize_for_training(spark.range(200_000), ["id"], n_fits=n_fits)
        for n_fits in (1, 5)
    )
    assert [df.rdd.getNumPartitions() for df in training_dfs] == [8, 2]
    assert (
        materialize_for_training(
            spark.range(1_000_000), ["id"], n_fits=5
        ).rdd.getNumPartitions()
        == 4
    )
