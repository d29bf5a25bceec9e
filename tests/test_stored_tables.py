import pyarrow.parquet as pq

from ledgerloom.sources.outputs import OutputFolder


def test_table_partitioned_by_year_uses_zstd_compression(awkward, tmp_path):
    df = awkward.spark.range(0, 200, 1, 1).selectExpr(
        "id", "int(2000 + id % 20) AS year_no"
    )
    stored = OutputFolder(awkward.spark, str(tmp_path)).write(
        "lines", df, partition_by="year_no"
    )
    assert sorted(stored.collect()) == df.collect()
    files = list(tmp_path.glob("lines.parquet/year_no=*/*.parquet"))
    assert len({path.parent for path in files}) == 20
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}
