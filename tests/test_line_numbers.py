from ledgerloom.operators.ordering import with_position
from ledgerloom.sources import single_store


def test_line_numbering_across_files_sorts_only_input_splits(
    spark, tmp_path, monkeypatch
):
    sorted_row_counts = []

    def with_position_spy(df, *args):
        sorted_row_counts.append(df.count())
        return with_position(df, *args)

    monkeypatch.setattr(single_store, "with_position", with_position_spy)
    (csv_dir := tmp_path / "order_items.csv").mkdir()
    (csv_dir / "a.csv").write_text("order_id,product_id\n1,10\n2,11\n1,12\n")
    (csv_dir / "b.csv").write_text("order_id,product_id\n3,13\n1,14\n,15\n2,16\n1,17\n")
    lines = single_store.read_single_store(spark, str(tmp_path)).tables["order_items"]
    assert [row.line_seq for row in lines.orderBy("product_id").collect()] == [
        1,
        1,
        2,
        1,
        3,
        None,
        2,
        4,
    ]
    assert sorted_row_counts == [2]
