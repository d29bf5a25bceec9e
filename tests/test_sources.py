from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom import Catalog
from ledgerloom.errors import DataCheckError
from ledgerloom.quality.payments import audit_payments
from ledgerloom.session import run_concurrently
from ledgerloom.sources import csv_files, storage
from ledgerloom.sources.extracts import read_ledger_extracts
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.schemas import BIGINT, TEXT, schema_of
from ledgerloom.sources.single_store import read_single_store
from tests.comparison import assert_same_rows
from tests.helpers import as_dict


@pytest.fixture(scope="module")
def exported(spark, awkward, tmp_path_factory):
    folder = OutputFolder(spark, str(tmp_path_factory.mktemp("csv")))
    return folder, folder.export_all(awkward)


def test_export_round_trip_preserves_rows(awkward, exported):
    for name, table in exported[1].items():
        assert_same_rows(table, awkward[name], tolerance=0)


@pytest.fixture
def every_file_is_large(configure):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})


# Synthetic test fields, mapping the raw CSV text to its expected parsed value.
SINGLE_LINE_FIELDS = {
    '"A, ""B"""': 'A, "B"',
    '""': None,
    '5" and 6"': '5" and 6"',
    " Hue ": " Hue ",
    'odd"': 'odd"',
}
MULTILINE_FIELDS = {
    '"two\nlines"': "two\nlines",
    '"quoted ""\r\n"" break"': 'quoted "\r\n" break',
    '"\n\n9,looks,like,a record\n"': "\n\n9,looks,like,a record\n",
    '"lone\rreturn,\n,"': "lone\rreturn,\n,",
    '"' + "longer than a split\n" * 150 + '"': "longer than a split\n" * 150,
}


@pytest.mark.parametrize("split_size", ["128m", "1k"])
@pytest.mark.parametrize(
    "fields",
    [SINGLE_LINE_FIELDS, SINGLE_LINE_FIELDS | MULTILINE_FIELDS],
    ids=["plain", "multiline"],
)
def test_csv_records_are_preserved_at_any_split_size(
    spark, tmp_path, configure, fields, split_size
):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    raw_fields = [[*fields, *["Hue"] * 30][index % 35] for index in range(200)]
    records = [f"{index},{field},North,1" for index, field in enumerate(raw_fields)]
    corrupt_records = [
        "x,Hue,North,one",
        *(['y,"never closed,North,1', 'z,Hue,North,"1'] if len(fields) > 5 else []),
    ]
    for position, record in zip((20, 52, 300), corrupt_records):
        records.insert(position, record)
    lines = (
        line + ("\r\n", "\n", "\n\n", "\r")[index // 7 % 4]
        for index, line in enumerate(["a,b,c,d", *records])
    )
    (tmp_path / "file.csv").write_bytes("".join(lines).encode("utf-8-sig"))

    df = csv_files.read_raw(
        spark,
        str(tmp_path / "file.csv"),
        schema_of(a=TEXT, b=TEXT, c=TEXT, d=BIGINT),
        True,
    )

    rows = sorted(
        df.withColumn("task", spark_partition_id()).collect(),
        key=lambda row: row[csv_files.RECORD_POSITION],
    )
    expected = [
        (str(index), fields.get(field, field), "North", 1)
        for index, field in enumerate(raw_fields)
    ]
    assert [row[:4] for row in rows if row.rejected_record is None] == expected
    assert [
        row.rejected_record for row in rows if row.rejected_record
    ] == corrupt_records
    assert split_size == "128m" or len({row.task for row in rows}) > 2


def test_catalog_tables_are_available_by_name(spark, awkward, tmp_path):
    awkward.create_views(prefix="raw_")
    assert (
        spark.sql("SELECT * FROM raw_promotions").count()
        == awkward["promotions"].count()
    )
    with pytest.raises(KeyError, match="products"):
        Catalog.from_parquet(spark, str(tmp_path))["products"]


def test_extracts_are_mapped_to_ledger_schema_by_header(spark, tmp_path):
    files = {
        "a.csv": "COGS,Booking.Date,Store_ID,Revenue\n4,2022-01-01 13:45:00,1,10.1234\n",
        "b.csv": "store_id,date,NET_REVENUE,profit\n2,2022-01-02,10,-3\n3,2022-01-02,ten,1\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    output = OutputFolder(spark)
    ledger = read_ledger_extracts(
        spark, [str(tmp_path / name) for name in files], output
    )
    assert output.read("rejected_records").collect() == [
        (str(tmp_path / "b.csv"), "3,2022-01-02,ten,1")
    ]
    assert sorted(ledger.collect()) == [
        (1, date(2022, 1, 1), Decimal("10.1234"), 4, Decimal("6.1234"), "Revenue"),
        (2, date(2022, 1, 2), 10, 13, -3, "NET_REVENUE"),
    ]


@pytest.mark.parametrize(
    ("header", "lacking"),
    [("store_id,day,revenue", "date"), ("store_id,date,sales", "revenue")],
)
def test_extract_without_date_or_revenue_column_raises(
    spark, tmp_path, header, lacking
):
    (tmp_path / "extract.csv").write_text(f"{header}\n1,2022-01-01,1\n")
    with pytest.raises(DataCheckError, match=f"no {lacking} column"):
        read_ledger_extracts(spark, [str(tmp_path / "extract.csv")])


class TestSingleStore:
    @pytest.fixture
    def exports(self, tmp_path):
        files = {
            "orders": "order_date,order_id,zip,note\n2022-01-05,1,00123,ignored\n2022-01-06,2,,\n",
            "payments": "order_id,payment_value,installments\n1,30.5,3\n1,30.5,3\n7,1,1\n2,free,1\n",
            "order_items": "order_id,product_id,quantity,unit_price\n1,9,1,10\n2,8,1,10\n1,7,2,10\n1,9,1,10\n",
            "sales": "Date,Revenue,COGS\n2022-01-05,30.5,20\n2022-01-06,lots,20\n",
        }
        for name, text in files.items():
            (tmp_path / f"{name}.csv").write_text(text)
        return tmp_path

    def test_line_order_is_preserved_across_file_splits(
        self, spark, tmp_path, every_file_is_large
    ):
        records = "".join(f"1,{product_id}\n" for product_id in range(1_000, 0, -1))
        (tmp_path / "order_items.csv").write_text("order_id,product_id\n" + records)
        lines = read_single_store(spark, str(tmp_path)).tables["order_items"]
        assert as_dict(lines, "line_seq", "product_id") == {
            line_seq: 1_001 - line_seq for line_seq in range(1, 1_001)
        }

    @pytest.mark.parametrize(
        ("payments", "verdict"),
        [
            ("Order_ID\n1\n2\n", (0, 0, True, "clean")),
            ("order_id,x\n1,a\n,b\n,c\n", (0, 1, False, "unexpected_nulls")),
            ("payment_value\n1\n", (None, None, False, "column_missing")),
        ],
    )
    def test_payment_audit_reports_status_without_raising(
        self, spark, exports, payments, verdict
    ):
        (exports / "payments.csv").write_text(payments)
        assert (
            audit_payments(spark, str(exports), OutputFolder(spark)).first()[-4:]
            == verdict
        )
        assert (
            audit_payments(spark, str(exports / "nowhere"), OutputFolder(spark))
            .first()
            .status
            == "table_missing"
        )

    def test_import_raises_on_conflicting_payments(self, spark, exports):
        (exports / "payments.csv").write_text(
            "order_id,payment_value,installments\n1,30.5,3\n1,31,3\n"
        )
        with pytest.raises(DataCheckError, match="order 1 has 2 different payments"):
            read_single_store(spark, str(exports))


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert storage.create_scratch_folder(spark, "test").startswith(
        storage.get_shared_folder(spark)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "record.json")
    storage.write_text_atomically(spark, path, "first")
    with pytest.raises(FileExistsError):
        storage.write_text_atomically(spark, path, "second")
    assert storage.read_text(spark, path) == "first"


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
