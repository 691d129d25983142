from contextlib import suppress
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader
from pyspark.sql.types import StructType

from funnelbook import Location, SchemaError, open_inputs
from funnelbook.operators.joins import filter_by_id_ranges
from funnelbook.operators.merging import KeyedTable, TotalsTable, VersionTable
from funnelbook.sources import files
from funnelbook.sources.tables import StoredTable
from funnelbook.sources.workspace import (
    materialize,
    shared_folder,
    materialize_with_cleanup,
)
from tests.support import (
    Interrupted,
    assert_same_rows,
    interrupted_at_write,
    collect_sorted_rows,
)

KEY_VALUE_SCHEMA = "k long, v long"


def test_missing_column_raises_only_when_required(spark):
    inputs = open_inputs(
        spark, {"contacts": spark.sql("SELECT 1L AS contact_id, 'Ada' AS first_name")}
    )
    assert collect_sorted_rows(inputs.read("contacts", "contact_id")) == [(1,)]
    with pytest.raises(
        SchemaError, match="contacts lacks the required columns: last_name"
    ):
        inputs.read("contacts")
    with pytest.raises(LookupError, match="deals"):
        inputs.read("deals")


def test_extra_columns_are_dropped_unless_requested(spark):
    inputs = open_inputs(
        spark,
        {
            "companies": spark.sql(
                "SELECT 'x' AS `a.b`, 'Alder' AS company_name, 1L company_id"
            )
        },
    )
    assert inputs.read("companies").columns == ["company_id", "company_name"]
    assert collect_sorted_rows(inputs.read("companies", extra_columns=True)) == [
        (1, "Alder", "x")
    ]


def test_casts_compatible_types_and_rejects_incompatible_types(spark):
    deals_df = spark.sql(
        "SELECT 1 AS deal_id, 7 AS stage_id, true AS is_closed_won, 1.5D AS amount, 'x' AS owner_id"
    )
    inputs = open_inputs(spark, {"deals": deals_df})
    converted_df = inputs.read(
        "deals", "deal_id", "stage_id", "is_closed_won", "amount"
    )
    assert [dtype for _, dtype in converted_df.dtypes] == [
        "bigint",
        "string",
        "int",
        "decimal(19,2)",
    ]
    assert collect_sorted_rows(converted_df) == [(1, "7", 1, Decimal("1.50"))]
    with pytest.raises(SchemaError, match="deals.owner_id is string"):
        inputs.read("deals", "owner_id")


def test_unions_catalog_table_and_csv_file_into_one_input(spark, tmp_path):
    spark.sql("SELECT 1 AS AccountNo, 'Alder  ' AS AccountName").write.saveAsTable(
        "accounts"
    )
    (tmp_path / "more.csv").write_text("company_id,company_name\n2,Birch\n")
    column_mapping = {"company_id": "AccountNo", "company_name": "AccountName"}
    locations = [
        Location(
            table="spark_catalog.default.accounts",
            columns=column_mapping,
            trim_trailing_spaces=True,
        ),
        Location(str(tmp_path / "more.csv"), format="csv", options={"header": "true"}),
    ]
    assert collect_sorted_rows(
        open_inputs(spark, {"companies": locations}).read("companies")
    ) == [(1, "Alder"), (2, "Birch")]


def test_reads_custom_data_source_with_options_only(spark):
    class Branches(DataSource):
        def schema(self):
            return "SUBSIDIARY_ID int, Subsidiary_Name string"

        def reader(self, schema):
            class Reader(DataSourceReader):
                def read(self, partition, name=self.options["name"]):
                    yield 1, name

            return Reader()

    spark.dataSource.register(Branches)
    inputs = open_inputs(
        spark, {"subsidiaries": Location(format="Branches", options={"name": "NW"})}
    )
    assert inputs.read("subsidiaries").first().asDict() == {
        "subsidiary_id": 1,
        "subsidiary_name": "NW",
    }


def test_schema_is_revalidated_after_file_is_overwritten(spark, tmp_path):
    pq.write_table(
        pa.table({"company_id": [1], "company_name": ["Alder"]}),
        tmp_path / "companies.parquet",
    )
    assert collect_sorted_rows(open_inputs(spark, tmp_path).read("companies")) == [
        (1, "Alder")
    ]
    pq.write_table(pa.table({"company_id": [1]}), tmp_path / "companies.parquet")
    with pytest.raises(SchemaError):
        open_inputs(spark, tmp_path).read("companies")
    with pytest.raises(SchemaError):
        open_inputs(spark, tmp_path).stream("companies")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_put_replaces_only_part_with_same_name(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for name, value in [("a", 1), ("b", 2), ("a", 3)]:
        table.put(name, spark.range(value, value + 1))
    reopened = StoredTable(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read()) == [(2,), (3,)]
    assert collect_sorted_rows(reopened.read("b")) == [(2,)]
    assert [Path(folder).name for folder in reopened.unused_folders()] == [
        "write=000000001-part-a"
    ]

    reopened.replace(spark.range(1))
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [(0,)]
    assert len(list(tmp_path.iterdir())) == 4


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    with interrupted_at_write(monkeypatch, 1), pytest.raises(Interrupted):
        StoredTable(spark, str(tmp_path)).replace(spark.range(5))
    table = StoredTable(spark, str(tmp_path))
    assert table.read().count() == 1
    table.replace(spark.range(5))
    assert table.read().count() == 5


def test_rejects_path_traversal_in_part_name(spark, tmp_path):
    with pytest.raises(ValueError, match="name of a part"):
        StoredTable(spark, str(tmp_path)).put("../other", spark.range(1))


def test_compaction_preserves_upserts(spark, tmp_path):
    expected = {}
    for batch_id in range(7):
        table = KeyedTable(
            spark,
            str(tmp_path),
            ["k"],
            StructType.fromDDL(KEY_VALUE_SCHEMA),
            most_parts=3,
        )
        updates = {None: batch_id, batch_id % 4: -batch_id}
        table.upsert(
            f"batch-{batch_id}",
            spark.createDataFrame(updates.items(), KEY_VALUE_SCHEMA),
        )
        table.upsert("batch-0", spark.createDataFrame([(0, 99)], KEY_VALUE_SCHEMA))
        expected |= updates
        assert_same_rows(
            collect_sorted_rows(KeyedTable(spark, str(tmp_path), ["k"]).read()),
            expected.items(),
        )
        assert len(table.stored.live_writes) <= 3


def test_opening_table_checks_only_latest_commit_markers(spark, tmp_path, monkeypatch):
    for part_id in range(6):
        with interrupted_at_write(monkeypatch, part_id % 3 - 1), suppress(Interrupted):
            StoredTable(spark, str(tmp_path)).put(
                f"part-{part_id}", spark.range(part_id, part_id + 1, 1, 1)
            )
    checked_paths, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda session, path: checked_paths.append(path)
        or original_exists(session, path),
    )
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
    assert len(checked_paths) == 2


def test_small_batches_avoid_full_scan_and_rewrite_of_large_table(spark, tmp_path):
    table = VersionTable(
        spark, str(tmp_path), ["k"], StructType.fromDDL("k long, v long"), most_parts=3
    )
    table.merge("all", spark.range(2_000_000).selectExpr("id AS k", "0L AS v"))
    for batch_id in range(1, 5):
        batch_df = spark.createDataFrame(
            [(batch_id, batch_id), (1_500_000, batch_id)], table.schema
        )
        table.merge(f"batch-{batch_id}", batch_df)
    assert [write.name for write in table.stored.live_writes] == [
        "all",
        "batch-3",
        "batch-4",
    ]
    assert collect_sorted_rows(table.read().filter("v > 0")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (1_500_000, 4),
    ]

    pruned_df = filter_by_id_ranges(table.stored.read(), batch_df, "k")
    pruned_df.collect()
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 400_000


def test_merge_writes_only_newer_versions(spark, tmp_path, either_size):
    table = VersionTable(
        spark, str(tmp_path), ["k"], StructType.fromDDL(KEY_VALUE_SCHEMA)
    )
    table.merge(
        "first",
        spark.createDataFrame([(1, 5), (2, 5), (3, None), (5, None)], KEY_VALUE_SCHEMA),
    )
    table.merge(
        "second",
        spark.createDataFrame(
            [(1, 4), (2, 6), (3, 0), (4, 1), (5, None), (None, 9)], KEY_VALUE_SCHEMA
        ),
    )
    assert collect_sorted_rows(table.stored.read("second")) == [(2, 6), (3, 0), (4, 1)]
    assert collect_sorted_rows(table.read()) == [
        (1, 5),
        (2, 6),
        (3, 0),
        (4, 1),
        (5, None),
    ]


def test_totals_add_is_idempotent_and_writes_only_batch_keys(spark, tmp_path):
    table = TotalsTable(
        spark, str(tmp_path), ["k"], StructType.fromDDL(KEY_VALUE_SCHEMA)
    )
    table.add(
        "first",
        spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 1)], KEY_VALUE_SCHEMA),
    )
    for _ in range(2):
        table.add("second", spark.createDataFrame([(None, 5)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.stored.read("second")) == [(None, 6)]
    assert collect_sorted_rows(table.read()) == [(None, 6), (1, 2), (2, None)]


def test_cleanup_removes_only_intermediates_created_during_build(spark):
    existing_df = materialize(spark.range(3))
    intermediate_files = []

    def build():
        intermediate_files.extend(
            (intermediate_df := materialize(existing_df.filter("id > 0"))).inputFiles()
        )
        return intermediate_df

    assert materialize_with_cleanup(build).count() == 2 and existing_df.count() == 3
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
