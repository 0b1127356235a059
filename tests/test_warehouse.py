"""Test writing, discovering and reading warehouse tables."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from tests.support.building import STORES, make_dataframe
from tests.support.comparing import bag, index_by_key
from tests.support.stopping import stop_before_finishing
from tillbook import Warehouse, open_model
from tillbook.model import MissingTableError
from tillbook.session import (
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
    stage,
    temporary_stages,
    apply_default_conf,
)
from tillbook.sources import warehouse
from tillbook.sources.folders import exists, glob_paths
from tillbook.sources.layouts import BY_STORE, UNPARTITIONED


def table(spark, *rows, schema="tenant_id string, value int"):
    return spark.createDataFrame(rows, schema)


def rewrite(output, store: str, *rows, **table_kwargs) -> None:
    keys_df = table(output.spark, (store, 0)).drop("value")
    output.rewrite("figures", table(output.spark, *rows, **table_kwargs), keys_df)


def test_derived_column_is_not_computed_before_shuffle(spark, output):
    fail_if_evaluated = raise_error("tenant_id").cast("int")
    df = table(spark, ("a", 1), ("b", 2)).withColumn("twice", fail_if_evaluated)

    output.write("figures", df, BY_STORE, derived={"twice": col("value") * 2})

    assert bag(output.read("figures")) == Counter([("a", 1, 2), ("b", 2, 4)])


def test_store_ids_round_trip_through_partition_paths(spark, output):
    stores = ["007", "7", "", "a/b=c", "100% [é]*"]
    output.write("figures", table(spark, *((store, 1) for store in stores)), BY_STORE)
    assert bag(output.read("figures")) == Counter((store, 1) for store in stores)

    for store in stores:
        rewrite(output, store, (store, 2))

    assert bag(output.read("figures")) == Counter((store, 2) for store in stores)


def test_empty_table_preserves_schema(spark, output):
    empty_df = output.publish("figures", table(spark), BY_STORE)

    assert empty_df.isEmpty()
    assert empty_df.dtypes == [("tenant_id", "string"), ("value", "int")]


def test_single_store_read_and_rewrite_prune_other_partitions(spark, output):
    output.write("figures", table(spark, ("a", 1), ("b", 2)), BY_STORE)
    for path in Path(output.folder).rglob("*.parquet"):
        if 2 in pq.ParquetFile(path).read()["value"].to_pylist():
            # Simulate corruption so that any read of this file fails.
            path.write_text("unreadable")

    rewrite(output, "a", ("a", 3))

    assert output.read("figures", {("a",)}).collect() == [("a", 3)]


def test_each_store_has_one_file_and_no_dedicated_listing_task(spark, output, settings):
    settings({"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"})
    sc = apply_default_conf(spark).sparkContext
    store_count = 100 + 4 * spark.sparkContext.defaultParallelism
    output.write(
        "figures", table(spark, *((str(n), n) for n in range(store_count))), BY_STORE
    )

    sc.setLocalProperty("spark.jobGroup.id", "listing")
    output.read("figures")
    sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    (job,) = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    assert (
        sum(tracker.getStageInfo(stage_id).numTasks for stage_id in job.stageIds)
        < store_count / 2
    )
    assert len(list(Path(output.path("figures")).glob("tenant_id=*/*"))) == store_count


def test_corrupt_value_in_store_partition_is_detected(spark, output):
    output.write("figures", table(spark, ("a", 0x12345678)), BY_STORE)
    (path,) = Path(output.folder).rglob("*.parquet")
    column = pq.read_metadata(path).row_group(0).column(0)
    content = bytearray(path.read_bytes())
    # Simulate corruption by flipping one bit of the only value.
    content[column.data_page_offset + column.total_compressed_size - 1] ^= 1
    path.write_bytes(content)

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        output.read("figures").collect()


def test_uncommitted_write_is_never_read(spark, output):
    output.write("figures", table(spark, ("a", 1)))
    with stop_before_finishing("figures"):
        output.write("figures", table(spark, ("a", 2)))

    assert index_by_key(output.read("figures"), "tenant_id", "value") == {"a": 1}
    assert output.publish("figures", table(spark, ("a", 3))).collect() == [("a", 3)]


@pytest.mark.parametrize("layout", [UNPARTITIONED, BY_STORE], ids=["plain", "by store"])
def test_rewrites_replace_delete_and_evolve_schema_as_plain_parquet(
    spark, output, layout
):
    evolved_schema = "tenant_id string, value int, `a.b` string"
    output.write("figures", table(spark, ("a", 1), ("b", 1), ("c", 1)), layout)

    rewrite(output, "a", ("a", 2))
    rewrite(output, "b")
    rewrite(output, "a", ("a", 3, "new"), ("a", 4, None), schema=evolved_schema)
    rewrite(output, "d", ("d", 5))

    expected = Counter(
        [("a", 3, "new"), ("a", 4, None), ("c", 1, None), ("d", 5, None)]
    )
    assert bag(output.read("figures")) == expected
    parquet_df = spark.read.parquet(output.path("figures"), mergeSchema=True)
    assert bag(parquet_df, "tenant_id", "value", "`a.b`") == expected


def test_rewrite_rejects_rows_outside_target_partitions(spark, output):
    output.write("figures", table(spark, ("a", 1), ("b", 1)), BY_STORE)

    with pytest.raises(ValueError, match="do not cover"):
        rewrite(output, "a", ("b", 2))

    assert index_by_key(output.read("figures"), "tenant_id", "value") == {
        "a": 1,
        "b": 1,
    }


def test_append_new_is_idempotent(spark, output):
    def append(*values: int) -> set:
        df = table(spark, *(("a", value) for value in values))
        return set(
            index_by_key(output.append_new("figures", df, ["value"], BY_STORE), "value")
        )

    assert [append(1), append(1, 2), append(1, 2)] == [{1}, {2}, set()]
    assert bag(output.read("figures")) == Counter([("a", 1), ("a", 2)])


@pytest.mark.parametrize("reason", ["earlier run", "too many partitions"])
def test_out_of_place_rewrite_preserves_existing_files(
    spark, output, monkeypatch, reason
):
    output.write("figures", table(spark, ("a", 1), ("b", 1)), BY_STORE)
    original_path = output.path("figures")
    if reason == "earlier run":
        output = Warehouse(spark, output.folder)
    else:
        monkeypatch.setattr(warehouse, "MAX_NAMED_PARTITIONS", 0)

    rewrite(output, "a")

    assert spark.read.parquet(original_path).count() == 2
    assert bag(spark.read.parquet(output.path("figures")), "tenant_id") == {("b",): 1}


def test_first_folder_containing_table_takes_precedence(spark, output, sample_data):
    output.write("stores", make_dataframe(spark, "stores", STORES))

    model = open_model(spark, output.folder, str(sample_data / "sf0.001"))

    assert model["stores"].count() == len(STORES)
    assert not model["sellers"].isEmpty()
    assert model.gaps() == []


def test_missing_folders_and_logs_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_model(spark, str(tmp_path / "absent"))
    with pytest.raises(MissingTableError, match="sync_batches"):
        open_model(spark, str(tmp_path))["sync_batches"]


def test_temporary_stages_cleans_up_only_data_staged_in_its_scope(spark):
    outer_df = stage(spark.range(1))
    with temporary_stages(spark):
        (inner_df,) = run_concurrently(spark, [lambda: stage(spark.range(1))])

    assert exists(spark, outer_df.inputFiles()[0])
    assert not exists(spark, inner_df.inputFiles()[0])


def test_keep_last_defers_cleanup_of_last_stage_to_outer_scope(spark):
    with temporary_stages(spark):
        with temporary_stages(spark, keep_last=True):
            files = [stage(spark.range(1)).inputFiles()[0] for _ in range(2)]
        assert [exists(spark, file) for file in files] == [False, True]

    assert not exists(spark, files[1])


def make_cluster_session(conf: dict):
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_scratch_data_requires_shared_checkpoint_dir():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})

    assert new_scratch_path(session, "stage").startswith("hdfs:///shared/tillbook/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
