import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tablewright import SchemaError, Table, load_table, save_table
from tablewright.sources.parquet import NULL_PARTITION, save_split
from tablewright.sources.schema import conform_to_schema
from tablewright.sources.scratch import held, materialize, get_checkpoint_dir
from tests.support import assert_rows, make_df, settings


def test_load_returns_declared_columns_in_declared_order_and_types(spark, tmp_path):
    source_df = make_df(
        spark, "extra int, at timestamp_ntz, id int", [(1, datetime(2024, 1, 1, 23), 2)]
    )
    save_table(source_df, f"{tmp_path}/t")
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        loaded_df = load_table(
            spark, f"{tmp_path}/t", Table("t", {"id": "bigint", "at": "date"})
        )
        assert loaded_df.dtypes == [("id", "bigint"), ("at", "date")]
        assert_rows(loaded_df, [(2, date(2024, 1, 1))])


@pytest.mark.parametrize("columns", [{"absent": "int"}, {"s": "struct<absent: int>"}])
def test_missing_column_or_field_fails(spark, columns):
    with pytest.raises(SchemaError, match="absent"):
        conform_to_schema(make_df(spark, "s struct<a: int>"), Table("t", columns))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "stored, value, declared",
    [
        ("double", float("nan"), "decimal(18,2)"),
        ("double", float("inf"), "decimal(18,2)"),
        ("double", 1e16, "decimal(18,2)"),
        ("double", 1.5, "int"),
        ("bigint", 2**31, "int"),
        ("array<string>", ["1", "x"], "array<int>"),
        ("struct<a: string>", {"a": "x"}, "struct<a: date>"),
        ("map<string, string>", [("k", "x")], "map<string, int>"),
    ],
)
def test_invalid_or_lossy_cast_fails(spark, ansi, stored, value, declared):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        conformed_df = conform_to_schema(
            make_df(spark, f"v {stored}", [(value,)]), Table("t", {"v": declared})
        )
        with pytest.raises(Exception, match="does not fit"):
            conformed_df.collect()


def test_struct_fields_are_matched_by_name_and_nulls_are_preserved(spark):
    source_df = make_df(
        spark, "s struct<b: string, a: int>", [({"b": "2", "a": None},), (None,)]
    )
    conformed_df = conform_to_schema(
        source_df, Table("t", {"s": "struct<a: int, b: int>"})
    )
    assert_rows(conformed_df, [((None, 2),), (None,)])


def test_double_to_decimal_cast_rounds_shortest_representation(spark):
    rng = random.Random(1)
    values = [
        1.005,
        -2.675,
        *(rng.randrange(10 ** rng.randint(1, 18)) / 1000 for _ in range(5000)),
    ]
    values += [
        2.0**power + fraction for power in range(53) for fraction in (0, 0.125, 0.375)
    ]
    conformed_df = conform_to_schema(
        make_df(spark, "v double", zip(values)), Table("t", {"v": "decimal(18,2)"})
    )
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert_rows(conformed_df, zip(expected))


def test_partition_values_round_trip(spark, tmp_path):
    values = [
        None,
        "a",
        "A",
        " a ",
        "é/ü=%41",
        "01",
        "a\nb",
        "*?[x]{y}",
        ".",
        "_x",
        "null",
        "😀",
    ]
    values += [
        NULL_PARTITION,
        f"{NULL_PARTITION}~",
        "a._COPYING_",
        "a._COPYING_~~",
        "~",
    ]
    rows = [(value, i) for i, value in enumerate(values)]
    saved_df = save_table(
        make_df(spark, "v string, i int", [*rows, ("", -1)]), f"{tmp_path}/t", "v"
    )
    assert_rows(saved_df, [*rows, (None, -1)])
    assert (tmp_path / "t" / "v=a").is_dir()


def test_save_never_overwrites(spark, tmp_path):
    original_df = save_table(spark.range(3), f"{tmp_path}/t")
    with pytest.raises(FileExistsError):
        save_table(spark.range(5), f"{tmp_path}/t")
    assert original_df.count() == 3


@pytest.mark.parametrize("labels", [[None, "x", "y", None], [None], ["x"], []])
def test_save_split_writes_each_row_to_exactly_one_readable_table(
    spark, tmp_path, labels
):
    rows = list(enumerate(labels))
    paths = f"{tmp_path}/main", f"{tmp_path}/aside"
    main_df, labeled_df = save_split(
        make_df(spark, "i int, label string", rows), "label", *paths
    )
    assert_rows(main_df, [(i,) for i, label in rows if label is None])
    assert_rows(labeled_df, [row for row in rows if row[1]])
    assert_rows(spark.read.parquet(paths[0]), main_df)
    assert_rows(spark.read.parquet(paths[1]), labeled_df)


def test_empty_partitioned_snapshot_can_be_loaded(spark, tmp_path):
    save_table(make_df(spark, "i int, v string"), f"{tmp_path}/t", "v")
    assert load_table(
        spark, f"{tmp_path}/t", Table("t", {"i": "int", "v": "string"})
    ).isEmpty()


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(path).path.startswith(urlparse(checkpoint_dir).path) for path in paths
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_temporary_table_files_are_deleted_on_context_exit(spark):
    with held(spark.range(3), spark) as df:
        paths = [Path(urlparse(path).path) for path in df.inputFiles()]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
