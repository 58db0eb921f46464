"""Test batch job I/O, reporting and input validation."""

import csv
import math
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from facetwise.domain import CATALOG_COLUMNS, FIELDS
from facetwise.errors import (
    MalformedInputError,
)
from facetwise.jobs import layers, uploads
from facetwise.operators.uploads import returned_files
from facetwise.sources.readers import normalize_names, read_csv, with_row_id
from facetwise.sources.storage import (
    Workspace,
    exists,
    materialize,
    scratch_folder,
    shared_folder,
)
from facetwise.sources.writers import OutputFolder
from tests import rows
from tests.comparison import assert_same_rows
from tests.settings import spark_setting


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))


def write_csv(path: Path, columns, records) -> str:
    with path.open("w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(name.removesuffix("_pct") for name in columns)
        writer.writerows([record.get(name) for name in columns] for record in records)
    return str(path)


def test_layers_report_dropped_data_and_cleaning_is_idempotent(spark, tmp_path, output):
    cases = [
        {},
        {},
        {"carat": "4.24"},
        {"depth_pct": "99.0"},
        {"carat": "0.5"},
        {"cut": "NA"},
    ]
    catalog = rows.write(
        tmp_path,
        "stones_raw",
        [rows.make_listing(i, **case) for i, case in enumerate(cases)],
    )
    layers.build_typed_layer(spark, catalog, output.root)
    missing_counts = output.read_report(layers.TYPED_REPORT)["missing_cells"]
    assert missing_counts == dict.fromkeys(CATALOG_COLUMNS, 0) | {"carat": 1, "cut": 1}

    clean_df = layers.build_clean_layer(
        spark, output.path(layers.TYPED_LAYER), output.root, id_column="row_id"
    )
    assert output.read_report(layers.CLEAN_REPORT) == {
        "duplicate_rows": 1,
        "swapped_rows": 1,
        "kept_rows": 2,
    }
    rerun_df = layers.build_clean_layer(
        spark, output.path(layers.CLEAN_LAYER), str(tmp_path), id_column="row_id"
    )
    assert_same_rows(rerun_df, clean_df)


def test_non_multiline_csv_is_split_across_partitions_with_sequential_row_ids(
    spark, tmp_path
):
    (tmp_path / "long.csv").write_text(
        "sku,note\r\n0\r\n" + "".join(f'{i},"a, ""b"""\r\n' for i in range(1, 2000))
    )
    with spark_setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        df = read_csv(spark, str(tmp_path / "long.csv"))
        assert df.rdd.getNumPartitions() > 1
        actual = sorted(with_row_id(df).collect())
    assert actual == [(i, str(i), 'a, "b"' if i else None) for i in range(2000)]


def test_only_multiline_csv_files_are_read_unsplit(spark, tmp_path):
    # Synthetic (raw text, parsed cells) pairs. The second has an even number of quotes in its first line.
    cases = {
        "plain": ('5" ring,x', ('5" ring', "x")),
        "with breaks": ('5" ring,"two\nlines"', ('5" ring', "two\nlines")),
        "stray": ("a\rb,x", ("a\rb", "x")),
    }
    for name, (raw, _) in cases.items():
        (tmp_path / f"{name}.csv").write_text(
            "file,size,note\n" + f"{name},{raw}\n" * 1500
        )
    with spark_setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        actual = (
            read_csv(spark, str(tmp_path))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row[:3] for row in actual) == sorted(
        [(name, *parsed) for name, (_, parsed) in cases.items()] * 1500
    )
    assert [
        len({row.task for row in actual if row.file == name}) > 1 for name in cases
    ] == [True, False, False]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("record", ["1,2,3,4", "1,2,3,,5", '1,2,"open', '"a"b,2,3'])
def test_read_csv_rejects_records_that_would_lose_data(
    spark, tmp_path, record, multiline
):
    # The parametrized records are deliberately malformed. Short records and quotes inside unquoted cells are valid.
    valid_csv = 'a,b,c\r\n1,5" ring,3\r\n\r\n1\r\n'
    (tmp_path / "sound.csv").write_text(valid_csv)
    (tmp_path / "broken.csv").write_text(f"{valid_csv}{record}\r\n7,8,9\r\n")
    actual = read_csv(spark, str(tmp_path / "sound.csv"), multiline=multiline).collect()
    assert actual == [("1", '5" ring', "3"), ("1", None, None)]
    with pytest.raises(MalformedInputError, match="broken.csv"):
        read_csv(spark, str(tmp_path / "broken.csv"), multiline=multiline)


def test_csv_schema_inference_and_column_name_normalization(spark, tmp_path):
    (tmp_path / "mixed.csv").write_text(
        'Carat , PRICE,Note\n1.5,300,"two\nlines"\nheavy,400,\n'
    )
    df = normalize_names(
        read_csv(spark, str(tmp_path / "mixed.csv"), infer_types=True, multiline=True)
    )
    assert df.dtypes == [("carat", "string"), ("price", "int"), ("note", "string")]
    assert df.count() == 2


@pytest.mark.parametrize("tolerant", [False, True])
def test_accepted_uploads_are_exported_as_csv_in_input_order(
    spark, small_dir, tmp_path, output, tolerant
):
    headers = {1: "sku," + rows.HEADER, 2: "carat,cut"}
    texts = [f'"{i}, boxed",{rows.LINE}' for i in range(30)] + ["short,0.4"]
    lines = [
        {"upload_id": 1, "line_no": i, "line_text": text}
        for i, text in enumerate(texts)
    ][::-1]
    scored_df = uploads.score_uploads(
        spark,
        rows.write(
            tmp_path,
            "uploads",
            [{"upload_id": i, "header_line": header} for i, header in headers.items()],
        ),
        rows.write(
            tmp_path,
            "upload_lines",
            [*lines, {"upload_id": 2, "line_no": 0, "line_text": "1,Ideal"}],
        ),
        small_dir,
        output.root,
        tolerant=tolerant,
    )
    [output_file] = Path(output.path(uploads.RETURNED_FILES)).glob("*/*/part-*")
    header, *records = csv.reader(output_file.read_text().splitlines())
    assert header == ["sku", *FIELDS, "predicted_price"]
    assert [record[0] for record in records] == [f"{i}, boxed" for i in range(30)] + [
        "short"
    ]
    prices = [row.predicted_price for row in scored_df.orderBy("line_no").collect()]
    assert [float(record[10]) for record in records] == prices

    verdicts = output.read_table(uploads.VERDICTS)
    assert verdicts.where("upload_id = 2").first()[1:3] == (
        "missing_columns",
        list(FIELDS[2:]),
    )
    [summary] = output.read_table(uploads.SUMMARY).collect()
    assert (summary.n_lines, summary.n_small_stones, summary.min_price) == (
        31,
        1,
        float(records[-1][10]),
    )
    multipart_df = returned_files(scored_df, verdicts, lines_per_part=10)
    assert multipart_df.where(col("text").startswith("sku,")).count() == 4


def test_import_uploads_preserves_line_order(spark, tmp_path, output):
    files = {
        "long.csv": ["n", *map(str, range(3000))],
        "odd name %.csv": ["a,b", "", '"open'],
        "bare.csv": ["a"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\r\n".join(lines))
    with spark_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        headers, lines = map(
            spark.read.parquet,
            uploads.import_uploads(spark, str(tmp_path / "in"), output.root),
        )
    ordered = lines.orderBy("line_no").collect()
    assert files == {
        upload.file_name: [
            upload.header_line,
            *(row.line_text for row in ordered if row.upload_id == upload.upload_id),
        ]
        for upload in headers.collect()
    }


def test_empty_and_hidden_files_are_validated(spark, small_dir, tmp_path, output):
    valid_csv = f"{rows.HEADER}\n{rows.LINE}\n"
    (tmp_path / "in").mkdir()
    for name, text in {
        "a.csv": valid_csv,
        "empty.csv": "",
        "_b.csv": valid_csv,
        ".c.csv": "carat\n1\n",
    }.items():
        (tmp_path / "in" / name).write_text(text)
    table_paths = uploads.import_uploads(spark, str(tmp_path / "in"), output.root)
    assert (
        uploads.score_uploads(spark, *table_paths, small_dir, output.root).count() == 2
    )
    verdicts = output.read_table(uploads.VERDICTS).join(
        spark.read.parquet(table_paths[0]), "upload_id"
    )
    assert sorted(verdicts.select("file_name", "verdict").collect()) == [
        (".c.csv", "missing_columns"),
        ("_b.csv", "admitted"),
        ("a.csv", "admitted"),
        ("empty.csv", "unreadable"),
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_workspace_deletes_intermediate_files_and_retains_result(spark):
    with Workspace(spark, "trial") as workspace:
        intermediate_df = materialize(spark.range(3), "step")
        result = workspace.keep(intermediate_df)
    assert not any(exists(spark, file) for file in intermediate_df.inputFiles())
    assert result.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
