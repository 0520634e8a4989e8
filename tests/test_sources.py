"""Test reading and writing files and stored tables."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import assert_true, col, desc, lit

from tallygrove.sources import readers, workspace, writers
from tallygrove.sources.ingest import LineStore
from tallygrove.sources.stored import StoredTable, compute_batch_names
from tallygrove.streaming.job import sum_by_keys
from tests.awkward_tables import TITLES
from tests.helpers import assert_rows_equal, settings


def inject_failure(df):
    """Return a DataFrame that fails during execution on the row with id 2."""
    return df.filter(assert_true(col("id") != 2, "made-up failure").isNull())


def test_lines_are_numbered_in_reading_order_across_files_and_splits(spark, tmp_path):
    files = {
        "a.txt": ["first", "", "x\ty"],
        "b c.txt": [f"line {n}" for n in range(300)],
        "d": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered = readers.read_numbered_lines(spark, str(tmp_path))
        assert_rows_equal(
            numbered.select("line_id", "line"), enumerate(sum(files.values(), []), 1)
        )
        expected_per_file = [
            row for lines in files.values() for row in enumerate(lines, 1)
        ]
        assert_rows_equal(numbered.select("line_no", "line"), expected_per_file)
        first_lines = readers.read_first_lines(spark, str(tmp_path)).select("line")
        assert_rows_equal(first_lines, [("first",), ("line 0",)])


def test_each_landed_file_is_ingested_once(spark, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    ingested_counts = []
    for name, content in (
        ("a b+[1]%.csv", "\ufeffx;;\n\n"),
        ("é.csv", '"y;z"'),
        ("empty", ""),
    ):
        (landing_dir / name).write_text(content, "utf-8")
        store = LineStore(spark, str(tmp_path / "lines"))
        ingested_counts.append(store.ingest("trees", str(landing_dir), ";"))
    assert ingested_counts == [1, 1, 0] and len(store.lines.batches()) == 2
    expected = [("a b+[1]%.csv", 1, ["x", "", ""]), ("a b+[1]%.csv", 2, [""])]
    stored = store.lines.read().select("file_name", "line_no", "fields")
    assert_rows_equal(stored, [*expected, ("é.csv", 1, ['"y', 'z"'])])


def test_read_delimited_preserves_field_count_and_quotes(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('name;size\n"a;b";1;;\n\nc\n')
    df = readers.read_delimited(spark, str(tmp_path), header=True).select("fields")
    assert_rows_equal(df, [(['"a', 'b"', "1", "", ""],), ([""],), (["c"],)])


def test_read_csv_with_inferred_or_explicit_schema(spark, tmp_path):
    (tmp_path / "movies.csv").write_text('id,title,stars\n10,"Say ""Hi"", Bob\\",2.5\n')
    inferred = readers.read_csv(spark, str(tmp_path))
    assert inferred.dtypes == [("id", "int"), ("title", "string"), ("stars", "double")]
    assert_rows_equal(inferred, [(10, 'Say "Hi", Bob\\', 2.5)])
    explicit = readers.read_csv(
        spark, str(tmp_path), "id string, title string, stars string"
    )
    assert explicit.first().stars == "2.5"
    (tmp_path / "more.csv").write_text("stars,title,id\n3,Swapped,20\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        readers.read_csv(spark, str(tmp_path), explicit.schema).collect()


def test_write_lines_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        writers.write_lines(spark.range(1), lit("line"), str(tmp_path))


def test_report_is_written_to_single_sorted_file_and_printed(spark, tmp_path, capsys):
    report = writers.materialize_sorted_report(spark.range(0, 50, 1, 5), [desc("id")])
    writers.write_report(report, col("id").cast("string"), str(tmp_path / "report"))
    (part_file,) = (tmp_path / "report").glob("part-*")
    assert (
        part_file.read_text()
        == capsys.readouterr().out
        == "".join(f"{49 - n}\n" for n in range(50))
    )


def test_csv_file_is_overwritten_only_on_success(spark, tmp_path):
    target = tmp_path / "reports" / "ids.csv"
    for num_rows, content in ((3, "id\n0\n1\n2\n"), (0, "id\n"), (1, "id\n0\n")):
        writers.write_csv_file(spark.range(num_rows), str(target))
        assert target.read_text() == content
    with pytest.raises(Exception, match="made-up failure"):
        writers.write_csv_file(inject_failure(spark.range(5)), str(target))
    assert target.read_text() == "id\n0\n"
    assert list(target.parent.glob("[!.]*")) == [target]


def test_preview_does_not_truncate_values(spark, capsys):
    writers.preview(spark.range(1).select(lit("long " * 50).alias("text")))
    assert "long " * 50 in capsys.readouterr().out


def test_csv_export_overwrites_previous_and_round_trips_across_readers(spark, tmp_path):
    titles = [*TITLES, "\\", '\\"', '"', " ", "a\rb", "null", "\\N", "x" * 100_000]
    rows = list(enumerate(titles))
    schema = "id int, title string"
    path = str(tmp_path)
    writers.export_csv(spark.createDataFrame([(-1, "earlier")], schema), path)
    assert_rows_equal(
        writers.export_csv(spark.createDataFrame(rows, schema).coalesce(1), path), rows
    )
    with pytest.raises(Exception, match="made-up failure"):
        writers.export_csv(inject_failure(spark.range(5)), path)
    assert spark.read.csv(
        f"{path}/*", header=True, multiLine=True, escape='"'
    ).count() == len(rows)
    (part_file,) = tmp_path.glob("*/part-*")
    assert part_file.parent.name == "current"
    with part_file.open(newline="", encoding="utf-8") as file:
        assert [row["title"] for row in csv.DictReader(file)] == [
            title or "" for title in titles
        ]


def test_stored_table_append_is_atomic_and_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "ids"), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(1), "2024-a")
    with pytest.raises(Exception, match="made-up failure"):
        table.append(inject_failure(spark.range(1, 4)), "2024-b")
    assert_rows_equal(table.read(), [(0,)])
    assert table.batches() == ["2024-a"]
    for _ in range(2):
        table.append(spark.range(1, 4), "2024-b")
    assert_rows_equal(table.read(), spark.range(4))
    assert_rows_equal(table.read(before="2024-b"), [(0,)])


def test_merge_rewrites_only_affected_buckets_and_supersedes_stale_rows(
    spark, tmp_path
):
    table = StoredTable(
        spark, str(tmp_path), "id bigint, n bigint", "id", sum_by_keys("id")
    )
    for batch, num_rows in enumerate([100, 1, 0, 1, 1]):
        table.merge(spark.range(num_rows).withColumn("n", lit(1)), batch)
    expected = [(0, 4), *((key, 1) for key in range(1, 100))]
    assert_rows_equal(spark.read.parquet(*table.live_folders()), expected)
    batch_dirs = sorted(tmp_path.iterdir())
    assert [len(list(batch_dir.glob("bucket=*"))) for batch_dir in batch_dirs] == [
        4,
        1,
        0,
        1,
        1,
    ]
    assert table.superseded() == [batch_dir.name for batch_dir in batch_dirs[1:3]]

    matched_df = table.read_keys(spark.range(1))
    assert_rows_equal(matched_df, [(0, 4)])
    assert len(matched_df.inputFiles()) == 1


def test_cleanup_removes_only_versions_from_current_run(spark, tmp_path):
    StoredTable(spark, str(tmp_path), "id bigint").replace(spark.range(1), "earlier")
    table = StoredTable(spark, str(tmp_path), "id bigint")
    for batch in ("old", "previous", "current"):
        table.replace(spark.range(1), batch)
    table.tidy()
    retained_batches = [
        batch_dir.name.split("-")[-1] for batch_dir in sorted(tmp_path.iterdir())
    ]
    assert retained_batches == ["earlier", "previous", "current"]


def test_batch_names_change_only_when_content_changes(spark):
    def get_batch_names(ids):
        df = spark.createDataFrame([(value,) for value in ids], "id int")
        return list(compute_batch_names(df, col("id") % 2).values())

    even, odd = get_batch_names([0, 2, 1, 1])
    assert get_batch_names([1, 2, 1, 0]) == [even, odd]
    assert set(get_batch_names([0, 2, 3, 3])) & {even, odd} == {even}


def test_scratch_path_is_under_session_checkpoint_dir(spark, tmp_path):
    workspace.get_checkpoint_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert tmp_path in Path(workspace.new_scratch_path(spark)).parents


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
