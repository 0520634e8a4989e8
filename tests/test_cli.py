"""End-to-end tests for the CLI commands, using small synthetic input files."""

import csv
from datetime import date

import pytest

from tallygrove import cli
from tallygrove.plans.ratings import csv_feeds
from tallygrove.plans.trees.register import TreeHistory, TreeRegister
from tests.awkward_tables import make_tree_line
from tests.helpers import assert_matches_statement, assert_rows_equal, stated

TREES_CSV = """\
geo;;;commune;;;adresse;circ;hauteur;;;genre;espece
48.1, 2.1;;;VALMORNE 4E ARRDT;;;QUAI A;300;20;;;Acer;rubrum
48.2, 2.2;;;VALMORNE 4E ARRDT;;;QUAI B;300.0;;;;Acer;Saccharum
48.3, 2.3;;;VALMORNE 4E ARRDT;;;QUAI C;95;12,5;;;Acer;rubrum
48.4, 2.4;;;BOIS;;;ROUTE D;700; 45 ;;;betula;nigra
48.5, 2.5;;;VALMORNE 1ER ARRDT;;;RUE E;120;45;;;Cedrus;
48.6, 2.6;;;Valmorne 12;;;RUE F;210;9;;;Cedrus;libani
48.7, 2.7;;;VALMORNE 12E ARRDT;;;RUE G;250
"""
EXPECTED_SPECIES_LINES = ["Acer: rubrum, Saccharum", "betula: nigra", "Cedrus: libani"]
EXPECTED_REPORTS = {
    "tallest-tree": ["GPS: 48.4, 2.4 | Hauteur (m): 45.0 | Adresse: ROUTE D"],
    "thickest-by-district": [
        "Arrondissement 1: 48.5, 2.5",
        "Arrondissement 4: 48.1, 2.1, 48.2, 2.2",
        "Arrondissement 12: 48.7, 2.7",
    ],
    "species-by-genus": [*EXPECTED_SPECIES_LINES, "genre: espece"],
    "species-by-genus --header": EXPECTED_SPECIES_LINES,
}
RATINGS_BY_USER = {1: (5, 1, 3), 2: (1, 3, 2), 3: (5, 3, 4), 4: (1, 3, 3, 5)}
MOVIES_CSV = 'movieId,title,genres\n10,"Say ""Hi"", Bob",Drama|Comedy\n30,Flat,Drama\n40,Solo,Action\n'


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def read_output_lines(output_dir) -> list[str]:
    return "".join(
        part.read_text("utf-8") for part in sorted(output_dir.glob("part-*"))
    ).splitlines()


def read_output_rows(path, *columns: str) -> list[tuple]:
    with path.open(newline="") as file:
        return [tuple(row[name] for name in columns) for row in csv.DictReader(file)]


@pytest.mark.parametrize("command", EXPECTED_REPORTS)
def test_tree_reports(run, tmp_path, capsys, command):
    (tmp_path / "trees.csv").write_text(TREES_CSV)
    run(*command.split(), tmp_path / "trees.csv", tmp_path / "report")
    stdout_lines = capsys.readouterr().out.splitlines()
    assert (
        read_output_lines(tmp_path / "report")
        == stdout_lines
        == EXPECTED_REPORTS[command]
    )


def test_word_count(run, tmp_path):
    input_path = tmp_path / "text.txt"
    input_path.write_text("a b a\nA  b.\n\nx\ty\n")
    run("word-count", input_path, "--output", tmp_path / "all")
    expected = ["\t2", "A\t1", "a\t2", "b\t1", "b.\t1", "x\ty\t1"]
    assert sorted(read_output_lines(tmp_path / "all")) == expected
    run("word-count", input_path, 2, "--output", tmp_path / "frequent")
    assert sorted(read_output_lines(tmp_path / "frequent")) == ["\t2", "a\t2"]
    with pytest.raises(SystemExit, match="all already exists"):
        run("word-count", input_path, "--output", tmp_path / "all")


def test_vocabulary(run, tmp_path):
    (tmp_path / "text.txt").write_text("b é a\nB  a z\n", "utf-8")
    run("vocabulary", tmp_path / "text.txt", tmp_path / "index")
    expected = ["1\t2\t1\ta", "2\t1\t1\tB", "3\t1\t1\tb", "4\t1\t1\tz", "5\t1\t1\té"]
    assert read_output_lines(tmp_path / "index") == expected


@pytest.mark.parametrize(
    "header", ["userId,movieId,rating,timestamp", "movieId,rating,userId"]
)
def test_polarizing_movies(run, tmp_path, monkeypatch, capsys, header):
    (tmp_path / "movies.csv").write_text(MOVIES_CSV)
    with (tmp_path / "ratings.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, header.split(","))
        writer.writeheader()
        for user_id, ratings in RATINGS_BY_USER.items():
            for movie_id, rating in zip((10, 20, 30, 40), ratings):
                writer.writerow(
                    {"userId": user_id, "movieId": movie_id, "rating": rating}
                )
    global_path = tmp_path / "top_global.csv"
    genre_path = tmp_path / "top5_by_genre.csv"
    monkeypatch.setenv("TALLYGROVE_DATA_DIR", str(tmp_path))

    run("polarizing", "--min-n", 4, "--output", tmp_path)
    stdout = capsys.readouterr().out
    assert stdout.count('Say "Hi", Bob') == 3
    assert (
        f"movies, written to {global_path}" in stdout
        and f"genre, written to {genre_path}" in stdout
    )
    assert read_output_rows(global_path, "movieId", "title") == [
        ("10", 'Say "Hi", Bob'),
        ("20", ""),
    ]
    scores = [float(score) for (score,) in read_output_rows(global_path, "controversy")]
    assert scores == pytest.approx([1.825742, 0.645497])
    expected = [("", "1", "20"), ("Comedy", "1", "10"), ("Drama", "1", "10")]
    assert read_output_rows(genre_path, "genre", "rk", "movieId") == expected

    run("polarizing", "--min-n", 4, "--extreme", 1, "--output", tmp_path)
    assert read_output_rows(global_path, "movieId") == [("10",)]
    assert read_output_rows(genre_path, "genre") == [("Comedy",), ("Drama",)]


def test_rankings_from_raw_files_match_reference_sql(run, sample_dir, tmp_path):
    for table in ("rating_csv_lines", "movie_csv_lines"):
        for file_name, rows in (
            stated(sample_dir, table).sort_values("line_id").groupby("file_name")
        ):
            (tmp_path / file_name).write_text("\n".join(rows.line) + "\n", "utf-8")
    run("polarizing", "--data-dir", tmp_path, "--output", tmp_path / "reports")
    expected = stated(sample_dir, "polarizing_reports_from_csv").fillna({"title": ""})
    expected = expected.sort_values(["genre", "rk"], na_position="first")
    for report, report_file in (
        ("global", "top_global.csv"),
        ("genre", "top5_by_genre.csv"),
    ):
        rows = expected[expected.report == report]
        actual = read_output_rows(tmp_path / "reports" / report_file, "title", "n")
        assert actual == list(zip(rows.title, map(str, rows.n)))


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "ratings1.csv").write_text(
        "userId,movieId,rating\n1,10,4\n7.0,10,3\n2,20,5\n"
    )
    (tmp_path / "ratings2.csv").write_text(
        'MOVIEID,"userId",note,rating,timestamp\n30,3,x,1,99\n'
    )
    (tmp_path / "movies.csv").write_text(
        "title,genres,movieId\nFirst,A,10\nAgain,B,10\n"
    )
    ratings_df = csv_feeds.read_ratings(spark, f"{tmp_path}/ratings*.csv")
    assert_rows_equal(
        ratings_df, [(1, 10, 4.0, None), (2, 20, 5.0, None), (3, 30, 1.0, 99)]
    )
    assert_rows_equal(
        csv_feeds.read_movies(spark, f"{tmp_path}/movies.csv"), [(10, "First", "A")]
    )
    with pytest.raises(Exception, match="header of .*movies.csv"):
        csv_feeds.read_ratings(spark, str(tmp_path))


def test_load_by_header_accepts_integral_float_ids_and_quarantines_invalid_rows(
    spark, run, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "rating,movieId,userId\n4, 10.00,7.0\n\n4,10,7.5\n4,10\n"
    )
    (tmp_path / "b.csv").write_text("userId,userId,movieId,rating\n1,1,2,3\n")
    run("load", "ratings-by-header", tmp_path / "*.csv", tmp_path)
    loaded_df = spark.read.parquet(str(tmp_path / "ratings")).drop("file_name")
    assert_rows_equal(loaded_df, [(2, 7, 10, 4.0)])
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("file_name")
    expected = [
        (4, "4,10,7.5", "value"),
        (5, "4,10", "format"),
        (2, "1,1,2,3", "header"),
    ]
    assert_rows_equal(rejected_df, expected)


def test_config_precedence_is_flags_then_env_then_defaults(monkeypatch):
    monkeypatch.setenv("TALLYGROVE_MIN_N", "5")
    monkeypatch.setenv("TALLYGROVE_TOP", "3")
    args = cli.build_parser().parse_args(["polarizing", "--top", "9"])
    assert (args.top, args.min_n, args.extreme) == (9, 5, 0.75)


@pytest.mark.parametrize(
    "mode, short", [("flag", None), ("partial", 29_940), ("full", None)]
)
def test_clock(spark, run, tmp_path, mode, short):
    (tmp_path / "clocks.txt").write_text("8:19:22\n8:19\n")
    run(
        "clock",
        tmp_path / "clocks.txt",
        "--mode",
        mode,
        "--output",
        tmp_path / "seconds",
    )
    seconds_df = spark.read.parquet(str(tmp_path / "seconds")).select("line", "seconds")
    assert_rows_equal(seconds_df, [("8:19:22", 29_962), ("8:19", short)])


def test_load_quarantines_lines_with_source_file_name(spark, run, tmp_path):
    (tmp_path / "movies.csv").write_text(
        MOVIES_CSV + '10,Again,\n50,"Open\n\nx,Bad id,\n'
    )
    run("load", "movies", tmp_path / "movies.csv", tmp_path)
    loaded_df = spark.read.parquet(str(tmp_path / "movies"))
    assert_rows_equal(
        loaded_df.select("line_id", "movie_id"), [(2, 10), (3, 30), (4, 40)]
    )
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rejected_df.first().file_name.endswith("/movies.csv")
    expected = [("10,Again,", "repeat"), ('50,"Open', "format"), ("x,Bad id,", "value")]
    assert_rows_equal(rejected_df.select("line", "status"), expected)


def test_late_arriving_file_does_not_overwrite_newer_record(spark, run, tmp_path):
    for file_name, height, day in (
        ("new.csv", 12, "2024-05-01"),
        ("late.csv", 9, "2021-05-01"),
    ):
        lines = [
            make_tree_line(tree_no=tree_no, height=height, day=day)
            for tree_no in ("7", "")
        ]
        (tmp_path / file_name).write_text("\n".join(lines))
        run("merge-trees", tmp_path / file_name, tmp_path / "register")
    register = TreeRegister(spark, str(tmp_path / "register"))
    assert_rows_equal(
        register.trees.read().select("tree_no", "height_m"), [("7", 12.0)]
    )
    assert register.quarantine.read().count() == 2


def test_merge_is_idempotent_and_independent_of_batching(spark, run, tmp_path):
    for file_name, height, line_offset in (("a.csv", 10, 3), ("b.csv", 20, 0)):
        lines = [
            make_tree_line(tree_no=tree_no, height=height, day="2024-05-01")
            for tree_no in ("7", "")
        ]
        (tmp_path / file_name).write_text("\n" * line_offset + "\n".join(lines))
    for output, patterns in (
        ("apart", ["b.csv", "a.csv"]),
        ("together", ["*.csv", "b.csv"]),
    ):
        for pattern in patterns:
            run("merge-trees", tmp_path / pattern, tmp_path / output)
        register = TreeRegister(spark, str(tmp_path / output))
        assert_rows_equal(register.result().select("line_id", "height_m"), [(1, 20.0)])
        assert_rows_equal(register.quarantine.read().select("line_id"), [(5,), (2,)])


def test_late_arriving_surveys_split_and_merge_versions(spark, run, tmp_path):
    history = TreeHistory(spark, str(tmp_path / "history"))

    def ingest_and_get_versions(file_name: str, heights: dict[int, int]):
        lines = [
            make_tree_line(tree_no="7", height=h, day=f"{y}-01-01")
            for y, h in heights.items()
        ]
        (tmp_path / file_name).write_text("\n".join(lines))
        run("tree-history", tmp_path / file_name, tmp_path / "history")
        return history.result().selectExpr(
            "year(valid_from)", "year(valid_to)", "n_surveys"
        )

    assert_rows_equal(
        ingest_and_get_versions("a.csv", {2021: 9, 2023: 9}), [(2021, None, 2)]
    )
    split_versions = [(2021, 2022, 1), (2022, 2023, 1), (2023, None, 1)]
    assert_rows_equal(ingest_and_get_versions("b.csv", {2022: 90}), split_versions)
    assert_rows_equal(history.as_of(date(2022, 1, 1)).select("height_m"), [(90.0,)])
    assert_rows_equal(ingest_and_get_versions("c.csv", {2022: 9}), [(2021, None, 3)])


def test_named_query(spark, run, awkward_dir, tmp_path):
    run("query", "rating_bursts", awkward_dir, "--output", tmp_path / "bursts")
    result_df = spark.read.parquet(str(tmp_path / "bursts"))
    assert_matches_statement(result_df, awkward_dir, "rating_bursts")


def test_stream_reads_each_file_once(spark, run, tmp_path, capsys):
    lines_df = spark.sql(
        "SELECT 4L AS line_id, 'a.txt' AS file_name, 'oak oak' AS line"
    )
    lines_df.write.parquet(str(tmp_path / "landing"))
    for _ in range(2):
        run("stream", "word-count", tmp_path / "landing", tmp_path / "output")
        assert "|oak|2|4|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(SystemExit, match="--movies"):
        run("stream", "rating-feed", tmp_path / "landing", tmp_path / "feed")
