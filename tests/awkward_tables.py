"""Small test tables with edge cases and skewed keys. All data is synthetic."""

import csv
import io
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallygrove.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
TREE_EMOJI = "\N{DECIDUOUS TREE}"
LIGATURE = "\N{LATIN SMALL LIGATURE FI}"
BIG_ID = 2**53 + 1
RATINGS_HEADER = "userId,movieId,rating,timestamp"

MOVIE_IDS = [-3, 0, *range(1, 36), BIG_ID]
GENRES = [
    "Drama",
    "Drama|Comedy",
    "Horror|Horror",
    "drama| Comedy",
    "Épopée|",
    "",
    None,
]
TITLES = [
    'Say "Hi", Bob (1994)',
    " Padded (2016) ",
    "Back\\slash\\ (2020)",
    "Abo (1900) II (1983)",
    "Abo (2018-)",
    f"{TREE_EMOJI} (2015)",
    "Twice (1999)\n",
    "Two\r\nlines",
    "#1",
    '""',
    "",
    None,
]
EDGE_CASE_NUMBERS = ";0;-1;12,5;12 m;NaN;inf;1299d;+12;0012;1.2e1;1e999".split(";")
EDGE_CASE_COMMUNES = ";BOIS;Valmorne 7;12ème;99016;116E;21E 5;21 E 5;3\xa0e;0".split(
    ";"
)
EDGE_CASE_POSITIONS = [
    "",
    "inconnu",
    "46,3, 3,4",
    "0, 0",
    "91, 3",
    "46.3 ,3.4",
    "1e1,.5",
    "46.3, 3.4, 1",
]
EDGE_CASE_DATES = [
    "",
    "2023-02-30",
    "2023-1-5",
    "0000-01-01",
    "2024-02-29",
    "1500-03-01",
]
EDGE_CASE_CLOCKS = [
    *(
        None,
        "",
        ":",
        "::",
        "7",
        "2:30",
        "1:2:3:4",
        "1:2:3:x",
        "1:2:3:",
        "8.0:0:0",
        "1 2:0:0",
    ),
    *(
        "+7: 05 :009",
        "-0:-0:-0",
        "-1:0:0",
        "24:0:0",
        "0:60:0",
        "0:0:60",
        "131:05:09",
        "1:2:3\n",
    ),
    *(
        f"{IDEOGRAPHIC_SPACE}1\x1c:2:3",
        "1\N{FULLWIDTH COLON}2:3",
        "\N{ARABIC-INDIC DIGIT THREE}:0:0",
    ),
    *(
        "0" * 300 + "1:0:0",
        "9" * 300 + ":0:0",
        "1:2:3:" + "9" * 300,
        f"0:0:{2**63 - 1}",
    ),
    *(
        f"0:1:{2**63 - 1}",
        f"0:0:{-(2**63)}",
        f"{2**63 // 3600}:60:-99999",
        "277778:0:0",
    ),
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    ratings = sorted(_generate_ratings(rng), key=lambda row: row[-1])
    movies = [
        (movie_id, TITLES[i % len(TITLES)], GENRES[i % len(GENRES)])
        for i, movie_id in enumerate([*MOVIE_IDS[:-4], BIG_ID, 900, 901])
    ]
    return write_tables(
        data_dir,
        ratings=ratings,
        movies=movies,
        rating_csv_lines=_split_into_files(
            rng, _generate_rating_lines(ratings), RATINGS_HEADER
        ),
        movie_csv_lines=_split_into_files(
            rng, _generate_movie_lines(movies), "movieId,title,genres"
        ),
        tree_lines=_split_into_files(
            rng, list(_generate_tree_lines(rng)), "position;;;;;;;;;;;genre;espece"
        ),
        text_lines=_split_into_files(
            rng, [_random_text(rng, " ") for _ in range(300)], ""
        ),
        documents=[
            (
                doc_id,
                _random_text(rng, " \r\n") or None,
                rng.choice(["en", "en", "EN", "", None]),
            )
            for doc_id in range(200)
        ],
        clock_entries=list(_generate_clock_entries(rng)),
    )


def make_tree_line(**fields: object) -> str:
    """Build an inventory line from the given fields, leaving the others empty."""
    layout = (
        "gps tree_no - commune - - address circumference height - - genus species day"
    )
    return ";".join(str(fields.get(name, "")) for name in layout.split())


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2023, 6, 1) + timedelta(
        days=rng.randrange(570), hours=rng.randrange(24)
    )


def _generate_ratings(rng: Random) -> Iterator[tuple]:
    def make_row(user_id, movie_id, rating, rated_at):
        fields = (user_id, movie_id, rating, rated_at)
        values = [None if rng.random() < 0.015 else value for value in fields]
        return *values, rated_at.date() + timedelta(
            days=rng.choice([0, 0, 0, 0, 1, 7, 8, 200])
        )

    movie_factors = {movie_id: rng.gauss(0, 1) for movie_id in MOVIE_IDS}
    for user_id in [*range(-2, 110), BIG_ID]:
        user_mean, user_factor, rated_at = (
            rng.gauss(3.2, 0.4),
            rng.gauss(0, 1),
            _random_timestamp(rng),
        )
        for movie_id in rng.sample(MOVIE_IDS, rng.choice([1, 3, 24, 30, 36])):
            rating = min(
                max(
                    int(
                        2
                        * rng.gauss(
                            user_mean + user_factor * movie_factors[movie_id], 0.4
                        )
                    )
                    / 2,
                    0.5,
                ),
                5,
            )
            rating = rng.choice([-1, 0, 3.25, 10]) if rng.random() < 0.01 else rating
            rated_at += timedelta(seconds=rng.choice([0, 60, 1799, 1800, 1801, 86_400]))
            for _ in range(rng.choice([1] * 12 + [2])):
                yield make_row(user_id, movie_id, rating, rated_at)
    for _ in range(700):
        movie_id, rating = rng.choice([(1, 4.5), (1, 5.0), (2, 1.0), (3, 2.0)])
        yield make_row(1, movie_id, rating, _random_timestamp(rng))
        # This timestamp falls in a DST gap in the test session's time zone.
        yield make_row(1, 1, 4.0, datetime(2024, 9, 8, 0, 20))
    yield make_row(500, 700, None, _random_timestamp(rng))
    yield make_row(None, 701, 2.0, _random_timestamp(rng))


def _to_csv_line(row: tuple, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(row)
    return buffer.getvalue().replace("\r", "").replace("\n", "")


def _generate_rating_lines(ratings: list[tuple]) -> list[str]:
    lines = [
        _to_csv_line((*row[:3], 1_600_000_000), i % 2) for i, row in enumerate(ratings)
    ]
    return lines + [
        *(
            "",
            "1,2,3",
            "1,2,3,4,",
            '1,"2,3,4',
            '1,2"",3,4',
            ' "1",2,3,4',
            ",,,",
            " 1 , +2 ,.5, ",
        ),
        *(
            "guest,1,2,3",
            "7.0,1,2,3",
            "1,1,NaN,3",
            "1,1,1e999,3",
            f"{2**63},1,2,3",
            "1\t,1,2,3",
        ),
        *('"1,5",1,2,3', RATINGS_HEADER, f"1,1,2,{2**31}", "1,2,3,4\x85"),
    ]


def _generate_movie_lines(movies: list[tuple]) -> list[str]:
    return [_to_csv_line(movie) for movie in movies] + [
        *("", "1,Again,Drama", '" 02 ","",""'),
        *("x,Bad id,Drama", ",No id,Drama", "50,One, two,Drama"),
        *(
            '51,"Open,Drama',
            "52,Short",
            '53,"' + 'long "", ' * 5_000 + '",Drama',
            "1,Again,Drama",
        ),
    ]


def _generate_tree_lines(rng: Random) -> Iterator[str]:
    def maybe_corrupt(clean_value: object, edge_cases: list[str]) -> object:
        value = rng.choice(edge_cases) if rng.random() < 0.1 else clean_value
        return f"\xa0 {value}\t{IDEOGRAPHIC_SPACE}" if rng.random() < 0.05 else value

    # One dense cluster, a sparser one, and clusters at the antimeridian and the North Pole.
    clusters = [(46.3, 3.4, 1e-4, 1)] * 3 + [(46.3004, 3.4, 2e-4, 2)]
    clusters += [(0, 180, 1e-4, 3), (90, 0, 1e-4, 4)]
    names = ["Abus alba"] * 30 + [
        "abus Alba",
        "Abus albaa",
        "Abus alb",
        "Abus olba",
        "Abus abla",
    ]
    names += ["Zelus sp. x"] * 8 + ["zelus sp. x", "Érus a"]
    names += [f"Abus {TREE_EMOJI}", f"Abus {LIGATURE}", "Abus "]
    for _ in range(900):
        lat, lon, stddev, district = rng.choice(clusters)
        lat = rng.gauss(lat, stddev)
        lon = (rng.gauss(lon, stddev) + 180) % 360 - 180
        genus, species = rng.choice(names).split(" ", 1)
        circumference = rng.choice([300, 300.0, *rng.sample(range(1, 300), 4)])
        height = (
            circumference**0.7 / 2 * rng.lognormvariate(0, rng.choice([0.1] * 9 + [1]))
        )
        line = make_tree_line(
            gps=maybe_corrupt(f"{lat:.7f}, {lon:.7f}", EDGE_CASE_POSITIONS),
            tree_no=maybe_corrupt(
                rng.choice([1, *rng.sample(range(900), 3)]), ["", "01"]
            ),
            commune=maybe_corrupt(f"VALMORNE {district}E ARRDT", EDGE_CASE_COMMUNES),
            address=maybe_corrupt("RUE A", ["", '"QUAI, B"', "100% \\"]),
            circumference=maybe_corrupt(circumference, EDGE_CASE_NUMBERS),
            height=maybe_corrupt(f"{height:.1f}", EDGE_CASE_NUMBERS),
            genus=maybe_corrupt(genus, [""]),
            species=species,
            day=maybe_corrupt(_random_timestamp(rng).date(), EDGE_CASE_DATES),
        )
        truncate_at = rng.randrange(14) if rng.random() < 0.05 else None
        yield from [";".join(f"{line};;remark".split(";")[:truncate_at])] * rng.choice(
            [1] * 20 + [3]
        )


def _random_text(rng: Random, separators: str) -> str:
    words = ["la"] * 9 + [
        "La",
        "la,",
        "",
        "",
        "a\tb",
        "a\xa0b",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    words += ["z", TREE_EMOJI, LIGATURE, "'\"", "w" * 1_200]
    words += [f"w{rng.randrange(300)}" for _ in range(6)]
    sampled_words = rng.choices(words, k=rng.choice([0, 1, 2, 12, 40]))
    return "".join(word + rng.choice(separators) for word in sampled_words)[:-1]


def _split_into_files(rng: Random, lines: list[str], header: str) -> list[tuple]:
    """Randomly assign lines to interleaved files, and include header-only and malformed-header files."""
    rng.shuffle(lines)
    header_rows = [
        ("a", header),
        ("b", header),
        ("only header", header),
        ("blank", ""),
        ("odd", '"a,1'),
    ]
    data_rows = [(rng.choice(["a", "a", "a", "b", "odd"]), line) for line in lines]
    return [(2**33 + 3 * i, *row) for i, row in enumerate(header_rows + data_rows)]


def _generate_clock_entries(rng: Random) -> Iterator[tuple]:
    for i in range(500):
        valid_clock = ":".join(str(rng.randrange(limit)) for limit in (24, 60, 60))
        clock = (
            EDGE_CASE_CLOCKS[i // 5 % len(EDGE_CASE_CLOCKS)]
            if i % 5 == 0
            else valid_clock
        )
        sent_at = rng.choice(
            [None, datetime(2024, 9, 8, 0, 30), _random_timestamp(rng)]
        )
        row = (BIG_ID + i, rng.choice([1, 1, 2, BIG_ID, None, i]), sent_at, clock)
        yield from [row] * (200 if i == 3 else rng.choice([1, 1, 1, 2]))
