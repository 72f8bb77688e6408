"""Small input tables covering many edge cases. All data, including the corrupt files, is synthetic."""

import random
from datetime import date, datetime, timedelta

NAN = float("nan")
BOM = "\N{BYTE ORDER MARK}"

ENTRY_POINTS = [
    ("North Gate", "Upper_West_Fell", 10.0, 20.0, "Land", "UW", "ZZ-01"),
    ("North Gate 2", "Upper_West_Fell", 10.03, 20.0, "Land", "UW", None),
    ("North Date", "Upper_West_Fell", 10.06, 20.0, "Air", None, "ZZ-01"),
    ('Quay "A", Côte', "Sound", -0.5, 179.99, "Sea", "SO", "ZZ-02"),
    ("Quay\r\nB\\", "Sound", -0.5, -179.99, "sea", "SO", "ZZ-02"),
    (" Strip\t", "Tundra", 90.0, 0.0, "Air", "TU", "ZZ-03"),
    ("Strip \N{AIRPLANE DEPARTURE}", "Tundra", 89.99, 180.0, None, "TU", "ZZ-03"),
    ("Stateless", None, -16.0, -4.0, "River", None, None),
    ("Nowhere", "", NAN, 5.0, "Sea", None, None),
    ("Off the map", "Sound", 91.0, None, "Air", None, None),
    ("", "Sound", 0.0, 0.0, "Land", None, None),
    ("Never used", "Moor", 50.0, 50.0, "Land", "MO", "ZZ-04"),
]
UNREGISTERED_ENTRY_POINTS = [
    None,
    "north gate ",
    "North Gat",
    "North Rate",
    "Nort Gte",
    'Quay "A", Cote',
    "Strip x",
    "x",
    "n" * 900,
]
COUNTRIES = [
    ("Asia", "AAA", "Aland, Republic of"),
    ("Europe", "aaa ", "Aland, Republic of"),
    ("Inner Asia", "BBB", "Long Federation of the North"),
    ("Inner Asia", "BBB", "Long Federation of the North"),
    ("ASEAN", "CCC", "Long Federation of the South"),
    (None, "DDD", "Dune"),
    ("Other", "DDD", None),
    ("europe", "EEE", " , Nameless"),
    ("Europe", None, "Uncoded"),
    ("Europe", " ", "Blank"),
]
COUNTRY_CODES = [
    "AAA",
    "AAA",
    " aaa",
    "BBB",
    "bbb\t",
    "CCC",
    "DDD",
    "EEE",
    "ZZZ",
    "",
    " \n",
    None,
]
BAD_DATES = [
    None,
    "",
    " ",
    "2021-02-29",
    "2020-1-05",
    " 2020-01-05",
    "2020-01-05\n",
    "2020-01-5T",
    "0000-01-01",
    "n/a",
]
NUMERIC_STRINGS = [
    None,
    "",
    "0",
    "-3",
    "+4",
    " 12 ",
    "7.9",
    "-0.5",
    "\t8\r",
    "1.0005",
    "12.",
    ".5",
    "1e3",
    "1,204",
    "1x",
    "٣",
]
NUMERIC_STRINGS += ["000000000042", "0000000000042"]
SECTORS = [
    "p0",
    "p0",
    "p6",
    "p6.1",
    "p6.1.2",
    "p6.2.1",
    " p6.2.1",
    "p7.3.10",
    "p9",
    "e1",
    "P0",
    None,
]

SOURCE_FILES = [
    ("arrivals", None),
    ("arrivals", "\r\n\n"),
    ("arrivals", "poe,country,date,arrivals"),
    ("arrivals", "poe,date,arrivals\nNorth Gate,2020-01-01,1\n"),
    ("arrivals", '"poe,country,date,arrivals\nNorth Gate,AAA,2020-01-01,1\n'),
    (
        "arrivals",
        f'{BOM}\n Date ,"POE",country,ARRIVALS,poe,,arrivals_male\r\n'
        '2020-01-01,"Quay ""A"", Côte", aaa ,5.5,ignored,,x\r\n'
        "\r\n"
        '2020-02-01,say "hi",NA, 7 ,,,\n'
        '2020-02-02,"",  ,"","""",a\\,"3"\n'
        "2020-02-30,North Gate,AAA,1,,,1\n"
        ",North Gate,AAA,1,,,1\n"
        '2020-01-01,"open,AAA,1,,,1\n'
        '2020-01-01,"shut"x,AAA,1,,,1\n'
        '2020-01-01, "a,b",AAA,1,,,1\n'
        " \n"
        "2020-03-01,bare\rreturn,AAA,2,,,1\r",
    ),
    (
        "gdp",
        "series,date,sector,value\nabs,2020-03-31, p0 ,1.0005\nabs,2020-03-31,p0,n/a\n,2020-04-01,,-2\nabs,,p0,1\n",
    ),
    (
        "gdp",
        "Method,value,sector,date,series,state\n"
        "production,1,p0,2021-01-01,abs,Sound\nincome,2,p0,2021-01-01,abs,Sound\n,3,p0,2021-01-01,abs,Sound\n",
    ),
    (
        "countries",
        'name,ISO3,Continent,country_name\nx, aaa,Asia,"Aland, Republic of"\n,,,\nx, , ,", y"\nshort,row\n',
    ),
    ("countries", "name,iso2,continent\nAland,AA,Asia\n"),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    arrivals = [_generate_arrival_row(rng) for _ in range(1500)]
    revisions = [
        (
            revision_id,
            datetime(2024, 1, rng.randint(1, 3)),
            rng.choice(["set", "set", "delete", "SET"]),
            *row[:6],
        )
        for revision_id, row in enumerate(
            rng.choices(
                [*arrivals[:40], *(_generate_arrival_row(rng) for _ in range(10))],
                k=150,
            )
        )
    ]
    gdp_rows = [_generate_gdp_row(rng) for _ in range(1500)]
    # Every file is delivered twice under one name and once under another.
    deliveries = [
        (f"{prefix}{index}.csv", *file)
        for prefix in "aab"
        for index, file in enumerate(SOURCE_FILES)
    ]
    return {
        "visitor_arrivals": arrivals + arrivals[:60] + arrivals[:5],
        "arrival_revisions": revisions + revisions[:20],
        "gdp_quarterly": gdp_rows + gdp_rows[:30],
        "entry_points": ENTRY_POINTS,
        "source_files": [
            (100 - index, dataset, name, datetime(2024, 7, 1), content)
            for index, (name, dataset, content) in enumerate(deliveries)
        ],
        "countries": COUNTRIES,
        "tourism_sectors": [
            ("p6.1.2", "production", 'Carriage, "any" mode'),
            ("p6.2.1", "production", "Inns\nand cafés "),
            (" p6.2.1", None, ""),
            ("p7.3.10", "production", None),
        ],
        "sector_catalog": [
            (code, "production")
            for code in ("p0", "p6", "p6 ", "p6.1", "p6.1.2", "p6.2.1")
        ]
        + [("e1", "expenditure"), ("p9", None)],
        "region_map": [("AAA", "ASEAN"), ("bbb", "Europe"), ("CCC", "Europe")],
        "super_region_codes": [("AAA", "Asia"), ("CCC", "Europe")],
    }


def _generate_arrival_row(rng: random.Random) -> tuple:
    # Concentrate half of the rows within a few weeks so that daily windows are populated.
    day = date(2019, 12, 1) + timedelta(
        rng.choice([rng.randrange(1700), 1110 + rng.randrange(45)])
    )
    return (
        _maybe_inject_edge_case(
            rng, rng.choice(ENTRY_POINTS[:-1])[0], UNREGISTERED_ENTRY_POINTS
        ),
        rng.choice(COUNTRY_CODES),
        _maybe_inject_edge_case(rng, day.isoformat(), BAD_DATES),
        *(
            _maybe_inject_edge_case(
                rng, rng.choice(["1", "1", "2", "3", "400"]), NUMERIC_STRINGS
            )
            for _ in range(3)
        ),
        datetime(day.year, day.month, day.day, rng.choice([0, 23]))
        + timedelta(rng.choice([0, 1, 20, 60, 400])),
    )


def _generate_gdp_row(rng: random.Random) -> tuple:
    day = date(rng.randint(2019, 2024), rng.choice([1, 3, 4, 10]), 1)
    return (
        _maybe_inject_edge_case(rng, "abs", ["nominal", "nominal", "ABS", None]),
        _maybe_inject_edge_case(rng, day.isoformat(), BAD_DATES),
        rng.choice(SECTORS),
        _maybe_inject_edge_case(
            rng, rng.choice(["0", "0.1", "0.2", "10.300"]), NUMERIC_STRINGS
        ),
        rng.choice(["Upper_West_Fell", "Sound", "Tundra", "Moor", "", None]),
    )


def _maybe_inject_edge_case(
    rng: random.Random, default: str, edge_cases: list
) -> str | None:
    return rng.choice(edge_cases) if rng.random() < 0.2 else default
