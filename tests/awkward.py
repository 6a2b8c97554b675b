"""A small set of feeds covering every edge case that the jobs must handle.

All names, figures and file contents are synthetic test data, and many are deliberately malformed.
"""

import datetime
import json
import math
from itertools import count
from pathlib import Path
from random import Random

from panelspark.functions.text import BYTE_ORDER_MARK
from panelspark.sources import feeds
from tests.feeds import day, write_feed

NAN, INFINITY = float("nan"), float("inf")

# Alpha-2 code, alpha-3 code, name, region, sub-region, and the population for 2019 to 2022.
COUNTRIES = [
    ("US", "USA", "Arvandia", "North", "Far North", (3e6, 3.1e6, 3200000.9, 3.3e6)),
    ("FR", "FRA", "Belquoré", "North", "Far North", (8e5, 8e5, None, 8e5)),
    ("NA", "NAM", "Arvandia", "North", "Far North", (2e4, 2e4, 2e4, 2e4)),
    (
        "us",
        "usa",
        ' el "Vor", Isles\r\nof ',
        "north",
        "Far North",
        (5e5, 0.0, 5e5, NAN),
    ),
    (
        "US ",
        "USA ",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}kel",
        "",
        "",
        (1e5, -7.5, 1e5, INFINITY),
    ),
    (
        "DE",
        "DEU",
        "\N{GRINNING FACE} Reich",
        None,
        "Far North",
        (6e9, 6e9, 1e6, 2.0**63),
    ),
    ("GB", "GBR", "L" * 256, "South", None, (4e5, 4e5, 4e5, 4e5)),
    ("IT", "ITA", "", "South", "Deep South", (9e5, 9e5, 9e5, 0.4)),
    ("B_R", "BRA", "Zed\\", "South", "Deep South", None),
    ("IN", "IND", "Silent", "South", "Deep South", (1e6, 1e6, 1e6, 1e6)),
]
UNKNOWN_CODES = ["ZZ", "ZY", "", None]
SUBDIVISIONS = [
    "US_A",
    "US_B",
    "US_A_1",
    "US_A_2",
    "US_A_2_x",
    "FR_A",
    "FR_B_1",
    "QQ_A",
    "_",
    "US_",
    "_A",
    "US__A",
]


def write_feeds(folder: Path, seed: int = 1) -> None:
    """Write all eight feeds, two files each, with rows shuffled and some duplicated."""
    rng = Random(seed)
    cases = _cases(rng)
    feeds_to_duplicate = [
        (feeds.CASES, cases),
        (feeds.VACCINATIONS, _vaccinations(rng)),
        (feeds.POLICY_LEVELS, _generate_policy(rng)),
        (feeds.INDICATORS, _generate_indicators(rng)),
        (feeds.CASE_UPDATES, _generate_updates(rng, cases)),
    ]
    unique_feeds = [
        (feeds.LOCATIONS, _generate_locations(rng)),
        (feeds.POPULATION, _population()),
        (feeds.DOWNLOADS, _generate_downloads()),
    ]
    feeds_with_duplicates = [
        (feed, rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 50)
        for feed, rows in feeds_to_duplicate
    ]
    for feed, rows in feeds_with_duplicates + unique_feeds:
        rng.shuffle(rows)
        write_feed(folder, feed, rows[::2])
        write_feed(folder, feed, rows[1::2])


def _generate_dates(rng: Random) -> list[datetime.date]:
    """Generate a long date range with gaps, plus short ranges that cross the calendar and campaign boundaries."""
    date_ranges = [
        ("2020-11-10", rng.randint(100, 200)),
        ("2018-12-28", 8),
        ("2021-12-20", 24),
        ("2022-09-12", 9),
    ]
    date_ranges.append(("2023-12-24", 14))
    dates = [
        day(number, start)
        for start, length in date_ranges
        for number in range(rng.randint(1, 4), length)
    ]
    missing_rate = rng.choice([0, 0.02, 0.1])
    return sorted(date for date in dates if rng.random() >= missing_rate)


def _generate_counts(
    rng: Random, length: int, scale: float
) -> list[tuple[int | None, int | None]]:
    """Generate sinusoidal daily counts and their cumulative totals, with nulls, corrections, backlogs and typos."""
    phase = rng.choice([0, 0, 0.1, 2])
    total = 0
    counts = []
    for i in range(length):
        daily = int(
            scale * max(0, 0.7 + math.sin(i / 11 + phase)) * rng.uniform(0.9, 1.1)
        )
        daily = rng.choices([daily, 0, -daily - 3, daily * 8], [95, 2, 2, 1])[0]
        total += daily
        reported_total = rng.choices(
            [total, None, total * 1_000_000, -total], [91, 6, 2, 1]
        )[0]
        counts.append((daily if rng.random() > 0.02 else None, reported_total))
    return counts


def _generate_series(
    rng: Random, dates: list[datetime.date], scales: dict[str, float]
) -> list[dict]:
    rows: list[dict] = [{} for _ in dates]
    for measure, scale in scales.items():
        for row, (daily, total) in zip(rows, _generate_counts(rng, len(dates), scale)):
            row.update({f"new_{measure}": daily, f"cumulative_{measure}": total})
    return rows


def _cases(rng: Random) -> list[dict]:
    rows = []
    for code in [country[0] for country in COUNTRIES[:-1]] + UNKNOWN_CODES:
        dates = _generate_dates(rng)
        for date, counts in zip(
            dates,
            _generate_series(
                rng, dates, {"cases": 400, "deaths": rng.choice([0, 3, 12])}
            ),
        ):
            name = rng.choice(
                [country[2] for country in COUNTRIES] + [None, "\r", "#1"]
            )
            region = rng.choices(["EAST", "east", "", None], [80, 10, 5, 5])[0]
            rows.append(
                {
                    "date_reported": date,
                    "country": name,
                    "country_code": code,
                    "who_region": region,
                    **counts,
                }
            )
    return [
        *rows,
        *_generate_regular_cases(),
        {"date_reported": day(1), "country_code": "ONE"},
    ]


def _generate_regular_cases() -> list[dict]:
    """Generate a gap-free daily series with one null, one negative correction and one count that exceeds 32 bits."""
    rows = [
        {
            "country_code": "REG",
            "date_reported": day(i),
            "new_cases": 20 + i % 30 * 9,
            "new_deaths": i % 11,
        }
        for i in range(260)
    ]
    rows[130]["new_deaths"], rows[180]["new_cases"], rows[225]["new_deaths"] = (
        None,
        -5,
        2**40,
    )
    return rows


def _vaccinations(rng: Random) -> list[dict]:
    rows = []
    for key in (
        [country[0] for country in COUNTRIES[:-3]] + UNKNOWN_CODES + SUBDIVISIONS
    ):
        dates = [
            date
            for date in _generate_dates(rng)
            if date.year < 2023 or "_" in (key or "_")
        ]
        measures = [
            measure
            for measure in feeds.VACCINATION_MEASURES
            if key == "US" or rng.random() < 0.85
        ]
        measures += [
            f"doses_product_{product}"
            for product in feeds.VACCINE_PRODUCTS
            if rng.random() < 0.4
        ]
        scales = {measure: rng.choice([0, 150, 9000, 9000]) for measure in measures}
        for date, counts in zip(dates, _generate_series(rng, dates, scales)):
            reporting_country = rng.choices(
                [(key or "").split("_")[0], "US", None], [90, 5, 5]
            )[0]
            rows.append(
                {
                    "date": date,
                    "location_key": key,
                    "reporting_country": reporting_country,
                    **counts,
                }
            )
    early_row = {
        "date": day(1, "2020-11-25"),
        "location_key": "IT",
        "cumulative_vaccine_doses_administered": 5,
    }
    return rows + [
        early_row,
        {**early_row, "date": day(1, "2023-03-01"), "location_key": "IT_A"},
    ]


def _generate_policy(rng: Random) -> list[dict]:
    rows = []
    invalid_dates = [
        "2021-03-04",
        "20210232",
        "2021034",
        "202103045",
        " 20210304",
        "20210304\n",
        "00000101",
        "",
    ]
    for code in [country[1] for country in COUNTRIES[1:]] + ["USA", "ZZZ", ""]:
        levels = dict.fromkeys(feeds.POLICY_INDEXES, 0.0)
        for date in [f"{date:%Y%m%d}" for date in _generate_dates(rng)] + invalid_dates:
            if code != "GBR" and rng.random() < 0.15:
                choices = [
                    0.0,
                    11.11,
                    21.11,
                    21.1,
                    31.1,
                    64.81,
                    100.0,
                    None,
                    NAN,
                    -INFINITY,
                ]
                levels = {
                    **levels,
                    **{
                        index: rng.choice(choices)
                        for index in levels
                        if rng.random() < 0.6
                    },
                }
            rows.append(
                {
                    "countryname": f" {code}",
                    "countrycode": code,
                    "jurisdiction": None,
                    "date": date,
                    **levels,
                }
            )
    return rows


def _generate_locations(rng: Random) -> list[dict]:
    numeric_codes = [
        "007",
        "",
        None,
        "1234567890",
        "123456789",
        " 7",
        "7\n",
        "-7",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
    ]
    return [
        {
            **dict(
                zip(["alpha_2", "alpha_3", "name", "region", "sub_region"], country)
            ),
            **{
                name: rng.choice(numeric_codes)
                for name in feeds.LOCATIONS.columns
                if name.endswith("_code")
            },
            **{
                name: rng.choice(["", None, " x"])
                for name in ("iso_3166_2", "intermediate_region")
            },
        }
        for country in COUNTRIES
    ]


def _population() -> list[dict]:
    economies = [(country[1], country[5]) for country in COUNTRIES if country[5]] + [
        ("WLD", (-(2.0**63),) * 4)
    ]
    year_cols = [f"yr{year}" for year in feeds.INDICATOR_YEARS]
    return [
        {"economy": code, "country": code.title(), **dict(zip(year_cols, populations))}
        for code, populations in economies
    ]


def _generate_indicators(rng: Random) -> list[dict]:
    return [
        {
            "indicator": indicator,
            "economy": economy,
            "country": rng.choice([None, "b", "B", "Å"]),
            "year": year,
            "value": rng.choice([-3.25, 0.0, 1e-7, 7.5, None, NAN, INFINITY]),
        }
        for indicator in (feeds.GDP_GROWTH, feeds.GDP_GROWTH.lower())
        for economy in [country[1] for country in COUNTRIES] + ["WLD"]
        for year in range(2018, 2024)
        if rng.random() < 0.7
    ]


def _generate_updates(rng: Random, cases: list[dict]) -> list[dict]:
    keys = [
        (row["country_code"], row["date_reported"])
        for row in cases
        if row["country_code"] in ("US", "NA", "ZZ")
    ]
    keys = rng.sample(keys, 60) + [
        ("ONE", day(1)),
        ("NEW", day(2)),
        ("IN", day(3)),
        ("US", day(1, "2021-08-01")),
    ]
    timestamps = [
        "2020-01-01 12:00",
        "2021-09-26 02:30",
        "2023-11-30 23:59:59.999999",
        "2023-12-01",
        "2024-02-01 13:00",
    ]
    return [
        {
            **rng.choice(cases),
            **dict(zip(["country_code", "date_reported"], rng.choice(keys))),
            "update_id": update_id,
            "published_at": datetime.datetime.fromisoformat(rng.choice(timestamps)),
            "withdrawn": rng.random() < 0.25,
        }
        for update_id in rng.sample(range(-100, 1000), 300)
    ]


def _generate_downloads() -> list[dict]:
    case_header = "Date_reported,Country,Country_code,WHO_region,New_cases,Cumulative_cases,New_deaths,Cumulative_deaths"
    case_lines = [
        '2021-01-01,"Vor, ""the"" Isles",NA,,12.0,-3,"",007',
        "2021-01-02, padded ,NA,EAST,999999999999999999,,,",
        "2021-01-02, padded ,NA,EAST,999999999999999999,,,",
        *(
            f"2021-01-03,Vor,NA,EAST,{bad},1,1,1"
            for bad in ["n/a", "12.5", "12.00", "+1", " 1", "1e3", "9" * 19, "-"]
        ),
        *(
            f"{bad},Vor,NA,EAST,1,1,1,1"
            for bad in ["2021-02-29", "2021-1-3", "", "2021-01-03 ", "20210103"]
        ),
        *(
            f"2021-01-04,{bad},NA,EAST,1,1,1,1"
            for bad in ['"open', 'in"side', '"a"b', ' "a"', "a,b"]
        ),
        "2021-01-05,short",
        " ",
    ]
    dose_header = ",".join(feeds.VACCINATIONS.schema.names[:10])
    dose_lines = [
        f"2021-03-01,{key},1,2.0,,-4,5,6,7,unchecked"
        for key in ["NA", "US_A", "", '"U,S"']
    ]
    dose_lines += ["2021-03-01,US,1,2,3,4,5,6,x,8", "2021-03-01,US,1,2,3,4,5,6,7"]
    policy_header = "Notes," + ",".join(reversed(feeds.POLICY.schema.names)).upper()
    policy_lines = [
        f'"a, b",{index},1,2.5,,any date,NAT,,Vor'
        for index in ["-0.25", "", "1.", ".5", "NaN", "1e2"]
    ]
    record = {
        "name": 'V\N{GRINNING FACE}"r',
        "alpha-2": "NA",
        "country-code": "007",
        "region": "",
        "sub-region": None,
    }
    json_array = json.dumps(
        [record, record, {"Name": "wrong case", "extra": 1}], indent=1
    )
    invalid_json_bodies = [
        json_array[:-9],
        f"{json_array} x",
        json.dumps(record),
        "[{}, 1]",
        "[{}, null]",
        "[{'name': ''}]",
    ]
    bodies = {
        "cases_deaths": [
            "\n".join([case_header, *case_lines]),
            BYTE_ORDER_MARK + "\r\n\r\n".join(["", case_header, *case_lines, ""]),
            'extra,"CUMULATIVE_DEATHS",'
            + case_header.rsplit(",", 1)[0]
            + "\nx,4,2021-01-01,Vor,VO,EAST,1,2,3\n",
            *(
                f"{header}\n{case_lines[0]}"
                for header in [
                    f"{case_header},country",
                    case_header[1:],
                    f'"{case_header}',
                    f" {case_header}",
                ]
            ),
            case_header,
        ],
        "vaccinations": [
            "\n".join([dose_header.title(), *dose_lines]),
            f"extra,{dose_header}\nx,{dose_lines[0]}",
            "date",
        ],
        "government_measures": [
            "\r\n".join([policy_header, *policy_lines]),
            f"{policy_header},date\n{policy_lines[0]},x",
        ],
        "location": [json_array, "[]", *invalid_json_bodies],
        "other": [f"{case_header}\n{case_lines[0]}"],
    }
    ids = count()
    fetched_at = datetime.datetime(2021, 9, 26, 2, 30)
    return [
        {
            "download_id": next(ids),
            "feed": feed,
            "fetched_at": fetched_at,
            "http_status": status,
            "body": body,
        }
        for feed, texts in bodies.items()
        for status, body in [
            *((200, text) for text in [*texts, "", "\n", None]),
            (500, texts[0]),
            (None, texts[0]),
        ]
    ]
