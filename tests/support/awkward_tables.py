"""Small input tables of edge-case rows. All names, pages and corrupt records are synthetic test data."""

import datetime
import random
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.sources.catalog import SCHEMAS, SHOOTING_STATS, STATS

ORIGIN = "https://stats.example.com"
START = datetime.datetime(2022, 1, 2, 22, tzinfo=datetime.UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_CLUBS = [
    "Alpha United",
    "Alpha Utd",
    "Beta",
    "beta",
    "Beta ",
    "",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
]
# These two names sort differently by code point than by UTF-16 code unit.
_CLUBS += [chr(0xFF21), chr(0x1F981)]
_TIMES = [
    "15:00",
    "09:05",
    " 7:30",
    "20:00 (21:00)",
    "8",
    "25:10",
    "16:",
    "19.45",
    "TBC",
    "",
    "123:00",
    "12\n",
    "1:\n",
]
_NOTES = [
    'late, "wet" pitch',
    "back\\slash\\",
    " padded ",
    "",
    "a\nb",
    "a\r\nb",
    "a\rb",
    '"',
    "#1",
    "x" * 20_000,
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, ddl in SCHEMAS.items():
        columns = (column.split() for column in ddl.split(","))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    match_log = [_make_match(rng) for _ in range(700)] + _make_unaliased_matches(rng)
    match_log = [
        row | {"row_id": row_id, "src_index": row_id % 9}
        for row, row_id in zip(match_log, rng.sample(range(-50, 5000), 900))
    ]
    updates = [
        _make_match(rng)
        | (_get_match_key(rng.choice(match_log[:80])) if index % 2 else {})
        | {"update_id": index}
        for index in range(200)
    ]
    updates = [
        row | {"scraped_at": START + datetime.timedelta(days=rng.randrange(3))}
        for row in updates
    ]
    leagues, pages = _make_site(rng)
    return {
        "leagues": leagues,
        "site_pages": pages,
        "match_files": [
            {"file_id": i, "file_name": f"{i % 9}.csv", "csv_text": t}
            for i, t in enumerate(_make_csv_texts())
        ],
        "match_log": match_log,
        "match_updates": updates + rng.sample(updates, 30),
        "upcoming_fixtures": [
            _make_match(rng) | {"fixture_id": index} for index in range(120)
        ]
        + [
            {
                "fixture_id": 999,
                "season": 2022,
                "team": "Newcomer",
                "opponent": "Unseen",
                "date": START.date(),
            }
        ],
        "team_aliases": _make_aliases(),
        "tipster_calls": [
            _make_tipster_call(rng, index, match_log) for index in range(1500)
        ],
        **_make_staging_tables(rng),
    }


def _maybe_null(rng: random.Random, value, null_rate: float = 0.04):
    return None if rng.random() < null_rate else value


def _get_match_key(match: dict) -> dict:
    return {name: match[name] for name in ("team", "date", "opponent")}


def _make_match(rng: random.Random) -> dict:
    row = {
        "date": datetime.date(2022, 1, 1)
        + datetime.timedelta(days=rng.choice([0, 31, 31, *range(-400, 130, 30)])),
        "time": rng.choice(_TIMES),
        "comp": rng.choice(
            ["North & South", "North & South", "Série Z", "NORTH & SOUTH"]
        ),
        "round": f"Matchweek {int(rng.expovariate(0.1))}",
        "venue": rng.choice(["Home", "Away", "Home", "Away", "home", "Neutral"]),
        "result": rng.choice("WWWWDDLLw"),
        "opponent": rng.choice([*_CLUBS, "Reserves"]),
        "notes": rng.choice(_NOTES),
        "team": rng.choice(_CLUBS) if rng.random() < 0.6 else "Reserves",
    }
    edge_values = [None, nan, inf, -inf, -1.0, -0.0, 2e7]
    stats = {
        stat: rng.choice(edge_values) if rng.random() < 0.02 else rng.randrange(3) * 1.0
        for stat in STATS
    }
    row = {name: _maybe_null(rng, value) for name, value in row.items()}
    return row | stats | {"season": rng.randint(2021, 2022)}


def _make_unaliased_matches(rng: random.Random) -> list[dict]:
    """Generate both sides' match rows for a club missing from the alias table, in a league with no history."""
    sides = [("Delta Town", "Omega"), ("Omega", "Delta")]
    days = [datetime.date(2022, 3, day) for day in range(2, 10)]
    return [
        _make_match(rng)
        | {"date": day, "team": team, "opponent": opponent, "comp": "New League"}
        for day in days
        for team, opponent in sides + [("Omega", "DELTA")] * (day.day == 2)
    ]


def _make_aliases() -> list[dict]:
    pairs = [
        ("Alpha United", "Alpha Utd"),
        ("Alpha Utd", "Alpha"),
        ("Beta", "Beta"),
        ("beta", "Beta"),
    ]
    pairs += [
        ("Tail", "Ring 0"),
        *((f"Ring {step}", f"Ring {(step + 1) % 4}") for step in range(4)),
    ]
    pairs += [(f"Old {step}", f"Old {step + 1}") for step in range(19)]
    return [{"team": team, "short_name": short_name} for team, short_name in pairs]


def _make_tipster_call(rng: random.Random, call_id: int, match_log: list[dict]) -> dict:
    return {
        "call_id": call_id,
        "tipster": rng.choice(["ada", "ada", "ada", "Ada", "bo"]),
        "row_id": rng.choice(
            [rng.choice(match_log)["row_id"]] * 18 + [match_log[0]["row_id"], 99_999]
        ),
        "issued_at": START
        + datetime.timedelta(weeks=rng.randint(-2, 3), hours=rng.randrange(4)),
        "pick": rng.choice([0, 0, 0, 1, 1, 1, 2, None]),
        "confidence": rng.choice(
            [rng.random(), rng.randint(0, 20) * 5 / 100, 0.15, None, nan, 1.5, -0.1]
        ),
    }


def _make_staging_tables(rng: random.Random) -> dict[str, list[dict]]:
    dates = [
        "2022-01-08",
        "2022-01-15",
        "2022-02-30",
        "2022-1-8",
        "Date",
        " 2022-01-08",
        None,
    ]
    numbers = [
        "1",
        "2.5",
        "-3",
        "1,234",
        "12,34",
        "1 (4)",
        "1e3",
        " 2",
        "—",
        "NaN",
        None,
    ]
    fixtures, shooting = [], []
    for batch in range(12):
        for position in range(10):
            row_key = {"batch_id": batch, "row_pos": position}
            if batch != 1:
                cells = {
                    name: rng.choice(numbers) for name in ("gf", "ga", "attendance")
                }
                cells["date"] = None if batch == 2 else rng.choice(dates)
                fixtures.append(
                    _make_match(rng)
                    | row_key
                    | cells
                    | {"league_id": 99 if batch == 5 else batch % 3}
                )
            if batch != 3:
                cells = {name: rng.choice(numbers) for name in SHOOTING_STATS}
                shooting.append(
                    row_key
                    | cells
                    | {"date": None if batch == 4 else rng.choice(dates)}
                )
    return {
        "fixture_rows": fixtures + fixtures[-15:],
        "shooting_rows": shooting + shooting[-25:],
    }


def _make_csv_texts() -> list[str | None]:
    return [
        None,
        "",
        "\n\n",
        "\N{BYTE ORDER MARK}",
        ",date,gf,team\n",
        ",date,gf,team\n0,2022-01-08,2.0,Alpha\n1,2022-02-30,1,Alpha\n2,,,\n,date,gf,team\n3,2022-01-09\n4,,1,a,b",
        "\N{BYTE ORDER MARK}\r\n,TEAM,Notes,Season,poss\r\n\r\n"
        '7," Beta ","a, ""b""\r\nc\n\nd\\",2022,55\r\n8,"",,2022.0,x\r\n',
        'team,"date",dist,sh\n5,"2021-12-31",-1.50,3\nx,,,\n6,,1e3,\n7,, 1,\n8,,"1,234",\n9,,NaN,\n10,,.5,\n \n""\n',
        ',season,season,time,notes\n1,2021,x,16:30,say "hi" there\n2,99999999999,,,\n-3,-5,,TBC,"a"b\n',
        ",date,gf,team\n0,2022-01-08,2.0,Alpha\n0,2022-01-08,2.0,Alpha\n",
        ",gf,ga,sh,\n0,1,,2,3\n1,-2,,2.,3\n",
    ]


def _make_site(rng: random.Random) -> tuple[list[dict], list[dict]]:
    faults = [
        "",
        "",
        "",
        "no page",
        "no table",
        "no link",
        "no log",
        "no log table",
        "no comp",
        "no fk",
        "no dates",
    ]
    html_by_path = {
        "/": '<a href="/comps/0/0">First</a><a href="//elsewhere">',
        "/island": '<a href="/">',
        "/empty": "",
    }
    season_chains = {
        0: (11, "/comps/0/4"),
        1: (2, "/comps/1/lost"),
        2: (1, "/comps/2/0"),
    }
    for league, (length, last_link) in season_chains.items():
        for season_offset in range(length):
            previous_href = (
                f"/comps/{league}/{season_offset + 1}"
                if season_offset + 1 < length
                else last_link
            )
            hrefs = []
            for club, fault in enumerate(faults if season_offset < 2 else []):
                hrefs.append(
                    f"/squads/{league}-{season_offset}/Club-{club}-Stats-B-Stats"
                )
                html_by_path |= _make_club_pages(rng, hrefs[-1], fault)
            html_by_path[f"/comps/{league}/{season_offset}"] = _render_standings_page(
                previous_href, hrefs + hrefs[:1]
            )

    fetches = []
    for path, html in html_by_path.items():
        history = [
            (0, 200, "<a href=/stale>"),
            (1, 200, "<a href=/tied>"),
            (1, 200, html),
        ][rng.randrange(3) :]
        stale_or_failed = [
            (2, 503, "<a href=/busy>"),
            (2, 200, None),
            (0, 200, "<p>"),
            (3, None, None),
        ]
        history += rng.sample(stale_or_failed, rng.randrange(3))
        fetches += [
            (ORIGIN + path, START + datetime.timedelta(day), status, body)
            for day, status, body in history
        ]
    fetches.append((f"{ORIGIN}/comps/1/lost", START, 429, "<h1>Slow down</h1>"))
    pages = [
        dict(zip(("page_id", "url", "fetched_at", "status", "html"), (i, *row)))
        for i, row in enumerate(fetches)
    ]

    start_paths = [
        "/comps/0/0",
        "/comps/1/0",
        "/comps/2/0",
        "/comps/1/0",
        "/never",
        None,
    ]
    comps = [
        "North & South",
        "North & South",
        "North & South",
        "Série Z",
        "Unplayed",
        "New League",
    ]
    leagues = [
        {
            "league_id": league,
            "comp": comp,
            "squads": 2 + 3 * league,
            "start_url": start_path and ORIGIN + start_path,
        }
        for league, (start_path, comp) in enumerate(zip(start_paths, comps))
    ]
    return leagues, rng.sample(pages, len(pages))


def _render_standings_page(previous_href: str, hrefs: list[str]) -> str:
    rows = "".join(
        f"<tr><td><A HREF='{href}'>Club</A><td><a href=/grounds/1>Ground</a>"
        for href in hrefs
    )
    return (
        """<script>let a = '<a class="prev" href="/squads/script">'</script><a href="/">Home</a><a name=top></a>"""
        f'<a class="preview" href="/preview"></a><a title="1 > 0" class="wide\nprev" href="{previous_href}">Back</a>'
        '<table class="stats_table_key"><tr><td><a href="/squads/">All</a></td></tr></table>'
        '<!-- <table class="stats_table"><tr><td><a href="/squads/old">Old</a></td></tr></table> -->'
        f'<table class="wide stats_table"><tr><th><a>Squad</a><th><a href="">Ground</a>{rows}</table>'
        '<table class="stats_table"><tr><td><a href="/squads/second?a=1&amp;b=2">Second</a></table><a class=prev>'
    )


def _make_club_pages(rng: random.Random, path: str, fault: str) -> dict[str, str]:
    days = [f"2021-{month}-{day}" for month in (10, 11, 12) for day in (10, 20)] + [
        "2022-01-15",
        "2022-02-15",
    ]
    dates = [*days, days[0], "", "TBD"]
    log_path = f"{path}/all_comps/shooting/log"

    headings = [
        "Date",
        "Contest" if fault == "no comp" else "Comp",
        "Result",
        "GF",
        "GA",
        "Opponent",
    ]
    headings += rng.sample(
        ["Time", "Round", "Venue", "Notes", "Attendance", "Poss.", "Sh", "", "GF"], 6
    )
    rng.shuffle(headings)
    cell_choices = {
        "Comp": ["North &amp; South"] * 8 + ["Cup"],
        "Result": "WDL",
        "Attendance": ["1,234", "1 (4)"],
    }
    cell_choices["Notes"] = [
        "wet,<br>&quot;windy&quot;",
        "&nbsp;",
        '<span style="display: none">0</span> a\n b',
    ]
    fixtures = [
        [
            d if h == "Date" else rng.choice(cell_choices.get(h, "0123"))
            for h in headings
        ]
        for d in dates
    ]
    team_page = _render_table("scores &amp; fixtures", [["Date"]], [["decoy"]])
    team_page += _render_hidden_table("Scores &amp; Fixtures", headings)
    if fault != "no table":
        team_page += _render_table(
            "Scores &amp; <b>Fixtures</b>", [headings], [*fixtures, headings]
        )
    team_page += (
        ""
        if fault == "no link"
        else f'<a href="{log_path}"></a><a href="/all_comps/shooting/other"></a>'
    )

    headings = [
        "Sh",
        "Date",
        "SoT",
        "Dist",
        "Free" if fault == "no fk" else "FK",
        "PK",
        "PKatt",
    ]
    log_dates = [""] if fault == "no dates" else dates[1:]
    shots = [
        [date if heading == "Date" else rng.choice("0123") for heading in headings]
        for date in log_dates
    ]
    log_page = "<h1>Shooting</h1>" + _render_hidden_table("Shooting", headings)
    log_page += (
        ""
        if fault == "no log table"
        else _render_table("Shooting", [["For"], headings], shots)
    )
    pages = {path: team_page, log_path: log_page}
    pages.pop({"no page": path, "no log": log_path}.get(fault), None)
    return pages


def _render_hidden_table(caption: str, headings: list[str]) -> str:
    table_html = _render_table(caption, [headings], [["99"] * len(headings)])
    return f'<div><div style="display: none"><div>Old<br></div><p>{table_html}</div><img style="display:none">'


def _render_table(caption: str, header: list[list[str]], rows: list[list[str]]) -> str:
    head = "".join(
        "<tr>" + "".join(f"<th>{cell}</th>" for cell in row) + "</tr>" for row in header
    )
    body = "".join("<tr>" + "".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    hidden_row = '<tr style="display:none"><td>2021-10-10</td></tr>'
    return f"<table><caption>{caption}</caption><thead>{head}</thead><tbody>{hidden_row}{body}</tbody></table>"
