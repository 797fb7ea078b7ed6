"""Brute-force Python reference implementations of the queries that cannot be expressed in SQL."""

import csv
import datetime
import io
import math
import re
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq

from tests.support.page_tree import Element, find_first_table, parse_table, parse

ORIGIN = "https://stats.example.com"
FIXTURES = "Scores & Fixtures"
SHOOTING = "Shooting"
SHOTS = ["Sh", "SoT", "Dist", "FK", "PK", "PKatt"]
NUMBERS = {"gf", "ga", "attendance", *map(str.lower, SHOTS)}
FROM_FIXTURES = "date time comp round venue result gf ga opponent notes".split()


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def _load_fetches(data_dir: str) -> list[dict]:
    return [
        row | {"tree": parse(row["html"])}
        for row in table(data_dir, "site_pages")
        if row["html"] is not None
    ]


def _get_latest_pages(data_dir: str) -> dict[str, dict]:
    sorted_fetches = sorted(
        _load_fetches(data_dir),
        key=lambda fetch: (fetch["fetched_at"], fetch["page_id"]),
    )
    return {fetch["url"]: fetch for fetch in sorted_fetches if fetch["status"] == 200}


def _extract_team_urls(page: Element) -> list[str]:
    standings = next(page.find("table", css_class="stats_table"), None)
    return [
        ORIGIN + href
        for href in (standings.hrefs() if standings else [])
        if href and "/squads/" in href
    ]


def _extract_previous_url(page: Element) -> str | None:
    anchor = next(page.find("a", css_class="prev"), None)
    return (
        ORIGIN + anchor.attributes["href"]
        if anchor and "href" in anchor.attributes
        else None
    )


def _extract_shooting_url(page: Element) -> str | None:
    return next(
        (
            ORIGIN + href
            for href in page.hrefs()
            if href and "all_comps/shooting/" in href
        ),
        None,
    )


def _parse_team_name(url: str) -> str:
    return re.sub("-", " ", re.sub("-Stats", "", url.rpartition("/")[2]))


def _cast_value(name: str, text: str | None, commas: bool = True):
    if text is not None and name.lower() == "date":
        try:
            return (
                datetime.date(*map(int, text.split("-")))
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None
    if text is not None and name.lower() in NUMBERS:
        if commas and re.fullmatch(r"-?\d{1,3}(,\d{3})+(\.\d+)?", text):
            text = text.replace(",", "")
        return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text) else None
    return text


def _extract_typed_rows(page: Element, phrase: str, headings: list[str]) -> list[tuple]:
    parsed_table = find_first_table(page, phrase)
    return [
        tuple(_cast_value(name, row.get(name)) for name in headings)
        for row in (parsed_table.records() if parsed_table else [])
    ]


def page_links(data_dir):
    return [
        (f["page_id"], pos, href)
        for f in _load_fetches(data_dir)
        for pos, href in enumerate(f["tree"].hrefs())
    ]


def standings_team_links(data_dir):
    for fetch in _load_fetches(data_dir):
        for position, url in enumerate(_extract_team_urls(fetch["tree"])):
            yield fetch["page_id"], position, url, _parse_team_name(url)


def page_navigation_links(data_dir):
    return [
        (
            f["page_id"],
            f["url"],
            _extract_previous_url(f["tree"]),
            _extract_shooting_url(f["tree"]),
        )
        for f in _load_fetches(data_dir)
    ]


def fixtures_table_rows(data_dir):
    headings = (
        "Date Time Comp Round Venue Result GF GA Opponent Attendance Notes".split()
    )
    for fetch in _load_fetches(data_dir):
        for position, row in enumerate(
            _extract_typed_rows(fetch["tree"], FIXTURES, headings)
        ):
            yield fetch["page_id"], position, *row


def shooting_table_rows(data_dir):
    for fetch in _load_fetches(data_dir):
        for position, row in enumerate(
            _extract_typed_rows(fetch["tree"], SHOOTING, ["Date", *SHOTS])
        ):
            yield fetch["page_id"], position, *row


def stream_page_ingest(data_dir):
    headings = "Date Comp Venue Opponent Result GF GA".split()
    for url, page in _get_latest_pages(data_dir).items():
        for position, row in enumerate(
            _extract_typed_rows(page["tree"], FIXTURES, headings)
        ):
            yield url, position, page["page_id"], *row


def html_table_cells(data_dir):
    for fetch in _load_fetches(data_dir):
        for table_pos, parsed_table in enumerate(
            map(parse_table, fetch["tree"].find("table", visible=True))
        ):
            group_headings = dict(
                enumerate(
                    parsed_table.header[0] if len(parsed_table.header) > 1 else []
                )
            )
            column_headings = dict(enumerate(parsed_table.headings))
            for row_pos, row in enumerate(parsed_table.rows):
                for col, text in enumerate(row):
                    if text:
                        yield fetch[
                            "page_id"
                        ], table_pos, row_pos, col, group_headings.get(
                            col
                        ), column_headings.get(
                            col
                        ), text


def fixtures_header_layouts(data_dir):
    layouts = defaultdict(list)
    for fetch in _load_fetches(data_dir):
        if parsed_table := find_first_table(fetch["tree"], FIXTURES):
            layouts[tuple(heading or "" for heading in parsed_table.headings)].append(
                fetch
            )
    for headings, fetches in layouts.items():
        times = [fetch["fetched_at"] for fetch in fetches]
        urls = {fetch["url"] for fetch in fetches}
        yield "|".join(headings), len(fetches), len(urls), min(times), max(times), {
            "Date",
            "Comp",
        } <= set(headings)


def crawl_frontier(data_dir):
    pages = _get_latest_pages(data_dir)
    inlink_counts = Counter()
    for page in pages.values():
        inlink_counts.update(
            {
                *_extract_team_urls(page["tree"]),
                _extract_previous_url(page["tree"]),
                _extract_shooting_url(page["tree"]),
            }
        )
    seed_urls = {league["start_url"] for league in table(data_dir, "leagues")}
    attempts = Counter(fetch["url"] for fetch in table(data_dir, "site_pages"))
    return [
        (url, inlink_counts[url], url in seed_urls, attempts[url])
        for url in {*inlink_counts, *seed_urls} - {*pages, None}
    ]


def season_chain(data_dir):
    pages = _get_latest_pages(data_dir)
    for league in table(data_dir, "leagues"):
        url, seen = league["start_url"], set()
        while url is not None and url not in seen:
            page = pages.get(url)
            yield league["league_id"], 2022 - len(seen), url, page and page["page_id"]
            seen.add(url)
            url = page and _extract_previous_url(page["tree"])


def page_link_depth(data_dir):
    pages = _get_latest_pages(data_dir)
    depths = {
        league["start_url"]: 0
        for league in table(data_dir, "leagues")
        if league["start_url"] in pages
    }
    queue = list(depths)
    for url in queue:
        for href in pages[url]["tree"].hrefs():
            if (
                href
                and href[0] == "/"
                and ORIGIN + href in pages
                and ORIGIN + href not in depths
            ):
                depths[ORIGIN + href] = depths[url] + 1
                queue.append(ORIGIN + href)
    return [(url, page["page_id"], depths.get(url)) for url, page in pages.items()]


def _crawl_team(pages: dict, url: str) -> tuple[str, list[dict], list[dict]]:
    if url not in pages:
        return "no_team_page", [], []
    fixtures = find_first_table(pages[url]["tree"], FIXTURES)
    link = _extract_shooting_url(pages[url]["tree"])
    shooting = (
        find_first_table(pages[link]["tree"], SHOOTING) if link in pages else None
    )
    required = dict(
        fixtures_table=fixtures,
        shooting_link=link,
        shooting_page=link in pages,
        shooting_table=shooting,
    )
    for name, value in required.items():
        if not value:
            return f"no_{name}", [], []
    if not (
        {"Date", "Comp"} <= set(fixtures.headings)
        and {"Date", *SHOTS} <= set(shooting.headings)
    ):
        return "missing_column", [], []
    if not all(
        any(row["Date"] for row in parsed_table.records())
        for parsed_table in (fixtures, shooting)
    ):
        return "no_dates", [], []
    return "ingested", fixtures.records(), shooting.records()


def _iter_crawl_batches(data_dir):
    pages = _get_latest_pages(data_dir)
    for league in table(data_dir, "leagues"):
        current_page = pages.get(league["start_url"])
        previous_page = current_page and pages.get(
            _extract_previous_url(current_page["tree"])
        )
        for season, page in ((2022, current_page), (2021, previous_page)):
            for position, url in enumerate(
                _extract_team_urls(page["tree"]) if page else []
            ):
                yield league, season, position, url, *_crawl_team(pages, url)


def crawl_batch_report(data_dir):
    return [
        (league["league_id"], *batch[:4])
        for league, *batch in _iter_crawl_batches(data_dir)
    ]


def _iter_crawled_rows(data_dir):
    """Yield each match log row with its raw fixture cells, in crawl order within each league."""
    for league, season, _, url, _, fixtures, shooting in _iter_crawl_batches(data_dir):
        for fixture in fixtures:
            cells = {
                heading.lower(): text for heading, text in fixture.items() if heading
            }
            for shots in shooting:
                if (
                    fixture["Date"] == shots["Date"]
                    and fixture["Comp"] == league["comp"]
                ):
                    values = [
                        _cast_value(name, cells.get(name)) for name in FROM_FIXTURES
                    ]
                    values += [_cast_value(name, shots[name]) for name in SHOTS]
                    yield (
                        league["league_id"],
                        *values,
                        season,
                        _parse_team_name(url),
                    ), cells


def build_match_log(data_dir):
    return [row for row, _ in _iter_crawled_rows(data_dir)]


def chosen_stats_form(data_dir, extra_stats=("poss", "attendance")):
    indexed_rows = enumerate(
        sorted(_iter_crawled_rows(data_dir), key=lambda match: match[0][0])
    )
    histories = defaultdict(list)
    for row_id, (row, cells) in sorted(
        indexed_rows, key=lambda match: match[1][0][1] or datetime.date.max
    ):
        league_id, date, *_, sot, _, _, _, _, season, team = row
        window = histories[team][-3:]
        if len(window) == 3 and all(None not in values for values in window):
            yield row_id, league_id, season, team, date, *(
                sum(values) / 3 for values in zip(*window)
            )
        histories[team].append(
            [sot, *(_cast_value("attendance", cells.get(name)) for name in extra_stats)]
        )


def resume_match_log_build(data_dir):
    groups = defaultdict(list)
    for league_id, date, _, _, _, _, result, *_, season, team in build_match_log(
        data_dir
    ):
        groups[league_id, season, team].append((date, result))
    for group_key, rows in groups.items():
        dates = [date for date, _ in rows if date]
        wins = sum(result == "W" for _, result in rows)
        yield *group_key, len(rows), wins, min(dates, default=None), max(
            dates, default=None
        )


def _parse_csv_file(file: dict) -> tuple[list[str], list[list[str]]]:
    text = (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return [name.lower() for name in header], records


def _cast_record(header: list[str], record: list[str]) -> list | None:
    if len(record) != len(header):
        return None
    raw_fields = dict(reversed(list(zip(header[1:], record[1:])))) | {
        "src_index": record[0]
    }
    values = []
    for name in ["src_index", *FROM_FIXTURES, *map(str.lower, SHOTS), "season", "team"]:
        text = raw_fields.get(name) or None
        value = _cast_value(name, text, commas=False)
        if text and name in ("src_index", "season"):
            is_valid_int = re.fullmatch(r"-?\d+", text) and abs(int(text)) < 2 ** (
                31 if name == "season" else 63
            )
            value = int(text) if is_valid_int else None
        if text and value is None:
            return None
        values.append(value)
    return values


def _iter_validated_files(data_dir):
    for file in table(data_dir, "match_files"):
        header, records = _parse_csv_file(file)
        yield file, [_cast_record(header, record) for record in records]


def load_match_csv(data_dir):
    return [
        (file["file_id"], *row)
        for file, rows in _iter_validated_files(data_dir)
        for row in rows
        if row
    ]


def stream_csv_ingest(data_dir):
    for file, rows in _iter_validated_files(data_dir):
        yield file["file_id"], file["file_name"], len(rows) - rows.count(
            None
        ), rows.count(None)


def infer_csv_column_types(data_dir):
    patterns = {
        "empty": "",
        "integer": r"(-?\d+)?",
        "decimal": r"(-?\d+(\.\d+)?)?",
        "text": "(?s).*",
    }
    file_ids = defaultdict(set)
    for file in table(data_dir, "match_files"):
        header, records = _parse_csv_file(file)
        for name, *fields in zip(
            header, *(record for record in records if len(record) == len(header))
        ):
            dtype = next(
                dtype
                for dtype, pattern in patterns.items()
                if all(re.fullmatch(pattern, f) for f in fields)
            )
            file_ids[name, dtype].add(file["file_id"])
    return [
        (name, dtype, len(ids), min(ids))
        for (name, dtype), ids in file_ids.items()
        if name
    ]


def custom_team_form(data_dir):
    rows = [row for row in table(data_dir, "match_log") if row["team"] is not None]
    states = defaultdict(lambda: {"gf": None, "ga": None, "streak": 0})
    for row in sorted(
        rows, key=lambda row: (row["date"] or datetime.date.max, row["row_id"])
    ):
        state = states[row["team"]]
        yield row["row_id"], row["team"], *state.values()
        for stat in ("gf", "ga"):
            if row[stat] is not None and math.isfinite(row[stat]):
                state[stat] = (
                    row[stat] if state[stat] is None else (state[stat] + row[stat]) / 2
                )
        state["streak"] = state["streak"] + 1 if row["result"] == "W" else 0
