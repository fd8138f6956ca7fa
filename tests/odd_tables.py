"""Small synthetic input tables with far more data quality issues than any real feed.

Any value at any depth may be missing, null or of the wrong type. Payloads are truncated or have
trailing garbage, rows are duplicated, fetch timestamps tie, and the data is skewed towards one
team, one match and one page.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

from tests import builders
from tests.builders import LEAGUES, SEASONS, day

_TEAMS = [
    "Gridedavik Rovers",
    "Harbour",
    "Hill Town",
    "A/B_Works",
    "Émigré FC",
    "St. Oak's",
    "Vale",
]
_TEAM_ALIASES = {"Harbour": "HARBOUR", "Hill Town": "Hill-Town", "Vale": "Old Vale"}
_DATES = [
    "2023-08-05",
    "2023-10-29",
    "2023-12-31",
    "2024-02-29",
    "2024-03-01",
    "2024-11-02",
]
_KICKOFFS = [
    "{}T17:00:00Z",
    "{}T23:30:00-02:00",
    "{} 17:00:00",
    "{}T17:00:00.250Z",
    "TBD",
    "",
]
_ROLES = [
    "Main",
    "Main",
    "main",
    "Assistant VAR Official",
    "Fourth official",
    "Goal line official",
]
_SEASON_SELECTOR_HTML = (
    "<DIV id=seasonlist><option value='/soccer/x-2024/s1/fixtures?a&amp;b'><option>"
)
_MALFORMED_VALUES = [None, "n/a", "", 7, [], {}]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all input tables to `output_dir`. The output is deterministic for a given seed."""
    return builders.write_tables(
        output_dir, **_TableGenerator(random.Random(seed)).tables()
    )


class _TableGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice
        self.fixtures = [self.fixture(fixture_id) for fixture_id in range(120)]

    def fixture(self, fixture_id: int) -> dict:
        home, away = self.chance.sample(_TEAMS, 2)
        home = _TEAMS[0] if fixture_id % 3 == 0 else home
        league_season = {"league": self.pick(LEAGUES), "season": self.pick(SEASONS)}
        return {
            "id": fixture_id,
            "home": home,
            "away": away,
            "date": self.pick(_DATES),
            "where": league_season,
        }

    def spoil(self, value, corruption_rate: float = 0.015):
        if self.chance.random() < corruption_rate:
            return self.pick(_MALFORMED_VALUES)
        if isinstance(value, dict):
            return {
                k: self.spoil(v)
                for k, v in value.items()
                if self.chance.random() > corruption_rate
            }
        if isinstance(value, list):
            return [self.spoil(item) for item in value]
        return (
            str(value) if type(value) is int and self.chance.random() < 0.1 else value
        )

    def body(self, document) -> str | None:
        text = json.dumps(self.spoil(document), ensure_ascii=self.chance.random() < 0.5)
        malformed_bodies = [
            None,
            "",
            " ",
            text[:-2],
            text + " junk",
            text + text,
            f"[{text}]",
            "<html>",
        ]
        return self.pick(malformed_bodies) if self.chance.random() < 0.1 else text

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.chance.sample(rows, len(rows) // 6)
        return self.chance.sample(rows_with_duplicates, len(rows_with_duplicates))

    def fm_record(self, fixture: dict) -> dict:
        home, away = (
            self.pick([t, t, _TEAM_ALIASES.get(t, t)])
            for t in (fixture["home"], fixture["away"])
        )
        kickoff_template = self.pick(
            [_KICKOFFS[0], self.pick([*_KICKOFFS, "01 Mar 2024 17:00"])]
        )
        status = self.pick(["FT", "FT", "AET", "Pen", "PP", "ft"])
        record = builders.fm_record(
            2**33 + fixture["id"],
            home,
            away,
            status,
            kickoff_template.format(fixture["date"]),
        )
        record["status"]["scoreStr"] = self.pick(
            ["2 - 1", "1-1", " 0  -  3 ", "1 - ?", "1 - 2 - 3"]
        )
        return record

    def sw_record(self, fixture: dict) -> dict:
        goals = self.chance.choices([0, 1, 2, 3, -1], [8, 8, 8, 4, 1], k=2)
        status = "Played" if self.chance.random() < 0.9 else "Fixture"
        date = fixture["date"] if self.chance.random() < 0.95 else "2023-02-30"
        record = builders.sw_record(
            f"m{fixture['id']}", fixture["home"], fixture["away"], goals, date, status
        )
        match_info = record["matchInfo"]
        live_data = record["liveData"]
        match_info["series"] = {"name": self.pick(["North", None])}
        teams = {fixture["home"], fixture["away"]}
        related_id = self.pick(
            [f["id"] for f in self.fixtures if {f["home"], f["away"]} == teams]
        )
        period = {
            "start": f"{fixture['date']}T17:00:00Z",
            "end": f"{fixture['date']} 17:47:05",
            "lengthMin": 47,
        }
        live_data["matchDetails"] |= {
            "winner": self.pick(["home", "away", "draw"]),
            "leg": self.pick([1, 2]),
            "relatedMatchId": f"m{related_id}",
            "aggregateWinnerId": fixture["home"].lower(),
            "period": [period] * self.pick([0, 2, 5]),
        }
        for score_type in ("ht", "pen"):
            live_data["matchDetails"]["scores"][score_type] = {
                "home": self.pick([0, 1]),
                "away": self.pick([0, 1]),
            }
        for parent in (match_info, live_data):
            if self.chance.random() < 0.3:
                parent["var"] = self.pick(["1", "0", None])
            if self.chance.random() < 0.4:
                reviews = [self.review() for _ in range(self.pick([0, 1, 2]))]
                parent["VAR"] = reviews * self.pick([1, 2])
            if self.chance.random() < 0.6:
                officials = [self.official() for _ in range(self.pick([0, 2, 4]))]
                attendance = self.pick(
                    [self.chance.randint(-500, 9000)] * 4 + ["12,345", 0]
                )
                parent["matchDetailsExtra"] = {
                    "attendance": attendance,
                    "matchOfficial": officials,
                }
        return record

    def review(self) -> dict:
        return {
            "periodId": 1,
            "timeMinSec": self.pick(["45:10", "100:05"]),
            "type": "Goal",
            "decision": self.pick(["Overturned", "Confirmed", None]),
            "optaEventId": self.pick([None, *range(8)]),
            "optaEventUnderReviewId": self.pick([None, 99, *range(8)]),
        }

    def official(self) -> dict:
        official_id = self.chance.randrange(5)
        first_name = self.pick([f"First{official_id}", None])
        return {
            "id": f"r{official_id}",
            "type": self.pick(_ROLES),
            "firstName": first_name,
            "lastName": "Last",
        }

    def pages(self, build_record, wrap_records) -> list[tuple]:
        files = [
            (league, season, page)
            for league in LEAGUES
            for season in SEASONS
            for page in (1, 3)
        ]
        landing_rows = []
        for landing_id, (league, season, page) in enumerate(files * 2 + files[:1] * 18):
            league_season = {"league": league, "season": season}
            page_fixtures = [
                f
                for f in self.fixtures
                if f["where"] == league_season and f["id"] % 2 == page // 2
            ]
            sampled = (
                [f for f in page_fixtures if self.chance.random() < 0.9]
                + page_fixtures[:1]
                + self.fixtures[:1]
            )
            body = self.body(
                wrap_records([build_record(fixture) for fixture in sampled])
            )
            landing_rows.append(
                (
                    landing_id,
                    f"seasons/{league}_{season}.html",
                    page,
                    body,
                    self.fetch_time(),
                )
            )
        return self.with_copies(landing_rows)

    def fetch_time(self):
        return day(self.pick([-40, 3.95, 65, 65, 380, 395, 424.5]))

    def events(self, fixture: dict) -> list[dict]:
        events = []
        elapsed_seconds = 0
        team = fixture["home"]
        for event_index in range(self.pick([0, 8, 25, 40])):
            elapsed_seconds = max(elapsed_seconds + self.pick([0, 2, 5, 30, 31, -9]), 0)
            team = self.pick([team, team, fixture["home"], fixture["away"]])
            x, y, end_x, end_y = (self.coordinate() for _ in range(4))
            qualifier_values = {
                1: str(end_x),
                2: end_y,
                3: self.pick(["foot", "head"]),
                4: self.pick(["red", "yellow"]),
            }
            qualifiers = [
                {"id": id_, "value": value} for id_, value in qualifier_values.items()
            ]
            event = builders.event(
                self.pick([event_index] * 9 + [0]),
                self.pick([1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 21]),
                elapsed_seconds,
                team.lower(),
                self.pick(
                    ["p0", f"{team[0]}{self.chance.randrange(4)}", f"{team[0]}1"]
                ),
            )
            events.append(
                event
                | {
                    "x": x,
                    "y": y,
                    "outcome": self.pick([0, 1, 1]),
                    "periodId": 1 + event_index // 20,
                }
                | {"qualifier": qualifiers + self.pick([[], [{"id": 1, "value": "5"}]])}
                | self.pick(
                    [{}, {"X": True}, {"tracking": {"marker": {"gap": 3}, "none": {}}}]
                )
            )
        return events

    def coordinate(self) -> float:
        random_coordinate = self.chance.randrange(1000) / 10 + 0.05
        return self.pick([round(random_coordinate, 2)] * 6 + [0, 20, 100, 100.5])

    def event_key(self, fixture: dict, **overrides) -> str:
        match = f"{fixture['home']} vs {fixture['away']}".replace("/", "")
        key_fields = {
            "league": fixture["where"]["league"],
            "date": fixture["date"],
            "match": match,
        }
        return builders.event_file_key(f"m{fixture['id']}", **key_fields | overrides)

    def event_files(self) -> list[tuple]:
        played = [f for f in self.fixtures if f["date"] < _DATES[-1] and f["id"] % 7]
        keys = [self.event_key(fixture) for fixture in played]
        keys += [self.event_key(fixture, match="Renamed") for fixture in played[::5]]
        keys += [self.event_key(played[0], match=f"Copy_{i}") for i in range(20)]
        keys += [
            self.event_key(played[1], league="AVL-Crown"),
            self.event_key(played[1], date="2023-02-30"),
        ]
        keys += [
            builders.event_file_key("m999"),
            keys[0] + ".part",
            "events/copy.json",
            "events/_.html",
        ]
        return [
            (key, self.body({"allEvents": self.events(fixture)}), self.fetch_time())
            for key, fixture in zip(keys, played * 3)
        ]

    def complete_logs(self) -> list[tuple]:
        """Generate up to three event log versions per match, all sharing one fixed event sequence."""
        landing_rows = []
        for fixture in self.fixtures[::3] + self.fixtures[::6] * 2:
            team = fixture["home"].lower()
            fixed_sequence = [
                builders.event(
                    900 + step, type_id, 4000 + step, team, x=x, zone=step, Zone="far"
                )
                for step, (type_id, x) in enumerate(
                    [(1, 5), (1, 55), (1, 5), (1, 95), (5, 99)]
                )
            ]
            key_overrides = self.pick(
                [{}] * 4 + [{"match": "Other"}, {"league": "Unknown"}]
            )
            key = self.event_key(fixture, **key_overrides)
            body = self.body({"allEvents": self.events(fixture) + fixed_sequence})
            landing_rows.append((len(landing_rows), key, body, self.fetch_time()))
        return self.with_copies(landing_rows)

    def match_files(self) -> list[tuple]:
        landing_rows = []
        for landing_id, fixture in enumerate(self.fixtures[::2] + self.fixtures[::5]):
            values = [4, "2.5", -1.25, "55%", "1e3", True]
            stats = [
                {
                    "key": self.pick(["shots", "Shots", "xg"]),
                    "home": self.pick(values),
                    "away": self.pick(values),
                }
                for _ in range(4)
            ]
            key = "matches/{league}_{season}_{id}.html".format(
                id=2**33 + fixture["id"], **fixture["where"]
            )
            landing_rows.append(
                (landing_id, key, self.body({"stats": stats}), self.fetch_time())
            )
        return self.with_copies(landing_rows)

    def responses(self) -> list[tuple]:
        response_rows = []
        for fixture in self.fixtures[::2] * 2:
            payload = self.body({"liveData": {"event": self.events(fixture)[:5]}})
            jsonp_template = self.pick(
                ["cb({})", "/**/ cb({}) ;\n", "cb({});", "other({})", "cb({}) x"]
            )
            body = jsonp_template.format(payload)
            response_rows.append(
                (
                    "sw",
                    self.event_key(fixture),
                    None,
                    "allEvents",
                    self.pick(["cb", None]),
                    body,
                )
            )
        catalog = builders.listings()["catalog_files"][1][3]
        for league in LEAGUES * 3:
            season_key = f"seasons/{league}_{self.pick(SEASONS)}.html"
            script = f"<script type='application/json'>{self.body(catalog)}</script>"
            response_rows += [
                (
                    "fm",
                    season_key,
                    self.pick([1, 2]),
                    None,
                    None,
                    self.body({"matches": {}}),
                ),
                (
                    "sw",
                    season_key,
                    self.pick([1, 2]),
                    "allMatches",
                    "c.b",
                    f"c.b({self.body({'match': []})})",
                ),
                (
                    "sw",
                    f"leagues/{league}.json",
                    None,
                    "allAvailableSeasons",
                    None,
                    self.pick([_SEASON_SELECTOR_HTML, ""]),
                ),
                (
                    "sw",
                    "leagues.json",
                    None,
                    "continents",
                    None,
                    script * self.pick([1, 2]),
                ),
            ]
        return self.with_copies(
            [(n, *row, self.fetch_time()) for n, row in enumerate(response_rows)]
        )

    def tables(self) -> dict[str, list[tuple]]:
        listings = builders.listings()
        duplicate_seasons = {
            "allAvailableSeasons": ["2024", None, "2024", "2023/2024", "2024/2025"]
        }
        aliases = {
            "Harbour": ["HARBOUR", None],
            "Hill": ["Vale"],
            "Vale": ["Hill", "Dale"],
            "x": '["y"]',
        }
        return {
            "league_registry": [
                *listings["league_registry"],
                ("ZZ-Gone", "ZZ-Gone", "", "Gone", None, "ZZ", None),
            ],
            "league_files": [
                *listings["league_files"],
                (9, "fm", f"leagues/{LEAGUES[1]}.json", duplicate_seasons, day(0)),
            ],
            "alias_files": [
                (1, {"Zed": ["HARBOUR"], "Self": ["Self", "Me"]}),
                (2, aliases),
                (3, '{"a": ["b"]'),
                (4, None),
            ],
            "fm_season_files": self.pages(
                self.fm_record, lambda records: {"matches": {"allMatches": records}}
            ),
            "sw_season_files": self.pages(
                self.sw_record, lambda records: {"allMatches": records}
            ),
            "match_files": self.match_files(),
            "event_files": self.event_files(),
            "raw_responses": self.responses(),
            "full_event_files": self.complete_logs(),
        }
