"""A small synthetic test dataset in which nearly every row is a tie, a duplicate or an edge case.

Values are drawn from short lists so that they collide far more often than in production data.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

from playmart.functions.instants import DAY_MS, HOUR_MS, MINUTE_MS
from playmart.sources.json_records import LOG_SOURCE
from tests.support import MONDAY_MS, at, write_dataset

# The Unix epoch, both 2020 DST transitions in Los Angeles, two consecutive Mondays, and New Year 2021 in ISO week 53.
BASE_TIMESTAMPS_MS = [
    0,
    1_583_634_600_000,
    1_604_194_200_000,
    MONDAY_MS,
    MONDAY_MS + 7 * DAY_MS,
    1_609_459_200_000,
]
OFFSETS_MS = [
    -1,
    0,
    1,
    201_000,
    30 * MINUTE_MS,
    HOUR_MS,
    HOUR_MS + 30 * MINUTE_MS + 1,
    6 * HOUR_MS,
    -DAY_MS,
]

USER_IDS = [1, 2, 3, 4, 5, -7, 2**40]
SONG_IDS = [
    "S1",
    "S2",
    "S3",
    "S4",
    "s1",
    "Ｓ",
    "😀",
    "None",
    *(f"T{i}" for i in range(20)),
]
ARTIST_IDS = ["A1", "A2", "A3", "a1", "Ａ", "😀", "None", *(f"B{i}" for i in range(8))]
TITLES = ["ab", "a", "Café", "Cafe\N{COMBINING ACUTE ACCENT}", " CAFÉ", "", "x" * 300]
ARTIST_NAMES = ["c", "bc", "C ", "Ø", "", "é" * 200]
LENGTHS = [200.5, 200.5, 201.0, 201.5, 0.0, 86_400.0]
LEVELS = ["free"] * 5 + ["paid"] * 5 + ["Paid", "premium", "fré", "frée", ""]
PAGES = ["NextSong"] * 10 + ["nextsong", "Home", "Upgrade", "SubmitUpgrade"]
ITEM_IN_SESSION_VALUES = [
    "0",
    "1",
    "2",
    "2",
    "5",
    "-1",
    "",
    "first",
    None,
    str(2**31 - 1),
    str(2**31),
]

MALFORMED_RECORDS = [
    "",
    " \t",
    "null",
    "[]",
    "17",
    '"text"',
    '{"ts":',
    "{} {}",
    "{} junk",
    "{},{}",
    "{'ts': 1}",
    "{}",
]
LOG_KEYS_TO_CORRUPT = ["length", "sessionId", "userId"]
EDGE_CASE_NUMBERS = [
    "",
    " ",
    "7",
    "-7",
    " 7",
    "+7",
    "007",
    "1.5",
    1.5,
    7.0,
    "1e2",
    True,
    [1],
    {"a": 1},
    "NaN",
    2**31,
    2**63,
]


def write_edge_case_dataset(folder: Path, seed: int) -> str:
    return write_dataset(folder, **_generate_edge_case_tables(random.Random(seed)))


def write_sparse_dataset(folder: Path, seed: int) -> str:
    """Write a small sample of each edge-case table, so most keys are unique and most foreign keys are orphaned."""
    rng = random.Random(seed)
    tables = _generate_edge_case_tables(rng)
    return write_dataset(
        folder,
        **{
            name: rng.sample(rows, 4 + len(rows) // 12) for name, rows in tables.items()
        },
    )


def _generate_edge_case_tables(rng: random.Random) -> dict[str, list[dict]]:
    def choose_or_null(choices):
        return None if rng.random() < 0.06 else rng.choice(choices)

    def make_timestamp_ms() -> int:
        return rng.choice(BASE_TIMESTAMPS_MS) + rng.choice(OFFSETS_MS)

    def make_event() -> dict:
        return {
            "artist": choose_or_null(ARTIST_NAMES),
            "firstname": choose_or_null(["Ada"] * 9 + ["Éva"]),
            "lastname": choose_or_null(["Reed"]),
            "gender": choose_or_null(["X"] * 9 + ["Ø", "unknown"]),
            "length": choose_or_null(LENGTHS),
            "level": choose_or_null(LEVELS),
            "location": choose_or_null(["Here", "here"]),
            "page": choose_or_null(PAGES),
            "sessionid": choose_or_null([1, 2, 2**35]),
            "song": choose_or_null(TITLES),
            "ts": choose_or_null([make_timestamp_ms()]),
            "useragent": choose_or_null(["app"]),
            "userid": choose_or_null(
                [*USER_IDS, rng.randrange(10, 30), rng.randrange(10, 30)]
            ),
        }

    def make_song() -> dict:
        return {
            "artist_id": choose_or_null(ARTIST_IDS),
            "artist_latitude": choose_or_null([0.0, -1.5]),
            "artist_location": choose_or_null(["Here", ""]),
            "artist_name": choose_or_null(ARTIST_NAMES),
            "duration": choose_or_null(LENGTHS),
            "song_id": choose_or_null(SONG_IDS),
            "title": choose_or_null(TITLES),
            "year": choose_or_null([0, 2001]),
        }

    def make_play(index: int) -> dict:
        return {
            "songplay_id": index // 2 + 2**33,
            "start_time": (
                at(make_timestamp_ms())
                if index % 20
                else at(make_timestamp_ms()).replace(microsecond=1)
            ),
            "user_id": rng.choice(USER_IDS),
            "level": rng.choice(["free", "paid", "Paid"]),
            "song_id": choose_or_null([*SONG_IDS[:9], "None", "None"]),
            "artist_id": choose_or_null(ARTIST_IDS),
            "session_id": rng.choice([1, 2]),
            "location": rng.choice(["Here", "here", ""]),
            "user_agent": rng.choice(["app", "äpp"]),
        }

    def add_duplicates_and_batch_no(rows: list[dict]) -> list[dict]:
        return [
            {**row, "batch_no": rng.choice([0, 2, 5])}
            for row in rows + rng.sample(rows, len(rows) // 4)
        ]

    def to_fuzzed_json(record: dict, numeric_keys: list[str]) -> str:
        if rng.random() < 0.1:
            return rng.choice(MALFORMED_RECORDS)
        corrupted = {
            key: rng.choice(EDGE_CASE_NUMBERS)
            for key in numeric_keys
            if rng.random() < 0.05
        }
        fields = {
            key.title() if rng.random() < 0.02 else key: value
            for key, value in (record | corrupted).items()
        }
        client = rng.choice(
            [
                {"app": {"version": "5"}, "screen": [1, None]},
                {"app": [], "net type": " "},
                [],
                "x",
            ]
        )
        return json.dumps({**fields, "client": client}, ensure_ascii=rng.random() < 0.5)

    def deduplicate(rows) -> list[dict]:
        return list({tuple(row.values()): row for row in rows}.values())

    events = [
        make_event()
        | {"iteminsession": ITEM_IN_SESSION_VALUES[i % len(ITEM_IN_SESSION_VALUES)]}
        for i in range(700)
    ]
    plays = [make_play(i) for i in range(400)]
    log_records = [
        {LOG_SOURCE.keys[column]: value for column, value in make_event().items()}
        for _ in range(400)
    ]
    paths = [
        "log.json",
        "logs/a b/ü%20.json",
        "Log/x.json",
        "other/log.json",
        *(f"log/{n}.json" for n in range(60)),
    ]
    return dict(
        log_lines=[
            {"path": "log/blank.json", "line_no": 1, "line": ""},
            *(
                {
                    "path": rng.choice(paths),
                    "line_no": line_no,
                    "line": to_fuzzed_json(record, LOG_KEYS_TO_CORRUPT),
                }
                for line_no, record in enumerate(log_records, start=1)
            ),
        ],
        song_files=[
            {
                "path": f"s/{n}.json",
                "body": to_fuzzed_json(make_song(), ["duration", "year"]),
            }
            for n in range(80)
        ],
        staging_logs=add_duplicates_and_batch_no(
            events + [{**row, "sessionid": 0} for row in events[:40]]
        ),
        staging_songs=add_duplicates_and_batch_no([make_song() for _ in range(70)]),
        dw_songplays=plays + plays[:30],
        dw_users=[
            {
                "user_id": user_id,
                "first_name": choose_or_null(["Ada"]),
                "last_name": "Reed",
                "gender": choose_or_null(["X"]),
                "level": choose_or_null(["free", "paid"]),
            }
            for user_id in [*USER_IDS[1:], *range(10, 20), 99]
        ],
        dw_songs=deduplicate(
            {
                "song_id": rng.choice(SONG_IDS[1:16]),
                "title": choose_or_null(TITLES),
                "artist_id": rng.choice(ARTIST_IDS[:9]),
                "year": choose_or_null([0, 2001]),
                "duration": choose_or_null(LENGTHS),
            }
            for _ in range(30)
        ),
        dw_artists=deduplicate(
            [
                {
                    "artist_id": rng.choice(ARTIST_IDS[1:9]),
                    "name": choose_or_null(ARTIST_NAMES),
                    "location": choose_or_null("ab"),
                }
                for _ in range(14)
            ]
            + [
                {"artist_id": "A2", "name": name}
                for name in [*ARTIST_NAMES[:3], *"defghijkl"]
            ]
        ),
        dw_time=[
            {
                "start_time": ts,
                "hour": choose_or_null([ts.hour]),
                "day": ts.day,
                "weekday": choose_or_null([-1, 1]),
            }
            for ts in sorted({at(make_timestamp_ms()) for _ in range(30)})
        ],
    )
