"""A small random dataset with low-cardinality values, to force ties, conflicts and edge cases.

All data is synthetic, including the deliberately malformed JSON lines.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from playmart.schema import LOG_FEED, SONG_FEED, STAR_TABLES
from tests.support import DATASET_COLUMNS, make_arrow_table

NAN, INF = float("nan"), float("inf")
START = datetime(2020, 12, 20)
START_MS = 1_608_422_400_000

NON_ASCII = ["Ünï", "ünï", "😀", "～"]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "None",
    "Opener",
    "opener",
    "Opener ",
    'a"b',
    "a\tb\\",
    *NON_ASCII,
]
TITLES = EDGE_CASE_TEXTS + [f"Title {number}" for number in range(50)]
NAMES = EDGE_CASE_TEXTS + [f"Band {number}" for number in range(25)]
DURATIONS = [100.0, 101.5, 102.0, 240.25]
LEVELS = ["free", "free", "paid", "paid", "", None]
LOCATIONS = ["Here", "There", "Afar", "here", "", None]
USER_AGENTS = [
    '"App (Phone; x)"',
    "App (Car)",
    "App ()",
    "App (open",
    "(;) (TV)",
    'a"b',
    "",
    None,
]
PAGES = ["Home", "Upgrade", "Submit Upgrade", "nextsong", "NextSong ", "", None]
EDGE_CASE_USER_IDS = [
    "",
    None,
    "007",
    "-1",
    "1.0",
    " 1",
    "1\n",
    "٣",
    "9" * 18,
    "9" * 19,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    253_402_300_799_999,
    253_402_300_800_000,
    2**63 - 1,
    -(2**63),
]
SONG_FILES = ["s/B.json", "s/a.json", "t.json"]
LOG_FILES = [
    "logs/2020-12-21.json",
    "logs/2020-12-23 +50%.json",
    "logs/a=b/2020-13-45.json",
    "logs/Ü/deep/er/undated.json",
    "top.json",
]
IGNORED_FILES = [
    "logs/_x.json",
    "logs/.x.json",
    "_a=b/x.json",
    "x.json.tmp",
    "x.JSON",
    ".d/x.json",
]
MALFORMED_LINES = [
    "",
    " \t",
    "42",
    "null",
    "}",
    "[{}]",
    "{}{}",
    "{} x",
    "{'a': 1}",
    '{"a": "b',
    "{}",
]


def tables(seed):
    """Generate the rows of all dataset tables as lists of dicts, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    artists = [
        generator.artist(index, name)
        for index, name in enumerate(generator.sample(NAMES, 12))
    ]
    songs = [
        generator.song(index, title)
        for index, title in enumerate(generator.sample(TITLES, 25))
    ]
    records = generator.positioned([generator.record() for _ in range(160)], SONG_FILES)
    artist_names = {artist["artist_id"]: artist["name"] for artist in artists}
    lookup_keys = [
        (song["title"], artist_names.get(song["artist_id"]), song["duration"])
        for song in songs
    ]
    lookup_keys += [
        (row["title"], row["artist_name"], row["duration"]) for row in records[::3]
    ]
    events = [generator.event(lookup_keys) for _ in range(700)]
    events = generator.positioned(events + generator.choices(events, k=60), LOG_FILES)
    facts = [generator.fact(index) for index in range(900)]
    timestamps = sorted({fact["start_time"] for fact in facts})
    dataset = {
        "song_records": records,
        "log_events": events,
        "song_lines": generator.lines(records, SONG_FEED),
        "log_lines": generator.lines(events, LOG_FEED),
        "stored_artists": artists,
        "stored_songs": songs,
        "stored_users": [generator.user(user_id) for user_id in range(0, 40, 3)],
        "stored_time": [
            _time_row(timestamp) for timestamp in timestamps if generator.random() < 0.9
        ],
        "stored_songplays": facts,
    }
    return dataset | {
        f"mirror_{name}": generator.mirror(dataset[f"stored_{name}"])
        for name in STAR_TABLES
    }


def write_dataset(output_dir, rows_by_table):
    """Write each dataset table to `output_dir` as Parquet. Omitted tables are written empty."""
    for name in DATASET_COLUMNS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _time_row(timestamp):
    parts = {
        part: getattr(timestamp, part) for part in ("hour", "day", "month", "year")
    }
    week = timestamp.isocalendar().week
    return {
        "start_time": timestamp,
        "week": week,
        "weekday": timestamp.weekday(),
        **parts,
    }


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, rate=0.08):
        return self.choice(edge_cases) if self.random() < rate else default

    def mirror(self, rows):
        """Return a corrupted copy: drop or duplicate some rows, and null, swap or pad values."""

        def maybe_corrupt(column, value):
            padded = [f"{value} "] if isinstance(value, str) else []
            return self.mostly(value, [None, self.choice(rows)[column], *padded])

        sampled_rows = self.choices(rows, k=2 * len(rows))
        return [
            {
                "row_id": row_id,
                **{
                    column: maybe_corrupt(column, value)
                    for column, value in row.items()
                },
            }
            for row_id, row in enumerate(sampled_rows)
        ]

    def coordinate(self, bound):
        edge_cases = [NAN, INF, bound, -bound, bound + 0.1, -0.5]
        return self.mostly(self.choice([None, 5.0, -7.5]), edge_cases, rate=0.15)

    def artist(self, index, name):
        return {
            "artist_id": f"A{index}",
            "name": name,
            "location": self.choice(LOCATIONS),
            "latitude": self.coordinate(90.0),
            "longitude": self.coordinate(180.0),
        }

    def song(self, index, title):
        return {
            "song_id": f"S{index}",
            "title": title,
            "artist_id": self.mostly(f"A{self.randrange(13)}", [None, ""]),
            "year": self.choice([None, 0, -5, 1989, 1990, 2005]),
            "duration": self.mostly(
                self.choice(DURATIONS), [NAN, INF, 0.0, 1800.0, 86400.0], 0.3
            ),
        }

    def user(self, user_id):
        return {
            "user_id": user_id,
            "first_name": self.choice(["Kim", None]),
            "last_name": self.choice(["Roe", ""]),
            "gender": self.choice(["F", "M", "long", None]),
            "level": self.choice(LEVELS),
        }

    def record(self):
        return {
            "num_songs": self.mostly(1, [None]),
            "song_id": self.mostly(f"S{self.randrange(70)}", [None, ""], rate=0.04),
            "title": self.mostly(self.choice(TITLES), [None], rate=0.03),
            "artist_id": self.mostly(f"A{self.randrange(40)}", [None, ""], rate=0.04),
            "artist_name": self.mostly(self.choice(NAMES), [None], rate=0.03),
            "artist_location": self.choice(LOCATIONS),
            "artist_latitude": self.coordinate(90.0),
            "artist_longitude": self.coordinate(180.0),
            "duration": self.mostly(
                self.choice(DURATIONS), [None, NAN, INF, 0.0, -1.0]
            ),
            "year": self.choice([None, 0, 1999]),
        }

    def event(self, lookup_keys):
        song, artist, length = self.choice(lookup_keys)
        ts = START_MS + self.randrange(150) * 1_800_000 + self.choice([0, 0, 1, 50_000])
        return {
            "page": self.mostly("NextSong", PAGES, rate=0.4),
            "song": self.mostly(song, [None, f" {song}".upper(), "Unheard"], rate=0.15),
            "artist": self.mostly(
                artist, [None, f"{artist}s", f"{artist}"[1:], "BAND 1"], 0.2
            ),
            "length": self.mostly(
                length, [None, NAN, INF, 0.0, -3.0, *DURATIONS], rate=0.2
            ),
            "ts": self.mostly(ts, EDGE_CASE_TIMESTAMPS, rate=0.04),
            "userid": self.mostly(str(self.randrange(12)), EDGE_CASE_USER_IDS),
            "firstname": self.choice(["Al", "Bo", None]),
            "lastname": self.choice(["Doe", "Poe", None]),
            "gender": self.mostly(
                self.choice(["F", "M", "😀", "", None]), ["FF", "F "], rate=0.03
            ),
            "level": self.choice(LEVELS),
            "sessionid": self.choice([1, 2, 3, None]),
            "iteminsession": self.choice([0, 1, None]),
            "location": self.choice(LOCATIONS),
            "useragent": self.choice(USER_AGENTS),
            "status": self.choice([200, 399, 400, None]),
            "registration": self.choice([1.5e12, NAN, None]),
        }

    def fact(self, index):
        user_id = self.randrange(14)
        session_id = self.randrange(4)
        day = (
            user_id * 2 + session_id // 2 * 29 + self.choice([0, 0, 0, 0, 1, 2, 9])
        ) % 60
        offset = timedelta(
            day, self.randrange(48) * 1800, self.choice([0, 0, 0, 1, 1000])
        )
        return {
            "id": f"{self.randrange(1000):03}-{index}",
            "start_time": START + offset,
            "user_id": self.mostly(user_id, [None, -3, 2**62], rate=0.05),
            "level": self.choice(LEVELS),
            "song_id": self.mostly(f"S{self.randrange(27)}", [None, ""]),
            "artist_id": self.mostly(f"A{self.randrange(3 + user_id)}", [None, ""]),
            "session_id": self.mostly(
                session_id, [None, self.randrange(4, 30)], rate=0.15
            ),
            "location": self.choice(LOCATIONS),
            "user_agent": self.choice(USER_AGENTS),
        }

    def positioned(self, rows, files):
        line_counts = dict.fromkeys(files, 0)
        positioned_rows = []
        for row in rows:
            src_file = self.choice(files)
            line_counts[src_file] += 1
            positioned_rows.append(
                {**row, "src_file": src_file, "src_seq": line_counts[src_file]}
            )
        self.shuffle(positioned_rows)
        return positioned_rows

    def lines(self, rows, feed):
        raw_lines = [
            self.mostly(self.line(row, feed), MALFORMED_LINES, 0.15) for row in rows
        ]
        return self.positioned(
            [{"raw_line": text} for text in raw_lines], LOG_FILES * 5 + IGNORED_FILES
        )

    def line(self, row, feed):
        fields = {
            name: row.get(name.lower()) for name in self.sample(list(feed.fields), k=10)
        }
        fields |= {
            name: row[name.lower()] for name in feed.fields if row.get(name.lower())
        }
        fields = {
            name: value for name, value in fields.items() if value not in (NAN, INF)
        }
        numeric_fields = [
            name for name, data_type in feed.fields.items() if data_type != "string"
        ]
        if self.random() < 0.15:
            fields[self.choice(numeric_fields)] = self.choice(
                ["1", "", "NaN", 1.5, 2**31, True, [1], {}]
            )
        if self.random() < 0.15:
            unknown_fields = ["Year", "tags", 'q" x']
            fields[self.choice(unknown_fields)] = self.choice(
                [{"ts": "x"}, [], False, -1]
            )
        if self.random() < 0.05:
            fields["userId" if "userId" in feed.fields else "title"] = 11
        return json.dumps(fields, ensure_ascii=self.random() < 0.5)
