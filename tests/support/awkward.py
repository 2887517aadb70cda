"""Generate small random tables with a high rate of data quality issues.

All data is synthetic, and the malformed JSON is intentional. Values are drawn from low-cardinality
pools, so ties, duplicates and boundary values are frequent.
"""

import json
from datetime import date, timedelta, timezone
from random import Random

from playledger.tables import TIME_RANGES
from tests.support.tables import (
    OLD_TIMESTAMP,
    parse_utc,
    dim_artist,
    dim_track,
    make_track_artist_link,
    make_page,
    play,
)

MISSING = object()

NAMES = ["Song", "song", "Song ", "", "Café", "Café", '"a"\\\t', "～", "\U0001f3b5"]
TRACKS = [f"t{n}" for n in range(24)] + ["T0", "～", "\U0001f3b5"]
ARTISTS = [f"a{n}" for n in range(16)] + ["A0"]
ALBUMS = [f"al{n}" for n in range(6)]
LISTENERS = [*range(1, 12), -5, 2**40]
TIME_ZONES = [
    "America/New_York",
    "Europe/Lisbon",
    "Asia/Kathmandu",
    "Mars/Base",
    "+03:00",
    "",
    None,
]
DAYS = [
    "2024-12-29",
    "2025-02-28",
    "2025-03-01",
    "2025-03-09",
    "2025-03-30",
    "2025-07-27",
] + [f"2025-08-{day:02d}" for day in (3, 4, 17, 23, 24, 25, 29, 30)]
PLAY_GAPS = [
    timedelta(seconds=s) for s in (0, 30, 90, 90, 200, 1800, 1800.000001, 4000)
]
MALFORMED_BODIES = [
    '{"items": [{"id": "t1"}, {"id"',
    "<html>",
    "[]",
    "null",
    " ",
    '{"items": []} x',
]
EMPTY_BODIES = [None, "", "{}", '{"items": null, "cursors": null}', '{"items": []}']


def generate_edge_case_tables(seed):
    generator = _RandomDataGenerator(seed)
    plays = generator.plays()
    return {
        "fact_play": plays,
        "dim_album": [generator.album_row(album_id) for album_id in ALBUMS[:-1]],
        "dim_track": [
            generator.track_row(track_id)
            for track_id in TRACKS
            if track_id not in ("t3", "t4")
        ],
        "dim_artist": [
            dim_artist(artist_id, generator.choice(NAMES)) for artist_id in ARTISTS[1:]
        ],
        "bridge_track_artist": [
            make_track_artist_link(
                track_id, artist_id, generator.choice([0, 0, 1, 3, None])
            )
            for track_id in [*TRACKS, "unplayed"]
            for artist_id in generator.sample(
                ARTISTS, generator.choice([0, 1, 1, 1, 1, 2, 3])
            )
        ],
        "listeners": [
            {
                "listener_id": listener_id,
                "state_code": generator.choice(["S1", "S1", "s1", "", None]),
                "time_zone": TIME_ZONES[n % len(TIME_ZONES)],
            }
            for n, listener_id in enumerate([*LISTENERS[:-1], 99])
        ],
        "stg_recently_played": generator.staging(plays),
        "stg_top_tracks": generator.snapshots(),
        "play_pages": generator.play_pages(plays),
        "top_track_pages": generator.list_pages(generator.track),
        "top_artist_pages": generator.list_pages(generator.artist),
    }


def _drop_missing_fields(**fields):
    return {name: value for name, value in fields.items() if value is not MISSING}


def _deduplicate_plays(rows):
    return list(
        {(r["listener_id"], r["played_at"], r["track_id"]): r for r in rows}.values()
    )


class _RandomDataGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def hot(self, values):
        """Pick a value with skew: the first is a hot key, chosen over a third of the time."""
        return values[0] if self.random() < 0.35 else self.choice(values)

    def instant(self):
        return parse_utc(self.choice(DAYS)) + timedelta(
            minutes=self.choice([0, 30, 400, 1410, 1440])
        )

    def context(self):
        context_type = self.choice(["album", "playlist", "", None])
        return context_type, self.choice(["u1", "u2", "U1", "", None])

    def plays(self):
        rows = []
        for _ in range(120):
            listener_id = self.hot(LISTENERS)
            played_at = self.instant()
            for _ in range(self.randint(1, 9)):
                context_type, uri = self.context()
                ingested_at = played_at + timedelta(
                    hours=self.choice([-30, 0.0001, 24, 24, 50, 2000])
                )
                columns = {
                    "context_type": context_type,
                    "context_uri": uri,
                    "ingested_at": ingested_at,
                }
                rows.append(play(played_at, self.hot(TRACKS), listener_id, **columns))
                played_at += self.choice(PLAY_GAPS)
        return _deduplicate_plays([*rows, play("2025-03-01T00:00", "")])

    def album_row(self, album_id):
        return {
            "album_id": album_id,
            "album_name": self.choice(NAMES),
            "release_date": self.choice([None, date(1969, 12, 31), date(1990, 1, 1)]),
            "release_date_precision": self.choice(["day", None]),
            "last_seen_at": OLD_TIMESTAMP,
        }

    def track_row(self, track_id):
        return dim_track(
            track_id,
            self.choice(NAMES),
            album_id=self.choice([*ALBUMS, None, ""]),
            duration_ms=self.choice([180_000, 180_001, 0, None, 2_000_000_000]),
            explicit=self.choice([True, False, None]),
            track_number=[1, 2, 1, 3, None][TRACKS.index(track_id) % 5],
            disc_number=[1, None, 2][TRACKS.index(track_id) % 3],
        )

    def named(self, entity_id, **fields):
        entity = _drop_missing_fields(
            id=self.mostly(entity_id, "", None, MISSING),
            name=self.mostly(self.hot(NAMES), None, MISSING),
            **fields,
        )
        return self.mostly(entity, None, entity)

    def artist(self):
        return self.named(
            self.hot(ARTISTS),
            popularity=self.choice([0, 50, 51, None]),
            followers=self.mostly(
                {"total": self.choice([5, 3_000_000_000])}, None, MISSING
            ),
            genres=self.mostly(
                self.choices(["pop", "Pop", "forró", "", None], k=3), None, []
            ),
        )

    def track(self, track_id=None):
        if track_id and self.random() < 0.4:
            return {"id": track_id, "name": "Song"}
        album = self.named(
            self.choice([*ALBUMS, "new album"]),
            release_date=self.choice(
                ["1999-02-28", "1999", "1999-02-30", "1999-2-3", "", None]
            ),
            release_date_precision=self.mostly("day", "year", "Day", None, MISSING),
        )
        artists = [
            self.named(self.choice([*ARTISTS, "new"]))
            for _ in range(self.randint(0, 4))
        ]
        return self.named(
            track_id or self.hot(TRACKS),
            duration_ms=self.mostly(180_000, 0, None, MISSING),
            explicit=self.mostly(False, True, None, MISSING),
            album=self.mostly(album, None, MISSING),
            artists=self.mostly(artists, artists * 2, None, MISSING),
            Extra=self.mostly(MISSING, {"nested": [1, None, 0.5]}, None),
        )

    def item(self, row):
        played_at = row["played_at"]
        offset_timestamp = played_at.astimezone(
            timezone(timedelta(hours=5, minutes=30))
        ).isoformat()
        iso_timestamp = self.choice(
            [played_at.isoformat().replace("+00:00", "Z"), offset_timestamp]
        )
        invalid_timestamps = [
            "",
            None,
            MISSING,
            "2025-02-30T00:00:00Z",
            "2025-03-01",
            "2025-03-01T00:00:00",
        ]
        context_type, uri = self.context()
        return _drop_missing_fields(
            played_at=self.mostly(
                iso_timestamp, "2025-03-01T00:00:00.000Z", *invalid_timestamps
            ),
            track=self.mostly(
                self.track(row["track_id"]), self.track("new track"), MISSING
            ),
            context=self.mostly({"type": context_type, "uri": uri}, None, MISSING),
        )

    def recent(self, plays):
        """Return a batch of plays, about half of which already exist in the fact table."""
        new_plays = [
            play(self.instant(), self.hot(TRACKS), self.hot(LISTENERS))
            for _ in range(90)
        ]
        return plays[:90] + new_plays

    def staging(self, plays):
        rows = []
        for row in _deduplicate_plays(self.recent(plays)):
            payload = json.dumps(self.item(row), ensure_ascii=self.random() < 0.5)
            columns = {
                "batch_id": "staged",
                "ingested_at": self.choice(
                    [parse_utc("2025-09-01T23:59"), parse_utc("2026-03-01T00:00")]
                ),
                "context_uri": self.mostly(row.get("context_uri"), None, ""),
                "payload_json": self.mostly(
                    payload, json.dumps(payload), " " + json.dumps(payload)
                ),
            }
            rows.append(row | columns)
        return rows

    def snapshots(self):
        rows = []
        for batch in range(40):
            listener_id, snapshot_at = self.hot(LISTENERS[:6]), self.instant()
            for time_range in self.sample(TIME_RANGES, self.randint(1, 3)):
                entries = [
                    {
                        "listener_id": listener_id,
                        "time_range": time_range,
                        "rank": rank,
                        "track_id": self.hot(TRACKS),
                        "payload_json": json.dumps(self.track() or {}),
                    }
                    for rank in self.sample(range(1, 9), self.randint(1, 6))
                ]
                for retry, minutes in enumerate([0, 0, 5, 45][: self.mostly(1, 2, 4)]):
                    ingested_at = snapshot_at + timedelta(minutes=minutes)
                    metadata = {
                        "batch_id": f"s{batch}-{retry}",
                        "ingested_at": ingested_at,
                    }
                    rows += [entry | metadata for entry in entries]
        return rows

    def landed(self, page):
        """Return 0-3 copies of a page, possibly with an empty or malformed body or a 429 status."""
        body = self.mostly(page["body"], *EMPTY_BODIES, *MALFORMED_BODIES)
        status = self.mostly(200, 200, 200, 429)
        return [page | {"body": body, "status_code": status}] * self.mostly(1, 0, 2, 3)

    def play_pages(self, plays):
        pages, recent_plays = [], self.recent(plays)
        for batch in range(30):
            listener_id = self.choice(recent_plays)["listener_id"]
            listener_plays = [
                row for row in recent_plays if row["listener_id"] == listener_id
            ]
            metadata = {
                "listener_id": listener_id,
                "fetched_at": parse_utc(f"2025-09-0{self.randint(1, 3)}"),
            }
            cursor = None
            for page_no in range(self.randint(1, 3)):
                page_size = self.choice([50, 50, 50, 49, 2])
                items = [
                    self.mostly(self.item(self.choice(listener_plays)), None)
                    for _ in range(page_size)
                ]
                previous_cursor = cursor
                cursor = self.mostly(f"c{page_no}", "", None)
                response = {"items": items, "cursors": {"before": cursor}}
                body = json.dumps(response, indent=self.mostly(None, 1))
                request_cursor = (
                    self.mostly(previous_cursor, None, "other") if page_no else None
                )
                columns = {
                    "page_no": page_no,
                    "before_cursor": request_cursor,
                    "body": body,
                }
                pages += self.landed(make_page([], f"b{batch}", **metadata, **columns))
        self.shuffle(pages)
        return pages

    def list_pages(self, item_factory):
        pages = []
        for batch_id in ["s0-0", *(f"l{n}" for n in range(20))]:
            metadata = {
                "listener_id": self.hot(LISTENERS),
                "fetched_at": self.instant(),
            }
            for time_range in TIME_RANGES:
                items = [item_factory() for _ in range(self.randint(0, 8))]
                pages += self.landed(
                    make_page(items, batch_id, time_range=time_range, **metadata)
                )
        return pages
