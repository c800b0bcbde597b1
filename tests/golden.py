"""Golden dataset: eight synthetic catalog records, ten log events, and the expected warehouse contents."""

import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from playmart.jobs.etl import DEFAULT_LOG_PATHS, InputSource
from tests.samples import write_files


def _song(song_id, title, duration, year, artist_id, artist_name, **extra_fields):
    fields = {"title": title, "artist_id": artist_id, "artist_name": artist_name}
    return {
        "num_songs": 1,
        "song_id": song_id,
        "duration": duration,
        "year": year,
        **fields,
        **extra_fields,
    }


def _play(ts, user, level, session_id, artist, song, length, **extra_fields):
    fields = {"artist": artist, "song": song, "length": length}
    return {
        "page": "NextSong",
        "ts": ts,
        **user,
        "level": level,
        "sessionId": session_id,
        **fields,
        **extra_fields,
    }


_OSLO = {"artist_location": "Oslo", "artist_latitude": 59.91, "artist_longitude": 10.75}
_KIM = {"userId": "1", "firstName": "Kim", "lastName": "Lee", "gender": "F"}
_SAM = {"userId": 2, "firstName": "Sam"}
_ANONYMOUS_USER = {"userId": ""}

SONGS = [
    _song("SO1", "Alpha", 200.12345, 2001, "AR1", "Ann", **_OSLO),
    _song("SO1", "Alpha", 200.12345, 2001, "AR1", "Ann", **_OSLO),
    _song("SO1", "Alpha", 200.12345, 2002, "AR1", "Ann", **_OSLO),
    _song(
        "SO2",
        "Beta",
        180.5,
        0,
        "AR1",
        "Ann feat. Bo",
        artist_location="",
        artist_latitude=None,
    ),
    _song("SO3", "Alpha", 99.0, 1999, "AR2", "Cy"),
    _song("SO4", "Alpha", 99, 1999, "AR2", "Cy", unknown_key=True),
    _song(None, "Gamma", 50.0, 2010, "AR3", "Dié"),
    _song("SO5", "Delta", 70.0, 2011, "AR4", None),
]

EVENTS = [
    _play(
        1541203200100,
        _KIM,
        "free",
        10,
        "Ann",
        "Alpha",
        200.12345,
        location="X",
        userAgent="UA",
        registration=1e12,
    ),
    _play(
        1541203200900,
        _KIM,
        "free",
        10,
        "Ann",
        "Alpha",
        200.12345,
        location="X",
        userAgent="UA",
        itemInSession=1,
    ),
    _play(1541332800000, _KIM, "paid", 11, "Cy", "Alpha", 99.0),
    _play(1541203199999, _SAM, "free", 20, "Ann feat. Bo", "Beta", 180.5),
    _play(1541206800000, _SAM, "free", 20, "Ann", "Alpha", 200.12346),
    _play(1541210400000, _SAM, "free", 20, "Dié", "Gamma", 50.0),
    _play(1541214000000, _SAM, "free", 20, None, "Delta", 70.0),
    {
        "page": "Home",
        "ts": 1541217600000,
        **_ANONYMOUS_USER,
        "auth": "Logged Out",
        "level": "free",
        "sessionId": 30,
    },
    _play(1546214400000, _ANONYMOUS_USER, "free", 31, "Nobody", "Nothing", 1.0),
    _play(1541375999999, _SAM, "free", 21, "Ann feat. Bo", "Beta", 180.5),
]

ROW_COUNTS = [10, 8, 6, 3, 6, 5, 8]

# The first two plays fall in the same second; the third matches two song ids. The plays with a slightly
# different length or a null artist are unmatched.
FACTS = [
    (datetime(2018, 11, 2, 23, 59, 59), 2, "free", "SO2", "AR1", 20, None, None),
    (datetime(2018, 11, 3, 0, 0, 0), 1, "free", "SO1", "AR1", 10, "X", "UA"),
    (datetime(2018, 11, 3, 2, 0, 0), 2, "free", None, "AR3", 20, None, None),
    (datetime(2018, 11, 4, 12, 0, 0), 1, "paid", "SO3", "AR2", 11, None, None),
    (datetime(2018, 11, 4, 12, 0, 0), 1, "paid", "SO4", "AR2", 11, None, None),
    (datetime(2018, 11, 4, 23, 59, 59), 2, "free", "SO2", "AR1", 21, None, None),
]

# SO1 has two song rows and shares its title with SO3 and SO4. The first play of Beta is still on Friday.
WEEKEND_CHART = [("Alpha", 4), ("Beta", 1)]


def delivery(
    folder: Path, events: Sequence[str] = (), songs: Sequence[str] = ()
) -> InputSource:
    """Write the golden input files, plus any extra event and song lines."""
    song_files = {
        f"A/{index}/song.json": [line]
        for index, line in enumerate([*map(json.dumps, SONGS), *songs])
    }
    log_files = {"2018/11/events.json": [*map(json.dumps, EVENTS), *events]}
    logs_dir = write_files(folder / "logs", log_files)
    songs_dir = write_files(folder / "songs", song_files)
    return InputSource(logs_dir, songs_dir, DEFAULT_LOG_PATHS)
