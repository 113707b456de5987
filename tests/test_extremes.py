"""Tests that no job fails on data type boundary values, such as those from a faulty clock or counter."""

import itertools
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from playmart.jobs import JOBS
from tests.support import (
    MONDAY_MS,
    make_event,
    make_log_line,
    make_song_record,
    make_songplay,
    write_dataset,
)

EXTREME_INTEGERS = [-(2**63), -(2**53), -1, MONDAY_MS, 2**53, 2**63 - 1]
EXTREME_DURATIONS = [-1e308, -0.0, 5e-324, 200.5, 1e308]
EXTREME_TIMESTAMPS = [
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2300, 1, 1),
]
PAGES = ["NextSong", "Upgrade", "SubmitUpgrade"]


def test_every_job_runs_on_extreme_values(spark, tmp_path):
    events = [
        {"ts": ts, "length": length, "page": page, "userid": user, "sessionid": user}
        for ts, length, page, user in itertools.product(
            EXTREME_INTEGERS, EXTREME_DURATIONS, PAGES, [-(2**63), 2**63 - 1]
        )
    ]
    songs = [
        make_song_record(
            song_id=f"S{seconds}", duration=seconds, title="tune", year=-(2**31)
        )
        for seconds in EXTREME_DURATIONS
    ]
    dataset = write_dataset(
        tmp_path,
        log_lines=[
            {"path": "log", "line_no": 2**63 - 1 - n, "line": make_log_line(**row)}
            for n, row in enumerate(events)
        ],
        staging_logs=[
            make_event(**row, batch_no=batch_no)
            for row in events
            for batch_no in (-(2**31), 2**31 - 1)
        ],
        staging_songs=[*songs, make_song_record()],
        dw_songs=songs,
        dw_artists=[{"artist_id": "A1", "name": "Band"}],
        dw_songplays=[
            make_songplay(start_time=timestamp, songplay_id=-(2**63))
            for timestamp in EXTREME_TIMESTAMPS
        ],
        dw_time=[{"start_time": timestamp} for timestamp in EXTREME_TIMESTAMPS[:2]],
    )

    def run_job(job) -> None:
        job(spark, dataset).write.format("noop").mode("append").save()

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_job, job) for name, job in JOBS.items()}
    assert {
        name: str(future.exception())
        for name, future in futures.items()
        if future.exception()
    } == {}
