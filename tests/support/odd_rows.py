"""Edge-case rows for every input table: boundary values, ties and malformed records.

All data is synthetic, including the deliberately corrupted JSON and CSV text.
"""

import json
from datetime import date, datetime
from itertools import count, product
from pathlib import Path

from tests.support.rows import (
    NAN,
    BASE_TIME,
    Record,
    append_input_files,
    feature,
    time_after,
    make_message,
    make_quake,
    response,
    swarm,
)
from tremorlake.schema import NUMBER, RAW_COLUMNS, RAW_TYPES, TEXT

EDGE_CASE_PLACES = [
    None,
    "",
    "NA",
    "Ridge,",
    "Ridge, ",
    " padded ",
    "A, B, Norland",
    "7 km SSW of Birch,  Norland ",
    "7 km SSW of Birch, Norland",
    "12345 km N of Far, NORLAND",
    "0 km E of Cedar, Nórland",
    "0 km E of Cedar, Nórland",
    'the "old" mine\\, Southia',
    'ends in a backslash\\"',
    "two\nlines, Southia\n",
    "carriage\r\nreturn\r, Southia",
    "# not a comment",
    "\U0001f30b vent, ￮",
    "x" * 5000 + ", *",
]


def quakes() -> list[Record]:
    """Build edge-case rows for the raw catalogue."""
    mags = [None, NAN, -0.5, 2.49, 2.5, 2.55, 4.0, 4.5, 5.0, 5.5, 6.0, 7.0, 7.5, 7.51]
    depths = [
        None,
        NAN,
        -10.0,
        -10.1,
        -0.0,
        49.9,
        50.0,
        70.0,
        70.1,
        300.0,
        300.1,
        800.0,
        800.1,
    ]
    latitudes = [None, -90.0, -5.0, -0.5, 5.0, 90.0, 90.1]
    boundary_positions = product(latitudes, [NAN, -180.0, 179.9, 180.0, 181.0])
    times = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
        datetime(1970, 1, 1),
        datetime(2019, 12, 31, 23, 59, 59, 999_000),
        *(datetime(year, 1, 1) for year in (2020, 2021, 2026)),
        datetime(2025, 12, 31, 23, 59, 59, 999_000),
    ]
    missing_values = {TEXT: "", NUMBER: NAN}
    return [
        *(
            make_quake(
                f"m{n}",
                mag=mag,
                depth_km=depth,
                time=time_after(hours=n),
                place="X, Thirmoplo",
            )
            for n, (mag, depth) in enumerate(product(mags, depths))
        ),
        *(
            make_quake(f"p{n}", place=place, sig=n % 3)
            for n, place in enumerate(EDGE_CASE_PLACES)
        ),
        *(
            make_quake(f"c{n}", latitude=latitude, longitude=longitude, net=f"n{n % 3}")
            for n, (latitude, longitude) in enumerate(boundary_positions)
            for _ in range(3)
        ),
        *(
            make_quake(f"t{n}", time=time, tsunami=1, depth_km=400.0)
            for n, time in enumerate(times)
        ),
        *(
            make_quake(f"u{n}", time=time, tsunami=2, net="bb")
            for n, time in enumerate(times)
        ),
        *(
            make_quake(
                f"g{n}",
                gap=gap,
                nst=50.0 + n,
                rms=n / 4,
                status="REVIEWED",
                types=",a,b,a,",
            )
            for n, gap in enumerate([0.0, 180.0, 180.5, 360.0, 361.0, -1.0])
        ),
        dict.fromkeys(RAW_COLUMNS) | {"id": "all null"},
        {name: missing_values.get(dtype) for name, dtype in RAW_TYPES.items()}
        | {"id": "all gaps"},
        make_quake("revised", updated=None, mag=9.0, ids=",revised,twin,"),
        make_quake("revised", mag=5.0, ids="twin,ghost", types="b"),
        make_quake("revised", mag=5.1, ids="twin,ghost", types=",,"),
        make_quake(
            "twin",
            ids=",twin,twin, padded,",
            net="bb",
            time=time_after(seconds=16),
            nst=9.0,
        ),
        make_quake("withdrawn", status="deleted"),
        make_quake("undated", updated=None),
        make_quake(""),
        make_quake("swapped", latitude=20.0, longitude=10.0, place="X, Thirmoplo"),
        make_quake("twin\0", ids="unrelated"),
        *swarm("s", 80, centre=(-20, 180), degrees=0.3, days=3),
    ]


def responses() -> list[Record]:
    """Build edge-case feed responses."""
    valid_body = json.dumps({"features": [feature("lost")]})
    malformed_features = [
        feature("n/a", mag="n/a", sig="n/a", depth_km="n/a", time="n/a", gap=""),
        feature("short") | {"geometry": {"coordinates": [1, 2]}},
        feature("nowhere") | {"geometry": None},
        feature("bare") | {"properties": None},
        {"id": "only an id"},
        feature(None),
        None,
    ]
    december = {"start_date": date(2022, 12, 1), "end_date": date(2022, 12, 31)}
    return [
        response(
            1,
            [
                feature(f"p{n}", place=place, rms=None)
                for n, place in enumerate(EDGE_CASE_PLACES)
            ],
        ),
        response(2, malformed_features),
        response(
            3,
            [
                feature("revised", updated=time_after(days=1)),
                feature("twin", updated=None),
            ],
        ),
        response(
            4,
            [feature("undated", updated=None, time=datetime(2024, 12, 31, 23, 59, 59))],
        ),
        response(5, valid_body[:-1], request_id=50, **december),
        response(
            6, [feature("first"), feature("first", mag=6)], request_id=50, **december
        ),
        response(7, [feature("second", mag=8)], request_id=50, **december),
        response(8, [feature("other month")], request_id=50),
        response(9, valid_body, status_code=503, start_date=date(2021, 5, 9)),
        response(10, None, status_code=None),
        response(11, [feature("early")], start_date=date(2019, 1, 1)),
        *(
            response(20 + n, body)
            for n, body in enumerate(
                [
                    None,
                    "",
                    "{}",
                    "[]",
                    "null",
                    "<html>",
                    '{"features":null}',
                    '{"features":7}',
                ]
                + [
                    valid_body + "}",
                    valid_body + valid_body,
                    f"[{valid_body}]",
                    f" {valid_body}\n",
                    "{'features':[]}",
                ]
            )
        ),
    ]


def messages() -> list[Record]:
    """Build update messages, duplicating every fifth one to simulate redelivery."""
    message_ids = count(1)

    def make_update(event_id: str, **fields: object) -> Record:
        return make_message(next(message_ids), event_id, **fields)

    updates = [
        *(
            make_update(f"p{n}", place=place, mag=6.0 - n / 8)
            for n, place in enumerate(EDGE_CASE_PLACES)
        ),
        make_update("revised", mag=4.4, status="automatic"),
        make_update("revised", mag=4.6),
        make_update(
            "revised", mag=4.5, updated=time_after(hours=2), time=time_after(hours=1)
        ),
        make_update("revised", mag=9.0, updated=None),
        make_update("moved", place="X, Eastia", mag=6.5, status="automatic", net=""),
        make_update(
            "moved", place="X, Westia", mag=NAN, updated=time_after(days=1), tsunami=1
        ),
        make_update("gone", place="X, Lonia", mag=5.0),
        make_update("gone", status="deleted", mag=7.0, updated=time_after(days=1)),
        make_update("back", status="deleted", time=None),
        make_update("back", updated=time_after(days=2), time=None, mag=6.0),
        make_update("withdrawn", updated=BASE_TIME),
        make_update("twin", status="deleted"),
        make_update("undated"),
        make_update("undated", updated=None),
        make_update("on time", received_at=time_after(hours=24)),
        make_update("late", received_at=time_after(hours=24, milliseconds=1), mag=6.0),
        make_update("epoch", time=datetime(1969, 12, 31, 23, 30)),
        make_update("empty") | {"properties": None},
        make_update("nowhere") | {"geometry": None},
        make_update("short") | {"geometry": {"coordinates": [1.0]}},
        # One session of events spaced exactly at the session gap, then an event just beyond it.
        *(
            make_update(f"chain{n % 4}", latitude=-0.5, time=time_after(hours=6 * n))
            for n in range(7)
        ),
        make_update("apart", latitude=-0.5, time=time_after(hours=42, milliseconds=1)),
        *(
            make_update(
                f"s{n % 35}",
                **{name: event[name] for name in ("time", "latitude", "mag", "net")},
            )
            for n, event in enumerate(swarm("live", 120, degrees=1.5, days=4))
        ),
    ]
    return updates + updates[::5]


def make_csv_line(**fields: str) -> str:
    """Build a CSV line from defaults overridden by `fields`. No quoting is applied."""
    defaults = {
        "id": "q",
        "time": "2024-03-10 02:30:00.125",
        "place": '"A, B"',
        "rms": "0.5",
    }
    return ",".join((defaults | fields).get(name, "") for name in RAW_COLUMNS)


def make_csv_lines() -> list[Record]:
    """Build edge-case lines spread across three raw CSV files."""
    lines = [
        ",".join(RAW_COLUMNS),
        make_csv_line(),
        make_csv_line(),
        make_csv_line(
            sig="12.0", tsunami="1", mag="1e0", rms="", updated="2024-02-29 23:59:59"
        ),
        make_csv_line(
            place='" the ""old"" mine\\, Southia "', net="NA", type='""', rms="2"
        ),
        make_csv_line(id="#1", place=" padded "),
        make_csv_line(place='stray "quotes, kept" here'),
        make_csv_line(tsunami='"1'),
        *(make_csv_line(mag=text) for text in ("NaN", "n/a", "?", '"4,6"', "4d")),
        *(
            make_csv_line(time=text)
            for text in ("2023-02-29 00:00:00", "2024-01-01 25:00:00", "2024")
        ),
        "",
        " ",
        make_csv_line(id=""),
        make_csv_line(id='""'),
        make_csv_line(place='"open, quote'),
        make_csv_line(place="lost, quotes"),
        make_csv_line()[:-1],
        make_csv_line() + ",",
    ]
    return [
        {"file_id": n % 3, "line_no": n // 3 + 1, "line": text}
        for n, text in enumerate(lines)
    ]


def filters() -> list[Record]:
    """Build edge cases for saved dashboard filters."""
    filter_configs = [
        {},
        {"countries": [], "years": []},
        {"countries": [None]},
        {"countries": ["*", "norland"]},
        {
            "countries": ["Norland", "Norland", None, "Unknown"],
            "years": [2024, 2024, None, 1970],
        },
        {"years": [1999]},
        {"mag_min": 4.5, "mag_max": 4.5},
        {"mag_min": 7.0, "mag_max": 4.5},
        {"mag_min": NAN, "depth_max": 70.0},
        {"depth_min": 70.0, "mag_max": 7.0},
        {"depth_min": -0.0, "depth_max": 0.0},
    ]
    return [{"filter_id": n} | config for n, config in enumerate(filter_configs)]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all five input tables to `data_dir` and return its path."""
    return append_input_files(
        data_dir,
        raw_quakes=quakes(),
        feed_responses=responses(),
        quake_updates=messages(),
        raw_csv_lines=make_csv_lines(),
        dashboard_filters=filters(),
    )
