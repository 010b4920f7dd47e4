"""A small test dataset of edge-case rows.

All data is synthetic, including the user profiles and the deliberately malformed lines.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kithdex.sources.tables import SCHEMAS, table_path

HUB = 7_000_000_000_001
SECOND_HUB = 50
THIRD_HUB = -3
LARGEST_ID = 2**63 - 1
START = datetime(2020, 10, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
_VALID_DATES = [
    "1/1/1996",
    "01/1/1996",
    "12/31/1995",
    "2/29/1992",
    "3/1/1971",
    "2/25/1950",
]
_EDGE_CASE_DATES = [
    *[
        "2/30/1996",
        "1/2/96",
        "6/1/2021",
        "3/1/2022",
        " 3/ +3/01980 ",
        "1/1/0",
        "1/1/10000",
    ],
    *["10/10/1582", "1/2/1999/x", "x/y/2001", "1999-01-02", "null", "1/1/-5"],
    *["a\tb]", "1/1/2000\t"],
]
_TAGS = [
    *[
        "red",
        "Red",
        " red",
        "RED ",
        "reed",
        "blue",
        "",
        " ",
        "a\tb",
        "[x]",
        '"q',
        "back\\slash",
    ],
    *["été", "été", "ÉTÉ", "\U0001f600", "\U0001f600ab", "ｘy"],
    *["line break", "next\u0085", "x" * 300, "a", "ab"],
]


def _generate_friendships(rng: random.Random) -> list[tuple[int, int]]:
    """Generate three overlapping hubs, random edges, a clique, clones, a chain and an isolated pair."""
    hub_neighbors = range(100, 180)
    return [
        *((HUB, user) for user in [*hub_neighbors, SECOND_HUB, 1]),
        *((SECOND_HUB, user) for user in hub_neighbors[:60]),
        *((THIRD_HUB, user) for user in hub_neighbors[::2]),
        *(tuple(rng.sample(hub_neighbors, 2)) for _ in range(110)),
        *combinations(range(1, 11), 2),
        *((clone, friend) for clone in range(200, 215) for friend in range(1, 9)),
        *pairwise([10, *range(300, 306)]),
        (LARGEST_ID, 0),
    ]


def _links(rng: random.Random) -> list[tuple]:
    links = [link for a, b in _generate_friendships(rng) for link in ((a, b), (b, a))]
    one_way_links = [(user, HUB) for user in range(2, 40)] + [
        (100, 999),
        (101, 999),
        (HUB, 998),
    ]
    null_links = [(400, None), (1, None), (1, None)]
    return [*links, *one_way_links, *[(1, 2)] * 40, (1, 1), (HUB, HUB), *null_links]


def _split_into_files(lines: list[str], rng: random.Random) -> list[tuple]:
    """Randomly assign lines to files whose names sort differently bytewise and numerically."""
    file_names = ["part-10", "part-2", "Part-3", "é"]
    rows = [
        (rng.choice(file_names), index * 70_001, line)
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_friend_lines(links: list[tuple], rng: random.Random) -> list[str]:
    friend_lists: dict[tuple, list[str]] = {}
    for user, friend in links:
        if friend is not None and rng.random() < 0.95:
            friend_lists.setdefault((user, rng.random() < 0.1), []).append(str(friend))
    lines = [
        f"{user}\t{','.join(friends)}" for (user, _), friends in friend_lists.items()
    ]
    friendless = ["", "7", "7\t", "x\t,,", "\t", "7\t\t8"]
    padded = [" 007 \t+8, 9 ,,\textra", "-3\t-3", "5\t999"]
    malformed = [
        "user\tfriends",
        "1\t2,,3",
        "1\t,2",
        "1\t2.0",
        "1\t2 3",
        "\t1",
        "1\t ",
        "1\t-",
        "1\t٣",
    ]
    overflowing = [
        f"1\t{LARGEST_ID + 1}",
        f"{LARGEST_ID + 1}\t1",
        "1\t2\u0085",
        "1\x0b\t2",
    ]
    return [*lines, *lines[:3], *friendless, *padded, *malformed, *overflowing]


def _generate_profile(user: int, rng: random.Random) -> list:
    return [
        user,
        rng.choice(["Ana", " ana", "ANA", "Bo", ""]),
        rng.choice(["Él", "él ", "Zu"]),
        "1 Some Street",
        rng.choice(["Ash", "ash", "Elm", "b/c", ""]),
        rng.choice(["North", "North", "South", ""]),
        "123",
        "XQ",
        f"user{user}",
        rng.choice(_VALID_DATES * 6 + _EDGE_CASE_DATES),
    ]


def _generate_events(users: list[int], rng: random.Random) -> list[tuple]:
    def timestamp_at(**offset: float) -> datetime:
        return START + timedelta(**offset)

    active_users = [HUB, SECOND_HUB, 1, 2, 100, 101]
    ops = ["add"] * 6 + ["remove"] * 3 + ["ADD", None]
    events = [
        (
            rng.choice(group),
            rng.choice(group),
            rng.choice(ops),
            timestamp_at(hours=rng.randrange(200)),
        )
        for group in [users] * 150 + [active_users] * 250 + [[HUB, 100]] * 150
    ]
    # Gaps of exactly 30 minutes keep a session open for days; one microsecond more closes it.
    events += [
        (500, friend, "add", timestamp_at(minutes=30 * friend)) for friend in range(150)
    ]
    events += [
        (501, n, "add", timestamp_at(minutes=30 * n, microseconds=n // 20))
        for n in range(59)
    ]
    events += [(502, n % 19, "add", timestamp_at(seconds=n)) for n in range(60)]
    # One reciprocal add falls exactly on the 24-hour boundary, the other a microsecond after it.
    events += [(600, 601, "add", START), (601, 600, "add", timestamp_at(hours=24))]
    events += [
        (602, 603, "add", START),
        (603, 602, "add", timestamp_at(hours=24, microseconds=1)),
    ]
    events += [
        (1, None, "add", START),
        (1, 3, "remove", None),
        (4, 5, "add", timestamp_at(days=-20_000)),
    ]
    rows = [
        (event_id, *event, timestamp_at(hours=rng.randrange(220)))
        for event_id, event in enumerate(rng.sample(events, len(events)))
    ]
    return rows + rows[:40] + [rows[0]] * 40


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    links = _links(rng)
    users = sorted({user for user, _ in links})
    profiles = [
        _generate_profile(user, rng)
        for user in [*rng.choices(users, k=300), *[HUB] * 30]
    ]
    profile_rows = [
        [None if v == "" and rng.random() < 0.5 else v for v in row] for row in profiles
    ]
    profile_rows.append([*_generate_profile(2, rng)[:-1], None])
    user_lines = [
        ",".join(map(str, row))
        for row in [*profiles[60:], _generate_profile(77_777, rng)]
    ]
    user_lines += [
        "",
        ",,,",
        "id,a,b,c,d,e,f,g,h,dob",
        "1,a,b,c,d,e,f,g,h,",
        " 03 ,,,,,,,,,,x",
    ]
    records = [
        ",".join(rng.choices(["hot"] * 8 + _TAGS, k=rng.randrange(8)))
        for _ in range(200)
    ]
    records += [
        "",
        ",,",
        ",x",
        "c,,",
        *["hot,red,blue,a,ab"] * 9,
        ",".join(["hot"] * 1100),
    ]
    records += [",".join(_TAGS)] * 3
    index_lines = [
        "red\t[1, 10, 2]",
        "red\t[1, 10, 2]",
        "\t[ 007 ,+8,-9]",
        "a\tb\t[5]",
        "blue\t[]",
    ]
    index_lines += ["", "no tab", "x\t[ ]", "x\t[1,]", "x\t[1,,2]"]
    index_lines += ["x\t1", "x\t[", "x\t[1] ", "x\t"]
    requests = [
        (rng.choice(users), rng.choice([*users, *[HUB] * 30])) for _ in range(300)
    ]
    requests += [
        (None, 1),
        (1, None),
        (1, 1),
        (888, 888),
        (888, 1),
        *[(100, HUB), (2, 1)] * 20,
    ]
    typos = ["rde", "bleu", "blueish", "\U0001f601", "\U0001f600b", "ete"]
    typos += ["x" * 298 + "y", "z", "qq"]
    terms = [*["hot"] * 8, *_TAGS, None]
    searches = [
        (rng.choices(terms, k=n % 4), rng.choices(terms, k=n % 3)) for n in range(70)
    ]
    searches += [
        (None, None),
        ([None], []),
        (["hot"] * 3, None),
        (typos, None),
        (["hot", "?"], []),
    ]
    texts = [
        None,
        "",
        " ,\t",
        "One two,two\r\nthree. four\x0bfive",
        *["the same text"] * 40,
    ]
    return {
        "friend_lines": _split_into_files(_generate_friend_lines(links, rng), rng),
        "user_lines": _split_into_files(user_lines, rng),
        "record_lines": _split_into_files(records, rng),
        "index_lines": _split_into_files(index_lines, rng),
        "friend_links": links,
        "user_profiles": [(3 * index, *row) for index, row in enumerate(profile_rows)],
        "link_events": _generate_events(users, rng),
        "pair_requests": [(index, *row) for index, row in enumerate(requests)],
        "saved_searches": [(index, *row) for index, row in enumerate(searches)],
        "documents": [(7 * index - 30, text) for index, text in enumerate(texts)],
    }


TABLES = _generate_tables(random.Random(1))


def write_rows(path: str | Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the named table."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to a data directory. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_rows(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)
