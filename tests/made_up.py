"""Small input tables for tests. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import Tables

ID = pa.int64()
SMALL = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us")
COLUMNS = {
    "reviews": {
        "review_id": ID,
        "user_id": ID,
        "business_id": ID,
        "stars": SMALL,
        "posted_at": TIME,
        "text": TEXT,
        "useful": SMALL,
        "funny": SMALL,
        "cool": SMALL,
    },
    "review_archive": {"review_id": ID, "posted_at": TIME, "text": TEXT},
    "review_lines": {"line_id": ID, "line": TEXT},
    "review_dump": {"line_no": ID, "json_line": TEXT},
    "review_updates": {
        "change_id": ID,
        "review_id": ID,
        "business_id": ID,
        "is_deleted": pa.bool_(),
        "stars": SMALL,
        "text": TEXT,
        "changed_at": TIME,
        "received_at": TIME,
    },
    "businesses": {
        "business_id": ID,
        "business_name": TEXT,
        "city": TEXT,
        "categories": pa.list_(TEXT),
    },
    "line_pairs": {"pair_id": ID, "left_id": ID, "right_id": ID},
    "review_vectors": {"vector_id": ID, "features": pa.list_(pa.float64())},
    "saved_centroids": {"cluster_id": ID, "term": TEXT, "weight": pa.float64()},
    "stop_words": {"word": TEXT},
    "run_requests": {
        "request_id": ID,
        "method_code": TEXT,
        "n_clusters": TEXT,
        "n_iterations": TEXT,
    },
}

TOPICS = [
    "pizza crust cheese oven slice sauce café".split(),
    "room bed lobby towel pool night 味店".split(),
    "car tyre brake oil garage engine шина".split(),
]
FILLER_WORDS = "the and good very dont 2 x_y".split()
LARGE_ID_OFFSET = 2**40


def to_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the named table's schema from tuples or (possibly partial) dicts."""
    columns = COLUMNS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def write_tables(directory: Path, rows: dict[str, list]) -> Tables:
    """Write all input tables as Parquet. Tables missing from `rows` are written empty."""
    directory.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            to_arrow_table(name, rows.get(name, [])), directory / f"{name}.parquet"
        )
    return Tables(directory)


def generate_topic_text(rng: random.Random, topic: int, length: int) -> str:
    """Generate a text of `length` lowercase words, sampled mostly from one topic."""
    rare_words = [f"rare{rng.randrange(60)}"]
    return " ".join(
        rng.choices(
            TOPICS[topic % len(TOPICS)] * 3 + FILLER_WORDS + rare_words, k=length
        )
    )


def _generate_raw_text(rng: random.Random, topic: int) -> str:
    body = generate_topic_text(rng, topic, rng.randrange(50, 70))
    return f"Don't,  GO!\t{body}\r\nso...far 👍 a\xa0b É É\x0bz"


def _generate_review_lines(rng: random.Random) -> list[tuple]:
    typical = [generate_topic_text(rng, i, rng.randrange(12, 30)) for i in range(45)]
    edge_cases = [
        "",
        "   ",
        " ",
        " pizza  oven ",
        "a\t ",
        "Pizza bed",
        "oil " * 300,
        "￿ 😀 ｚ",
    ]
    duplicates = [typical[0]] * 25
    return [
        (LARGE_ID_OFFSET * (n % 3 - 1) + n, line)
        for n, line in enumerate(typical + edge_cases + duplicates)
    ]


def _reviews(rng: random.Random) -> list[tuple]:
    timestamps = [
        "2021-01-31T23:59",
        "2021-02-01",
        "2022-12-31T23:30",
        "2023-01-01",
        "2023-03-12T02:30",
    ]
    texts = [_generate_raw_text(rng, i) for i in range(42)]
    texts += [
        None,
        "",
        "?! ...",
        generate_topic_text(rng, 0, 50),
        generate_topic_text(rng, 1, 51),
        "the and " * 30,
        texts[0],
    ]
    rows = [
        (
            LARGE_ID_OFFSET + i,
            rng.choice([1, 2, 3, None]),
            rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 99, None]),
            rng.choice([1, 2, 3, 5, 0, 7, None]),
            rng.choice([*map(datetime.fromisoformat, timestamps), None]),
            text,
            rng.choice([0, 2**31 - 1, None]),
            0,
            None,
        )
        for i, text in enumerate(texts)
    ]
    return rows + [rows[3]] * 25


def _generate_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(48):
        changed_at = datetime(2024, 1, 28, 23) + timedelta(days=7 * rng.randrange(7))
        delay = rng.choice(
            [timedelta(0), timedelta(1), timedelta(1, 0, 1), timedelta(30)]
        )
        text = rng.choice(
            [_generate_raw_text(rng, i)] * 6 + [None, "short", "the and " * 30]
        )
        review_id = LARGE_ID_OFFSET + rng.choice(
            [3, 3, 3, 3, 45, 46, 70, 71, rng.randrange(60)]
        )
        is_deleted = rng.random() < 0.2
        rows.append(
            (review_id, 1, is_deleted, None, text, changed_at, changed_at + delay)
        )
    updates = [
        (LARGE_ID_OFFSET + n, *row)
        for n, row in enumerate(sorted(rows, key=lambda row: row[-1]))
    ]
    return updates + updates[:6] + [updates[9]] * 20


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    def make_line(**overrides: object) -> str:
        defaults = {
            "review_id": rng.randrange(10**12),
            "text": _generate_raw_text(rng, 0),
            "stars": 4,
        }
        return json.dumps(
            {
                **defaults,
                "date": "2020-02-29",
                "business_id": LARGE_ID_OFFSET,
                **overrides,
            }
        )

    lines = [
        *[
            make_line(review_id=id_)
            for id_ in (7, 7, 7, "7", 7.0, None, True, 2**63 - 1, 2**63, -1)
        ],
        *[
            make_line(review_id=8, text=text)
            for text in (None, 5, ["a"], {"text": "a"}, "", "later")
        ],
        *[
            make_line(stars=stars)
            for stars in ("4", 4.5, 2**31, None, [4], {"n": 4}, False)
        ],
        *[
            make_line(date=date)
            for date in ("2021-02-30", "2021-2-3", "2021-02-03 ", "3/2/2021", 2021)
        ],
        *[
            make_line(date="2021-02-03\n"),
            make_line(business_id="1"),
            make_line(reply={"review_id": 1}, seal=3),
        ],
        *[
            f" {make_line()} ",
            make_line()[:-9],
            make_line() + " x",
            make_line() + make_line(),
            make_line() + "]",
            make_line() + ",{}",
        ],
        *[
            f"[{make_line()}]",
            make_line()[:-1] + ",}",
            make_line(cool=float("nan")),
            make_line().replace('"', "'"),
        ],
        *[
            "",
            " ",
            "null",
            "7",
            '"text"',
            "{}",
            '{"reply": {"review_id": 9, "text": "a"}}',
        ],
    ]
    return [(LARGE_ID_OFFSET + i, text) for i, text in enumerate(lines)][::-1]


def _generate_vectors(rng: random.Random) -> list[tuple]:
    typical = [
        [rng.gauss(4 * (axis == n % 3), 0.7) for axis in range(8)] for n in range(150)
    ]
    nan, infinity = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [1.0] * 7,
        [1.0] * 9,
        *([1.0] * 7 + [x] for x in (None, nan, -infinity)),
    ]
    return list(
        enumerate(
            typical + [typical[0]] * 40 + [[1e3] * 8] + invalid, start=LARGE_ID_OFFSET
        )
    )


def _generate_centroids() -> list[tuple]:
    rows = [(5, "never", 40.0), (5, "seen", 40.0)]
    for cluster_id, topic in ((-2, 0), (3, 1), (9, 1), (LARGE_ID_OFFSET, 2)):
        terms = TOPICS[topic] + FILLER_WORDS
        rows += [
            (cluster_id, term, 2.5 - i // 2 * 0.375) for i, term in enumerate(terms)
        ]
    return rows


def generate_edge_case_rows() -> dict[str, list]:
    """Generate rows with nulls, duplicates, hot keys, ties, empty texts and IDs beyond 32 bits."""
    rng = random.Random(7)
    lines = _generate_review_lines(rng)
    pair_line_ids = (
        [line_id for line_id, _ in lines[40:56]] + [lines[0][0]] * 8 + [None, 12345]
    )
    return {
        "review_lines": lines,
        "reviews": _reviews(rng),
        "review_updates": _generate_updates(rng),
        "review_dump": _generate_export_lines(rng),
        "review_vectors": _generate_vectors(rng),
        "saved_centroids": _generate_centroids(),
        "line_pairs": [
            (n, rng.choice(pair_line_ids), rng.choice(pair_line_ids))
            for n in range(120)
        ],
        "businesses": [
            (1, 'Zo "Vel" \\ café/😀\n', "Aston", ["Food", "Bars", "Food", None]),
            (2, None, "Aston", []),
            (3, "Twin", "ASTON", None),
            (4, "Twin", None, [None]),
            (5, "", "", ["Bars", "bars"]),
            (6, "Six", "Brig", ["Cars"]),
            (7, "Seven", "Brig", ["Cars"]),
            (8, "Unreviewed", "Crewe", ["Food"]),
        ],
        "stop_words": [
            (w,) for w in ("THE", "and ", "Don't", "the", "--", "", None, "very good")
        ],
        "run_requests": [
            (1, "W", "3", "2"),
            (2, "W", "003", "2"),
            (3, "T", "2147483647", "1"),
            (4, "K", "2", "3"),
            (5, "B", "1", "2147483647"),
            (6, "w", "3", "2"),
            (7, None, None, None),
            (8, "G", "3", "2"),
            (9, "W", "2147483648", "x"),
            (10, "W", "3\n", "2"),
            (11, "T", "٣", "2"),
            (12, "K", "+3", "2"),
            (13, "K", "3", "0"),
            (14, "B", "3", ""),
        ],
    }
