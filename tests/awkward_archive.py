"""A small synthetic dataset in which nearly every row is an edge case."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from forumlake.sources.snapshot import SCHEMAS
from forumlake.tables import SUBMISSION_FLAGS
from tests.support import (
    DAY,
    NEW_YEAR,
    arrow_table,
    comment,
    number_lines,
    submission,
    zstd_frame,
)

SUBREDDITS = [
    "AskZorvia",
    "AskZorvia",
    "askzorvia",
    "kelmball",
    "kelmball ",
    "0042",
    "null",
    "",
]
AUTHORS = [
    "Brindle_Voxmoth",
    "ann",
    "Ann",
    "bo",
    "cy",
    "dee",
    "ｚｅｄ",
    "🙂",
    "[deleted]",
    "",
]
TEXTS = [
    "",
    "  padded  ",
    "Cats were running",
    "GARDEN-gate mygarden the cat's gardening",
    'a\tb\r\n"quoted" back\\slash',
    "# not a comment",
    "Café cafe\u0301 привет 庭の猫 🌱\u2028\u0085next",
    "snake_case 2022 ponies",
    "\\N",
]
TIMES = [
    0,
    -1,
    NEW_YEAR - 1,
    NEW_YEAR,
    NEW_YEAR + 1_800,
    NEW_YEAR + 3_601,
    NEW_YEAR + 70 * DAY,
]
SCORES = [-5, 0, 1, 100, 101, 2**40]
BAD_LINES = [
    "",
    " \t\r",
    "[1]",
    "null",
    '{"id":"x"',
    '{"id":"x"}{"id":"y"}',
    '{"id":null}',
]


def write_edge_case_archive(folder: Path) -> None:
    rng = random.Random(7)
    files = _dump_files(rng)
    singleton_comments = [
        comment(f"lone{n}", submission_id=f"gone{n}", parent_id=f"gone{n}")
        for n in range(80)
    ]
    singleton_comments += [
        comment(f"on{n}", submission_id=f"link{n}", parent_id=f"link{n}")
        for n in range(90)
    ]
    _write_tables(
        folder,
        forum_comments=[_random_comment(rng, n) for n in range(400)]
        + singleton_comments,
        forum_submissions=[_random_submission(rng, f"s{n}") for n in range(8)]
        + _link_posts(),
        forum_subreddits=[
            ("AskZorvia", "t5_a", 10, "public"),
            ("kelmball", None, None, None),
            ("0042", "t5_a", 0, ""),
            ("silent", "t5_b", 3, "private"),
        ],
        staged_submissions=_make_staged_rows(rng),
        dump_lines=number_lines(files),
        dump_archives=[
            (name, _encode_dump_file(name, lines)) for name, lines in files.items()
        ],
        saved_searches=list(
            enumerate(["gardens", "cat RUNS", "the", "", None, "café", "cats"])
        ),
        stop_words=[("the",), ("were",), ("s",), ("a",)],
    )


def write_empty_archive(folder: Path) -> None:
    _write_tables(folder, **dict.fromkeys(SCHEMAS, ()))


def _write_tables(folder: Path, **tables) -> None:
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet")


def _random_comment(rng: random.Random, n: int) -> dict:
    submission_id = rng.choice([f"s{rng.randrange(14)}"] * 8 + ["", None])
    return comment(
        f"c{n}",
        text=rng.choice([*TEXTS, None]),
        submission_id=submission_id,
        parent_id=rng.choice(
            [submission_id] * 3 + [f"c{rng.randrange(420)}"] * 8 + [f"c{n}", "", None]
        ),
        subreddit=rng.choice([*SUBREDDITS, None]),
        author=rng.choice([*AUTHORS, None]),
        score=rng.choice([*SCORES, None]),
        created_utc=rng.choice([*TIMES, NEW_YEAR + 300 * DAY, None]),
    )


def _random_submission(rng: random.Random, submission_id: str | None) -> dict:
    return submission(
        submission_id,
        author=rng.choice(AUTHORS),
        created_utc=rng.choice(TIMES),
        domain=rng.choice(["", "Site.example", "site.example", "ÉCOLE.example"]),
        is_self=rng.choice([False, False, True, None]),
        num_comments=rng.randrange(50),
        score=rng.choice(SCORES),
        subreddit=rng.choice(SUBREDDITS),
        title=rng.choice(TEXTS),
        upvote_ratio=rng.random(),
        url=None,
    )


def _link_posts() -> list[dict]:
    rng = random.Random(8)
    urls = ["http://a.example", "http://A.example", "http://a.example ", "", None]
    return [
        _random_submission(rng, f"link{n}")
        | {
            "url": rng.choice([*urls, f"once{n}"]),
            "url_overridden_by_dest": rng.choice(urls[2:]),
        }
        for n in range(90)
    ]


def _make_staged_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(90):
        row = _random_submission(
            rng, rng.choice([f"s{rng.randrange(40)}"] * 9 + [None])
        )
        row |= {name: rng.choice([0, 1] * 10 + [2, None]) for name in SUBMISSION_FLAGS}
        rows.append(row | {"title": rng.choice([*TEXTS, None])})
    return rows + rows[:15]


def _dump_files(rng: random.Random) -> dict[str, list[str]]:
    def make_json_line(prefix: str) -> str:
        timestamp = rng.choice(TIMES)
        fields = {
            "body" if prefix == "c" else "title": rng.choice(
                [*TEXTS, "gar\0den", None]
            ),
            "link_id": rng.choice(["t3_s1", "t3_s9", "s12", "a_b_c", "t3_"]),
            "parent_id": rng.choice(["t1_c1", 123, None]),
            "subreddit": rng.choice([*SUBREDDITS, "n\0ew", None]),
            "subreddit_subscribers": rng.randrange(100),
            "subreddit_type": "public",
            "author": rng.choice(AUTHORS),
            "score": rng.choice([*SCORES, *SCORES, None, "7", 2.5]),
            "over_18": rng.choice([True, False] * 8 + [1]),
            "upvote_ratio": rng.choice([1, 0.25, 1e-7]),
            "created_utc": rng.choice(
                [timestamp, timestamp + 0.9, str(timestamp)] * 4
                + ["", None, "soon", True]
            ),
            "extra": {"id": "nested", "score": "high"},
        }
        sampled_fields = {
            key: value for key, value in fields.items() if rng.random() < 0.9
        }
        id_number = rng.randrange(380, 440) if prefix == "c" else rng.randrange(12)
        record_id = rng.choice(["%s%d"] * 6 + ["%s\0%d", '%s"%d', "%s%d "]) % (
            prefix,
            id_number,
        )
        return json.dumps(
            {"id": record_id, **sampled_fields}, ensure_ascii=rng.random() < 0.5
        )

    file_names = [
        "RC_2022-01.zst",
        "RC_2023-01",
        "RC_2023-01_2.zst",
        "RS_2021-12",
        "RS_2023-01.zst",
    ]
    files = {
        name: [make_json_line(name[1].lower()) for _ in range(40)] + BAD_LINES * 2
        for name in file_names
    }
    return files | {
        "RS_2024-05": [" "],
        "rc_2022-01": ['{"id":"ignored"}'],
        "notes.txt": ["hi"],
    }


def _encode_dump_file(file_name: str, lines: list[str]) -> bytes:
    content = "\n".join(lines).encode()
    return (
        zstd_frame(content[:100]) + zstd_frame(content[100:])
        if file_name.endswith(".zst")
        else content
    )
