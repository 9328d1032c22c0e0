"""Small synthetic input tables containing dirty data and edge cases.

Values are drawn from short lists, so ties, duplicates and boundary cases are common. Keys are
skewed: one subscriber, title, request and filename each account for about a third of their table.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

# Month and week boundaries, report run dates, and the start of daylight saving time in New York.
DAYS = [
    date.fromisoformat(day)
    for day in (
        "2023-10-20 2023-11-15 2023-11-30 2023-12-31 2024-01-01 2024-01-07 2024-01-08 2024-01-14 "
        "2024-01-15 2024-01-15 2024-01-29 2024-01-30 2024-01-31 2024-02-04 2024-02-05 2024-02-13 "
        "2024-02-29 2024-03-01 2024-03-10 2024-03-18 2024-03-31 2024-04-01"
    ).split()
]
HIGH_VOLUME_DAYS = DAYS[-6:-3]
NAMES = ["Ann", "ann", " Ann", "", "Zoë", "\U0001f600", "\uff21", None]
PLANS = [
    "premium",
    "premium",
    "PREMIUM",
    " premium",
    "premium_plus",
    "basic",
    "Unknown",
    "",
    None,
]
FILENAMES = [
    "a_job.sql",
    "A_JOB.SQL",
    "a_job_dag.py",
    "b_job_config.yml",
    "b_job_notebook.py",
    "c.YML",
    "_hidden.sql",
    "../outside.sql",
    "with space.sql",
    "é.sql",
    "notes.gz",
    "100%.txt",
    "x" * 201,
    "line_end.sql\n",
]
WORDS = [
    "plays",
    "Plays",
    "by",
    "title",
    "week",
    "7",
    "naïve",
    "\u212aelvin",
    "İs",
    "a-b",
    "...",
]
WORDS += ["t1", "t2.t3", "select", "*"]
# The last two are zero-width characters that do not count as whitespace.
WORD_SEPARATORS = [
    " ",
    " ",
    "\r\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
    "\x0b",
    "\u200b",
    "\ufeff",
]
ISSUES = {
    "critical": ["Wrong join", " wrong\tJOIN ", "Lost rows", ""],
    "warnings": ["É slow", "é slow", 'a "quoted" {brace}'],
    "suggestions": ["Rename it", "rename  it\n", " "],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "viewing_sessions": _generate_sessions(rng),
        "subscriber_profiles": _generate_profiles(rng),
        "content_catalog": _generate_catalog(rng),
        "job_runs": _generate_job_runs(rng),
        "quality_checks": _checks(rng),
        "build_requests": _generate_requests(rng),
        "agent_replies": _generate_replies(rng),
        "saved_files": _generate_saves(rng),
        "kb_chunks": _generate_chunks(rng),
        "search_queries": _generate_searches(rng),
        "documents": [
            (doc_id, _maybe_null(rng, _random_text(rng)), "en", "test", 0)
            for doc_id in range(25)
        ],
    }


def _maybe_null(rng: random.Random, value, null_probability: float = 0.05):
    return None if rng.random() < null_probability else value


def _skewed_choice(rng: random.Random, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random, days=DAYS) -> datetime:
    minute = rng.choice([0, 0, 30, 60, 90, 120, 150, 151, 180, 420, 1380, 1410, 1439])
    offset = timedelta(minutes=minute, microseconds=rng.choice([0, 0, 0, 1]))
    return datetime.combine(rng.choice(days), datetime.min.time()) + offset


def _generate_sessions(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        subscriber_id = _skewed_choice(rng, range(-1, 45))
        start = _random_timestamp(rng, DAYS[: len(DAYS) - max(subscriber_id - 25, 0)])
        end = start + timedelta(
            minutes=rng.choice([-5, 0, 0, 1, 1, 30, 30, 60] * 6 + [3000])
        )
        values = (
            rng.randrange(900),
            subscriber_id,
            _skewed_choice(rng, range(-2, 50)),
            start,
            end,
            start.date(),
            start.date() + timedelta(days=rng.choice([0, 0, 0, 1, -1])),
            rng.choice([-10, 0, 10, 10, 10, 20, 600, 601]),
        )
        ingested_at = start + timedelta(hours=rng.choice([0, 1, 24, 25, 31, 900]))
        rows.append((*(_maybe_null(rng, value) for value in values), ingested_at))
    for start in (datetime(1, 1, 1), datetime(9999, 12, 31)):
        time_fields = (start, start + timedelta(hours=1), start.date(), start.date())
        rows.append((2**63 - 1, 3, -(2**63), *time_fields, 10, datetime(2024, 3, 2)))
    return _with_duplicates(rng, rows)


def _generate_profiles(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _maybe_null(rng, rng.randrange(-1, 55)),
            rng.choice(NAMES),
            rng.choice(PLANS),
            rng.choice([True, True, True, False, False, None]),
            _maybe_null(rng, rng.choice(DAYS), 0.2),
        )
        for _ in range(110)
    ]
    return _with_duplicates(rng, rows)


def _generate_catalog(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _maybe_null(rng, rng.randrange(-2, 55)),
            rng.choice(NAMES),
            rng.choice(
                ["drama", "Drama", " drama", "comedy", "news", "unknown", "", None]
            ),
            rng.choice(["movie", "series", None]),
            rng.choice([1899, 2000, 2024, None]),
            rng.choice([True, True, True, False, None]),
        )
        for _ in range(100)
    ]
    return _with_duplicates(rng, rows)


def _generate_job_runs(rng: random.Random) -> list[tuple]:
    raw_dates = [
        None,
        "",
        "  ",
        " 2024-01-15 ",
        "2024-01-15\n",
        "\t2024-01-15",
        "2024-1-15",
        "2024-02-30",
        "2024-01-15T00",
        "٢٠٢٤-٠١-١٥",
        "0000-01-01",
        "0001-03-01",
        "9999-06-15",
        "1'; --",
        *map(str, DAYS * 2),
    ]
    jobs = ["churn", "daily", "weekly", "monthly"] * 5 + ["Daily", "hourly", None]
    limits = [None] * 5 + [0, 1, 3, 2000]
    return [
        (run_id, *map(rng.choice, (jobs, raw_dates, limits)), _random_timestamp(rng))
        for run_id in range(160)
    ]


def _checks(rng: random.Random) -> list[tuple]:
    tables = ["viewing_sessions", "subscriber_profiles", "content_catalog"] * 3
    tables.append("Content_Catalog")
    check_types = ["exact_count", "null_check", "range_check", "unique_check"] * 3 + [
        "other"
    ]
    columns = ["subscriber_id", "content_id"] * 3 + [
        "name",
        "is_active",
        "CONTENT_ID",
        "a`b",
        None,
    ]
    return [
        (
            check_id,
            f"check_{check_id % 7}",
            *map(rng.choice, (tables, check_types, columns)),
            *map(rng.choice, ([None, 116, 1752], [None, 0], [None, 30, 99])),
            rng.choice(["warn", "fail", "WARN", None]),
        )
        for check_id in range(70)
    ]


def _random_text(
    rng: random.Random, word_counts=(0, 0, 1, 3, 20, 20, 450, 451, 500, 901)
) -> str:
    separators = WORD_SEPARATORS if rng.random() < 0.3 else WORD_SEPARATORS[:-2]
    words = (
        rng.choice(WORDS) + rng.choice(separators)
        for _ in range(rng.choice(word_counts))
    )
    return rng.choice(["", "", " \n"]) + "".join(words)


def _generate_requests(rng: random.Random) -> list[tuple]:
    texts = [
        "",
        " ",
        "Change a_job",
        "weekly minutes for genres, split by no_such_column",
        "日本語",
    ]
    return [
        (request_id, rng.choice(texts), _random_timestamp(rng))
        for request_id in range(12)
    ]


def _random_reply_text(rng: random.Random) -> str | None:
    def random_value(*typical_values):
        wrong_type_values = [None, 7, True, "[1]", {"a": "b"}]
        return rng.choice(wrong_type_values if rng.random() < 0.12 else typical_values)

    def random_findings(issues):
        items = [
            {"file": random_value("a", "b"), "issue": random_value(*issues)}
            for _ in range(3)
        ]
        return random_value([random_value(*items) for _ in range(rng.randrange(4))])

    output_index = rng.randrange(30)
    input_tables = [
        random_value(f"t{output_index - rng.choice([1, 1, 1, 2, 5, 0] * 4 + [-2])}")
        for _ in range(2)
    ]
    fields = {
        "type": random_value("new", "existing", "New"),
        "pipeline_name": random_value("a_job", "b\njob"),
        "output_table": random_value(f"t{output_index}"),
        "schedule": random_value("7 *", "0 7 * * *"),
        "input_tables": random_value(input_tables),
        "assumptions": random_value([], ["x", "x"]),
        "status": random_value("success", "error"),
        "files_created": random_value(
            [
                random_value(_skewed_choice(rng, FILENAMES), "never_saved")
                for _ in range(3)
            ]
        ),
        "overall_status": random_value("pass", "fail", "PASS"),
        "summary": random_value("done ✔", ""),
        **{name: random_findings(issues) for name, issues in ISSUES.items()},
    }
    body = json.dumps(
        {name: value for name, value in fields.items() if rng.random() > 0.08}
    )
    malformed_replies = [
        None,
        "",
        "no json",
        "} {",
        body[:-1],
        body[:-1] + ",}",
        body.replace('"', "'"),
        f"{body} {body}",
        f"{body},{body}",
        f"{body}] [{body}",
        '{"summary": NaN}',
    ]
    parseable_replies = [
        body,
        body,
        f" \r\n{body}\t",
        f"\u00a0{body}",
        f"```json\n{body}\n```",
        f"[{body}]",
        body[:-1] + ', "summary": "said twice", "Type": "new", "critical": []}',
    ]
    return rng.choice(malformed_replies if rng.random() < 0.2 else parseable_replies)


def _generate_replies(rng: random.Random) -> list[tuple]:
    agents = ["analyst", "builder", "qa"] * 5 + ["QA"]
    rows = [
        (
            reply_id,
            _skewed_choice(rng, range(2, 14)),
            rng.choice(agents),
            rng.choice([0, 0, 0, 1, 1, 3, 4, 6]),
            _random_reply_text(rng),
            _random_timestamp(rng, HIGH_VOLUME_DAYS),
        )
        for reply_id in range(450)
    ]
    return _with_duplicates(rng, rows)


def _generate_saves(rng: random.Random) -> list[tuple]:
    return [
        (
            save_id,
            rng.choice([None, 2, 2, 3]),
            _skewed_choice(rng, FILENAMES),
            _random_text(rng),
            _random_timestamp(rng, HIGH_VOLUME_DAYS),
        )
        for save_id in range(90)
    ]


def _random_vector(rng: random.Random) -> list:
    base_vector = [0.0] * 60 + [rng.choice([-1.0, 0.0, 1.0, 2.0]) for _ in range(4)]
    invalid_vectors = [[], [0.0] * 64, base_vector[1:]]
    invalid_vectors += [
        [invalid_value, *base_vector[1:]]
        for invalid_value in (None, float("nan"), float("-inf"))
    ]
    return rng.choice(invalid_vectors) if rng.random() < 0.25 else base_vector


def _generate_chunks(rng: random.Random) -> list[tuple]:
    entries = [
        (f"{filename}_chunk_{index}", filename, index)
        for filename in [*FILENAMES[1:9], "only indexed", "\U0001f600", "\uff21"]
        for index in rng.sample(range(5), 3)
    ]
    mismatched_entries = [
        (f"{FILENAMES[0]}_chunk_0", "another file", 0),
        ("no pattern", FILENAMES[1], 0),
    ]
    return [
        (
            *entry,
            rng.randrange(1, 5),
            _random_text(rng, (0, 3, 20)),
            _random_vector(rng),
        )
        for entry in entries + mismatched_entries
    ]


def _generate_searches(rng: random.Random) -> list[tuple]:
    texts = [_random_text(rng, (0, 1, 3)) for _ in range(29)] + ["unheard of"]
    return [
        (query_id, text, _maybe_null(rng, _random_vector(rng)))
        for query_id, text in enumerate(texts)
    ]
