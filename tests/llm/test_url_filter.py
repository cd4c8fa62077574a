"""Tests for the point-in-time URL filter. All sites and list entries are fictional."""

import random
from datetime import datetime, timedelta

from panelcast.llm.url_filter import classify_captures, build_validity_intervals
from tests.llm.corpus import bag, make_df, with_conflicting_columns

CAPTURES_DDL = "url string, fetched_at timestamp"
ENTRIES_DDL = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"


def day_to_timestamp(day):
    return None if day is None else datetime(2024, 1, 1) + timedelta(days=day)


def make_entries_df(spark, entries):
    rows = [
        (pattern, action, "why", day_to_timestamp(start), day_to_timestamp(end))
        for pattern, action, start, end in entries
    ]
    return make_df(spark, rows, ENTRIES_DDL)


def verdicts(spark, captures, entries):
    captures_df = with_conflicting_columns(
        make_df(
            spark, [(url, day_to_timestamp(day)) for url, day in captures], CAPTURES_DDL
        )
    )
    rows = classify_captures(
        captures_df, with_conflicting_columns(make_entries_df(spark, entries))
    ).collect()
    assert all(
        row.key == "mine" and row.kept == (row.verdict in ("allow", "unlisted"))
        for row in rows
    )
    return bag((row.url, row.fetched_at, row.verdict) for row in rows)


def test_builds_disjoint_validity_intervals(spark):
    entries = [
        ("a.test", "block", 1, None),
        ("A.test/", "allow", 1, None),
        ("a.test", "delist", 5, None),
    ]
    entries += [("a.test", "allow", 7, 9), ("a.test", "allow", 7, 8)]
    entries += [("a.test", "block", 12, 11), ("a.test", "typo", 2, None)]
    actual = (
        build_validity_intervals(make_entries_df(spark, entries))
        .select("action", "valid_from", "valid_to")
        .collect()
    )
    assert bag(actual) == bag(
        [
            ("block", day_to_timestamp(1), day_to_timestamp(5)),
            ("allow", day_to_timestamp(7), day_to_timestamp(9)),
        ]
    )


def test_verdicts_match_known_cases(spark):
    entries = [
        ("bad.test", "block", 10, 20),
        ("bad.test/help", "allow", 12, None),
        ("old.test", "block", None, None),
        (None, "block", 0, None),
        ("fine.test", None, 0, None),
    ]
    cases = [
        ("http://bad.test", 9, "unlisted"),
        ("http://bad.test", 10, "block"),
        ("http://bad.test", 10, "block"),
        ("http://bad.test", 20, "unlisted"),
        (" HTTPS://user@WWW.Bad.Test.:8080/x?y#z", 15, "block"),
        ("http://notbad.test", 15, "unlisted"),
        ("http://bad.test@fine.test/bad.test", 15, "unlisted"),
        ("bad.test/help/me", 15, "allow"),
        ("bad.test/helpless", 15, "block"),
        ("bad.test/help", 11, "block"),
        ("http://bad.test", None, "unlisted"),
        ("http://old.test", None, "block"),
        ("http://" + "x." * 3000 + "old.test" + "/y" * 3000, -500, "block"),
        ("http://[::1]:80/", 1, "unlisted"),
        ("http://", 1, "invalid"),
        ("", 1, "invalid"),
        (None, None, "invalid"),
    ]
    actual = verdicts(spark, [case[:2] for case in cases], entries)
    assert actual == bag(
        (url, day_to_timestamp(day), verdict) for url, day, verdict in cases
    )


def test_verdicts_match_log_replay(spark):
    rng = random.Random(2)
    patterns_by_precedence = [
        "m.a.test/x",
        "m.a.test",
        "a.test/x/y",
        "a.test/x",
        "a.test",
    ]
    entries = [
        (
            pattern,
            rng.choice(["block", "allow", "delist"]),
            start,
            rng.choice([None, start + 3]),
        )
        for pattern in patterns_by_precedence
        for start in sorted(rng.sample(range(60), 8))
    ]

    def get_verdict_as_of(day):
        for pattern in patterns_by_precedence:
            history = [
                entry for entry in entries if entry[0] == pattern and entry[2] <= day
            ]
            if history and history[-1][1] != "delist" and day < (history[-1][3] or 999):
                return history[-1][1]
        return "unlisted"

    captures = [
        (f"https://m.a.test/x/y/{page}", rng.randrange(70)) for page in range(500)
    ]
    assert verdicts(spark, captures, entries) == bag(
        (url, day_to_timestamp(day), get_verdict_as_of(day)) for url, day in captures
    )


def test_empty_tables(spark):
    assert verdicts(spark, [("a.test", 1)], []) == bag(
        [("a.test", day_to_timestamp(1), "unlisted")]
    )
    assert not verdicts(spark, [], [("a.test", "block", 1, None)])
