"""Test the point-in-time blocklist join against a replay of the list history. All URLs are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from tests.support import collect_column, rows
from zonewright.llm.url_filter import ACTIONS, evaluate_captures, validity_intervals


def day_to_timestamp(day):
    return None if day is None else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(day)


def create_entries_df(spark, entries):
    records = [
        (pattern, action, day_to_timestamp(start), day_to_timestamp(end))
        for pattern, action, start, end in entries
    ]
    return spark.createDataFrame(
        records,
        "pattern string, action string, listed_at timestamp, expires_at timestamp",
    )


def create_captures_df(spark, captures):
    records = [
        (i, url, day_to_timestamp(fetch_day), "x", "x", "x")
        for i, (url, fetch_day, *_) in enumerate(captures)
    ]
    schema = "id int, url string, fetched_at timestamp, time string, entry string, blocked string"
    return spark.createDataFrame(records, schema)


def test_converts_entries_to_validity_intervals(spark):
    entries = [
        ("A.example", "block", 1, None),
        ("*.a.example/", "remove", 5, None),
        ("a.example", "allow", 9, None),
        ("https://a.example", "BLOCK", 9, 12),
        *[("a.example/Path/", "allow", 2, None)] * 2,
        ("b.example", "block", 4, 3),
        *[
            (None, "block", 1, None),
            ("/path", "block", 1, None),
            ("c.example", "mute", 1, None),
        ],
        *[("c.example", None, 1, None), ("c.example", "block", None, None)],
    ]
    day_exprs = (f"unix_seconds({name}) / 86400" for name in ("valid_from", "valid_to"))
    assert rows(
        validity_intervals(create_entries_df(spark, entries)).selectExpr(
            "pattern", "action", *day_exprs
        )
    ) == [
        ("a.example", "block", 1, 5),
        ("a.example", "block", 9, 12),
        ("a.example/path", "allow", 2, None),
    ]


def test_most_specific_active_entry_takes_precedence(spark):
    entries = [
        ("bad.example", "block", 10, 20),
        ("bad.example/docs", "allow", 15, None),
        ("[::1]", "block", 0, None),
    ]
    captures = [
        ("http://bad.example", 9.999, False),
        ("http://bad.example", 10, True),
        ("http://bad.example", 10, True),
        ("http://bad.example", 20, False),
        ("HTTPS://me:pw@WWW.Bad.Example.:8080/docs/a?b#c", 14, True),
        ("HTTPS://me:pw@WWW.Bad.Example.:8080/docs/a?b#c", 15, False),
        ("bad.example/docsify", 15, True),
        ("http://" + "a." * 5000 + "bad.example" + "/b" * 5000, 15, True),
        ("http://[::1]:80/", 90_000, True),
        ("http://notbad.example/?next=bad.example", 15, False),
        ("http://bad.example@good.example/bad.example", 15, False),
        *[
            ("http://bad.example", None, False),
            (None, 15, False),
            ("", 15, False),
            ("::: %zz", 15, False),
        ],
    ]
    result_df = evaluate_captures(
        create_captures_df(spark, captures), create_entries_df(spark, entries)
    )
    assert sorted(rows(result_df, "id", "blocked", "time", "entry")) == [
        (i, blocked, "x", "x") for i, (_, _, blocked) in enumerate(captures)
    ]


def test_matches_reference_replay_for_long_histories(spark, no_broadcast):
    rng = random.Random(0)

    def random_day():
        return rng.randint(-40, 40) * rng.choice([1 / 1024, 1 / 8, 1, 300])

    patterns = ["hot.example", "hot.example/a", "www.hot.example"]
    starts = [random_day() for _ in range(400)]
    entries = [
        (rng.choice(patterns), rng.choice(ACTIONS), start, start + abs(random_day()))
        for start in starts
    ]
    captures = [("http://www.hot.example/a/b", random_day()) for _ in range(400)]

    def find_expected_match(fetch_day):
        for pattern in reversed(patterns):
            history = [
                (start, ACTIONS.index(action), end)
                for entry_pattern, action, start, end in entries
                if entry_pattern == pattern
            ]
            _, action, end = max(
                (entry for entry in history if entry[0] <= fetch_day), default=(0, 0, 0)
            )
            if action and fetch_day < end:
                return pattern, ACTIONS[action]
        return None, None

    result_df = evaluate_captures(
        create_captures_df(spark, captures), create_entries_df(spark, entries)
    )
    matches = sorted(rows(result_df, "id", "matched_pattern", "matched_action"))
    assert matches == [
        (i, *find_expected_match(fetch_day))
        for i, (_, fetch_day) in enumerate(captures)
    ]


def test_handles_empty_blocklist_and_empty_captures(spark):
    captures_df = create_captures_df(spark, [("http://a.example", 1)])
    empty_entries_df = create_entries_df(spark, [])
    assert collect_column(
        evaluate_captures(captures_df, empty_entries_df.drop("expires_at")), "blocked"
    ) == [False]
    assert (
        evaluate_captures(
            captures_df.limit(0),
            create_entries_df(spark, [("a.example", "block", 0, None)]),
        ).collect()
        == []
    )
