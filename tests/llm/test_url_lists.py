"""Tests for URL blocklists and allowlists. All hosts and lists are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from linegauge.llm import url_lists
from linegauge.llm.url_lists import flag_blocked_captures, build_validity_intervals
from tests.support import collect_sorted_rows


def day_to_timestamp(day: int | None) -> datetime | None:
    return None if day is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(day)


@pytest.fixture
def intervals_of(spark):
    def build(*changes: tuple):
        schema = "list_name string, entry string, action string, effective_at timestamp"
        return build_validity_intervals(
            spark.createDataFrame(
                [(*change[:3], day_to_timestamp(change[3])) for change in changes],
                schema,
            )
        )

    return build


@pytest.fixture
def captures_of(spark):
    def build(*captures: tuple):
        rows = [
            (page_id, url, day_to_timestamp(day))
            for page_id, (url, day, *_) in enumerate(captures)
        ]
        return spark.createDataFrame(
            rows, "page_id long, url string, fetched_at timestamp"
        )

    return build


def test_builds_validity_intervals_from_change_log(intervals_of):
    history = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 2),
        ("remove", 3),
        ("add", 4),
        ("remove", 4),
        ("add", 5),
    ]
    invalid_changes = [
        (None, "a.test", "add", 0),
        ("x", None, "add", 0),
        ("x", "", "add", 0),
        ("x", "a.test", None, 0),
    ]
    invalid_changes += [("x", "a.test", "add", None), ("x", "a.test", "review", 6)]
    actual = collect_sorted_rows(
        intervals_of(
            *(("x", "HTTP://A.Test./", *change) for change in history), *invalid_changes
        )
    )
    assert [(*row[:2], row[2].day, row[3] and row[3].day) for row in actual] == [
        ("x", "a.test", 2, 4),
        ("x", "a.test", 6, None),
    ]


def test_captures_match_most_specific_entry_valid_at_fetch_time(
    intervals_of, captures_of
):
    intervals_df = intervals_of(
        ("spam", "bad.test", "add", 10),
        ("spam", "bad.test", "remove", 20),
        ("ok", "bad.test/docs", "add", 15),
        ("ok", "tie.test", "add", 0),
        ("adult", "tie.test", "add", 0),
        ("spam", "[2001:db8::1]", "add", 0),
    )
    cases = [
        ("http://bad.test", 9, False, None),
        ("http://bad.test", 10, True, "spam"),
        ("http://bad.test", 20, False, None),
        ("HTTPS://user:x@WWW.Bad.Test.:8080/a?b#c", 12, True, "spam"),
        ("http://notbad.test/bad.test", 12, False, None),
        ("http://bad.test@good.test/", 12, False, None),
        ("http://bad.test/docs/a", 14, True, "spam"),
        ("http://bad.test//docs/a", 15, False, "ok"),
        ("http://bad.test/docs2", 15, True, "spam"),
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 15, True, "spam"),
        ("tie.test", 1, True, "adult"),
        ("http://[2001:db8::1]:80/", 1, True, "spam"),
        ("http://bad.test", None, False, None),
        (None, 12, False, None),
        ("", 12, False, None),
        ("http:///bad.test", 12, False, None),
    ]
    result_df = flag_blocked_captures(captures_of(*cases), intervals_df, ["ok"]).select(
        "page_id", "blocked", "list_name"
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, *case[2:]) for page_id, case in enumerate(cases)
    ]


@pytest.mark.parametrize("most_broadcast", [0, 10**6], ids=["salted", "broadcast"])
def test_blocked_flags_match_replay_of_random_change_log(
    intervals_of, captures_of, monkeypatch, setting, most_broadcast
):
    monkeypatch.setattr(url_lists, "MOST_BROADCAST_BYTES", most_broadcast)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(8)
    hosts = [f"site{i}.test" for i in range(6)]
    changes = [
        ("x", rng.choice(hosts), rng.choice(["add", "remove"]), rng.randrange(30))
        for _ in range(80)
    ]
    fetches = [
        (rng.choice(hosts[:1] * 3 + hosts), rng.randrange(32)) for _ in range(400)
    ]

    def is_listed(host: str, day: int) -> bool:
        history = [
            (change_day, action)
            for _, entry, action, change_day in changes
            if entry == host and change_day <= day
        ]
        return max(history, default=(0, "remove"))[1] == "add"

    result_df = flag_blocked_captures(
        captures_of(*((f"http://m.{host}/", day) for host, day in fetches)),
        intervals_of(*changes),
    )
    assert collect_sorted_rows(result_df.select("page_id", "blocked")) == [
        (i, is_listed(*fetch)) for i, fetch in enumerate(fetches)
    ]


def test_handles_duplicate_rows_column_name_collisions_and_empty_inputs(
    intervals_of, captures_of
):
    intervals_df = intervals_of(("x", "a.test", "add", 0))
    single_capture_df = captures_of(("http://a.test", 1))
    captures_df = single_capture_df.union(single_capture_df).selectExpr(
        "*", *(f"7 AS {name}" for name in ("entry", "`fetch`", "verdict", "salt"))
    )
    result_df = flag_blocked_captures(captures_df, intervals_df)
    assert (
        collect_sorted_rows(
            result_df.select("blocked", "entry", "fetch", "verdict", "salt")
        )
        == [(True, "a.test", 7, 7, 7)] * 2
    )
    assert collect_sorted_rows(
        flag_blocked_captures(single_capture_df, intervals_of()).select(
            "blocked", "entry"
        )
    ) == [(False, None)]
    assert flag_blocked_captures(captures_of(), intervals_df).isEmpty()
