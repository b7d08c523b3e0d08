"""Test point-in-time URL list matching against a replay of the change log. All hosts and lists are synthetic."""

import random
from datetime import date, datetime, timedelta

from starmart.llm.url_lists import (
    ACTIONS,
    normalize_url,
    match_captures_to_rules,
    build_validity_intervals,
)
from starmart.session import create_local_dataframe
from tests.comparing import rows
from tests.llm.corpus import with_conflicting_columns

ENTRY_SCHEMA = "list_name string, rule string, action string, entry_date date"
CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def test_normalizes_url_variants(spark):
    cases = {
        "HTTPS://user:pw@WWW.Site.example.:8080//A/b/?q=/x#top": "site.example/a/b",
        " site.example": "site.example",
        ".site.example/": "site.example",
        "//www.example": "www.example",
        "http://good.example?to=@bad.example": "good.example",
        "http://[::1]:80/a": "[::1]/a",
        "http:///nothing": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            create_local_dataframe(spark, zip(cases), "url string")
            .select("url", normalize_url("url"))
            .collect()
        )
        == cases
    )


def test_builds_validity_intervals_from_entries(spark):
    change_log = [
        ("remove", 1),
        ("block", 2),
        ("BLOCK", 3),
        ("remove", 5),
        ("allow", 7),
        ("remove", 9),
        ("block", 9),
    ]
    invalid_entries = [
        ("l", None, "block", day(1)),
        ("l", "a.example", "ban", day(4)),
        ("l", "a.example", "remove", None),
    ]
    entries = [
        *(
            ("l", "www.a.example", action, day(day_of_month))
            for action, day_of_month in change_log * 2
        ),
        *invalid_entries,
    ]
    intervals = build_validity_intervals(
        create_local_dataframe(spark, entries, ENTRY_SCHEMA)
    ).select("valid_from", "valid_to", "action")
    assert rows(intervals) == [
        (day(2), day(5), "block"),
        (day(7), day(9), "allow"),
        (day(9), None, "block"),
    ]


def test_results_match_log_replay_with_skewed_host(spark, configure, many_partitions):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(7)
    rules = [
        "example",
        "a.example",
        "x.a.example",
        "a.example/en",
        "a.example/en/1",
        "b.test",
        "0.1",
        "10.0.0.1",
    ]
    hosts = [
        *["a.example"] * 5,
        "x.a.example",
        "z.y.x.a.example",
        "xa.example",
        "b.test",
        "c.test",
        "10.0.0.1",
    ]
    paths = ["", "/en", "/english", "/en/1", "/en/12", "/en/1" + "/deep" * 2000]
    entries = [
        (*map(rng.choice, ("kl", rules, ACTIONS)), day(rng.randint(2, 20)))
        for _ in range(90)
    ]
    timestamps = [
        datetime(2024, 1, 1) + timedelta(days=days, seconds=-offset)
        for days in range(23)
        for offset in (0, 1)
    ]
    captures = [
        (page_id, rng.choice(hosts) + rng.choice(paths), rng.choice(timestamps))
        for page_id in range(2000)
    ]

    def replay_entries(page_id: int, url: str, fetched_at: datetime) -> tuple:
        host, state = url.partition("/")[0], {}
        for name, rule, action, entry_date in sorted(
            entries, key=lambda entry: (entry[3], -ACTIONS.index(entry[2]))
        ):
            is_match = (
                f"{url}/".startswith(f"{rule}/")
                or host.endswith(f".{rule}")
                and not host[0].isdigit()
            )
            if is_match and entry_date <= fetched_at.date():
                state[name, rule] = action
        active_rules = {
            entry: action for entry, action in state.items() if action != "remove"
        }
        ranked = sorted(
            (-len(rule), action != "block", name, rule)
            for (name, rule), action in active_rules.items()
        )
        return (
            (page_id, *ranked[0][2:], not ranked[0][1], len(ranked))
            if ranked
            else (page_id, None, None, False, 0)
        )

    intervals = build_validity_intervals(
        create_local_dataframe(spark, entries, ENTRY_SCHEMA)
    )
    result_df = match_captures_to_rules(
        create_local_dataframe(spark, captures, CAPTURE_SCHEMA), intervals
    )
    assert rows(
        result_df.select("page_id", "list_name", "rule", "blocked", "active_rules")
    ) == [replay_entries(*capture) for capture in captures]


def test_handles_nulls_duplicate_rows_conflicting_columns_and_empty_input(spark):
    noon = datetime(2024, 1, 2, 12)
    capture_rows = [
        (1, "a.example", noon),
        (1, "a.example", noon),
        (2, None, noon),
        (3, "a.example", None),
    ]
    capture_rows.append((None, "a.example", noon))
    captures = with_conflicting_columns(
        create_local_dataframe(spark, capture_rows, CAPTURE_SCHEMA),
        "rule",
        "_day",
        "blocked",
    )
    intervals = build_validity_intervals(
        create_local_dataframe(
            spark, [(None, "a.example", "block", day(1))], ENTRY_SCHEMA
        )
    )
    result_df = match_captures_to_rules(captures, intervals).select(
        "page_id", "blocked", "_day"
    )
    assert rows(result_df) == [
        (page_id, page_id in (1, None), "theirs") for page_id in (1, 1, 2, 3, None)
    ]
    assert (
        rows(match_captures_to_rules(captures, intervals.limit(0)).select("blocked"))
        == [(False,)] * 5
    )
    assert match_captures_to_rules(captures.limit(0), intervals).isEmpty()
