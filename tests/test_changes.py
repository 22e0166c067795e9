"""Test current state (SCD Type 1), version history (SCD Type 2) and history queries."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import zip_longest

import pytest

from ordermart.operators.changes import ChangeSpec, current_state, version_history
from ordermart.operators.history import (
    compact_history,
    get_current_versions,
    snapshot_at,
    snapshot_diff,
)
from ordermart.operators.timeline import HOT_KEY_ROWS_SETTING
from tests.support import assert_rows_equal, at, make_df

COLUMNS = "shop string, id int, time timestamp, colour string, size int, op string"
SPEC = ChangeSpec(
    ("shop", "id"), "time", tie_break=("size",), delete_when="op = 'D'", exclude=("op",)
)
HISTORY_COLUMNS = "id int, colour string, __START_AT timestamp, __END_AT timestamp"
JAN, FEB, MAR, APR, MAY = (at(f"2024-0{month}-01") for month in range(1, 6))


def random_changes(seed, count=400):
    """Generate change records with null keys, null timestamps, many ties and a hot key with a third of the rows."""
    rng = random.Random(seed)
    timestamps = [None, *(JAN + timedelta(microseconds=n) for n in range(25))]

    def make_change():
        key = (
            ("a", 0)
            if rng.random() < 1 / 3
            else (rng.choice(["a", "A", None]), rng.choice([*range(8), None]))
        )
        values = rng.choice(["red", "blue", "", None]), rng.choice([1, 2, None])
        return (
            *key,
            rng.choice(timestamps),
            *values,
            rng.choice(["U", "U", "U", "D", None]),
        )

    return [make_change() for _ in range(count)]


def history_by_brute_force(changes):
    def nulls_first(value):
        return value is not None, value

    by_key = defaultdict(dict)
    for change in sorted(
        changes, key=lambda c: (c[5] == "D", nulls_first(c[4]), nulls_first(c[3]))
    ):
        by_key[change[:2]][change[2]] = change
    for by_time in by_key.values():
        timestamps = sorted(by_time, key=nulls_first)
        for start, end in zip_longest(timestamps, timestamps[1:]):
            if by_time[start][5] != "D":
                yield *by_time[start][:5], start, end


def state_by_brute_force(changes):
    return [
        version[:5]
        for version in history_by_brute_force(changes)
        if version[-1] is None
    ]


@pytest.mark.parametrize(
    "hot_key_rows", [1, 60, 10**6], ids=["all keys hot", "one key hot", "no key hot"]
)
def test_history_matches_brute_force(spark, configure, hot_key_rows):
    configure(HOT_KEY_ROWS_SETTING, hot_key_rows)
    changes = random_changes(seed=hot_key_rows)
    assert_rows_equal(
        version_history(make_df(spark, COLUMNS, changes), SPEC),
        history_by_brute_force(changes),
    )


def test_current_state_matches_open_versions_in_history(spark):
    changes = random_changes(seed=1)
    changes_df = make_df(spark, COLUMNS, changes)
    state_df = current_state(changes_df, SPEC)
    assert_rows_equal(state_df, state_by_brute_force(changes))
    assert_rows_equal(
        get_current_versions(version_history(changes_df, SPEC)).select(
            state_df.columns
        ),
        state_by_brute_force(changes),
    )


def test_latest_change_overwrites_all_columns_even_with_nulls(spark):
    changes_df = make_df(
        spark, COLUMNS, [("a", 1, FEB, None, None, "U"), ("a", 1, JAN, "red", 1, "U")]
    )
    assert_rows_equal(current_state(changes_df, SPEC), [("a", 1, FEB, None, None)])


def test_metadata_columns_do_not_break_ties(spark):
    rows = [(1, JAN, MAY, "blue"), (1, JAN, FEB, "red")]
    changes_df = make_df(
        spark, "id int, time timestamp, _seen_at timestamp, colour string", rows
    )
    assert_rows_equal(
        current_state(changes_df, ChangeSpec(("id",), "time")), [(1, JAN, FEB, "red")]
    )


def test_snapshot_returns_newer_version_at_boundary(spark):
    versions = [
        (1, "old", None, FEB),
        (1, "new", FEB, None),
        (2, "deleted", JAN, FEB),
        (3, "later", MAR, None),
    ]
    assert_rows_equal(
        snapshot_at(make_df(spark, HISTORY_COLUMNS, versions), FEB),
        [(1, "new", FEB, None)],
    )


def test_snapshot_diff_distinguishes_null_values_from_missing_rows(spark):
    old_df = make_df(
        spark, "id int, colour string", [(1, None), (2, "red"), (3, None), (4, "red")]
    )
    new_df = make_df(
        spark, "id int, colour string", [(1, None), (2, None), (4, "red"), (5, None)]
    )
    expected = [(2, None, "UPDATE"), (3, None, "DELETE"), (5, None, "APPEND")]
    assert_rows_equal(snapshot_diff(old_df, new_df, ["id"], ["colour"]), expected)


def test_compaction_merges_equal_adjacent_versions_but_not_across_gaps(spark):
    versions = [
        (1, None, None, JAN),
        (1, None, JAN, FEB),
        (1, None, MAR, APR),
        (1, "red", APR, MAY),
    ]
    history_df = make_df(spark, HISTORY_COLUMNS, [*versions, (1, "red", MAY, None)])
    expected = [
        (1, None, None, FEB, 2),
        (1, None, MAR, APR, 1),
        (1, "red", APR, None, 2),
    ]
    assert_rows_equal(compact_history(history_df, ["id"], ["colour"]), expected)
