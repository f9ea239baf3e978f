"""Test write requests against a reference model that applies them sequentially."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadmill.operators import changes, histories
from quadmill.operators.change_rules import Document, apply_request
from quadmill.operators.documents import count_values
from quadmill.schemas import TABLE_SCHEMAS
from quadmill.storage.search_index import SearchIndex
from tests.support import document, documents, sort_rows, rows, table

OPS = ["insert", "replace", "merge", "update", "delete"]


def apply_reference_change(state, op, expected_version, request_entries):
    """Apply one request to the reference model and return the new state and the outcome.

    A state is ``(version, sorted entries, sorted text values)``, or None if the document does not exist.
    """
    version, entries, text = state or (0, [], [])
    if op in ("update", "delete") and not state:
        return None, "missing"
    if (op == "insert" and state) or (
        op in ("update", "delete") and expected_version not in (None, version)
    ):
        return state, "conflict"
    if op == "delete":
        return None, "deleted"
    if op == "merge":
        new_entries = sorted(entries + list(set(request_entries) - set(entries)))
        new_text = sorted(
            text + list({value for _, value in request_entries} - set(text))
        )
    else:
        retained_entries = [
            entry
            for entry in entries
            if op == "update" and entry[0] not in dict(request_entries)
        ]
        new_entries = sorted(retained_entries + request_entries)
        new_text = sorted(value for _, value in new_entries)
    if state and (new_entries, new_text) == (entries, text):
        return state, "unchanged"
    return (version + 1, new_entries, new_text), "updated" if state else "created"


_entries = st.lists(st.tuples(st.sampled_from("pq"), st.sampled_from("AB")), max_size=3)
_requests = st.lists(
    st.tuples(st.sampled_from(OPS), st.none() | st.integers(1, 3), _entries), max_size=8
)


@settings(max_examples=500, deadline=None)
@given(
    entries=_entries,
    text=st.lists(st.sampled_from("AB"), max_size=3),
    requests=_requests,
)
def test_change_rules_match_reference_model(entries, text, requests):
    actual = Document(2)
    actual.load(entries, text)
    state = (2, sorted(entries), sorted(text))
    for request in requests:
        actual, outcome = apply_request(actual, *request)
        state, expected_outcome = apply_reference_change(state, *request)
        assert outcome == expected_outcome
        assert (actual and (actual.version, *reversed(actual.content()))) == state


def states_to_value_rows(states: dict) -> list[tuple]:
    return sort_rows(
        (uri, None, state[0], *value, count)
        for uri, state in states.items()
        if state
        for value, count in (
            Counter(state[1] + [(None, text) for text in state[2]]) or {(None, None): 0}
        ).items()
    )


def spy_on_python_rows(monkeypatch, session) -> list:
    """Return a list that captures the rows sent to Python by each history replay in ``session``."""
    replay_inputs, original_walk = [], histories._walk

    def spy_walk(steps_df):
        if steps_df.sparkSession is session:
            replay_inputs.append(steps_df.collect())
        return original_walk(steps_df)

    monkeypatch.setattr(histories, "_walk", spy_walk)
    return replay_inputs


@pytest.fixture
def cramped(cramped):
    """Return a copy of the low-limit session, isolated from other tests' jobs."""
    session = cramped.newSession()
    for name, value in cramped.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def make_skewed_history(kind: str) -> list[tuple]:
    """Generate requests that nearly all target a single document (a hot key)."""
    rng = random.Random(kind)
    requests = []
    for seq in range(190):
        random_op = rng.choice(OPS)
        op = {"overwrites": "update", "chained": "update", "accumulates": "merge"}.get(
            kind, random_op
        )
        value = str(seq) if kind == "accumulates" else rng.choice("AB")
        if (kind, seq) == ("accumulates", 185):
            op = "insert"
        expected_version = rng.choice([None, None, 1, 2, 3, 4, 5])
        if kind == "resets" and seq % 4 == 3:
            op, expected_version = "delete", None
        if kind == "chained":
            value = f"{seq} {'long ' * 50}"
            expected_version = 2 + seq - seq // 20
        uri = "cold" if seq % 20 == 0 else "hot"
        requests.append(
            (
                seq * 7,
                op,
                uri,
                None,
                expected_version,
                [(rng.choice("pq"), value)],
                None,
            )
        )
    return requests


@pytest.mark.parametrize(
    "kind", ["resets", "mixed", "overwrites", "accumulates", "chained"]
)
def test_hot_key_history_is_replayed_once_without_payloads(cramped, monkeypatch, kind):
    requests = make_skewed_history(kind)
    states = {"hot": (3, [("r", "kept")], ["odd"])}
    expected_outcomes = []
    for seq, op, uri, _, expected_version, request_entries, _ in requests:
        states[uri], outcome = apply_reference_change(
            states.get(uri), op, expected_version, request_entries
        )
        if op != "merge":
            expected_outcomes.append(
                (
                    seq,
                    outcome,
                    *(
                        (states[uri][0], len(states[uri][1]))
                        if states[uri]
                        else (None, None)
                    ),
                )
            )

    replay_inputs = spy_on_python_rows(monkeypatch, cramped)
    existing_df = documents(
        cramped, [document("hot", [("r", "kept")], version=3, text=["odd"])]
    )
    result = changes.apply_changes(
        existing_df,
        table(cramped, requests[::-1] + requests[:9], TABLE_SCHEMAS["doc_changes"]),
    )

    assert (
        rows(result.outcomes, "seq", "outcome", "doc_version", "entries")
        == expected_outcomes
    )
    assert rows(count_values(result.documents)) == states_to_value_rows(states)
    (replayed_rows,) = [
        steps for steps in replay_inputs if any(row.uri == "hot" for row in steps)
    ]
    assert {len(entry.literal) for row in replayed_rows for entry in row.props} == {24}
    assert kind != "resets" or len({row.stretch for row in replayed_rows}) > 8
    assert kind != "chained" or states["hot"][0] == 183


def test_single_request_per_document_matches_reference_model_without_replay(
    cramped, monkeypatch
):
    rng = random.Random(2)

    def make_random_entries() -> list[tuple]:
        return [
            (rng.choice(["p", "q q"]), rng.choice(["A", " B"]))
            for _ in range(rng.randrange(3))
        ]

    states = {
        f"d{n}": (
            2,
            sorted(make_random_entries()),
            sorted(rng.choices(["A", " B"], k=n % 3)),
        )
        for n in range(600)
    }
    existing_df = documents(
        cramped,
        [
            document(uri, entries, None, 2, text)
            for uri, (_, entries, text) in states.items()
        ],
    )
    requests, expected_outcomes = [], []
    for seq in range(800):
        uri, op, expected_version, request_entries = (
            f"d{seq}",
            rng.choice(OPS),
            rng.choice([None, 1, 2]),
            make_random_entries(),
        )
        requests.append((seq, op, uri, None, expected_version, request_entries))
        states[uri], outcome = apply_reference_change(
            states.get(uri), op, expected_version, request_entries
        )
        if op != "merge":
            expected_outcomes.append(
                (
                    seq,
                    outcome,
                    *(
                        (states[uri][0], len(states[uri][1]))
                        if states[uri]
                        else (None, None)
                    ),
                )
            )

    replay_inputs = spy_on_python_rows(monkeypatch, cramped)
    result = changes.apply_changes(
        existing_df, table(cramped, requests * 2, TABLE_SCHEMAS["doc_changes"])
    )
    assert (
        rows(result.outcomes, "seq", "outcome", "doc_version", "entries")
        == expected_outcomes
    )
    assert rows(count_values(result.documents)) == states_to_value_rows(states)
    assert not replay_inputs


def test_hot_key_merges_are_applied_without_replay(cramped, monkeypatch):
    rng = random.Random(1)
    states = {"stored": (3, [("p", "1"), ("p", "1")], ["2"])}
    requests = []
    for seq in range(240):
        uri = ["stored", "new", "begins empty", "stays empty"][seq % 4]
        entries = [
            (rng.choice("pq"), str(rng.randrange(40)))
            for _ in range(rng.randrange(1, 3))
        ]
        request_entries = [] if uri == "stays empty" or seq == 2 else entries
        requests.append((seq, "merge", uri, None, None, request_entries))
        states[uri], _ = apply_reference_change(
            states.get(uri), "merge", None, request_entries
        )

    replay_inputs = spy_on_python_rows(monkeypatch, cramped)
    existing_df = documents(
        cramped, [document("stored", [("p", "1"), ("p", "1")], version=3, text=["2"])]
    )
    result = changes.apply_changes(
        existing_df, table(cramped, requests * 2, TABLE_SCHEMAS["doc_changes"])
    )
    assert rows(count_values(result.documents)) == states_to_value_rows(states)
    assert all(row.seq is None for steps in replay_inputs for row in steps)


def test_rejected_requests_are_recorded_without_blocking_valid_requests(
    spark, tmp_path
):
    requests = [
        (1, "update", "a", None, 1, [("name", "B")], None),
        (2, "delete", "a", None, 1, None, None),
        (3, "update", "z", None, None, [("name", "Z")], None),
        (4, "purge", "a", None, None, None, None),
        (5, "merge", "a", "g1", 9, [("name", "A")], None),
    ]
    index = SearchIndex(
        spark, str(tmp_path), seed=documents(spark, [document("a", [("name", "A")])])
    )
    index.record(
        changes.apply_changes(
            index.documents(), table(spark, requests, TABLE_SCHEMAS["doc_changes"])
        )
    )
    assert rows(index.documents(), "uri", "context", "doc_version", "text_values") == [
        ("a", None, 2, ["B"]),
        ("a", "g1", 1, ["A"]),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/refused/*")
    assert rows(rejected_df, "seq", "reason") == [
        (2, "conflict"),
        (3, "missing"),
        (4, "unknown_op"),
    ]
