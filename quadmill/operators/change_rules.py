"""Rules for applying write requests to a single document.

Whether a versioned request applies depends on which earlier requests changed the content, which cannot be expressed as
an aggregate or window function. Tasks therefore replay each sorted history once, at a cost per request proportional to
the size of that request.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

Entries = list[tuple[str, str]]


class Document:
    """Mutable document state. ``text_values`` is stored as a delta (``drift``) from the entry literals, for cheap rebuilds."""

    def __init__(self, version: int = 1):
        self.version = version
        self.size = 0
        self.fields: dict[str, Counter] = {}
        self.literals: Counter = Counter()
        self.drift: Counter = Counter()

    def load(self, entries: Entries, text_values: list[str]) -> None:
        for name, literal in entries:
            self._add(name, literal)
        self.drift.update(text_values)

    def overwrite(self, entries: Entries, keep_others: bool) -> bool:
        """Replace the supplied properties (all unless ``keep_others``) and rebuild the text. Return True if changed."""
        new_fields = defaultdict(
            Counter, {} if keep_others else {name: Counter() for name in self.fields}
        )
        for name, literal in entries:
            new_fields[name][literal] += 1
        changed = any(self.drift.values())
        self.drift = Counter()
        for name, values in new_fields.items():
            old_values = self.fields.pop(name, Counter())
            if values:
                self.fields[name] = values
            if values.items() != old_values.items():
                changed = True
                self.size += values.total() - old_values.total()
                self.literals.update(values)
                self._forget(old_values)
        return changed

    def merge(self, entries: Entries) -> bool:
        """Add any missing entries and any literals missing from the text. Return True if anything was added."""
        changed = False
        for name, literal in entries:
            if literal not in self.fields.get(name, ()):
                self._add(name, literal)
                changed = True
            if self.literals[literal] + self.drift[literal] == 0:
                self.drift[literal] += 1
                changed = True
        return changed

    def content(self) -> tuple[list[str], Entries]:
        """Return the sorted text values and the sorted entries."""
        text_counts = Counter(self.literals)
        text_counts.update(self.drift)
        entries = (
            (name, literal)
            for name, field in self.fields.items()
            for literal in field.elements()
        )
        return sorted(text_counts.elements()), sorted(entries)

    def _add(self, name: str, literal: str) -> None:
        """Add an entry without changing the text values."""
        if name not in self.fields:
            self.fields[name] = Counter()
        self.fields[name][literal] += 1
        self.literals[literal] += 1
        self.drift[literal] -= 1
        self.size += 1

    def _forget(self, values: Counter) -> None:
        for literal, count in values.items():
            self.literals[literal] -= count
            if not self.literals[literal]:
                del self.literals[literal]


def apply_request(
    document: Document | None, op: str, expected_version: int | None, entries: Entries
) -> tuple[Document | None, str]:
    """Apply one request and return the resulting document and the outcome."""
    if op not in ("insert", "replace", "merge", "update", "delete"):
        return document, "unknown_op"
    if op in ("update", "delete"):
        if document is None:
            return None, "missing"
        if expected_version not in (None, document.version):
            return document, "conflict"
    if op == "delete":
        return None, "deleted"
    if op == "insert" and document is not None:
        return document, "conflict"
    target = document or Document()
    changed = (
        target.merge(entries)
        if op == "merge"
        else target.overwrite(entries, keep_others=op == "update")
    )
    if document is None:
        return target, "created"
    target.version += changed
    return target, "updated" if changed else "unchanged"


def replay(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Replay segments of request histories. Each must be sorted by ``seq``, with its initial document (if any) first.

    Yield one outcome row per distinct request, then a row with the final document if it exists.
    """
    for (uri, context, _), history in groupby(rows, key=lambda row: row[:3]):
        document, previous_seq = None, None
        for _, _, _, seq, op, version, names, literals, text_values in history:
            entries = list(zip(names, literals))
            if seq is None:
                document = Document(version)
                document.load(entries, text_values)
            elif seq != previous_seq:
                document, outcome = apply_request(document, op, version, entries)
                version_and_size = (
                    (document.version, document.size) if document else (None, None)
                )
                yield uri, context, (seq, op, outcome, *version_and_size), None
            previous_seq = seq
        if document:
            yield uri, context, None, (document.version, *document.content())
