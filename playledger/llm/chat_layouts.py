"""Declared layouts of chat records, selected by the fingerprint of a record's field paths.

A path names a nested field, with ``[]`` for the elements of a list: ``messages[].role``. The
fingerprint is a hash of all paths in a record. It is the lookup key for the layout, and a single
``groupBy`` on it shows which schemas a dataset contains and which have no matching layout yet.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import xxhash

Turn = tuple[str, str]

_LAYOUT_CACHE_SIZE = 10_000


@dataclass(frozen=True)
class FieldTurnSpec:
    """A single turn with a fixed ``role``, built by joining field values with blank lines.

    The first field is required unless the turn is ``optional``. Empty optional turns are omitted.
    """

    role: str
    paths: Sequence[str]
    optional: bool = False

    @property
    def required(self) -> set[str]:
        return set() if self.optional else {self.paths[0]}

    def turns(self, record: dict) -> list[Turn]:
        text = "\n\n".join(
            filter(None, [_to_text(_get_by_path(record, path)) for path in self.paths])
        )
        return [(self.role, text)] if text or not self.optional else []


@dataclass(frozen=True)
class MessageListSpec:
    """One turn per element of the list at ``path``; ``roles`` maps aliases to standard roles."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> set[str]:
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: dict) -> list[Turn]:
        messages = _get_by_path(record, self.path) or []
        raw_turns = [
            (
                _to_text(_get_by_path(msg, self.role)),
                _to_text(_get_by_path(msg, self.text)),
            )
            for msg in messages
        ]
        return [(self.roles.get(role, role), text) for role, text in raw_turns]


@dataclass(frozen=True)
class ChatLayout:
    """A named chat format that extracts a record's turns by applying ``parts`` in order."""

    name: str
    parts: Sequence[FieldTurnSpec | MessageListSpec]

    def fits(self, paths: set[str]) -> bool:
        return all(part.required <= paths for part in self.parts)

    def turns(self, record: dict) -> list[Turn]:
        return [turn for part in self.parts for turn in part.turns(record)]


def _build_qa_layout(question_paths: Sequence[str], answer_path: str) -> ChatLayout:
    parts = [
        _SYSTEM_TURN_SPEC,
        FieldTurnSpec("user", question_paths),
        FieldTurnSpec("assistant", [answer_path]),
    ]
    return ChatLayout(f"{question_paths[0]}/{answer_path}", parts)


_SYSTEM_TURN_SPEC = FieldTurnSpec("system", ["system", "system_prompt"], optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "model": "assistant"}

# Layouts commonly used by public instruction and chat datasets. The first match is used.
LAYOUTS = (
    ChatLayout("turns", [MessageListSpec("turns", "role", "text")]),
    ChatLayout(
        "messages", [_SYSTEM_TURN_SPEC, MessageListSpec("messages", "role", "content")]
    ),
    ChatLayout(
        "conversations",
        [
            _SYSTEM_TURN_SPEC,
            MessageListSpec("conversations", "from", "value", _ROLE_ALIASES),
        ],
    ),
    ChatLayout(
        "contents", [MessageListSpec("contents", "role", "parts", _ROLE_ALIASES)]
    ),
    _build_qa_layout(["instruction", "input"], "output"),
    _build_qa_layout(["instruction", "context"], "response"),
    _build_qa_layout(["prompt"], "completion"),
    _build_qa_layout(["prompt"], "response"),
    _build_qa_layout(["question"], "answer"),
    _build_qa_layout(["question"], "response"),
)


class LayoutIndex:
    """A layout cache keyed by schema fingerprint. A cache miss searches the declared layouts."""

    def __init__(self, layouts: Sequence[ChatLayout]) -> None:
        self._layouts = layouts
        self._by_fingerprint: dict[str, ChatLayout | None] = {}

    def select(self, record: object) -> tuple[str, ChatLayout | None]:
        paths = set(iter_field_paths(record))
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in self._by_fingerprint:
            if len(self._by_fingerprint) >= _LAYOUT_CACHE_SIZE:
                self._by_fingerprint.clear()
            matches = (layout for layout in self._layouts if layout.fits(paths))
            self._by_fingerprint[fingerprint] = next(matches, None)
        return fingerprint, self._by_fingerprint[fingerprint]


def iter_field_paths(value: object, prefix: str = "") -> Iterator[str]:
    """Yield the path of every field in a decoded JSON value, regardless of the field's content."""
    if isinstance(value, list):
        for element in value:
            yield from iter_field_paths(element, f"{prefix}[]")
    elif isinstance(value, dict):
        for name, child in value.items():
            path = f"{prefix}.{name}" if prefix else name
            yield path
            yield from iter_field_paths(child, path)


def _get_by_path(value: object, path: str) -> object:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _to_text(value: object) -> str:
    """Convert to text: null is empty, list parts are concatenated, non-text values become JSON."""
    if isinstance(value, list):
        return "".join(map(_to_text, value))
    if isinstance(value, dict) and "text" in value:
        return _to_text(value["text"])
    text = (
        value
        if isinstance(value, str | None)
        else json.dumps(value, ensure_ascii=False)
    )
    return (text or "").encode(errors="replace").decode()
