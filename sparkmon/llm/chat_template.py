"""Chat template for rendering typed message parts as text and parsing that text back into turns.

A turn is ``<|im_start|>role<|im_sep|>content<|im_end|>`` followed by a newline. Every special token starts
with ``<|``. Roles and content are escaped by inserting a backslash between those two characters, in
addition to any already there. This prevents special token injection, is fully reversible, and leaves
all other backslashes unchanged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn, leaving attachments as placeholders."""
    for turn in text.split(TURN_END)[:-1]:
        role, _, content = turn.removeprefix(TURN_START).partition(ROLE_END)
        yield unescape(role), unescape(content)


@dataclass(frozen=True)
class TokenCosts:
    """Token costs of attachment placeholders. ``unknown`` is the fallback for a missing or invalid size."""

    patch_pixels: int = 28
    per_second: float = 25.0
    per_page: int = 256
    unknown: int = 256


def _are_valid_measures(*measures: float | None) -> bool:
    return all(measure is not None and 0 < measure < 2**31 for measure in measures)


class ChatRenderer:
    """A visitor over typed parts that renders turns and tracks attachments, loss spans and token counts.

    Offsets are in code points. A marker counts as one token, and a placeholder as its expanded length.
    """

    def __init__(self, count_tokens: Callable[[str], int], costs: TokenCosts):
        self._count_tokens = count_tokens
        self._costs = costs
        self._written: list[str] = []
        self._loss_spans: list[dict] = []
        self._attachments: list[dict] = []
        self._n_chars = self._n_tokens = self._n_turns = 0
        self._learning = False

    def add_turn(self, role: str | None, parts: Iterable[dict | None] | None) -> None:
        self._write(TURN_START, 1)
        self._write_escaped(role or "")
        self._write(ROLE_END, 1)
        self._learning = role == LOSS_ROLE
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        for part_type, group in groupby(
            filter(None, parts or ()), key=lambda part: part["type"] or "text"
        ):
            if part_type == "text":
                self.visit_texts(group)
            else:
                for part in group:
                    visitors.get(part_type, self.visit_unknown)(part)
        self._write(TURN_END, 1)
        self._n_turns += 1

    def visit_texts(self, parts: Iterable[dict]) -> None:
        """Render adjacent text parts, concatenating before escaping so that no marker can form across parts."""
        start = self._n_chars
        self._write_escaped("".join(part.get("text") or "" for part in parts))
        if self._learning and self._n_chars > start:
            self._loss_spans.append({"start": start, "end": self._n_chars})

    def visit_image(self, part: dict) -> None:
        dimensions = part.get("width"), part.get("height")
        patch_counts = (
            math.ceil(size / self._costs.patch_pixels) for size in dimensions
        )
        self._attach(
            "image",
            part,
            math.prod(patch_counts) if _are_valid_measures(*dimensions) else None,
        )

    def visit_audio(self, part: dict) -> None:
        seconds = part.get("seconds")
        self._attach(
            "audio",
            part,
            (
                math.ceil(seconds * self._costs.per_second)
                if _are_valid_measures(seconds)
                else None
            ),
        )

    def visit_document(self, part: dict) -> None:
        pages = part.get("pages")
        self._attach(
            "document",
            part,
            pages * self._costs.per_page if _are_valid_measures(pages) else None,
        )

    def visit_unknown(self, part: dict) -> None:
        self._attach("attachment", part, None)

    def _attach(self, part_type: str, part: dict, n_tokens: int | None) -> None:
        n_tokens = self._costs.unknown if n_tokens is None else n_tokens
        placeholder = f"<|{part_type}_{len(self._attachments)}|>"
        position = {
            "placeholder": placeholder,
            "start": self._n_chars,
            "first_token": self._n_tokens,
        }
        self._attachments.append(
            {
                "type": part["type"],
                "uri": part.get("uri"),
                **position,
                "n_tokens": n_tokens,
            }
        )
        self._write(placeholder, n_tokens)

    def _write_escaped(self, text: str) -> None:
        escaped = escape(text)
        self._write(escaped, self._count_tokens(escaped))

    def _write(self, text: str, n_tokens: int) -> None:
        self._written.append(text)
        self._n_chars += len(text)
        self._n_tokens += n_tokens

    def result(self) -> dict:
        return {
            "text": "".join(self._written),
            "n_turns": self._n_turns,
            "n_tokens": self._n_tokens,
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }
