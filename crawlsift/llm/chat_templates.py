"""Chat templates and template-agnostic helpers for locating each turn in the rendered output."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, unquote

Message = dict[str, str]
Span = tuple[int, int]


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format whose black-box ``render`` function converts messages (``role``/``content`` dicts) to a string.

    ``markers`` are the prefixes of its control strings. Message content is escaped by inserting a backslash after a
    marker's first character, in addition to any already there. This prevents turn injection and is reversible.

    ``concatenates`` declares that ``render(a + b) == render(a) + render(b)``, so turns can be rendered without history.
    """

    render: Callable[[Sequence[Message]], str]
    markers: tuple[str, ...] = ("<|",)
    concatenates: bool = False

    def __post_init__(self) -> None:
        reserved = {marker[:1] for marker in self.markers} | {"\\"}
        if not self.markers or any(
            len(m) < 2 or m[0] == "\\" or reserved & set(m[1:]) for m in self.markers
        ):
            raise ValueError(
                "Markers need two characters or more, no backslash, and no marker's first one inside"
            )

    def escape(self, text: str) -> str:
        return re.sub(self._gaps(""), r"\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self._gaps(r"\\"), "", text)

    def _gaps(self, escape_pattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(m[0])}){escape_pattern}(?=\\*+{re.escape(m[1:])})"
            for m in self.markers
        )


def render_chatml(messages: Sequence[Message]) -> str:
    return "".join(
        f"<|im_start|>{quote(turn['role'])}\n{turn['content']}<|im_end|>\n"
        for turn in messages
    )


CHATML = ChatTemplate(render_chatml, concatenates=True)


def parse_chatml(formatted: str) -> list[tuple[str, str]]:
    """Parse ChatML into the original role and text of each turn."""
    turns = re.findall(
        r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL
    )
    return [(unquote(role), CHATML.unescape(content)) for role, content in turns]


class Rendering(NamedTuple):
    formatted: str
    turns: list[Span | None]
    contents: list[Span | None]
    rewritten_at: int | None


def render_incrementally(
    template: ChatTemplate, messages: Sequence[Message], history_length: int = 0
) -> Rendering:
    """Render successive prefixes of a conversation, taking the text each one appends as the span of its last turn.

    If a prefix's output does not start with the previous output, the template rewrites history, and ``rewritten_at`` is
    the first turn that caused it. In that case turns have no spans, and contents are located in the final output.
    Otherwise the result omits the output of the first ``history_length`` messages, and spans are relative to the rest.
    """
    previous, turn_spans, content_spans = (
        template.render(messages[:history_length]) if history_length else "",
        [],
        [],
    )
    offset = len(previous)
    for turn_index in range(history_length, len(messages)):
        prefix = messages[: turn_index + 1]
        current = template.render(prefix)
        if not current.startswith(previous):
            final = template.render(messages)
            content_spans = [
                _locate_content(template, messages, index, final)
                for index in range(len(messages))
            ]
            return Rendering(final, [None] * len(messages), content_spans, turn_index)
        turn_spans.append((len(previous), len(current)))
        content_spans.append(_locate_content(template, prefix, turn_index, current))
        previous = current
    relative_spans = (
        [span and (span[0] - offset, span[1] - offset) for span in spans]
        for spans in (turn_spans, content_spans)
    )
    return Rendering(previous[offset:], *relative_spans, None)


def _locate_content(
    template: ChatTemplate, messages: Sequence[Message], turn_index: int, rendered: str
) -> Span | None:
    """Find the span of a turn's content by replacing it with a sentinel and rendering again.

    Return None unless the sentinel appears exactly once and the surrounding output is unchanged.
    """
    # Digits are unaffected by trimming and case conversion, and a sentinel of this form cannot overlap itself.
    sentinel = next(
        digits
        for exponent in count(3)
        if (digits := f"7{'0' * 2**exponent}3") not in rendered
    )
    substituted = [
        *messages[:turn_index],
        messages[turn_index] | {"content": sentinel},
        *messages[turn_index + 1 :],
    ]
    context = template.render(substituted).split(sentinel)
    if len(context) != 2:
        return None
    start = len(context[0])
    end = len(rendered) - len(context[1])
    return (
        (start, end)
        if start <= end
        and rendered.startswith(context[0])
        and rendered.endswith(context[1])
        else None
    )
