"""A reversible chat template whose output parses back into the original turns, regardless of their content."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


# Any callable that renders a conversation as training text.
Template = Callable[[Sequence[Turn]], str]

# The control tokens are <s>, </s>, [INST], [/INST], [REPLY], [ROLE], [TEXT] and [/ROLE]. They are escaped with a
# backslash after the opening bracket. Tokens that already look escaped get another, so escaping is reversible.
_ESCAPE_PATTERN = re.compile(r"<(?=\\*/?s>)|\[(?=\\*(?:/?INST|REPLY|/?ROLE|TEXT)\])")
_UNESCAPE_PATTERN = re.compile(rf"({_ESCAPE_PATTERN.pattern})\\")
_TURN_PATTERN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[REPLY\] (?P<assistant>.*?)</s>"
    r"|\[ROLE\] (?P<role>.*?) \[TEXT\] (?P<text>.*?) \[/ROLE\]",
    re.DOTALL,
)


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_instructions(turns: Sequence[Turn]) -> str:
    """Render turns as `<s>[INST] question [/INST][REPLY] answer</s>`.

    Roles other than user and assistant use `[ROLE] name [TEXT] text [/ROLE]`.
    """
    return "<s>" + "".join(
        _add_role_markers(role, escape(text)) for role, text in turns
    )


def parse_instructions(rendered: str) -> list[Turn]:
    """Parse the output of `render_instructions` back into turns."""
    return [
        Turn(
            match.lastgroup if match["role"] is None else unescape(match["role"]),
            unescape(match[match.lastgroup]),
        )
        for match in _TURN_PATTERN.finditer(rendered)
    ]


def _add_role_markers(role: str, text: str) -> str:
    if role == "user":
        return f"[INST] {text} [/INST]"
    if role == "assistant":
        return f"[REPLY] {text}</s>"
    return f"[ROLE] {escape(role)} [TEXT] {text} [/ROLE]"
