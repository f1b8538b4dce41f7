"""Chat template for rendering and parsing conversation turns.

A turn is ``<s>role<|text|>text</s>`` followed by a newline. A control string inside a role or text
is escaped with a backslash after its first character, as in ``<\\/s>``. If it already has backslashes
there, one more is added, which makes the escaping reversible. All other text is left unchanged.
"""

import re

BEGIN, TEXT, END = "<s>", "<|text|>", "</s>"

# This template's delimiters, plus special tokens of widely used models and tokenizers.
CONTROL_STRINGS = (BEGIN, TEXT, END, "<|endoftext|>", "[INST]", "[/INST]")

_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})" for token in CONTROL_STRINGS
)
_ESCAPE_PATTERN = re.compile(f"({_CONTROL_START_PATTERN})")
_UNESCAPE_PATTERN = re.compile(rf"({_CONTROL_START_PATTERN})\\")
_TURN_PATTERN = re.compile(
    f"{re.escape(BEGIN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape all control strings in ``text``."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a (prefix, escaped text, suffix) tuple."""
    return BEGIN + escape(role) + TEXT, escape(text), END + "\n"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse rendered turns into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
