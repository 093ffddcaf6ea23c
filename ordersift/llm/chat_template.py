"""Chat template that wraps each turn in role delimiters and escapes delimiters in its text."""

import re

ASSISTANT, SYSTEM = "assistant", "system"

# Opening and closing tags per role. Any other role is rendered as `[ROLE]tool[TEXT]...[/ROLE]`.
ROLE_DELIMITERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
ROLE_OPEN = "[ROLE]"
TEXT_OPEN = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
CONTROL_STRINGS = (*sum(ROLE_DELIMITERS.values(), ()), ROLE_OPEN, TEXT_OPEN, ROLE_CLOSE)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_OPENING_TAG = {
    opening_tag: role for role, (opening_tag, _) in ROLE_DELIMITERS.items()
}


def escape(text: str) -> str:
    r"""Escape backslashes and control strings with a backslash: `</s>` becomes `<\/s>`."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as its opening tag, escaped text and closing tag."""
    opening_tag, closing_tag = ROLE_DELIMITERS.get(role) or (
        f"{ROLE_OPEN}{escape(role)}{TEXT_OPEN}",
        ROLE_CLOSE,
    )
    return opening_tag, escape(text), closing_tag


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse concatenated rendered turns into (role, text) pairs."""
    parts = _CONTROL_PATTERN.split(formatted)
    turns = []
    role = ""
    for tag, content in zip(parts[1::2], parts[2::2]):
        if tag == ROLE_OPEN:
            role = unescape(content)
        elif tag == TEXT_OPEN or tag in _ROLE_BY_OPENING_TAG:
            turns.append((_ROLE_BY_OPENING_TAG.get(tag, role), unescape(content)))
    return turns
