"""Text blocks of web pages, with the tag path and word features of each."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np

PATH_BINS, WORD_BINS = 256, 16
FEATURES = PATH_BINS + WORD_BINS + 4
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[^<]*+|[^<]++""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is never text, those without content, and those that don't end a block.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select"}
EMPTY = {"br", "img", "hr", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track", "param"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img",
}
#: Elements that a next one of the same kind closes.
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


@dataclass
class TextBlock:
    text: str
    path: tuple[str, ...]
    linked: int  # characters inside links


def blocks(page: str) -> list[TextBlock]:
    """The non-empty text blocks of a page in order.

    Inline elements and line breaks don't end a block; white space becomes one space and character
    references are decoded. Unclosed, unopened and cut-off elements are tolerated.
    """
    found: list[TextBlock] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    state = {"linked": 0, "path": ()}

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(TextBlock(text, state["path"], state["linked"]))
        parts.clear()
        state["linked"] = 0

    at = 0
    while match := MARKUP.match(page, at):
        at = match.end()
        closing, name, attributes = match[1], match[2], match[3]
        if name is None:
            if match[0][:2] not in ("<!", "<?"):
                if not "".join(parts).strip():
                    state["path"] = tuple(word for tag, names in stack if tag not in INLINE for word in (tag, *names))
                parts.append(match[0])
                state["linked"] += len(match[0]) if any(tag == "a" for tag, _ in stack[-4:]) else 0
            continue
        name = name.lower()
        if name not in INLINE:
            end_block()
        elif name in EMPTY:
            parts.append(" ")
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name in HIDDEN:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in EMPTY and not attributes.endswith("/"):
            if name in CLOSED_BY_NEXT:
                depth = next((i for i in range(len(stack) - 1, max(-1, len(stack) - 8), -1) if stack[i][0] == name), None)
                if depth is not None and all(tag in INLINE for tag, _ in stack[depth + 1 :]):
                    del stack[depth:]
            words = " ".join("".join(g) for g in NAMES.findall(attributes))
            stack.append((name, tuple(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower()))))
    end_block()
    return found


def features(page: list[TextBlock]) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, and its length, links and place."""
    out = np.zeros((len(page), FEATURES), np.float32)
    for row, block in zip(out, page):
        for word in block.path:
            row[crc32(word.encode()) % PATH_BINS] = 1
        words = block.text.split()
        for word in words:
            row[PATH_BINS + crc32(word.encode("utf-8", "replace")) % WORD_BINS] += 1 / len(words)
        row[-4:] = np.log1p(len(words)) / 5, block.linked / (len(block.text) + 1), block.text[-1] in ".!?", 1
    return out
