"""Extract text blocks from HTML, keyed by their root-to-leaf path of block-level tags."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role. Any tag not listed here is treated as inline markup.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = _HEADING_TAGS | frozenset(
    """p hgroup blockquote pre ul ol li dl dt dd figure figcaption
    table caption thead tbody tfoot tr details summary""".split()
)
_CONTAINER_TAGS = frozenset("article main section div center td th".split())
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside address form fieldset dialog".split()
)
_HIDDEN_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_ROOT_TAGS = frozenset(("html", "head", "body"))

# Maps a start tag to the open elements it implicitly closes. Every block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Keywords in a class, id or role that indicate boilerplate. Words must match in full; stems match as substrings.
_BOILERPLATE_WORDS = frozenset(
    """nav menu pagination pager header masthead topbar toolbar banner foot contentinfo copyright disclaimer
    aside complementary widget related recommended teaser share social notice consent gdpr popup modal dialog
    alert subscribe signup login ad ads promo reply replies responses""".split()
)
_BOILERPLATE_STEM = re.compile(
    "navbar|navigation|breadcrumb|footer|sidebar|cookie|newsletter|advert|sponsor|comment(?!ar)",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PUNCTUATION = ".,;:!?。，、！？"
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class TagPath:
    """A tag path with aggregate statistics for the blocks directly under it. Link text is counted separately."""

    parent: TagPath | None
    tag: str
    is_furniture: bool = False
    n_elements: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_punctuation: int = 0


def read_blocks(html: str) -> tuple[list[TagPath], list[tuple[TagPath, str]]]:
    """Return all tag paths (parents first) and the non-empty, whitespace-normalized blocks in document order."""
    # Drop unterminated markup, as browsers do. Otherwise the parser rescans the remaining input at every "<".
    if unterminated := _MARKUP_START.search(html, html.rfind(">") + 1):
        html = html[: unterminated.start()]
    reader = _BlockReader()
    reader.feed(
        _OVERLONG_REFERENCE.sub("\ufffd", html)
    )  # Avoid Python's digit limit for int conversion.
    reader.close()
    return list(reader.paths.values()), reader.blocks


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    element_id = (
        "" if tag in _HEADING_TAGS else attributes["id"]
    )  # A heading's id just repeats its text.
    names = f"{attributes['class']} {element_id} {attributes['role']}"
    words = map(str.lower, _NAME_WORD.findall(names))
    return (
        tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or bool(_BOILERPLATE_STEM.search(names))
    )


class _Element(NamedTuple):
    tag: str
    path: TagPath
    in_link: bool
    unseen: bool


class _BlockReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = TagPath(None, "body")
        self.paths: dict[tuple, TagPath] = {(): root}
        self.blocks: list[tuple[TagPath, str]] = []
        self._open = [_Element("body", root, in_link=False, unseen=False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _ROOT_TAGS:
            self.handle_endtag(tag)
            return
        attributes = defaultdict(str, ((name, value or "") for name, value in attrs))
        is_boilerplate = _is_boilerplate(tag, attributes)
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDING_STYLE.search(attributes["style"]))
        )

        path = self._open[-1].path
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].path.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close(self._open[-1].path.tag)
            parent = self._open[-1].path
            # Containers are distinguished by class (and id, for divs); prose elements only by tag.
            label = (
                ()
                if tag in PROSE_TAGS
                else (attributes["class"], tag == "div" and attributes["id"])
            )
            path = self.paths.setdefault(
                (parent, tag, is_boilerplate, label),
                TagPath(parent, tag, is_boilerplate),
            )
            path.n_elements += 1
        else:
            is_hidden |= is_boilerplate
        outer = self._open[-1]
        self._depths[tag].append(len(self._open))
        self._open.append(
            _Element(
                tag,
                path,
                outer.in_link or "href" in attributes,
                outer.unseen or is_hidden,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS:
            self._end_block()
        # A misnested inline end tag doesn't close blocks that were opened inside the inline element.
        if self._depths[tag] and (
            tag in _BLOCK_TAGS
            or tag in _HIDDEN_TAGS
            or self._open[self._depths[tag][-1]].path is self._open[-1].path
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        _, path, in_link, is_hidden = self._open[-1]
        if is_hidden:
            return
        self._pending.append(data)
        if in_link:
            path.n_link_chars += len(data.strip())
        else:
            path.n_chars += len(data.strip())
            path.n_punctuation += sum(map(data.count, _PUNCTUATION))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class fails on most such sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if not self.rawdata.startswith("<!--"):
            super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            path = self._open[-1].path
            path.n_blocks += 1
            self.blocks.append((path, text))
        self._pending.clear()
