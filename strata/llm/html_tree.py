"""Block structure of a web page: elements that start a new line, and the texts between them."""

from __future__ import annotations

import html
import re

# Comments, elements whose content is no text, tags (quoted values may hold >), declarations.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|noscript|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attributes2>[^>]*+)>
    |<[!?/][^>]*+>""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark picture q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An open element that a new one of the given kinds ends.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}
LISTS = {"ul", "ol", "dl", "table"}


class Page:
    """Nodes in page order: parents before children; texts are leaves with tag ``#text``."""

    def __init__(self, source: str):
        self.parent, self.tags, self.names = [-1], ["#page"], [""]
        self.texts: dict[int, tuple[str, int]] = {}  # leaf: its text, and how much of it is in links
        self._open, self._links, self._buffer, self._linked = [0], 0, [], 0
        at = 0
        for token in TOKEN.finditer(source):
            self._text(source[at : token.start()])
            at = token.end()
            tag = token["tag"] or token["tag2"]
            if tag:
                self._tag(tag.lower(), token["end"] or token["end2"], token["attributes"] or token["attributes2"] or "")
        self._text(source[at:])
        self._flush()

    def _text(self, text: str) -> None:
        if text:
            self._buffer.append(text)
            if self._links:
                self._linked += len(text)

    def _flush(self) -> None:
        if self._buffer:
            text = " ".join(html.unescape("".join(self._buffer)).split())
            if text:
                self._add("#text", "")
                self.texts[len(self.tags) - 1] = (text, self._linked)
            self._buffer, self._linked = [], 0

    def _add(self, tag: str, names: str) -> None:
        self.parent.append(self._open[-1])
        self.tags.append(tag)
        self.names.append(names)

    def _tag(self, tag: str, end: str, attributes: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self._links = 0 if end else 1
            return
        if tag == "br":
            self._buffer.append(" ")
            return
        if tag in ("img", "input", "source"):
            return
        self._flush()
        self._links = 0
        if tag in VOID:
            return
        if end:
            for k in range(len(self._open) - 1, 0, -1):
                if self.tags[self._open[k]] == tag:
                    del self._open[k:]
                    break
            return
        if self.tags[self._open[-1]] == "p":
            self._open.pop()
        for k in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[k]]
            if tag in ENDED_BY.get(name, ()):
                del self._open[k:]
                break
            if name in LISTS:
                break
        self._add(tag, " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if attributes else "")
        self._open.append(len(self.tags) - 1)
