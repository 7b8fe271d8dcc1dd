"""A lenient HTML tokenizer that reduces a web page to its block elements and their text."""

from __future__ import annotations

import re
from html import unescape
from string import digits

# A page is a list of tokens: (OPEN, label, boilerplate flag), (TEXT, text, link character count) and (CLOSE, "", 0).
OPEN, TEXT, CLOSE = range(3)
Token = tuple[int, str, int]

# Element categories, based on the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
IMPLIED_TAGS = frozenset({"html", "head", "body"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN_TAGS = frozenset({"article", "main"})
# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search for an element to close).
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer foot footer masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Headings that mark their container as boilerplate when they are its first child.
BOILERPLATE_HEADING = re.compile(
    r"[\d\W]*+((reader |user )?comments?|replies|responses|leave a (comment|reply)|kommentare|commentaires|comentarios"
    r"|(related|more|popular) (articles|posts|stories)|advertisement)[\d\W]*+",
    re.IGNORECASE,
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse integers with thousands of digits; eight digits already exceed the largest code point.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> list[Token]:
    """Return properly nested tokens, even for malformed HTML. Inline tags and hidden content are dropped."""
    tokenizer, position = _HtmlTokenizer(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            tokenizer.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            tokenizer.close(tag.lower())
        elif tag:
            tokenizer.open(tag.lower(), attributes)
    tokenizer.add_text(html[position:])
    tokenizer.close_to(0)
    return tokenizer.tokens


def tag_of(label: str) -> str:
    """Extract the tag from a label: an element's tag followed by its first class, or else its id, without numbers."""
    return label.partition(" ")[0]


class _HtmlTokenizer:
    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self._open: list[str] = []
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False
        # While inside a hidden element: its tag and the nesting count of that tag.
        self._hiding_tag, self._hiding = "", 0

    def add_text(self, text: str) -> None:
        if not self._hiding:
            self._parts.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._link_chars += len(self._parts[-1].strip()) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or tag in IMPLIED_TAGS
            or (tag in HIDDEN_TAGS and attributes.endswith("/"))
        ):
            if tag in ("br", "hr") and not self._hiding:
                self._end_block()
            return
        is_block = tag not in INLINE_TAGS and tag not in HIDDEN_TAGS
        if self._hiding and not (is_block and self._hiding_tag == "p"):
            self._hiding += tag == self._hiding_tag
            return
        name, boilerplate, hidden = (
            _read_attributes(tag, attributes) if attributes else ("", False, False)
        )
        self._hiding = 0
        if is_block:
            self._close_implied(tag)
        if (
            hidden
            or tag in HIDDEN_TAGS
            or (boilerplate and not is_block and self._depth_of({"pre"}) < 0)
        ):
            self._hiding_tag, self._hiding = tag, 1
        elif is_block:
            page_header = "header" in (tag, name) and self._depth_of(MAIN_TAGS) < 0
            self.tokens.append(
                (
                    OPEN,
                    f"{tag} {name}".strip(),
                    int(boilerplate or page_header or tag in BOILERPLATE_TAGS),
                )
            )
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if self._hiding and tag == self._hiding_tag:
            self._hiding -= 1
        elif tag == "a":
            self._in_link = False
        elif (depth := self._depth_of(HEADINGS if tag in HEADINGS else (tag,))) >= 0:
            # A hidden element that requires its own end tag is not closed by other end tags inside it.
            if not self._hiding or self._hiding_tag in ("p", *_ENDED_BY, *INLINE_TAGS):
                self._hiding, self._in_link = 0, False
                self.close_to(depth)

    def close_to(self, depth: int) -> None:
        self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop()].pop()
            self.tokens.append((CLOSE, "", 0))

    def _close_implied(self, tag: str) -> None:
        tags_to_close, scope_tags = _ENDED_BY.get(tag, ((), ()))
        if tags_to_close and (depth := self._depth_of(tags_to_close)) > self._depth_of(
            scope_tags
        ):
            self.close_to(depth)
        else:
            innermost = self._open[-1] if self._open else ""
            self.close_to(
                len(self._open)
                - (innermost == "p" or (innermost in HEADINGS and tag != "div"))
            )

    def _depth_of(self, tags: frozenset[str] | set[str] | tuple[str, ...]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))],
            default=-1,
        )

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            match self.tokens[-2:]:
                case [(outer, label, _), (inner, heading, _)] if outer == inner == OPEN:
                    if tag_of(heading) in HEADINGS - {
                        "h1"
                    } and BOILERPLATE_HEADING.fullmatch(text):
                        self.tokens[-2] = OPEN, label, 1
            self.tokens.append((TEXT, text, min(self._link_chars, len(text))))
        self._parts, self._link_chars = [], 0


def _read_attributes(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Parse an element's attributes into its normalized name, a boilerplate flag and a hidden flag."""
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        name
        for key in ("class", "id", "role")
        if key in values
        for name in values[key].split()
    ]
    words = [[word.lower() for word in _NAME_WORDS.findall(name)] for name in names]
    # Check only an article's first class: the rest are arbitrary topic names that could match a boilerplate keyword.
    words_to_check = words[:1] if tag in MAIN_TAGS else words
    boilerplate = any(
        word.rstrip(digits) in BOILERPLATE_WORDS
        for name in words_to_check
        for word in name
    )
    hidden = "hidden" in values or bool(
        "style" in values and _HIDING_STYLE.search(values["style"])
    )
    return "-".join(words[0]) if words else "", boilerplate, hidden
