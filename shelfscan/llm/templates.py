"""Infer the template shared by a host's pages using equivalence classes (Arasu and Garcia-Molina 2003).

A token's role is its position in the page's DOM tree. Roles with the same occurrence vector (count per page) form a
class. A class is valid if its roles always appear in the same order and it is always nested in the same gap of one
enclosing class. The nested valid classes form the template, and its gaps are the slots for page-specific text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from shelfscan.llm.markup import CLOSE, OPEN, TEXT, Token

# Thresholds for inclusion in the template: the fraction of pages for a class, and the number of pages for a text.
MIN_SUPPORT = 0.1
MIN_TEXT_PAGES = 3
# Elements without a class or id that are distinguished by position, if their count per parent is constant.
LAYOUT_LABELS = frozenset({"div", "section", "table", "tr", "td", "ul"})


@dataclass(eq=False, slots=True)
class Role:
    """A start tag, end tag or text at one tree position. ``element`` is the start tag it is nested in or closes."""

    kind: int
    value: str
    mark: int
    element: Role | None
    occurrences: Counter[int] = field(default_factory=Counter)
    member_of: EquivalenceClass | None = None
    place: int = 0


@dataclass(eq=False, slots=True)
class EquivalenceClass:
    """Ordered roles that share an occurrence vector, and the slot that the class is nested in."""

    roles: list[Role]
    nested_in: Slot | None = None

    def is_record(self) -> bool:
        """Return whether the class spans multiple elements and repeats within a page, like comments or teasers."""
        return (
            sum(role.kind == OPEN for role in self.roles) > 1
            and max(self.roles[0].occurrences.values()) > 1
        )


# A class and the index of the role that precedes the gap. The page itself is (None, 0).
Slot = tuple[EquivalenceClass | None, int]


class Template:
    """The valid equivalence classes of a set of pages, with each page stored as a list of roles."""

    def __init__(self, pages: list[list[Token]]):
        self.root = Role(OPEN, "body", 0, None, Counter(range(len(pages))))
        self.pages = self._assign_roles(pages)
        self.classes = self._find_classes()
        while invalid := set(map(self._first_invalid, self.pages)) - {None}:
            self.classes = [
                part
                for eq_class in self.classes
                for part in (
                    _split_by_element(eq_class) if eq_class in invalid else [eq_class]
                )
            ]
            for eq_class in self.classes:
                eq_class.nested_in = None

    def slots(self, page: list[Role]) -> Iterator[tuple[Slot, Role]]:
        """Yield the enclosing template slot and the role of each text on the page, in document order."""
        slot_stack: list[Slot] = [(None, 0)]
        for role in page:
            if role.kind == TEXT:
                yield slot_stack[-1], role
            if role.member_of:
                _advance_gap(slot_stack, role)

    def _assign_roles(self, pages: list[list[Token]]) -> list[list[Role]]:
        roles = {}
        discriminators = _differentiate_roles(pages)
        page_roles = [[] for _ in pages]
        for page_idx, page in enumerate(pages):
            element = self.root
            for token_idx, (kind, value, mark) in enumerate(page):
                key = (
                    element,
                    kind,
                    value,
                    mark,
                    discriminators.get((page_idx, token_idx)),
                )
                role = roles.get(key) or roles.setdefault(
                    key, Role(kind, value, mark, element)
                )
                role.occurrences[page_idx] += 1
                page_roles[page_idx].append(role)
                element = (
                    role
                    if kind == OPEN
                    else element.element if kind == CLOSE else element
                )
        return page_roles

    def _find_classes(self) -> list[EquivalenceClass]:
        roles_by_vector = defaultdict(list)
        for role in dict.fromkeys(role for page in self.pages for role in page):
            if len(role.occurrences) >= max(
                MIN_SUPPORT * len(self.pages), MIN_TEXT_PAGES * (role.kind == TEXT)
            ):
                # Text whose occurrence vector differs from its element's is shared content, not template text.
                if role.kind != TEXT or role.occurrences == role.element.occurrences:
                    roles_by_vector[tuple(role.occurrences.items())].append(role)
        return [_build_equivalence_class(roles) for roles in roles_by_vector.values()]

    def _first_invalid(self, page: list[Role]) -> EquivalenceClass | None:
        """Return the smallest splittable class involved in the page's first ordering or nesting violation, if any."""
        slot_stack: list[Slot] = [(None, 0)]
        for role in (role for role in page if role.member_of):
            eq_class, (enclosing, _) = role.member_of, slot_stack[-1]
            eq_class.nested_in = eq_class.nested_in or slot_stack[-1]
            if slot_stack[-1] != (
                (eq_class, role.place - 1) if role.place else eq_class.nested_in
            ):
                candidates = [eq_class, enclosing] if role.place else [eq_class]
                if splittable := [
                    candidate
                    for candidate in candidates
                    if candidate and len(_group_by_element(candidate)) > 1
                ]:
                    return min(splittable, key=lambda candidate: len(candidate.roles))
            _advance_gap(slot_stack, role)
        return None


def _differentiate_roles(pages: list[list[Token]]) -> dict[tuple[int, int], object]:
    """Return discriminators for start tags that share a path, keyed by page index and token index.

    The discriminator is the tag's sibling ordinal if every parent has the same number of such tags, or its text if
    that text appears exactly once on every page with the path.
    """
    path_ids, pages_by_path = {}, defaultdict(set)
    siblings = defaultdict(lambda: defaultdict(list))
    tags_by_text = defaultdict(list)
    for page_idx, page in enumerate(pages):
        parents = [(-1, -1)]
        for token_idx, (kind, value, _) in enumerate(page):
            parent_path, parent_idx = parents[-1]
            if kind == OPEN:
                path = path_ids.setdefault((parent_path, value), len(path_ids))
                parents.append((path, token_idx))
                pages_by_path[path].add(page_idx)
                if value in LAYOUT_LABELS:
                    siblings[path][page_idx, parent_idx].append((page_idx, token_idx))
            elif kind == CLOSE:
                parents.pop()
            elif 0 <= parent_idx == token_idx - 1 and page[token_idx + 1][0] == CLOSE:
                tags_by_text[parent_path, value].append((page_idx, parent_idx))

    discriminators = {}
    for groups in siblings.values():
        if len(groups) > 1 and len(set(map(len, groups.values()))) == 1:
            discriminators.update(
                (tag, ordinal)
                for group in groups.values()
                for ordinal, tag in enumerate(group)
            )
    for (path, text), tags in tags_by_text.items():
        if len(tags) >= MIN_TEXT_PAGES and [page_idx for page_idx, _ in tags] == sorted(
            pages_by_path[path]
        ):
            discriminators.update(dict.fromkeys(tags, text))
    return discriminators


def _advance_gap(slot_stack: list[Slot], role: Role) -> None:
    """Pop the slot that precedes a template role and push the one that follows it."""
    if role.place and len(slot_stack) > 1:
        slot_stack.pop()
    if role.place < len(role.member_of.roles) - 1:
        slot_stack.append((role.member_of, role.place))


def _build_equivalence_class(roles: list[Role]) -> EquivalenceClass:
    eq_class = EquivalenceClass(roles)
    for i, role in enumerate(roles):
        role.member_of, role.place = eq_class, i
    return eq_class


def _group_by_element(eq_class: EquivalenceClass) -> list[list[Role]]:
    roles_by_element = defaultdict(list)
    for role in eq_class.roles:
        roles_by_element[role if role.kind == OPEN else role.element].append(role)
    return list(roles_by_element.values())


def _split_by_element(invalid_class: EquivalenceClass) -> list[EquivalenceClass]:
    """Split an invalid class into one class per element, since their occurrence vectors matched only by chance."""
    return [
        _build_equivalence_class(roles) for roles in _group_by_element(invalid_class)
    ]
