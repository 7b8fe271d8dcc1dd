"""Select the template slots that contain the article text."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, islice

from shelfscan.llm.markup import HEADINGS, MAIN_TAGS, OPEN, tag_of
from shelfscan.llm.templates import MIN_TEXT_PAGES, Role, Slot, Template

# Elements that are part of the body text rather than containers for it.
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
# Repeated structures that belong to an article, and furniture (page chrome) that never contains one.
ARTICLE_RECORD_TAGS = frozenset("section figure table tr blockquote".split())
NON_ARTICLE_TAGS = frozenset("nav aside header footer".split())
# Weights for text in page chrome and stale slots, and for scores propagated up from plain containers and records.
FURNITURE_WEIGHT = 1e-4
STALE_WEIGHT = 1e-2
PARENT_WEIGHT = 0.5
RECORD_WEIGHT = 0.1
HEADLINE_WEIGHT = 1.9
WRAPPER_SHARE = 0.5
MAX_ANCESTOR_CONTAINERS = 4
# A slot is treated as boilerplate if its link density or duplicate text ratio exceeds these thresholds.
LINK_SHARE, STALE_SHARE = 0.5, 0.6

SlotBinding = tuple[Slot, Role]


class ArticleExtractor:
    """Extract the main text from pages that share a template.

    Selects the container whose slots have the most prose per occurrence across all pages, so a short article is
    found even when followed by long comments. All of its slots are included except page chrome, links, repeated
    records and text that recurs across pages.
    """

    def __init__(self, template: Template):
        self._template = template
        self._fillings = [list(template.slots(page)) for page in template.pages]
        texts_by_location = defaultdict(list)
        for filling in chain.from_iterable(self._fillings):
            texts_by_location[_get_slot_and_element(filling)].append(filling[1])
        self._links = {
            location
            for location, texts in texts_by_location.items()
            if _link_density(texts) > LINK_SHARE
        }
        self._stale = {
            location
            for location, texts in texts_by_location.items()
            if _duplicate_text_ratio(texts) > STALE_SHARE
        }
        self._records = {
            role_class.roles[0]
            for role_class in template.classes
            if role_class.is_record()
        }

        direct_scores: Counter[Role] = Counter()
        for location, texts in texts_by_location.items():
            weight = STALE_WEIGHT if location in self._stale else 1
            direct_scores[location[1]] += weight * sum(
                len(text.value) - text.mark for text in texts
            )
        self._furniture, self._in_furniture = self._find_furniture(direct_scores)
        self._prose: Counter[Role] = Counter()
        for element, score in direct_scores.items():
            self._credit(
                element,
                score * (FURNITURE_WEIGHT if element in self._in_furniture else 1),
            )
        headlines = {
            location[1]
            for location in texts_by_location.keys() - self._stale - self._links
            if _is_title(location[1])
        }
        for container in {headline.element for headline in headlines} - {template.root}:
            self._prose[container] *= HEADLINE_WEIGHT

    def text(self, page_index: int) -> str:
        """Return a page's article text, one block per line."""
        fillings = self._fillings[page_index]
        article_elements = self._article_elements(self._template.pages[page_index])
        selected = [
            filling for filling in fillings if filling[1].element in article_elements
        ]
        selected = [
            filling
            for filling in selected
            if _get_slot_and_element(filling) not in self._links
            or _is_title(filling[1].element)
        ]
        # If nothing in the container varies, the pages are duplicates and the repeated text is not boilerplate.
        are_duplicates = self._stale.issuperset(map(_get_slot_and_element, selected))
        if selected and not any(_is_title(text.element) for _, text in selected):
            selected = (
                list(
                    filter(self._is_headline, fillings[: fillings.index(selected[0])])
                )[-1:]
                + selected
            )
        return "\n".join(
            text.value
            for slot, text in selected
            if are_duplicates or not self._is_boilerplate((slot, text))
        )

    def _find_furniture(
        self, direct_scores: Counter[Role]
    ) -> tuple[set[Role], set[Role]]:
        """Return the page chrome elements, and a second set that also includes their descendants.

        An element that contains a headline and most of the prose is never page chrome, regardless of its markup.
        """
        elements = list(
            dict.fromkeys(
                role
                for page in self._template.pages
                for role in page
                if role.kind == OPEN
            )
        )
        subtree_scores = direct_scores.copy()
        titled_elements = set(filter(_is_title, elements))
        for element in reversed(elements):
            subtree_scores[element.element] += subtree_scores[element]
            if element in titled_elements:
                titled_elements.add(element.element)
        mean_page_score = subtree_scores[self._template.root] / len(
            self._template.pages
        )
        wrappers = {
            role
            for role in titled_elements
            if subtree_scores[role]
            > WRAPPER_SHARE * mean_page_score * len(role.occurrences)
        }
        chrome = {element for element in elements if element.mark} - wrappers
        in_chrome = set()
        for element in elements:
            if element in chrome or element.element in in_chrome:
                in_chrome.add(element)
        return chrome, in_chrome

    def _credit(self, element: Role, score: float) -> None:
        ancestors = _iter_ancestors(element)
        containers = (
            role
            for role in ancestors
            if tag_of(role.value) not in PROSE_TAGS or role in self._records
        )
        for container in islice(containers, MAX_ANCESTOR_CONTAINERS):
            self._prose[container] += score / container.occurrences.total()
            score *= RECORD_WEIGHT if container in self._records else PARENT_WEIGHT

    def _article_elements(self, page: list[Role]) -> set[Role]:
        elements = [self._template.root, *(role for role in page if role.kind == OPEN)]
        path = list(_iter_ancestors(max(elements, key=self._prose.__getitem__)))
        # Fall back to page chrome only as a last resort, e.g. when a form wraps the whole page.
        has_main = any(
            tag_of(role.value) in MAIN_TAGS and role not in self._in_furniture
            for role in elements
        )
        if any(
            role in self._furniture
            and (has_main or tag_of(role.value) in NON_ARTICLE_TAGS)
            for role in path
        ):
            return set()
        selected = {
            next((role for role in path if tag_of(role.value) == "article"), path[0])
        }
        path_elements = set(path)
        for element in elements:
            is_list_entry = (
                element in self._records
                and tag_of(element.value) not in ARTICLE_RECORD_TAGS
            )
            if element.element in selected and (
                element in path_elements
                or not (element in self._furniture or is_list_entry)
            ):
                selected.add(element)
        return selected

    def _is_boilerplate(self, filling: SlotBinding) -> bool:
        text = filling[1]
        return bool(text.member_of) or (
            _get_slot_and_element(filling) in self._stale
            and text.element.value not in PROSE_TAGS
        )

    def _is_headline(self, filling: SlotBinding) -> bool:
        element = filling[1].element
        return (
            _is_title(element)
            and element not in self._in_furniture
            and _get_slot_and_element(filling) not in self._links
        )


def _get_slot_and_element(filling: SlotBinding) -> tuple[Slot, Role]:
    """Return a text's slot and parent element; a slot may contain elements too rare to be part of the template."""
    return filling[0], filling[1].element


def _iter_ancestors(element: Role | None) -> Iterator[Role]:
    while element:
        yield element
        element = element.element


def _is_title(element: Role) -> bool:
    return tag_of(element.value) == "h1"


def _link_density(texts: list[Role]) -> float:
    return sum(text.mark for text in texts) / sum(len(text.value) for text in texts)


def _duplicate_text_ratio(texts: list[Role]) -> float:
    """Return the fraction of a slot's text already seen in it on earlier pages, ignoring repeats within a page."""
    distinct_texts = set(texts)
    if max(len(text.occurrences) for text in distinct_texts) < MIN_TEXT_PAGES:
        return 0
    total_chars = sum(
        len(text.value) * len(text.occurrences) for text in distinct_texts
    )
    return 1 - sum(len(text.value) for text in distinct_texts) / total_chars
