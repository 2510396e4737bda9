"""Wrapper induction: learn union-free regular expressions that describe the pages of one site.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). A wrapper is initialised from one page,
and each subsequent page is aligned with it, level by level. Differing texts become a slot, elements
present on only one side become optional, and recurring elements become a repeated group. There is
no alternation. Two wrappers are merged in the same way, so tasks can learn them in parallel.
"""

import json
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from ratehouse.llm.html_tokens import HEADING_TAGS, TEXT_TAG, Element

# Tags that can occur any number of times. Others count as repeated above SMALL_COUNT_THRESHOLD.
BODY_TEXT_TAGS = {
    TEXT_TAG,
    "p",
    "li",
    "tr",
    "dt",
    "dd",
    "blockquote",
    "pre",
    "section",
} | HEADING_TAGS
SMALL_COUNT_THRESHOLD = 3
# Size limits for a host's wrapper. Content it does not cover falls back to a single-page wrapper.
MOST_TERMS, MOST_NAMESAKES = 2_000, 8
# Maximum number of text and page hashes stored per slot.
TEXTS_REMEMBERED, PAGES_REMEMBERED = 5, 16
# Alignment costs for making a term optional, repeating it, inserting one, and matching dissimilar ones.
SKIP_COST = 1.0
LOOP_COST = 1.0
INSERT_COST = 1.5
UNLIKE_COST = 2.0


@dataclass(eq=False)
class Term:
    """A wrapper node: either an element with the pattern of its content, or a text slot."""

    label: str
    children: list["Term"] = field(default_factory=list)
    loops: list[list[int]] = field(
        default_factory=list
    )  # first and last child index of each repeated group
    optional: bool = False
    count: int = 0
    chars: int = 0
    link_chars: int = 0
    texts: list[int] = field(default_factory=list)
    pages: list[int] = field(default_factory=list)

    @property
    def is_fixed(self) -> bool:
        """Whether this slot contains the same few texts across many distinct pages."""
        return len(self.texts) < TEXTS_REMEMBERED and len(
            self.pages
        ) >= SMALL_COUNT_THRESHOLD * len(self.texts)

    def repeats(self, child_index: int) -> bool:
        return any(first <= child_index <= last for first, last in self.loops)

    def size(self) -> int:
        return 1 + sum(child.size() for child in self.children)

    def __str__(self) -> str:
        if self.label == TEXT_TAG:
            return "#fixed" if self.is_fixed else TEXT_TAG
        parts = [
            f"({child})?" if child.optional else str(child) for child in self.children
        ]
        for first, last in self.loops:
            parts[first] = f"({parts[first]}"
            parts[last] += ")+"
        return f"<{self.label}>{''.join(parts)}</{self.label.partition('.')[0]}>"


class Wrapper:
    """A union-free regular expression that matches every page merged into it."""

    def __init__(
        self, root: Term | None = None, most_terms: float = MOST_TERMS
    ) -> None:
        self.root = root or Term("html")
        self.size = self.root.size()
        self._most_terms = most_terms

    @classmethod
    def from_bytes(cls, data: bytes) -> "Wrapper":
        return cls(
            json.loads(zlib.decompress(data), object_hook=lambda fields: Term(**fields))
        )

    def to_bytes(self) -> bytes:
        return zlib.compress(json.dumps(self.root, default=vars).encode())

    def absorb_page(self, page: Element) -> None:
        """Merge a page into the wrapper. Pages with the same title and longest text count as duplicates."""
        elements = list(page.walk())
        titles = [child.text for e in elements if e.tag == "h1" for child in e.children]
        longest_text = max((element.text for element in elements), key=len)
        self._absorb(self.root, page, _hash_text(" ".join([*titles, longest_text])))

    def absorb_wrapper(self, other: "Wrapper") -> None:
        """Merge another wrapper into this one, so that it matches the pages of both."""
        self._absorb(self.root, other.root, None)

    def _absorb(self, term: Term, other: Term | Element, page_hash: int | None) -> None:
        if term.label != TEXT_TAG:
            for position, child in zip(self._generalise(term, other), other.children):
                if position is not None:
                    self._absorb(term.children[position], child, page_hash)
        elif isinstance(other, Term):
            _update_slot_stats(
                term, other.chars, other.link_chars, other.texts, other.pages
            )
        else:
            _update_slot_stats(
                term,
                len(other.text),
                other.link_chars,
                [_hash_text(other.text)],
                [page_hash],
            )
        term.count += other.count if isinstance(other, Term) else 1

    def _generalise(self, term: Term, other: Term | Element) -> list[int | None]:
        """Resolve mismatches between the two child sequences and return each child's position in ``term``."""
        loops = [[term.children[end] for end in loop] for loop in term.loops]
        matches = self._insert_unmatched(term, other.children)
        position_by_term = {
            child: position for position, child in enumerate(term.children)
        }
        positions = [position_by_term.get(match) for match in matches]
        loops = [[position_by_term[end] for end in loop] for loop in loops]
        matched_positions = [position for position in positions if position is not None]
        loops += [
            [curr, prev] for prev, curr in pairwise(matched_positions) if curr <= prev
        ]
        if isinstance(other, Term):
            for first, last in other.loops:
                if loop_positions := [
                    p for p in positions[first : last + 1] if p is not None
                ]:
                    loops.append([min(loop_positions), max(loop_positions)])
            for match, child in zip(matches, other.children):
                if match and child.optional:
                    match.optional = True
        term.loops = _merge_overlapping_loops(loops)
        for prev, curr in pairwise([-1, *matched_positions, len(term.children)]):
            for position in _skipped_positions(term, prev, curr):
                term.children[position].optional = True
        return positions

    def _insert_unmatched(self, term: Term, children: list) -> list[Term | None]:
        """Return the matching term for each child, inserting terms for unmatched ones up to the size limits."""
        positions = align(term, children)
        if None not in positions:
            return [term.children[position] for position in positions]
        keys = [(child.label, _structure_signature(child)) for child in children]
        unmatched_counts = Counter(
            key for key, position in zip(keys, positions) if position is None
        )
        terms_by_label = defaultdict(list)
        for existing in term.children:
            terms_by_label[existing.label].append(existing)
        matches = []
        inserts_after = defaultdict(list)
        new_terms_by_key = {}
        anchor = -1
        for child, key, position in zip(children, keys, positions):
            is_repeated = (
                unmatched_counts[key] > SMALL_COUNT_THRESHOLD
                or child.label.partition(".")[0] in BODY_TEXT_TAGS
            )
            if position is not None:
                anchor, match = position, term.children[position]
            elif is_repeated and key in new_terms_by_key:
                match = new_terms_by_key[key]
            elif len(terms_by_label[child.label]) >= MOST_NAMESAKES:
                match = terms_by_label[child.label][-1]
            elif self.size >= self._most_terms:
                match = None
            else:
                self.size += 1
                match = new_terms_by_key[key] = Term(
                    child.label, optional=term.count > 0
                )
                terms_by_label[child.label].append(match)
                inserts_after[anchor].append(match)
            matches.append(match)
        for anchor in sorted(inserts_after, reverse=True):
            term.children[anchor + 1 : anchor + 1] = inserts_after[anchor]
        return matches


def align(term: Term, children: list[Term] | list[Element]) -> list[int | None]:
    """Return each child's position in ``term`` under a minimum-cost alignment, or None if unmatched."""
    candidates = defaultdict(list)
    for position, existing in enumerate(term.children):
        candidates[existing.label].append(position)
    if len(candidates) == len(term.children):
        positions = [candidates.get(child.label, [None])[0] for child in children]
        matched_positions = [position for position in positions if position is not None]
        if all(
            a < b or _find_enclosing_loop(term, b, a)
            for a, b in pairwise(matched_positions)
        ):
            return positions

    cumulative_required = [
        0,
        *accumulate(not existing.optional for existing in term.children),
    ]
    signatures = [_structure_signature(existing) for existing in term.children]

    def transition_cost(prev: int, curr: int) -> float:
        if prev < curr:
            return SKIP_COST * (
                cumulative_required[curr] - cumulative_required[prev + 1]
            )
        return 0.01 if _find_enclosing_loop(term, curr, prev) else LOOP_COST

    # Maps the last matched position to its minimum cost and path, a linked list of (previous path, position).
    states: dict[int, tuple] = {-1: (0.0, None)}
    for child in children:
        signature = _structure_signature(child)
        next_states = {
            state: (cost + INSERT_COST, (path, None))
            for state, (cost, path) in states.items()
        }
        for position in candidates.get(child.label, ()):
            cost, prev = min(
                (states[state][0] + transition_cost(state, position), state)
                for state in states
            )
            cost += (
                UNLIKE_COST
                * len(signature ^ signatures[position])
                / max(len(signature | signatures[position]), 1)
            )
            if position not in next_states or cost <= next_states[position][0]:
                next_states[position] = (cost, (states[prev][1], position))
        states = next_states
    final_state = min(
        states,
        key=lambda state: states[state][0] + transition_cost(state, len(term.children)),
    )
    positions, path = [], states[final_state][1]
    while path:
        path, position = path
        positions.append(position)
    return positions[::-1]


def _structure_signature(parent: Term | Element) -> frozenset[tuple[str, ...]]:
    """Return label paths up to two levels deep, to distinguish nodes that share a label.

    Nodes that are mostly link text get a separate label.
    """

    def get_label(child: Term | Element) -> str:
        chars = child.chars if isinstance(child, Term) else len(child.text)
        return "#links" if 2 * child.link_chars > chars else child.label

    if parent.label in ("p", "li"):
        return frozenset((child.label,) for child in parent.children)
    nested_paths = (
        (child.label, get_label(grandchild))
        for child in parent.children
        for grandchild in child.children
    )
    return frozenset(
        [*((get_label(child),) for child in parent.children), *nested_paths]
    )


def _find_enclosing_loop(term: Term, first: int, last: int) -> list[int] | None:
    return next(
        (loop for loop in term.loops if loop[0] <= first and last <= loop[1]), None
    )


def _skipped_positions(term: Term, prev: int, curr: int) -> list[int]:
    if prev < curr:
        return list(range(prev + 1, curr))
    first, last = _find_enclosing_loop(term, curr, prev)
    return [*range(prev + 1, last + 1), *range(first, curr)]


def _merge_overlapping_loops(loops: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted(loops):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _update_slot_stats(
    slot: Term,
    chars: int,
    link_chars: int,
    text_hashes: list[int],
    page_hashes: list[int],
) -> None:
    slot.chars += chars
    slot.link_chars += link_chars
    if len(slot.texts) < TEXTS_REMEMBERED:
        slot.texts = sorted({*slot.texts, *text_hashes})[:TEXTS_REMEMBERED]
        slot.pages = sorted({*slot.pages, *page_hashes})[:PAGES_REMEMBERED]


def _hash_text(text: str) -> int:
    return zlib.crc32(text.encode())
