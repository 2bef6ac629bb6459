"""Fuzzy matching of lexicon terms in text, with each match weighted by its context."""

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonewright.llm.batches import to_bytes_and_offsets, binary_array_from_offsets

# Minimum term lengths for allowing one edit and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (4, 7)
# Maps leetspeak digits and symbols to the letters they represent.
LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
# Cue words for direct address, and for reporting or discussing a term, in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself u ur du dich dein deine tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote writes called calling quoted word words term insult slur means
    sagte schrieb nannte wort begriff dit écrit traité mot terme dijo escribió llamó palabra término""".split()
)
CONTEXT_WORDS = 5
CONTEXT_BYTES = 240
# Match weight for each context type.
QUOTED = 0.1
REPORTED = 0.3
PLAIN = 1.0
ADDRESSED = 1.5

# The automaton is built lazily, and its cache is cleared once it exceeds this many states.
MAX_STATES = 50_000

_IS_WORD_BYTE = np.array(
    [byte >= 0x80 or chr(byte).isalnum() or chr(byte) in "@$*" for byte in range(256)]
)
# Match an unclosed opening quote before a term, and a closing quote after it.
_OPEN_QUOTE_PATTERN = re.compile(
    r"""(?<![\w.,!?])(?:"(?!\s)[^"]*|'(?!\s)(?:[^']|(?<=\w)'(?=\w))*)$"""
)
_CLOSE_QUOTE_PATTERN = re.compile(r"""(?<!\s)["'](?!\w)""")


class TermMatch(NamedTuple):
    """An occurrence of a term, with the text's `row` index, the `word` as spelled and its `context` weight."""

    row: int
    word: str
    term: str
    edits: int
    context: float


class TermMatcher:
    """Match all lexicon terms at once by intersecting a trie with Levenshtein automata.

    Each trie node is a term prefix. A state holds every node reachable from the input so far, with its minimum edit
    distance; a branch is pruned once it needs more edits than any term below it allows. An edit is an insertion,
    deletion, substitution or adjacent transposition. The first character must match, since a mismatch there usually
    indicates a different word. States and transitions are cached, so matching a word usually costs one dictionary
    lookup per character until all branches are pruned.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self._terms = {
            _normalise_word(term): term
            for term in sorted(terms)
            if _normalise_word(term)
        }
        self._children: dict[str, set[str]] = {}
        self._budgets: dict[str, int] = {}
        for term in self._terms:
            for end in range(1, len(term) + 1):
                self._children.setdefault(term[: end - 1], set()).add(term[:end])
                self._budgets[term[:end]] = max(
                    self._budgets.get(term[:end], 0), allowed_edits(term)
                )
        self._transitions: dict[frozenset, dict[str, frozenset]] = {}

    def closest(self, word: str) -> tuple[int, str] | None:
        """Return `(edits, term)` for the closest term within its edit limit, or None. Ties break alphabetically."""
        state = _START_STATE
        if len(self._transitions) > MAX_STATES:
            self._transitions.clear()
        for char in _normalise_word(word):
            transitions = self._transitions.setdefault(state, {})
            if char not in transitions:
                transitions[char] = self._step(state, char)
            if not (state := transitions[char]):
                return None
        terminals = (
            (edits, node)
            for node, pending, edits in state
            if not pending and node in self._terms
        )
        return min(
            (
                (edits, self._terms[node])
                for edits, node in terminals
                if edits <= allowed_edits(node)
            ),
            default=None,
        )

    def _step(self, state: frozenset, char: str) -> frozenset:
        """Return the state after reading `char`, as a set of (node, pending transposition character, edit count)."""
        min_edits: dict[tuple[str, str], int] = {}

        def visit(node: str, edits: int, pending: str = "") -> None:
            if edits <= self._budgets.get(node, -1) and edits < min_edits.get(
                (node, pending), edits + 1
            ):
                min_edits[node, pending] = edits
                for child in () if pending else self._children.get(node, ()):
                    visit(child, edits + 1)

        for node, pending, edits in state:
            if pending:
                if char == pending:
                    visit(node, edits)
                continue
            visit(node + char, edits)
            if node:
                visit(node, edits + 1)
                for child in self._children.get(node, ()):
                    visit(child, edits + 1)
                    visit(child + char, edits + 1, child[-1])
        return frozenset((*key, edits) for key, edits in min_edits.items())


_START_STATE = frozenset([("", "", 0)])


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance allowed for a term."""
    return sum(len(term) >= threshold for threshold in EDIT_LENGTH_THRESHOLDS)


def find_terms(
    texts: pa.Array, matcher: TermMatcher, allowlist: frozenset[str]
) -> tuple[list[TermMatch], np.ndarray]:
    """Return all term matches in `texts` and each text's word count. Words in `allowlist` never match."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"«\pZ?|\pZ?»|[“”„]", '"'
    )
    lowered = pc.replace_substring_regex(lowered, "[‘’]", "'")
    data, offsets = to_bytes_and_offsets(
        pc.replace_substring_regex(lowered, r"[^\x00-\x7f\pL\pN\pM]", " ")
    )
    in_word = _IS_WORD_BYTE[data]
    is_boundary = np.r_[True, in_word[1:] != in_word[:-1], True][: len(data) + 1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(in_word[bounds[:-1]])
    words = binary_array_from_offsets(data, bounds).take(word_idx).dictionary_encode()

    vocab = words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
    vocab_matches = {
        code: match
        for code, word in enumerate(vocab)
        if (match := matcher.closest(word)) and word not in allowlist
    }
    codes = words.indices.to_numpy()
    hits = np.flatnonzero(np.isin(codes, list(vocab_matches)))
    matches = _matches_with_context(
        data,
        offsets,
        bounds[word_idx[hits]],
        bounds[word_idx[hits] + 1],
        codes[hits],
        vocab_matches,
    )
    return list(matches), np.diff(np.searchsorted(bounds[word_idx], offsets))


def context_score(before: str, after: str) -> float:
    """Return a match's context weight, given the lowercase text before and after it on the same line."""
    if before.lstrip().startswith(">") or (
        _OPEN_QUOTE_PATTERN.search(before) and _CLOSE_QUOTE_PATTERN.search(after)
    ):
        return QUOTED
    window = {
        *re.findall(r"\w+", before)[-CONTEXT_WORDS:],
        *re.findall(r"\w+", after)[:CONTEXT_WORDS],
    }
    return (
        REPORTED
        if window & REPORTED_SPEECH_WORDS
        else ADDRESSED if window & SECOND_PERSON_WORDS else PLAIN
    )


def _matches_with_context(
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    codes: np.ndarray,
    vocab_matches: Mapping[int, tuple[int, str]],
) -> Iterator[TermMatch]:
    def decode_span(start: int, end: int) -> str:
        return data[start:end].tobytes().decode(errors="ignore")

    for row, start, end, code in zip(
        np.searchsorted(offsets, starts, side="right") - 1, starts, ends, codes
    ):
        before = decode_span(
            max(start - CONTEXT_BYTES, offsets[row]), start
        ).rpartition("\n")[2]
        after = decode_span(end, min(end + CONTEXT_BYTES, offsets[row + 1])).partition(
            "\n"
        )[0]
        edits, term = vocab_matches[code]
        yield TermMatch(
            int(row), decode_span(start, end), term, edits, context_score(before, after)
        )


def _normalise_word(word: str) -> str:
    """Strip decorative leading and trailing symbols, and convert leetspeak to letters."""
    return (
        word
        if word.isalpha()
        else word.rstrip("@$*").lstrip("@*").translate(LEETSPEAK_TABLE)
    )
