"""Compile a SentencePiece model into weighted finite-state transducers.

The input is composed with three transducers. Its token IDs are the output of the shortest path in
the tropical semiring, where weights are summed along a path and the minimum total is chosen:

- the *normaliser* rewrites characters and replaces spaces with the space marker;
- the *lexicon* maps character sequences to pieces, weighted by their negated scores, and uses byte
  fallback for out-of-vocabulary characters;
- the *grammar* constrains which pieces may be adjacent.

A unigram model's grammar accepts any sequence. A BPE model's scores are merge ranks, which cannot
be meaningfully summed, so its grammar assigns infinite weight to any pair of pieces that BPE merging
would not leave adjacent. The only remaining path is the BPE segmentation (Berglund, Martens and
van der Merwe, "Constructing a BPE Tokenization DFA", 2024).

User-defined pieces, such as chat markers, bypass normalisation. In a unigram model they have
near-zero weight. In a BPE model they are mandatory, so the search only runs on the text between them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import pairwise
from math import inf

import numpy as np

from tillhouse.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

# Start-of-text sentinel. This byte never occurs in valid UTF-8.
TEXT_START = b"\xff"
# Extra weight of an out-of-vocabulary character, relative to the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# Unigram score of a user-defined piece, per byte after the first.
USER_BONUS = 0.1
# The grammar has an arc for every pair of pieces, so arcs are compiled lazily and cached up to
# this limit.
MAX_CACHED_GRAMMAR_ARCS = 1_000_000

_OPENING, _INSIDE, _GAP = range(3)
_FREE_STATE = -1


def _user_defined_pieces(model: PieceModel) -> dict[str, int]:
    return {
        piece.text: piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.kind == USER_DEFINED
    }


def _longest_match_pattern(texts: Iterable[str]) -> str:
    """Build a regex that captures the longest match among `texts`, or never matches if empty."""
    return (
        f"({'|'.join(map(re.escape, sorted(texts, key=len, reverse=True))) or '(?!)'})"
    )


class Normaliser:
    """A deterministic transducer from UTF-8 bytes to the normalised characters used in pieces."""

    def __init__(self, model: PieceModel) -> None:
        trie_size = int.from_bytes(model.character_map[:4], "little")
        units = np.frombuffer(model.character_map[4 : 4 + trie_size], "<u4").astype(
            np.int64
        )
        self._units = units.tolist()
        self._outputs = model.character_map[4 + trie_size :]
        self._jumps = (units >> 10 << ((units & 0x200) >> 6)).tolist()
        self._verbatim = re.compile(
            _longest_match_pattern(_user_defined_pieces(model)).encode()
        )

        prefix = SPACE_MARK if model.adds_prefix else ""
        # Per-state tables: the prefix emitted before a word, and (output, next state) for a space.
        self._before = {_OPENING: prefix, _INSIDE: "", _GAP: SPACE_MARK}
        self._on_space = (
            {_OPENING: ("", _OPENING), _INSIDE: ("", _GAP), _GAP: ("", _GAP)}
            if model.trims_spaces
            else {
                _OPENING: (prefix + SPACE_MARK, _INSIDE),
                _INSIDE: (SPACE_MARK, _INSIDE),
            }
        )

    def _rewritten(self, data: bytes) -> bytes:
        """Apply longest-match replacements from the character map (a double-array trie)."""
        result, start = bytearray(), 0
        while start < len(data):
            if verbatim_match := self._verbatim.match(data, start):
                result += verbatim_match[0]
                start = verbatim_match.end()
                continue
            node = self._jumps[0]
            end = start + 1
            replacement = data[start : start + 1]
            for pos in range(start, len(data)):
                node ^= data[pos]
                unit = self._units[node]
                if not data[pos] or unit & 0x800000FF != data[pos]:
                    break
                node ^= self._jumps[node]
                if unit & 0x100:
                    offset = self._units[node] & 0x7FFFFFFF
                    end = pos + 1
                    replacement = self._outputs[offset : self._outputs.index(0, offset)]
            result += replacement
            start = end
        return bytes(result)

    def run(self, data: bytes) -> str:
        """Normalise a text segment that either starts with `TEXT_START` or follows a word."""
        state = _OPENING if data.startswith(TEXT_START) else _INSIDE
        data, parts = data.removeprefix(TEXT_START), []
        for index, word in enumerate(
            (self._rewritten(data) if self._units else data).split(b" ")
        ):
            if index:
                output, state = self._on_space[state]
                parts.append(output)
            if word:
                parts.append(self._before[state] + word.decode())
                state = _INSIDE
        return "".join(parts)


class BpeGrammar:
    """Grammar for a BPE model. The state is the last piece ID, or `_FREE_STATE` if nothing can merge."""

    def __init__(self, model: PieceModel) -> None:
        self._texts = [piece.text for piece in model.pieces]
        self._ranks = {
            piece.text: -piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._growth = cache(self._grow)

    def _grow(self, piece_id: int) -> list[tuple[str, str, float]] | None:
        """Return (first symbol, last symbol, next merge rank) for each merge step of a piece."""
        symbols = list(self._texts[piece_id])
        merge_steps = []
        while True:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(symbols)
            ]
            best_rank = min(ranks, default=inf)
            merge_steps.append((symbols[0], symbols[-1], best_rank))
            if best_rank == inf:
                return merge_steps if len(symbols) == 1 else None
            pos = ranks.index(best_rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _stay_apart(self, left_steps: list, right_steps: list) -> bool:
        """Return whether both pieces are fully merged before a cross-boundary merge takes priority."""
        i = j = 0
        while True:
            (_, left_symbol, left_rank), (right_symbol, _, right_rank) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_rank = self._ranks.get(left_symbol + right_symbol, inf)
            # Rank ties are broken in favour of the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def follow(self, state: int, piece_id: int) -> int | None:
        """Return the next state for a piece, or None if the transition has infinite weight."""
        merge_steps = self._growth(piece_id)
        is_allowed = merge_steps and (
            state == _FREE_STATE or self._stay_apart(self._growth(state), merge_steps)
        )
        return piece_id if is_allowed else None


class UnigramGrammar:
    """Grammar for a unigram model."""

    def follow(self, state: int, piece_id: int) -> int:
        """Return the grammar's only state, which accepts any piece."""
        return _FREE_STATE


class Transducer:
    """The composition of normaliser, lexicon and grammar, expanded lazily for each input."""

    def __init__(self, model: PieceModel) -> None:
        self._normaliser = Normaliser(model)
        self._grammar = BpeGrammar(model) if model.merges else UnigramGrammar()
        self._arcs_from: dict[int, dict[int, int | None]] = defaultdict(dict)
        self._arc_count = 0
        # Trie mapping each character to [children, ID of the piece ending here, weight].
        self._lexicon: dict[str, list] = {}
        self._bytes = {}
        self._forced = _user_defined_pieces(model) if model.merges else {}
        self._at_forced = re.compile(_longest_match_pattern(self._forced))
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == NORMAL:
                self._add_piece(piece.text, piece_id, -piece.score)
            elif piece.kind == USER_DEFINED and not model.merges:
                self._add_piece(
                    piece.text, piece_id, -USER_BONUS * (len(piece.text.encode()) - 1)
                )
            elif piece.kind == BYTE:
                self._bytes[int(piece.text[1:-1], 16)] = piece_id
            elif piece.kind == UNKNOWN:
                self._unknown = piece_id
        min_score = min(piece.score for piece in model.pieces if piece.kind == NORMAL)
        self._fallback_weight = UNKNOWN_PENALTY - min_score

    def _add_piece(self, text: str, piece_id: int, weight: float) -> None:
        node = [self._lexicon]
        for char in text:
            node = node[0].setdefault(char, [{}, None, inf])
        node[1:] = piece_id, weight

    def _compile_arc(self, state: int, piece_id: int) -> int | None:
        self._arc_count += 1
        if self._arc_count % MAX_CACHED_GRAMMAR_ARCS == 0:
            self._arcs_from.clear()
        self._arcs_from[state][piece_id] = next_state = self._grammar.follow(
            state, piece_id
        )
        return next_state

    def _fall_back(self, path: tuple | None, char: str) -> tuple:
        if not self._bytes:
            return path if path and path[0] == self._unknown else (self._unknown, path)
        for byte in char.encode():
            path = (self._bytes[byte], path)
        return path

    def shortest_path(self, data: bytes) -> list[int]:
        """Return the token IDs for a text segment."""
        symbols, ids = self._normaliser.run(data), []
        if not self._forced:
            return self._search(symbols)
        for index, part in enumerate(self._at_forced.split(symbols)):
            ids += [self._forced[part]] if index % 2 else self._search(part)
        return ids

    def _search(self, symbols: str) -> list[int]:
        """Return the minimum-weight path's IDs. Arcs only go forward, so one pass relaxes them all."""
        length = len(symbols)
        # Input position -> grammar state -> (minimum weight so far, linked list of that path's IDs).
        best_paths: dict[int, dict] = {0: {_FREE_STATE: (0.0, None)}}

        def relax(end: int, state: int, weight: float, path: tuple) -> None:
            states = best_paths.setdefault(end, {})
            if state not in states or weight < states[state][0]:
                states[state] = weight, path

        for start, char in enumerate(symbols):
            for state, (path_weight, path) in best_paths.pop(start, {}).items():
                node, end, cached_arcs = (
                    self._lexicon.get(char),
                    start + 1,
                    self._arcs_from[state],
                )
                if node is None or node[1] is None:
                    relax(
                        end,
                        _FREE_STATE,
                        path_weight + self._fallback_weight,
                        self._fall_back(path, char),
                    )
                while node:
                    children, piece_id, weight = node
                    if piece_id is not None:
                        next_state = (
                            cached_arcs[piece_id]
                            if piece_id in cached_arcs
                            else self._compile_arc(state, piece_id)
                        )
                        if next_state is not None:
                            relax(
                                end, next_state, path_weight + weight, (piece_id, path)
                            )
                    node = end < length and children.get(symbols[end])
                    end += 1

        _, path = min(best_paths[length].values(), key=lambda candidate: candidate[0])
        ids = []
        while path:
            piece_id, path = path
            ids.append(piece_id)
        return ids[::-1]
