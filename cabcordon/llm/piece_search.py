"""Segment a string into vocabulary pieces in one pass, using Viterbi search over an Aho-Corasick automaton."""

import math
from collections import defaultdict, deque
from collections.abc import Mapping
from itertools import pairwise

# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 19


class PieceSegmenter:
    """Finds the segmentation with the highest sum of piece scores.

    In a unigram model the scores are log probabilities, and any piece may follow any other. In a BPE model
    (``merges``) they are merge priorities, and two pieces may be adjacent only if running BPE on their concatenation
    reproduces them. Exactly one path satisfies this constraint, and it matches running BPE on the whole string.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores = scores
        self._merges = merges
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY

        # Each trie state represents a prefix of a piece; state 0 is the root (empty prefix).
        self._children: list[dict[str, int]] = [{}]
        self._pieces = [""]
        for piece in scores:
            self._insert(piece)
        self._failure_links = [0] * len(self._pieces)
        self._output_links = [0] * len(self._pieces)
        self._link()

        # Cache of BPE pair checks: state -> previous piece -> whether the state's piece may follow it.
        self._may_follow: defaultdict[int, dict[str, bool]] = defaultdict(dict)
        self._pairs_tried = 0
        # The previous input and its trellis: (state, best score, last piece of the best path) at each position.
        self._text = ""
        self._trellis = [(0, 0.0, "")]

    def segment(self, text: str) -> list[str]:
        """Return the best segmentation of ``text``. A character that no piece covers is returned on its own.

        The trellis is reused for the prefix shared with the previous input, so sorted inputs are much faster.
        """
        children = self._children
        pieces = self._pieces
        scores = self._scores
        merges = self._merges
        failure_links = self._failure_links
        output_links = self._output_links
        pair_cache = self._may_follow
        prefix_length, trellis = 0, self._trellis
        for character, previous_character in zip(text, self._text, strict=False):
            if character != previous_character:
                break
            prefix_length += 1
        del trellis[prefix_length + 1 :]
        self._text, state = text, trellis[-1][0]

        for character in text[prefix_length:]:
            while state and character not in children[state]:
                state = failure_links[state]
            state = children[state].get(character, 0)

            best_piece = character
            best_score = (
                -math.inf
                if merges or character in scores
                else trellis[-1][1] + self._unknown_score
            )
            match = state if pieces[state] else output_links[state]
            while match:
                piece = pieces[match]
                _, score, previous_piece = trellis[-len(piece)]
                if merges:
                    if (is_allowed := pair_cache[match].get(previous_piece)) is None:
                        is_allowed = self._try_pair(previous_piece, match)
                    if is_allowed:
                        best_score = score + scores[piece]
                        best_piece = piece
                        break
                elif score + scores[piece] > best_score:
                    best_score = score + scores[piece]
                    best_piece = piece
                match = output_links[match]
            trellis.append((state, best_score, best_piece))

        path, end = [], len(text)
        while end:
            path.append(piece := trellis[end][2])
            end -= len(piece)
        return path[::-1]

    def _insert(self, piece: str) -> None:
        state = 0
        for character in piece:
            state = self._children[state].setdefault(character, len(self._pieces))
            if state == len(self._pieces):
                self._children.append({})
                self._pieces.append("")
        self._pieces[state] = piece

    def _link(self) -> None:
        """Build failure links (longest proper suffix in the trie) and output links (longest that is a whole piece)."""
        queue = deque(self._children[0].values())
        while queue:
            parent = queue.popleft()
            for character, state in self._children[parent].items():
                suffix = self._failure_links[parent]
                while suffix and character not in self._children[suffix]:
                    suffix = self._failure_links[suffix]
                suffix = self._children[suffix].get(character, 0)
                self._failure_links[state] = suffix
                self._output_links[state] = (
                    suffix if self._pieces[suffix] else self._output_links[suffix]
                )
                queue.append(state)

    def _try_pair(self, left: str, state: int) -> bool:
        """Check and cache whether BPE on two concatenated pieces reproduces them. Priority ties merge leftmost first."""
        right, scores = self._pieces[state], self._scores
        symbols = list(left + right)
        while len(symbols) > 1:
            priorities = [
                scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            merge_index = priorities.index(max_priority)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]

        self._pairs_tried += 1
        if self._pairs_tried % _PAIR_CACHE_SIZE == 0:
            self._may_follow.clear()
        self._may_follow[state][left] = is_allowed = symbols == (
            [left, right] if left else [right]
        )
        return is_allowed
