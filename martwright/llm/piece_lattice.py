"""Tokenize words into SentencePiece pieces with a Viterbi search over a trie of the words.

The best path through a prefix does not depend on what follows it. Sorting the words gives the
depth-first order of their trie, so the search keeps one stack of forward scores, truncates it to
the common prefix of the current and previous word, and scores only the remaining characters.

For a unigram model, the path with the highest total score is selected. BPE scores are merge
priorities instead, and the BPE segmentation is the only one in which every adjacent pair of pieces
re-encodes to that same pair (Berglund and van der Merwe, 2023). The same search finds it once all
other transitions are disallowed. In both cases the ids match those the model was trained on.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from math import inf

from sentencepiece import sentencepiece_model_pb2 as model_format

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10
# Checks on adjacent pieces are cached, and the cache is cleared when it reaches this size.
MAX_CACHED_DECISIONS = 1 << 20


class _Piece:
    __slots__ = ("ids_backwards", "may_follow", "score", "start", "text")

    def __init__(self, text: str, score: float, ids: list[int]) -> None:
        self.text = text
        self.start = -len(text)
        self.score = score
        self.ids_backwards = ids[::-1]
        self.may_follow: dict[_Piece, bool] = {}


class _SuffixState:
    """The longest suffix of the input so far that starts a piece, and the pieces ending there."""

    __slots__ = ("after", "pieces", "text")

    def __init__(self, text: str, pieces: tuple[_Piece, ...]) -> None:
        self.text, self.pieces = text, pieces
        self.after: dict[str, _SuffixState] = {}


class PieceLattice:
    """Viterbi tokenizer for a serialized unigram or BPE model whose pieces do not span words."""

    def __init__(self, serialized_model: bytes) -> None:
        model = model_format.ModelProto.FromString(serialized_model)
        types = model_format.ModelProto.SentencePiece
        spec = model.trainer_spec
        self.ids = {
            entry.piece: piece_id for piece_id, entry in enumerate(model.pieces)
        }
        self.scores = {e.piece: e.score for e in model.pieces if e.type == types.NORMAL}
        if spec.model_type not in (spec.UNIGRAM, spec.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if any(
            entry.type in (types.USER_DEFINED, types.UNUSED) for entry in model.pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.scores
        ):
            raise ValueError("models whose pieces span words are not supported")
        self.by_merging = spec.model_type == spec.BPE
        self.byte_fallback = spec.byte_fallback
        self.unknown_id = spec.unk_id
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.prefixes = {
            piece[: end + 1] for piece in self.scores for end in range(len(piece))
        }
        self._piece, self._ending = cache(self._new_piece), cache(self._new_ending)
        self._judged: list[_Piece] = []
        # A trie node is a tuple of (forward score, last piece, suffix state, backpointer).
        self._root = (0.0, _Piece("", 0.0, []), _SuffixState("", ()), None)

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. Any order gives the same ids, but sorted is fastest."""
        stack = [self._root]
        prev_word = ""
        is_bpe = self.by_merging
        for word in sorted_words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del stack[prefix_length + 1 :]
            node = stack[-1]
            for char in word[prefix_length:]:
                state = node[2].after.get(char) or self._extend(node[2], char)
                best_score = -inf
                for piece in state.pieces:
                    prev_node = stack[piece.start]
                    if is_bpe:
                        allowed = piece.may_follow.get(prev_node[1])
                        if allowed or (
                            allowed is None and self._judge(prev_node[1], piece)
                        ):
                            node = (prev_node[0] + piece.score, piece, state, prev_node)
                            break
                    elif prev_node[0] + piece.score > best_score:
                        best_score = prev_node[0] + piece.score
                        node = (best_score, piece, state, prev_node)
                stack.append(node)
            ids: list[int] = []
            while node:
                ids += node[1].ids_backwards
                node = node[3]
            ids.reverse()
            yield ids
            prev_word = word

    def _extend(self, state: _SuffixState, char: str) -> _SuffixState:
        text = state.text + char
        while len(text) > 1 and text not in self.prefixes:
            text = text[1:]
        return state.after.setdefault(char, self._ending(text))

    def _new_ending(self, text: str) -> _SuffixState:
        suffixes = [
            text[start:]
            for start in range(len(text) - 1)
            if text[start:] in self.scores
        ]
        return _SuffixState(text, tuple(map(self._piece, [*suffixes, text[-1]])))

    def _new_piece(self, text: str) -> _Piece:
        if text in self.scores:
            return _Piece(text, self.scores[text], [self.ids[text]])
        if self.byte_fallback:
            ids = [self.ids[f"<0x{byte:02X}>"] for byte in text.encode()]
            return _Piece(text, self.unknown_score, ids)
        return _Piece(text, self.unknown_score, [self.unknown_id])

    def _judge(self, prev: _Piece, piece: _Piece) -> bool:
        """Check and cache whether BPE-encoding two concatenated pieces gives the same two back."""
        parts = list(prev.text + piece.text)
        while len(parts) > 1:
            priorities = [
                self.scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            max_priority = max(priorities)
            if max_priority == -inf:
                break
            index = priorities.index(max_priority)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        if len(self._judged) >= MAX_CACHED_DECISIONS:
            while self._judged:
                self._judged.pop().may_follow.clear()
        self._judged.append(piece)
        piece.may_follow[prev] = parts == [
            text for text in (prev.text, piece.text) if text
        ]
        return piece.may_follow[prev]
