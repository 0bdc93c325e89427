"""Converts a SentencePiece model file into a table of lattice edges and their costs.

Unigram models give each piece a log probability, and the best path maximizes their sum. BPE models
have no such scores: they merge the best-ranked pair, leftmost first, until none is left. However,
each piece is always built by the same merges, and the greedy segmentation of a word is the one
whose sorted merge list is lexicographically smallest. Appending the same piece to two paths
preserves that order, so it can replace the sum, and Viterbi returns the same ids as greedy BPE.
"""

import math
import os
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fleetwake.llm.kernels.pieces import SPACE_MARKER, TokenizerSpec, joinable_bytes

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"
# A merge is encoded as rank * POSITIONS + position.
POSITIONS = 2**16

_Piece = ModelProto.SentencePiece
# SentencePiece's log-probability penalty for an unknown character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A unigram or BPE model. ``path`` defaults to ``DEFAULT_MODEL_NAME`` in ``$TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
        self._proto = proto = ModelProto.FromString(Path(path).read_bytes())
        trainer = proto.trainer_spec
        if (
            trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer.treat_whitespace_as_suffix
            or any(
                piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED)
                for piece in proto.pieces
            )
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        self.is_bpe = trainer.model_type == TrainerSpec.BPE
        self.adds_leading_space = proto.normalizer_spec.add_dummy_prefix
        self._ids, self._scores = {}, {}
        for piece_id, piece in enumerate(proto.pieces):
            if piece.type == _Piece.NORMAL:
                text = piece.piece.replace(SPACE_MARKER, " ")
                self._ids[text], self._scores[text] = piece_id, piece.score
        self.longest_piece = max(map(len, self._ids))
        self.unknown_id = trainer.unk_id
        self.unknown_cost = _UNKNOWN_PENALTY - min(self._scores.values())
        byte_ids = (
            n for n, piece in enumerate(proto.pieces) if piece.type == _Piece.BYTE
        )
        self.first_byte_id = next(byte_ids, None)

    def edges(self) -> pa.Table:
        """Return ``piece``, ``id`` and ``cost`` for every piece that encoding can produce."""
        if self.is_bpe:
            sorted_scores = sorted(set(self._scores.values()), reverse=True)
            rank_by_score = {score: rank for rank, score in enumerate(sorted_scores)}
            ranks = {
                piece: rank_by_score[score] for piece, score in self._scores.items()
            }
            costs = pa.array(
                [_find_merges(piece, ranks) for piece in self._ids],
                pa.list_(pa.int64()),
            )
        else:
            costs = pa.array([-score for score in self._scores.values()])
        ids = pa.array(self._ids.values(), pa.int32())
        return pa.table(
            {"piece": list(self._ids), "id": ids, "cost": costs}
        ).drop_null()

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each piece, indexed by token id."""
        return [_surface_bytes(piece) for piece in self._proto.pieces]

    def spelling(self) -> TokenizerSpec:
        """Build the tokenizer spec that tasks use to split text into words."""
        normalizer = self._proto.normalizer_spec
        normalizes = bool(
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        verbatim = ModelProto.FromString(self._proto.SerializeToString())
        verbatim.normalizer_spec.precompiled_charsmap = b""
        verbatim.normalizer_spec.add_dummy_prefix = False
        verbatim.normalizer_spec.remove_extra_whitespaces = False
        return TokenizerSpec(
            joinable=joinable_bytes(self._ids),
            leading_space=self.adds_leading_space,
            first_byte_id=self.first_byte_id,
            normalizing_model=self._proto.SerializeToString() if normalizes else None,
            verbatim_model=verbatim.SerializeToString(),
        )


def _find_merges(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the BPE merges that build a piece from its characters, or None if unreachable."""
    offsets, merges = list(range(len(piece) + 1)), []
    while len(offsets) > 2:
        pair_ranks = [
            ranks.get(piece[start:stop], math.inf)
            for start, stop in zip(offsets, offsets[2:])
        ]
        if (rank := min(pair_ranks)) == math.inf:
            return None
        merges.append(rank * POSITIONS + offsets[pair_ranks.index(rank)])
        del offsets[pair_ranks.index(rank) + 1]
    return merges


def _surface_bytes(piece: _Piece) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    if piece.type == _Piece.UNKNOWN:
        return "\N{REPLACEMENT CHARACTER}".encode()
    return (
        piece.piece.replace(SPACE_MARKER, " ").encode()
        if piece.type == _Piece.NORMAL
        else b""
    )
