"""SentencePiece encoding and decoding, using a streaming Viterbi search for segmentation.

The search tracks the best path to each character boundary. Piece length is bounded by the vocabulary, so only the
last few boundaries can still be extended. Once their backpointers converge on a single boundary, the pieces before
it are final and are evicted from the window.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks, so their sum is meaningless.
For BPE, two pieces may be adjacent only if running the merges on their concatenation reproduces the same two pieces.
Exactly one path satisfies this constraint, and it is the BPE segmentation; see Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023. Token IDs therefore match the SentencePiece library for both model types.
User-defined symbols get no special treatment.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lakemart.llm.arrays import Texts, sizes_to_offsets
from lakemart.llm.columns import sanitized_text, with_struct_fields
from lakemart.llm.fragments import FragmentCache, encode_in_fragments
from lakemart.llm.workers import batch_udf, to_struct_array

# SentencePiece conventions: the whitespace marker, the decoded text of an unknown piece, and the penalty subtracted
# from the lowest vocabulary score to score an unknown piece.
SPACE_SIGN = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 1 << 18


class MergeRule(dict):
    """Memoized check of whether the pieces ``(left, right)`` can be adjacent in a BPE segmentation."""

    def __init__(self, scores: Mapping[str, float]):
        super().__init__()
        self._scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= PAIR_CACHE_SIZE:
            self.clear()
        self[pair] = allowed = self._merged("".join(pair)) == [
            piece for piece in pair if piece
        ]
        return allowed

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                break
            parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
        return parts


class Segmenter:
    """Segments a character stream into pieces. Out-of-vocabulary characters are emitted unchanged."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self.longest = max(map(len, scores))
        self._may_follow = MergeRule(scores) if by_merges else None
        self._unknown_score = (
            0.0 if by_merges else min(scores.values()) - UNKNOWN_PENALTY
        )
        edges = {
            char: (char, 1, self._unknown_score) for piece in scores for char in piece
        }
        edges |= {
            piece: (piece, len(piece), 0.0 if by_merges else score)
            for piece, score in scores.items()
        }
        # Map each piece prefix to the lattice edges that match one of its suffixes, longest first.
        self._steps_to = {
            prefix: [
                edges[prefix[start:]]
                for start in range(len(prefix))
                if prefix[start:] in edges
            ]
            for prefix in {
                piece[:length]
                for piece in scores
                for length in range(1, len(piece) + 1)
            }
        }

    def stream(self, chars: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path as they become final, breaking ties by the longer last piece.

        Convergence is checked after the window grows by at least the maximum piece length. The window keeps growing
        only while the paths diverge, since emitting pieces before they converge could give the wrong result.
        """
        edges_by_prefix = self._steps_to
        can_follow = self._may_follow
        path_scores = [0.0]
        last_pieces = [""]
        prefix = ""
        window_limit = self.longest
        for char in chars:
            prefix += char
            while (edges := edges_by_prefix.get(prefix)) is None and len(prefix) > 1:
                prefix = prefix[1:]
            best_score, best_piece = -math.inf, char
            for piece, length, score in edges or [(char, 1, self._unknown_score)]:
                path_score = path_scores[-length] + score
                if path_score > best_score and (
                    can_follow is None or can_follow[last_pieces[-length], piece]
                ):
                    best_score, best_piece = path_score, piece
            path_scores.append(best_score)
            last_pieces.append(best_piece)
            if len(path_scores) > window_limit:
                convergence_point = _find_convergence_point(
                    last_pieces, len(prefix) + 1
                )
                yield from _backtrack_path(last_pieces, convergence_point)
                del path_scores[:convergence_point], last_pieces[:convergence_point]
                window_limit = len(path_scores) + max(len(path_scores), self.longest)
        yield from _backtrack_path(last_pieces, len(path_scores) - 1)


def _find_convergence_point(last_pieces: list[str], n_active_paths: int) -> int:
    frontier = set(range(len(last_pieces) - n_active_paths, len(last_pieces)))
    while len(frontier) > 1:
        rightmost = max(frontier)
        frontier.remove(rightmost)
        frontier.add(rightmost - len(last_pieces[rightmost]))
    return frontier.pop()


def _backtrack_path(last_pieces: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(last_pieces[boundary])
        boundary -= len(path[-1])
    return path[::-1]


class PieceCodec:
    """SentencePiece encoder and decoder. The library is used only to load the vocabulary and normalize text."""

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(SPACE_SIGN, " ")
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_unknown(piece_id) or model.is_control(piece_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces, pa.binary())
        scores = {
            piece: model.get_score(idx)
            for piece, idx in self._ids.items()
            if not model.is_unused(idx)
        }
        self._segmenter = Segmenter(scores, by_merges=not _is_unigram(model))
        self._splits = _build_split_table(scores)
        self._cache = FragmentCache(self._encode_fragments, pa.list_(pa.int32()))

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Encode each string as a list of token IDs."""
        marker = SPACE_SIGN.encode()
        normalized = [
            self._model.normalize(raw).replace(marker, b" ")
            for raw in strings.cast(pa.binary()).to_pylist()
        ]
        texts = Texts.of(pa.array(normalized, pa.large_binary()))
        split_mask = self._splits[
            (texts.data[:-1].astype(np.uint16) << 8) | texts.data[1:]
        ]
        ids, offsets = encode_in_fragments(texts, split_mask, self._cache)
        if not self._byte_ids:
            ids, offsets = _collapse_unknown_runs(ids, offsets, self._model.unk_id())
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
            )
        )
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces, mask=id_lists.is_null()), b""
        ).to_pylist()
        prefix = b" " if self._model.normalize("a").startswith(SPACE_SIGN) else b""
        return pa.array(
            [
                text and text.removeprefix(prefix).decode(errors="replace")
                for text in joined
            ],
            pa.string(),
        )

    def encode_and_check(self, strings: pa.Array) -> pa.StructArray:
        """Return each string's token IDs, token count, and whether decoding reproduces the input."""
        ids = self.encode(strings)
        n_tokens = ids.value_lengths().cast(pa.int64())
        return to_struct_array(
            ids=ids, n_tokens=n_tokens, round_trip=pc.equal(self.decode(ids), strings)
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for fragment in fragments.to_numpy(False):
            for piece in self._segmenter.stream(fragment):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(
                        self._byte_ids.get(byte, self._model.unk_id())
                        for byte in piece.encode()
                    )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )


def encode_pieces(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Tokenize the full ``text`` and add ``ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Rows are encoded independently, regardless of document ID. Null or empty text yields no tokens. Out-of-vocabulary
    characters use byte fallback if the model supports it, otherwise the unknown ID. The round trip fails if the model's
    normalization changes the text; this includes the marker ``▁``, which decodes to a space.
    """
    codec = PieceCodec(model_path)
    schema = "ids array<int>, n_tokens bigint, round_trip boolean"
    return with_struct_fields(
        docs_df,
        batch_udf(docs_df.sparkSession, codec.encode_and_check, schema)(
            sanitized_text()
        ),
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. A null array decodes to null.

    Control IDs are skipped, null and out-of-range IDs decode as unknown, and invalid UTF-8 bytes become U+FFFD.
    """
    return df.withColumn(
        "text",
        batch_udf(df.sparkSession, PieceCodec(model_path).decode, "string")("ids"),
    )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


def _build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a byte-pair lookup table of safe split points: character boundaries that no piece spans."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for left, right in {
        pair for data in map(str.encode, pieces) for pair in zip(data, data[1:])
    }:
        can_split[left, right] = False
    return can_split.ravel()


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unk_id: int
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unk_id) | (ids[:-1] != unk_id)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], sizes_to_offsets(keep_mask[:-1])[offsets]
