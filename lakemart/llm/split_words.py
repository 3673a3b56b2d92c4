"""Detect target words that have been split by inserted spaces, such as ``wo rd``."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class SplitWordMatcher(NamedTuple):
    """Matches the target words in ``sought`` when they are split across tokens.

    ``ordinary`` lists the fragments that are also regular words. These can form a target by coincidence, as in
    "worth less", so a match requires at least one fragment that is not in ``ordinary``.
    """

    sought: tuple[str, ...] = ()
    ordinary: tuple[str, ...] = ()

    def find(
        self, vocab: pa.Array, word_ids: np.ndarray, text_ids: np.ndarray
    ) -> dict[int, str]:
        """Map each match's start position to the longest target formed by two or more consecutive tokens in one text.

        Token ``j`` is ``vocab[word_ids[j]]`` and belongs to text ``text_ids[j]``. Empty tokens are skipped.
        """

        def is_in(strings: pa.Array, values) -> np.ndarray:
            return pc.is_in(strings, pa.array(values, strings.type)).to_numpy(False)

        prefixes = list(
            {word[:length] for word in self.sought for length in range(1, len(word))}
        )
        positions = np.flatnonzero(~is_in(vocab, [""])[word_ids])
        word_ids = word_ids[positions]
        text_ids = np.append(text_ids[positions], -1)
        is_ordinary = is_in(vocab, self.ordinary)
        matches = {}
        starts = ends = np.flatnonzero(is_in(vocab, prefixes)[word_ids])
        candidates = vocab.take(word_ids[starts])
        all_ordinary = is_ordinary[word_ids[starts]]
        while len(starts):
            can_extend = is_in(candidates, prefixes) & (
                text_ids[ends + 1] == text_ids[starts]
            )
            starts = starts[can_extend]
            ends = ends[can_extend] + 1
            parts = (candidates.filter(can_extend), vocab.take(word_ids[ends]))
            candidates = pc.binary_join_element_wise(*parts, pa.scalar("", vocab.type))
            all_ordinary = all_ordinary[can_extend] & is_ordinary[word_ids[ends]]
            is_match = is_in(candidates, self.sought) & ~all_ordinary
            matches.update(
                zip(
                    positions[starts[is_match]].tolist(),
                    candidates.filter(is_match).to_pylist(),
                )
            )
        return matches
