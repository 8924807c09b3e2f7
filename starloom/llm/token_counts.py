"""Count the tokens of texts under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces that end at each
character.  Dynamic programming carries the best score up to there and how
many pieces it takes.  Of equal scores, the one whose last piece starts
earliest wins, as in the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

_SPACE = "▁"
# An unknown character scores this much less than the worst piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; with ``bytes_known`` an unknown character becomes its bytes."""

    pieces: tuple[tuple[str, float], ...]
    bytes_known: bool


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The pieces and scores of a sentencepiece file, by default the one in ``TOKENIZER_DIR``.

    A file of another kind than unigram is read as if its scores were
    log-probabilities.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [
        (model.id_to_piece(i), model.get_score(i))
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    return Vocabulary(tuple(pieces), any(model.is_byte(i) for i in ids))


class PieceCounts(dict):
    """The number of pieces of each stretch of text that no piece can leave."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 500_000):
        super().__init__()
        self.limit, self.bytes_known = limit, vocabulary.bytes_known
        self.unknown = min((s for _, s in vocabulary.pieces), default=0.0) - _UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        if vocabulary.pieces:
            self.automaton.make_automaton()
        # If spaces only begin pieces, every space after another character begins a new stretch.
        leading = all(re.fullmatch(f"{_SPACE}*[^{_SPACE}]*", piece) for piece, _ in vocabulary.pieces)
        self.stretches = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+" if leading else r"(?s).+")

    def __missing__(self, stretch: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        found = self[stretch] = self._best(stretch)
        return found

    def _best(self, stretch: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in stretch]
        if len(self.automaton):
            for last, piece in self.automaton.iter(stretch):
                ends[last].append(piece)
        scores, counts = [0.0], [0]
        for at, pieces in enumerate(ends):
            best, taken, longest, single = float("-inf"), 0, 0, False
            for length, score in pieces:
                start = at + 1 - length
                total = scores[start] + score
                single = single or length == 1
                if total > best or (total == best and length > longest):
                    best, taken, longest = total, counts[start] + 1, length
            if not single and scores[at] + self.unknown > best:
                best = scores[at] + self.unknown
                taken = counts[at] + (len(stretch[at].encode("utf-8", "replace")) if self.bytes_known else 1)
            scores.append(best)
            counts.append(taken)
        return counts[-1]

    def of(self, text: str) -> int:
        """Tokens of a whole text; an empty one has none."""
        if not text:
            return 0
        stretches = Counter(self.stretches.findall(_SPACE + text.replace(" ", _SPACE)))
        return sum(self[stretch] * n for stretch, n in stretches.items())


def count_tokens(df: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``n_tokens`` of every row; NULL and empty texts have none.

    Only ``key`` and ``text`` are read; repeated rows each get a result.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounts(shared.value)
        for batch in batches:
            found = [pieces.of(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["key", "n_tokens"])

    return df.select(key, text).mapInArrow(run, f"key {kind}, n_tokens long").withColumnRenamed("key", key)
