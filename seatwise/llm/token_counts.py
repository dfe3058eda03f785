"""Number of subword tokens of each text under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character.  Dynamic programming over the characters keeps the best score and
its number of pieces.  Scores tie as in the public unigram tokenizers: the
piece that starts first wins.

Pieces hold spaces only in front, so the best segmentation of a text is that of
its space-led words, whose counts are kept and reused.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in vocabularies
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Word counts kept by each Python worker; beyond that it starts anew.
KEPT_WORDS = 1_000_000


class Vocabulary(NamedTuple):
    pieces: Sequence[tuple[str, float]]
    byte_fallback: bool  # unknown characters count as their UTF-8 bytes, else a run of them as one token


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file, by default piece_bpe_32k.model in $TOKENIZER_DIR.

    Its scores are taken as unigram scores, whatever method made the vocabulary.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return Vocabulary([(model.id_to_piece(i), model.get_score(i)) for i in ids], any(map(model.is_byte, range(model.get_piece_size()))))


class TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.by_bytes = vocabulary.byte_fallback
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        self.whole = any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary.pieces)
        self.single = {piece for piece, _ in vocabulary.pieces if len(piece) == 1}
        self.pairs = {piece[i:i + 2] for piece, _ in vocabulary.pieces for i in range(len(piece) - 1)}
        # Line breaks and tabs that no piece holds stand alone, one byte each.
        within = set().union(*(piece for piece, _ in vocabulary.pieces))
        self.breaks = [c for c in "\n\r\t" if self.by_bytes and c not in within]
        self.counts: dict[str, int] = {}

    def segment(self, text: str) -> int:
        """Pieces of the best segmentation of `text`."""
        if self.single.issuperset(text):
            best, pieces = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
            for end, (length, score) in self.automaton.iter(text):  # the longest first: the earliest start wins ties
                end += 1
                score += best[end - length]
                if score > best[end]:
                    best[end], pieces[end] = score, pieces[end - length] + 1
            return pieces[-1]
        return self._with_unknown(text)

    def _with_unknown(self, text: str) -> int:
        size = len(text)
        best, pieces, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        matches = self.automaton.iter(text)
        last, match = next(matches, (size, None))
        for end in range(size):
            top = None
            while last == end:
                length, score = match
                start = end + 1 - length
                if top is None or best[start] + score > top:
                    top, count = best[start] + score, pieces[start] + 1
                last, match = next(matches, (size, None))
            if text[end] not in self.single and (top is None or best[end] + self.unknown > top):
                top = best[end] + self.unknown
                unknown[end + 1] = True
                count = pieces[end] + (len(text[end].encode("utf-8", "replace")) if self.by_bytes else not unknown[end])
            best[end + 1], pieces[end + 1] = top, count
        return pieces[size]

    def word(self, word: str) -> int:
        """Pieces of one word, kept for the next time."""
        if len(word) > 1 and self.by_bytes and word[-2:] not in self.pairs:  # no piece spans these two, as with most final stops
            n = (self.counts.get(word[:-1]) or self.segment(word[:-1])) + self.segment(word[-1])
        else:
            n = self.segment(word)
        if len(word) < 64:
            self.counts[word] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a text; a leading space is added, as the tokenizers do. Null and empty texts have none."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        for other in self.breaks[1:]:
            text = text.replace(other, self.breaks[0])
        lines = text.split(self.breaks[0]) if self.breaks else [text]
        counts, total = self.counts, len(lines) - 1
        if len(counts) > KEPT_WORDS:
            counts.clear()
        for line in lines:
            for word in [line] if self.whole else _WORD.findall(line):
                n = counts.get(word)
                total += self.word(word) if n is None else n
        return total


_COUNTERS: dict[int, TokenCounter] = {}


def _counter(shared: Broadcast) -> TokenCounter:
    """One counter for each Python worker, so that it is built, and its words are counted, once."""
    if id(shared.value) not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[id(shared.value)] = TokenCounter(shared.value)
    return _COUNTERS[id(shared.value)]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens) for each row. One scan, no shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared)
        for batch in batches:
            totals = [counter.count(t.as_py()) for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(totals, pa.int64())], [key, "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key], F.col(text)).mapInArrow(count, f"`{key}` {kind}, n_tokens long")
