"""Count the tokens of texts without making them.

An Aho-Corasick automaton finds every vocabulary piece in a text, and one pass
over their ends keeps for each prefix how many pieces it has, and what decides
between them. No ids or lists of pieces are built.

* For a unigram model that is the best score of the prefix. Of equal scores the
  one with the longest last piece wins, as in the tokenizer.
* A byte-pair model splits every prefix in one way only, so it is the last
  piece: another can follow it exactly if merging the two alone leaves them apart.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lzaudit.llm.text import read

SPACE = "▁"  # stands for a space in the vocabulary
NEVER = float("-inf")
# A unigram model scores a character outside its vocabulary so far below its rarest piece.
RARE_PENALTY = 10.0
# Words and pairs of pieces that one process keeps, about 100 bytes each.
MAX_WORDS = 1_000_000
MAX_PAIRS = 1_000_000
# The space that ends a word. Further ones belong to the next word, or to the last where none follows.
_WORD_END = re.compile(r"(?<=[^ ]) (?! *\Z)")


def _words(text: str) -> list[str]:
    """The words of a text without the one space that the tokenizer puts before each."""
    text = text.replace(SPACE, " ")
    return _WORD_END.split(text) if "  " in text or text[:1] == " " or text[-1:] == " " else text.split(" ")


class TokenCounter:
    """Counts the tokens that a sentencepiece model makes of texts.

    ``model`` gives the vocabulary with its scores and normalizes texts.
    """

    def __init__(self, model: SentencePieceProcessor):
        self.model = model
        ids = range(model.get_piece_size())
        self.scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        self.pieces = ahocorasick.Automaton()
        for piece in self.scores:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        known = "".join(sorted(p for p in self.scores if len(p) == 1))
        self.known = frozenset(known)
        self.strange = re.compile(f"([^{re.escape(known)}])")
        # The scores of a byte-pair model are the ranks of its merges.
        self.unigram = any(score % 1 for score in self.scores.values())
        self.rare = min(self.scores.values()) - RARE_PENALTY
        # Words can be counted one by one if no piece spans two and the model keeps all spaces.
        self.by_word = model.normalize("a  b ") == "▁a▁▁b▁" and not any(SPACE in p.lstrip(SPACE) for p in self.scores)
        self.growth = lru_cache(None)(self._growth)
        self.fits = lru_cache(MAX_PAIRS)(self._fits)
        self.seen: dict[str, int] = {}

    def _growth(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """The first and the last symbol while the model merges a piece from its characters, each with the score
        that made it; nothing if merging never makes the piece."""
        symbols = list(piece)
        first, last = [(symbols[0], 0.0)], [(symbols[-1], 0.0)]
        while len(symbols) > 1:
            scores = [self.scores.get(a + b, NEVER) for a, b in pairwise(symbols)]
            score = max(scores)
            if score == NEVER:
                return None
            k = scores.index(score)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            if k == 0:
                first.append((symbols[0], score))
            if k == len(symbols) - 1:
                last.append((symbols[-1], score))
        return [*first, ("", NEVER)], [*last, ("", NEVER)]

    def _fits(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` (or start a word, if that is empty): no merge crosses their border."""
        if not (own := self.growth(right)) or not left:
            return own is not None
        ends, starts, i, j = self.growth(left)[1], own[0], 0, 0
        while True:
            on_left, on_right = ends[i + 1][1], starts[j + 1][1]
            across = self.scores.get(ends[i][0] + starts[j][0], NEVER)
            # Of equal merges the leftmost comes first.
            if across > on_left and across >= on_right and across != NEVER:
                return False
            if on_left == on_right == NEVER:
                return True
            if on_left >= on_right:
                i += 1
            else:
                j += 1

    def _known(self, word: str) -> int:
        """The number of pieces of a word whose characters are all in the vocabulary."""
        last: list[str | None] = [""] + [None] * len(word)
        count = [0] * (len(word) + 1)
        fits = self.fits
        for at, piece in self.pieces.iter(word):
            end = at + 1
            if last[end] is None and fits(last[end - len(piece)], piece):
                last[end], count[end] = piece, count[end - len(piece)] + 1
        return count[-1]

    def _likeliest(self, text: str) -> int:
        """The number of tokens in the unigram split of the best score, summed in single precision as the tokenizer does."""
        best, count = np.zeros(len(text) + 1, np.float32), [0] * (len(text) + 1)
        found = self.pieces.iter(text)
        at, piece = next(found, (len(text), ""))
        for end, char in enumerate(text, 1):
            top, own = NEVER, 0
            while at == end - 1:
                start = end - len(piece)
                if (score := float(best[start]) + self.scores[piece]) > top:
                    top, own = float(np.float32(score)), count[start] + 1
                at, piece = next(found, (len(text), ""))
            if char not in self.known and float(best[end - 1]) + self.rare > top:
                top, own = float(best[end - 1]) + self.rare, count[end - 1] + len(char.encode())
            best[end], count[end] = top, own
        return count[-1]

    def count_word(self, word: str) -> int:
        """The number of tokens of normalized text; a character outside the vocabulary is one token a byte."""
        if self.unigram:
            return self._likeliest(word)
        if self.known.issuperset(word):
            return self._known(word)
        runs = self.strange.split(word)
        return sum(map(self._known, runs[::2])) + sum(len(c.encode()) for c in runs[1::2])

    def __call__(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; a null or empty text has none."""
        out = []
        for text in texts:
            if not text:
                out.append(0)
            elif self.unigram or not self.by_word:
                out.append(self.count_word(self.model.normalize(text)))
            else:
                words = _words(text)
                if new := set(words).difference(self.seen):
                    if len(self.seen) + len(new) > MAX_WORDS:
                        self.seen.clear()
                        new = set(words)
                    self.seen.update((w, self.count_word(SPACE + w.replace(" ", SPACE))) for w in new)
                out.append(sum(map(self.seen.__getitem__, words)))
        return out


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a sentencepiece model, kept by each Python worker."""
    return TokenCounter(SentencePieceProcessor(model_file=path))


def count_tokens(text: str | Column, model_path: str) -> Column:
    """The number of tokens of a text column; a null or empty text has none, and repeated rows count alike."""
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(counter(model_path)(texts.to_pylist()), pa.int64())

    return F.arrow_udf(count, "long")(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens and characters of every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, data_dir, "documents")
    return docs.select("doc_id", count_tokens("text", model).alias("n_tokens"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
