"""Counts the tokens of texts under a unigram vocabulary, without making them.

The best segmentation of a word maximises the sum of its pieces' scores.  An
Aho-Corasick automaton lists every vocabulary piece that ends at each place;
dynamic programming carries the best score and its number of pieces.  Ties and
unknown characters follow the usual unigram tokenizer: of equal scores the
longest last piece wins, a character without a piece of its own may be unknown
at ten below the lowest score, and unknown characters in a row are one token.
Words start with a boundary mark, so no piece crosses white space and each word
is solved once and remembered.

Defined results: null text has no tokens; rows that repeat are counted alike;
null ids are kept; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .common import map_text, text_bytes

MARK = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000


def piece_scores(model_file: str) -> list[tuple[str, float]]:
    """Text pieces and scores of a sentencepiece vocabulary, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]


class WordCounts(dict):
    """Number of tokens of each word seen, remembered up to a bounded number of words."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = self.count(MARK + word.decode("utf-8", "replace"))
        return value

    def count(self, text: str) -> int:
        ending = [[] for _ in text]
        for end, piece in self.automaton.iter(text):  # the longest first
            ending[end].append(piece)
        best, pieces, open_ = [0.0], [0], [False]  # open_: the last token is unknown
        for end, found in enumerate(ending):
            top = None
            for length, score in found:
                total = score + best[end + 1 - length]
                if top is None or total > top:
                    top, number, unknown = total, pieces[end + 1 - length] + 1, False
            if not found or found[-1][0] > 1:
                total = self.unknown + best[end]
                if top is None or total > top:
                    top, number, unknown = total, pieces[end] + (not open_[end]), True
            best.append(top)
            pieces.append(number)
            open_.append(unknown)
        return pieces[-1]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """One row per document: doc_id, n_words, n_tokens."""

    def start():
        counts = WordCounts(pieces)

        def work(text: bytes) -> tuple[int, int]:
            words = text.split()
            return len(words), sum(map(counts.__getitem__, words))

        return work

    return map_text(docs.select("doc_id", text_bytes()), "n_words bigint, n_tokens bigint", start)
