"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass gives
every position the best score from the start; these scores are exact estimates
for an A* search back from the end, which therefore yields the segmentations
in order of their total score without exploring any other.

No piece reaches from one word into the next, so a text's lattice is a chain
of small ones. Each is searched once and remembered, and the best totals of
the text are combined from them.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.tables import read

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: A merge is worth its rank to the power of minus this.
MERGE_DECAY = 3.5
#: Segmentations kept per text.
N_BEST = 4
#: Remembered words per task, in each of two generations; older ones are searched anew.
REMEMBERED = 400_000
#: Per segmentation, the stretches of the best ids that it replaces.
CHANGES = "array<array<struct<start:int,length:int,ids:array<int>>>>"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
LOWEST = -1e300
#: Latin, Greek and Cyrillic letters, with combining accents.
LETTERS = "A-Za-z\u00aa\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u0300-\u052f\u1e00-\u1fff"


class PieceLattice:
    """Encodes and decodes with one vocabulary file.

    The file's scores only rank its pieces in the order in which pairs are
    merged. So a piece is worth its own merge and the merges of its two parts,
    and an early merge far more than later ones. The best segmentation is then
    nearly always the one that merging gives: for 99.8% of the words of texts
    in four languages. Characters without a piece, and a literal U+2581, which
    would be read back as a space, are spelled in byte pieces.
    """

    def __init__(self, model_file: str, n_best: int = N_BEST):
        self.model_file, self.n_best = model_file, n_best
        self.young: dict[str, tuple] = {}
        self.old: dict[str, tuple] = {}

    @cached_property
    def vocabulary(self) -> tuple[dict[str, tuple[int, float]], list[int], list[bytes]]:
        """Pieces with id and score, the ids of the 256 bytes, and every id's bytes."""
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as model

        proto = model.ModelProto()
        proto.ParseFromString(SentencePieceProcessor(model_file=self.model_file).serialized_model_proto())
        worth = {p.piece: 0.0 for p in proto.pieces if len(p.piece) == 1}
        rank, pieces, single, spelled = 0, {}, [0] * 256, []
        for i, p in enumerate(proto.pieces):
            spelled.append(b"")
            if p.type == BYTE:
                value = int(p.piece[1:-1], 16)
                single[value], spelled[i] = i, bytes([value])
            elif p.type in (NORMAL, USER_DEFINED):
                rank += 1
                if len(p.piece) > 1:
                    parts = [(p.piece[:k], p.piece[k:]) for k in range(1, len(p.piece))]
                    worth[p.piece] = rank**-MERGE_DECAY + max(worth.get(a, 0.0) + worth.get(b, 0.0) for a, b in parts)
                pieces[p.piece] = (i, worth[p.piece])
                spelled[i] = p.piece.replace(SPACE, " ").encode()
                if re.search(f"[^{SPACE}]{SPACE}", p.piece):
                    raise ValueError(f"piece {p.piece!r} reaches into the next word")
        return pieces, single, spelled

    @cached_property
    def _matcher(self) -> tuple[Automaton, frozenset[str], float]:
        """Finds all pieces in a text; the characters that are pieces; the score of a byte piece, below all others."""
        automaton, pieces = Automaton(), self.vocabulary[0]
        for piece, (i, score) in pieces.items():
            automaton.add_word(piece, (len(piece), score, i))
        automaton.make_automaton()
        return automaton, frozenset(p for p in pieces if len(p) == 1), min(score for _, score in pieces.values()) - 1

    @cached_property
    def words(self) -> re.Pattern:
        """Cuts a text only where no piece crosses: before spaces, after letters, and around line feeds.

        The latter two hold for most vocabularies and are used if they hold for this one.
        """
        pieces = self.vocabulary[0]
        apart = "" if any("\n" in p for p in pieces) else "\n"
        if any(re.search(f"[{LETTERS}][^{LETTERS}]", p) for p in pieces):
            return re.compile(f" *[^ {apart}]+| +" + f"|{apart}+" * bool(apart))
        other = f"[^{LETTERS} {apart}]"
        return re.compile(f" *{other}*[{LETTERS}]+| *{other}+| +" + f"|{apart}+" * bool(apart))

    def _edges(self, word: str) -> list[tuple[int, tuple[int, float, object]]]:
        """All edges of a stretch of text by where they end: length, score, and id (or bytes to spell)."""
        automaton, alone, per_byte = self._matcher
        text = word.replace(SPACE, "\0").replace(" ", SPACE)
        edges = list(automaton.iter(text))
        if not alone.issuperset(text):
            for i, c in enumerate(text):
                if c not in alone:
                    data = word[i].encode("utf-8", "surrogatepass")
                    edges.append((i, (1, per_byte * len(data), data)))
            edges.sort(key=lambda edge: edge[0])
        return edges

    def _ids(self, pieces: list) -> list[int]:
        """Pieces as ids; spelled characters become one id per byte."""
        single, ids = self.vocabulary[1], []
        for piece in pieces:
            if type(piece) is int:
                ids.append(piece)
            else:
                ids.extend([single[b] for b in piece])
        return ids

    def search(self, word: str) -> list[tuple[float, list[int]]]:
        """The ``n_best`` segmentations of a stretch of text: scores, best first, and ids.

        A state of the backward search is a position with the score and the
        pieces behind it. Its estimate, that score plus the best one from the
        start, is exact: the best state is followed straight to the start, and
        only the ways not taken are queued. Of equal ways, the one whose last
        piece is shortest comes first, since merging begins on the left.
        """
        best: list[float] = [0.0] + [LOWEST] * len(word)
        into: list[list[tuple]] = [[] for _ in best]
        for end, (length, gain, piece) in self._edges(word):
            total = best[end + 1 - length] + gain
            into[end + 1].append((total, end + 1 - length, gain, piece))
            best[end + 1] = max(best[end + 1], total)
        found, queue, entry = [], [(-best[-1], 0, len(word), 0.0, None)], 0
        while queue and len(found) < self.n_best:
            _, _, at, score, behind = heapq.heappop(queue)
            while at:
                taken = max(reversed(into[at]), key=lambda way: way[0])
                for way in into[at]:
                    if way is not taken:
                        entry += 1
                        state = (way[1], score + way[2], (way[3], behind))
                        heapq.heappush(queue, (-(score + way[0]), entry, *state))
                _, at, gain, piece = taken
                score, behind = score + gain, (piece, behind)
            pieces = []
            while behind:
                piece, behind = behind
                pieces.append(piece)
            found.append((score, self._ids(pieces)))
        return found

    def _known(self, word: str) -> tuple[float, bytes, float]:
        """Best score, best ids packed as 4-byte numbers, and what the second segmentation loses.

        The loss is the best estimate that ``search`` would queue on its first
        way back, so the forward pass alone gives it.
        """
        known = self.young.get(word) or self.old.pop(word, None)
        if known is None:
            best = [0.0] + [LOWEST] * len(word)
            second, back = best[:], best[:]
            for end, edge in self._edges(word):
                end += 1
                total = best[end - edge[0]] + edge[1]
                if total >= best[end]:
                    second[end], best[end], back[end] = best[end], total, edge
                elif total > second[end]:
                    second[end] = total
            at, pieces, loss = len(word), [], -LOWEST
            while at:
                loss = min(loss, best[at] - second[at])
                length, _, piece = back[at]
                pieces.append(piece)
                at -= length
            known = best[-1], array("i", self._ids(pieces[::-1])).tobytes(), loss
        if len(self.young) >= REMEMBERED:
            self.old, self.young = self.young, {}
        if len(word) < 64:
            self.young[word] = known
        return known

    def encode(self, text: str) -> tuple[np.ndarray, list[float], list[list[tuple[int, int, list[int]]]]]:
        """Ids of the best segmentation of a whole text, and the scores and changes of its ``n_best`` ones.

        The changes turn the best ids into those of each segmentation, see
        ``segmentation``; the best one has none.
        As usual for such vocabularies, one space is put before the text.
        An empty text has no pieces and one segmentation of score 0.
        """
        if not text:
            return np.zeros(0, np.int32), [0.0], [[]]
        get, words = self.young.get, self.words.findall(" " + text)
        scores, packed, losses = zip(*[get(w) or self._known(w) for w in words])
        # Only the words that are cheapest to change can take part in the next best totals.
        cheapest, totals, others = range(len(words)), [(0.0, ())], self.n_best - 1
        if len(words) > others:
            cheapest = np.argpartition(np.array(losses), others)[:others].tolist()
        for i in cheapest:
            found = self.search(words[i])
            start, length = sum(map(len, packed[:i])) // 4, len(packed[i]) // 4
            ways = [(found[0][0] - s, ((start, length, ids),) if k else ()) for k, (s, ids) in enumerate(found)]
            every = [(t + c, changed + change) for t, changed in totals for c, change in ways]
            totals = heapq.nsmallest(self.n_best, every, key=lambda way: way[0])
        score = sum(scores)
        changes = [sorted(changed) for _, changed in totals]
        return np.frombuffer(b"".join(packed), np.int32), [score - t for t, _ in totals], changes

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids, without the space put before it."""
        spelled = self.vocabulary[2]
        return b"".join(map(spelled.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


def segmentation(ids: Iterable[int], changes: Iterable[tuple[int, int, list[int]]]) -> list[int]:
    """The best ids with each change made: from ``start`` on, ``length`` ids are replaced by others."""
    found = list(ids)
    for start, length, others in sorted(changes, reverse=True):
        found[start : start + length] = others
    return found


@lru_cache(maxsize=4)
def lattice_of(model_file: str, n_best: int) -> PieceLattice:
    """One lattice per Python process, so that a worker's later tasks find the words it remembers."""
    return PieceLattice(model_file, n_best)


def encoded(text: Column, model_file: str, n_best: int = N_BEST) -> Column:
    """A struct of ``ids``, ``scores`` (best first), ``restored`` and ``changes``.

    ``restored`` tells whether decoding gives the text back. ``changes`` has,
    per score, what ``segmentation`` replaces in ``ids`` to get its pieces.
    """
    change = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
    names = ["ids", "scores", "restored", "changes"]

    @F.arrow_udf(f"struct<ids:array<int>,scores:array<double>,restored:boolean,changes:{CHANGES}>")
    def run(texts: pa.Array) -> pa.Array:
        lattice = lattice_of(model_file, n_best)
        ids, scores, restored, changes = [], [], [], []
        for t in texts:
            text = t.as_py() or ""
            found, totals, changed = lattice.encode(text)
            ids.append(found)
            scores.append(totals)
            changes.append([[dict(zip(("start", "length", "ids"), c)) for c in way] for way in changed])
            restored.append(lattice.decode(found.tolist()) == text)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32())
        columns = [pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(scores, pa.list_(pa.float64()))]
        columns += [pa.array(restored, pa.bool_()), pa.array(changes, pa.list_(pa.list_(change)))]
        return pa.StructArray.from_arrays(columns, names)

    return run.asNondeterministic()(text)


def encode_documents(docs: DataFrame, model_file: str, n_best: int = N_BEST) -> DataFrame:
    """``doc_id``, ``ids``, ``n_pieces``, ``scores``, ``restored``, ``changes`` for every row of ``docs``.

    ``segmentation(ids, changes[k])`` gives the pieces of the k-th best score.
    NULL texts are encoded as empty ones, without pieces. Repeated rows and
    NULL ids stay. Other columns are ignored.
    """
    found = docs.select("doc_id", encoded(F.col("text"), model_file, n_best).alias("found"))
    return found.select(
        "doc_id", "found.ids", F.size("found.ids").cast("long").alias("n_pieces"), "found.scores", "found.restored", "found.changes"
    )


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return encode_documents(read(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
