"""SentencePiece encoding and decoding with a streaming Viterbi search.

A byte-pair model gives every prefix of a text exactly one encoding, and that
of a longer prefix is the encoding of a shorter one plus one piece.  So the
search keeps one backpointer per position.  Which piece may follow which is
decided by merging the two alone.  Positions farther back than the longest
piece cannot be reached any more: ids are committed as soon as the paths from
all positions within reach meet in one boundary.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import shared, spread

SPACE = "▁"
#: Runs of letters or of other characters, with the space marks before them.
RUNS = re.compile(f"{SPACE}*(?:[^\\W\\d_²³¹]+|(?:[\\W\\d_²³¹](?<!{SPACE}))+)|{SPACE}+")
#: Runs whose ids, and pairs of pieces whose verdict, a task remembers before
#: it starts afresh.
REMEMBERED, PAIRS = 400_000, 300_000
#: Texts whose ids a task holds at once.
TEXTS = 256


class Codec:
    """The pieces of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        # Merges are made in the order of their pieces' scores.
        self.rank = {self.pieces[i]: n for n, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)))}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = model.unk_id()
        self.halves = {p: self.merge(p, 2) for p in self.ids if len(p) > 1}
        self.longest = max(map(len, self.ids))
        # Lengths of the pieces that end in the same three characters.
        sizes: dict[str, set[int]] = {}
        for p in self.ids:
            if len(p) > 2:
                sizes.setdefault(p[-3:], {1, 2}).add(len(p))
        self.sizes = {end: sorted(some, reverse=True) for end, some in sizes.items()}
        # Where every piece lies within one run, all paths pass the
        # boundaries between runs.
        self.by_run = all(RUNS.findall(p) == [p] for p in self.ids)
        self.code = {p: np.int32(i).tobytes() for p, i in self.ids.items()}
        self.raw = [bytes([self.byte_of[i]]) if i in self.byte_of else p.encode() for i, p in enumerate(self.pieces)]
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def merge(self, text: str, least: int = 1) -> list[str]:
        """Merge a short text's characters down to `least` parts: best pair
        first, leftmost of equals."""
        parts = list(text)
        while len(parts) > least:
            pairs = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether the two pieces stay apart when their text is merged.

        Takes their merges back, the latest first.  If the parts that then
        face each other make a piece that comes before the merge just taken
        back, they would have joined.  Of equal merges the left one is first.
        """
        rank, halves = self.rank, self.halves
        limit = len(rank)
        while True:
            if rank.get(before + piece, limit) < limit:
                return False
            left = rank[before] if before in halves else -1
            right = rank[piece] if piece in halves else -1
            if left > right:
                limit, before = left, halves[before][-1]
            elif right >= 0:
                limit, piece = right + 1, halves[piece][0]
            else:
                return True

    def stream(self, characters: Iterable[str]) -> Iterator[str]:
        """The pieces of a text that arrives character by character."""
        window, at, done = "", 0, 0  # the last characters; how many came; how many are committed
        apart, ids, sizes, longest = self.apart, self.ids, self.sizes, self.longest
        back = {0: ""}  # position: the piece that ends there
        for c in characters:
            window, at = (window + c)[-longest:], at + 1
            for size in sizes.get(window[-3:], (2, 1)):
                before = back.get(at - size)
                if before is None:
                    continue
                piece = window[-size:]
                if piece in ids or size == 1:
                    fits = apart.get((before, piece))
                    if fits is None:
                        if len(apart) >= PAIRS:
                            apart.clear()
                        fits = apart[before, piece] = not before or self.may_follow(before, piece)
                    if fits:
                        back[at] = piece
                        break
            if at - done >= 2 * longest:
                meeting = self._meet(back, range(max(done, at - longest + 1), at + 1), done)
                if meeting > done:
                    yield from self._path(back, done, meeting)
                    back = {p: x for p, x in back.items() if p >= meeting}
                    done = meeting
        yield from self._path(back, done, at)

    @staticmethod
    def _meet(back: dict, reach: range, done: int) -> int:
        """The last boundary that the paths from all positions in reach pass."""
        ends = {p for p in reach if p in back}
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(max(done, last - len(back[last])))
        return ends.pop()

    @staticmethod
    def _path(back: dict, start: int, end: int) -> list[str]:
        out = []
        while end > start:
            out.append(back[end])
            end -= len(out[-1])
        return out[::-1]

    def _ids(self, text: str) -> bytes:
        """The ids of a text or run, four bytes each."""
        code = self.code
        ids = b"".join([code.get(piece) or self._spelled(piece) for piece in self.stream(text)])
        if len(text) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[text] = ids
        return ids

    def _spelled(self, character: str) -> bytes:
        """The ids of a character that is no piece: its bytes, or unknown."""
        ids = [self.bytes.get(b, self.unknown) for b in character.encode("utf-8", "replace")] if self.bytes else [self.unknown]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; none for the empty text."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        runs = RUNS.findall(marked) if self.by_run else [marked] if marked else []
        known, find = self.known.get, self._ids
        return np.frombuffer(b"".join([known(r) or find(r) for r in runs]), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids that encode() gave."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """docs with the columns ids (array<int>) and restored (boolean) added.

    ids equals what the SentencePiece library gives for the same model file;
    restored says whether decoding them gives the text again.  It is false
    only for texts that hold the space mark U+2581 itself.  A null text has
    null in both columns, an empty text no ids.  Existing columns of these
    names are replaced.  The model is read on the driver and sent to the
    tasks; texts of any length are encoded whole.
    """
    codec = shared(docs, Codec(model_file))

    @F.arrow_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = codec()
        for texts in batches:
            for k in range(0, len(texts), TEXTS):
                some = texts.slice(k, TEXTS).to_pylist()
                ids = [None if t is None else model.encode(t) for t in some]
                restored = [None if t is None else model.decode(i.tolist()) == t for t, i in zip(some, ids)]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(restored, pa.bool_())], ["ids", "restored"])

    coded = spread(docs).withColumn("__coded", encode(F.col(text_col).cast("string")))
    return coded.withColumns({"ids": F.col("__coded.ids"), "restored": F.col("__coded.restored")}).drop("__coded")
