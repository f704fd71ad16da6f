"""Subword encoding with a SentencePiece vocabulary, and decoding back to the exact text.

Encoding finds the segmentation with the highest sum of log scores (a Viterbi
search) over the vocabulary's pieces, which are held in a double-array trie:
from node ``s`` the character with code ``c`` leads to ``base[s] + c`` if that
slot's ``check`` is ``s``.  Characters that no piece covers become byte
pieces.  A space is the vocabulary's white-space marker; one is put before
the text and taken off when decoding.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
#: The longest parts that are searched side by side, and characters at once.
LONG_PART, CHARS_AT_ONCE = 32, 500_000
#: Bytes of segmented parts that a worker remembers between portions, and what a part takes besides its characters.
REMEMBERED_BYTES, PART_BYTES = 32 << 20, 250


class DoubleArray:
    """A trie over strings in three flat arrays; ``value`` is the piece id that ends at a node, or -1."""

    #: Bases tried at once while building.
    STEP = 16384

    def __init__(self, keys: dict[str, int]):
        frequency: dict[str, int] = {}
        for key in keys:
            for char in key:
                frequency[char] = frequency.get(char, 0) + 1
        self.codes = {c: i for i, c in enumerate(sorted(frequency, key=lambda c: (-frequency[c], c)), 1)}
        nested: dict = {}
        for key, value in keys.items():
            node = nested
            for char in key:
                node = node.setdefault(self.codes[char], {})
            node[0] = value
        size = 4 * sum(map(len, keys)) + 2 * len(self.codes) + 2 * self.STEP
        base, check, value = np.zeros(size, "int32"), np.full(size, -1, "int32"), np.full(size, -1, "int32")
        free = np.ones(size, bool)
        free[0] = False
        lowest, roomy, used, pending = 1, 1, 1, [(0, nested)]
        while pending:
            slot, children = pending.pop()
            value[slot] = children.pop(0, -1)
            if not children:
                continue
            codes = sorted(children)
            lowest += int(free[lowest:].argmax())
            # Single children fill the gaps; larger families start where the last one found room.
            first = at = max((lowest if len(codes) == 1 else max(lowest, roomy)) - codes[0], 1)
            while True:  # the first base, from a stretch of them at a time, at which all children find their slot free
                fits = np.logical_and.reduce([free[at + c : at + c + self.STEP] for c in codes])
                if fits.any():
                    break
                at += self.STEP
            at += int(fits.argmax())
            if at - first > 64:
                roomy = at + codes[0]
            base[slot] = at
            for code in codes:
                check[at + code], free[at + code] = slot, False
                pending.append((at + code, children[code]))
            used = max(used, at + codes[-1] + 1)
        self.base, self.check, self.value = (array("i", slots[:used].tobytes()) for slots in (base, check, value))


class Vocabulary:
    """Pieces with log scores, ready to encode with; picklable, so it can be broadcast.

    ``pieces`` maps each piece (white space as the marker) to ``(id, score)``,
    ``byte_ids`` lists the ids of the 256 byte pieces.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        texts = {piece.replace(MARKER, " "): idx for piece, (idx, _) in pieces.items()}
        self.trie = DoubleArray(texts)
        self.byte_ids = byte_ids
        size = max([*byte_ids, *texts.values()]) + 1
        self.scores, self.bytes = [0.0] * size, [b""] * size
        for text, idx in texts.items():
            self.bytes[idx] = text.encode()
        for idx, score in pieces.values():
            self.scores[idx] = score
        for value, idx in enumerate(byte_ids):
            self.bytes[idx] = bytes([value])
        self.unknown = min((score for _, score in pieces.values()), default=0.0) - 10.0
        # Texts fall apart where no piece reaches across: before a space that follows another character, and
        # around a line break.  The parts are segmented one by one, and repeated ones only once.
        across = any(re.search(r"[^ ] |\n.|.\n", text, re.DOTALL) for text in texts)
        self.parts = re.compile(r".+" if across else r" *[^ \n]+| +|\n", re.DOTALL)
        self.known: dict[str, array] = {}
        self.known_bytes = 0
        self._tables: tuple[np.ndarray, ...] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "known_bytes": 0, "_tables": None}

    def segment(self, text: str) -> array:
        """Ids of the best segmentation of ``text``; of equal ones, the one whose pieces start earliest."""
        codes, base, check, value = self.trie.codes, self.trie.base, self.trie.check, self.trie.value
        scores, slots, end = self.scores, len(self.trie.check), len(text)
        line = [codes.get(char, 0) for char in text]
        best, back = [-math.inf] * (end + 1), [(0, -1)] * (end + 1)
        best[0] = 0.0
        for start in range(end):
            so_far, node, single = best[start], 0, False
            for at in range(start, end):
                slot = base[node] + line[at]
                if not line[at] or slot >= slots or check[slot] != node:
                    break
                node = slot
                if (piece := value[node]) >= 0:
                    single = single or at == start
                    if (total := so_far + scores[piece]) > best[at + 1]:
                        best[at + 1], back[at + 1] = total, (start, piece)
            if not single and (total := so_far + self.unknown) > best[start + 1]:
                best[start + 1], back[start + 1] = total, (start, -1)
        found: list[int] = []
        while end:
            start, piece = back[end]
            if piece >= 0:
                found.append(piece)
            else:
                found += [self.byte_ids[b] for b in reversed(text[start:end].encode())]
            end = start
        return array("i", reversed(found))

    def _segment_all(self, parts: list[str]) -> None:
        """Remember the segmentations of ``parts``, all of one length, searched side by side."""
        codes, base, check, value, scores = self._arrays()
        length, n = len(parts[0]), len(parts)
        points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4").reshape(n, length)
        line = codes[points]
        best = np.full((length + 1, n), -np.inf)
        back, piece = np.zeros((length + 1, n), "int32"), np.full((length + 1, n), -1, "int32")
        best[0] = 0.0
        covered = np.ones(n, bool)
        for start in range(length):
            rows, node = np.arange(n), np.zeros(n, "int32")
            for at in range(start, length):
                char = line[rows, at]
                reached = base[node] + char
                slot = np.minimum(reached, len(check) - 1)
                on = (char > 0) & (reached == slot) & (check[slot] == node)
                rows, node = rows[on], slot[on]
                if not len(rows):
                    break
                ends = value[node]
                hit = ends >= 0
                if at == start:
                    single = np.zeros(n, bool)
                    single[rows[hit]] = True
                    covered &= single
                total = best[start, rows] + scores[ends]
                hit &= total > best[at + 1, rows]
                better = rows[hit]
                best[at + 1, better], back[at + 1, better], piece[at + 1, better] = total[hit], start, ends[hit]
            if not len(rows) and at == start:
                covered[:] = False
        every, at, steps = np.arange(n), np.full(n, length), []
        while at.any():
            steps.append(np.where(at > 0, piece[at, every], -1))
            at = np.where(at > 0, back[at, every], 0)
        ids = np.array(steps[::-1]).T.tolist()
        for part, found, whole in zip(parts, ids, covered.tolist(), strict=True):
            self.known[part] = array("i", (i for i in found if i >= 0)) if whole else self.segment(part)

    def _arrays(self) -> tuple[np.ndarray, ...]:
        if self._tables is None:
            codes = np.zeros(0x110000, "int32")
            for char, code in self.trie.codes.items():
                codes[ord(char)] = code
            arrays = (np.array(x, "int32") for x in (self.trie.base, self.trie.check, self.trie.value))
            self._tables = (codes, *arrays, np.array(self.scores))
        return self._tables

    def encode(self, texts: list[str]) -> list[array]:
        """Piece ids of each text; an empty text has none."""
        split = [self.parts.findall(" " + text) if text else [] for text in texts]
        by_length: dict[int, list[str]] = {}
        for part in set(chain.from_iterable(split)) - self.known.keys():
            by_length.setdefault(len(part), []).append(part)
        for length, parts in by_length.items():
            if length <= LONG_PART:
                self._segment_all(parts)
            else:
                self.known.update((part, self.segment(part)) for part in parts)
        self.known_bytes += sum(len(parts) * (PART_BYTES + 5 * length) for length, parts in by_length.items())
        ids = [array("i", b"".join(map(self.known.__getitem__, parts))) for parts in split]
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        return ids


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Pieces of a SentencePiece model file, with log scores.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.  A merge-ranked model
    stores minus each piece's rank instead of a log probability; ranks are
    turned into log frequencies by Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(score == int(score) for score in scores.values()):
        total = math.log(sum(1 / (1 - score) for score in scores.values()))
        scores = {i: -math.log(1 - score) - total for i, score in scores.items()}
    return Vocabulary({model.id_to_piece(i): (i, scores[i]) for i in plain}, byte_ids)


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, null as empty, in lists of bounded size."""
    some, chars = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        chars += len(some[-1])
        if chars > CHARS_AT_ONCE:
            yield some
            some, chars = [], 0
    yield some


def _ids(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Lists of piece ids of all texts; null for null."""
    lists = [ids for some in _portions(texts) for ids in vocabulary.encode(some)]
    offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in lists])]).astype("int32")
    flat = np.concatenate([np.frombuffer(ids, "int32") for ids in lists] or [np.zeros(0, "int32")])
    return pa.ListArray.from_arrays(offsets, flat, mask=pa.compute.is_null(texts))


def _texts(lists: pa.Array, spelled: pa.Array) -> Iterator[str | None]:
    """The text of every list of piece ids, each piece being spelled as ``spelled`` says; null for null."""
    for start in range(0, len(lists), 256):
        some = lists[start : start + 256]
        lengths = pa.compute.list_value_length(some).fill_null(0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("int32")
        joined = pa.compute.binary_join(pa.ListArray.from_arrays(offsets, spelled.take(some.flatten())), b"")
        for line, known in zip(joined, some.is_valid(), strict=True):
            yield line.as_py().decode("utf-8", "replace")[1:] if known.as_py() else None


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of column ``text`` in a column ``ids``, which replaces one of that name.

    Whole texts are encoded, row by row; a null text gives null, an empty one
    an empty list.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        return _ids(texts, shared.value)

    # Marked so that a later use of the ids, such as decoding them, does not encode the texts once more.
    return docs.withColumn(ids, to_ids.asNondeterministic()(text))


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of the piece ids in column ``ids`` in a column ``text``; null stays null.

    A column of the name ``text`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.bytes)

    @F.arrow_udf("string")
    def to_text(lists: pa.Array) -> pa.Array:
        return pa.array(_texts(lists, pa.array(shared.value, pa.binary())), pa.string())

    return encoded.withColumn(text, to_text(ids))


def encode_checked(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``piece_ids`` and ``restored``: whether decoding them gives the very same text.

    Both ways run in one step, so a task needs a single Python process and
    neither texts nor ids travel twice.  A null text has null ids and counts
    as restored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<piece_ids:array<int>,restored:boolean>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, shared.value)
        decoded = _texts(ids, pa.array(shared.value.bytes, pa.binary()))
        same = [text.as_py() == back for text, back in zip(texts, decoded, strict=True)]
        return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["piece_ids", "restored"])

    checked = docs.withColumn("_checked", both(text))
    return checked.withColumns({name: F.col("_checked")[name] for name in ("piece_ids", "restored")}).drop("_checked")
