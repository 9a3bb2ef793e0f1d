"""Tokenize documents and pack them into training sequences of fixed length.

`token_pieces` gives every document's token ids, cut only where a document is
longer than a sequence.  `pack_sequences` then places the pieces, longest
first.  A piece goes into an open sequence that has room; of those it takes the
one that leaves the smallest sum of squared counts of open sequences per
residual gap (sum-of-squares packing), which keeps gaps of many sizes at hand.
A new sequence is opened only if no open one has room.  Pieces stream through
the packing task, which holds nothing but the gaps.

Nulls and odd input: a null or empty text is a document of its end token alone;
repeated rows are packed one by one; an empty table gives no sequence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm.text_blocks import TextBlock, merged, text_blocks, word_ranges

LENGTH = 2048
PIECES_PER_TASK = 50_000
_SEPARATOR = "|"


_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
_MARK = np.array([33 <= b <= 126 and not chr(b).isalnum() for b in range(256)])
_ONE_SPACE = np.array([32 if 9 <= b <= 13 else b for b in range(256)], np.uint8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in _ONE_SPACE.tolist()], np.uint8)


def _words(block: TextBlock) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The parts of all texts that are encoded on their own, and each text's bounds among them.

    A part ends before the next word, or where a letter is followed by a
    punctuation mark; case and the kind of white space don't matter.  A block
    with the beginning of a special token keeps its words whole and as they are.
    """
    start, _, words = word_ranges(block)
    if b"<|" in block.data.tobytes():
        data = block.data
    else:
        data = _LOWER[block.data]
        marks = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
        start = merged(len(data), start, marks)
        words = np.searchsorted(start, block.bounds)
    offsets = pa.array(np.append(start, len(data)), pa.int64()).buffers()[1]
    return pa.LargeStringArray.from_buffers(len(start), offsets, pa.py_buffer(data)), words


class WordTokens:
    """Token ids per word, as little-endian numbers.

    For tokenizers that drop white space and case and never join letters with
    punctuation, a text's ids are those of its words.
    Most words of a corpus are repeats, so their ids are kept, up to twice
    `generation` words: when the younger half is full, the older one goes.
    """

    def __init__(self, path: str, id_bytes: int = 4, generation: int = 100_000) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        if self._tokenizer.get_vocab_size() > 1 << 8 * id_bytes:
            raise ValueError(f"token ids don't fit {id_bytes} bytes")
        self._kind = f"<u{id_bytes}"
        self._separator = self._encode([_SEPARATOR])[0]
        self._generation = generation
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self._kind) for e in encoded]

    def _learn(self, words: list[str]) -> None:
        """Encode unknown words, many to a call, kept apart by a token none of them has."""
        plain = [w for w in words if _SEPARATOR not in w]
        groups = [plain[i : i + 64] for i in range(0, len(plain), 64)]
        for group, ids in zip(groups, self._encode([f" {_SEPARATOR} ".join(g) for g in groups]), strict=True):
            cuts = np.flatnonzero(ids == self._separator[0]).tolist()
            for word, a, b in zip(group, [0, *(c + 1 for c in cuts)], [*cuts, len(ids)], strict=True):
                self._young[word] = ids[a:b].tobytes()
        other = [w for w in words if _SEPARATOR in w]
        self._young.update(zip(other, (ids.tobytes() for ids in self._encode(other)), strict=True))

    def of(self, words: list[str]) -> list[bytes]:
        if len(self._young) > self._generation:
            self._old, self._young = self._young, {}
        for w in words:
            if w not in self._young and w in self._old:
                self._young[w] = self._old[w]
        self._learn([w for w in words if w not in self._young])
        return [self._young[w] for w in words]


@cache
def word_tokens(path: str, id_bytes: int) -> WordTokens:
    """The worker's own `WordTokens`, shared by its tasks."""
    return WordTokens(path, id_bytes)


def token_pieces(
    documents: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = 0, id_bytes: int = 4
) -> DataFrame:
    """Every document's tokens and its end token, in pieces of at most `length`.

    Returns doc_id, `piece` (from 0), `start` (the document's tokens before
    it), `length` and `ids` (little-endian unsigned numbers of `id_bytes`).  The file
    is one of the `tokenizers` library, of a tokenizer as `WordTokens` needs it;
    every executor must find it under that path.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_file, id_bytes)
        end = np.array([end_id], f"<u{id_bytes}").tobytes()
        for batch in batches:
            for block in text_blocks(batch.column(1), 4 << 20):
                texts, words = _words(block)
                coded = texts.dictionary_encode()
                ids = tokens.of(coded.dictionary.to_pylist())
                numbers = coded.indices.to_numpy().tolist()
                row, starts, pieces = [], [], []
                for text, (a, b) in enumerate(zip(words[:-1], words[1:], strict=True)):
                    whole = b"".join(map(ids.__getitem__, numbers[a:b])) + end
                    for at in range(0, len(whole), id_bytes * length):
                        row.append(text)
                        starts.append(at // id_bytes)
                        pieces.append(whole[at : at + id_bytes * length])
                begin = np.array(starts, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.n_texts).take(pa.array(row, pa.int64())),
                        pa.array((begin // length).astype(np.int32)),
                        pa.array(begin),
                        pa.array(np.array([len(p) // id_bytes for p in pieces], np.int64)),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        tokenize, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary"
    )


class _OpenSequences:
    """Open sequences of one group of pieces, by the room they have left."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._count = np.zeros(capacity + 1, np.int64)
        self._with_gap: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes the piece, and its place there."""
        gaps = np.flatnonzero(self._count[length:]) + length
        if len(gaps):
            after = gaps - length
            growth = np.where(after > 0, self._count[after], -1) - self._count[gaps]
            gap = int(gaps[growth.argmin()])
            sequence = self._with_gap[gap].pop()
            self._count[gap] -= 1
        else:
            gap, sequence = self._capacity, self._opened
            self._opened += 1
        if gap > length:
            self._with_gap[gap - length].append(sequence)
            self._count[gap - length] += 1
        return sequence, self._capacity - gap


def pack_sequences(pieces: DataFrame, n_groups: int, capacity: int = LENGTH) -> DataFrame:
    """`pieces` with the `sequence_id` and `offset` of every row.

    Needs `doc_id`, `piece` and a `length` from 1 to `capacity`; other columns
    pass through.  Each of `n_groups` groups, dealt by hash, is packed alone
    and leaves about one sequence partly empty.
    """
    names = [*pieces.columns, "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, open_sequences = None, _OpenSequences(capacity)
        for batch in batches:
            sequence, offset = [], []
            for own, length in zip(
                batch.column("packing_group").to_pylist(), batch.column("length").to_pylist(), strict=True
            ):
                if own != group:
                    group, open_sequences = own, _OpenSequences(capacity)
                number, place = open_sequences.place(length)
                sequence.append((own << 40) + number)
                offset.append(place)
            columns = [batch.column(name) for name in names[:-2]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], names
            )
            del batch, columns  # a batch may hold many tokens; let it go before the next one is read

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_groups)).cast("int"))
        .repartitionById(n_groups, "packing_group")
        .sortWithinPartitions("packing_group", F.desc("length"), "doc_id", "piece")
        .mapInArrow(pack, f"{fields}, sequence_id bigint, offset bigint")
    )


def packing_groups(documents: DataFrame, pieces_per_task: int = PIECES_PER_TASK) -> int:
    """Groups that keep each packing task near `pieces_per_task` documents."""
    return max(1, -(-documents.count() // pieces_per_task))
