"""Packing tokenized documents into training sequences of a fixed length.

Documents keep their order.  Where a sequence ends is chosen by dynamic
programming: a cut between documents is free, one between sentences costs a
little, one inside a sentence more, and every token of padding costs one.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENTENCE_CUT = 4
INNER_CUT = 16
SEQUENCE_COST = 8
INNER_STEP = 64
"""Tokens between the places where a sentence without an end may be cut."""

RUN_TOKENS = 1 << 20
"""Tokens that are packed together, which bounds a task's memory; one longer document is a run of its own."""

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"""

SPACES = re.compile("[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")
LONG_RUN = 100_000
"""Length from which white space before a word is encoded by itself, as the pattern cannot step back through much more."""


class TokenEncoder:
    """Token ids of texts under a byte-level BPE vocabulary, as little-endian unsigned 32-bit numbers.

    ``definition`` is the JSON text of a vocabulary file of the ``tokenizers`` library, with
    token ids in the order of merges and the byte-level split into words.  As in that library, the
    name of a special token inside a text becomes that token.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
                 if token not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = tuple(special)
        ends = [i for token, i in ranks.items() if token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")]
        self.ends_sentence = np.zeros(max(*ranks.values(), *special.values()) + 1, bool)
        self.ends_sentence[ends] = True

    def encode(self, text: str) -> bytes:
        # A token ends before the last space of a run in any case, unless the text or a special token ends the run.
        long_runs = [run for run in SPACES.finditer(text) if run.end() - run.start() >= LONG_RUN] if len(text) >= LONG_RUN else []
        cuts = [run.end() - 1 for run in long_runs if run.end() < len(text) and not text.startswith(self._special, run.end())]
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        return b"".join(array("I", self._encoding.encode(part, allowed_special="all")).tobytes() for part in parts)


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, window: int) -> np.ndarray:
    """Ends of the sequences with the lowest sum of padding and penalties.

    ``positions`` are the places where a sequence may end, ascending, from 0 to
    the end of the run and at most ``window`` apart; ``penalties`` are the costs of
    ending there.  A sequence shorter than ``window`` is padded to it unless its
    length is a power of two, and each costs ``SEQUENCE_COST`` besides.
    """
    n = len(positions)
    place = np.full(positions[-1] + 1, -1, np.int64)
    place[positions] = np.arange(n)
    exact: dict[int, list[int]] = {}
    for k in range(window.bit_length()):  # sequences whose length is a power of two
        back = positions - (1 << k)
        ends = np.flatnonzero((back >= 0) & (place[np.maximum(back, 0)] >= 0))
        for end, begin in zip(ends.tolist(), place[back[ends]].tolist()):
            exact.setdefault(end, []).append(begin)
    at, costs = positions.tolist(), penalties.tolist()
    best, came = [0.0] * n, [0] * n
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # begins by rising cost plus position
    for i in range(1, n):
        here = at[i]
        while here - at[queue[0][1]] > window:
            queue.popleft()
        least, begin = queue[0]
        least += window - here
        for j in exact.get(i, ()):
            if best[j] < least:
                least, begin = best[j], j
        best[i], came[i] = least + costs[i] + SEQUENCE_COST, begin
        key = best[i] + here
        while queue and queue[-1][0] > key:
            queue.pop()
        queue.append((key, i))
    ends, i = [], n - 1
    while i:
        ends.append(at[i])
        i = came[i]
    return np.array(ends[::-1], np.int64)


def _cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence may end, and what each place costs."""
    cost = np.zeros(len(ids) + 1, np.int64)
    cost[1:][ends_sentence[ids]] = SENTENCE_CUT
    cost[doc_ends] = -1
    cost[0] = -1
    natural = np.flatnonzero(cost)
    gaps = np.diff(natural)
    wide = np.flatnonzero(gaps > INNER_STEP)
    inner = [np.arange(natural[k] + INNER_STEP, natural[k + 1], INNER_STEP) for k in wide]
    if inner:
        cost[np.concatenate(inner)] = INNER_CUT
    places = np.flatnonzero(cost)
    return places, np.maximum(cost[places], 0)


def pack(docs: DataFrame, definition: str, window: int = 1024, separator: int = 0) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document is its token ids followed by ``separator``; a null or empty text is the separator
    alone.  ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers and ``start``
    counts those of its document before it.  Each token lies in exactly one piece, and the pieces of a
    sequence follow each other from ``offset`` 0.  ``window`` is a power of two and at least ``2 * INNER_STEP``.
    Repeated rows are packed as often as they occur.  Only ``doc_id`` and ``text`` are read, so further
    columns of any name do no harm.
    """
    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(definition)
        end_mark = array("I", [separator]).tobytes()
        first = TaskContext.get().partitionId() << 33
        doc_ids, encoded, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                doc_ids.append(doc_id)
                encoded.append(encoder.encode(text.as_py() or "") + end_mark)
                held += len(encoded[-1]) // 4
                if held >= RUN_TOKENS:
                    out, used = _pack_run(doc_ids, encoded, encoder.ends_sentence, window, first)
                    yield out
                    first, doc_ids, encoded, held = first + used, [], [], 0
        if encoded:
            yield _pack_run(doc_ids, encoded, encoder.ends_sentence, window, first)[0]

    return docs.select("doc_id", "text").mapInArrow(
        fill, f"doc_id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def _pack_run(doc_ids: list, encoded: list[bytes], ends_sentence: np.ndarray, window: int,
              first: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one run of documents, and the number of its sequences."""
    raw = b"".join(encoded)
    sizes = np.array([len(x) // 4 for x in encoded], np.int64)
    doc_ends = np.cumsum(sizes)
    places, costs = _cut_places(np.frombuffer(raw, "<u4"), doc_ends, ends_sentence)
    ends = choose_cuts(places, costs, window)
    stops = np.union1d(doc_ends, ends)
    starts = np.concatenate([[0], stops[:-1]])
    doc = np.searchsorted(doc_ends, starts, "right")
    sequence = np.searchsorted(ends, starts, "right")
    begins = np.concatenate([[0], ends])
    return pa.record_batch([
        pa.array([doc_ids[k].as_py() for k in doc.tolist()], doc_ids[0].type),
        pa.array(starts - (doc_ends - sizes)[doc]),
        pa.array([raw[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
        pa.array(sizes[doc]), pa.array(first + sequence), pa.array(starts - begins[sequence])],
        ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]), len(ends)


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids.

    ``vocabulary`` is the path of a vocabulary file on the driver, by default
    ``byte_bpe_50k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    return piece_checksums(pack(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary(vocabulary)))


def read_vocabulary(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with their length and the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
