"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters.  An agenda of neighbouring symbols, ordered
by the score of what they make together, decides which pair merges next.  No
piece reaches over certain places, such as from a letter to the space after it,
so a text falls into chunks that merge independently, and each chunk is worked
out once.  New chunks are checked against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from martlet.llm.rows import read_table

#: How the library writes a space.
SPACE = "▁"
#: Chunks that a task remembers, and texts that it encodes at a time.
REMEMBERED = 500_000
TEXTS_AT_A_TIME = 256


class PieceEncoder:
    """Encodes texts as the pieces of a merge-type model with byte fallback."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.ids, self.costs, self.bytes = {}, {}, {}
        for number in range(library.get_piece_size()):
            piece = library.id_to_piece(number)
            if library.is_byte(number):
                self.bytes[int(piece[3:-1], 16)] = number
            elif library.is_unused(number):
                raise ValueError("models with unused pieces are not supported")
            elif not (library.is_control(number) or library.is_unknown(number)):
                self.ids[piece], self.costs[piece] = number, -library.get_score(number)
        if len(self.bytes) < 256:
            raise ValueError("the model has no pieces for single bytes")
        joined = set(chain.from_iterable(piece for piece in self.ids if len(piece) > 1))
        self.alone = [c for c in map(chr, range(128)) if c not in joined]
        self.chunk = self.chunk_pattern()
        self.known: dict[str, list[int]] = {}

    def chunk_pattern(self) -> re.Pattern:
        """Chunks: stretches of text that no piece reaches out of.

        Spaces begin a chunk if no piece has anything else before them, and signs
        if no piece has a letter before them.  Of the characters that pieces do
        have before such signs, all must begin chunks as well.
        """
        pairs = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        if not self.alone or any(b == SPACE != a for a, b in pairs):
            return re.compile(".+", re.DOTALL)
        first, not_first = set(string.punctuation), {SPACE}
        while joined := [(a, b) for a, b in pairs if b in first and a not in first and a != SPACE]:
            for before, sign in joined:
                if before.isalpha() or before in not_first:
                    first.discard(sign)
                    not_first.add(sign)
                else:
                    first.add(before)
        signs, alone = ("".join(map(re.escape, sorted(some))) for some in (first, self.alone))
        rest = f"[^{SPACE}{signs}{alone}]"
        begin = f"{SPACE}+[{signs}]*|[{signs}]+" if signs else f"{SPACE}+"
        return re.compile(f"(?:{begin}){rest}*|{rest}+|[{alone}]")

    def merged(self, chunk: str) -> list[str]:
        """The chunk's symbols once no two neighbours make a piece.

        The agenda holds (cost, place, piece) of pairs, best first, then leftmost.
        Entries whose symbols have changed since are passed over.
        """
        size, cost_of = len(chunk), self.costs.get
        symbols = list(chunk)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [(cost, at, chunk[at:at + 2]) for at in range(size - 1)
                  if (cost := cost_of(chunk[at:at + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right == size or symbols[left] + symbols[right] != pair:
                continue
            following, previous = after[right], before[left]
            symbols[left], symbols[right] = pair, ""
            after[left], after[right] = following, size
            if following < size:
                before[following] = left
                longer = pair + symbols[following]
                if (cost := cost_of(longer)) is not None:
                    heappush(agenda, (cost, left, longer))
            if previous >= 0:
                longer = symbols[previous] + pair
                if (cost := cost_of(longer)) is not None:
                    heappush(agenda, (cost, previous, longer))
        return list(filter(None, symbols))

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a chunk; symbols that are no piece give their bytes."""
        found: list[int] = []
        for symbol in self.merged(chunk):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found += [self.bytes[byte] for byte in symbol.encode()]
        return found

    def checked(self, chunks: list[str]) -> list[list[int]]:
        """What the library makes of chunks.

        It puts a space before each text, which stands for the one that a chunk
        begins with.  Other chunks follow a character that merges with nothing.
        """
        apart = self.alone[0] if self.alone else ""
        skipped = len(self.library.encode(apart))
        made = self.library.encode(
            [chunk[1:].replace(SPACE, " ") if chunk[0] == SPACE else apart + chunk
             for chunk in chunks], num_threads=1)
        return [ids if chunk[0] == SPACE else ids[skipped:]
                for chunk, ids in zip(chunks, made, strict=True)]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that are new, and check them with one call of the library."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [chunk for chunk in chunks if chunk not in self.known]
        for chunk, check in zip(new, self.checked(new), strict=True):
            self.known[chunk] = ids = self.encode_chunk(chunk)
            if ids != check and chunk != SPACE:  # the library gives nothing for an empty text
                raise ValueError(f"the library encodes {chunk!r} as {check}, not as {ids}")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text between the begin and end ids."""
        begin, end = [self.library.bos_id()], [self.library.eos_id()]
        chunks = [self.chunk.findall(text) for text in self.library.normalize(texts)]
        self.learn(set(chain.from_iterable(chunks)))
        known = self.known
        return [np.array([*begin, *chain.from_iterable([known[c] for c in found]), *end], np.int32)
                for found in chunks]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.library.decode([one.tolist() for one in ids], num_threads=1)


@cache
def encoder_of(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(model)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Each text as ids of a SentencePiece model, and the text that these give back.

    One row per row of ``documents``: doc_id, ``ids`` with the begin and end ids,
    and ``decoded``.  Null texts count as empty: they give the two outer ids.  An
    empty table gives an empty result.  The model must be of the merge type.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_A_TIME):
                some = batch.slice(at, TEXTS_AT_A_TIME)
                ids = encoder.encode([text or "" for text in some.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(encoder.decode(ids), pa.string())], ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string")


def digest_ids(encoded: DataFrame) -> DataFrame:
    """Token counts and digests of ids (as little-endian 32-bit numbers) and texts."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [one.values.to_numpy().astype("<u4") for one in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, ids), pa.int64()),
                 pa.array([hashlib.sha256(one.tobytes()).hexdigest() for one in ids], pa.string()),
                 batch.column(2)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (encoded.selectExpr("doc_id", "ids", "sha2(decoded, 256) AS decoded_sha256")
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, "
                                "decoded_sha256 string"))


def encoded_pieces_from(spark: SparkSession, folder: str) -> DataFrame:
    """All documents through the 32,000-piece model in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return digest_ids(encode_documents(read_table(spark, folder, "documents"), model))
