"""Packing tokenised documents into sequences of fixed length.

Each document is cut into full sequences and a rest.  Rests are packed by
first-fit decreasing, apart in randomised groups; a tournament tree over the
sequences' free space finds the first one with room in logarithmic time.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlet.llm.rows import map_columns, read_table, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Pieces in a group, on average.
GROUP_PIECES = 8192
# The byte-level split of words, numbers, signs and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + at): b for at, b in enumerate(other)}


@cache
def encoding_of(definition: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from the text of its JSON file.

    Ids follow the order of merges, which lets tiktoken give the same ids
    several times faster.
    """
    made = json.loads(definition)
    special = {token["content"]: token["id"] for token in made["added_tokens"]}
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): rank
             for token, rank in made["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


@cache
def plain_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def token_ids(text: str, definition: str) -> np.ndarray:
    """The text's token ids.

    tiktoken gives up on runs of about a million white-space characters.  Texts
    that hold one go through the slower tokenizers library, which has no such limit.
    """
    try:
        return encoding_of(definition).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(plain_tokenizer(definition).encode(text, add_special_tokens=False).ids)


def first_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the offset in it of each item."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [capacity] * (2 * leaves)  # a node holds the most free space below it
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def cut_documents(documents: DataFrame, tokenizer_file: str,
                  capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of each document: full sequences, then the rest."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(ids: list, texts: list) -> dict:
        made = {name: [] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
        for doc_id, text in zip(ids, texts, strict=True):
            tokens = np.append(token_ids(text or "", definition.value),
                               END_OF_DOCUMENT).astype("<u4")
            for start in range(0, len(tokens), capacity):
                piece = tokens[start:start + capacity]
                made["doc_id"].append(doc_id)
                made["start"].append(start)
                made["length"].append(len(piece))
                made["ids_crc32"].append(zlib.crc32(piece.tobytes()))
                made["doc_tokens"].append(len(tokens))
        return made

    return map_columns(documents, ["doc_id", "text"], cut,
                       "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(documents: DataFrame, tokenizer_file: str,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece, with its sequence and its offset there.

    Token ids stay where they are: only the pieces' sizes are stored and
    shuffled.  Groups are dealt out by row number, so repeated rows and null
    ids spread evenly.  A null or empty text is one piece holding the
    end-of-document id; an empty table gives no rows.
    """
    pieces = stored(cut_documents(documents, tokenizer_file, capacity), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    grouped = pieces.withColumn(
        "part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        # Pieces arrive in any order; equal ones are alike in every column.
        part = part.sort_values(["doc_id", "start", "ids_crc32", "doc_tokens"])
        bins, offsets = first_fit_decreasing(part["length"].tolist(), capacity)
        first = int(part["part"].iloc[0]) << 32
        return part.drop(columns="part").assign(
            sequence_id=np.array(bins, np.int64) + first, offset=np.array(offsets, np.int64))

    return grouped.groupBy("part").applyInPandas(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long")


def packed_sequences_from(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
