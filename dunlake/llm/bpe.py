"""BPE encoding that encodes each passage shared between documents only once, and decoding.

A rolling hash cuts texts into chunks at places that their content decides, so copies of a passage are cut alike
wherever they stand. A chunk that several documents hold is encoded by one of them and sent to the others. Cuts
fall inside words, so the text around each join is then encoded again until it agrees with both sides.

Ids are packed as little-endian unsigned 32-bit integers, the form in which trainers map them into memory.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dunlake.llm.arrays import to_list_array, lengths_to_offsets
from dunlake.llm.batches import (
    with_computed_columns,
    column,
    compress_texts,
    slice_batches,
    decompress_and_slice,
    to_utf8_text,
    transform,
)
from dunlake.llm.tokenizer import (
    PIECE_PATTERN,
    PieceCache,
    PreTokenizer,
    find_next_piece_boundary,
    load_tokenizer,
    read_tokenizer_definition,
)
from dunlake.operators.joins import lookup_join
from dunlake.storage import materialize

ID_BYTES = 4

_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gears").digest(4 * 256), "<u4")
_MIN_CHUNK_CHARS = 64
_INITIAL_WINDOW_RADIUS = 8

Encoder = Callable[[str], bytes]


def split_into_chunks(text: str, chunk_chars: int) -> list[str]:
    """Cut wherever the gear hash of the last 32 characters is small, about once in ``chunk_chars``.

    No cut is made deep inside a long word, since mending it would mean encoding all of that word again.
    """
    hashes = _GEAR_TABLE.take(np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4])
    for age in (1, 2, 4, 8, 16):
        hashes[age:] += hashes[:-age] << age
    cuts = [0]
    for place in np.flatnonzero(hashes < 2**32 // chunk_chars).tolist():
        earliest = place - _MIN_CHUNK_CHARS
        if (
            earliest >= cuts[-1]
            and find_next_piece_boundary(text, earliest, place) < place
        ):
            cuts.append(place)
    return [
        text[start:stop] for start, stop in pairwise([*cuts, len(text)]) if start < stop
    ]


def _hash_chunk(chunk: str) -> bytes:
    return hashlib.sha256(chunk.encode()).digest()[:16]


def _append_with_boundary_repair(
    ids: bytearray, following: bytes, text: str, join: int, end: int, encode: Encoder
) -> None:
    """Turn the ids of ``text[:join]`` into those of ``text[:end]``, given those of the chunk ``following``.

    The window around the join doubles until its own encoding starts and ends with the tokens already there.
    """
    reach = _INITIAL_WINDOW_RADIUS
    while True:
        start = (
            find_next_piece_boundary(text, join - reach, join) if reach < join else 0
        )
        stop = find_next_piece_boundary(text, join + reach, end)
        before = encode(text[start:join])
        after = encode(text[join:stop])
        window = encode(text[start:stop])
        left_agrees = start == 0 or (
            before and ids.endswith(before) and window.startswith(before[:ID_BYTES])
        )
        right_agrees = stop == end or (
            after and following.startswith(after) and window.endswith(after[-ID_BYTES:])
        )
        if left_agrees and right_agrees:
            ids[len(ids) - len(before) :] = window + following[len(after) :]
            return
        reach *= 2


def encode_in_chunks(
    text: str, chunk_chars: int, encode: Encoder, shared: Mapping[bytes, bytes]
) -> bytes:
    """The packed ids of a text. Chunks whose digest is in ``shared`` are taken from there."""
    ids, join = bytearray(), 0
    for chunk in split_into_chunks(text, chunk_chars):
        chunk_ids = (shared and shared.get(_hash_chunk(chunk))) or encode(chunk)
        if join:
            _append_with_boundary_repair(
                ids, chunk_ids, text, join, join + len(chunk), encode
            )
        else:
            ids += chunk_ids
        join += len(chunk)
    return bytes(ids)


def _make_encoder(tokenizer: Tokenizer) -> Encoder:
    plain_word = PreTokenizer(tokenizer).plain_word
    merge = tokenizer.model.tokenize
    pack = struct.Struct("<I").pack

    def encode_piece(piece: str) -> bytes:
        if word := plain_word(piece):
            return b"".join([pack(token.id) for token in merge(word)])
        return b"".join(
            map(pack, tokenizer.encode(piece, add_special_tokens=False).ids)
        )

    ids_of = PieceCache(encode_piece).__getitem__
    return lambda text: b"".join(map(ids_of, PIECE_PATTERN.findall(text)))


def _make_decoder(tokenizer: Tokenizer) -> Callable[[list[bytes]], Sequence]:
    if tokenizer.decoder is not None:
        return lambda rows: [
            tokenizer.decode(np.frombuffer(ids, "<u4"), skip_special_tokens=False)
            for ids in rows
        ]
    spellings = pa.array(
        map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
    )

    def join_spellings(rows: list[bytes]) -> pa.Array:
        tokens = spellings.take(np.frombuffer(b"".join(rows), "<u4"))
        return pc.binary_join(
            to_list_array(
                lengths_to_offsets([len(ids) // ID_BYTES for ids in rows]), tokens
            ),
            " ",
        )

    return join_spellings


def _explode_chunk_digests(texts: DataFrame, chunk_chars: int) -> DataFrame:
    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            chunks = (
                split_into_chunks(text, chunk_chars)
                for text in batch["text"].to_pylist()
            )
            yield batch["row_key"], [
                sorted(set(map(_hash_chunk, parts))) for parts in chunks
            ]

    listed = transform(
        texts.select("row_key", "text"),
        list_chunks,
        "row_key bigint, digests array<binary>",
    )
    return listed.select("row_key", F.explode("digests").alias("digest"))


def _encode_shared_chunks(
    uses: DataFrame, parcels: DataFrame, definition: str, chunk_chars: int
) -> DataFrame:
    """The ``ids`` for each ``digest`` that several rows use, encoded from the text of one of them."""
    users = uses.groupBy("digest").agg(
        F.min("row_key").alias("row_key"), F.count("*").alias("n_uses")
    )
    duties = (
        users.filter("n_uses > 1")
        .groupBy("row_key")
        .agg(F.collect_list("digest").alias("digests"))
    )

    def encode_duties(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        encode = _make_encoder(load_tokenizer(definition))
        for batch in decompress_and_slice(batches):
            wanted = set(batch["digests"].flatten().to_pylist())
            chunks = (
                chunk
                for text in batch["text"].to_pylist()
                for chunk in split_into_chunks(text, chunk_chars)
            )
            found = {
                digest: chunk
                for chunk in chunks
                if (digest := _hash_chunk(chunk)) in wanted
            }
            yield list(found), list(map(encode, found.values()))

    encoded = transform(
        parcels.join(duties, "row_key"), encode_duties, "digest binary, ids binary"
    )
    return encoded.dropDuplicates(["digest"])


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    decode: bool = False,
    chunk_chars: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each row's id, ``n_tokens`` and packed ``token_ids``, exactly as the tokenizer encodes its whole text.

    With ``decode``, the same task also turns the ids back into the text ``decoded``. No token is added at either
    end. Null and empty texts have no tokens. Every row gets its own result, even with a null or repeated id; other
    columns are ignored, and no rows give none.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    texts = docs.select(
        column(id_column).alias("id"), to_utf8_text(text_column).alias("text")
    )
    # Chunks are looked up by digest, so rows whose keys collide only receive some chunks that they do not need.
    texts = texts.withColumn("row_key", F.xxhash64("id", "text"))
    uses = materialize(_explode_chunk_digests(texts, chunk_chars))
    # Both joins read all columns of the parcels, which lets them share one shuffle.
    parcels = compress_texts(texts)
    encoded = lookup_join(
        uses,
        _encode_shared_chunks(uses, parcels, definition, chunk_chars),
        "digest",
        "inner",
    )
    deliveries = encoded.groupBy("row_key").agg(
        F.collect_list(F.struct("digest", "ids")).alias("shared")
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        tokenizer = load_tokenizer(definition)
        encode = _make_encoder(tokenizer)
        decode_rows = _make_decoder(tokenizer)
        for batch in decompress_and_slice(batches):
            shared = dict(
                zip(
                    *[
                        field.to_pylist()
                        for field in batch["shared"].flatten().flatten()
                    ]
                )
            )
            rows = [
                encode_in_chunks(text, chunk_chars, encode, shared)
                for text in batch["text"].to_pylist()
            ]
            yield [len(ids) // ID_BYTES for ids in rows], rows, *(
                [decode_rows(rows)] if decode else []
            )

    ddl = "n_tokens bigint, token_ids binary" + (", decoded string" if decode else "")
    supplied = parcels.join(deliveries, "row_key", "left")
    result = with_computed_columns(
        supplied, assemble, ddl, text=F.col("text"), shared=F.col("shared")
    )
    return result.drop("row_key", "text", "shared").withColumnRenamed("id", id_column)


def decode_ids(
    rows: DataFrame, tokenizer_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text of each row's packed ids with special tokens kept, in place of any column so named.

    Null gives the empty text. Ids outside the vocabulary are skipped, as the tokenizer itself skips them.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        tokenizer = load_tokenizer(definition)
        decode_rows = _make_decoder(tokenizer)
        n_ids = tokenizer.get_vocab_size()
        for batch in slice_batches(batches):
            sequences = (np.frombuffer(ids, "<u4") for ids in batch["text"].to_pylist())
            yield [decode_rows([ids[ids < n_ids].tobytes() for ids in sequences])]

    return with_computed_columns(
        rows, decode, "decoded string", text=F.coalesce(column(ids_column), F.lit(b""))
    )
