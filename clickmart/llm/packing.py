"""Packing documents into fixed-length token sequences by vector best-fit.

Documents are tokenised and cut into pieces; the pieces are dealt into groups
of bounded size, and each group is packed by itself. A sequence has three
capacities: tokens, documents and attention cost (the sum of squared piece
lengths). Pieces go longest first into the open sequence that scores best
among those where every capacity still allows them.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.tokens import text_tokens
from clickmart.sources.scratch import Scratch

SEQUENCE_TOKENS = 2048
GROUP_SEQUENCES = 1024
WEIGHTS = (1.0, 1.0, 1.0)  # of tokens, documents and attention cost
END_OF_DOCUMENT = 0


def token_pieces(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(id, piece, start, length, ids_crc32) for every piece of every document.

    A document is its text's token ids and a closing 0. One longer than
    ``tokens`` is cut into pieces of that length, where the first takes what is
    left over. ``ids_crc32`` is the checksum of the piece's ids as little-endian
    32-bit numbers. ``tokenizer`` is the path of a tokenizer file that every
    executor can read; tokens that it declares are recognised in texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_tokens(tokenizer), array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for at, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n, start = len(ids) // 4, 0
                for piece in range(-(-n // tokens)):
                    stop = (n - 1) % tokens + 1 + piece * tokens
                    rows.append((at, piece, start, stop - start,
                                 zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            at, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])], ["id", "piece", "start", "length", "ids_crc32"])
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float],
             weights: tuple[float, float, float], score: str = "norm"
             ) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length; ``capacity`` is (tokens, documents, attention).

    Longest first, each goes to the open bin where it fits in every dimension
    and which has the smallest weighted norm of what is left (``norm``) or the
    largest weighted dot product of the piece and the room (``dot``).
    """
    lengths = np.asarray(lengths, np.int64)
    cap, weight = np.array(capacity, float), np.array(weights, float)
    sizes = np.stack([lengths, np.ones_like(lengths), lengths ** 2]) / cap[:, None]
    if len(lengths) and sizes.max() > 1 + 1e-12:
        raise ValueError("a piece is larger than a sequence allows")
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, used = np.ones((3, max(1, len(lengths)))), np.zeros(max(1, len(lengths)), np.int64)
    bins, closed = 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        size = sizes[:, i:i + 1]
        left = room[:, closed:bins] - size
        fits = (left >= -1e-12).all(axis=0)
        if fits.any():
            value = (weight @ left ** 2 if score == "norm"
                     else -((weight * size[:, 0]) @ room[:, closed:bins]))
            b = closed + int(np.argmin(np.where(fits, value, np.inf)))
        else:
            b, bins = bins, bins + 1
        place[i], offset[i] = b, used[b]
        used[b] += lengths[i]
        room[:, b] -= size[:, 0]
        while closed < bins and room[0, closed] < 1e-12:  # full ones at the front
            closed += 1
    return place, offset


def pack_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int | None = None,
                attention: int | None = None, weights: tuple[float, float, float] = WEIGHTS,
                score: str = "norm", group: int = GROUP_SEQUENCES) -> DataFrame:
    """``pieces`` with (sequence_id, offset): where each stored piece goes.

    ``pieces`` is a stored table with a column ``length``, at most ``tokens``
    each. ``documents`` and ``attention`` bound a sequence's number of pieces and
    sum of squared lengths; by default a sequence takes as many pieces as it has
    tokens, and what one piece of full length costs. Groups hold what fills about
    ``group`` sequences, which leaves few sequences part empty.
    """
    capacity = (tokens, documents or tokens, attention or tokens ** 2)
    total = pieces.agg(F.sum("length").alias("n")).first()["n"] or 0
    groups = max(1, round(total / (group * tokens)))
    dealt = pieces.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        place, offset = best_fit(frame["length"].to_numpy(), capacity, weights, score)
        return (frame.assign(sequence_id=(frame["_group"].to_numpy() << 24) + place, offset=offset)
                .drop(columns="_group"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(
        pack, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   tokens: int = SEQUENCE_TOKENS, **options) -> DataFrame:
    """Pack all documents into few sequences of at most ``tokens`` tokens.

    Returns a row per piece: (id, piece, start, length, ids_crc32, sequence_id,
    offset). NULL and empty texts are one closing token; repeated rows and NULL
    ids are packed like any other; an empty table gives an empty result; other
    columns are ignored. ``options`` go to :func:`pack_pieces`.
    """
    pieces = Scratch(df.sparkSession, "packing").store(
        token_pieces(df, tokenizer, id_col, text_col, tokens))
    return pack_pieces(pieces, tokens, **options).withColumnRenamed("id", id_col)
