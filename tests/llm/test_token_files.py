"""Token files against encoding the texts at once."""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickmart.llm import token_files
from clickmart.llm.tokens import TextTokens, tokenizer_file

PARTS = ["a", "é", "  ", " ", "\n", "\n\n", "\t", "\x1c", "<|endoftext|>", "'s", "'", "don't", "1", "½",
         ".", ",", "!", "　", "\x85", "漢字", "Ab", "\r\n", "<|", "|>", "é", "😀", "_", "ʰ"]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_units_give_the_ids_of_the_whole_text(whole):
    rng, encode = np.random.default_rng(4), TextTokens(tokenizer_file())
    for _ in range(5000):
        text = "".join(rng.choice(PARTS, rng.integers(1, 12)))
        assert array("I", encode(text)).tolist() == whole(text), repr(text)


@pytest.mark.parametrize("bits", [1, 8])
def test_blocks_are_read_from_any_place(bits):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1000, np.uint32)
    writer = token_files.TokenFileWriter(3, block=64, bits=bits)
    pieces = [p for at in range(0, 1000, 250) for p in writer.add(str(at), ids[at:at + 250].tobytes())]
    file = token_files.TokenFile(b"".join(p + b"\n" for p in [*pieces, *writer.finish()]))
    assert (file.number, file.documents, file.starts) == (3, ["0", "250", "500", "750"],
                                                          [0, 250, 500, 750, 1000])
    for start, stop in [(0, 1000), (63, 65), (64, 128), (999, 1000), (130, 130), (990, 2000)]:
        assert (file.ids(start, stop) == ids[start:stop]).all()


def test_documents_come_back_in_order(spark, tmp_path, whole):
    rng = np.random.default_rng(5)
    texts = ["", None, "<|endoftext|>", "# hash is the end id", "word " * 70_000,
             *("".join(rng.choice(PARTS, 20)) for _ in range(60))]
    rows = [(i * 7 % 101 - 20, t, i, i) for i, t in enumerate(texts)] + [(None, "no id", 0, 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, start bigint, file int")
    for bits, size in ((8, 500), (1, 1 << 30)):
        path = str(tmp_path / str(bits))
        token_files.write_token_files(df, path, tokenizer_file(), bits=bits, file_bytes=size)
        want, start = [], 0
        for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
            ids = [*whole(text), 2]
            want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        got = token_files.list_documents(spark, path).collect()
        assert sorted(((r.id and int(r.id), *r[1:]) for r in got), key=lambda r: r[1]) == want


def test_repeated_rows_and_no_rows(spark, tmp_path):
    df = spark.createDataFrame([("b", "x y")] * 3 + [("a", "z")], "doc_id string, text string")
    token_files.write_token_files(df, str(tmp_path / "a"), tokenizer_file())
    got = token_files.list_documents(spark, str(tmp_path / "a")).collect()
    assert sorted((r.start, r.id, r.n_tokens) for r in got) == [
        (0, "a", 2), (2, "b", 3), (5, "b", 3), (8, "b", 3)]
    token_files.write_token_files(df.limit(0), str(tmp_path / "b"), tokenizer_file())
    assert token_files.list_documents(spark, str(tmp_path / "b")).count() == 0
