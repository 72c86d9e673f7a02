"""Token ids, token files, packing and edit-aware counts against whole encoding."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.edit_counts import CountedText, recount
from starmart.llm.encoding import TextEncoder, tokenizer_file
from starmart.llm.packing import OpenSequences, pack_documents, pack_lengths
from starmart.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm.conftest import ODD_ROWS

PARTS = st.lists(st.sampled_from([" ", "  ", "\n", " \n", "\t", "a", "word", "'s", "é", "7", ".", "ß ", " ", "<|endoftext|>"]))


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(PARTS.map("".join), max_size=5))
def test_pieces_encode_like_whole_texts(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for plain in (False, True):
        tokenizer.encode_special_tokens = plain
        found = TextEncoder.shared(tokenizer_file(), plain=plain).encode(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_special_tokens_keep_their_ids(whole):
    text = "a <|endoftext|> b"
    found = [np.frombuffer(TextEncoder.shared(tokenizer_file(), plain=p).encode([text])[0], "<u4").tolist() for p in (False, True)]
    assert found[0] == whole(text) == [64, 220, 50256, 275]
    assert len(found[1]) == 9


@settings(max_examples=300, deadline=None)
@given(PARTS.map("".join), st.lists(st.tuples(st.integers(0, 30), st.integers(0, 6), PARTS.map("".join)), max_size=4))
def test_edits_count_like_the_edited_text(text, edits):
    encoder = TextEncoder.shared(tokenizer_file(), plain=True)
    counted = CountedText(encoder, text)
    for start, removed, inserted in edits:
        counted.edit(start, removed, inserted)
        text = text[:start] + inserted + text[start + removed :]
        assert counted.text() == text
        assert counted.tokens == len(encoder._whole([text])[0]) // 4


def test_an_edit_encodes_only_its_surroundings():
    text = " ".join(f"word{i}" for i in range(1000))
    counted = CountedText(TextEncoder.shared(tokenizer_file(), plain=True), text)
    counted.edit(500, 3, "xyz")
    assert counted.encoded_chars < 40


def test_the_tree_grows_with_its_text():
    """After a long insertion into a short text, small edits stay small."""
    counted = CountedText(TextEncoder.shared(tokenizer_file(), plain=True), "start")
    counted.edit(5, 0, "".join(f" word{i}" for i in range(5000)))
    before = counted.encoded_chars
    counted.edit(20_000, 1, "x")
    assert counted.encoded_chars - before < 40


def test_recount_odd_rows(odd, empty):
    from pyspark.sql import functions as F

    def whole(text: str) -> bytes:
        return TextEncoder.shared(tokenizer_file(), plain=True)._whole([text])[0][::4]

    edits = F.array(F.struct(F.lit(2).alias("start"), F.lit(3).alias("removed"), F.lit("new").alias("inserted")))
    rows = recount(odd.withColumn("edits", edits), tokenizer_file()).collect()
    texts = [r[1] or "" for r in ODD_ROWS]
    expected = sorted((len(whole(t)), len(whole(t[:2] + "new" + t[5:]))) for t in texts)
    assert sorted((r["n_tokens"], r["edited_tokens"]) for r in rows) == expected
    assert recount(empty.withColumn("edits", edits), tokenizer_file()).count() == 0


def test_token_files_round_trip(odd, empty, whole, scratch):
    folder = scratch()
    shards = write_token_files(odd, folder, tokenizer_file(), end_id=2, row_tokens=64)
    found = read_token_files(shards, folder).collect()
    order = sorted(ODD_ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for got, (doc_id, text, *_) in zip(sorted(found, key=lambda r: r["start"]), order, strict=True):
        ids = [*whole(text), 2]
        assert tuple(got) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    folder = scratch()
    assert read_token_files(write_token_files(empty, folder, tokenizer_file()), folder).count() == 0


def test_rows_are_read_at_random_without_a_copy(odd, whole, scratch):
    folder = scratch()
    shards = write_token_files(odd.where("doc_id = 5"), folder, tokenizer_file(), row_tokens=32).collect()
    stream = [*whole(next(r[1] for r in ODD_ROWS if r[0] == 5)), 2]
    shard = Shard.open(folder, next(r["shard"] for r in shards if r["tokens"]))
    for i in (len(stream) // 32, 0, 70, 3):
        ids, mask = shard.row(i)
        part = stream[32 * i : 32 * i + 32]
        assert not ids.flags.owndata and len(ids) == 32
        assert ids[: len(part)].tolist() == part
        assert mask.to_pylist() == [k < len(part) for k in range(32)]


def test_best_fit_takes_the_tightest_sequence():
    rooms = OpenSequences(100)
    for sequence, room in enumerate((40, 10, 25, 25)):
        rooms.put(sequence, room)
    assert rooms.take(11)[1] == 25
    assert rooms.take(26) == (0, 40)
    assert rooms.take(50) is None
    assert pack_lengths([60, 50, 45, 40, 5], 100) == ([0, 1, 1, 0, 1], [0, 0, 50, 60, 95])


def test_packing_places_every_id_once(odd, empty, whole):
    pieces = pack_documents(odd, tokenizer_file(), size=64).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 64
    assert pieces["length"].sum() == sum(len(whole(r[1])) + 1 for r in ODD_ROWS)
    five = pieces[pieces["doc_id"] == 5].sort_values("start")
    ids = np.array([*whole(next(r[1] for r in ODD_ROWS if r[0] == 5)), 0], "<u4")
    assert five["ids_crc32"].tolist() == [zlib.crc32(ids[i : i + 64].tobytes()) for i in range(0, len(ids), 64)]
    assert pack_documents(empty, tokenizer_file()).count() == 0
