"""Tokenization, packing, stored codes and merge dropout against plain versions."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import mergedropout, packing, spanids, tokencodes
from ledgerlens.workspace import new_run_dir

_PARTS = ["a", "B", " ", "  ", "\n", "\t", "é", "É", " ", "　", ".", "'", "'s", "'LL", "9", "<|endoftext|>", "<|EndOfText|>"]
_PARTS += ["<|startoftext|>", "<|", "́", "ſ", "İ", "Σ", "中", "-", "The", "\r\n", "\x00", "🙂", "\x85", "\x1c", "²", "▁", "ing", "x" * 60]


def _random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choice(_PARTS) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def _tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(spanids.tokenizer_file(name))


def _crc(ids) -> int:
    return zlib.crc32(np.asarray(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize(
    "table, name, fold_case",
    [(spanids.byte_bpe, "byte_bpe_50k", False), (spanids.word_bpe, "word_bpe_49k", True)],
)
def test_span_ids_equal_whole_text_ids(table, name, fold_case, odd_texts):
    texts = _random_texts(5000) + odd_texts
    path = spanids.tokenizer_file(name + (".json" if fold_case else ".tiktoken"))
    want = _tokenizer(name + ".json").encode_batch([t or "" for t in texts], add_special_tokens=False)
    for _ in range(2):
        got = [ids.tolist() for _, ids in spanids.encode_texts(table(path), pa.array(texts), fold_case)]
        assert got == [w.ids for w in want]


def test_special_tokens_in_a_text_have_their_own_ids():
    texts = pa.array(["see <|endoftext|> here", "<|endoftext|>", "<|ENDOFTEXT|>"])
    for table, name, fold_case, end in (
        (spanids.byte_bpe, "byte_bpe_50k.tiktoken", False, 50256),
        (spanids.word_bpe, "word_bpe_49k.json", True, 49407),
    ):
        found = spanids.encode_texts(table(spanids.tokenizer_file(name)), texts, fold_case)
        inside, alone, other = (ids.tolist() for _, ids in found)
        assert inside.count(end) == 1 and alone == [end] and end not in other


def test_span_table_survives_being_emptied():
    table = spanids.SpanTable(lambda spans: spanids._ragged([[len(s)] for s in spans]), bits=6)
    texts = _random_texts(400)
    got = [ids.tolist() for _, ids in spanids.encode_texts(table, pa.array(texts), False)]
    assert [sum(g) for g in got] == [len(t.encode()) for t in texts]


def test_packing_is_complete_gapless_and_tight(odd_docs, odd_texts):
    pieces = packing.pack_documents(odd_docs).collect()
    tokenizer = _tokenizer("byte_bpe_50k.json")
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    total = 0
    for i, text in enumerate(odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        total += len(ids)
        parts = sorted(by_doc[i], key=lambda p: p["piece"])
        assert [p["piece"] for p in parts] == list(range(len(parts)))
        assert b"".join(p["ids"] for p in parts) == np.array(ids, dtype="<u4").tobytes()
        assert all(p["length"] == 2048 for p in parts[1:])
        assert [p["start"] for p in parts] == np.cumsum([0] + [p["length"] for p in parts[:-1]]).tolist()
    for held in by_sequence.values():
        held.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in held] == np.cumsum([0] + [p["length"] for p in held[:-1]]).tolist()
        assert sum(p["length"] for p in held) <= 2048
    assert len(by_sequence) <= -(-total // 2048) + 3


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(score):
    lengths = np.random.default_rng(1).integers(1, 100, 3000)
    capacity = packing.Capacity(tokens=100, documents=3, attention=9801, score=score)
    where = packing.best_fit(lengths, capacity)
    assert np.bincount(where, lengths).max() <= 100
    assert np.bincount(where).max() <= 3
    assert np.bincount(where, lengths**2.0).max() <= 9801
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), capacity)


def test_best_fit_is_near_the_lower_bound():
    lengths = np.random.default_rng(1).integers(1, 2048, 5000)
    where = packing.best_fit(lengths, packing.Capacity())
    assert where.max() + 1 <= 1.02 * max(lengths.sum() / 2048, (lengths > 1024).sum())


def test_documents_of_all_partitions_are_packed_together(spark):
    rows = [(i, " a" * (1099 if i < 40 else 899)) for i in range(80)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "doc_id long, text string")
    pieces = packing.pack_documents(docs).collect()
    assert sorted(p["length"] for p in pieces) == [900] * 40 + [1100] * 40
    assert len({p["sequence_id"] for p in pieces}) == 40
    assert len({(p["sequence_id"], p["offset"]) for p in pieces}) == 80


def test_packing_without_documents(no_docs):
    assert packing.pack_documents(no_docs).count() == 0


@pytest.mark.parametrize("top", [1, 256, 50_000, 1 << 24, 1 << 32])
def test_codes_give_every_token_directly(top):
    for n in (0, 1, 511, 512, 513, 3000):
        ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64).astype(np.uint32)
        codes = tokencodes.TokenCodes(tokencodes.encode_ids(ids))
        assert codes.all().tolist() == ids.tolist()
        assert [codes[i] for i in range(n)] == ids.tolist()
        with pytest.raises(IndexError):
            codes[n]


def test_stored_codes_round_trip(spark, odd_docs, odd_texts, no_docs):
    path = new_run_dir(spark, "test-codes")
    tokencodes.write_token_codes(odd_docs, path, block_tokens=5000)
    rows = sorted(tokencodes.read_token_codes(spark, path).collect(), key=lambda r: r["doc_id"])
    tokenizer, start = _tokenizer("word_bpe_49k.json"), 0
    assert [r["doc_id"] for r in rows] == list(range(len(odd_texts)))
    for row, text in zip(rows, odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(row["ids"]) == _crc(ids)
        start += len(ids)
    path = new_run_dir(spark, "test-codes")
    tokencodes.write_token_codes(no_docs, path)
    assert tokencodes.read_token_codes(spark, path).count() == 0


def test_without_dropout_segments_as_sentencepiece():
    import sentencepiece

    path = spanids.tokenizer_file("piece_bpe_32k.model")
    texts = [t for t in _random_texts(3000) if t and "▁" not in t]
    encoder = mergedropout.Encoder(path, mergedropout.Dropout(rate=0.0))
    got = [ids.tolist() for _, ids in encoder.encode(pa.array(texts), np.arange(len(texts)))]
    assert got == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)


def test_dropout_varies_by_seed_and_restores_texts(odd_docs, odd_texts, no_docs):
    seen = []
    for seed in (1, 1, 2):
        encoded = mergedropout.encode_documents(odd_docs, mergedropout.Dropout(rate=0.2, seed=seed))
        rows = {r["doc_id"]: r for r in mergedropout.decode_documents(encoded).collect()}
        assert [rows[i]["text"] for i in range(len(odd_texts))] == [t or "" for t in odd_texts]
        seen.append([bytes(rows[i]["ids"]) for i in range(len(odd_texts))])
    assert seen[0] == seen[1] != seen[2]
    assert mergedropout.encode_documents(no_docs).count() == 0


def test_matrix_and_heap_agendas_agree():
    encoder = mergedropout.Encoder(spanids.tokenizer_file("piece_bpe_32k.model"), mergedropout.Dropout())
    for word in (" international", " understanding.", " aaaaaaaaaa", "themselves"):
        symbols = encoder.symbol[np.frombuffer(word.encode("utf-32-le"), "<u4")]
        for key in range(40):
            skips = np.flatnonzero(np.random.default_rng(key).random(3 * len(symbols)) < 0.3)
            rows, sizes = np.append(symbols, 0)[None].astype(np.int32), np.array([len(symbols)])
            rows, _ = mergedropout.merge_rows(encoder.pieces, rows, sizes, skips[None])
            assert rows[0, : sizes[0]].tolist() == mergedropout.merge_long(encoder.pieces, symbols.tolist(), set(skips.tolist()))


def test_every_occurrence_of_a_word_has_its_own_dropout():
    path = spanids.tokenizer_file("piece_bpe_32k.model")
    encoder, sizes = mergedropout.Encoder(path, mergedropout.Dropout(rate=0.1)), mergedropout.Decoder(path).size
    texts, seen = [" ".join(["international"] * 300)] * 20, []
    for _, ids in encoder.encode(pa.array(texts), np.arange(20)):
        ends = np.cumsum(sizes[ids]) % len(" international") == 0
        seen.append([tuple(word.tolist()) for word in np.split(ids, np.flatnonzero(ends)[:-1] + 1)])
    assert [len(words) for words in seen] == [300] * 20
    assert len(set(seen[0])) > 10 and len(set(map(tuple, seen))) == 20


def test_candidates_are_skipped_at_the_given_rate():
    gaps = mergedropout.skip_gaps(np.arange(200_000, dtype=np.uint64), 0, 0.1)
    assert [abs(np.mean(gaps == k) - 0.1 * 0.9**k) < 0.003 for k in range(20)] == [True] * 20
