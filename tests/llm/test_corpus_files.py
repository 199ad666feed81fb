"""Archives, token files, packing, near-duplicates and the pipeline: round trips and brute force on small rows."""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
from odd_texts import SCHEMA, odd_rows
from tokenizers import Tokenizer

from tracklens.llm import huffman, packing, simhash, tokenfiles, tokens, warc
from tracklens.llm.components import connected_components


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def _encoded(end_id):
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer())
    return sorted((str(d), ids.tolist()) for d, t, *_ in odd_rows()
                  for ids in [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id])])


def test_words_encode_like_whole_texts():
    import pyarrow as pa

    texts = ["It's WE'LL <|endoftext|>x 12 ½", "İstanbul ﬁne été ß ẞ", "日本語 😀😀", "a\x1cb\x85c d", "--- '' _a_ the,THE&&&", "\x00 a\x00b"]
    content = tokens.read_tokenizer()
    whole = Tokenizer.from_str(content)
    got = dict(tokens.encode_texts(tokens.load_tokenizer(content), pa.array(texts), 5))
    for i, text in enumerate(texts):
        assert got[i].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 5]


def test_ids_are_counted_without_listing_them_and_words_found_in_a_growing_table():
    import pyarrow as pa

    from tracklens.llm.textscan import text_blocks

    rng = np.random.default_rng(3)  # made-up words, many more than the table's first slots
    texts = [" ".join("".join(chr(97 + c) for c in word) for word in rng.integers(0, 26, (9000, 5))) + "\n½ x." for _ in range(12)]
    content = tokens.read_tokenizer()
    words, whole = tokens.WordTokenizer(content), Tokenizer.from_str(content)
    for text in [*texts, "", texts[0]]:
        block, = text_blocks(pa.array([text, None]))
        ids = whole.encode(text, add_special_tokens=False).ids
        assert words.count_block(block).tolist() == np.bincount(np.array(ids, dtype=int)).tolist()
        assert words.encode_block(block)[0].tolist() == ids


def test_archives_return_every_page(spark, tmp_path):
    big = "<p>same</p>" * 200
    pages = [(1, "http://a.example/é x", big), (2, "http://b.example", big), (9, None, big), (3, "u", "<b>small</b>"), (4, "u", "<b>small</b>"),
             (5, "u", None), (6, "u", ""), (None, "u", "no id"), (7, "u", "\x1f\x8b\x08" * 3000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, str(tmp_path))
    got = {r.page_id: r for r in warc.read_archives(files, str(tmp_path), split_bytes=100).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 9) if page in (1, 2) else ("response", None))


@pytest.mark.parametrize("size", [1, 17, 4096])
def test_ranges_own_records_that_start_inside(size):
    members = [warc._member(warc._record(i, "u", "\x1f\x8b\x08" * i, hashlib.sha1(b"").hexdigest(), None)) for i in range(30)]
    data = b"".join(members)
    read = [r for at in range(0, len(data), size) for r in warc.read_range(io.BytesIO(data), at, min(at + size, len(data)))]
    assert read == [zlib.decompress(m, 31) for m in members]


@pytest.mark.parametrize("symbols", [1, 2, 3, 700])
def test_huffman_round_trip(symbols):
    rng = np.random.default_rng(symbols)
    counts = (rng.zipf(1.2, symbols) % 10**9 + 1).astype(np.int64)
    code = huffman.Code(huffman.code_lengths(counts))
    ids = rng.integers(0, symbols, 5000)
    words, offsets = code.encode(ids)
    assert code.lengths.max() <= huffman.MAX_BITS and (code.decode(words, offsets, len(ids)) == ids).all()


def test_token_files_hold_all_ids_in_order(spark, docs, tmp_path):
    segments = tokenfiles.write_token_files(docs, str(tmp_path))
    rows = tokenfiles.read_token_files(segments, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), list(r.ids)) for r in rows) == _encoded(1)
    start, last = 0, -1
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == start and (r.doc_id is None or r.doc_id >= last)
        start, last = start + len(r.ids), last if r.doc_id is None else r.doc_id
    empty = tokenfiles.write_token_files(docs.where("false"), str(tmp_path / "none"))
    assert tokenfiles.read_token_files(empty, str(tmp_path / "none")).count() == 0


def test_packing_places_every_id_once(spark, docs):
    rows = packing.pack_documents(docs, capacity=64).collect()
    wanted = _encoded(2)
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in wanted)
    pieces = sorted((str(r.doc_id), r.start, r.ids_crc32) for r in rows)
    assert pieces == sorted((d, a, zlib.crc32(np.array(ids[a:a + 64], "<u4"))) for d, ids in wanted for a in range(0, len(ids), 64))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for own in sequences.values():
        ends = [o + n for o, n in sorted(own)]
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(docs.where("false")).count() == 0


def test_links_join_all_fingerprints_in_reach(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = {int(c) for c in centres}
    for c in centres[:6]:
        for _ in range(30):
            flips = rng.choice(64, rng.integers(1, 6), replace=False)
            prints.add(int(c) ^ sum(1 << int(b) for b in flips))
    values = np.array(sorted(prints), dtype=np.uint64)
    group = np.arange(len(values))
    for _ in values:
        near = np.bitwise_count(values[:, None] ^ values) <= 4
        group = np.where(near, group, len(values)).min(axis=1)
    nodes = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "node long, fingerprint long")
    got = {r.node: r.component for r in connected_components(simhash.fingerprint_links(nodes)).collect()}
    assert [got.get(i, i) for i in range(len(values))] == group.tolist()


def test_chains_end_in_their_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 90), (70, 70)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 1) for i in range(2, 41)} | {(90, 80)}


def test_one_of_each_group_stays(spark, docs):
    kept = simhash.keep_one_of_each(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert ids.count(3) == 1 and 4 in ids and 100 not in ids and None in ids
    assert len({101, 102, 103} & set(ids)) == 1  # texts without words are alike


def test_different_texts_with_one_id_both_stay(spark):
    words = [f"w{i}" for i in range(40)]
    first, second = " ".join(words), " ".join(reversed(words))
    rows = [(1, first), (1, second), (2, first), (1, first), (None, second), (None, "a third text of its own"), (None, None), (5, "")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (1, second), (None, "a third text of its own"), (5, "")], key=str)


def test_fingerprints_equal_a_plain_count(spark, docs):
    from xxhash import xxh64_intdigest

    for row, (doc, text, *_) in zip(simhash.fingerprints(docs).collect(), odd_rows()):
        words = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert (row.doc_id, row.fingerprint & (1 << 64) - 1) == (doc, want)


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "seven quiet lamps")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
