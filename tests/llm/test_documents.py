"""Operators on texts against plain restatements, with odd rows among the usual."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose
from vitrine.llm import bpe, personal_data
from vitrine.llm.line_dedup import dedup_lines
from vitrine.llm.packing import BestFit, pack_documents
from vitrine.llm.simhash import simhash_groups
from vitrine.llm.tokens import encode_parts

BLANKS = " \t\n\x0b\x0c\r"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def components(nodes, linked):
    """Smallest member reachable from each node, by comparing all pairs."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[a] < label[b] and linked(a, b):
                    label[b], changed = label[a], True
    return label


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_shared_lines_stay_in_the_smallest_document(spark):
    shared = "Boilerplate line É of the site"
    texts = [f"{prose(i, 30)}\n  {shared.upper() if i % 3 else shared}\t\nshort\n{prose(i, 5)}" for i in range(12)]
    texts += ["\n".join([shared] * 3), *ODD_TEXTS]
    ids = [(i * 7) % len(texts) for i in range(len(texts))]
    rows = dedup_lines(documents(spark, texts, ids)).collect()
    holders = defaultdict(set)
    for i, t in zip(ids, texts):
        for line in (t or "").split("\n"):
            holders[lower(line.strip(BLANKS))].add(i)
    assert len(rows) == len(texts)
    by_id = dict(zip(ids, texts))
    for r in rows:
        lines = (by_id[r["doc_id"]] or "").split("\n")
        keys = [lower(x.strip(BLANKS)) for x in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 10 or min(holders[k]) == r["doc_id"]]
        assert ((r["text"] or ""), r["n_lines"], r["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert (r["pos"], r["key"]) == (7, "k")


def test_line_dedup_takes_repeated_and_null_ids(spark):
    line = "a line that is long enough"
    rows = dedup_lines(documents(spark, [line, line, line, f"{line}\nmore"], [5, 5, None, 6])).collect()
    assert sorted((str(r["doc_id"]), r["text"], r["n_dropped"]) for r in rows) == [
        ("5", line, 0), ("5", line, 0), ("6", "more", 1), ("None", line, 0)]


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    texts = []
    for i in range(12):
        words = prose(i, 150).split(" ")
        texts += [" ".join(words), " ".join(words), " ".join([*words[:-3], "new"]), " ".join(words[: 149 - i])]
    texts += ODD_TEXTS
    prints = {i: reference_fingerprint(t) for i, t in enumerate(texts)}
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = simhash_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{p:016x}", expected[i]) for i, p in prints.items()}
    assert len(set(expected.values())) < len(texts) - 12


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))


def test_bpe_equals_tiktoken_and_decodes_back(spark, ranks):
    every_blank = "".join(f"a{chr(c)}{chr(c)}b !{chr(c)}" for c in range(1, 0x3001) if chr(c).isspace())
    texts = [prose(i, 60) for i in range(10)] + [every_blank, "I'll 12 345,6 日本語テスト 🙂🙂 <|endoftext|> end  "] + ODD_TEXTS
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(documents(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == own.encode_ordinary(text), text[:80]
        assert bytes(r["decoded"]) == text.encode()


def test_bpe_encodes_new_words_together(ranks):
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    words = sorted({w for i in range(200) for w in prose(i, 40).split()} | {"aaaaaaaa", "xyxyxyxy", "ééé", "z" * 64, "z" * 65})
    found = bpe.encode_words(words, ranks, bpe.Merges(ranks), own.encode_ordinary)
    assert {w: list(struct.unpack(f"<{len(ids) // 4}i", ids)) for w, ids in found.items()} == {
        w: own.encode_ordinary(w) for w in words}


def test_chunks_are_encoded_once():
    asked, known = [], {}

    def encode(parts):
        asked.extend(parts)
        return {p: struct.pack(f"<{len(p)}i", *map(ord, p)) for p in parts}

    for texts in ([["ab", "c", "ab"], [], ["c"]], [["ab", "d"]], [[]]):
        tokens, ends = encode_parts(texts, known, 10, encode)
        assert [bytes(tokens[a:b].tolist()).decode() for a, b in zip(ends, ends[1:])] == ["".join(t) for t in texts]
    assert asked == ["ab", "c", "d"]


def test_packing_loses_no_token(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    texts = [prose(i, 20 + i * 23) for i in range(50)] + ["<|endoftext|> a  b"] + ODD_TEXTS
    rows = pack_documents(documents(spark, texts).repartition(6), path, capacity=256, end_id=2).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [x for p in pieces for x in p["token_ids"]] == ids
        assert [p["length"] for p in pieces[1:]] == [256] * (len(pieces) - 1)
        assert [p["ids_crc32"] for p in pieces] == [zlib.crc32(struct.pack(f"<{p['length']}I", *p["token_ids"])) for p in pieces]
        assert [p["start"] for p in pieces] == [sum(q["length"] for q in pieces[:n]) for n in range(len(pieces))]
    total = 0
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
        total += end
    assert len(by_sequence) <= total / 256 * 1.1 + 1


def test_best_fit_takes_the_fullest_bin():
    fit = BestFit(10)
    assert [fit.place(x) for x in (6, 7, 3, 4, 1)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0)]


# Invented personal data.
PRIVATE = [
    "Mail a.b+c@mail.example.com, x@y or @z.de; d_@e.f_g@h.i now",
    "ip 10.0.0.255 and 1.2.3.256, 1.2.3.4.5.6.7.8 or 0001.2.3.4",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111",
    "call +1 (234) 555-0199 or +12345 or +49.30.1234567.",
    "1" * 20_000 + "@" * 3000 + " " + "a" * 20_000,
]


def by_pattern(text):
    """All certain spans by their plain patterns."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            found.append((m.start(), "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 14 <= len(digits) <= 19:
            total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            found += [(m.start(), "card", m.end())] * (total % 10 == 0)
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(m.start(), "phone", m.end())] * (10 <= len(re.sub(r"\D", "", m[0])) <= 15)
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[1])))


def test_certain_personal_data_equals_patterns():
    for text in PRIVATE[:4]:
        assert personal_data.certain_spans(text) == by_pattern(text) != []
    assert personal_data.certain_spans(PRIVATE[4]) == []


def test_patterns_find_new_identifiers(spark):
    texts = [f"{prose(i, 9)} contact user{i}@mail.example.com please" for i in range(30)]
    texts += ["then contact AB12-99X7-QQ please", "version 2024-01-01a of it", *PRIVATE, *ODD_TEXTS]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert len(rows) == len(texts)
    assert [(s["kind"], texts[30][s["start"] : s["end"]]) for s in rows[30]] == [("id", "AB12-99X7-QQ")]
    assert rows[31] == []
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert clean[30] == "then contact [ID] please"
    assert clean[34] == "card [CARD], 4111-1111-1111-1112 and [CARD]"
    assert clean[31] == texts[31] and clean[37] is None


def test_numbers_that_a_format_refused_are_not_learned(spark):
    # Made-up accounts: cards with valid check digits, and one number that fails it.
    cards = ["4111111111111111", "5500005555555559", "378282246310005", "6011000990139424", "30569309025904", "5105105105105100"]
    texts = [f"{prose(i, 5)} paid with card {c} today" for i, c in enumerate([*cards, "4111111111111112"])]
    rows = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [len(rows[i]) for i in range(7)] == [1] * 6 + [0]


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    menu = "Home | Imprint | Contact us"
    texts = [f"{menu}\n{prose(i, 120)}" for i in range(40)] + [prose(3, 120).replace("\n", " "), "mail a.b@mail.example.com now", *ODD_TEXTS]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(2, 3, 0), (3, 1, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    tokenizer, packed = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json")), defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect():
        packed[r["doc_id"]] += r["token_ids"]
    found = {i: tokenizer.decode(ids[:-1]) for i, ids in packed.items()}
    assert found[0] == texts[0] and found[1] == texts[1].removeprefix(menu + "\n")
    assert 40 not in found and found[41] == "mail [EMAIL] now"
    assert set(found) >= set(range(40)) | {41}


def test_empty_tables(spark, ranks):
    empty = spark.createDataFrame([], SCHEMA)
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    for out in (
        dedup_lines(empty), simhash_groups(empty), pack_documents(empty, path), personal_data.redact(empty),
        bpe.encode_texts(empty, ranks),
    ):
        assert out.count() == 0


def test_near_copies_leave_other_texts_of_the_same_id(spark):
    texts = [prose(1, 200), prose(1, 200), prose(2, 200), prose(3, 200), prose(3, 200)]
    docs = documents(spark, texts, ids=[1, 5, 5, None, 7])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, texts[0]), (5, texts[2]), (None, texts[3]), (7, texts[4])], key=repr)


def test_candidates_are_whole_tokens():
    token = "k" * 100 + "-4711"  # made up
    found = personal_data.candidates(f"ask {token}, please", [])
    assert [(c["value"], c["patterns"]) for c in found] == [(token, ["ask _ please"])]
    far = "w" * 900
    found = personal_data.candidates(f"to {far}   A-12345678 - {far} x", [])
    assert found[0]["patterns"] == [f"to {far} _", f"{far} _ {far}", f"_ {far} x"]
