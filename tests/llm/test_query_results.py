"""Every column that the queries over whole tables return, against plain Python over the same rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from price_warehouse.llm import bpe, near_texts, queries

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _texts() -> list[str | None]:
    # Made up for the test, credentials and damaged lines included.
    pick = random.Random(11)

    def prose(n):
        return " ".join("".join(pick.choices("abcdeéghilmnorst", k=pick.randint(2, 8))) for _ in range(n))

    shared, near = prose(60), prose(150)
    texts = [None, "", " \n\t ", "one two", "\U0001F600 é token = 'abcdef12' AKIA" + "Z9" * 10, "secret: " + "0a" * 15 + " api_key=short",
             "PassWord=" + "f" * 30 + "=x", "a b c d e\na b c d e\na b c d e\n\n\n#1 | $2\n#1 | $2", "x " * 300, near, near + " more", near]
    texts += [prose(pick.randint(5, 80)) + "\n" + (shared if i % 3 == 0 else "") + "\n" + prose(20) for i in range(24)]
    return texts


TEXTS = _texts()
PAGES = [(i, url, html) for i, (url, html) in enumerate([
    ("http://WWW.Example.NET/en/a?b#c", "<p>é" * 30), ("https://example.net/de/", "<p>é" * 30), ("http://a.org/fr/x", None), ("ftp://a.org?fr/", ""),
    ("http://sub.example.com/de/1", "short"), ("http://example.com#/de/", "short"), ("nowhere", "y" * 100), (None, "y" * 99), ("://", "y" * 100),
    ("http://counterexample.net/en/", "<p>é" * 30), ("http://a.org/://b.net/", "z" * 200_000), ("http://b.net", "z" * 200_000)])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i * 3, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def _rows(found):
    rows = found.collect()
    by_key = {r[0] // 3: r for r in rows}
    assert len(rows) == len(by_key) == len(TEXTS)
    return [by_key[i] for i in range(len(TEXTS))]


def test_secret_spans(spark, folder):
    assign = re.compile(r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    for text, row in zip(TEXTS, _rows(queries.secret_spans(spark, folder)), strict=True):
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        kinds = Counter(s[3] for s in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))


def test_bpe_round_trip(spark, folder):
    ranks = load_tiktoken_bpe(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("multi", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text, row in zip(TEXTS, _rows(queries.bpe_round_trip(spark, folder)), strict=True):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == sha256((text or "").encode()).hexdigest()


def _ids(end: int) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in TEXTS]


def test_stored_token_ids(spark, folder):
    start = 0
    for ids, row in zip(_ids(2), _rows(queries.stored_token_ids(spark, folder)), strict=True):
        assert tuple(row)[1:4] == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


def test_packed_sequences(spark, folder):
    rows, documents, sequences = queries.packed_sequences(spark, folder).collect(), defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id // 3].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for number, ids in enumerate(_ids(0)):
        pieces, start = sorted(documents[number], key=lambda r: r.start), 0
        for r in pieces:
            assert (r.start, r.doc_tokens, r.ids_crc32) == (start, len(ids), crc32(ids[start : start + r.length].tobytes()))
            start += r.length
        assert start == len(ids)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024


def test_document_quality(spark, folder):
    for text, row in zip(TEXTS, _rows(queries.document_quality(spark, folder)), strict=True):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), (text or "").split("\n")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        doubled = sum(line in lines[:i] for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), doubled, len(repeated), failed), text
        assert not (failed and row.kept)


def test_similar_documents(spark, folder):
    sets = [set(near_texts.shingles(t).tolist()) for t in TEXTS]
    linked = [[j for j in range(len(sets)) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(sets))]
    for i, row in enumerate(_rows(queries.similar_documents(spark, folder))):
        assert (row.class_id // 3, row.n_links) == (min(linked[i], default=i), max(len(linked[i]) - 1, 0))


def test_repeated_passages(spark, folder):
    data = [(t or "").encode() for t in TEXTS]
    often = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for whole, row in zip(data, _rows(queries.repeated_passages(spark, folder)), strict=True):
        gone = np.zeros(len(whole) + 1, bool)
        for i in range(len(whole) - 199):
            gone[i : i + 200] |= often[whole[i : i + 200]] > 1
        kept = bytes(b for b, out in zip(whole, gone, strict=False) if not out)
        assert tuple(row)[1:5] == (len(whole), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), sha256(kept).hexdigest())


def test_archived_pages(spark, folder):
    payloads = [(html or "").encode() for _, _, html in PAGES]
    rows = {r.page_id: r for r in queries.archived_pages(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    for number, payload in enumerate(payloads):
        first = payloads.index(payload)
        again = len(payload) >= 100 and first != number
        assert tuple(rows[number])[1:5] == (
            len(payload), sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None)


def test_judged_addresses(spark, folder):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    rows = {r.page_id: r for r in queries.judged_addresses(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    for number, url, _ in PAGES:
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, verdict) for (h, p), verdict in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, rows[number].verdict))
        assert (rows[number].host, rows[number].path, rows[number].rule, rows[number].verdict) == (host, path, rule, verdict), url
        assert verdict in ("allow", "block")
