"""Aligned tokens, licence notices and hard negatives against brute force on small rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from price_warehouse.llm import alignment, hard_negatives, licenses, queries

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _odd_texts(letters, pieces=300):
    pick = random.Random(1)
    return [None, "", " ", "a ", "a  b", "\n a ", "x\x1c y", "<s> <0x41> <|endoftext|>", "a▁b", "é中\U0001F600 12\r\n\n 5", "ab" * 2000, *(
        "".join(pick.choice(letters) for _ in range(pick.randint(1, 40))) for _ in range(pieces))]


def _token_spans(text):
    """Ids with first and last byte of both kinds of tokens, or none if the bytes of one kind are not the text's."""
    whole, model = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    whole.encode_special_tokens = True
    found = whole.encode(" " + text, add_special_tokens=False)
    starts = [len((" " + text)[:a].encode()) for a, _ in found.offsets]
    pieces = [(i, model.id_to_piece(i)) for i in model.encode(text)]
    data = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
    if b"".join(data) != (" " + text).encode():
        return [], []
    names = {c: b for b, c in enumerate(alignment._written_bytes())}
    sizes = [len(bytes(names[c] for c in token)) for token in found.tokens]
    assert starts[:1] == [0] and sum(sizes) == len((" " + text).encode())
    ends = [list(accumulate(x)) for x in (sizes, map(len, data))]
    return ([(i, e - n, e) for i, n, e in zip(found.ids, sizes, ends[0], strict=True)],
            [(i, e - len(d), e) for (i, _), d, e in zip(pieces, data, ends[1], strict=True)])


def test_aligned_tokens_equal_brute_force(spark, tmp_path):
    texts = _odd_texts(" \n\t\x1c\x85  ab1é,.'st中▁", 120) + ["the cat saw the catalogue"] * 3
    links, shown, holders = [], [], defaultdict(set)
    for number, text in enumerate(texts):
        a, b = _token_spans(text) if text else ([], [])
        links.append([(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)])
        for pair in links[-1]:
            holders[pair].add(number)
        ends, groups, done = sorted({e for *_, e in a} & {e for *_, e in b}), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, _, e in x if done < e <= end) for x in (a, b)))
            done = end
        shown.append((len(a), len(b), len(groups), len(links[-1]), ";".join(groups)))
    highest = Counter()
    for (a, _), held in holders.items():
        highest[a] = max(highest[a], len(held))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, place string, a int")
    docs.select("doc_id", "text", "place").write.parquet(str(tmp_path / "documents.parquet"))
    documents, index = alignment.align(docs, FIRST, SECOND)
    rows = {r.doc_id: r for r in alignment.with_scores(documents, index).collect()}
    digests = {r.doc_id: r for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    assert len(rows) == len(digests) == len(texts)
    for i, pairs in enumerate(links):
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == shown[i], texts[i]
        assert row.count_sum == digests[i].count_sum == sum(len(holders[p]) for p in pairs)
        assert row.n_best == digests[i].n_best == sum(len(holders[p]) == highest[p[0]] for p in pairs)
        assert (digests[i].groups_sha256 == "") == (not pairs)


def test_postings_hold_counts_in_planes():
    pairs, places, counts = np.array([5, 5, 5, 9]), np.array([0, 3, 40, 3]), np.array([1, 6, 1, 2])
    found, documents, words, ends = alignment.postings(pairs, places, counts)
    assert (found.tolist(), documents.tolist(), ends.tolist()) == ([5, 9], [3, 1], [4, 5])
    held = [(w >> 21, w >> 16 & 31, w & 0xFFFF) for w in words.tolist()]
    assert held == [(0, 0, 1), (0, 1, 8), (0, 2, 8), (2, 0, 256), (0, 1, 8)]


def _plain_notices(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    base = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    places = [(i, label) for phrase, label in base.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_common_notices_equal_plain_search(spark, tmp_path):
    pick, pieces = random.Random(2), ["CC", "by", "-", " ", "cc by", "All rights", "reserved", "\n", "General Public License", "é", "É", "_", ".", "x"]
    texts = [None, "", "cc by cc by", "x" * 100_000 + " cc by", *("".join(pick.choices(pieces, k=pick.randint(1, 30))) for _ in range(400))]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "cc by", 1)], "doc_id long, text string, n_words int").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in queries.license_notices(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        row = rows[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == _plain_notices(text), text
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize(("expression", "names", "score"), [
    ("mit", {"mit"}, 0.1), ("mit or gpl-3.0-only", {"mit", "gpl-3.0-only"}, 0.1), ("mit and gpl-3.0-only", {"mit", "gpl-3.0-only"}, 0.6),
    ("mit or gpl-2.0 and cc-by-nc-4.0", {"mit", "gpl-2.0", "cc-by-nc-4.0"}, 0.1),
    ("(mit or gpl-2.0) and cc-by-nc-4.0", {"mit", "gpl-2.0", "cc-by-nc-4.0"}, 0.8),
    ("gpl-2.0 with classpath-exception-2.0", {"gpl-2.0"}, 0.3), ("mit or (", {"mit"}, 0.1), ("mit\nand gpl-2.0", {"mit"}, 0.1)])
def test_expressions_are_evaluated_by_precedence(expression, names, score):
    assert licenses.evaluate(expression) == (names, pytest.approx(score))


def test_tags_lead_to_expressions():
    found = licenses.find_licenses("# SPDX-License-Identifier: (MIT OR Apache-2.0)\nprint()\nspdx license identifier")
    assert (found["labels"], found["places"], found["score"]) == (["apache-2.0", "mit"], [], 0.1)


def _plain_negatives(rows, scale=256):
    sound = [(i, k, x, np.floor(scale * np.array(v, float)).astype(int)) for i, (k, v, x) in enumerate(rows)
             if x is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    found = []
    for i, key, label, anchor in sound:
        if key % 10:
            continue
        scored = sorted((-int(v @ anchor), k, x) for j, k, x, v in sound if j != i and len(v) == len(anchor))
        for score, other, _ in [s for s in scored if s[2] == label][:5]:
            close = [(n, k) for n, k, x in scored if x != label and 80 * -score <= 100 * -n <= 100 * -score][:5]
            found += [(key, other, rank, k, -score, -n) for rank, (n, k) in enumerate(close, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.05, 0.5, 3.0])
def test_hard_negatives_equal_brute_force(spark, spread):
    # With a small spread vectors stand in tight groups, and the sorted lists leave few candidates.
    pick = np.random.default_rng(4)
    centres = pick.standard_normal((12, 6)) * pick.uniform(0.2, 3, (12, 1))
    rows = [(i, (centres[pick.integers(12)] + spread * pick.standard_normal(6)).tolist(), int(pick.integers(3))) for i in range(900)]
    rows += [(900 + i, rows[20][1], i % 3) for i in range(40)] + [rows[30], rows[31]]  # many ties, and repeated rows
    rows += [(1000, None, 1), (1010, [1.0] * 6, None), (1020, [float("nan")] * 6, 1), (1030, [None] * 6, 1), (1040, [0.0] * 6, 1), (1050, [1.0, 2.0], 1), (1060, [], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.mine(table.withColumn("score", table.label), "vec_id % 10 = 0").collect()
    assert sorted(map(tuple, found)) == _plain_negatives(rows)


def test_sorted_lists_keep_every_row_that_reaches_a_score():
    # A bucket holds vectors of similar length; the nearest hundredth of them lies in a narrow range.
    pick = np.random.default_rng(5)
    vectors = pick.standard_normal((1000, 5))
    vectors *= pick.uniform(0.95, 1, (1000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    bucket, anchors, left = hard_negatives.Bucket(vectors), pick.standard_normal((40, 5)), []
    for anchor, own in zip(anchors, anchors @ vectors.T, strict=True):
        for share in (0.6, 0.9, 0.99):
            least = np.quantile(own, share)
            found = bucket.candidates(anchor, np.linalg.norm(anchor), least)
            assert set(np.flatnonzero(own >= least)) <= set(found.tolist())
        left.append(len(found))
    assert np.mean(left) < 200


def test_new_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.scan(docs).count() == 0
    assert alignment.with_scores(*alignment.align(docs, FIRST, SECOND)).count() == 0
    assert hard_negatives.mine(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), "true").count() == 0
