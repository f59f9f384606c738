"""Text operators against brute force, other libraries and exact round trips."""

from __future__ import annotations

import base64
import itertools
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from price_warehouse.llm import bpe, near_texts, packing, quality, repeats, secrets, token_shards

TOKENIZERS = os.environ["TOKENIZER_DIR"]
COLUMNS = "doc_id long, text string, key string, n long"


def _rows(spark, texts, repeat_first=True):
    """Documents with a null key, a repeated row, and other columns that share names with results."""
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(None, "no key", None, None)]
    return spark.createDataFrame(rows + rows[:1] * repeat_first, COLUMNS)


def _odd_texts():
    pick = random.Random(1)
    return [None, "", " ", "a  b", "a \n b", "\n a ", "x\x1c y", "don't  I'll", "a" * 3000, "é中\U0001F600 12\n\n 5", *(
        "".join(pick.choice(" \n\t\x1c  ab1é,.'st中") for _ in range(pick.randint(1, 40))) for _ in range(300))]


@pytest.mark.parametrize("rows", [[], ["plain text"]])
def test_operators_take_empty_and_tiny_tables(spark, rows, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    ranks, words = f"{TOKENIZERS}/byte_bpe_50k.tiktoken", f"{TOKENIZERS}/byte_bpe_50k.json"
    for found in (secrets.scan(docs), bpe.encode(docs, ranks), packing.pack(docs, words), quality.judge(docs),
                  near_texts.similar_groups(docs), repeats.repeated_spans(docs)):
        assert found.count() >= len(rows)
    shards = token_shards.write_shards(docs, str(tmp_path / "shards"), words, 2)
    assert token_shards.read_shards(spark, str(tmp_path / "shards"), shards).count() == len(rows)


def test_secrets_match_plain_patterns():
    # Made-up credentials: random strings in the shapes that the rules look for.
    pick, pieces = random.Random(3), ["token", "Secret", "api_key", "APIKEY", "=", ":", '"', " ", "'", "abc", "é", "0a1f",
                                      "0123456789abcdef", "AKIA", "ABCD1234", "-", "."]
    assign = re.compile(r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    for _ in range(3000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randint(1, 14)))
        plain = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        plain += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = [s for s in secrets.find_secrets(text) if s[2] in ("assign", "access", "hex")]
        assert sorted(found) == sorted(plain), text


def test_a_text_of_many_secrets_takes_linear_time():
    # Made-up credentials.
    text = "token=abcdef1 " * 60_000
    started = time.perf_counter()
    assert len(secrets.find_secrets(text)) == 60_000
    assert time.perf_counter() - started < 5


def test_redaction_leaves_the_rest(spark):
    # A made-up credential.
    docs = _rows(spark, ["say token = abcdef1 and go", None])
    texts = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert texts == {0: "say [secret] and go", 1: None, None: "no key"}


def test_private_keys_are_redacted_whole(spark):
    # Made-up key blocks: random characters between the lines that mark a key.
    pick = random.Random(4)
    lines = ["".join(pick.choices("ABCXYZabcxyz0189+/", k=n)) for n in (64, 64, 64, 22)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""]
    whole = "\n".join([begin, *lines[:3], lines[3] + "==", end])
    keys = [whole, whole.replace("\n", "\r\n"), whole.replace("\n", "\\n"), whole.replace("\n", "\n  "), whole.replace("\n", ""),
            "\n".join([begin, *fields, *lines, end]), "\n".join([begin, *lines]), begin]
    docs = spark.createDataFrame([(i, f"see {key}\nThe end. {key}") for i, key in enumerate(keys)], "doc_id long, text string")
    assert {r.text for r in secrets.redact(docs).collect()} == {"see [secret]\nThe end. [secret]"}


def test_bpe_equals_the_reference_encoder_and_decodes_exactly(spark):
    path, texts = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken", _odd_texts()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(_rows(spark, texts), path), path).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == other.encode_ordinary(text or ""), text
        assert bytes(found[i].decoded) == (text or "").encode()


def test_bpe_merges_a_common_piece_once_however_many_rare_ones_pass(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHARACTERS", 2000)
    monkeypatch.setattr(bpe, "GROUPED_PIECES", 50)
    own, merged, merge = bpe.Vocabulary.from_file(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"), Counter(), bpe.Vocabulary._merged
    monkeypatch.setattr(own, "_merged", lambda piece: merged.update([piece]) or merge(own, piece))
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=own._ranks, special_tokens={})
    pick = random.Random(5)
    # Made-up words: one common one beside different marks, among others that hardly repeat.
    texts = [" ".join("".join(pick.choices("aeéstn中", k=9)) for _ in range(20)) + " qzxvyquux" + pick.choice(".,;:!?") for _ in range(400)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
    assert merged[b" qzxvyquux"] == 1 and len(merged) > 5000


def _library_ids(texts, end):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return [e.ids + [end] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_shards_give_back_every_document_by_its_key(spark, tmp_path):
    texts, path = _odd_texts(), str(tmp_path / "shards")
    shards = token_shards.write_shards(_rows(spark, texts), path, f"{TOKENIZERS}/byte_bpe_50k.json", 2)
    rows = token_shards.read_shards(spark, path, shards).orderBy("start").collect()
    assert [r.key for r in rows] == ["", "0", "0", *map(str, range(1, len(texts)))]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows[2:]] == _library_ids(texts, 2)
    first = token_shards.Shard(path, shards.orderBy("shard").first().shard, 2)
    assert first.find(["no such key"]) == [range(0)]


def test_packed_pieces_cover_each_document_without_padding(spark):
    texts = _odd_texts()
    rows = packing.pack(_rows(spark, texts, repeat_first=False), f"{TOKENIZERS}/byte_bpe_50k.json", 64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert [sum((ids for _, ids in sorted(documents[i])), []) for i in range(len(texts))] == _library_ids(texts, 0)
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [start for start, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0


def test_text_counts_by_hand():
    text = "a b c d e x a b c d e\n#1 | a\n#1 | a\n\n"
    words, chars, symbols, lines, repeated = quality.text_counts(text)[:5]
    assert (words, chars, symbols, lines, repeated) == (17, 19, 4, 1, 10)


def test_votes_find_the_bad_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = quality.judge(docs).join(labels, "doc_id").select("kept", "quality").collect()
    kept = Counter((r.quality, r.kept) for r in rows)
    assert kept[0, False] >= 0.9 * (kept[0, False] + kept[0, True])
    assert kept[1, True] >= 0.95 * (kept[1, False] + kept[1, True])


def test_similar_texts_are_all_linked(spark):
    pick = random.Random(5)
    texts = []
    for _ in range(8):
        words = [f"w{pick.randint(0, 5000)}" for _ in range(120)]
        for _ in range(12):  # copies with up to six words changed
            copy = list(words)
            for _ in range(pick.randint(0, 6)):
                copy[pick.randrange(120)] = f"v{pick.randint(0, 5000)}"
            texts.append(" ".join(copy))
    texts += ["one two", "one two", "", None]
    sets = [set(near_texts.shingles(t).tolist()) for t in texts]
    links = Counter()
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links.update((i, j))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_texts.similar_groups(docs).collect()
    assert {r.doc_id: r.n_links for r in rows} == {i: links[i] for i in range(len(texts))}
    assert near_texts.one_of_each(docs).count() == len({r.class_id for r in rows})


@pytest.mark.parametrize("sorted_together", [repeats.SORTED_TOGETHER, 3])
def test_repeated_strings_are_exactly_those_of_brute_force(spark, monkeypatch, sorted_together):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", sorted_together)
    pick = random.Random(5)

    def noise(n):
        return "".join(pick.choice("abcdeé fg") for _ in range(n))

    passages = [noise(n) for n in (150, 199, 200, 201, 260, 700)]
    texts = [None, "", "a" * 199, "a" * 200, "b" * 201, "ab" * 300, *(
        noise(pick.randint(0, 400)) + pick.choice(passages) + noise(pick.randint(0, 300)) + pick.choice(passages)[pick.randint(0, 90):]
        for _ in range(40))]
    texts += texts[8:10]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    rows = repeats.repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        whole, covered = data[row.doc_id], np.zeros(len(data[row.doc_id]), bool)
        for i in range(len(whole) - 199):
            if seen[whole[i : i + 200]] > 1:
                covered[i : i + 200] = True
        found = np.zeros(len(whole), bool)
        for span in row.repeated:
            found[span.first : span.last] = True
        assert (found == covered).all(), row.doc_id


def test_stretches_of_copied_texts_are_cut_out_once(spark):
    text = "".join(random.Random(6).choices("abcdefg ", k=600))
    texts = spark.createDataFrame([(1, 2, text)] * 50, "a long, b long, text string")
    stretches = spark.createDataFrame([(7, 8, 50, (1, 2, 10, 30))], "group long, digest long, copies long, one struct<a: long, b: long, start: long, n: long>")
    assert [bytes(r.bytes).decode() for r in repeats.cut_out(stretches, texts).collect()] == [text[10:239]]


@pytest.mark.parametrize("sorted_together", [repeats.SORTED_TOGETHER, 1])
def test_texts_are_shuffled_once_to_find_their_repeats(spark, monkeypatch, capsys, tmp_path, sorted_together):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", sorted_together)
    pick = random.Random(8)
    passage = "".join(pick.choices("abcdefg ", k=400))
    texts = ["".join(pick.choices("abcdefg ", k=300)) + passage + "".join(pick.choices("abcdefg ", k=300)) for _ in range(5)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # as with large tables, in a plan that is final
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = repeats.repeated_spans(spark.read.parquet(str(tmp_path / "docs")))
        found.explain()
        assert sum("FileScan" in line and "text#" in line for line in capsys.readouterr().out.splitlines()) == 1
        assert {(s.first, s.last) for row in found.collect() for s in row.repeated} >= {(300, 700)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_ids_by_runs_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    from price_warehouse.llm.word_ids import library_ids

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = ["", " ", "a\n\nb c", "a \n b", "it's don't 'S 've", "x  \t\n  y ", "12ab !?#x 3.5%\n9 z", "<|endoftext|> a", "éà Ñu ß",
             "“a” – b…", "a\x85b\xa0 c \x1c \x1d", "日本 語 a  b", "ªº²½ a×b", "\0\x7f", "x" * 500 + " " * 300 + "y"]
    ids = [np.frombuffer(x, "<u4").tolist() for x in library_ids(path).batch([*texts, None])]
    assert ids == [whole.encode(x, add_special_tokens=False).ids for x in [*texts, ""]]
