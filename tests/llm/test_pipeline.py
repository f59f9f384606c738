"""The corpus pipeline from documents to packed sequences, on small made-up documents."""

from __future__ import annotations

import random
import time

import pytest

import corpus_pipeline
from price_warehouse.llm import near_texts, quality, repeats, url_filter

CLASHING = {"spans": "string", "repeated": "int", "_key": "string", "_votes": "int", "_text_id": "string", "a": "int", "n.b": "int"}


def _text(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnoprstu", k=pick.randint(3, 8))) for _ in range(words)) + "."


@pytest.fixture
def documents(spark):
    # A near copy, a text that shares a passage, a made-up credential, a bad text, null and empty ones, and a repeated row.
    texts = [_text(1), _text(1).replace("a", "a", 1) + " extra", _text(2), _text(3) + " " + _text(9), _text(4) + " " + _text(9),
             _text(5) + " password = abcdef123456", "### $$$ " * 40, None, "", _text(6)]
    rows = [(i, t, "en", "web", len(t or ""), *(f"v{i}" if kind == "string" else i for kind in CLASHING.values())) for i, t in enumerate(texts)]
    columns = ["doc_id long", "text string", "lang string", "source string", "n_chars long", *(f"`{c}` {kind}" for c, kind in CLASHING.items())]
    return spark.createDataFrame(rows + rows[-1:], ", ".join(columns))


def test_stages_keep_columns_of_any_name(spark, documents, tmp_path):
    before = {r.doc_id: r for r in documents.collect()}
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns, name
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    kept = {r.doc_id: r for r in docs.collect()}
    assert docs.count() == len(kept) and set(kept) == {0, 2, 3, 4, 5, 9}
    for number, row in kept.items():
        assert [row[c] for c in CLASHING] == [before[number][c] for c in CLASHING]
        assert row.n_chars == len(row.text)
    assert kept[0].text == before[0].text and kept[5].text == _text(5) + " [secret]"
    # The full stop before the shared passage stands in both texts too.
    assert kept[3].text == _text(3)[:-1] and kept[4].text == _text(4)[:-1]


def test_run_packs_what_is_left(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {0, 2, 3, 4, 5, 9}


def test_stages_take_empty_tables(spark, documents):
    empty = documents.limit(0)
    assert [f(empty).count() for f in (quality.keep_good, near_texts.one_of_each, repeats.without_repeats)] == [0, 0, 0]


def test_page_words_leave_out_tags_and_scripts(spark):
    pages = spark.createDataFrame([("one <b class=x>two</b> <script>three(a>b)</script>two < four",), (None,), ("",)], "html string")
    assert url_filter.word_shares(pages) == {"one": pytest.approx(1 / 3), "two": pytest.approx(2 / 3)}


def test_a_page_of_unclosed_tags_is_read_in_linear_time(spark):
    pages = spark.createDataFrame([("<" * 1_000_000,), ("<script " * 100_000,)], "html string")
    started = time.monotonic()
    assert url_filter.word_shares(pages) == {}
    assert time.monotonic() - started < 30
