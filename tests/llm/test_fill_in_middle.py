"""Fill-in-the-middle texts against cutting them with a pattern.

All texts are made up for the tests.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinerank.llm import fill_in_middle

ODD = [None, "", "\n", "\n\n", "no end", "a\nb\nc\n", "é\nαβ\n漢字\n😀\r\n x", "has <M> inside\nline", "<P", "<\nS>\n<", "\0\n\x0b\n\x8a\n",
       "long line " * 9000 + "\nend", "\n" * 5000]


def plain_cut(text, doc_id):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return text, "plain", len(lines), None, None
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    pre, mid, suf = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    new, form = (f"<S>{suf}<P>{pre}<M>{mid}", "spm") if h[3] % 100 < 50 else (f"<P>{pre}<S>{suf}<M>{mid}", "psm")
    return new, form, len(lines), len(pre), len(mid)


def test_texts_are_cut_at_line_ends_and_restored(spark):
    draw = random.Random(2)
    texts = ODD * 3 + ["".join(draw.choice("ab\n\n é漢<SPM>") for _ in range(draw.randrange(60))) for _ in range(300)]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)] + [(4, "no end", "clash")] * 2
    docs = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, fim_form string"))
    out = docs.withColumn("again", fill_in_middle.restored(F.col("fim_text"), F.col("fim_form"))).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.fim_text, r.fim_form, r.n_lines, r.prefix_chars, r.middle_chars) == plain_cut(r.text or "", r.doc_id)
        assert r.again == (r.text or "")
    assert {r.fim_form for r in out} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0).select("doc_id", "text")).count() == 0


@pytest.mark.parametrize("piece", [1, 50])
def test_texts_can_be_looked_at_in_pieces(monkeypatch, piece):
    texts = pa.array(["", "skipped"] + [t or "" for t in ODD])[2:]
    draws = [pa.array(range(k, k + len(texts))) for k in (3, 8)]
    whole = fill_in_middle._cuts.func(texts, *draws)
    monkeypatch.setattr(fill_in_middle, "PIECE", piece)
    assert fill_in_middle._cuts.func(texts, *draws) == whole and len(whole) == len(texts)


def test_marks_find_line_ends():
    """Any byte values: only line feeds end a line."""
    draw = np.random.default_rng(3)
    data = draw.integers(0, 256, 4001).astype(np.uint8)
    data[::9] = 10
    words = np.zeros(501, np.uint64)
    words.view(np.uint8)[:4001] = data
    marks = fill_in_middle.line_ends(words)
    want = np.flatnonzero(data == 10)
    assert (marks.select(np.arange(len(want))) == want).all()
    assert (marks.rank(np.arange(4001)) == np.cumsum(data == 10) - (data == 10)).all()
