"""Corpus operators against brute force and round trips.

All texts, names and numbers are made up for the tests.
"""

import io
import os
import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinerank.llm import (chat, decontaminate, lm_scoring, mixing, quality, simhash, surrogates,
                          token_counts, warc)
from cinerank.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, component string"
WORDS = [a + b + c for a in ("ba", "to", "ri", "lo") for b in ("men", "sul", "kar", "") for c in ("da", "pe", "o")]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 400)
    return [long, long, long.replace("bamen", "Bamen", 3), long + " extra", prose(2, 80), None, "", " \n\t", "one",
            "one two", prose(3, 120) + "\n" + prose(4, 30), prose(5, 60) + "\n" + prose(4, 30), prose(6, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i == 4 else "xx", f"s{i % 3}" if i % 4 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def plain_simhash(text):
    words = (text or "").lower().split()
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(n, linked):
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_simhash_groups(docs, none, texts):
    marks = [plain_simhash(t) for t in texts]
    want = components(len(marks), lambda i, j: (marks[i] ^ marks[j]).bit_count() <= 3)
    rows = {r.doc_id: r for r in simhash.simhash_components(docs).collect()}
    assert [rows[i].bits % 2**64 for i in range(len(texts))] == marks
    assert [rows[i].component_id for i in range(len(texts))] == want
    assert simhash.simhash_components(none).count() == 0


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    draw = random.Random(3)
    marks = list({sum(1 << b for b in draw.sample(range(64), 4)) for _ in range(60)}
                 | {draw.getrandbits(64) for _ in range(20)})
    monkeypatch.setattr(simhash, "CELL_LIMIT", 4)
    nodes = spark.createDataFrame([(i, m - 2**64 * (m >> 63)) for i, m in enumerate(marks)], "node long, bits long")
    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(nodes)).collect()}
    want = components(len(marks), lambda i, j: (marks[i] ^ marks[j]).bit_count() <= 3)
    assert [found.get(i, i) for i in range(len(marks))] == want


def template_lines(n):
    """Variants of one made-up notice, most of them alike only to some others."""
    draw = random.Random(31)
    words = [prose(32 + i, 1)[::-1] + str(i) for i in range(200)]
    notice = [draw.choice(words) for _ in range(14)]
    return sorted({" ".join(draw.choice(words) if draw.random() < 0.12 else w for w in notice) for _ in range(n)})


def alike_pairs(lines):
    sets = [{line[i:i + 5] for i in range(len(line) - 4)} for line in lines]
    owners = {}
    for i, own in enumerate(sets):
        for shingle in own:
            owners.setdefault(shingle, []).append(i)
    for i, own in enumerate(sets):
        both = Counter(j for shingle in own for j in owners[shingle] if j < i)
        yield from ((j, i) for j, n in both.items() if n >= 0.8 * (len(own) + len(sets[j]) - n))


def test_edited_benchmark_copies(spark, none):
    item, other = prose(21, 40), prose(22, 40)
    words = item.split()
    edited = " ".join(w for i, w in enumerate(words) if i % 9 != 4).upper()
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    rows = [(1, f"{other} {item}, {other}"), (2, f"{other} {edited}"), (3, other), (4, None), (5, " ".join(words[:10]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()} == {(1, 7), (2, 7)}
    assert decontaminate.contaminated(none, items).count() == 0


@pytest.mark.parametrize("beside", [0, 1, 3])
def test_copies_with_every_fifth_word_changed(spark, beside):
    """Exact copies in other documents don't hide an edited one."""
    item = [f"w{i}" for i in range(40)]
    edited = " ".join("changed" if i % 5 == 2 else w for i, w in enumerate(item))
    rows = [(0, f"{prose(23, 50)} {edited} {prose(24, 50)}")] + [(i + 1, " ".join(item)) for i in range(beside)]
    out = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: r.score for r in out.collect()} == {0: 24} | {i + 1: 40 for i in range(beside)}


def test_no_alignment_is_lost_by_the_lookup():
    """Random edits around the least score give what aligning everything gives."""
    draw = random.Random(5)
    items = [(n, prose(100 + n, n)) for n in (1, 2, 5, 7, 12, 13, 30, 31)]
    held = decontaminate.Items(items)
    held.choose(np.array([draw.randrange(3) for _ in held.codes]))
    copies = 0
    for _ in range(400):
        n, item = draw.choice(items)
        rate = draw.choice([0, 0.1, 0.2, 0.3])
        words = [out for w in item.split() for out in
                 (draw.choice([[], ["other"], [w, "more"]]) if draw.random() < rate else [w])]
        text = f"{prose(draw.random(), 20)} {' '.join(words)} {prose(draw.random(), 20)}"
        found = np.array([held.ids.get(w, -1) for w in decontaminate.words_of(text)])
        scores = {name: decontaminate.alignment(words, found)[0] for name, words in zip(held.names, held.words)}
        want = {k: s for k, s in scores.items() if s >= min(max(k / 2, 6), k)}
        assert {name: score for name, score, _, _ in held.matches(text)} == want
        copies += len(want)
    assert copies > 200


def test_mix_stays_within_a_block_of_its_shares(spark, none):
    shares = {"a": 5, "b": 3, "c": 2, mixing.REST: 1}
    slots = mixing.schedule(shares)
    seen = Counter()
    for t, name in enumerate(slots * 3, 1):
        seen[name] += 1
        assert all(abs(seen[s] - t * share / 11) < 1 for s, share in shares.items())
    rows = spark.range(3000).selectExpr("id doc_id", "elt(1 + id % 4, 'a', 'b', 'z', null) source", "'x' mix_slot")
    out = mixing.interleave(rows, shares).collect()
    assert sorted(r.doc_id for r in out) == list(range(3000))
    assert len({r.mix_position for r in out}) == 3000
    assert mixing.interleave(none).count() == 0


@pytest.mark.parametrize("sizes", [[60] * 2000, [3000, 900, 400] + [70] * 1500 + [5] * 700])
def test_every_one_of_many_sources_keeps_its_share(spark, monkeypatch, sizes):
    """Counts after every slot, for sources too small for a slot in each period."""
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 1)
    docs = spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "s long, n long").select(
        F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("doc_id"), F.when(F.col("s") > 0, F.concat(F.lit("s"), "s")).alias("source"))
    streams, shares = mixing.tempered_streams(docs)
    members = Counter(r.stream for r in streams.collect())
    out = mixing.interleave(docs).groupBy("source", "mix_stream").agg(F.sort_array(F.collect_list("mix_slot")).alias("slots")).collect()
    assert sorted(len(r.slots) for r in out) == sorted(sizes) and len({t for r in out for t in r.slots}) == sum(sizes)
    for r in out:
        share = shares[r.mix_stream] / sum(shares.values()) / members[r.mix_stream]
        at, n = np.array(r.slots), np.arange(len(r.slots))
        # Just before and just after each of its slots, the source is farthest from its share.
        assert (np.abs(at * share - n) < 1).all() and (np.abs((at + 1) * share - n - 1) < 1).all()


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>é"), (2, None, "<p>é"), (3, "u", None), (4, "v", ""), (5, "w", "x" * 300_000)]
    paths = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/w")
    rows = {r.page_id: r for r in warc.read_archives(paths).collect()}
    assert all(r.intact and r.payload_bytes == len((pages[i - 1][2] or "").encode()) for i, r in rows.items())
    assert {i: r.refers_to for i, r in rows.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    assert rows[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    whole = warc.record(1, "u", b"payload", None, "d")
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(whole + whole[:50])))


def test_surrogates_keep_identity_and_format(spark):
    text = "Mail ann.b@firm.com, call +1 (988) 555-2485; card 4041-8949-7460-8795; Mrs. Anna Smith."
    rows = [(1, text), (2, "again ANN.B@firm.com and Mrs SMITH"), (3, "nothing here"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r for r in surrogates.pseudonymized(docs, b"k").collect()}
    assert [out[i].n_replaced for i in (1, 2, 3, 4)] == [5, 2, 0, 0] and out[4].text is None
    mail = out[1].text.split()[1].rstrip(",")
    assert mail in out[2].text and mail != "ann.b@firm.com" and "Smith" not in out[1].text
    names = spark.createDataFrame([("last-f", w) for w in WORDS] + [("first-n", w) for w in WORDS], "kind string, value string")
    attempts = {(r.kind, r.value): r.attempt for r in surrogates.clashing_values(names, b"k").collect()}
    new = [(r.kind, surrogates.surrogate(b"k", *r, attempts.get(tuple(r), 0))) for r in names.collect()]
    assert len(set(new)) == len(new)
    assert surrogates.pseudonymized(docs.limit(0), b"k").count() == 0


def test_values_of_a_full_format_get_distinct_surrogates():
    """All addresses of four single digits occur, so only a permutation can tell them apart."""
    old = [f"{a}.{b}.{c}.{d}" for a in range(10) for b in range(10) for c in range(10) for d in range(10)]
    new = [surrogates.surrogate(b"k", "ip", v) for v in old]
    assert sorted(new) == sorted(old) and not any(a == b for a, b in zip(old, new))
    for kind, values in (("ssn", range(100_000_000, 100_002_000)), ("phone", range(4930123000, 4930125000)),
                         ("card", range(4000_0000_0000_0000, 4000_0000_0000_2000)), ("secret", range(100_000, 102_000))):
        found = {surrogates.surrogate(b"k", kind, str(v)) for v in values}
        assert len(found) == 2000 and {len(f) for f in found} == {len(str(values[0]))}


@pytest.mark.parametrize("before, value, after", [
    ('{"password": "', "hunter2xyz", '"}'), ('"api_key": "', "q7x9w2k4", '"'), ('SECRET_KEY = "', "zz81kfo2", '"'),
    ("aws_secret_access_key = ", "wJalrXU7ab", " end"), ("host ", "2001:db8:0:0:8:800:200c:417a", " up"), ("at ", "fe80::1ff:fe23:4567", "."),
    ("pay DE", "89 3704 0044 0532 0130 00", " now"), ("Dr. ", "Anna Smith", " came"), ("Prof. ", "Miller", " left"), ("so ", "Susan Miller", " said")])
def test_more_kinds_of_personal_data(before, value, after):
    """Values made up for the test; a long text stands before them."""
    new, count = surrogates.rewrite("word " * 50_000 + before + value + after, b"k", {})
    new = new[250_000:]
    assert count and new.startswith(before) and new.endswith(after)
    inner = new[len(before):len(new) - len(after)]
    assert inner != value and not set(value.split()) & set(inner.split()) - {"00"}
    if "DE" in before:
        digits = inner.replace(" ", "")
        assert int(digits[2:] + "1314" + digits[:2]) % 97 == 1
    assert surrogates.rewrite("at 12:30:45 the token was lost, secretly: nothing", b"k", {})[1] == 0


def test_repeated_names_and_capital_labels_are_replaced():
    """The people and secrets are made up for the test."""
    text = "Smith wrote. Mrs. Anna Smith called. Smith said ANNA, not the smith or Smithson, asked Mr. Smith. Smith's reply"
    new, count = surrogates.rewrite(text, b"k", {})
    first, last = new.split("Mrs. ")[1].split()[:2]
    him = new.split("Mr. ")[1].split(".")[0]
    assert new == (f"{last} wrote. Mrs. {first} {last} called. {last} said {first.upper()}, not the smith or Smithson, "
                   f"asked Mr. {him}. {him}'s reply") and count == 7
    assert not {"Anna", "Smith"} & {first, last, him}
    double = surrogates.rewrite("Ms Berg-Stone left. Stone and Berg-Stone", b"k", {})[0].split()
    assert double[1] == double[3] == double[5] != "Stone"
    for label in ("PASSWORD=", "API_KEY=", "Token: ", "password="):
        new, count = surrogates.rewrite(f"{label}hunter2xyz", b"k", {})
        assert count == 1 and new.startswith(label) and "hunter2xyz" not in new


def test_only_maximal_conversations_stay(spark):
    said = ["hi", "hello", "how", None, "bye"]
    rows = [(c, t, "user", said[t]) for c, n in ((1, 2), (2, 5), (3, 5), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, None, "<|im_end|> other"), (5, 1, None, "<|im_end|> other"), (6, None, None, None)]
    out = {r.conv_id: r for r in chat.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(out) == [2, 5, 6] and out[2].turns == 5
    assert out[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>unknown\n< |im_end|> other<|im_end|>\n"


def test_scores_match_plain_counts(docs, none, texts):
    tokens = [(t or "").lower().split() + [""] for t in texts]
    held = [lm_scoring.is_held_out(i) for i in range(len(texts))]
    counts = Counter(w for words, h in zip(tokens, held) if not h for w in words)
    size = sum(counts.values())
    rows = {r.doc_id: r for r in lm_scoring.score_documents(docs).collect()}
    for i, words in enumerate(tokens):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(counts[w] > 0 for w in words), size)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (size + len(counts) + 1)) for w in words))
        assert r.score < 0
    assert lm_scoring.score_documents(none).count() == 0


def test_token_counts_match_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    counter = token_counts.counter(open(path, encoding="utf-8").read())
    for text in [t or "" for t in texts] + ["ΑΣ Straße <|endoftext|>I'll 12 ½ 漢字かな\x85 don't!!", "a" * 5000]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert token_counts.token_counts(docs, path).count() == len(texts)


def test_quality_rules(docs, none):
    text = "a b c d\na b c d\n\n#x a b c"
    assert quality.text_rules(text.encode()) == (12, 13, 1, 1, 11)
    assert quality.text_rules(None) == (0, 0, 0, 0, 0)
    rows = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    assert len(rows) == docs.count() and not rows[5].kept and rows[5].base_failed
    assert quality.quality_verdicts(none).count() == 0


def sentences(draw, n):
    """Made-up prose with an order: small words stand between longer ones."""
    out = []
    for _ in range(n):
        words = [w for _ in range(draw.randrange(2, 5)) for w in (
            draw.choice(("the", "a", "this")), draw.choice(WORDS), draw.choice(("of", "is", "and")), draw.choice(WORDS) + draw.choice(("", ",")))]
        out.append(" ".join(words).capitalize() + ".")
    return " ".join(out)


def test_words_in_no_order_are_rejected(spark):
    draw = random.Random(41)
    rows = [(i, sentences(draw, 25), "xx" if i % 2 else None) for i in range(300)]
    for i in range(0, 20):
        words = rows[i][1].split()
        draw.shuffle(words)
        rows.append((1000 + i, " ".join(words), rows[i][2]))
    rows += [(2000, sentences(draw, 25).upper(), "xx"), (None, "short", "xx"), (2001, None, "yy")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, _rejected long")
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert len(kept & set(range(300))) >= 297 and not {2000, 2001} & kept and None in kept
    assert len(kept & set(range(1000, 1020))) <= 2
