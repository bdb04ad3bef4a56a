"""The filter audit against filters applied one after the other.

All texts are made up for the tests.
"""

from fractions import Fraction
from itertools import permutations

from cinerank.llm import filter_audit

DOCS = "doc_id long, text string, source string, documents string, failed string"


def texts():
    plain = " ".join(f"word{i}" for i in range(220))
    return [plain, plain, plain + " #", "short", "short", "SHOUTING " * 250, None, "", "one\ttwo\x0bthree\r\n\xa0 x",
            " ".join(["same"] * 300), plain.replace("word", "WORD"), "a|b", "short", plain + " é" * 10]


def removal(rows, order):
    """Letters of ``order`` with what each removes, by applying it to the rest."""
    seen, fails = {}, {}
    for i, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        seen.setdefault(text or "", i)
    for k, (i, text, _) in enumerate(rows):
        text = text or ""
        words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        fails[k] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": i is not None and seen[text] < i}
    left, steps = set(fails), []
    for letter in order:
        gone = {k for k in left if fails[k][letter]}
        failing = {k for k in fails if fails[k][letter]}
        alone = {k for k in failing if sum(fails[k].values()) == 1}
        left -= gone
        steps.append((len(left), gone, len(failing) - len(gone), len(alone)))
    return steps


def test_steps_and_values_match_applied_filters(spark):
    rows = [(i, t, "a" if i % 3 else None) for i, t in enumerate(texts())]
    rows += [rows[3], (None, "short", "a"), (None, None, None), (90, "short", "")]  # a repeated row, rows without an id
    labels = [(i, i % 2, (i % 5 == 0) * 1) for i in range(10)] + [(3, 0, 1), (None, 1, 1), (4, None, None)]
    found = filter_audit.interaction_audit(filter_audit.failure_tally(
        spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), "ABCDE").collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found}
    assert len(found) == len(got) == 2 * 120 * 5
    good, toxic = ({i for i, *flags in labels if flags[f] == 1} - {None} for f in (0, 1))
    for part in ("", "a"):
        # A copy's first id may lie in another part, so the filters run over all rows.
        shown = {order: removal(rows, order) for order in map("".join, permutations("ABCDE"))}
        own = {k for k, r in enumerate(rows) if (r[2] or "") == part}
        total = {f: sum(len(steps[order.index(f)][1] & own) for order, steps in shown.items()) for f in "ABCDE"}
        for order, steps in shown.items():
            kept = len(own)
            for step, (_, gone, _, _) in enumerate(steps, 1):
                gone = gone & own
                kept -= len(gone)
                row = got[part, order, step]
                assert row[0] == kept and row[1] == len(gone) and row[6] == total[order[step - 1]]
                assert row[4:6] == (sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone))
    whole = removal(rows, "CBADE")
    for step, (_, _, redundant, alone) in enumerate(whole, 1):
        assert sum(got[p, "CBADE", step][2] for p in ("", "a")) == redundant
        assert sum(got[p, "CBADE", step][3] for p in ("", "a")) == alone


def test_solution_is_exact_for_any_number_of_filters():
    for n in (2, 3, 6):
        rows = filter_audit.shapley_solution(n)
        counts = [c * c % 17 * (c > 0) for c in range(1 << n)]
        want = [Fraction(0)] * n
        orders = list(permutations(range(n)))
        for order in orders:
            before = 0
            for i in order:
                want[i] += Fraction(counts[before | 1 << i] - counts[before], len(orders))
                before |= 1 << i
        assert [sum(w * c for w, c in zip(row, counts)) for row in rows] == want


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interaction_audit(filter_audit.failure_tally(none, labels), "ABCDE").count() == 0
