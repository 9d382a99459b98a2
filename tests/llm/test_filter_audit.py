"""Losses of filters in every order against running the filters one after another."""

from __future__ import annotations

import re
from itertools import permutations

from leadflow.llm import filter_audit
from tests.llm.conftest import prose


def plain_losses(docs: list[tuple], labels: list[tuple]) -> dict:
    """Run each order over the documents (doc_id, text, lang)."""
    def fails(doc_id, text) -> set[str]:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {name for name, bad in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs)]) if bad}
    want = {}
    for part in {lang or "" for *_, lang in docs}:
        own = [(i, fails(i, t)) for i, t, lang in docs if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                lost = [(i, bad) for i, bad in left if f in bad]
                left = [(i, bad) for i, bad in left if f not in bad]
                total[f] += len(lost)
                marked = [sum(i is not None and any(l[0] == i and l[k] == 1 for l in labels) for i, _ in lost) for k in (1, 2)]
                want[part, "".join(order), step] = [len(left), len(lost), sum(f in bad for _, bad in own) - len(lost), sum(bad == {f} for _, bad in own), *marked]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    return want


def test_losses_match_filters_run_in_order(spark):
    varied = " ".join(f"w{i}" for i in range(120))
    docs = [(i, [varied + f" {i}", prose(i % 7, 130), "SHOUT " * 120, f"{varied} #{i % 3}", "few words", None][i % 6], ["en", "fr", None][i % 3]) for i in range(60)]
    docs += [docs[0], docs[0], (None, docs[1][1], "en"), (None, "few words", "en"), (3, "another text", "de"), (200, docs[0][1], "fr")]
    labels = [(i, i % 2, i % 5 == 0) for i in range(50)] + [(0, 1, 1), (None, 1, 1), (7, None, None)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    counts = filter_audit.failure_counts(spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, found string, n int"),
                                         spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), filter_audit.F.coalesce("lang", filter_audit.F.lit("")))
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.order_losses(counts, "ABCDE").collect()}
    assert got == plain_losses(docs, labels)
    empty = filter_audit.failure_counts(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int"),
                                        filter_audit.F.lit("all"))
    assert filter_audit.order_losses(empty, "ABCDE").count() == 0
