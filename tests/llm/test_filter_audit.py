"""Filter audit against applying the filters one after another in every order."""

import re
from collections import defaultdict
from itertools import permutations

from spendsight.llm.filter_audit import audit_filters


def _plain(docs, labels):
    parts = defaultdict(list)
    for d in docs:
        text = d.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = [o for o in docs if d.doc_id is not None and o.doc_id is not None and o.doc_id < d.doc_id
                   and (o.text or "") == text]
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": bool(earlier)}
        own = [r for r in labels if r[0] is not None and r[0] == d.doc_id]
        parts[d.source or ""].append(({f for f in fails if fails[f]}, any(r[1] == 1 for r in own), any(r[2] == 1 for r in own)))
    out = {}
    for part, rows in parts.items():
        share, steps = defaultdict(int), {}
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                share[f] += len(gone)
                steps[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1] for r in gone), sum(r[2] for r in gone))
        out |= {k: (*v, share[k[1][k[2] - 1]]) for k, v in steps.items()}
    return out


def test_all_orders_equal_plain_filtering(spark, odd_docs, no_docs):
    prose = " ".join(f"w{i}" for i in range(60))
    more = spark.createDataFrame(
        [(10, prose + " #", "en", "a"), (11, "LOUD " * 60, "en", "a"), (12, prose, "en", ""), (None, prose, "en", "b"),
         (None, None, "en", "b"), (13, prose + " &", "en", "a"), (9, prose + " &", "de", "b")],
        "doc_id long, text string, lang string, source string")
    docs = odd_docs.select(more.columns).union(more)
    labels = [(1, 1, 0), (2, 0, 1), (3, None, None), (10, 1, 1), (10, 0, 0), (None, 1, 1), (12, 1, None), (4, 1, 0)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, table).collect()}
    assert got == _plain(docs.collect(), labels)
    assert audit_filters(no_docs, table).count() == 0
    assert audit_filters(odd_docs, table.where("false")).agg({"good_lost": "sum"}).first()[0] == 0
