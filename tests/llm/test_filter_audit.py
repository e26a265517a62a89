"""The audit of filter orders against a direct simulation of every order, on small made-up texts."""

import re
from itertools import permutations

import pyarrow as pa

from cinelytics.llm import filter_audit

TEXTS = [
    None, "", " \t", "a", "A b\x0bC  d\n", "É<s> ▁\x85 z ", "Ünï cödé ünï", "x" * 5000, "word " * 250,
    " ".join(f"w{i}" for i in range(400)), " ".join(f"W{i}" for i in range(400)), "a & b", "ab ba ab ba " * 60,
    " ".join(f"w{i}" for i in range(400)), "a & b", "a" * 7 + " " + "a" * 8,
]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "n_words": len(words), "n_distinct": len(set(words)), "n_capitals": len(re.findall("[A-Z]", text)),
        "n_points": len(text), "n_symbols": len(re.findall(r"[#$%&*|]", text)),
    }


def test_counts(monkeypatch):
    assert filter_audit.count_texts(pa.array(TEXTS, pa.string())).to_pylist() == [counts(t) for t in TEXTS]
    assert filter_audit.count_texts(pa.array(TEXTS, pa.string())[3:9]).to_pylist() == [counts(t) for t in TEXTS[3:9]]
    assert filter_audit.count_texts(pa.array([], pa.string())).to_pylist() == []
    monkeypatch.setattr(filter_audit, "_CHUNK", 10)
    assert filter_audit.count_texts(pa.array(TEXTS, pa.string())).to_pylist() == [counts(t) for t in TEXTS]


def test_equal_hashes_are_told_apart(monkeypatch):
    """Words are compared byte by byte, so even a hash that is always the same does no harm."""
    monkeypatch.setattr(filter_audit, "_span_hashes", lambda data, starts, ends: (starts * 0).astype("uint64"))
    assert filter_audit.count_texts(pa.array(TEXTS[:9], pa.string())).to_pylist() == [counts(t) for t in TEXTS[:9]]


def test_every_order(spark):
    languages = ["en", None, ""]
    rows = [(i, text, languages[i % 3], "x", 1) for i, text in enumerate(TEXTS)]
    rows += [rows[9], (None, "a & b", "en", "x", 1)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 14)] + [(2, None, None), (99, 1, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, failed int")
    marked = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels[:14]}

    smallest = {}
    for i, text, *_ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    failed = []
    for i, text, lang, *_ in rows:
        c = counts(text)
        fails = {
            "A": c["n_words"] < 200, "B": 100 * c["n_distinct"] < 50 * c["n_words"],
            "C": 100 * c["n_capitals"] > 3 * c["n_points"], "D": c["n_symbols"] > 0,
            "E": i is not None and smallest[text or ""] < i,
        }
        failed.append((lang or "", {name for name in fails if fails[name]}, *marked.get(i, (False, False))))
    expected, removed = {}, {}
    for part in {"en", ""}:
        for order in permutations("ABCDE"):
            left = [d for d in failed if d[0] == part]
            for step, name in enumerate(order, 1):
                out, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                all_failing = sum(d[0] == part and name in d[1] for d in failed)
                only = sum(d[0] == part and d[1] == {name} for d in failed)
                removed[part, name] = removed.get((part, name), 0) + len(out)
                expected[part, "".join(order), step] = [
                    len(left), len(out), all_failing - len(out), only, sum(d[2] for d in out), sum(d[3] for d in out)
                ]
    result = filter_audit.audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {tuple(r[:3]): list(r[3:]) for r in result.collect()}
    assert found == {key: [*row, removed[key[0], key[1][key[2] - 1]]] for key, row in expected.items()}


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents, labels).collect() == []
