"""The text operators against plain brute force, on small made-up documents with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from cinelytics.llm import (
    contamination,
    languages,
    line_templates,
    packing,
    passages,
    quality_model,
    quality_rules,
    repeated_bytes,
    simhash,
    token_counts,
)
from cinelytics.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, first int"
WORDS = [f"{a}{b}{c}" for a in "bdkmnst" for b in "aeiou" for c in "lmnrs"]


def prose(seed: int, words: int) -> str:
    """Made-up text; different seeds share few word pairs."""
    return " ".join(WORDS[(seed * 7919 + i * i * (seed + 3) + i) % len(WORDS)] for i in range(words))


LONG = prose(1, 4000)
TEXTS = [
    None, "", " ", "\n\n", "a", "A  b \n c", "a▁  b", "É<s> x▁y\t\x85 z ", "<|endoftext|>", "Ünï cödé 12",
    LONG, LONG, LONG.replace("bal", "bel", 1), prose(2, 120), prose(2, 120) + " end", prose(3, 60),
    prose(4, 300) + "\n" + prose(2, 120), "same line of five words here\n" * 30, "x" * 3000, "ab" * 700,
]


@pytest.fixture(scope="module")
def documents(spark):
    """All texts with ids, then a repeated row and a row without an id; extra columns clash."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", 0, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[13], (None, prose(3, 60), None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(df):
    return [(r.doc_id, r.text or "") for r in df.collect()]


def test_token_counts(documents, none):
    import sentencepiece

    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    got = Counter(map(tuple, token_counts.count_tokens(documents, model, 100).collect()))
    counts = [(d, len(t.encode()), len(whole.encode(t))) for d, t in texts_of(documents)]
    assert got == Counter((*c, c[2] > 100) for c in counts)
    assert token_counts.count_tokens(none, model).collect() == []


def test_packing_round_trip(documents, none):
    import numpy as np
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    whole = Tokenizer.from_file(file)
    pieces = packing.pack_documents(documents, file, 256).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    expected = Counter()
    for doc_id, text in texts_of(documents):
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 256):
            expected[doc_id, start, zlib.crc32(ids[start : start + 256].tobytes()), len(ids)] += 1
    assert Counter((p.doc_id, p.start, p.ids_crc32, p.doc_tokens) for p in pieces) == expected
    assert packing.pack_documents(none, file).collect() == []


def test_packs_hold_every_piece_once():
    counts = {2048: 3, 1500: 5, 700: 9, 40: 1000, 1: 7}
    packs = packing.plan_packs(counts, 2048)
    placed = Counter()
    for many, lengths in packs:
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] += many
    assert placed == Counter(counts)


def linked(nodes, close):
    """Each node's smallest reachable node, by brute force."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if close(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_near_duplicates(documents, none):
    got = simhash.near_duplicates(documents).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got if r.doc_id is not None}
    least = linked(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == least
    assert [r.component_id for r in got if r.doc_id is None] == [None] and len(got) == len(TEXTS) + 2
    assert simhash.near_duplicates(none).collect() == []


def test_crowded_buckets_lose_no_link(spark):
    base = 0x0123456789ABCDEF
    prints = {base} | {base ^ (1 << i) ^ (1 << j) ^ (7 << k) for i in range(9) for j in range(9) for k in (0, 20)}
    nodes = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame(list(nodes.items()), "node long, fingerprint long")
    found = connected_components(simhash.close_fingerprints(table, 2)).collect()
    least = linked(list(nodes), lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= 2)
    assert {r.node: r.component for r in found} == {n: c for n, c in least.items() if n != c}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(7, 7), (None, 3)], "a long, b long")
    found = connected_components(links).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(1, 61)}


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_bytes(documents, none, length):
    texts = [(d, t.encode()) for d, t in texts_of(documents)]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        kept = bytes(c for c, gone in zip(text, mask) if not gone)
        expected[doc_id, len(text), sum(mask), len(re.findall(b"\1+", bytes(mask))), kept] += 1
    got = repeated_bytes.remove_repeats(documents, length).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected
    assert repeated_bytes.remove_repeats(none, length).collect() == []


def test_contamination(spark, documents, none):
    items = [(1, prose(2, 120)[40:300]), (2, "cödé"), (3, None), (4, "!"), (5, "Same line of"), (6, "É"), (1, prose(3, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    expected = []
    for doc_id, text in texts_of(documents):
        words, hit, found = split(text), set(), set()
        for gram, of in windows.items():
            for i in range(len(words) - len(gram) + 1):
                if tuple(words[i : i + len(gram)]) == gram:
                    hit.update(range(i, i + len(gram)))
                    found |= of
        expected.append((doc_id, len(words), len(hit), tuple(sorted(found))))
    got = contamination.find_passages(documents, benchmark).select(
        "doc_id", "n_words", contamination.covered_words("spans"), "items"
    )
    assert Counter((*r[:3], tuple(sorted(r[3]))) for r in got.collect()) == Counter(expected)
    kept = contamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == sum(not e[3] for e in expected)
    assert contamination.find_passages(none, benchmark).collect() == []
    assert contamination.drop_contaminated(documents, benchmark.limit(0)).count() == documents.count()


def test_rule_counts(documents, none):
    expected = Counter()
    for doc_id, text in texts_of(documents):
        words = re.findall("[^\x20\x09-\x0D]+", text)
        starts = defaultdict(list)
        for i in range(len(words) - 2):
            starts[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for at in starts.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        counts = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        expected[doc_id, *counts, len(words) < 50 or 100 * len(repeated) > 50 * len(words)] += 1
    got = quality_rules.judge_quality(documents)
    assert Counter(tuple(r)[:7] for r in got.collect()) == expected
    assert quality_rules.judge_quality(none).collect() == []


def test_verdicts_follow_the_votes():
    fine, unsure = (2, 2, 2, 2, 2, 2), (2, 1, 2, 2, 2, 2)
    one_fault, another = (0, 2, 2, 2, 2, 2), (2, 0, 2, 2, 2, 2)
    quality = quality_rules.posteriors({fine: 900, one_fault: 50, another: 30, unsure: 20})
    assert quality[fine] > 0.9 and quality[unsure] > 0.5
    assert quality[one_fault] < 0.5 and quality[another] < 0.5


def test_classifier_on_held_out_labels(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality_model.classify_quality(documents, labels.where("doc_id % 2 = 0"))
    held_out = judged.join(labels.where("doc_id % 2 = 1").selectExpr("doc_id", "quality = 1 as good"), "doc_id")
    assert held_out.where("kept = good").count() >= 0.95 * held_out.count()


def test_classifier_on_odd_rows(spark, documents, none):
    labels = spark.createDataFrame([(9, 1), (16, 0), (17, None)], "doc_id long, quality int")
    assert quality_model.classify_quality(documents, labels).count() == documents.count()
    assert quality_model.classify_quality(documents, labels.limit(0)).where("kept is null").count() == 0
    assert quality_model.classify_quality(none, labels).collect() == []


def test_line_templates(spark):
    ten = "one two three four five six seven eight nine ten"
    rows = [  # made-up log lines
        (1, f"user 17 logged in at 12:30\nshort line\n{ten}"),
        (2, f"user 9 logged in at 08:15\nshort line\n{ten.replace('ten', 'end')}\nonly here are these words"),
        (3, None), (None, f"{ten}\nlast"),
    ]
    cleaned = line_templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=2)
    assert {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in cleaned.collect()} == {
        (1, rows[0][1], 3, 0), (2, "only here are these words", 4, 3), (3, None, 0, 0), (None, "last", 2, 1),
    }


def dropped_lines(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.n_dropped for r in line_templates.drop_repeated_lines(table, min_documents=2).collect()}


def test_words_may_vary_anywhere_in_a_line(spark):
    words = prose(11, 20).split(" ")
    other = [*words[:5], "here", *words[6:14], "there", *words[15:]]
    assert dropped_lines(spark, [" ".join(words), " ".join(other)]) == {0: 0, 1: 1}


def test_one_leaf_holds_several_templates(spark):
    tails = [prose(20 + i, 9) for i in range(6)]
    texts = [f"all begin alike {tail} {end}" for tail in tails for end in ("one", "two")]
    assert dropped_lines(spark, texts) == {i: i % 2 for i in range(12)}


def test_many_templates_in_one_block_take_few_rounds(spark, monkeypatch):
    stored = []
    materialize = line_templates.materialize
    monkeypatch.setattr(line_templates, "materialize", lambda df, name: stored.append(name) or materialize(df, name))
    names = [a + b for a in "abcdef" for b in "ghijk"]
    line = lambda name, end: " ".join(["sold", "to", "the", "firm", "of", *(name + x for x in "pqrst"), end])
    texts = [(i, "\n".join(line(name, end) for name in names)) for i, end in enumerate(["today", "again"])]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    cleaned = line_templates.drop_repeated_lines(table, min_documents=2)
    assert {r.doc_id: r.n_dropped for r in cleaned.collect()} == {0: 0, 1: len(names)}
    assert stored.count("line-pairs") <= 5


def test_short_lines_repeat_only_as_a_whole(spark):
    assert dropped_lines(spark, ["All rights reserved.\n\nPage 1", "All rights reserved.\n\nPage 2"]) == {0: 0, 1: 1}


def test_lines_of_odd_rows(documents, none):
    assert line_templates.drop_repeated_lines(documents).count() == documents.count()
    assert line_templates.drop_repeated_lines(none).collect() == []


def test_languages(spark, sf001, documents):
    texts = spark.read.parquet(f"{sf001}/documents.parquet")
    model = languages.train(texts.where("doc_id % 2 = 0"))
    rows = texts.where("doc_id % 2 = 1").selectExpr("doc_id", "lang", "text", "source host", "string(null) declared", "string(null) suffix")
    found = languages.identify(rows, model)
    assert found.where("language = lang").count() >= 0.98 * found.count()
    odd = documents.selectExpr("doc_id", "text", "source host", "lang declared", "string(null) suffix")
    assert languages.identify(odd, model).where("probability between 0 and 1").count() == documents.count()
    assert languages.identify(odd.limit(0), model).collect() == []
    assert languages.identify(odd, languages.train(documents.limit(0))).count() == documents.count()


def test_repeated_passages(spark, none):
    shared, edited = prose(5, 70), prose(6, 100).split(" ")
    edited[50] = "changed"
    rows = [
        (1, f"{prose(7, 90)} {shared} {prose(8, 40)}"), (2, f"{prose(9, 30)} {shared}"), (3, prose(10, 200)),
        (4, prose(6, 100)), (5, " ".join(edited)), (6, None), (7, "few words"),
    ]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_doc_id) for r in found} == {(1, 2), (2, 1), (4, 5), (5, 4)}
    assert {(r.doc_id, r.first_word, r.n_words) for r in found if r.doc_id < 3} == {(1, 90, 70), (2, 30, 70)}
    assert passages.repeated_passages(none).collect() == []


def test_passages_with_one_changed_word(spark):
    changes = {"replaced": lambda w, i: w[:i] + ["changed"] + w[i + 1 :], "inserted": lambda w, i: w[:i] + ["more"] + w[i:], "deleted": lambda w, i: w[:i] + w[i + 1 :]}
    rng, rows = random.Random(1), []
    text = lambda n: rng.choices(WORDS, k=n)
    for size in (50, 55, 60, 70, 80, 90):
        for change in changes.values():
            passage = text(size)
            for copy in (passage, change(passage, size // 2)):
                rows.append((len(rows), " ".join(text(60) + copy + text(60))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_doc_id) for r in found} == {(i, i ^ 1) for i in range(len(rows))}
    assert all(abs(r.first_word - 60) <= 1 and r.n_words >= 50 for r in found)


def test_similar_passages_always_share_a_signature():
    """Made-up passages of 50 words in other surroundings, with one word replaced, added or left out."""
    rng = random.Random(17)
    word = lambda: f"w{rng.randrange(5000)}"
    text = lambda n: [word() for _ in range(n)]
    length = 50 - passages.SHINGLE_WORDS + 1
    run = passages.unbroken(length, 0.8)
    for i in range(900):
        passage, at = text(50), 20 + i % 10
        other = passage[:at] + [[word()], [word(), passage[at]], []][i % 3] + passage[at + 1 :] + text(i % 3 // 2)
        sides = [passages.shingles(" ".join(text(40) + p + text(40))) for p in (passage, other)]
        owner, signature, _ = passages.signatures(sides, length, run)
        assert set(signature[owner == 0]) & set(signature[owner == 1]), i


def test_common_phrases_hide_no_passage(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    common = [text(20) for _ in range(3)]
    rows = [(i, f"{text(70)} {common[i % 3]} {text(70)}") for i in range(300)]
    passage = " ".join(common)
    rows += [(300 + i, f"{text(70)} {passage} {text(70)}") for i in range(2)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} == {(300, 70, 60), (301, 70, 60)}


def test_recall_of_passages_against_brute_force(spark):
    """Of the pairs with 50 words at a similarity of 0.8 or more, nine in ten are found at least."""
    rng, texts = random.Random(3), []
    for i in range(120):
        passage = rng.choices(WORDS, k=60 + i % 60)
        edited = [w if rng.random() > 0.03 else "changed" for w in passage]
        texts += [rng.choices(WORDS, k=30) + part + rng.choices(WORDS, k=30) for part in (passage, edited)]

    def alike(a, b):
        sets = [[frozenset(zip(*[t[i + k : i + k + 46] for k in range(5)])) for i in range(len(t) - 49)] for t in (a, b)]
        return any(len(x & y) >= 0.8 * len(x | y) for i, x in enumerate(sets[0]) for y in sets[1][max(0, i - 3) : i + 4])

    expected = {i for i in range(0, len(texts), 2) if alike(texts[i], texts[i + 1])}
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.other_doc_id == r.doc_id ^ 1 for r in found)
    assert 60 < len(expected) < 120
    assert len(expected & {r.doc_id for r in found}) >= 0.9 * len(expected)


def test_passages_of_odd_rows(spark, documents):
    """Whole copies are passages, repeated rows count once, and a row may lack an id."""
    found = {(r.doc_id, r.first_word, r.n_words, r.other_doc_id) for r in passages.repeated_passages(documents).collect()}
    last = max(i for i, t in enumerate(TEXTS) if t == LONG)
    whole = {(10, 0, 4000, last), (11, 0, 4000, 10), (15, 0, 60, None), (None, 0, 60, 15)}
    assert whole <= found
    assert {(13, 0, 120), (14, 0, 120)} <= {f[:3] for f in found}
    assert any(doc_id == 16 and first <= 300 and first + n >= 420 for doc_id, first, n, _ in found)
    rows = [(1, prose(2, 120), 5, "x"), (1, prose(2, 120), 5, "x"), (2, None, 1, None)]
    clashing = spark.createDataFrame(rows, "doc_id long, text string, key int, signature string")
    assert passages.repeated_passages(clashing).collect() == []


def test_lines_that_two_documents_share_by_chance(spark):
    rows = [(i, text, 0, "x") for i, text in enumerate(["I want to go there", "I want to go home", "f() {\n}", "g() {\n}"])]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, _id string")
    cleaned = line_templates.drop_repeated_lines(table).collect()
    assert {(r.doc_id, r.text, r.n_dropped, r["_id"]) for r in cleaned} == {(i, text, 0, "x") for i, text, *_ in rows}


def test_one_of_each_group_of_copies_stays(spark):
    same, other = prose(2, 120), prose(3, 60)
    rows = [(3, same), (5, same), (5, other), (7, "end"), (7, "end"), (None, "none"), (None, "none"), (None, same), (8, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(map(tuple, corpus_pipeline.keep_one_of_each(spark, table, "").collect()))
    assert kept == Counter([(3, same), (5, other), (7, "end"), (None, "none"), (None, same), (8, None)])


def test_pipeline_stages_on_odd_rows(spark, sf001, documents, none):
    """Clashing columns, repeated rows and nulls pass through, and so does an empty table."""
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, sf001).columns == documents.columns
        assert stage(spark, none, sf001).collect() == []


def test_pipeline_stages(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == documents.columns
    assert 0.5 * documents.count() < kept.count() < documents.count()
