"""Filter audit, hard negatives and language identification against brute force and held-out texts."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from opsmart.llm import filter_audit, hard_negatives, language_id
from opsmart.llm.stored import stored

RNG = random.Random(11)
DOCS = "doc_id long, text string, source string, part string, fails int"  # the last two clash with inner names
SYLLABLES = {"xa": "tha ing wer ous", "xb": "schü ßen ger ein", "xc": "ção nho est lha"}


def prose(lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(RNG.choices(parts, k=RNG.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def audited_rows():
    long = prose("xa", 300)
    texts = [None, "", "one", long, long, "ha " * 80, ("ha " * 80).upper(), " ".join(f"w{i}" for i in range(60)),
             " ".join(f"W{i}" for i in range(60)) + " #", " \t" + " ".join(f"w{i}" for i in range(49)), "x" * 40_000, long, "$ | &", "$ | &"]
    return [(i, t, None if i % 5 == 0 else "web" if i % 2 else "", "p", 9) for i, t in enumerate(texts)]


def removals(rows, labels):
    """The audit by applying the filters to the rows, order by order."""
    texts = [(i, t or "", s or "") for i, t, s, *_ in rows]
    fails = {}
    for i, text, _ in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {f for f, bad in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), any(j < i and other == text for j, other, _ in texts))) if bad}
    out, shares = {}, {}
    for part in {s for _, _, s in texts}:
        for order in permutations("ABCDE"):
            left = {i for i, _, s in texts if s == part}
            for step, name in enumerate(order, 1):
                failing = {i for i, _, s in texts if s == part and name in fails[i]}
                gone, left = left & failing, left - failing
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(failing - gone), sum(fails[i] == {name} for i in failing),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
    return {key: (*counts, shares[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_filter_audit_equals_applying_the_filters_in_every_order(spark, audited_rows):
    labels = {0: (1, 0), 3: (1, 1), 4: (1, None), 5: (0, 1), 8: (None, 1), 11: (1, 0)}
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(99, 1, 1), (3, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(audited_rows, DOCS).repartition(3)
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in filter_audit.COUNTS)
             for r in filter_audit.audit_filters(docs, known).collect()}
    assert found == removals(audited_rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), known).count() == 0


def mined(rows, positives=5, negatives=5):
    """Hard negatives by comparing every anchor with every row."""
    usable = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for own, label, anchor in usable:
        if own % 10:
            continue
        ranked = sorted((-int(anchor @ v), i, other) for i, other, v in usable if i != own)
        for top, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            window = [r for r in ranked if r[2] != label and 80 * -top <= 100 * -r[0] <= 100 * -top][:negatives]
            out |= {(own, positive, rank, i, -top, -score) for rank, (score, i, _) in enumerate(window, 1)}
    return out


@pytest.mark.parametrize("rows_in_block, rows_kept", [(7, 1 << 18), (7, 20), (4096, 1 << 18)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, rows_in_block, rows_kept):
    monkeypatch.setattr(hard_negatives, "ROWS_IN_BLOCK", rows_in_block)
    monkeypatch.setattr(hard_negatives, "ROWS_KEPT", rows_kept)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=20)
    rows = [(i, [float(x) for x in np.round(centre + rng.normal(size=20), 1)], int(rng.integers(3))) for i in range(200)]
    rows += [(i + 200, rows[i][1], rows[i + 1][2]) for i in range(60)]  # ties
    rows += [(300, None, 1), (301, rows[0][1], None), (310, [None] * 20, 1), (320, [float("nan")] * 20, 1),
             (330, [float("inf")] * 20, 1), (340, [0.0] * 20, 2), (350, rows[0][1], 77)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string").repartition(3)
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = mined(rows)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 200
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_best_rows_of_each_group():
    rows = np.array([[1, 2, 1, 1, 2], [0, 0, 0, 1, 0], [7, 8, 5, 6, 9], [3, 4, 3, 1, 9]])
    assert sorted(hard_negatives._first_of_groups(rows, 1).T.tolist()) == [[1, 0, 5, 3], [1, 1, 6, 1], [2, 0, 9, 9]]
    assert hard_negatives._first_of_groups(rows[:, :0], 1).shape == (4, 0)


def test_large_records_are_stored_a_few_together(spark):
    block = F.expr("cast(array_join(transform(sequence(1, 8000), x -> sha2(concat(id, '-', x), 512)), '') as binary)")
    table = stored(spark.range(0, 64, 1, 1).select("id", block.alias("block")), large_records=True)
    groups = [pq.ParquetFile(path.removeprefix("file:").replace("///", "/")).metadata for path in table.inputFiles()]
    assert max(g.row_group(i).num_rows for g in groups for i in range(g.num_row_groups)) < 40 and table.count() == 64


def test_languages_of_texts_not_learnt_from(spark):
    rows = [(i, prose(lang, RNG.choice([3, 30, 400])), lang) for i, lang in enumerate(RNG.choices(list(SYLLABLES), k=240))]
    odd = [(900, None, "xa"), (901, "", None), (902, "12 – 34 !", "xb"), (903, prose("xb", 400_000).upper(), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").repartition(3)
    model = language_id.fit_language_model(docs.where("doc_id % 4 != 1"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    held_out = [(i, lang) for i, _, lang in rows if i % 4 == 1]
    assert sum(found[i].lang_pred == lang for i, lang in held_out) >= 0.98 * len(held_out)
    assert [found[i].lang_pred for i in range(900, 904)] == ["und", "und", "und", "xb"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_long_texts_score_as_their_whole(monkeypatch):
    texts = [prose("xa", 500), "a", prose("xb", 2)]

    def buckets_of(i):
        return sorted(np.concatenate([bucket[bounds[i] : bounds[i + 1]] for bucket, bounds in language_id.ngrams(texts, 1024)]))

    whole = [buckets_of(i) for i in range(3)]
    monkeypatch.setattr(language_id, "PIECE", 64)
    assert [buckets_of(i) for i in range(3)] == whole
