import re
import time
from math import comb

import numpy as np
import pytest
from corpus import documents, rows_of

from promolens.llm import jobs, quality_rules


def brute_traits(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)} if len(set(runs)) < len(runs) else set()
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            n < 50 or 100 * len(inside) > 50 * n)


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_traits_and_verdicts(spark, folder, request):
    root = request.getfixturevalue(folder)
    text = {r["doc_id"]: r["text"] for r in rows_of(spark, root, "documents")}
    got = jobs.quality_verdicts(spark, root).collect()
    assert len(got) == len(text)
    for r in got:
        assert tuple(r)[1:7] == brute_traits(text[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_bound_is_the_exact_binomial_one():
    for rejected, good in ((0, 50), (3, 200), (7, 9)):
        p = quality_rules.false_rejection_bound(rejected, good, 0.05)
        as_few = sum(comb(good, k) * p**k * (1 - p) ** (good - k) for k in range(rejected + 1))
        assert as_few == pytest.approx(0.05, rel=1e-6)
    assert quality_rules.false_rejection_bound(5, 5, 0.05) == 1


def test_bound_over_a_billion_labels_is_quick():
    start = time.perf_counter()
    p = quality_rules.false_rejection_bound(20_000_000, 10**9, 0.05)
    assert time.perf_counter() - start < 1
    # So many labels are as good as normally distributed.
    assert p == pytest.approx(0.02 + 1.6449 * (0.02 * 0.98 / 10**9) ** 0.5, rel=1e-6)


def test_cutoffs_keep_the_risk_on_unseen_documents():
    draw = np.random.default_rng(3)
    broken = 0
    for _ in range(200):
        severity = np.minimum(draw.geometric(0.15, 2000), 100)
        good = np.bincount(severity[:1000], minlength=101)
        bad = np.bincount(draw.integers(5, 101, 300), minlength=101)
        cutoff = quality_rules.certified_cutoffs({"en": np.array([bad, good])}, 0.02, 0.05)["en"]
        broken += (1 - 0.15) ** (cutoff - 1) > 0.02
    assert broken <= 20


def test_bad_documents_go_and_good_ones_stay(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    marked = " ".join(f"word{i}###" for i in range(60))
    docs = documents(spark, [plain] * 400 + [marked] * 50 + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 400), 0) for i in range(449)] + [(449, None, None)], "doc_id long, quality int, toxic int")
    kept = quality_rules.documents_of_quality(docs, labels)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(400))
    assert quality_rules.documents_of_quality(docs, labels.limit(0)).count() == 450
    assert quality_rules.documents_of_quality(docs.limit(0), labels).count() == 0


def test_small_strata_share_a_cutoff():
    good, bad = np.bincount([0] * 100, minlength=101), np.bincount([60] * 10, minlength=101)
    few = {f"l{i}": np.array([bad, good]) for i in range(5)}
    assert quality_rules.certified_cutoffs({"l0": few["l0"]}, 0.02, 0.05) == {quality_rules.OTHERS: 101}
    assert quality_rules.certified_cutoffs(few, 0.02, 0.05) == {quality_rules.OTHERS: 60}
    large = np.array([bad, good * 10])
    assert quality_rules.certified_cutoffs({**few, "en": large}, 0.02, 0.05) == {"en": 60, quality_rules.OTHERS: 60}
