"""Metric values from small made-up score tables with known answers."""

import random


from cabmeter.operators import evaluation


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model string, y_true int, y_pred int, y_score double")


def test_auc_with_ties(spark):
    df = _scored(spark, [("m", 0, 0, 0.1), ("m", 0, 1, 0.5), ("m", 1, 1, 0.5), ("m", 1, 1, 0.9)])
    assert evaluation.roc_auc(df, ["model"]).collect()[0].roc_auc == 0.875


def test_constant_score_and_single_class(spark):
    df = _scored(spark, [("c", 0, 0, 0.3), ("c", 1, 0, 0.3), ("c", 0, 0, 0.3), ("one", 1, 1, 0.2)])
    got = {r.model: r.roc_auc for r in evaluation.roc_auc(df, ["model"]).collect()}
    assert got == {"c": 0.5, "one": None}
    approx = {r.model: r.approx_roc_auc for r in evaluation.approx_roc_auc(df, ["model"]).collect()}
    assert abs(approx["c"] - 0.5) < 0.005 and approx["one"] is None


def _pairwise_auc(rows):
    pos = [s for _, y, _, s in rows if y == 1]
    neg = [s for _, y, _, s in rows if y == 0]
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_exact_and_approx_auc_against_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        y = int(rnd.random() < 0.1)
        s = float(round(min(max(rnd.gauss(0.6 if y else 0.4, 0.15), 0.0), 1.0), 3))
        rows.append(("m", y, int(s > 0.5), s))
    df = _scored(spark, rows)
    exact = evaluation.roc_auc(df, ["model"]).collect()[0].roc_auc
    assert abs(exact - _pairwise_auc(rows)) < 1e-12
    approx = evaluation.approx_roc_auc(df, ["model"]).collect()[0].approx_roc_auc
    assert abs(approx - exact) <= 0.005


def test_published_class_report_is_reproduced(spark):
    rows = [("m", 1, 1, 0.9)] * 1817 + [("m", 1, 0, 0.1)] * 290 + [("m", 0, 1, 0.9)] * 1703 + [("m", 0, 0, 0.1)] * 20190
    df = _scored(spark, rows)
    m = evaluation.binary_metrics(df, ["model"]).collect()[0]
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.917, 0.5162, 0.8624, 0.6458)
    report = {r.row_label: r for r in evaluation.classification_report(df, ["model"]).collect()}
    assert (report["macro avg"].precision, report["macro avg"].recall, report["macro avg"].f1_score) == (0.751, 0.8923, 0.7994)
    assert (report["weighted avg"].precision, report["weighted avg"].recall, report["weighted avg"].f1_score) == (0.9446, 0.917, 0.926)
    assert report["accuracy"].precision is None and report["accuracy"].support == 24000


def test_majority_baseline_metrics(spark):
    rows = [("b", 0, 0, 0.0878)] * 21893 + [("b", 1, 0, 0.0878)] * 2107
    comp = evaluation.model_comparison(_scored(spark, rows), ["model"]).collect()[0]
    assert (comp.accuracy, comp.precision, comp.recall, comp.f1, comp.roc_auc) == (0.9122, 0.0, 0.0, 0.0, 0.5)


def test_confusion_matrix_keeps_empty_cells(spark):
    df = _scored(spark, [("m", 0, 0, 0.1)])
    cells = {(r.actual, r.predicted): r.rows for r in evaluation.confusion_matrix(df, ["model"]).collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_auc_finds_the_part_of_a_score_without_trying_all(spark):
    rng = random.Random(3)
    rows = [("m", int(rng.random() < 0.3), 0, rng.choice([None, float("nan"), round(rng.random(), 3)])) for _ in range(2000)]
    # A missing score counts as the lowest, one that is not a number as the highest.
    place = lambda s: -1.0 if s is None else 2.0 if s != s else s
    pos, neg = ([place(r[3]) for r in rows if r[1] == y] for y in (1, 0))
    wanted = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    for buckets in (2, 7, 128):
        auc = evaluation.roc_auc(_scored(spark, rows), ["model"], buckets=buckets)
        assert "lambda" not in auc._jdf.queryExecution().optimizedPlan().toString()
        assert abs(auc.collect()[0].roc_auc - wanted) < 1e-12
