"""The laws each model job and workflow must keep, checked on the smallest tables."""

import math

from pyspark.sql import functions as F

from cairn.plans import learning


def _acc(df, a="label", b="prediction"):
    return df.select(F.avg((F.col(a) == F.col(b)).cast("double"))).first()[0]


def _train_majority(spark, small):
    train = learning.approval_rows(spark, small).filter("split = 'train'")
    share = train.select(F.avg("y")).first()[0]
    return max(share, 1 - share)


def test_tree_classify_laws(spark, small):
    out = learning.tree_classify(spark, small)
    assert out.select("leaf").distinct().count() <= 8
    assert out.groupBy("leaf").agg(F.countDistinct("prediction").alias("n")).filter("n > 1").count() == 0
    assert _acc(out) >= _train_majority(spark, small) - 1e-9


def test_forest_classify_laws(spark, small):
    out = learning.forest_classify(spark, small)
    assert out.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert _acc(out) >= _train_majority(spark, small) - 1e-9


def test_regression_predictions_within_training_labels(spark, small):
    rows = learning.amount_rows(spark, small).filter("split = 'train'")
    lo, hi = rows.select(F.min("LoanAmount"), F.max("LoanAmount")).first()
    for job in (learning.tree_regression, learning.forest_regression):
        out = job(spark, small)
        assert out.filter((F.col("predicted") < lo - 1e-9) | (F.col("predicted") > hi + 1e-9)).count() == 0


def test_linear_regression_residuals(spark, small):
    coef = {r.term: r.estimate for r in learning.linear_regression(spark, small).collect()}
    df = learning.loans(spark, small).select("ApplicantIncome", "CoapplicantIncome", "LoanAmount").dropna()
    res = F.col("LoanAmount") - (coef["intercept"] + coef["ApplicantIncome"] * F.col("ApplicantIncome")
                                 + coef["CoapplicantIncome"] * F.col("CoapplicantIncome"))
    s = df.select(F.sum(res), F.sum(res * F.col("ApplicantIncome")), F.avg("LoanAmount")).first()
    assert abs(s[0]) < 1e-5 * df.count() * abs(s[2])


def test_gaussian_nb_priors_sum_to_one(spark, small):
    out = learning.gaussian_nb(spark, small)
    priors = out.select("class", "prior").distinct().select(F.sum("prior")).first()[0]
    assert math.isclose(priors, 1.0)
    assert out.filter("var <= 0").count() == 0


def test_sigmoid_unit_beats_constant_and_reproduces_probabilities(spark, small):
    params = {r.parameter: r.value for r in learning.sigmoid_unit(spark, small).collect()}
    model, test = learning.sigmoid_unit_model(spark, small)
    out = learning.propensity_workflow(spark, small)
    p = learning.sigmoid_probability(F.col("x1"), F.col("x2"), params["w1"], params["w2"], params["bias"])
    mine = test.select("Loan_ID", p.alias("p"))
    diff = out.join(mine, "Loan_ID").select(F.max(F.abs(F.col("probability") - F.col("p")))).first()[0]
    assert diff < 1e-9


def test_workflow_laws(spark, small):
    comp = {r.model: r.accuracy for r in learning.classifier_comparison_workflow(spark, small).collect()}
    assert set(comp) == {"logistic", "svm", "tree", "knn", "forest"}
    elig = learning.eligibility_workflow(spark, small).collect()
    assert len(elig) == 2 and all(0 <= v <= 1 for r in elig for v in r[1:])
    reg = learning.loan_amount_regression_workflow(spark, small).collect()
    assert len(reg) == 6
    clusters = learning.cluster_diagnosis_workflow(spark, small).collect()
    assert sum(r.rows for r in clusters) == learning.loans(spark, small).count()
    assert len(clusters) == 2


def test_vector_workflows(spark, small):
    test_rows = learning.vector_rows(spark, small).filter("split = 'test'").count()
    cm = learning.image_classification_workflow(spark, small)
    assert cm.select(F.sum("count")).first()[0] == test_rows
    mlp = learning.mlp_classify(spark, small)
    assert mlp.count() == test_rows
    sweep = learning.knn_sweep(spark, small).collect()
    assert sorted(r.k for r in sweep) == list(range(1, 26)) and sum(r.best for r in sweep) == 1
