"""Model jobs over loan applications and labelled vectors, and the end-to-end notebook workflows.

Every split is the hash split of ``cairn.operators.features.split_by_hash``
(seed 42), so a row's side never depends on partitioning or run.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.hashing import hash_key
from cairn.functions.numeric import round_half_even
from cairn.functions.text import clean_text
from cairn.operators import features as fx
from cairn.operators import metrics
from cairn.operators import models as mx
from cairn.operators.text import bag_of_words as bow
from cairn.plans.loans import SEED, approved, loans
from cairn.sources.tables import read_table

#: Features of the approval classifiers.
APPROVAL = ["Credit_History", "ApplicantIncome", "CoapplicantIncome", "LoanAmount", "married", "semiurban"]
#: Features of the loan amount regressors.
AMOUNT = ["ApplicantIncome", "CoapplicantIncome", "Loan_Amount_Term"]
VECTOR_LENGTH = 64


def approval_rows(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> DataFrame:
    """Applications with y, the six approval features (complete rows only) and the split."""
    df = fx.split_by_hash(loans(spark, tables_dir), "Loan_ID", test_share, SEED)
    df = approved(df).withColumn(
        "married", F.when(F.col("Married").isNotNull(), (F.col("Married") == "Yes").cast("double"))
    ).withColumn("semiurban", F.when(F.col("Property_Area").isNotNull(),
                                     (F.col("Property_Area") == "Semiurban").cast("double")))
    for c in ("ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Credit_History"):
        df = df.withColumn(c, F.col(c).cast("double"))
    return df.dropna(subset=APPROVAL)


def _train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def amount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = fx.split_by_hash(loans(spark, tables_dir), "Loan_ID", 0.2, SEED)
    for c in AMOUNT + ["LoanAmount"]:
        df = df.withColumn(c, F.col(c).cast("double"))
    return df.dropna(subset=AMOUNT + ["LoanAmount"])


def vector_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid labelled vectors (64 elements, none NULL) with the hash split on vec_id."""
    emb = read_table(spark, tables_dir, "embeddings")
    valid = emb.filter(
        F.col("embedding").isNotNull() & F.col("label").isNotNull()
        & (F.size("embedding") == VECTOR_LENGTH) & F.forall("embedding", lambda x: x.isNotNull())
    )
    return fx.split_by_hash(valid, "vec_id", 0.2, SEED)


# --- loan models ---

def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of loan amount on the two incomes, with an intercept."""
    feats = ["ApplicantIncome", "CoapplicantIncome"]
    df = loans(spark, tables_dir).select(*[F.col(c).cast("double") for c in feats + ["LoanAmount"]]).dropna()
    model = mx.linear_regression(df, feats, "LoanAmount")
    rows = [("intercept", float(model.intercept))] + [(f, float(w)) for f, w in zip(feats, model.coefficients)]
    return spark.createDataFrame(rows, "term string, estimate double")


def tree_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _train_test(amount_rows(spark, tables_dir))
    model = mx.tree_regressor(train, AMOUNT, "LoanAmount")
    return mx.score(model, test, AMOUNT).select("Loan_ID", F.col("LoanAmount").alias("actual"),
                                                F.col("prediction").alias("predicted"))


def forest_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _train_test(amount_rows(spark, tables_dir))
    out = mx.forest_numbers(train, test, AMOUNT, "LoanAmount", trees=200, seed=SEED, min_leaf=5)
    return out.select("Loan_ID", F.col("LoanAmount").alias("actual"), F.col("prediction").alias("predicted"))


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _train_test(approval_rows(spark, tables_dir))
    model = mx.logistic(train, APPROVAL, "y", C=1.0)
    out = mx.score(model, test, APPROVAL).withColumn("probability", mx.positive_probability())
    return out.select("Loan_ID", F.col("y").alias("label"), "probability",
                      (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def _svm_predictions(train: DataFrame, test: DataFrame, feats: list[str]) -> DataFrame:
    scaled_train = fx.standard_scale(train, feats, stats_from=train)
    scaled_test = fx.standard_scale(test, feats, stats_from=train)
    long = scaled_train.select(F.explode(F.array(*[F.col(f) for f in feats])).alias("v"))
    gamma = float(long.select(1.0 / (len(feats) * F.var_pop("v"))).first()[0])
    tr = mx.random_fourier_features(scaled_train, feats, gamma, dims=200, seed=SEED).checkpoint(eager=True)
    te = mx.random_fourier_features(scaled_test, feats, gamma, dims=200, seed=SEED)
    model = mx.linear_svm(tr, "y", C=1.0)
    return model.transform(te)


def svm_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _train_test(approval_rows(spark, tables_dir))
    out = _svm_predictions(train, test, APPROVAL)
    return out.select("Loan_ID", F.col("y").alias("label"), F.col("prediction").cast("int").alias("prediction"))


def tree_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _train_test(approval_rows(spark, tables_dir))
    model = mx.decision_tree_classifier(train, APPROVAL, "y", depth=3)
    out = mx.score(model, test, APPROVAL)
    return out.select("Loan_ID", F.col("y").alias("label"), F.col("prediction").cast("int").alias("prediction"),
                      F.col("leaf").cast("int").alias("leaf"))


def forest_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _train_test(approval_rows(spark, tables_dir))
    out = mx.forest_classes(train, test, APPROVAL, "y", trees=100, seed=SEED)
    return out.select("Loan_ID", F.col("y").alias("label"), "probability", F.col("prediction").cast("int"))


def gaussian_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Credit_History"]
    df = fx.split_by_hash(loans(spark, tables_dir), "Loan_ID", 0.2, SEED)
    train = df.filter(F.col("split") == "train").select(
        "Loan_Status", *[F.col(c).cast("double") for c in feats]).dropna(subset=feats)
    return mx.gaussian_nb_params(train, feats, "Loan_Status")


def sigmoid_unit_model(spark: SparkSession, tables_dir: str):
    df = approved(fx.split_by_hash(loans(spark, tables_dir), "Loan_ID", 0.2, SEED))
    df = df.withColumn("x1", F.col("ApplicantIncome") / 100000.0).withColumn("x2", F.col("Credit_History"))
    df = df.dropna(subset=["x1", "x2"])
    train, test = _train_test(df)
    return mx.logistic(train, ["x1", "x2"], "y", C=None), test


def sigmoid_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights and bias of one sigmoid unit trained on income/100000 and credit history."""
    model, _ = sigmoid_unit_model(spark, tables_dir)
    w = model.coefficients
    return spark.createDataFrame([("w1", float(w[0])), ("w2", float(w[1])), ("bias", float(model.intercept))],
                                 "parameter string, value double")


def sigmoid_probability(x1, x2, w1: float, w2: float, b: float):
    return 1.0 / (1.0 + F.exp(-(x1 * w1 + x2 * w2 + b)))


def sigmoid_score(spark: SparkSession, tables_dir: str, w1: float = 4.0, w2: float = 2.5, b: float = -1.6) -> DataFrame:
    df = loans(spark, tables_dir)
    p = sigmoid_probability(F.col("ApplicantIncome") / 100000.0, F.col("Credit_History"), w1, w2, b)
    return df.select("Loan_ID", p.alias("probability"), (p >= 0.5).cast("int").alias("prediction"))


def propensity_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the sigmoid unit and score held-out applicants with its own weights."""
    model, test = sigmoid_unit_model(spark, tables_dir)
    w = model.coefficients
    p = sigmoid_probability(F.col("x1"), F.col("x2"), float(w[0]), float(w[1]), float(model.intercept))
    return test.select("Loan_ID", F.col("y").alias("label"), p.alias("probability"),
                       (p >= 0.5).cast("int").alias("prediction"))


def _accuracy(pred: DataFrame, label: str = "y", col: str = "prediction") -> float:
    return float(pred.select(F.avg((F.col(label) == F.col(col)).cast("double"))).first()[0])


def _fold_accuracy(train: DataFrame, fit, folds: int) -> float:
    """Mean validation accuracy over the folds, the folds fitted concurrently."""
    def one(f: int) -> float:
        return _accuracy(fit(train.filter(F.col("fold") != f), train.filter(F.col("fold") == f)))
    return float(np.mean(mx.parallel_map(one, range(folds), workers=folds)))


def grid_search(spark: SparkSession, tables_dir: str, grid=(0.01, 0.1, 1.0, 10.0), folds: int = 4) -> DataFrame:
    """Cross-validated accuracy of the logistic model for each C; the best C's test accuracy after refitting."""
    rows = approval_rows(spark, tables_dir).withColumn("fold", F.pmod(hash_key("Loan_ID", SEED), F.lit(folds)))
    rows = rows.checkpoint(eager=True)
    train, test = _train_test(rows)

    def fitter(C):
        return lambda fit_rows, val: mx.score(mx.logistic(fit_rows, APPROVAL, "y", C), val, APPROVAL)

    results = mx.parallel_map(lambda C: (C, _fold_accuracy(train, fitter(C), folds)), list(grid), workers=len(grid))
    best = min(results, key=lambda r: (-r[1], r[0]))[0]
    test_acc = fitter(best)(train, test).select(F.avg((F.col("y") == F.col("prediction")).cast("double"))).first()[0]
    out = [(float(C), m, C == best, float(test_acc) if C == best else None) for C, m in results]
    return spark.createDataFrame(out, "C double, mean_cv_accuracy double, best boolean, test_accuracy double")


def random_search(spark: SparkSession, tables_dir: str, n_iter: int = 10, folds: int = 3) -> DataFrame:
    """Cross-validated accuracy of randomly drawn forest settings; the best is marked."""
    rows = approval_rows(spark, tables_dir).withColumn("fold", F.pmod(hash_key("Loan_ID", SEED), F.lit(folds)))
    train, _ = _train_test(rows.checkpoint(eager=True))
    space = {"trees": [50, 100, 200], "depth": [3, 5, 8, 12], "min_leaf": [1, 2, 5]}
    def evaluate(p: dict) -> tuple:
        def fit(fit_rows, val):
            return mx.forest_classes(fit_rows, val, APPROVAL, "y", trees=p["trees"], seed=SEED, depth=p["depth"], min_leaf=p["min_leaf"])
        return (p["trees"], p["depth"], p["min_leaf"], _fold_accuracy(train, fit, folds))

    results = mx.parallel_map(evaluate, mx.sample_grid(space, n_iter, SEED), workers=4)
    best = max(range(len(results)), key=lambda i: (results[i][3], -i))
    out = [(*r, i == best) for i, r in enumerate(results)]
    return spark.createDataFrame(out, "trees int, depth int, min_leaf int, mean_cv_accuracy double, best boolean")


# --- vector models ---

def knn_classify(spark: SparkSession, tables_dir: str, k: int = 13) -> DataFrame:
    rows = vector_rows(spark, tables_dir)
    train, test = _train_test(rows)
    nb = mx.nearest_neighbours(train, test, "vec_id", "embedding", "label", k)
    pred = mx.vote(nb, k)
    return test.select("vec_id", "label").join(pred, test["vec_id"] == pred["qkey"]).select(
        "vec_id", "label", F.col("predicted").cast("int"))


def knn_sweep(spark: SparkSession, tables_dir: str, k_max: int = 25) -> DataFrame:
    rows = vector_rows(spark, tables_dir)
    train, test = _train_test(rows)
    nb = mx.nearest_neighbours(train, test, "vec_id", "embedding", "label", k_max)
    preds = mx.vote_every_k(nb, k_max).join(test.select(F.col("vec_id").alias("qkey"), "label"), "qkey")
    acc = preds.groupBy("k").agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"))
    best = acc.select(F.struct(F.max("accuracy").alias("m"))).scalar().getField("m")
    first_best = acc.filter(F.col("accuracy") == best).select(F.min("k")).scalar()
    return acc.select(F.col("k").cast("int"), "accuracy", (F.col("k") == first_best).alias("best"))


def kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = vector_rows(spark, tables_dir)
    centres = mx.kmeans_best_of(rows, "embedding", 2, 10, SEED)
    return mx.assign_clusters(centres, rows, "embedding", "vec_id")


def mlp_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _train_test(vector_rows(spark, tables_dir))
    model, labels = mx.mlp(train, "embedding", "label", [25], seed=SEED)
    return mx.mlp_predict(model, labels, test, "embedding").select("vec_id", "label", F.col("predicted").cast("int"))


def image_classification_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale by 255, flatten, train a dense network, predict by the largest output, report the confusion matrix."""
    rows = vector_rows(spark, tables_dir).withColumn("embedding", F.transform("embedding", lambda x: x / 255.0))
    train, test = _train_test(rows)
    model, labels = mx.mlp(train, "embedding", "label", [100], seed=SEED)
    pred = mx.mlp_predict(model, labels, test, "embedding")
    return metrics.confusion_counts(pred, "label", "predicted")


def _cnn_weights(seed: int, classes: int = 10) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"c1": (3, 3, 1, 8), "c2": (3, 3, 8, 16), "c3": (3, 3, 16, 32), "d1": (32, 64), "d2": (64, classes)}
    return {k: rng.normal(scale=np.sqrt(2.0 / np.prod(s[:-1])), size=s).astype(np.float32) for k, s in shapes.items()}


def _cnn_forward(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """3 × (3×3 same convolution, ReLU, 2×2 max-pool), dense 64, ReLU, dense, softmax; x is (n, h, w, c)."""
    for name in ("c1", "c2", "c3"):
        k = w[name]
        pad = np.pad(x, ((0, 0), (1, 1), (1, 1), (0, 0)))
        n, h, wd, _ = x.shape
        out = np.zeros((n, h, wd, k.shape[3]), dtype=np.float32)
        for i in range(3):
            for j in range(3):
                out += np.tensordot(pad[:, i:i + h, j:j + wd, :], k[i, j], axes=([3], [0]))
        x = np.maximum(out, 0)
        h2, w2 = max(1, h // 2), max(1, wd // 2)
        x = x[:, :h2 * 2, :w2 * 2, :].reshape(n, h2, 2, w2, 2, -1).max(axis=(2, 4)) if h >= 2 else x
    x = x.reshape(x.shape[0], -1)
    x = np.maximum(x @ w["d1"], 0) @ w["d2"]
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def score_tensors(spark: SparkSession, tables_dir: str, seed: int = SEED, side: int = 8) -> DataFrame:
    """Batch inference of a small convolutional classifier over the stored vectors as side×side images.

    The weights are a parameter of the job (by default drawn from ``seed``);
    they travel to the workers once with the function and each task scores
    its rows in Arrow batches.
    """
    weights = _cnn_weights(seed)

    def make_predict():
        def predict(x: np.ndarray) -> np.ndarray:
            probs = _cnn_forward(x.reshape(-1, side, side, 1).astype(np.float32) / 255.0, weights)
            return probs.astype(np.float32)
        return predict

    classify = predict_batch_udf(make_predict, return_type=T.ArrayType(T.FloatType()), batch_size=512,
                                 input_tensor_shapes=[[side * side]])
    rows = read_table(spark, tables_dir, "embeddings").filter(
        F.col("embedding").isNotNull() & (F.size("embedding") == side * side)
        & F.forall("embedding", lambda v: v.isNotNull()))
    scored = rows.select("vec_id", classify(F.col("embedding")).alias("probs"))
    top = F.array_max("probs")
    return scored.select("vec_id", (F.array_position("probs", top) - 1).cast("int").alias("predicted"),
                         top.cast("double").alias("confidence"))


# --- workflows ---

def classifier_comparison_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardise with train statistics, then compare five classifiers on test accuracy."""
    rows = approval_rows(spark, tables_dir).checkpoint(eager=True)
    train, test = _train_test(rows)
    s_train = fx.standard_scale(train, APPROVAL, stats_from=train)
    s_test = fx.standard_scale(test, APPROVAL, stats_from=train)

    def acc(pred: DataFrame, col: str = "prediction") -> float:
        return pred.select(F.avg((F.col("y") == F.col(col)).cast("double"))).first()[0]

    out = [
        ("logistic", acc(mx.score(mx.logistic(s_train, APPROVAL, "y", 1.0), s_test, APPROVAL))),
        ("svm", acc(_svm_predictions(train, test, APPROVAL))),
        ("tree", acc(mx.score(mx.decision_tree_classifier(s_train, APPROVAL, "y", 3), s_test, APPROVAL))),
        ("forest", acc(mx.forest_classes(s_train, s_test, APPROVAL, "y", 100, SEED))),
    ]
    vec_train = s_train.select("Loan_ID", F.array(*APPROVAL).alias("v"), "y")
    vec_test = s_test.select("Loan_ID", F.array(*APPROVAL).alias("v"), "y")
    keyed_train = vec_train.withColumn("k", F.xxhash64("Loan_ID"))
    keyed_test = vec_test.withColumn("k", F.xxhash64("Loan_ID"))
    nb = mx.nearest_neighbours(keyed_train, keyed_test, "k", "v", "y", 13)
    pred = mx.vote(nb, 13).join(keyed_test.select(F.col("k").alias("qkey"), "y"), "qkey")
    out.insert(3, ("knn", acc(pred, "predicted")))
    return spark.createDataFrame(out, "model string, accuracy double")


def cluster_diagnosis_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute with modes, standardise, two-means, map clusters to their majority status, report error rates."""
    feats = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]
    df = loans(spark, tables_dir).select("Loan_ID", "Loan_Status", *[F.col(c).cast("double") for c in feats])
    df = fx.standard_scale(fx.impute_mode(df, feats), feats)
    df = df.withColumn("v", F.array(*feats))
    centres = mx.kmeans_best_of(df, "v", 2, 10, SEED)
    assigned = mx.assign_clusters(centres, df, "v", "Loan_ID").join(df.select("Loan_ID", "Loan_Status"), "Loan_ID")
    mapped = metrics.clusters_to_classes(assigned, "cluster", "Loan_Status",
                                         tie_break=(F.col("Loan_Status") == "N").desc())
    return mapped.groupBy("cluster", "mapped_class").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Loan_Status") != F.col("mapped_class")).alias("errors")
    ).withColumn("error_rate", F.col("errors") / F.col("rows"))


def encoded_amount_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Applications with a loan amount, filled and encoded for regression, and the names of their features."""
    base = fx.split_by_hash(loans(spark, tables_dir), "Loan_ID", 0.2, SEED).filter(F.col("LoanAmount").isNotNull())
    num = ["ApplicantIncome", "CoapplicantIncome", "Loan_Amount_Term", "Credit_History"]
    for c in num:
        base = base.withColumn(c, F.col(c).cast("double"))
    train0 = base.filter("split = 'train'")
    base = fx.impute_median(base, ["Loan_Amount_Term", "Credit_History"], stats_from=train0)
    base = fx.one_hot(base, ["Property_Area", "Education"])
    feats = num + ["Property_Area_onehot", "Education_onehot"]
    return base.checkpoint(eager=True), feats


def loan_amount_regression_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear, tree and forest regressors of loan amount with R² on train and test."""
    base, feats = encoded_amount_rows(spark, tables_dir)
    train = base.filter("split = 'train'")
    scored = {
        "linear": mx.score(mx.linear_regression(train, feats, "LoanAmount"), base, feats),
        "tree": mx.tree_numbers(train, base, feats, "LoanAmount"),
        "forest": mx.forest_numbers(train, base, feats, "LoanAmount", trees=200, seed=SEED, min_leaf=5),
    }
    parts = []
    for name, rows in scored.items():
        r2 = metrics.r2_by_group(rows, "split", "LoanAmount", "prediction")
        parts.append(r2.select(F.lit(name).alias("model"), "split", "r2"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def single_feature_regression_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan amount on applicant income on a 70/30 split; rounded actual and predicted test values."""
    df = loans(spark, tables_dir).filter(F.col("LoanAmount").isNotNull()).withColumn(
        "ApplicantIncome", F.col("ApplicantIncome").cast("double"))
    df = fx.split_by_hash(df, "Loan_ID", 0.3, SEED)
    train, test = _train_test(df)
    model = mx.linear_regression(train, ["ApplicantIncome"], "LoanAmount")
    pred = mx.score(model, test, ["ApplicantIncome"])
    return pred.select("Loan_ID", round_half_even("LoanAmount", 0).alias("actual"),
                       round_half_even("prediction", 0).alias("predicted"))


def eligibility_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode, split 70/30, upsample, min-max scale, fit logistic and naive Bayes, report test metrics."""
    cats = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"]
    nums = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]
    df = approved(loans(spark, tables_dir))
    df = fx.factorize(df, cats, "Loan_ID")
    for c in cats + nums:
        df = df.withColumn(c, F.col(c).cast("double"))
    df = fx.split_by_hash(df, "Loan_ID", 0.3, SEED)
    train0 = df.filter("split = 'train'")
    df = fx.impute_median(df, nums, stats_from=train0).checkpoint(eager=True)
    train, test = _train_test(df)
    train = fx.upsample_minority(train, "y", SEED).checkpoint(eager=True)
    feats = cats + nums
    s_train = fx.minmax_scale(train, feats, stats_from=train)
    s_test = fx.minmax_scale(test, feats, stats_from=train)
    lr = mx.score(mx.logistic(s_train, feats, "y", 1.0), s_test, feats).withColumn("p", mx.positive_probability())
    params = mx.gaussian_nb_params(s_train, feats, "y")
    nb = mx.gaussian_nb_proba(s_test, params, feats, 1).withColumn("p", F.col("probability"))
    out = []
    for name, pred in (("logistic", lr), ("gaussian_nb", nb)):
        pred = pred.withColumn("pred", (F.col("p") >= 0.5).cast("int"))
        rep = metrics.classification_report(pred, "y", "pred").filter("label = '1'").first()
        acc = metrics.accuracy(pred, "y", "pred").first()["accuracy"]
        auc = metrics.roc_auc(pred, "y", "p").first()["auc"]
        out.append((name, float(acc), float(rep["precision"]), float(rep["recall"]), float(rep["f1"]), float(auc)))
    return spark.createDataFrame(out, "model string, accuracy double, precision double, recall double, f1 double, "
                                      "auc double")


def sentiment_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tweets, bag of words from training tweets, logistic model, F1 and accuracy at 0.5 and 0.3."""
    tweets = read_table(spark, tables_dir, "tweets").select("id", "label", clean_text("tweet").alias("clean"))
    tweets = fx.split_by_hash(tweets, "id", 0.25, SEED).checkpoint(eager=True)
    train = tweets.filter("split = 'train'")
    counts, vocab = bow(tweets, "id", "clean", 1000, vocab_from=train)
    size = vocab.count()
    vecs = counts.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("term_index", "count"))).alias("m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(max(size, 1) - 1)),
                        lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0)).cast("double"))
    data = tweets.join(vecs, "id", "left").select("id", "label", "split", array_to_vector(
        F.when(F.col("m").isNull(), F.array_repeat(F.lit(0.0), max(size, 1))).otherwise(dense)).alias("features"))
    tr = data.filter("split = 'train'")
    n = tr.count()
    from pyspark.ml.classification import LogisticRegression
    model = LogisticRegression(labelCol="label", regParam=1.0 / n, standardization=False, maxIter=300).fit(tr)
    scored = model.transform(data.filter("split = 'test'")).withColumn("p", mx.positive_probability())
    return metrics.f1_at_thresholds(scored, "label", "p", [0.5, 0.3])
