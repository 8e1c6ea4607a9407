"""Training, validation, fine-tuning and scoring of the CBT regressor with Spark ML.

Boosted trees map onto ``GBTRegressor``: trees -> ``maxIter``, depth -> ``maxDepth``,
row sample -> ``subsamplingRate``, column sample -> ``featureSubsetStrategy``
(per node), child weight -> ``minInstancesPerNode``. Spark's squared-loss gradient
carries a factor of two, so ``stepSize`` is half the learning rate. L1 / L2 leaf
penalties have no Spark counterpart and are recorded in the bundle only.

Fine-tuning keeps the base model unchanged and boosts its residuals: the tuned
prediction is base + shrink x residual model, with shrink = 1 - (1 - rate)^rounds,
the share of the residual that ``rounds`` steps at ``rate`` would remove (Spark gives
its first tree weight 1, which the shrink replaces).

Splits and folds come from an MD5 hash of each sample's key, so they are stable
across runs and partitionings and never depend on other rows.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.operators import evaluation as ev
from thermoflux.operators.quantiles import exact_quantiles
from thermoflux.plans import alignment, lab
from thermoflux.session import materialize, shared_dir
from thermoflux.sinks import bundle as bundles
from thermoflux.sinks.bundle import Bundle
from thermoflux.sinks.report import write_evaluation_report
from thermoflux.sources.tables import table_path
from thermoflux.spec import DEFAULT_SPEC, FEATURES, LABEL_LOOKBACK_MINUTES

LABEL = "cbt_celsius"
SPLIT_SEED = "42"
TEST_SHARE = 0.2
N_FOLDS = 5


@dataclass(frozen=True)
class BoostSettings:
    rounds: int = 200
    depth: int = 6
    learning_rate: float = 0.05
    row_sample: float = 0.8
    column_sample: float = 0.8
    min_child: int = 3
    l1: float = 0.1
    l2: float = 1.0
    seed: int = 42

    def regressor(self, label: str = LABEL, weight: str | None = None) -> GBTRegressor:
        gbt = GBTRegressor(featuresCol="features", labelCol=label, maxIter=self.rounds, maxDepth=self.depth,
                           stepSize=self.learning_rate / 2, subsamplingRate=self.row_sample,
                           featureSubsetStrategy=str(self.column_sample), minInstancesPerNode=self.min_child,
                           seed=self.seed, maxBins=32)
        if weight:
            gbt.setWeightCol(weight)
        return gbt


BASE = BoostSettings()
FINETUNE = BoostSettings(rounds=50, learning_rate=0.01)
FINETUNE_WEIGHTED = BoostSettings(rounds=100, learning_rate=0.01, l1=0.5, l2=2.0)


# ------------------------------------------------------------------ keys
def hash_unit(text: Column) -> Column:
    """First 8 hex digits of the MD5 of ``text`` as an integer, divided by 2^32."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / 4294967296.0


def hash_int(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", F.when(hash_unit(F.concat(F.col("row_key"), F.lit("#" + SPLIT_SEED))) < TEST_SHARE,
                                         "test").otherwise("train"))


def keyed_lab_samples(s: DataFrame) -> DataFrame:
    key = F.concat(F.col("source_file"), F.lit(":"), F.col("row_index").cast("string"))
    return with_split(s.withColumn("row_key", key))


def keyed_study_samples(s: DataFrame) -> DataFrame:
    key = F.concat(F.col("user_id"), F.lit("|"), F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return with_split(s.withColumn("row_key", key))


def lab_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(keyed_lab_samples(lab.prepare_lab_training_set(spark, data_dir)))


def study_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(keyed_study_samples(alignment.prepare_study_training_set(spark, data_dir)))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / test assignment of every lab and study sample."""
    a = lab_samples(spark, data_dir).select(F.lit("lab").alias("dataset"), "row_key", "split")
    b = study_samples(spark, data_dir).select(F.lit("study").alias("dataset"), "row_key", "split")
    return a.unionByName(b)


# ------------------------------------------------------------ fill values
def feature_medians(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``feature`` and its exact ``median``; features without a value are left out."""
    values = rows.select(F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features))).alias("x")).select("x.*")
    return exact_quantiles(values, "feature", "value", (0.5,)).select("feature", F.col("quantiles")[0].alias("median"))


def null_counts(rows: DataFrame, name: str, features: list[str] = FEATURES) -> DataFrame:
    """``feature`` and how many rows lack it, as the column ``name``."""
    counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features])
    return counts.select(F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("long").alias(name)) for c in features))))


def fitted_median_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values of the lab train split for every feature with nulls there."""
    s = lab_samples(spark, data_dir)
    train, test = (s.where(F.col("split") == split) for split in ("train", "test"))
    return (null_counts(train, "n_filled_train").where("n_filled_train > 0").join(feature_medians(train), "feature", "left")
            .join(null_counts(test, "n_filled_test"), "feature").select("feature", F.col("median").alias("fill_value"), "n_filled_train", "n_filled_test"))


def fill_values(spark: SparkSession, train: DataFrame, features: list[str] = FEATURES) -> dict[str, float]:
    """Median of every feature over the train rows (0 when a column has no values); these are model parameters."""
    return {c: 0.0 for c in features} | {row.feature: row.median for row in feature_medians(train, features).collect()}


def apply_fill(df: DataFrame, fills: dict[str, float], only: set[str] | None = None) -> DataFrame:
    cols = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items() if only is None or c in only}
    return df.withColumns(cols)


def standard_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of every feature on the imputed lab train split."""
    train = lab_samples(spark, data_dir).where(F.col("split") == "train")
    nulls = train.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FEATURES]).first().asDict()
    fills = fill_values(spark, train)
    filled = apply_fill(train, fills, {c for c, n in nulls.items() if n > 0})
    agg = filled.agg(*[F.avg(c).alias(f"a_{i}") for i, c in enumerate(FEATURES)],
                     *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(FEATURES)])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"a_{i}").alias("mean"), F.col(f"s_{i}").alias("std"))
                     for i, c in enumerate(FEATURES)])
    out = agg.select(F.inline(rows))
    return out.withColumn("scale", F.when((F.col("std") == 0) | F.col("std").isNull(), F.lit(1.0))
                          .otherwise(F.col("std")))


# ---------------------------------------------------------------- fitting
def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


# Rows per partition of a fit's cached input. Each boosting round runs a few jobs over
# every partition, so a small training set in many partitions pays task overhead in
# every round; a large one still spreads over the whole cluster.
FIT_ROWS_PER_PARTITION = 200_000


def fit_boosted(train: DataFrame, settings: BoostSettings, label: str = LABEL, weight: str | None = None,
                features: list[str] = FEATURES):
    """Fit assembler + GBT on (already filled) rows; the rows are cached for the iterations.

    Partitions follow from the rows alone, and so do the rows sampled for each tree: every cluster fits the same model.
    """
    cols = features + [label] + ([weight] if weight else [])
    data = train.select(*cols)
    data = data.repartition(-(-data.count() // FIT_ROWS_PER_PARTITION) or 1, F.xxhash64(*cols)).sortWithinPartitions(*cols).cache()
    try:
        model = Pipeline(stages=[_assembler(features), settings.regressor(label, weight)]).fit(data)
    finally:
        data.unpersist()
    return model


def _data_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [data_dir]
    for n in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, n))
        fs = p.getFileSystem(conf)
        size = fs.getContentSummary(p)
        parts.append(f"{n}:{size.getFileCount()}:{size.getLength()}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def base_bundle_path(spark: SparkSession, data_dir: str, settings: BoostSettings = BASE) -> str:
    key = hashlib.sha1((_data_fingerprint(spark, data_dir, ["lab_rows"]) + repr(asdict(settings))).encode())
    return f"{shared_dir(spark)}/thermoflux-models/base-{key.hexdigest()[:16]}"


def train_base(spark: SparkSession, data_dir: str, settings: BoostSettings = BASE,
               path: str | None = None) -> tuple[Bundle, DataFrame]:
    """Fit the base model on the lab train split and save its bundle; returns it and the samples."""
    samples = lab_samples(spark, data_dir)
    train = samples.where(F.col("split") == "train")
    fills = fill_values(spark, train)
    nulls = train.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FEATURES]).first().asDict()
    model = fit_boosted(apply_fill(train, fills), settings)
    meta = {"dialect": "rows", "lookback_minutes": LABEL_LOOKBACK_MINUTES, "settings": asdict(settings),
            "label": LABEL, "train_null_features": [c for c, n in nulls.items() if n > 0]}
    b = Bundle(model, list(FEATURES), fills, meta)
    b.save(spark, path or base_bundle_path(spark, data_dir, settings))
    return b, samples


def base_model(spark: SparkSession, data_dir: str, settings: BoostSettings = BASE) -> Bundle:
    """The base bundle for this data folder: loaded when already trained, else trained now."""
    path = base_bundle_path(spark, data_dir, settings)
    if bundles.exists(spark, path):
        return Bundle.load(spark, path)
    return train_base(spark, data_dir, settings, path)[0]


def score(b: Bundle, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Order and fill the features as stored (then batch median, then 0), and predict."""
    missing_fill = [c for c in b.features if c not in b.fill_values]
    filled = apply_fill(df, b.fill_values)
    if missing_fill:
        med = df.agg(*[F.median(c).alias(c) for c in missing_fill])
        filled = filled.withColumn("_k", F.lit(1)).join(F.broadcast(med.select(
            F.lit(1).alias("_k"), *[F.col(c).alias(f"_bm_{c}") for c in missing_fill])), "_k")
        filled = filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_bm_{c}"), F.lit(0.0)) for c in missing_fill})
    pred = b.model.transform(filled)
    return pred.withColumnRenamed("prediction", out).drop("features") if out != "prediction" else pred.drop("features")


def split_metrics(scored: DataFrame, pred: str = "prediction", with_mape: bool = False) -> DataFrame:
    m = ev.regression_metrics(scored.select("split", F.col(LABEL).alias("y"), F.col(pred).alias("p")), "split")
    cols = ["n_rows", "mae", "rmse", "r2"] + (["mape"] if with_mape else [])
    return m.where(F.col("group") != "all").withColumnRenamed("n", "n_rows").select(
        F.col("group").alias("split"), *cols)


def train_base_model(spark: SparkSession, data_dir: str, settings: BoostSettings = BASE) -> DataFrame:
    """Train the base regressor on lab samples and save its bundle, its metrics per split and its top features; returns the metrics."""
    path = base_bundle_path(spark, data_dir, settings)
    b, samples = train_base(spark, data_dir, settings, path)
    split_metrics(score(b, samples), with_mape=True).coalesce(1).write.mode("overwrite").parquet(f"{path}/metrics")
    top_features(spark, b).coalesce(1).write.mode("overwrite").parquet(f"{path}/top_features")
    return spark.read.parquet(f"{path}/metrics")


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every study sample scored with the saved base model."""
    b = base_model(spark, data_dir)
    s = alignment.prepare_study_training_set(spark, data_dir)
    return score(b, s).select("user_id", "timestamp", LABEL, "prediction")


def top_features(spark: SparkSession, b: Bundle, k: int = 20) -> DataFrame:
    """The ``k`` most important features of a boosted model (ties by name)."""
    importances = b.model.stages[-1].featureImportances.toArray().tolist()
    best = sorted(zip(b.features, importances, strict=True), key=lambda x: (-x[1], x[0]))[:k]
    return spark.createDataFrame([(rank, *x) for rank, x in enumerate(best, 1)], "rank int, feature string, importance double")


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most important features of the base model."""
    return top_features(spark, base_model(spark, data_dir))


# --------------------------------------------------------------- validation
def fold_of(row_key: Column, folds: int = N_FOLDS) -> Column:
    return (1 + F.pmod(hash_int(F.concat(row_key, F.lit("#fold"))), F.lit(folds))).cast("int")


def kfold_validation(spark: SparkSession, data_dir: str, settings: BoostSettings = BASE,
                     folds: int = N_FOLDS) -> DataFrame:
    """Five hash folds of the lab train split: refit fill values and model per fold, score the
    held-out fold; fold 0 holds the mean and population std over folds. Folds fit concurrently."""
    train = lab_samples(spark, data_dir).where(F.col("split") == "train").withColumn("fold", fold_of(F.col("row_key")))
    train = train.cache()

    def run(f: int):
        fit_rows = train.where(F.col("fold") != f)
        val = train.where(F.col("fold") == f)
        fills = fill_values(spark, fit_rows)
        model = fit_boosted(apply_fill(fit_rows, fills), settings)
        pred = model.transform(apply_fill(val, fills)).select(F.col(LABEL).alias("y"), F.col("prediction").alias("p"))
        m = ev.regression_metrics(pred).first()
        return (f, fit_rows.count(), m["n"], m["mae"], m["rmse"], m["r2"])

    with ThreadPoolExecutor(max_workers=folds) as pool:
        rows = list(pool.map(run, range(1, folds + 1)))
    train.unpersist()
    per = spark.createDataFrame(rows, "fold int, n_train long, n_val long, mae double, rmse double, r2 double")
    summary = per.agg(F.lit(0).alias("fold"), F.avg("n_train").cast("long").alias("n_train"),
                      F.avg("n_val").cast("long").alias("n_val"),
                      F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"), F.avg("r2").alias("r2"),
                      F.stddev_pop("mae").alias("mae_std"), F.stddev_pop("rmse").alias("rmse_std"),
                      F.stddev_pop("r2").alias("r2_std"))
    nulls = [F.lit(None).cast("double").alias(c) for c in ("mae_std", "rmse_std", "r2_std")]
    return per.select("*", *nulls).unionByName(summary)


def forest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree random forest on the four current raw signals; train / test metrics."""
    inputs = ["temperature", "bpm", "env_Temperature_Celsius", "Relative_Humidity"]
    s = lab_samples(spark, data_dir).dropna(subset=inputs)
    train = s.where(F.col("split") == "train").select(*inputs, LABEL).cache()
    rf = RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=100, featureSubsetStrategy="all",
                               maxDepth=12, seed=42)
    model = Pipeline(stages=[_assembler(inputs), rf]).fit(train)
    train.unpersist()
    return split_metrics(model.transform(s))


# ---------------------------------------------------------------- fine-tune
def shrink(settings: BoostSettings) -> float:
    return 1.0 - (1.0 - settings.learning_rate) ** settings.rounds


def recency_weight(df: DataFrame, recent_weight: float = 2.0) -> DataFrame:
    """weight = 1 + (r - 1)(t - lo) / (hi - lo) over the rows given (seconds); 1 when hi = lo."""
    rng = df.agg(F.min(F.unix_micros("timestamp")).alias("_lo"), F.max(F.unix_micros("timestamp")).alias("_hi"),
                 F.lit(1).alias("_k"))
    j = df.withColumn("_k", F.lit(1)).join(F.broadcast(rng), "_k")
    frac = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        ((F.unix_micros("timestamp") - F.col("_lo")) / 1e6) / ((F.col("_hi") - F.col("_lo")) / 1e6))
    return j.withColumn("weight", 1 + (recent_weight - 1) * frac).drop("_k", "_lo", "_hi")


def recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency weight of every train row of the study samples."""
    train = study_samples(spark, data_dir).where(F.col("split") == "train")
    return recency_weight(train).select("user_id", "timestamp", "weight")


def tuned_pipeline(base: PipelineModel, residual: PipelineModel, share: float) -> PipelineModel:
    """One model that predicts temperatures: the base prediction plus ``share`` of the predicted residual.

    Its parts are ordinary Spark ML stages, so that it is saved and loaded like any other pipeline.
    """
    assembler, trees = base.stages
    return PipelineModel([
        assembler,
        trees.copy().setPredictionCol("base_prediction"),
        residual.stages[-1].copy().setPredictionCol("predicted_residual"),
        SQLTransformer(statement=f"SELECT *, base_prediction + {share!r}D * predicted_residual AS prediction FROM __THIS__")])


def tuned_bundle_path(spark: SparkSession, data_dir: str, weighted: bool = False, base: BoostSettings = BASE) -> str:
    study = _data_fingerprint(spark, data_dir, ["hr_readings", "skin_readings", "env_readings", "cbt_readings"])
    return f"{base_bundle_path(spark, data_dir, base)}-tuned-{study}{'-recency' if weighted else ''}"


def finetune(spark: SparkSession, data_dir: str, settings: BoostSettings, weighted: bool, base_settings: BoostSettings = BASE) -> DataFrame:
    """Fit, save and assess a tuned model; returns the metrics of base and tuned per split.

    The bundle's metadata nests those of the base model and records how MAE and R² change per split. A report beside
    the model compares both on the test rows.
    """
    base = base_model(spark, data_dir, base_settings)
    samples = study_samples(spark, data_dir)
    train = score(base, samples.where(F.col("split") == "train"), "base_prediction").withColumn("residual", F.col(LABEL) - F.col("base_prediction"))
    if weighted:
        train = recency_weight(train)
    residual = fit_boosted(apply_fill(train, base.fill_values), settings, label="residual", weight="weight" if weighted else None)
    share = shrink(settings)
    tuned = Bundle(tuned_pipeline(base.model, residual, share), base.features, base.fill_values)
    scored = materialize(score(tuned, samples).select("split", LABEL, "base_prediction", "prediction"))
    rows = [split_metrics(scored, column).withColumn("model", F.lit(model)) for model, column in (("base", "base_prediction"), ("tuned", "prediction"))]
    metrics = materialize(rows[0].unionByName(rows[1]).select("model", "split", "n_rows", "mae", "rmse", "r2"))
    found = {(x.model, x.split): x for x in metrics.collect()}
    change = {split: {name: found["tuned", split][name] - found["base", split][name] for name in ("mae", "r2") if found["base", split][name] is not None}
              for model, split in found if model == "tuned"}
    tuned.metadata = {"base": base.metadata, "finetune": asdict(settings), "shrink": share, "weighted": weighted, "tuned_minus_base": change}
    path = tuned_bundle_path(spark, data_dir, weighted, base_settings)
    tuned.save(spark, path)
    write_evaluation_report(spark, scored.where(F.col("split") == "test"), f"{path}/report", tuned.metadata, LABEL, "base_prediction", "prediction")
    return metrics


def finetune_on_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adapt the lab model to the study subjects by boosting its residuals (50 rounds at 0.01)."""
    return finetune(spark, data_dir, FINETUNE, weighted=False)


def finetune_recency_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual fine-tune with 100 rounds at 0.01 and recency sample weights."""
    return finetune(spark, data_dir, FINETUNE_WEIGHTED, weighted=True)


def score_with_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every study sample scored by the saved tuned model, beside the base model; tunes first if none is saved."""
    path = tuned_bundle_path(spark, data_dir)
    if not bundles.exists(spark, path):
        finetune(spark, data_dir, FINETUNE, weighted=False)
    scored = score(Bundle.load(spark, path), study_samples(spark, data_dir))
    return scored.select("row_key", "split", LABEL, "base_prediction", F.col("prediction").alias("tuned_prediction"))


# ---------------------------------------------------------------------- PCA
def cohort_union(lab_rows: DataFrame, study_rows: DataFrame) -> DataFrame:
    """Lab and study samples stacked, each with ``dataset``, its features and its label."""
    parts = [rows.select(F.lit(name).alias("dataset"), "row_key", *FEATURES, LABEL) for name, rows in (("lab", lab_rows), ("study", study_rows))]
    return parts[0].unionByName(parts[1])


def cohort_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projections of the stacked cohorts on their first two principal components.

    Nulls take their column mean (0 for an empty column); the data are centred, not
    scaled. Spark ML's PCA fits the components with a distributed covariance; the
    84 x 2 component matrix comes back as model state, each component's sign is fixed
    so its largest-magnitude entry is positive, and the projection is a column
    expression over the centred features.
    """
    rows = cohort_union(lab_samples(spark, data_dir), study_samples(spark, data_dir))
    means = rows.agg(*[F.avg(c).alias(c) for c in FEATURES]).first().asDict()
    means = {c: (float(v) if v is not None else 0.0) for c, v in means.items()}
    centred = rows.select("dataset", "row_key",
                          *[(F.coalesce(F.col(c), F.lit(means[c])) - F.lit(means[c])).alias(c) for c in FEATURES])
    vec = VectorAssembler(inputCols=FEATURES, outputCol="v").transform(centred)
    pc = PCA(k=2, inputCol="v", outputCol="pcs").fit(vec).pc.toArray()
    comps = []
    for k in range(2):
        col = [float(x) for x in pc[:, k]]
        big = max(range(len(col)), key=lambda i: abs(col[i]))
        comps.append([-x for x in col] if col[big] < 0 else col)
    proj = [sum((F.col(c) * comp[i] for i, c in enumerate(FEATURES)), F.lit(0.0)) for comp in comps]
    return centred.select("dataset", "row_key", proj[0].alias("pc1"), proj[1].alias("pc2"))
