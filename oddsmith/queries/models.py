"""Training, tuning and scoring for campaign success models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.functions.metrics import SCREENING_METRICS, metric_columns, total
from oddsmith.functions.numbers import round_score
from oddsmith.operators import tuning
from oddsmith.operators.evaluation import confusion_count_columns
from oddsmith.operators.logistic import LogisticSpec, fit_logistic, fit_logistic_models
from oddsmith.operators.saved_models import SavedModels
from oddsmith.operators.splits import TEST, TRAIN
from oddsmith.plans.campaigns import FEATURE_SPEC
from oddsmith.plans.classifier import C_VALUES, SuccessClassifier, tune
from oddsmith.queries.inputs import load_campaign_study, load_new_campaigns
from oddsmith.sources.filesystem import create_scratch_folder
from oddsmith.sources.stored import StoredTable
from oddsmith.sources.tables import read_table

SWEPT_COMPONENTS = (2, 5, 10, 15, 20)
REPORTED_DECIMALS = 5


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default logistic regression on all features and model rows, and return its coefficients."""
    study = load_campaign_study(spark, data_dir)
    return fit_logistic(study.model_rows).coefficients(spark, study.encoder.names)


def logreg_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients along the L1 and L2 regularization paths, with and without class weights (16 models)."""
    study = load_campaign_study(spark, data_dir)
    specs = tuning.parameter_grid(
        LogisticSpec(), penalty=("l1", "l2"), c=C_VALUES, balanced=(True, False)
    )
    terms = [
        (model.spec.penalty, model.spec.c, model.spec.balanced, *term, model.objective)
        for model in fit_logistic_models(study.model_rows, specs)
        for term in model.terms(study.encoder.names)
    ]
    return create_local_dataframe(
        spark,
        terms,
        "penalty string, c double, balanced boolean, term string, coefficient double, objective double",
    )


def logreg_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline test set predictions from the default model trained on all features."""
    study = load_campaign_study(spark, data_dir)
    predictions_df = fit_logistic(study.training_rows).predict(
        study.split_rows.where(F.col("split") == TEST)
    )
    return predictions_df.select("row_id", "label", "probability", "prediction")


def pca_logreg(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the final classifier (logistic regression on 20 PCA components), then score all model rows."""
    study = load_campaign_study(spark, data_dir)
    classifier = SuccessClassifier.train(study)
    classifier.save(spark, output or create_scratch_folder(spark, "model"))
    return classifier.model.predict(study.split_rows).select(
        "row_id", "label", "split", "probability", "prediction"
    )


def pca_logreg_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final classifier's accuracy and per-class precision, recall and F1 on the train and test sets."""
    study = load_campaign_study(spark, data_dir)
    report_df = SuccessClassifier.train(study).report(study)
    return report_df.withColumn("accuracy", round_score("accuracy", REPORTED_DECIMALS))


def component_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy by number of principal components, to help choose how many to keep."""
    sweep_df = tuning.component_sweep(
        load_campaign_study(spark, data_dir).split_rows, SWEPT_COMPONENTS
    )
    return sweep_df.withColumn(
        "test_accuracy", round_score("test_accuracy", REPORTED_DECIMALS)
    )


def grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the 16 combinations of ``c``, ``fit_intercept`` and ``penalty`` by 5-fold cross-validation accuracy."""
    ranked_df = tune(
        load_campaign_study(spark, data_dir),
        output or create_scratch_folder(spark, "grid"),
    )
    return ranked_df.select("c", "fit_intercept", "penalty", "mean_accuracy", "rank")


def grid_search_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the best grid search candidate on the full training set, save it and evaluate it on the test set."""
    study = load_campaign_study(spark, data_dir)
    output_dir = output or create_scratch_folder(spark, "grid")
    spec, cv_accuracy = tuning.get_best_candidate(tune(study, output_dir))
    classifier = SuccessClassifier.train(study, spec)
    classifier.save(spark, f"{output_dir}/model")
    metrics_by_split = {
        row.split: row
        for row in classifier.counts_by_split(study).withColumn("n", total()).collect()
    }
    train = metrics_by_split[TRAIN]
    test = metrics_by_split[TEST]
    return create_local_dataframe(
        spark,
        [
            (
                spec.c,
                spec.fit_intercept,
                spec.penalty,
                cv_accuracy,
                train.accuracy,
                test.accuracy,
                test.n,
            )
        ],
        "c double, fit_intercept boolean, penalty string, "
        "cv_accuracy double, train_accuracy double, test_accuracy double, test_rows bigint",
    )


def cross_validate_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven screening metrics for each of 15 folds, using a class-balanced model on all features."""
    screening_df = load_campaign_study(spark, data_dir).screening_rows
    counts_df = tuning.cross_validate(
        screening_df, [LogisticSpec(c=10.0, balanced=True)]
    )
    return counts_df.select(
        "fold", total().alias("n"), *metric_columns(*SCREENING_METRICS)
    )


def score_live_campaigns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload the final classifier, then store and return its predictions for live campaigns."""
    output_dir = output or create_scratch_folder(spark, "live")
    SuccessClassifier.train(load_campaign_study(spark, data_dir)).save(
        spark, f"{output_dir}/model"
    )
    live_df = load_new_campaigns(spark, data_dir, "campaign_id", "state").where(
        "state = 'live'"
    )
    scored_df = SuccessClassifier.load(spark, f"{output_dir}/model").predict(live_df)
    predictions_df = scored_df.select(
        "row_id", "campaign_id", "probability", "prediction"
    )
    return StoredTable(spark, f"{output_dir}/predictions").replace(predictions_df)


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved linear model's score and prediction for every new campaign record."""
    models = SavedModels(read_table(spark, data_dir, "model_terms"), FEATURE_SPEC)
    return models.score(load_new_campaigns(spark, data_dir), ["row_id"])


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on new campaigns that have finished, and count the rows it cannot score."""
    models = SavedModels(read_table(spark, data_dir, "model_terms"), FEATURE_SPEC)
    scored_df = models.score(
        load_new_campaigns(spark, data_dir).where("label IS NOT NULL"),
        ["row_id", "label"],
    )
    counts_df = scored_df.groupBy("model_id").agg(
        F.count_if(F.isnull("prediction")).alias("unscored"), *confusion_count_columns()
    )
    all_models_df = models.model_ids.join(counts_df, "model_id", "left").fillna(0)
    return all_models_df.select(
        "*", *metric_columns("accuracy", "balanced_accuracy", "f1", "bic")
    )
