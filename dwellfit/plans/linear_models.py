"""Jobs that fit and evaluate linear and support vector models trained on the labelled listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from dwellfit.dataset import Dataset
from dwellfit.explain.coefficients import (
    build_coefficient_table,
    compare_with_reference,
)
from dwellfit.models.linear import (
    LeastSquares,
    LinearModel,
    RegularizationPath,
    TunedElasticNet,
    TunedLasso,
    TunedRidge,
)
from dwellfit.models.selection import holdout_metrics
from dwellfit.models.support_vectors import SupportVectorRegressor
from dwellfit.operators.diagnostics import ErrorAnalysis
from dwellfit.operators.synthesis import INTERCEPT
from dwellfit.runtime import resolve_output_folder, create_small_df
from dwellfit.sources import model_store
from dwellfit.sources.tables import (
    read_appraisals,
    read_listings,
    read_table,
    write_table,
)


def fit_predict_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit OLS, save it with its preprocessor, and predict each appraisal's price with the reloaded model."""
    path = f"{resolve_output_folder(spark, 'fit_predict_linear', output_dir)}/model"
    model_store.save(spark, LeastSquares().fit(read_listings(spark, data_dir)), path)
    predictions_df = model_store.load(spark, path).predict(
        read_appraisals(spark, data_dir)
    )
    return predictions_df.select("appraisal_id", "price", "prediction")


def residual_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the linear model's errors on the labelled appraisals, and write the residuals and their histogram."""
    output_path = resolve_output_folder(spark, "residual_report", output_dir)
    test = read_appraisals(spark, data_dir).labelled()
    predictions_df = LeastSquares().fit(read_listings(spark, data_dir)).predict(test)
    residuals_df = ErrorAnalysis(
        predictions_df.select(test.key, test.label, "prediction"), test.label
    ).per_row()
    analysis = ErrorAnalysis(
        write_table(residuals_df, f"{output_path}/residuals"), test.label
    )
    write_table(analysis.histogram(), f"{output_path}/histogram")
    return analysis.overview()


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the OLS coefficients in both standardized and original units."""
    return build_coefficient_table(
        spark, LeastSquares().fit(read_listings(spark, data_dir))
    )


def coefficient_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the OLS coefficients with the expected effects in the price guide."""
    model = LeastSquares().fit(read_listings(spark, data_dir))
    return compare_with_reference(model, read_table(spark, data_dir, "price_guide"))


def ridge_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the ridge penalty by leave-one-out cross-validation, and save the best model."""
    reg_path = TunedRidge().path(read_listings(spark, data_dir))
    model_store.save(
        spark,
        reg_path.best,
        f"{resolve_output_folder(spark, 'ridge_cv', output_dir)}/model",
    )
    return _build_regularization_path_table(
        reg_path, "loo_mse", read_appraisals(spark, data_dir)
    ).drop("step")


def lasso_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select among 100 lasso penalties by five-fold cross-validation, and save the best model."""
    reg_path = TunedLasso().path(read_listings(spark, data_dir))
    model_store.save(
        spark,
        reg_path.best,
        f"{resolve_output_folder(spark, 'lasso_cv', output_dir)}/model",
    )
    return _build_regularization_path_table(
        reg_path, "cv_mse", read_appraisals(spark, data_dir)
    )


def elastic_net_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the elastic-net penalty by five-fold cross-validation, and report the refitted coefficients."""
    reg_path = TunedElasticNet().path(read_listings(spark, data_dir))
    return _build_coefficient_table(
        spark,
        reg_path.best,
        alpha=reg_path.alphas[reg_path.chosen],
        cv_mse=reg_path.errors[reg_path.chosen],
    )


def svr_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear support vector regression, which is robust to price outliers, and report its coefficients."""
    train = read_listings(spark, data_dir).labelled()
    estimator = SupportVectorRegressor("linear")
    model = estimator.fit(train)
    row_count, objective = estimator.linear_objective(model, train)
    coefficients_df = _build_coefficient_table(
        spark, model, n_train=row_count, objective=objective
    )
    return coefficients_df.withColumn("n_train", expr("BIGINT(n_train)"))


def svr_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each appraisal's price using support vector regression with an approximate RBF kernel."""
    model = SupportVectorRegressor("rbf").fit(read_listings(spark, data_dir))
    predictions_df = model.predict(read_appraisals(spark, data_dir))
    return predictions_df.select(
        "appraisal_id", "price", lit(model.basis.gamma).alias("gamma"), "prediction"
    )


def _build_regularization_path_table(
    reg_path: RegularizationPath, error: str, test: Dataset
) -> DataFrame:
    rows = (
        (
            step,
            reg_path.alphas[step],
            reg_path.errors[step],
            metrics.rmse,
            step == reg_path.chosen,
        )
        for step, metrics in enumerate(holdout_metrics(reg_path.models, test))
    )
    return create_small_df(
        test.spark,
        rows,
        f"step int, alpha double, {error} double, test_rmse double, chosen boolean",
    )


def _build_coefficient_table(
    spark: SparkSession, model: LinearModel, **constants: float
) -> DataFrame:
    rows = [
        *zip(model.preparation.feature_names, model.coefficients),
        (INTERCEPT, model.intercept),
    ]
    coefficients_df = create_small_df(spark, rows, "feature string, coefficient double")
    return coefficients_df.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
