"""Named estimators and hyperparameter grids used by the model comparison jobs."""

from __future__ import annotations

from dwellfit.models.boosting import GradientBoosting
from dwellfit.models.decision_tree import DecisionTree
from dwellfit.models.forest import RandomForest
from dwellfit.models.linear import (
    LeastSquares,
    Ridge,
    TunedElasticNet,
    TunedLasso,
    TunedRidge,
)
from dwellfit.models.nearest_neighbors import NearestNeighbors
from dwellfit.models.selection import build_parameter_grid
from dwellfit.models.support_vectors import SupportVectorRegressor

LINEAR_MODELS = {
    "ols": LeastSquares(),
    "ridge": TunedRidge(),
    "lasso": TunedLasso(),
    "elastic_net": TunedElasticNet(),
    "svr": SupportVectorRegressor("linear"),
}

# Three histogram boosting configurations: a few deep trees, row subsampling with large leaves, and coarse bins.
BOOSTING_VARIANTS = {
    "variant_1": GradientBoosting(
        trees=30, max_depth=6, learning_rate=0.3, min_leaf=5, max_bins=256
    ),
    "variant_2": GradientBoosting(
        trees=45,
        max_depth=5,
        learning_rate=0.2,
        min_leaf=20,
        max_bins=128,
        subsample=0.8,
    ),
    "variant_3": GradientBoosting(
        trees=45, max_depth=4, learning_rate=0.35, min_leaf=10, max_bins=64
    ),
}

TREE_ENSEMBLES = {
    "random_forest": RandomForest(),
    "gradient_boosting": GradientBoosting(),
    "variant_1": BOOSTING_VARIANTS["variant_1"],
    "variant_2": BOOSTING_VARIANTS["variant_2"],
}

# One estimator per model family, keyed by the name of the corresponding job.
MODEL_FAMILIES = {
    "fit_predict_linear": LeastSquares(),
    "ridge_cv": TunedRidge(),
    "lasso_cv": TunedLasso(),
    "elastic_net_cv": TunedElasticNet(),
    "decision_tree_predict": DecisionTree(),
    "knn_regression": NearestNeighbors(),
    "random_forest": RandomForest(),
    "gradient_boosting": GradientBoosting(),
    "svr_linear": SupportVectorRegressor("linear"),
    "svr_rbf": SupportVectorRegressor("rbf"),
}

TREE_GRID = build_parameter_grid(DecisionTree(), max_depth=(4, 6, 8), min_leaf=(1, 20))

# SVR search grid over epsilon, gamma and kernel, with the cost parameter left at its default.
SUPPORT_VECTOR_GRID = build_parameter_grid(
    SupportVectorRegressor(),
    epsilon=(0.01, 0.1, 1),
    gamma=("scale", 0.01, 0.1, 1),
    kernel=("rbf", "linear"),
)

RIDGE_GRID = build_parameter_grid(Ridge(), alpha=(0.01, 0.1, 1, 10, 100, 1000, 10000))

NEIGHBOR_COUNTS = (1, 3, 5, 10, 20)
NEIGHBOR_GRID = build_parameter_grid(NearestNeighbors(), k=NEIGHBOR_COUNTS)

BOOSTING_GRID = build_parameter_grid(
    GradientBoosting(), learning_rate=(0.1, 0.3), max_depth=(2, 3, 4), trees=(50, 100)
)

# Deep trees need more bins than the default to match the accuracy of exact splits.
FOREST_GRID = build_parameter_grid(
    RandomForest(max_bins=64), max_depth=(4, 6, 8, 10), trees=(25, 50, 100)
)
