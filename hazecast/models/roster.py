"""Candidate models, keyed by the names used in reports, and their hyperparameter search spaces."""

from __future__ import annotations

from hazecast.models.bayes import GaussianNaiveBayes
from hazecast.models.boosting import BoostedClassifier, BoostedRegressor
from hazecast.models.forest import ForestClassifier, ForestRegressor
from hazecast.models.linear import ElasticNet, LeastSquares, Ridge
from hazecast.models.margins import LinearSvm, Logistic
from hazecast.models.neighbours import NearestNeighbours
from hazecast.models.preparation import INPUTS
from hazecast.models.training import Learner

_ONE_TREE = {"n_trees": 1, "bootstrap": False, "n_tried": len(INPUTS)}
_DEEP_AND_FAST = {"max_depth": 6, "learning_rate": 0.3, "min_leaf_rows": 1}

# Regularisation parameters for grid search.
RIDGE_ALPHAS = (0.1, 1.0, 10.0, 50.0, 100.0, 200.0, 500.0)
LOGISTIC_CS = (0.01, 0.1, 1.0, 10.0)

# Hyperparameter spaces for random search. Depths 4 to 7 allow 16 to 128 leaves.
REGRESSOR_SPACE = {
    "n_trees": (200, 400, 600, 800),
    "max_depth": (4, 5, 6, 7),
    "learning_rate": (0.01, 0.03, 0.05, 0.1),
    "min_leaf_rows": (20, 50, 100),
    "row_share": (0.7, 0.8, 1.0),
    "input_share": (0.7, 0.8, 1.0),
}
CLASSIFIER_SPACE = {
    "n_trees": (100, 200, 300, 500),
    "max_depth": (4, 5, 6),
    "learning_rate": (0.01, 0.05, 0.1),
    "min_leaf_rows": (20, 50, 100),
}


def regressors() -> dict[str, Learner]:
    """Return the nine candidate regressors for next-day AQI."""
    return {
        "linear": LeastSquares(),
        "ridge": Ridge(),
        "lasso": ElasticNet(l1_ratio=1.0),
        "elastic_net": ElasticNet(),
        "knn": NearestNeighbours(),
        "tree": ForestRegressor(**_ONE_TREE),
        "forest": ForestRegressor(),
        "boosted_deep": BoostedRegressor(**_DEEP_AND_FAST),
        "boosted_light": BoostedRegressor(),
    }


def classifiers(balanced: bool = False) -> dict[str, Learner]:
    """Return the seven candidate classifiers for the next-day AQI category.

    With ``balanced``, class weights give every category the same total weight, improving recall on Severe days.
    Naive Bayes and the deep boosted trees are never weighted.
    """
    return {
        "logistic": Logistic(balanced),
        "gaussian_nb": GaussianNaiveBayes(),
        "linear_svm": LinearSvm(balanced),
        "tree": ForestClassifier(balanced=balanced, **_ONE_TREE),
        "forest": ForestClassifier(balanced=balanced),
        "boosted_deep": BoostedClassifier(**_DEEP_AND_FAST),
        "boosted_light": BoostedClassifier(balanced=balanced),
    }
