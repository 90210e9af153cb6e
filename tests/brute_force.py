"""Single-machine reference implementations that share no code with the library's Spark implementations."""

import csv
import io
import re

import numpy as np

from oddsmith.queries import features_sql, splits_sql
from oddsmith.sources.csv_scan import NULL_MARKERS
from oddsmith.sources.tables import CAMPAIGN_COLUMNS
from tests.comparing import run_sql


class LocalStudy:
    """Holds the model rows in ``row_id`` order, their split and fold assignments, and the encoded new campaigns."""

    def __init__(self, data_dir: str):
        def query_to_pandas(sql: str, order_by: str = "row_id"):
            return (
                run_sql(sql, data_dir)
                .to_pandas()
                .sort_values(order_by)
                .reset_index(drop=True)
            )

        df = query_to_pandas(features_sql.PREPARED_FEATURES).query("complete")
        self.ids = df.row_id.to_numpy()
        self.y = df.label.to_numpy()
        self.x = np.stack(df.features)
        self.names = list(
            query_to_pandas(features_sql.FEATURE_SCALER, "feature_no").feature
        )
        splits = query_to_pandas(splits_sql.HOLDOUT_SPLITS)
        folds = query_to_pandas(splits_sql.STRATIFIED_FOLDS)
        self.train, self.screen_train = (
            splits[name].to_numpy() == "train"
            for name in ("main_split", "screen_split")
        )
        self.fold_15 = folds.fold_15.to_numpy()
        self.fold_5 = folds.fold_5.to_numpy()
        self.later = query_to_pandas(features_sql.ENCODED_NEW_CAMPAIGNS)
        self.later_x = np.stack(self.later.features)


def sigmoid(score):
    return (1 + np.tanh(score / 2)) / 2


def compute_principal_axes(x):
    """Return the explained sample variances in descending order and the principal axes as rows."""
    _, singular_values, axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    return singular_values**2 / (len(x) - 1), axes


def project_pca(x, x_train, components):
    return (x - x_train.mean(axis=0)) @ compute_principal_axes(x_train)[1][
        :components
    ].T


def class_weights(y, balanced=True):
    return len(y) / (2 * np.bincount(y)[y]) if balanced else np.ones(len(y))


def objective(x, y, weights, intercept, c, penalty, balanced=False):
    losses = np.logaddexp(0, (1 - 2 * y) * (x @ weights + intercept))
    regularization = np.abs(weights).sum() if penalty == "l1" else weights @ weights / 2
    return c * class_weights(y, balanced) @ losses + regularization


def fit_logistic(x, y, c=1.0, penalty="l2", fit_intercept=True, balanced=False):
    """Fit the weights and intercept by iteratively reweighted least squares, with coordinate descent for L1."""
    design = np.column_stack([x, np.full(len(x), float(fit_intercept))])
    sample_weights = c * class_weights(y, balanced)
    penalty_mask = np.append(np.ones(x.shape[1]), 0.0)
    theta = np.zeros(design.shape[1])

    def evaluate_objective(coefficients):
        return objective(
            x, y, coefficients[:-1], coefficients[-1], c, penalty, balanced
        )

    for _ in range(200):
        p = sigmoid(design @ theta)
        gradient = design.T @ (sample_weights * (p - y))
        hessian = design.T @ (
            design * (sample_weights * p * (1 - p))[:, None]
        ) + 1e-12 * np.eye(len(theta))
        if penalty == "l2":
            step = -np.linalg.solve(
                hessian + np.diag(penalty_mask), gradient + penalty_mask * theta
            )
        else:
            step = np.zeros_like(theta)
            for j in np.tile(np.arange(len(theta)), 10):
                residual_corr = (
                    (theta[j] + step[j]) * hessian[j, j]
                    - gradient[j]
                    - hessian[j] @ step
                )
                step[j] = (
                    np.sign(residual_corr)
                    * max(abs(residual_corr) - penalty_mask[j], 0)
                    / hessian[j, j]
                    - theta[j]
                )
        while evaluate_objective(theta + step) > evaluate_objective(theta) * (
            1 + 1e-14
        ):
            step /= 2
        theta += step
        if np.abs(step).max() < 1e-10:
            break
    return theta[:-1], theta[-1]


def scores(x, y, train_mask, components=None, **parameters):
    """Fit a model on the rows selected by ``train_mask`` and return decision scores for all rows."""
    features = project_pca(x, x[train_mask], components) if components else x
    weights, intercept = fit_logistic(features[train_mask], y[train_mask], **parameters)
    return features @ weights + intercept


def compute_screening_metrics(y, y_pred):
    tn, fp, fn, tp = np.bincount(2 * y + y_pred, minlength=4)
    with np.errstate(invalid="ignore"):
        recalls = np.array([tp / (tp + fn), tn / (tn + fp)])
        return {
            "bic": 2 * 52 * np.log(2) * (fp + fn) / len(y) + 2 * np.log(len(y)),
            "sensitivity": recalls[0],
            "specificity": recalls[1],
            "npv": tn / (tn + fn),
            "ppv": tp / (tp + fp),
            "balanced_accuracy": np.nanmean(recalls),
            "f1": np.nan_to_num(2 * tp / (2 * tp + fp + fn)),
        }


def pairwise_distances(x):
    """Return the Euclidean distance matrix, with infinity on the diagonal."""
    return np.array([np.linalg.norm(x - row, axis=1) for row in x]) + np.diag(
        np.full(len(x), np.inf)
    )


def find_nearest_neighbors(x, k=14):
    """Return the indices and distances of each row's nearest neighbors, excluding itself. Break ties by lowest index."""
    distances = pairwise_distances(x)
    indices = np.argsort(distances.round(9), axis=1, kind="stable")[
        :, : min(k, len(x) - 1)
    ]
    return indices, np.take_along_axis(distances, indices, axis=1)


def neighbor_retention(x, embedding):
    """Return the fraction of neighbors in the 2D embedding that are also neighbors in the original space."""
    is_retained = (
        np.take_along_axis(
            pairwise_distances(x), find_nearest_neighbors(embedding)[0], axis=1
        )
        <= find_nearest_neighbors(x)[1][:, -1:] + 1e-9
    )
    return is_retained.mean()


def assert_keeps_neighborhoods(x, embedding):
    assert np.isfinite(embedding).all()
    assert neighbor_retention(x, embedding) >= min(
        0.5, 2 * neighbor_retention(x, project_pca(x, x, 2))
    )


def directed_weights(distances):
    """Compute one point's UMAP rho, sigma and edge weights from the distances to its neighbors."""
    rho = min((d for d in distances if d > 0), default=0.0)
    min_sigma = 0.001 * sum(distances) / 15

    def compute_weights(sigma):
        return [1.0 if d <= rho else np.exp((rho - d) / sigma) for d in distances]

    low, high = min_sigma, 1e6
    if sum(compute_weights(low)) < np.log2(15) < sum(compute_weights(high)):
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (
                (low, middle)
                if sum(compute_weights(middle)) > np.log2(15)
                else (middle, high)
            )
    return rho, low, compute_weights(low)


def parse_csv_records(content):
    """Parse file content with Python's ``csv`` module and return the non-empty records, header first."""
    csv.field_size_limit(10**8)
    return [
        fields
        for fields in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if fields
    ]


def parse_typed_records(files):
    """Return a folder's valid CSV records in order, as tuples of path, record number and the 12 typed values."""

    def cast_value(text, data_type):
        if text is None or text in NULL_MARKERS:
            return None
        if data_type == "boolean":
            return bool(["false", "true"].index(text.lower()))
        if data_type != "string" and re.search(r"[^0-9eE.+-]", text):
            raise ValueError(text)
        if data_type == "bigint" and not -(2**63) <= int(text) < 2**63:
            raise ValueError(text)
        return {"string": str, "bigint": int, "double": float}[data_type](text)

    valid_records = []
    for path in sorted(
        path for path in files if path.endswith(".csv") and "/" not in path
    ):
        header, *records = parse_csv_records(files[path]) or [[]]
        for record_no, fields in enumerate(
            records if set(CAMPAIGN_COLUMNS) <= set(header) else [], 1
        ):
            fields_by_name = dict(zip(header, fields))
            try:
                record = [
                    cast_value(fields_by_name.get(name), data_type)
                    for name, data_type in CAMPAIGN_COLUMNS.items()
                ]
                valid_records.append((path, record_no, *record))
            except ValueError:
                continue
    return valid_records
