"""Brute-force reference implementations used to validate the distributed statistics."""

import math

import numpy as np


def normal_upper_tail(z: float) -> float:
    """Return P(Z > z) for the standard normal distribution."""
    return math.erfc(z / math.sqrt(2)) / 2


def student_upper_tail(t: float, dof: float) -> float:
    """Return P(T > t) by integrating Student's t density over the angle atan(t / sqrt(dof))."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    start = math.atan(abs(t) / math.sqrt(dof))
    half_span = min(math.pi / 2 - start, 15 / math.sqrt(dof)) / 2
    area = half_span * weights @ np.cos(start + half_span * (nodes + 1)) ** (dof - 1)
    tail = (
        area
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return float(tail if t > 0 else 1 - tail)


def count_pairwise_wins(a, b) -> float:
    """Return the Mann-Whitney U statistic: the number of pairs with a > b, counting ties as 0.5."""
    differences = np.subtract.outer(np.asarray(a), np.asarray(b))
    return float((differences > 0).sum() + (differences == 0).sum() / 2)


def auc(labels, scores) -> float | None:
    """Return the ROC AUC: the fraction of positive-negative pairs that are ranked correctly."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    return (
        count_pairwise_wins(pos, neg) / len(pos) / len(neg)
        if len(pos) and len(neg)
        else None
    )


def correlation(x, y) -> tuple[float | None, float | None]:
    """Return Pearson's r and its two-sided p-value."""
    if len(set(x)) < 2 or len(set(y)) < 2:
        return None, None
    r = float(np.corrcoef(x, y)[0, 1])
    dof = len(x) - 2
    if dof < 1:
        return r, None
    p = 2 * student_upper_tail(abs(r) * math.sqrt(dof / (1 - r * r)), dof)
    return r, p if p >= 1e-300 else 0.0


def two_sample_test(a, b) -> dict:
    """Run Welch's t-test and the Mann-Whitney U test with the one-sided alternative a > b."""
    a, b = np.asarray(a), np.asarray(b)
    means = [float(sample.mean()) if len(sample) else None for sample in (a, b)]
    result = {
        "n_neg": len(a),
        "n_pos": len(b),
        "mean_neg": means[0],
        "mean_pos": means[1],
    }
    result |= dict.fromkeys(
        ("mean_diff", "t", "dof", "p_welch", "cohens_d", "u", "p_rank")
    )
    if len(a) and len(b):
        n = len(a) + len(b)
        ties = np.unique(np.concatenate([a, b]), return_counts=True)[1]
        variance = (
            len(a) * len(b) / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1)))
        )
        result |= {"mean_diff": means[0] - means[1], "u": count_pairwise_wins(a, b)}
        if len(ties) > 1:
            z = (result["u"] - len(a) * len(b) / 2 - 0.5) / math.sqrt(variance)
            result["p_rank"] = normal_upper_tail(z)
    if min(len(a), len(b)) > 1 and (np.ptp(a) or np.ptp(b)):
        squared_se = np.array([a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)])
        t = result["mean_diff"] / math.sqrt(squared_se.sum())
        dof = squared_se.sum() ** 2 / (squared_se**2 / [len(a) - 1, len(b) - 1]).sum()
        d = result["mean_diff"] / math.sqrt((a.var(ddof=1) + b.var(ddof=1)) / 2)
        result |= {
            "t": t,
            "dof": dof,
            "p_welch": student_upper_tail(t, dof),
            "cohens_d": d,
        }
    return result | {
        "supported": result["p_welch"] is not None and result["p_welch"] < 0.05
    }


def robust_regression(df, outcome: str, terms: list[str]) -> list[dict]:
    """Fit OLS with HC3 standard errors on the full design matrix; return [] if the fit is unusable."""
    df = df.dropna(subset=[outcome, *terms])
    design = np.column_stack([np.ones(len(df)), df[terms]])
    y = df[outcome].to_numpy()
    n, k = design.shape
    if n < 50 or np.linalg.matrix_rank(design) < k:
        return []
    pseudoinverse = np.linalg.pinv(design)
    coefs = pseudoinverse @ y
    residuals = y - design @ coefs
    leverage = (design * pseudoinverse.T).sum(axis=1)
    if leverage.max() > 1 - 1e-9 or np.abs(residuals).max() < 1e-12:
        return []
    std_errs = np.linalg.norm(pseudoinverse * residuals / (1 - leverage), axis=1)
    r2 = 1 - residuals.var() / y.var()
    return [
        {
            "term": term,
            "coef": coef,
            "std_err": std_err,
            "z": coef / std_err,
            "p": 2 * normal_upper_tail(abs(coef / std_err)),
            "ci_low": coef - 1.959963985 * std_err,
            "ci_high": coef + 1.959963985 * std_err,
            "n": n,
            "r2": r2,
            "adj_r2": 1 - (1 - r2) * (n - 1) / (n - k),
        }
        for term, coef, std_err in zip(["intercept", *terms], coefs, std_errs)
    ]


def ridge_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize the L2-penalised mean log loss with Newton's method. Column 0 is the intercept."""
    ridge = 2 * penalty * np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefs = np.zeros(design.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (p - labels) / len(labels) + ridge @ coefs
        coefs -= np.linalg.solve(
            (design.T * (p * (1 - p))) @ design / len(labels) + ridge, gradient
        )
    return coefs


def log_loss(labels, probabilities) -> float:
    """Return the mean negative log probability of the true class."""
    return float(
        -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()
    )


def boosted_scores(train, test, features: list[str], settings) -> np.ndarray:
    """Return test set log odds from second-order boosting on 256 bins (Chen and Guestrin 2016)."""
    rng = np.random.default_rng(settings.seed)
    labels = train.vol_up.to_numpy()
    n = len(train)
    values = np.vstack([train[features], test[features]])
    edges = np.quantile(values[:n], np.arange(1, 256) / 256, axis=0)
    bins = np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges.T, values.T)
        ]
    )
    log_odds = np.zeros(len(values))
    row_indices = np.arange(len(values))
    for _ in range(settings.trees):
        p = 1 / (1 + np.exp(-log_odds[:n]))
        sample_mask = rng.random(n) < settings.row_share
        derivatives = ((p - labels) * sample_mask, p * (1 - p) * sample_mask)
        sampled_features = rng.permutation(bins)[
            : round(settings.feature_share * len(features))
        ]
        node = np.zeros(len(values), int)
        for level in range(settings.depth):
            hist_indices = node[:n] * 256 + sampled_features[:, :n]
            histograms = np.array(
                [
                    [np.bincount(i, d, 256 << level) for i in hist_indices]
                    for d in derivatives
                ]
            )
            g, h = (
                histograms.reshape(2, len(sampled_features), -1, 256)
                .swapaxes(1, 2)
                .cumsum(axis=3)
            )
            gains = g**2 / (h + 1) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + 1)
            feature, split_bin = np.divmod(
                gains.reshape(1 << level, -1).argmax(axis=1), 256
            )
            node = 2 * node + (
                sampled_features[feature[node], row_indices] > split_bin[node]
            )
        g, h = (np.bincount(node[:n], d, 1 << settings.depth) for d in derivatives)
        log_odds -= settings.learning_rate * (g / (h + 1))[node]
    return log_odds[n:]
