"""The expectation step (E-step) of a Gaussian mixture model on a block of points."""

import numpy as np


class MixtureDensity:
    """A Gaussian mixture precomputed for batch evaluation. Works in log space to avoid underflow on distant points."""

    def __init__(self, weights: np.ndarray, means: np.ndarray, covariances: np.ndarray):
        cholesky_factors = np.linalg.cholesky(covariances)
        log_normalizers = (
            np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(axis=1)
            + means.shape[1] * np.log(2 * np.pi) / 2
        )
        self.means = means
        self.whiteners = np.linalg.inv(cholesky_factors)
        self.log_scales = np.log(weights) - log_normalizers

    def posteriors(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's posterior probability for each component, and each point's log-likelihood."""
        mahalanobis_sq = [
            (((points - mean) @ w.T) ** 2).sum(axis=1)
            for mean, w in zip(self.means, self.whiteners)
        ]
        log_joint = self.log_scales - np.column_stack(mahalanobis_sq) / 2
        max_log_joint = log_joint.max(axis=1, keepdims=True)
        unnormalized = np.exp(log_joint - max_log_joint)
        total = unnormalized.sum(axis=1, keepdims=True)
        return unnormalized / total, (max_log_joint + np.log(total)).ravel()

    def moments(self, points: np.ndarray) -> tuple[np.ndarray, float]:
        """Return each component's weighted sum of ``z z'`` for ``z = (1, point - mean)``, and the total log-likelihood.

        Centering on the current means preserves precision for low-variance components far from the origin.
        """
        posteriors, log_likelihoods = self.posteriors(points)
        moment_sums = []
        for mean, responsibilities in zip(self.means, posteriors.T):
            z = np.column_stack([np.ones(len(points)), points - mean])
            moment_sums.append((z * responsibilities[:, None]).T @ z)
        return np.array(moment_sums), log_likelihoods.sum()
