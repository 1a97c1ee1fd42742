"""Eigenvectors of a symmetric matrix by spectral divide and conquer on polar decompositions."""

from __future__ import annotations

import numpy as np

#: Below this share of the whole matrix's norm, what couples two subspaces is rounding.
ROUNDING = 1e-14


def polar_factor(a: np.ndarray, least: float = 1e-16) -> np.ndarray:
    """The orthogonal factor of ``a``, by the dynamically weighted Halley iteration on QR decompositions.

    For a symmetric matrix it has the same eigenvectors and the signs of the
    eigenvalues.  ``least`` bounds the ratio of the smallest to the largest
    singular value from below; from 1e-16 some seven steps are needed.
    """
    n = len(a)
    x = a / np.linalg.norm(a)
    for _ in range(30):
        ratio = np.cbrt(4 * (1 - least**2) / least**4)
        root = np.sqrt(1 + ratio)
        first = root + 0.5 * np.sqrt(8 - 4 * ratio + 8 * (2 - least**2) / (least**2 * root))
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(third) * x, np.eye(n))))
        new = second / third * x + (first - second / third) / np.sqrt(third) * (q[:n] @ q[n:].T)
        moved = np.linalg.norm(new - x)
        x = (new + new.T) / 2
        least = min(1.0, least * (first + second * least**2) / (1 + third * least**2))
        if least > 1 - 1e-15 and moved < 1e-9:
            break
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, the one with the larger eigenvalues first."""
    n = len(a)
    diagonal = np.diag(a)
    rng = np.random.default_rng(0)
    best = None
    # An eigenvalue on the shift itself has no sign, and then another shift is tried.
    for shift in (np.median(diagonal), diagonal.mean(), *rng.uniform(diagonal.min(), diagonal.max(), 6)):
        shifted = a - shift * np.eye(n)
        if not shifted.any():
            continue
        projector = (np.eye(n) + polar_factor(shifted)) / 2
        size = int(round(np.trace(projector)))
        if not 0 < size < n:
            continue
        basis = np.linalg.qr(projector @ rng.standard_normal((n, size)))[0]
        whole = np.linalg.qr(projector @ basis, mode="complete")[0]
        upper, lower = whole[:, :size], whole[:, size:]
        coupling = np.linalg.norm(lower.T @ a @ upper)
        if best is None or coupling < best[0]:
            best = coupling, upper, lower
        if coupling <= 100 * ROUNDING * n * scale:
            break
    return None if best is None else best[1:]


def eigen(a: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of the symmetric matrix ``a``.

    The polar factor of the shifted matrix gives a projector on the subspace of
    all eigenvalues above the shift.  The matrix is cut down to that subspace
    and to the rest, and both are divided again until one dimension is left or
    nothing but rounding lies off the diagonal.
    """
    scale = np.linalg.norm(a) if scale is None else scale
    n = len(a)
    apart = np.linalg.norm(a - np.diag(np.diag(a))) > ROUNDING * scale
    halves = _split(a, scale) if n > 1 and apart else None
    if halves is None:
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(n)[:, order]
    values, vectors = [], []
    for basis in halves:
        inner = basis.T @ a @ basis
        found, inside = eigen((inner + inner.T) / 2, scale)
        values.append(found)
        vectors.append(basis @ inside)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
