"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal, quotient-difference steps with
shifts find its squared singular values to high relative accuracy, and a twisted
factorisation gives each vector.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor ``v`` of ``matrix = u @ bidiagonal @ v.T``."""
    a, n = matrix.astype(float).copy(), len(matrix)
    v = np.eye(n)

    def reflect(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection turns ``x`` to its first axis."""
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for k in range(n):
        w = reflect(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < n - 2:
            w = reflect(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One differential quotient-difference step; None if the shift exceeds the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    seen = [d]
    for k in range(len(e)):
        top = d + e[k]
        if d < 0 or top <= 0:
            return None
        ratio = q[k + 1] / top
        new_q.append(top)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
        seen.append(d)
    return None if d < 0 else (new_q + [d], new_e, seen)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, falling.

    The sum of the reciprocals of a step's intermediates is the trace of the
    inverse, and one over it never exceeds the smallest value: a safe shift that
    converges as Newton's method does.
    """
    q, e, total, found = (diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0, []
    tiny = float(max([*q, *e, 0.0])) * np.finfo(float).tiny ** 0.5
    while q:
        if not e:
            found.append(total + q.pop())
            continue
        if e[-1] <= EPS ** 2 * (total + q[-1]) or q[-1] + e[-1] <= tiny:
            found.append(total + q.pop())
            e.pop()
            continue
        # A zero in the middle splits the matrix; the parts are solved one by one.
        cut = next((k for k, x in enumerate(e) if x <= EPS ** 2 * (total + min(q[k], q[k + 1]))), None)
        if cut is not None:
            parts = [(q[:cut + 1], e[:cut]), (q[cut + 1:], e[cut + 1:])]
            return np.sort(np.concatenate([found, *[total + squared_singular_values(np.sqrt(a), np.sqrt(b)) for a, b in parts]]))[::-1]
        step = _qd_step(q, e, 0.0)
        q, e, seen = step
        if min(seen) <= tiny:
            continue
        shift = (1 - 4 * len(q) * EPS) / sum(1 / d for d in seen)
        shifted = _qd_step(q, e, shift)
        if shifted and total + shift > total:
            q, e, _ = shifted
            total += shift
    return np.sort(np.array(found))[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit right singular vector of a bidiagonal matrix for a squared singular value.

    The shifted normal matrix is factorised from the top and from the bottom; both
    are joined where they leave the smallest rest, and that row's equation is dropped.
    """
    d, n = diagonal ** 2, len(diagonal)
    safe = lambda x: x if abs(x) > 1e-300 else 1e-300
    low = np.divide(above, diagonal[:-1], out=np.zeros(n - 1), where=diagonal[:-1] != 0)
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.full(n, d[-1] - value)
    for k in range(n - 1):
        down[k] = d[k] * low[k] / safe(s[k] + d[k])
        s[k + 1] = down[k] * low[k] * s[k] - value
    for k in range(n - 2, -1, -1):
        ratio = d[k] / safe(d[k] * low[k] ** 2 + p[k + 1])
        up[k] = low[k] * ratio
        p[k] = p[k + 1] * ratio - value
    rest = s + p + value
    twist = int(np.argmin(np.abs(rest)))
    z = np.zeros(n)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def right_singular_vectors(matrix: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, falling, and as columns the right singular vectors of the first ``top``.

    Vectors of values that are equal or nearly so are made orthogonal to each other.
    Values of zero, whose vectors have no use here, get none.
    """
    diagonal, above, v = bidiagonalize(matrix)
    values, found = squared_singular_values(diagonal, above), []
    for k, value in enumerate(values[:min(top, np.count_nonzero(values))]):
        z = twisted_vector(diagonal, above, value)
        near = [found[j] for j in range(k) if values[j] - value <= 1e-6 * values[0]]
        if near:
            basis = np.array(near).T
            left = z - basis @ (basis.T @ z)
            if np.linalg.norm(left) < 1e-4:  # the same vector came out again: take any other that solves the equation
                normal = np.diag(diagonal ** 2) + np.diag(np.append(0, above ** 2)) + np.diag(diagonal[:-1] * above, 1) + np.diag(diagonal[:-1] * above, -1)
                left = np.random.default_rng(k).normal(size=len(z))
                for _ in range(3):
                    left -= basis @ (basis.T @ left)
                    left = np.linalg.solve(normal - (value * (1 + 1e-13) + 1e-300) * np.eye(len(z)), left / np.linalg.norm(left))
            left = left - basis @ (basis.T @ left)
            z = left / np.linalg.norm(left)
            z = z - basis @ (basis.T @ z)
            z /= np.linalg.norm(z)
        found.append(z)
    return values, v @ np.array(found).reshape(-1, len(v)).T
