"""Linear algebra on blocks of latent factors."""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Users scored per batch, sized so that their scores fit in the CPU cache.
USER_BATCH_SIZE = 64

# Approximate number of matrix rows per batch of regressions, also sized for the CPU cache.
ROW_BATCH_SIZE = 8_192

# Below this many values, the overhead of the Huffman table outweighs the savings.
MIN_FLOATS_TO_COMPRESS = 256


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, width).astype(np.float64)


def compress_floats(values: np.ndarray) -> bytes:
    """Losslessly compress a contiguous float array.

    Factors have similar magnitudes, so the sign/exponent byte has few distinct values and is Huffman-coded. The
    remaining bytes are effectively random, so the shuffle codec cannot compress them.
    """
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    exponents = byte_planes[-1].tobytes()
    if values.size >= MIN_FLOATS_TO_COMPRESS:
        compressor = zlib.compressobj(strategy=zlib.Z_HUFFMAN_ONLY)
        exponents = min(
            exponents, compressor.compress(exponents) + compressor.flush(), key=len
        )
    return byte_planes[:-1].copy().tobytes() + exponents


def decompress_floats(compressed: bytes | pa.Buffer, out: np.ndarray) -> None:
    """Decompress ``compress_floats`` output into ``out``, a contiguous array of the original size and dtype."""
    byte_planes = out.view(np.uint8).reshape(-1, out.itemsize).T
    mantissas, exponents = np.split(
        np.frombuffer(compressed, np.uint8), [out.nbytes - out.size]
    )
    if len(exponents) < out.size:
        exponents = np.frombuffer(zlib.decompress(exponents), np.uint8)
    for plane, plane_bytes in zip(
        byte_planes, [*mantissas.reshape(out.itemsize - 1, out.size), exponents]
    ):
        plane[:] = plane_bytes


def build_normal_equations(
    fixed_factors: np.ndarray,
    factor_rows: np.ndarray,
    ratings: np.ndarray,
    degrees: np.ndarray,
    reg: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ids with the augmented matrices of their ridge regression normal equations.

    Id ``i`` owns the next ``degrees[i]`` entries of ``ratings`` and of ``factor_rows``, which indexes
    ``fixed_factors``. Matrices built from disjoint subsets of an id's ratings can be summed. Ids with the same
    number of ratings share a batched matrix multiplication.
    """
    rank = fixed_factors.shape[1]
    for ids, design, targets in _batch_by_degree(
        fixed_factors, factor_rows, ratings, degrees
    ):
        augmented = np.concatenate([design, targets], axis=2)
        yield ids, design.mT @ augmented + reg * design.shape[1] * np.eye(
            rank, rank + 1
        )


def solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    """Solve a batch of augmented matrices from ``build_normal_equations``."""
    return np.linalg.solve(equations[..., :-1], equations[..., -1:])[..., 0]


def solve_ridge(
    fixed_factors: np.ndarray,
    factor_rows: np.ndarray,
    ratings: np.ndarray,
    degrees: np.ndarray,
    reg: float,
) -> np.ndarray:
    """Solve the regressions defined by ``build_normal_equations`` for ids whose ratings are all available locally.

    Most ids have fewer ratings than factors. Since ``(V'V + cI)^-1 V' = V' (VV' + cI)^-1``, these are solved in the
    dual form, with one equation per rating instead of one per factor.
    """
    rank = fixed_factors.shape[1]
    solutions = np.empty((len(degrees), rank, 1))
    for ids, design, targets in _batch_by_degree(
        fixed_factors, factor_rows, ratings, degrees
    ):
        degree = design.shape[1]
        design_t = design.mT.copy()
        penalty = reg * degree * np.eye(min(degree, rank))
        if degree < rank:
            solutions[ids] = design_t @ np.linalg.solve(
                design @ design_t + penalty, targets
            )
        else:
            solutions[ids] = np.linalg.solve(
                design_t @ design + penalty, design_t @ targets
            )
    return solutions[..., 0]


def top_n_dot_products(
    user_factors: np.ndarray,
    business_factors: np.ndarray,
    excluded: tuple[np.ndarray, np.ndarray],
    n: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the user indices, business indices and scores of each user's top ``n`` dot products.

    ``excluded`` holds the user and business indices of pairs to skip, sorted by user. Ties are broken by the lower
    business index.
    """
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start in range(0, len(user_factors), USER_BATCH_SIZE):
        scores = user_factors[start : start + USER_BATCH_SIZE] @ business_factors.T
        excluded_slice = slice(
            *np.searchsorted(excluded[0], [start, start + USER_BATCH_SIZE])
        )
        scores[excluded[0][excluded_slice] - start, excluded[1][excluded_slice]] = (
            -np.inf
        )
        rows, columns = _top_n_per_row(scores, n)
        results.append((rows + start, columns, scores[rows, columns]))
    return tuple(map(np.concatenate, zip(*results)))


def _batch_by_degree(
    fixed_factors: np.ndarray,
    factor_rows: np.ndarray,
    ratings: np.ndarray,
    degrees: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of ids with the same number of ratings, with each id's design matrix and rating column vector."""
    offsets = np.cumsum(degrees) - degrees
    degree_order = np.argsort(degrees, kind="stable")
    distinct_degrees, group_starts = np.unique(degrees[degree_order], return_index=True)
    for degree, group_ids in zip(
        distinct_degrees.tolist(), np.split(degree_order, group_starts[1:])
    ):
        batch_size = math.ceil(ROW_BATCH_SIZE / (degree + fixed_factors.shape[1]))
        for start in range(0, len(group_ids), batch_size):
            ids = group_ids[start : start + batch_size]
            rating_indices = offsets[ids, None] + np.arange(degree)
            yield ids, fixed_factors.take(factor_rows[rating_indices], axis=0).astype(
                np.float64
            ), ratings[rating_indices, None]


def _top_n_per_row(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    kth = max(scores.shape[1] - n, 0)
    thresholds = np.maximum(
        np.partition(scores, kth, axis=1)[:, kth], np.finfo(scores.dtype).min
    )
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    is_top_n = np.arange(len(rows)) - np.searchsorted(rows, rows) < n
    return rows[is_top_n], columns[is_top_n]
