"""What the embedding operators share: usable vectors, unit vectors, sign hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame) -> DataFrame:
    """Rows with a ``vec_id`` whose ``embedding`` is a finite vector other than zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                    & finite & F.exists("embedding", lambda x: x != 0))


def unit_rows(vectors) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares can't overflow now
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sign_hashes(units: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """One code per row and table: on which side of ``bits`` random hyperplanes it lies.

    ``bits`` is 64 at most.  The planes depend on the seed and the dimension
    only, so that all tasks draw the same ones.
    """
    planes = np.random.default_rng([seed, units.shape[1]]).normal(size=(units.shape[1], tables * bits))
    signs = (units @ planes > 0).reshape(len(units), tables, bits)
    codes = np.zeros((len(units), tables), np.uint64)
    for i in range(bits):
        codes = (codes << np.uint64(1)) | signs[:, :, i]
    return codes
