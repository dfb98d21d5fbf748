"""Grouping of linked rows within one task, so that a group is passed on as a star, not as all pairs."""

from __future__ import annotations

import numpy as np


def merge_groups(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``label`` (each row's group, named by its first row) after linking rows i[k] and j[k]."""
    while len(i):
        a, b = label[i], label[j]
        differ = a != b
        if not differ.any():
            break
        i, j, a, b = i[differ], j[differ], a[differ], b[differ]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label
