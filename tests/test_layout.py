"""Tests for the embedding layout methods."""

import tracemalloc

import numpy as np
import pytest
from tabwright.spatial.umap import Umap


def test_umap_curve_matches_published_parameters():
    assert Umap(min_distance=0.1).curve() == pytest.approx((1.577, 0.895), abs=1e-3)
