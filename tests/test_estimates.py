"""Approximate and model-based reports against exact or brute-force answers."""

import math

import numpy as np
import pytest

from tests.conftest import tables
from tidysales import entrypoints as jobs


def test_clusters_assign_every_profile_once(spark):
    out = jobs.seasonal_profile_clusters(spark, tables("sf0.01"))
    rows = out.collect()
    keys = [(r.dataset, r.product, r.uf) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        assert sum(r.profile) == pytest.approx(1.0)
        assert r.profile[r.peak_month - 1] == max(r.profile)
        assert 0 <= r.cluster < 4
