"""Keys and people found in the data, compared with plain enumerations. All people are made up."""

from __future__ import annotations

import itertools
import random

import pytest

from rosterflow.operators.graph import connected


def test_connected_reaches_along_chains(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (35, 30), (30, 30), (7, 3)] + [(100, 101 + i) for i in range(50)]
    roots = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {i: 0 for i in range(1, 21)} | {40: 30, 35: 30} | {101 + i: 100 for i in range(50)}
