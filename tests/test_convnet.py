"""Convolutional networks given as tables, against plain loops over small made-up weights."""

from __future__ import annotations

import numpy as np

from sextant.operators import convnet


def _network(spark, shapes):
    """A made-up network: (units, channels, size, stride) per layer."""
    rng = np.random.default_rng(5)
    rows = [(i + 1, u, size, stride, rng.normal(0, 0.1, channels * size * size).tolist(), float(rng.normal()))
            for i, (units, channels, size, stride) in enumerate(shapes) for u in range(units)]
    table = spark.createDataFrame(rows, "layer int, unit int, size int, stride int, weights array<float>, bias float")
    return convnet.read_network(table.repartition(3))


def test_forward_matches_loops(spark):
    layers = _network(spark, [(4, 3, 3, 2), (2, 4, 2, 1)])
    x = image = np.random.default_rng(1).uniform(0, 255, (3, 11, 9))
    for n, (weights, bias, stride) in enumerate(layers):
        size = weights.shape[2]
        out = np.zeros((len(weights), (x.shape[1] - size) // stride + 1, (x.shape[2] - size) // stride + 1))
        for u, r, c in np.ndindex(out.shape):
            window = x[:, r * stride:r * stride + size, c * stride:c * stride + size]
            out[u, r, c] = (weights[u] * window).sum() + bias[u]
        x = out if n == len(layers) - 1 else np.maximum(out, 0)
    assert np.allclose(convnet.forward(layers, image), x, rtol=1e-3, atol=1e-3)


def test_overlapping_boxes_of_a_class_keep_the_best():
    boxes = np.array([[1, 0.5, 0, 0, 1, 1], [1, 0.9, 0, 0, 1, 0.9], [2, 0.4, 0, 0, 1, 1], [1, 0.3, 0.9, 0.9, 1, 1], [-1, -1, 0, 0, 1, 1]])
    assert convnet.suppress_overlaps(boxes)[:, 0].tolist() == [-1, 1, 2, 1, -1]


def test_boxes_lie_around_their_window(spark):
    # One class and background; the box reaches 0.1 to every side of the window's centre.
    layer = convnet.Layer(np.zeros((6, 3, 4, 4), np.float32), np.array([3, 0, 0.1, 0.1, 0.1, 0.1], np.float32), 4)
    boxes = convnet.grid_detector([layer], 1)()(np.zeros((1, 3, 8, 8)))[0]
    assert np.allclose(boxes[:, 2:], [[x - 0.1, y - 0.1, x + 0.1, y + 0.1] for y in (0.25, 0.75) for x in (0.25, 0.75)])
