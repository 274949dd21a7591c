"""Convolutional networks given as a table, to classify photos and find objects in them.

A network is a fixed table of about a hundred rows, one per (layer, unit), with the
side and step of its square window, its weights by input channel, row and column,
and its bias. Nothing is padded; a ReLU follows all layers but the last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sextant.operators.vision import CLASSIFY_SCHEMA, few_at_a_time, rgb_input
from sextant.session import ship_package


class Layer(NamedTuple):
    weights: np.ndarray  # (units, channels, size, size)
    bias: np.ndarray
    stride: int


def read_network(table: DataFrame) -> list[Layer]:
    """The layers of a network table, in order."""
    rows = table.orderBy("layer", "unit").collect()
    layers = []
    for number in sorted({r["layer"] for r in rows}):
        units = [r for r in rows if r["layer"] == number]
        size = units[0]["size"]
        weights = np.array([r["weights"] for r in units], np.float32).reshape(len(units), -1, size, size)
        layers.append(Layer(weights, np.array([r["bias"] for r in units], np.float32), units[0]["stride"]))
    return layers


def forward(layers: list[Layer], image: np.ndarray) -> np.ndarray:
    """The last layer's values, (units, rows, columns), for one (channels, height, width) image."""
    x = image.astype(np.float32)
    for i, (weights, bias, stride) in enumerate(layers):
        windows = np.lib.stride_tricks.sliding_window_view(x, weights.shape[2:], axis=(1, 2))[:, ::stride, ::stride]
        x = np.tensordot(weights, windows, axes=((1, 2, 3), (0, 3, 4))) + bias[:, None, None]
        if i < len(layers) - 1:
            x = np.maximum(x, 0)
    return x


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z.astype(np.float64) - z.max(axis=0))
    return e / e.sum(axis=0)


def classify_photos(decoded: DataFrame, layers: list[Layer], class_names: DataFrame, size: int = 224) -> DataFrame:
    """Top class, its name and probability per decoded photo; a class's score is its mean over all positions."""
    ship_package(decoded.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in few_at_a_time(batches):
            p = np.stack([softmax(forward(layers, image).mean(axis=(1, 2))) for image in rgb_input(pdf, size)])
            top = p.argmax(axis=1)
            yield pd.DataFrame({"photo_id": pdf["photo_id"].to_numpy(), "class_id": top.astype(np.int32),
                                "probability": p[np.arange(len(p)), top]})

    scored = decoded.select("photo_id", "height", "width", "channels", "data").mapInPandas(score, CLASSIFY_SCHEMA)
    return (scored.join(class_names.select("class_id", "class_name"), "class_id", "left")
            .select("photo_id", "class_id", "class_name", "probability"))


def suppress_overlaps(boxes: np.ndarray, most: float = 0.5) -> np.ndarray:
    """Mark boxes (class, score, corners) that overlap a better one of their class by more than `most` with class -1."""
    boxes, kept = boxes.copy(), []
    area = np.prod(np.maximum(boxes[:, 4:] - boxes[:, 2:4], 0), axis=1)
    for i in np.argsort(-boxes[:, 1], kind="stable"):
        if boxes[i, 0] < 0:
            continue
        rivals = [j for j in kept if boxes[j, 0] == boxes[i, 0]]
        low, high = np.maximum(boxes[rivals, 2:4], boxes[i, 2:4]), np.minimum(boxes[rivals, 4:], boxes[i, 4:])
        shared = np.prod(np.maximum(high - low, 0), axis=1)
        if np.any(shared > most * (area[rivals] + area[i] - shared)):
            boxes[i, :2] = -1
        else:
            kept.append(i)
    return boxes


def grid_detector(layers: list[Layer], n_classes: int) -> Callable:
    """A detector for `vision.detect_objects` from a network that describes one box at each position of a grid.

    Units: the classes, background, then the distances from the position's centre to
    the box's left, top, right and bottom edge, as fractions of the image.
    """
    step, middle = 1, 0.5
    for layer in layers:
        middle += (layer.weights.shape[2] - 1) / 2 * step
        step *= layer.stride

    def detect(images: np.ndarray) -> list[np.ndarray]:
        found = []
        for image in images:
            out = forward(layers, image)
            p = softmax(out[:n_classes + 1]).reshape(n_classes + 1, -1)
            rows, columns = np.indices(out.shape[1:]).reshape(2, -1)
            y, x = (middle + step * rows) / image.shape[1], (middle + step * columns) / image.shape[2]
            left, top, right, bottom = out[n_classes + 1:].reshape(4, -1)
            best = p.argmax(axis=0)
            nothing = best == n_classes
            found.append(suppress_overlaps(np.stack([
                np.where(nothing, -1, best), np.where(nothing, -1, p.max(axis=0)), x - left, y - top, x + right, y + bottom], axis=1)))
        return found
    return lambda: detect
