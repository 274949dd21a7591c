"""Photo decoding, resizing, top boxes and label files on inputs built here."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np

from sextant.operators import vision
from sextant.plans import photos


def _png(rgb: np.ndarray) -> bytes:
    """Encode an (H, W, 3) uint8 array as an 8-bit RGB PNG without filters."""
    h, w, _ = rgb.shape

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + rgb[y].tobytes() for y in range(h))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def _images(folder: str) -> dict:
    rng = np.random.default_rng(3)
    imgs = {}
    for pid, (h, w) in {101: (24, 40), 102: (37, 29), 103: (50, 64)}.items():
        img = rng.integers(0, 256, (h, w, 3), dtype=np.uint8)
        imgs[pid] = img
        with open(os.path.join(folder, f"{pid}.png"), "wb") as f:
            f.write(_png(img))
    with open(os.path.join(folder, "104.png"), "wb") as f:
        f.write(_png(imgs[101])[:40])
    open(os.path.join(folder, "105.png"), "wb").close()
    return imgs


def test_decode_sizes_sums_and_rejects(spark, scratch):
    imgs = _images(scratch)
    out = {r["photo_id"]: r for r in photos.photo_decode(spark, scratch, rejected_dir=scratch + "-rej").collect()}
    assert set(out) == set(imgs)
    for pid, img in imgs.items():
        r = out[pid]
        assert (r["height"], r["width"], r["channels"]) == (img.shape[0], img.shape[1], 3)
        assert r["pixel_sum"] == int(img.sum()) and r["red_sum"] == int(img[:, :, 0].sum())
    rejected = sorted(os.path.basename(r["path"]) for r in spark.read.parquet(scratch + "-rej").collect())
    assert rejected == ["104.png", "105.png"]


def _bilinear_reference(img: np.ndarray, size: int) -> np.ndarray:
    h, w, _ = img.shape
    out = np.zeros((3, size, size))
    for y in range(size):
        sy = min(max((y + 0.5) * h / size - 0.5, 0), h - 1)
        y0, fy = int(np.floor(sy)), sy - np.floor(sy)
        y1 = min(y0 + 1, h - 1)
        for x in range(size):
            sx = min(max((x + 0.5) * w / size - 0.5, 0), w - 1)
            x0, fx = int(np.floor(sx)), sx - np.floor(sx)
            x1 = min(x0 + 1, w - 1)
            v = (img[y0, x0] * (1 - fx) * (1 - fy) + img[y0, x1] * fx * (1 - fy)
                 + img[y1, x0] * (1 - fx) * fy + img[y1, x1] * fx * fy)
            out[:, y, x] = v
    return out


def test_resize_matches_pixel_formula(spark, scratch):
    imgs = _images(scratch)
    out = {r["photo_id"]: r for r in photos.image_resize(spark, scratch, size=20).collect()}
    assert set(out) == set(imgs)
    for pid, img in imgs.items():
        got = np.array(out[pid]["data"]).reshape(out[pid]["shape"])
        want = _bilinear_reference(img.astype(np.float64), 20)
        assert np.max(np.abs(got - want)) < 1e-3


def test_top_boxes_rank_names_and_scale(spark):
    det = spark.createDataFrame(
        [(1, 0, 3, 0.5, 0.1, 0.2, 0.3, 0.4), (1, 1, -1, -1.0, 0.0, 0.0, 0.0, 0.0), (1, 2, 5, 0.5, 0.0, 0.0, 1.0, 1.0),
         (1, 3, 7, 0.9, 0.0, 0.0, 0.5, 0.5), (1, 4, 2, 0.2, 0.0, 0.0, 0.1, 0.1), (2, 0, 99, 0.3, -0.1, 0.0, 1.1, 0.5)],
        "photo_id long, box_id int, class_id int, score float, xmin float, ymin float, xmax float, ymax float")
    names = spark.createDataFrame([(3, "cat"), (5, "dog"), (7, "car")], "class_id int, class_name string")
    pics = spark.createDataFrame([(1, 200, 100), (1, 200, 100), (2, 50, 40)], "photo_id long, width int, height int")
    rows = {(r["photo_id"], r["rank"]): r for r in vision.top_detections(det, names, pics).collect()}
    assert [rows[(1, k)]["box_id"] for k in (1, 2, 3)] == [3, 0, 2]
    assert rows[(1, 2)]["x_min"] == np.float32(0.1) * 200 and rows[(1, 2)]["description"] == "cat: 0.5000"
    assert rows[(2, 1)]["class_name"] is None and rows[(2, 1)]["description"].startswith("99: ")
    assert len(rows) == 4


def test_label_file_line_numbers(spark, scratch):
    path = os.path.join(scratch, "names.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("aeroplane\n bicycle \n\nbird\r\n")
    rows = sorted(tuple(r) for r in vision.read_label_file(spark, path).collect())
    assert rows == [(0, "aeroplane"), (1, " bicycle "), (3, "bird")]


def test_classify_images_matches_numpy(spark, scratch):
    from sextant.operators.digits import DenseNet, softmax
    imgs = _images(scratch)
    rng = np.random.default_rng(9)
    size = 8
    # A made-up two-layer network over 8 x 8 RGB inputs, three classes.
    net = DenseNet([rng.normal(0, 0.01, (5, 3 * size * size)), rng.normal(0, 0.5, (3, 5))],
                   [np.zeros(5), np.array([0.1, 0.0, -0.1])])
    names = spark.createDataFrame([(0, "cat"), (1, "dog")], "class_id int, class_name string")
    decoded, _ = photos.decoded_photos(spark, scratch)
    got = {r["photo_id"]: r for r in vision.classify_images(decoded, net, names, size=size).collect()}
    assert set(got) == set(imgs)
    for pid, img in imgs.items():
        x = vision.resize_rgb(img, size, size).transpose(2, 0, 1).ravel()[None, :]
        z = net.logits(x)
        top = int(z.argmax())
        assert got[pid]["class_id"] == top and abs(got[pid]["probability"] - softmax(z)[0, top]) < 1e-9
        assert got[pid]["class_name"] == {0: "cat", 1: "dog"}.get(top)


def test_detect_objects_ranks_candidates(spark, scratch):
    def made_up_detector():
        """A stand-in detector: four boxes per image, scored from the image's channel means."""
        def detect(batch):
            out = []
            for img in batch:
                m = img.mean(axis=(1, 2)) / 255.0
                out.append([[0, m[0], 0.1, 0.1, 0.5, 0.5], [1, m[1], 0.2, 0.2, 0.9, 0.6],
                            [-1, -1.0, 0, 0, 0, 0], [2, m[2], 0.0, 0.5, 0.4, 1.0]])
            return out
        return detect

    imgs = _images(scratch)
    names = spark.createDataFrame([(0, "red"), (1, "green"), (2, "blue")], "class_id int, class_name string")
    decoded, _ = photos.decoded_photos(spark, scratch)
    rows = vision.detect_objects(decoded, made_up_detector, names, k=3, size=16).collect()
    for pid, img in imgs.items():
        mine = sorted((r for r in rows if r["photo_id"] == pid), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3]
        assert [r["score"] for r in mine] == sorted([r["score"] for r in mine], reverse=True)
        assert all(r["class_id"] != -1 for r in mine)
        h, w = img.shape[:2]
        box = next(r for r in mine if r["class_id"] == 1)
        assert abs(box["x_max"] - np.float32(0.9) * w) < 1e-9 and box["class_name"] == "green"
