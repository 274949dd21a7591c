"""Image and detection operators.

Decoding uses Spark's image data source (Java ImageIO), which yields height,
width, channel count and the pixels as BGR bytes, and marks undecodable files
with height -1. Pixels stay binary until a Python worker turns an Arrow batch
of them into NumPy arrays; decoded images are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.operators.latest import latest_per_key
from sextant.session import ship_package


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a folder, decoded: path, ok, height, width, channels, data (BGR bytes)."""
    img = spark.read.format("image").option("dropInvalid", "false").load(folder)
    return img.select(F.col("image.origin").alias("path"),
                      (F.col("image.height") > 0).alias("ok"),
                      F.col("image.height").alias("height"), F.col("image.width").alias("width"),
                      F.col("image.nChannels").alias("channels"), F.col("image.data").alias("data"))


def list_files(folder: str) -> list[str]:
    """Paths of the regular files directly in `folder` (local, HDFS or object store)."""
    import pyarrow.fs as pafs
    fs, root = (pafs.LocalFileSystem(), folder) if "://" not in folder else pafs.FileSystem.from_uri(folder)
    infos = fs.get_file_info(pafs.FileSelector(root))
    return sorted(i.path for i in infos if i.type == pafs.FileType.File and not i.base_name.startswith((".", "_")))


def normal_path(col: str = "path"):
    """A file URI reduced to its path, so listings from different sources compare equal."""
    return F.regexp_replace(F.col(col), r"^file:/+", "/")


def photo_id_from_path(path: str = "path"):
    """The photo id a file is named from: the digits of its base name."""
    return F.regexp_extract(F.col(path), r"([0-9]+)[^/]*$", 1).cast("bigint")


DECODE_SCHEMA = "photo_id bigint, width int, height int, channels int, pixel_sum bigint, red_sum bigint"


def pixel_checksums(decoded: DataFrame) -> DataFrame:
    """Per decoded image: size, channel count, the sum of all bytes and of the red channel."""
    ship_package(decoded.sparkSession)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            total, red = [], []
            for data, c in zip(pdf["data"], pdf["channels"]):
                a = np.frombuffer(data, dtype=np.uint8)
                total.append(int(a.sum(dtype=np.int64)))
                # Spark stores pixels in BGR(A) order: red is channel 2.
                red.append(int(a[2::int(c)].sum(dtype=np.int64)))
            yield pd.DataFrame({"photo_id": pdf["photo_id"], "width": pdf["width"], "height": pdf["height"],
                                "channels": pdf["channels"], "pixel_sum": total, "red_sum": red})

    rows = decoded.select("photo_id", "width", "height", "channels", "data")
    return rows.mapInPandas(sums, DECODE_SCHEMA)


def bilinear_indices(out_size: int, in_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Source positions with pixel centres aligned, clamped to the edges: (i0, i1, weight of i1)."""
    pos = (np.arange(out_size) + 0.5) * in_size / out_size - 0.5
    pos = np.clip(pos, 0.0, in_size - 1)
    i0 = np.floor(pos).astype(np.int64)
    i1 = np.minimum(i0 + 1, in_size - 1)
    return i0, i1, pos - i0


def resize_rgb(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize of an (H, W, C) image to (height, width, C), ignoring aspect ratio."""
    y0, y1, wy = bilinear_indices(height, img.shape[0])
    x0, x1, wx = bilinear_indices(width, img.shape[1])
    f = img.astype(np.float64)
    top = f[y0][:, x0] * (1 - wx)[None, :, None] + f[y0][:, x1] * wx[None, :, None]
    bot = f[y1][:, x0] * (1 - wx)[None, :, None] + f[y1][:, x1] * wx[None, :, None]
    return top * (1 - wy)[:, None, None] + bot * wy[:, None, None]


def few_at_a_time(batches: Iterator[pd.DataFrame], rows: int = 16) -> Iterator[pd.DataFrame]:
    """Cut batches so that only a few images are held resized at once; empty batches are left out."""
    for pdf in batches:
        for at in range(0, len(pdf), rows):
            yield pdf.iloc[at:at + rows]


def rgb_input(pdf: pd.DataFrame, size: int) -> np.ndarray:
    """Decoded images resized to size x size, as RGB values in image-channel-height-width order."""
    return np.stack([resize_rgb(np.frombuffer(d, np.uint8).reshape(int(h), int(w), int(c))[:, :, 2::-1], size, size).transpose(2, 0, 1)
                     for d, h, w, c in zip(pdf["data"], pdf["height"], pdf["width"], pdf["channels"])])


RESIZE_SCHEMA = "photo_id bigint, shape array<int>, data array<float>"


def resize_images(decoded: DataFrame, height: int = 224, width: int = 224) -> DataFrame:
    """Each decoded image resized to (height, width) as an RGB float tensor in channel-height-width order."""
    ship_package(decoded.sparkSession)

    def resize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in few_at_a_time(batches):
            shapes, datas = [], []
            for data, h, w, c in zip(pdf["data"], pdf["height"], pdf["width"], pdf["channels"]):
                bgr = np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), int(c))
                rgb = bgr[:, :, 2::-1]
                chw = resize_rgb(rgb, height, width).transpose(2, 0, 1).astype(np.float32)
                shapes.append([3, height, width])
                datas.append(chw.ravel())
            yield pd.DataFrame({"photo_id": pdf["photo_id"], "shape": shapes, "data": datas})

    rows = decoded.select("photo_id", "height", "width", "channels", "data")
    return rows.mapInPandas(resize, RESIZE_SCHEMA)


def best_boxes(detections: DataFrame, k: int = 3) -> DataFrame:
    """Each photo's k best boxes with their rank.

    Suppressed candidates (class -1) are dropped; boxes rank by score, then
    box id. The row_number filter becomes a WindowGroupLimit that keeps only k
    rows per photo inside each input task before the shuffle, so a photo with
    a third of all candidates never reaches one reducer whole.
    """
    w = Window.partitionBy("photo_id").orderBy(F.desc("score"), F.asc("box_id"))
    return (detections.where(F.col("class_id") != -1)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))


def sightings(photos: DataFrame, detections: DataFrame, class_names: DataFrame, k: int = 3) -> DataFrame:
    """Per camera, day and class: the photos taken, and those that show the class in one of their k best boxes.

    A photo delivered more than once counts as its latest row. Photos without a
    camera are a group of their own; detections without a photo are left out.
    """
    taken = (latest_per_key(photos.select("photo_id", "taken_at", "camera"), ["photo_id"], ["taken_at", "camera"])
             .select("photo_id", "camera", F.to_date("taken_at").alias("day")))
    shown = best_boxes(detections, k).select("photo_id", "class_id").distinct()
    found = taken.join(shown, "photo_id").groupBy("camera", "day", "class_id").agg(F.count("*").alias("found"))
    totals = taken.groupBy(F.col("camera").alias("of_camera"), F.col("day").alias("of_day")).agg(F.count("*").alias("photos"))
    return (found.join(totals, F.col("camera").eqNullSafe(F.col("of_camera")) & (F.col("day") == F.col("of_day")))
            .join(class_names.select("class_id", "class_name"), "class_id", "left")
            .select("camera", "day", "class_id", "class_name", "photos", "found", (F.col("found") / F.col("photos")).alias("share")))


def top_detections(detections: DataFrame, class_names: DataFrame, photos: DataFrame, k: int = 3) -> DataFrame:
    """Each photo's k best boxes with class names and pixel coordinates.

    Class names are a short list; photo sizes join by photo_id.
    """
    top = best_boxes(detections, k)
    sizes = photos.select("photo_id", "width", "height").distinct()
    named = top.join(class_names.select("class_id", "class_name"), "class_id", "left") \
        .join(sizes, "photo_id", "left")
    label = F.coalesce(F.col("class_name"), F.col("class_id").cast("string"))
    return named.select(
        "photo_id", F.col("rank").cast("int").alias("rank"), "box_id", "class_id", "class_name", "score",
        (F.col("xmin").cast("double") * F.col("width")).alias("x_min"),
        (F.col("ymin").cast("double") * F.col("height")).alias("y_min"),
        (F.col("xmax").cast("double") * F.col("width")).alias("x_max"),
        (F.col("ymax").cast("double") * F.col("height")).alias("y_max"),
        F.concat(label, F.lit(": "), F.format_string("%.4f", F.col("score"))).alias("description"))


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Class names from a text file, one per line; the id is the 0-based line number.

    A label list is a bounded vocabulary, read whole per file so line numbers
    are exact. The final line break does not create an empty class.
    """
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), "\n")).alias("class_id", "line"))
    clean = F.regexp_replace(F.col("line"), "\r$", "")
    return lines.where(F.length(clean) > 0).select(F.col("class_id").cast("int"), clean.alias("class_name"))


CLASSIFY_SCHEMA = "photo_id bigint, class_id int, probability double"


def classify_images(decoded: DataFrame, network, class_names: DataFrame, size: int = 224) -> DataFrame:
    """Top class, its name and probability per decoded image, from a dense network over the resized image.

    The image is resized to size x size, laid out as RGB channel-height-width
    floats (0-255, not normalised) and flattened into the network's input.
    `network` is a fitted dense network (weights of fixed size, broadcast once
    per executor); the first of equally probable classes wins.
    """
    from sextant.operators.digits import DenseNet, softmax
    spark = decoded.sparkSession
    ship_package(spark)
    sizes = [network.weights[0].shape[1]] + [w.shape[0] for w in network.weights]
    if sizes[0] != 3 * size * size:
        raise ValueError(f"network takes {sizes[0]} inputs, images give {3 * size * size}")
    bc = spark.sparkContext.broadcast(network.flat())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = DenseNet.from_flat(bc.value, sizes)
        for pdf in few_at_a_time(batches):
            x = rgb_input(pdf, size).reshape(len(pdf), -1)
            z = net.logits(x)
            p = softmax(z)
            top = z.argmax(axis=1)
            yield pd.DataFrame({"photo_id": pdf["photo_id"], "class_id": top.astype(np.int32),
                                "probability": p[np.arange(len(p)), top]})

    scored = decoded.select("photo_id", "height", "width", "channels", "data").mapInPandas(score, CLASSIFY_SCHEMA)
    names = class_names.select("class_id", "class_name")
    return scored.join(names, "class_id", "left").select("photo_id", "class_id", "class_name", "probability")


CANDIDATE_SCHEMA = ("photo_id bigint, box_id int, class_id int, score float, xmin float, ymin float, "
                    "xmax float, ymax float")


def detect_objects(decoded: DataFrame, load_detector, class_names: DataFrame, k: int = 3,
                   size: int = 512) -> DataFrame:
    """Best k boxes per decoded image from a detector, with names and pixel coordinates.

    `load_detector()` is called once per Python worker and returns a function
    from a batch of (3, size, size) RGB float images to, per image, an array of
    candidates (class_id, score, xmin, ymin, xmax, ymax) in unit coordinates,
    class -1 marking suppressed boxes. Candidates then go through the same
    ranking as stored detector output.
    """
    ship_package(decoded.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = load_detector()
        for pdf in few_at_a_time(batches):
            x = rgb_input(pdf, size)
            out = []
            for pid, cands in zip(pdf["photo_id"], detect(x)):
                cands = np.asarray(cands, dtype=np.float64).reshape(-1, 6)
                out.append(pd.DataFrame({"photo_id": pid, "box_id": np.arange(len(cands), dtype=np.int32),
                                         "class_id": cands[:, 0].astype(np.int32),
                                         **{c: cands[:, i + 1].astype(np.float32) for i, c in
                                            enumerate(["score", "xmin", "ymin", "xmax", "ymax"])}}))
            if out:
                yield pd.concat(out, ignore_index=True)

    rows = decoded.select("photo_id", "height", "width", "channels", "data")
    candidates = rows.mapInPandas(run, CANDIDATE_SCHEMA)
    return top_detections(candidates, class_names, decoded.select("photo_id", "width", "height"), k)
