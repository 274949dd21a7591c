"""Photo and detection jobs: decode a folder of photos, resize for inference, report best boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators import convnet, vision
from sextant.sources.tables import read_table


def decoded_photos(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(decoded, rejected) for a folder of photo files named from their photo id.

    Rejected files are the files of the folder's listing without a decoded
    image; the listing (names only) comes from the filesystem because Spark's
    file sources skip empty files.
    """
    images = vision.read_images(spark, folder).withColumn("photo_id", vision.photo_id_from_path())
    decoded = images.where("ok")
    listed = spark.createDataFrame([(p,) for p in vision.list_files(folder)], "path string")
    rejected = listed.join(decoded.select(vision.normal_path("path").alias("_p")),
                           vision.normal_path("path") == F.col("_p"), "left_anti")
    return decoded, rejected


def photo_decode(spark: SparkSession, folder: str, rejected_dir: str | None = None) -> DataFrame:
    """Decode every photo file of `folder`; list undecodable files; size and pixel checksums per photo."""
    decoded, rejected = decoded_photos(spark, folder)
    if rejected_dir:
        rejected.write.mode("overwrite").parquet(rejected_dir)
    return vision.pixel_checksums(decoded)


def image_resize(spark: SparkSession, folder: str, size: int = 224) -> DataFrame:
    """Every decodable photo of `folder` resized to size x size, RGB, channel-height-width floats."""
    decoded, _ = decoded_photos(spark, folder)
    return vision.resize_images(decoded, size, size)


def classify_photo_folder(spark: SparkSession, folder: str, network_dir: str, data_dir: str,
                          size: int = 224) -> DataFrame:
    """Top class, name and probability per decodable photo of `folder`, from a dense network stored as a
    (layer, unit, weights, bias) Parquet table at `network_dir`."""
    from sextant.operators.digits import network_from_table
    decoded, _ = decoded_photos(spark, folder)
    net = network_from_table(spark.read.parquet(network_dir))
    return vision.classify_images(decoded, net, read_table(spark, data_dir, "class_names"), size)


def photo_classify(spark: SparkSession, folder: str, data_dir: str, size: int = 224) -> DataFrame:
    """Top class, name and probability per decodable photo of `folder`, from the network in table photo_network."""
    layers = convnet.read_network(read_table(spark, data_dir, "photo_network"))
    decoded, _ = decoded_photos(spark, folder)
    return convnet.classify_photos(decoded, layers, read_table(spark, data_dir, "class_names"), size)


def photo_detect(spark: SparkSession, folder: str, data_dir: str, size: int = 512) -> DataFrame:
    """The three best boxes per decodable photo of `folder`, from the network in table detector_network."""
    names = read_table(spark, data_dir, "class_names")
    detector = convnet.grid_detector(convnet.read_network(read_table(spark, data_dir, "detector_network")), names.count())
    decoded, _ = decoded_photos(spark, folder)
    return vision.detect_objects(decoded, detector, names, size=size)


def detection_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each photo's three best detector boxes with class names and pixel coordinates."""
    return vision.top_detections(read_table(spark, data_dir, "detections"),
                                 read_table(spark, data_dir, "class_names"),
                                 read_table(spark, data_dir, "photos"))


def camera_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the cameras saw: per camera, day and object class, the share of photos in which the detector found it."""
    return vision.sightings(read_table(spark, data_dir, "photos"), read_table(spark, data_dir, "detections"),
                            read_table(spark, data_dir, "class_names"))


CAMERA_SIGHTINGS_SQL = """
WITH p AS (SELECT photo_id, camera, taken_at::DATE AS day FROM photos
           QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY taken_at DESC, camera DESC NULLS LAST) = 1),
     b AS (SELECT photo_id, class_id FROM detections WHERE class_id <> -1
           QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY score DESC, box_id) <= 3),
     n AS (SELECT camera, day, count(*) AS photos FROM p GROUP BY ALL),
     f AS (SELECT camera, day, class_id, count(DISTINCT photo_id) AS found FROM p JOIN b USING (photo_id) GROUP BY ALL)
SELECT f.camera, f.day, f.class_id, class_name, photos, found, found / photos AS share
FROM f JOIN n ON f.camera IS NOT DISTINCT FROM n.camera AND f.day = n.day LEFT JOIN class_names USING (class_id)"""

DETECTION_TOP3_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY photo_id ORDER BY score DESC, box_id) AS rank
           FROM detections WHERE class_id <> -1),
     p AS (SELECT DISTINCT photo_id, width, height FROM photos)
SELECT c.photo_id, rank::INT AS rank, box_id, c.class_id, n.class_name, score,
       xmin::DOUBLE * width AS x_min, ymin::DOUBLE * height AS y_min,
       xmax::DOUBLE * width AS x_max, ymax::DOUBLE * height AS y_max,
       coalesce(n.class_name, c.class_id::VARCHAR) || ': ' || printf('%.4f', score::DOUBLE) AS description
FROM c LEFT JOIN class_names n USING (class_id) LEFT JOIN p USING (photo_id) WHERE rank <= 3"""
