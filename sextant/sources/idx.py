"""IDX image/label file pairs: a parallel writer and a Spark data source that reads them back.

Layout (big-endian): an image file holds magic 2051, the record count, rows and
columns, then the unsigned pixel bytes; its label file holds magic 2049, the
count, then one byte per label. A pair shares a stem: `<stem>.images.idx` and
`<stem>.labels.idx`.

Reading plans on the driver from the 16- and 8-byte headers only, checking
magic numbers, counts against file lengths and counts between the two files
of a pair (a mismatch fails the job). Each pair is split into record ranges,
and each range is one input partition that seeks to its first record, so one
large file is read by many tasks.

Files go through pyarrow's filesystem layer, so paths may be local, HDFS or
object-store URIs.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sextant.session import ship_package

IMAGE_MAGIC, LABEL_MAGIC = 2051, 2049
IMAGES, LABELS = ".images.idx", ".labels.idx"
RECORDS_PER_PARTITION = 20000


def _fs(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def _join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


# Writing ------------------------------------------------------------------------

def write_idx(records: DataFrame, out_dir: str, file_col: str = "source_file", order_col: str = "digit_id") -> None:
    """Write one IDX pair per value of `file_col`, records in ascending `order_col`.

    All records of one file go to one task (a file is written sequentially),
    streamed in Arrow batches, so memory stays bounded whatever the file size.
    Each file is written under a temporary name and moved into place when
    complete; a retried task simply writes it again.
    """
    ship_package(records.sparkSession)
    counts = records.groupBy(file_col).agg(F.count("*").alias("_count"),
                                           F.first("n_rows").alias("_rows"), F.first("n_cols").alias("_cols"))
    parts = max(1, records.sparkSession.sparkContext.defaultParallelism)
    # Records sharing an order value (one id, several records) are ordered by their content.
    rows = (records.select(file_col, order_col, "label", "pixels")
            .join(counts, file_col)
            .repartition(parts, file_col)
            .sortWithinPartitions(file_col, order_col, "label", "pixels"))
    base = out_dir

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = _fs(base)
        fs.create_dir(root, recursive=True)
        current, img, lab, done = None, None, None, []

        def finish():
            if current is None:
                return
            img[0].close()
            lab[0].close()
            fs.move(img[1], _join(root, current + IMAGES))
            fs.move(lab[1], _join(root, current + LABELS))
            done.append(current)

        for pdf in batches:
            for name, part in pdf.groupby(file_col, sort=False):
                if name != current:
                    finish()
                    current = name
                    tag = uuid.uuid4().hex
                    ip, lp = _join(root, f"_tmp-{tag}-img"), _join(root, f"_tmp-{tag}-lab")
                    img, lab = (fs.open_output_stream(ip), ip), (fs.open_output_stream(lp), lp)
                    n, r, c = int(part["_count"].iloc[0]), int(part["_rows"].iloc[0]), int(part["_cols"].iloc[0])
                    img[0].write(struct.pack(">iiii", IMAGE_MAGIC, n, r, c))
                    lab[0].write(struct.pack(">ii", LABEL_MAGIC, n))
                img[0].write(b"".join(part["pixels"].tolist()))
                lab[0].write(part["label"].astype("uint8").to_numpy().tobytes())
        finish()
        yield pd.DataFrame({"file": done}, dtype=object)  # without files, too, a column of text

    rows.mapInPandas(write, "file string").collect()


# Reading ------------------------------------------------------------------------

class _Range(InputPartition):
    def __init__(self, stem: str, images: str, labels: str, start: int, stop: int, rows: int, cols: int):
        super().__init__((stem, start))
        self.stem, self.images, self.labels = stem, images, labels
        self.start, self.stop, self.rows, self.cols = start, stop, rows, cols


class _IdxReader(DataSourceReader):
    def __init__(self, path: str, per_partition: int):
        self.path, self.per_partition = path, per_partition

    def partitions(self):
        fs, root = _fs(self.path)
        infos = fs.get_file_info(pafs.FileSelector(root))
        files = {i.base_name: i for i in infos if i.type == pafs.FileType.File}
        out = []
        for name in sorted(files):
            if not name.endswith(IMAGES):
                continue
            stem = name[: -len(IMAGES)]
            if stem + LABELS not in files:
                raise ValueError(f"IDX images without labels: {name}")
            ip, lp = _join(root, name), _join(root, stem + LABELS)
            with fs.open_input_file(ip) as f:
                magic, n, r, c = struct.unpack(">iiii", f.read(16))
            with fs.open_input_file(lp) as f:
                lmagic, ln = struct.unpack(">ii", f.read(8))
            if magic != IMAGE_MAGIC or lmagic != LABEL_MAGIC:
                raise ValueError(f"wrong IDX magic in pair {stem}: {magic}, {lmagic}")
            if n != ln:
                raise ValueError(f"IDX pair {stem}: {n} images but {ln} labels")
            if files[name].size != 16 + n * r * c or files[stem + LABELS].size != 8 + n:
                raise ValueError(f"IDX pair {stem}: file length disagrees with its header count {n}")
            for start in range(0, n, self.per_partition):
                out.append(_Range(stem, ip, lp, start, min(n, start + self.per_partition), r, c))
        return out

    def read(self, partition: _Range):
        fs, _ = _fs(self.path)
        size = partition.rows * partition.cols
        count = partition.stop - partition.start
        with fs.open_input_file(partition.images) as f:
            f.seek(16 + partition.start * size)
            pix = f.read(count * size)
        with fs.open_input_file(partition.labels) as f:
            f.seek(8 + partition.start)
            lab = f.read(count)
        step = 4096
        for k in range(0, count, step):
            m = min(step, count - k)
            buf = pa.py_buffer(pix[k * size:(k + m) * size])
            values = pa.Array.from_buffers(pa.uint8(), m * size, [None, buf]).cast(pa.int32())
            pixels = pa.FixedSizeListArray.from_arrays(values, size).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([
                pa.array([partition.stem] * m, pa.string()),
                pa.array(range(partition.start + k, partition.start + k + m), pa.int64()),
                pa.array(list(lab[k:k + m]), pa.int32()),
                pixels,
            ], names=["source_file", "record", "label", "pixels"])


class IdxDataSource(DataSource):
    """`spark.read.format("idx").load(folder)`: one row per record of every IDX pair in the folder."""

    @classmethod
    def name(cls) -> str:
        return "idx"

    def schema(self) -> str:
        return "source_file string, record bigint, label int, pixels array<int>"

    def reader(self, schema) -> DataSourceReader:
        path = self.options.get("path")
        return _IdxReader(path, int(self.options.get("recordsPerPartition", RECORDS_PER_PARTITION)))


def read_idx(spark: SparkSession, folder: str, records_per_partition: int = RECORDS_PER_PARTITION) -> DataFrame:
    ship_package(spark)
    spark.dataSource.register(IdxDataSource)
    return (spark.read.format("idx").option("recordsPerPartition", str(records_per_partition)).load(folder))
