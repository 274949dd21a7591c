"""ARFF tables: a header typed by attribute kinds, then comma-separated data lines.

Writing: data lines are formatted inside the JVM (`to_csv` with single quotes,
backslash escapes and '?' for null); a Spark Python data source then has every
task write its own complete file (header plus its lines) under a temporary
name, and the commit on the driver moves the files into place, so a failed or
retried task never leaves a partial file behind.

Reading: the header of one file is parsed on the driver; the data lines of all
files are read in parallel with `read.text` and parsed by `from_csv` against the
declared schema, dropping header lines, blank lines and '%' comments. A nominal
value outside its declared domain fails the job.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from sextant.functions.text import escaped_text, unescaped_text
from sextant.session import ship_package

LINE_OPTIONS = {"quote": "'", "escape": "\\", "nullValue": "?", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "quoteAll": "false"}
MANIFEST = "_arff_manifest.json"


@dataclass(frozen=True)
class Attribute:
    name: str
    kind: str  # 'numeric', 'nominal' or 'string'
    domain: tuple | None = None


def _quote(v: str) -> str:
    if re.fullmatch(r"[A-Za-z0-9_.\-]+", v):
        return v
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def header_text(relation: str, attributes: Sequence[Attribute]) -> str:
    lines = [f"@relation {_quote(relation)}", ""]
    for a in attributes:
        if a.kind == "nominal":
            lines.append(f"@attribute {_quote(a.name)} {{{','.join(_quote(v) for v in a.domain)}}}")
        else:
            lines.append(f"@attribute {_quote(a.name)} {a.kind}")
    lines += ["", "@data"]
    return "\n".join(lines) + "\n"


_ATTR = re.compile(r"@attribute\s+('(?:[^'\\]|\\.)*'|\S+)\s+(.*)$", re.IGNORECASE)


def _unquote(tok: str) -> str:
    tok = tok.strip()
    if len(tok) >= 2 and tok[0] == tok[-1] and tok[0] in "'\"":
        return re.sub(r"\\(.)", r"\1", tok[1:-1])
    return tok


def parse_header(text: str) -> list[Attribute]:
    attrs = []
    for raw in text.splitlines():
        line = raw.strip()
        if not line or line.startswith("%"):
            continue
        low = line.lower()
        if low.startswith("@data"):
            break
        if low.startswith("@attribute"):
            m = _ATTR.match(line)
            if not m:
                raise ValueError(f"bad ARFF attribute line: {line}")
            name, spec = _unquote(m.group(1)), m.group(2).strip()
            if spec.startswith("{"):
                body = spec[1:spec.rindex("}")]
                toks = re.findall(r"'(?:[^'\\]|\\.)*'|[^,\s][^,]*", body)
                vals = [_unquote(t) if t.startswith("'") else t.strip() for t in toks]
                attrs.append(Attribute(name, "nominal", tuple(vals)))
            else:
                kind = spec.split()[0].lower()
                attrs.append(Attribute(name, "numeric" if kind in ("numeric", "real", "integer") else "string"))
    return attrs


def spark_schema(attributes: Sequence[Attribute]) -> T.StructType:
    return T.StructType([T.StructField(a.name, T.DoubleType() if a.kind == "numeric" else T.StringType())
                         for a in attributes])


def _fs(path: str):
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


# Writer -------------------------------------------------------------------------

class _Written(WriterCommitMessage):
    def __init__(self, tmp: str, final: str, rows: int):
        self.tmp, self.final, self.rows = tmp, final, rows


class _ArffWriter(DataSourceWriter):
    def __init__(self, path: str, header: str):
        self.path, self.header = path, header

    def write(self, iterator):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        fs, root = _fs(self.path)
        tmp_dir = root.rstrip("/") + "/_temporary"
        fs.create_dir(tmp_dir, recursive=True)
        tmp = f"{tmp_dir}/{uuid.uuid4().hex}.arff"
        n = 0
        with fs.open_output_stream(tmp) as out:
            out.write(self.header.encode("utf-8"))
            for row in iterator:
                out.write((row[0] + "\n").encode("utf-8"))
                n += 1
        return _Written(tmp, f"{root.rstrip('/')}/part-{part:05d}.arff", n)

    def commit(self, messages):
        fs, root = _fs(self.path)
        total = 0
        for m in messages:
            fs.move(m.tmp, m.final)
            total += m.rows
        with fs.open_output_stream(f"{root.rstrip('/')}/{MANIFEST}") as out:
            out.write(json.dumps({"data_rows": total, "files": len(messages)}).encode("utf-8"))

    def abort(self, messages):
        fs, _ = _fs(self.path)
        for m in messages:
            if m is not None:
                fs.delete_file(m.tmp)


class ArffDataSource(DataSource):
    """`df.write.format("arff").option("header", text).save(folder)` for one text column of data lines."""

    @classmethod
    def name(cls) -> str:
        return "arff"

    def schema(self) -> str:
        return "line string"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _ArffWriter(self.options["path"], self.options["header"])


def data_line(df: DataFrame, attributes: Sequence[Attribute]) -> Column:
    cols = [F.col(a.name).cast("string") if a.kind == "numeric" else
            escaped_text(F.col(a.name)) if a.kind == "string" else F.col(a.name) for a in attributes]
    return F.to_csv(F.struct(*cols), {**LINE_OPTIONS, "emptyValue": "''"})


def save_lines(lines: DataFrame, folder: str, header: str) -> dict:
    """Write a column `line` of data lines as ARFF files, one per task, each below the header; returns {'data_rows', 'files'}."""
    ship_package(lines.sparkSession)
    lines.sparkSession.dataSource.register(ArffDataSource)
    fs, root = _fs(folder)
    fs.create_dir(root, recursive=True)
    lines.write.format("arff").option("header", header).mode("append").save(folder)
    with fs.open_input_stream(f"{root.rstrip('/')}/{MANIFEST}") as f:
        return json.loads(f.read().decode("utf-8"))


def write_arff(df: DataFrame, folder: str, attributes: Sequence[Attribute], relation: str = "table",
               files: int | None = None) -> dict:
    """Write `df` as ARFF files (one per task, each with the header); returns {'data_rows', 'files'}."""
    lines = df.select(data_line(df, attributes).alias("line"))
    return save_lines(lines.repartition(files) if files else lines, folder, header_text(relation, attributes))


def read_header(folder: str) -> list[Attribute]:
    """Parse the header of the first ARFF file of a folder (headers are shared)."""
    fs, root = _fs(folder)
    infos = [i for i in fs.get_file_info(pafs.FileSelector(root))
             if i.type == pafs.FileType.File and i.base_name.endswith(".arff")]
    if not infos:
        raise ValueError(f"no .arff files in {folder}")
    first = sorted(infos, key=lambda i: i.path)[0]
    chunks, text = [], ""
    with fs.open_input_stream(first.path) as f:
        while "@data" not in text.lower():
            b = f.read(1 << 16)
            if not b:
                break
            chunks.append(b)
            text = b"".join(chunks).decode("utf-8", errors="replace")
    return parse_header(text)


def read_arff(spark: SparkSession, folder: str) -> DataFrame:
    """All data lines of the ARFF files of a folder, typed by the header."""
    attrs = read_header(folder)
    schema = spark_schema(attrs)
    text = spark.read.option("pathGlobFilter", "*.arff").text(folder)
    body = text.where((F.length(F.trim("value")) > 0) & ~F.trim("value").startswith("%")
                      & ~F.trim("value").startswith("@"))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = body.select(F.from_csv("value", F.lit(ddl), LINE_OPTIONS).alias("r")).select("r.*")
    out = []
    for a in attrs:
        c = unescaped_text(F.col(a.name)) if a.kind == "string" else F.col(a.name)
        if a.kind == "nominal":
            ok = c.isNull() | c.isin(list(a.domain))
            c = F.when(ok, c).otherwise(F.raise_error(F.concat(F.lit(f"{a.name} outside its domain: "), c)))
        out.append(c.alias(a.name))
    df = parsed.select(*out)
    for a in attrs:
        meta = {"kind": a.kind}
        if a.kind == "nominal":
            meta["domain"] = list(a.domain)
        df = df.withMetadata(a.name, meta)
    return df
