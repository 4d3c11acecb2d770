"""Writing a run to the lake: data lines, schema sidecar, quoted CSV.

The lake is addressed by logical URIs (``lake://zone/...``); a ``Lake`` maps
them to storage paths. A run's data path is a directory of part files that is
replaced as a whole on retry, so a retried run leaves exactly one copy.
"""

from __future__ import annotations

import json
import uuid
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.render import LINE_SEP, line_column

FORMATS = ("text", "csv", "parquet")

# Quoted CSV that round-trips text exactly: every value is quoted, quotes are
# doubled, spaces are kept, NULL is written as a lone NUL character, and the
# record separator is fixed so carriage returns inside values survive.
CSV_NULL = "\u0000"
CSV_WRITE = {"quote": '"', "escape": '"', "quoteAll": "true", "nullValue": CSV_NULL,
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
             "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "header": "false", "lineSep": "\n"}
CSV_READ = {"quote": '"', "escape": '"', "multiLine": "true", "nullValue": CSV_NULL,
            "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "header": "false", "lineSep": "\n"}


class Lake:
    """Maps logical lake URIs to storage paths by longest matching prefix."""

    def __init__(self, mapping: dict[str, str] | None = None):
        self.mapping = dict(mapping or {})

    def physical(self, uri: str) -> str:
        best = max((p for p in self.mapping if uri.startswith(p)), key=len, default=None)
        if best is None:
            return uri
        return self.mapping[best].rstrip("/") + "/" + uri[len(best):].lstrip("/")

    def logical(self, path: str) -> str:
        for prefix, target in sorted(self.mapping.items(), key=lambda kv: -len(kv[1])):
            t = target.rstrip("/")
            for cand in (t, "file:" + t):
                if path.startswith(cand + "/"):
                    return prefix.rstrip("/") + "/" + path[len(cand) + 1:]
        return path


def render_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as quoted CSV that reads back equal (see ``read_csv``) to a new folder ``path``."""
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


RUN_MARKER = "_LAKELOAD_RUN"


@lru_cache(maxsize=1)
def _path_class(context: SparkContext):
    """The file system API's path class and settings; looking them up takes longer than most calls on a path."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def hadoop_path(spark: SparkSession, path: str):
    """The path as the cluster's file system API takes it, and its file system."""
    new_path, conf = _path_class(spark.sparkContext)
    p = new_path(path)
    return p, p.getFileSystem(conf)


def place_run_folder(spark: SparkSession, staged: str, target: str, run_id: str) -> None:
    """Moves a staged run folder to ``target``, marked with ``run_id``.

    An existing ``target`` is replaced only when it carries the marker of
    the same run, i.e. it is an earlier attempt of this run written by this
    library; any other folder there is left untouched and raises. The earlier
    attempt is kept beside the new one under a name that readers skip
    (``_replaced-...``), so that a stop between the two moves loses nothing.
    """
    write_small_text(spark, f"{staged.rstrip('/')}/{RUN_MARKER}", run_id)
    dst, fs = hadoop_path(spark, target)
    if fs.exists(dst):
        if read_small_text(spark, f"{target.rstrip('/')}/{RUN_MARKER}") != run_id:
            raise FileExistsError(f"{target} exists and is not an earlier attempt of run {run_id!r}")
        aside, _ = hadoop_path(spark, f"{dst.getParent()}/_replaced-{dst.getName()}-{uuid.uuid4().hex[:8]}")
        if not fs.rename(dst, aside):
            raise OSError(f"could not set {target} aside")
    fs.mkdirs(dst.getParent())
    src, _ = hadoop_path(spark, staged)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staged} to {target}")


def set_run_aside(spark: SparkSession, path: str, aside: str, run_id: str | None = None) -> bool:
    """Moves a run's folder out of the lake to ``aside``; False if there is none, or not one marked with ``run_id``."""
    src, fs = hadoop_path(spark, path)
    if not fs.exists(src) or (run_id is not None and read_small_text(spark, f"{path.rstrip('/')}/{RUN_MARKER}") != run_id):
        return False
    dst, _ = hadoop_path(spark, aside)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not move {path} to {aside}")
    return True


def export_run(df: DataFrame, path: str, fmt: str = "text", single_file: bool = False,
               run_id: str | None = None) -> int:
    """Writes a run's rows to ``path`` and returns the row count.

    The rows are written to a staging folder beside ``path`` and then moved
    into place; a retry of the same run (same ``run_id``, by default the
    path) replaces its earlier attempt. The count is observed on the write
    itself, so the rows are read once. ``single_file`` funnels the run into
    one part file, for consumers that need it; leave it off for large runs.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "text":
        out = observed.select(line_column(df).alias("value"))
    else:
        out = observed
    if single_file:
        out = out.coalesce(1)
    staged = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    writer = out.write.mode("errorifexists")
    if fmt == "text":
        writer.text(staged)
    elif fmt == "csv":
        writer.options(**CSV_WRITE).csv(staged)
    else:
        writer.parquet(staged)
    n = int(obs.get.get("rows", 0) or 0)
    place_run_folder(df.sparkSession, staged, path, run_id or path)
    return n


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes one small text file through the cluster's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a small text file unless ``path`` exists; of several writers at once, one gets True."""
    p, fs = hadoop_path(spark, path)
    try:
        out = fs.create(p, False)
    except Py4JJavaError as e:
        if fs.exists(p):
            return False
        raise e
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_small_text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines, line = [], reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


SCHEMA_FILE = "_schema.json"
HEADER_FILE = "part-00000"
SIDECAR_MARKER = "_LAKELOAD_SIDECAR"


def write_sidecar(spark: SparkSession, schema: T.StructType, path: str) -> str:
    """Writes a feed's sidecar folder: the column names joined by ", " and the typed schema beside it.

    Both are small files written through the file system API, with no job.
    The header comes from the schema, not from rows, so empty loads get one too.
    """
    header = LINE_SEP.join(schema.fieldNames())
    base = path.rstrip("/")
    if path_exists(spark, base) and not path_exists(spark, f"{base}/{SIDECAR_MARKER}"):
        raise FileExistsError(f"{base} exists and is not a sidecar written by this library")
    write_small_text(spark, f"{base}/{SIDECAR_MARKER}", "")
    write_small_text(spark, f"{base}/{HEADER_FILE}", header + "\n")
    write_small_text(spark, f"{base}/{SCHEMA_FILE}", json.dumps(schema.jsonValue()))
    write_small_text(spark, f"{base}/_SUCCESS", "")
    return header


def export_schema(spark: SparkSession, schema: T.StructType, path: str) -> str:
    """The sidecar of an extracted table; see ``write_sidecar``."""
    return write_sidecar(spark, schema, path)
