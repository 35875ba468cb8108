"""Scan files: the manifest, the safety screen and the quarantine record.

A scan file arrives as one row ``(path, modification_time, length, content)``,
the shape of Spark's ``binaryFile`` source, so the same jobs run over a stored
table of files and over a folder read with :func:`read_scan_folder`.

The folder a file sits in names its office and scanner through the
``scan_sources`` table. The safety screen rejects what must never reach a
parser: unknown scanners, files over 10 MiB, malformed XML or JSON, XML with
entity declarations or nesting deeper than 50 levels, the wrong XML root, and
JSON that is not an array. Only the well-formedness test needs a real parser;
it runs as an Arrow UDF over the files Spark spreads across tasks, takes one
file at a time out of its batch, and oversized files never leave the JVM.
"""

from __future__ import annotations

import json
import re
from datetime import datetime
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..operators.ranking import with_global_position

MAX_FILE_BYTES = 10 * 1024 * 1024
MAX_XML_DEPTH = 50
#: File contents handed to a parser in Python at a time, unless the session sets a size of its own.
BATCH_SETTING, BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
#: Tasks that parse scan files, for each core: several, so that large files even out.
TASKS_PER_CORE = 4
#: How the files of the built-in scanners are screened, by scanner type.
FILE_FORMATS = {"nmap": "nmap_xml", "nuclei": "json_array"}

ERROR_MESSAGES = {
    "unsupported_scanner": "No adapter for this folder's scanner type",
    "file_too_large": "File exceeds the 10 MiB limit",
    "malformed_xml": "Not well-formed UTF-8 XML",
    "forbidden_entity": "XML declares entities",
    "too_deep": "XML nesting deeper than 50 levels",
    "wrong_root": "XML root element is not nmaprun",
    "malformed_json": "Not valid JSON",
    "not_array": "JSON top level is not an array",
}


def read_scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``, recursively, as scan-file rows."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(folder).select("path", "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time"))


def _trimmed_lower(col):
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def with_context(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Attach folder, office, scanner and run to each file.

    The folder is the path up to its last ``/``; a folder without a source row
    gives NULL context. The run ID is the file name without its last extension.
    ``scan_sources`` has one row per scanned folder; the join lets adaptive
    execution broadcast it when its measured size is small.
    """
    name = F.regexp_extract(F.col("path"), r"[^/]*$", 0)
    stem = F.when(name.rlike(r"^.+\.[^.]*$"), F.regexp_extract(name, r"^(.+)\.[^.]*$", 1))
    src = sources.select(
        F.col("folder").alias("_folder"), F.col("office_id"), F.col("office_name"),
        F.col("region").alias("office_region"), F.col("network_zone").alias("office_network_zone"),
        F.col("scanner_id"), _trimmed_lower(F.col("scanner_type")).alias("scanner_type"))
    framed = files.withColumn("folder", F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1))
    return (framed.join(src, framed["folder"] == src["_folder"], "left").drop("_folder")
            .withColumn("scan_run_id", F.coalesce(stem, name)))


def scan_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Every scan file with its office, scanner and run, numbered in path order."""
    files = spark.read.parquet(f"{source}/scan_files.parquet").drop("content")
    sources = spark.read.parquet(f"{source}/scan_sources.parquet")
    manifest = manifest_of(files, sources)
    return manifest.orderBy("path_rank")


# The manifest stated in SQL, used to cross-check the DataFrame job.
SCAN_MANIFEST_SQL = r"""
WITH f AS (
  SELECT path, length, modification_time,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(path, '[^/]*$', 0) AS file_name
  FROM scan_files)
SELECT f.path, f.folder, s.office_id, s.scanner_id,
       lower(regexp_replace(s.scanner_type, '^\s+|\s+$', '', 'g')) AS scanner_type,
       CASE WHEN regexp_matches(f.file_name, '^.+\.[^.]*$')
            THEN regexp_extract(f.file_name, '^(.+)\.[^.]*$', 1) ELSE f.file_name END
         AS scan_run_id,
       f.length AS file_size, f.modification_time,
       CAST(row_number() OVER (ORDER BY f.path) AS INTEGER) AS path_rank
FROM f LEFT JOIN scan_sources s ON s.folder = f.folder
ORDER BY f.path
"""


def manifest_of(files: DataFrame, sources: DataFrame) -> DataFrame:
    ctx = with_context(files.select("path", "length", "modification_time"), sources)
    ranked = with_global_position(ctx, [F.col("path")], "path_rank")
    return ranked.select("path", "folder", "office_id", "scanner_id", "scanner_type",
                         "scan_run_id", F.col("length").alias("file_size"),
                         "modification_time", "path_rank")


# ------------------------------------------------------------------- screen


#: The XML parser's error code for entities that expand to far more text than the file holds.
AMPLIFICATION_LIMIT = 43


def xml_problem(data: bytes | None) -> str | None:
    """Why an nmap XML document must be rejected, or None when it is safe to parse."""
    if not data:
        return "malformed_xml"
    parser = expat.ParserCreate("UTF-8")
    state = {"depth": -1, "max": 0, "root": None, "entity": False}

    def start(name, _attrs):
        state["depth"] += 1
        if state["root"] is None:
            state["root"] = name
        state["max"] = max(state["max"], state["depth"])

    def end(_name):
        state["depth"] -= 1

    def entity(*_args):
        state["entity"] = True

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.EntityDeclHandler = entity
    parser.UnparsedEntityDeclHandler = entity
    parser.DefaultHandler = lambda _text: None
    try:
        parser.Parse(data, True)
    except expat.ExpatError as error:
        # Expanding an entity that it has already reported may exceed the parser's own limit.
        blown_up = state["entity"] and error.code == AMPLIFICATION_LIMIT
        return "forbidden_entity" if blown_up else "malformed_xml"
    if state["entity"]:
        return "forbidden_entity"
    if state["max"] > MAX_XML_DEPTH:
        return "too_deep"
    if state["root"] != "nmaprun":
        return "wrong_root"
    return None


def _reject_constant(_name):
    raise ValueError("not a JSON number")


def _loads(text: str):
    # Only the form matters here, and integers may have any length.
    return json.loads(text, parse_constant=_reject_constant, parse_int=len)


# Strings, which may hold brackets, and the brackets themselves.
_JSON_MARKS = re.compile(r'"(?:[^"\\]|\\.)*"|[\[{\]}]', re.DOTALL)


def _check_deep_json(text: str) -> None:
    """Raise ValueError unless ``text`` is valid JSON, however deep it nests.

    Each object or array is checked once it closes, with a number in place of
    every one inside it.
    """
    open_parts: list[list[str]] = [[]]
    done = 0
    for mark in _JSON_MARKS.finditer(text):
        if mark[0] in "[{":
            open_parts[-1].append(text[done:mark.start()])
            open_parts.append([])
            done = mark.start()
        elif mark[0] in "]}":
            if len(open_parts) == 1:
                raise ValueError("closing bracket without an opening one")
            closed = open_parts.pop()
            _loads("".join(closed) + text[done:mark.end()])
            open_parts[-1].append("0")
            done = mark.end()
    if len(open_parts) > 1:
        raise ValueError("bracket left open")
    _loads("".join(open_parts[0]) + text[done:])


def json_problem(data: bytes | None) -> str | None:
    """Why a JSON result file must be rejected, or None when it is a JSON array."""
    if not data:
        return "malformed_json"
    try:
        text = data.decode("utf-8")
        try:
            is_array = isinstance(_loads(text), list)
        except RecursionError:
            _check_deep_json(text)
            is_array = text.lstrip()[0] == "["
    except ValueError:
        return "malformed_json"
    return None if is_array else "not_array"


SCREENS = {"nmap_xml": xml_problem, "json_array": json_problem}


@F.arrow_udf(StringType())
def _content_problem(content: pa.Array, file_format: pa.Array) -> pa.Array:
    return pa.array([None if not (data.is_valid and kind.is_valid) else SCREENS[kind.as_py()](data.as_py())
                     for data, kind in zip(content, file_format)], pa.string())


def screen(files: DataFrame, sources: DataFrame, formats: dict[str, str] = FILE_FORMATS) -> DataFrame:
    """Files with context and ``error_type`` (NULL for files that may be ingested).

    Checks run in order and the first failure wins: scanner support, size,
    then the content checks of the scanner's file format, which ``formats`` gives
    for every supported scanner type. Content is handed to the parser only for
    supported files within the size limit, in small batches, so Python's memory does
    not grow with the number of files in a task.
    """
    spark = files.sparkSession
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    ctx = with_context(files, sources)
    file_format = F.create_map(*[F.lit(x) for pair in formats.items() for x in pair])[F.col("scanner_type")]
    supported = file_format.isNotNull()
    small = F.col("length") <= F.lit(MAX_FILE_BYTES)
    content_check = _content_problem(F.when(supported & small, F.col("content")),
                                     F.when(supported & small, file_format))
    return ctx.withColumn(
        "error_type",
        F.when(~supported, F.lit("unsupported_scanner"))
        .when(~small, F.lit("file_too_large"))
        .otherwise(content_check))


def dealt_evenly(files: DataFrame) -> DataFrame:
    """The same files over several tasks for each core.

    Parsing and the rules after it take far longer than reading, and a stored table
    may hold thousands of compressed files in one part, which one task would read.
    """
    tasks = TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(tasks, "path")


def rejected_scan_files(spark: SparkSession, source: str) -> DataFrame:
    """Scan files that cannot be ingested, with reason, size and content hash."""
    files = spark.read.parquet(f"{source}/scan_files.parquet")
    sources = spark.read.parquet(f"{source}/scan_sources.parquet")
    return rejected(screen(files, sources))


def rejected(screened: DataFrame) -> DataFrame:
    """Rejected files with size and content hash (``file_hash`` is used when present)."""
    digest = (F.col("file_hash") if "file_hash" in screened.columns
              else F.sha2(F.col("content"), 256))
    return (screened.where(F.col("error_type").isNotNull())
            .select("path", F.col("length").alias("file_size"), digest.alias("file_hash"),
                    "error_type", "scanner_type", "office_id")
            .orderBy("path"))


def quarantine_records(rejects: DataFrame, quarantined_at: datetime) -> DataFrame:
    """Rows of the ``quarantined_files`` table for rejected files.

    The row ID hashes path and content hash, so recording the same rejection
    twice yields one ID and an idempotent append.
    """
    messages = F.create_map(*[F.lit(x) for kv in ERROR_MESSAGES.items() for x in kv])
    stamp = F.lit(quarantined_at.isoformat()).cast("timestamp")
    return rejects.select(
        F.sha2(F.concat_ws("|", "path", "file_hash"), 256).substr(1, 32).alias("id"),
        F.col("path").alias("filename"),
        F.col("file_size").cast("long").alias("file_size"),
        "file_hash", "error_type",
        F.coalesce(messages[F.col("error_type")], F.col("error_type")).alias("error_message"),
        F.to_json(F.struct(F.col("path"), F.col("error_type"))).alias("error_details_json"),
        "scanner_type", "office_id", stamp.alias("quarantined_at"))
