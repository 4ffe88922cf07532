"""Read and write listing pages as HTML files, one per crawl and page: ``<shard>/crawl-7-page-3.html``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    xxhash64,
    zeroifnull,
)

from largada.operators.walk import FETCH_KEY, is_http_error, get_latest_fetches
from largada.sources.files import Files

FILE_NAME_PATTERN = r"crawl-(-?[0-9]+)-page-(-?[0-9]+)\.html\z"
DEFAULT_SHARDS = 32


def write_page_files(
    pages_df: DataFrame, output_dir: str, shards: int = DEFAULT_SHARDS
) -> int:
    """Write the latest fetch of each page byte for byte to a new directory, and return the file count.

    Failed and empty fetches are skipped. Spark's text sink would append a newline, so tasks write the files
    directly, using a hidden temporary file and a rename to make retries idempotent. Files are distributed
    across ``shards`` subdirectories, so that a long crawl does not inflate a single directory listing.
    """
    files = Files(pages_df.sparkSession, output_dir)
    if files.exists(output_dir):
        raise FileExistsError(output_dir)
    files.make_folder(output_dir)
    uri = re.sub(r"^s3[an]:", "s3:", quote(files.qualified(output_dir), safe=":/@"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for shard in batch["shard"].unique().to_pylist():
                fs.create_dir(f"{root}/{shard}")
            for shard, file_name, content in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                temp_path = f"{root}/{shard}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as file:
                    file.write(content)
                fs.move(temp_path, f"{root}/{shard}/{file_name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df = (
        pages_df.filter(~is_http_error(col("http_status")) & (col("html") != ""))
        .join(get_latest_fetches(pages_df).hint("shuffle_hash"), FETCH_KEY, "left_semi")
        .select(
            pmod(F.hash("crawl_id", "page_no"), lit(shards)).alias("shard"),
            format_string("crawl-%d-page-%d.html", "crawl_id", "page_no").alias("name"),
            col("html").cast("binary"),
        )
    )
    return (
        files_df.mapInArrow(write_partition, "files bigint")
        .agg(zeroifnull(F.sum("files")))
        .first()[0]
    )


def read_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read a directory of page files into a DataFrame with the ``listing_pages`` schema.

    Each file is the only fetch of its page, so ``fetch_id`` only identifies the file. The URL and HTTP
    status are not stored in the files and are null.
    """
    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="crawl-*-page-*.html",
        recursiveFileLookup=True,
    )
    # Coalesce because Spark assigns only about 32 files to each task, however small they are.
    files_df = files_df.coalesce(
        max(
            spark.sparkContext.defaultParallelism, files_df.rdd.getNumPartitions() // 64
        )
    )
    path_col = col("path")
    return files_df.filter(path_col.rlike(FILE_NAME_PATTERN)).select(
        xxhash64("path").alias("fetch_id"),
        regexp_extract(path_col, FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("crawl_id"),
        regexp_extract(path_col, FILE_NAME_PATTERN, 2)
        .try_cast("bigint")
        .alias("page_no"),
        lit(None).cast("string").alias("url"),
        lit(None).cast("int").alias("http_status"),
        col("modificationTime").alias("fetched_at"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
    )
