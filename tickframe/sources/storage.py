"""Table storage: Parquet tables by path, the CSV export and JDBC tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def declare_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` if absent."""
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless that folder is already there.

    Each attempt writes to a folder of its own beside ``path``, under a name
    that readers skip, and is renamed once complete.  So ``path`` is always
    whole: a rerun of the same step (a replayed micro-batch, a resumed day)
    leaves it, and what an interrupted attempt wrote is never read.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return False
    parent = path.rstrip("/").rsplit("/", 1)[0]
    attempt = f"{parent}/_attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(attempt)
    fs, source = _fs(spark, attempt)
    if not fs.rename(source, _fs(spark, path)[1]):
        raise RuntimeError(f"could not move a finished write to {path}")
    return True


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``_batch=<id>`` partition of a table,
    once: together with the stream checkpoint this makes the append
    exactly-once across replays."""
    write_once(df, f"{path}/_batch={int(batch_id)}")


def write_batch_parts(df: DataFrame, path: str, by: str, batch_id: int) -> None:
    """Like ``write_batch`` for a table that is laid out by the column ``by`` first: all values are
    written in one go, and each folder ``<by>=<value>/_batch=<id>`` appears once, complete."""
    attempt = f"{path}/_attempt-{uuid.uuid4().hex}"
    df.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).parquet(attempt)
    fs, source = _fs(df.sparkSession, attempt)
    for part in [st.getPath() for st in fs.listStatus(source) if st.getPath().getName().startswith(f"{by}=")]:
        target = _fs(df.sparkSession, f"{path}/{part.getName()}/_batch={int(batch_id)}")[1]
        if not fs.exists(target):
            fs.mkdirs(target.getParent())
            if not fs.rename(part, target):
                raise RuntimeError(f"could not move a finished write to {target}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a table written by ``write_batch`` (empty if none yet)."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])
    return spark.read.schema(with_batch).parquet(path).select(*schema.fieldNames())


def export_csv(df: DataFrame, target_file: str, order: list[str]) -> None:
    """Write ``df`` as one new CSV file with a header, rows in ``order``.

    Rows are sorted and written as parts in parallel, in a folder this call
    creates next to the file; the parts are then copied to ``target_file`` in
    order, as a stream of bytes.
    """
    spark = df.sparkSession
    staging = f"{target_file}.parts-{uuid.uuid4().hex}"
    (df.orderBy(*order).write.mode("errorifexists")
     .option("nullValue", "").option("emptyValue", "")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(staging))
    fs, _ = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    parts = [st.getPath() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
             if st.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(target_file)
    if fs.exists(target):
        raise FileExistsError(target_file)
    out = fs.create(target, False)
    try:
        out.write(bytearray((",".join(df.columns) + "\n").encode()))
        for part in sorted(parts, key=lambda p: int(p.getName().split("-")[1])):
            rows = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(rows, out, 1 << 20, False)
            finally:
                rows.close()
    finally:
        out.close()
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a database table, creating it if absent."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | str | None = None,
              upper: int | str | None = None, partitions: int | None = None) -> DataFrame:
    """Read a database table, in parallel ranges of ``partition_column`` if given."""
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    if partition_column:
        reader = reader.options(partitionColumn=partition_column, lowerBound=lower,
                                upperBound=upper, numPartitions=partitions)
    return reader.load()
