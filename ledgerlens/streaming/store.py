"""Stored tables that batches keep up to date.

A snapshot table is a folder of ``version=N`` snapshots, one per micro-batch that
changed it. Spark's file committer writes ``_SUCCESS`` only after every task
of a write has committed, so readers take the highest complete version and a
stopped write is simply ignored. Re-running micro-batch ``N`` rebuilds
``version=N`` from the versions before it, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    found = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(found, "UTF-8")
    found.close()
    return text


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of a table's data files."""
    p, fs = _fs(spark, path)
    found = fs.listFiles(p, True)
    out = []
    while found.hasNext():
        status = found.next()
        if status.getPath().getName().startswith(("_", ".")):
            continue
        out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(out)


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        p, fs = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.parquet(f"{self.path}/version={vs[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/version={version}")


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace exactly the partitions that ``df`` has rows for."""
    options = {"partitionOverwriteMode": "dynamic", "compression": "zstd"}
    df.write.mode("overwrite").options(**options).partitionBy(*columns).parquet(path)


_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min, "bits": F.bitmap_or_agg}


class RunningTotals:
    """Aggregates that grow batch by batch and are merged when read.

    A batch writes only the partial aggregates of its own rows, to its own
    partition, so it costs what the batch holds and a replay changes nothing.
    Every ``fold_every`` batches the partials so far are folded into one table.

    ``keys`` and ``measures``: columns with their types; a measure also names
    how its values combine (``sum``, ``max``, ``min``, or ``bits`` for bitmaps).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Mapping[str, str],
        measures: Mapping[str, tuple[str, str]],
        fold_every: int = 64,
    ):
        self.spark, self.path, self.fold_every = spark, path.rstrip("/"), fold_every
        self.keys, self.measures = list(keys), {m: how for m, (_, how) in measures.items()}
        self.columns = ", ".join([f"`{k}` {t}" for k, t in keys.items()] + [f"`{m}` {t}" for m, (t, _) in measures.items()])
        self.folded = SnapshotTable(spark, f"{self.path}/folded")

    def add(self, partials: DataFrame, batch_id: int) -> None:
        rows = partials.select(*self.keys, *self.measures, F.lit(batch_id).cast("long").alias("batch_id"))
        overwrite_partitions(rows, f"{self.path}/parts", "batch_id")
        if (batch_id + 1) % self.fold_every == 0:
            self.folded.write(self._merged(batch_id, batch_id), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """The totals over all batches, or over those before one."""
        return self._merged(before, None if before is None else before - 1)

    def _merged(self, folded_before: int | None, upto: int | None) -> DataFrame:
        schema = f"{self.columns}, batch_id bigint"
        if path_exists(self.spark, f"{self.path}/parts"):
            parts = self.spark.read.schema(schema).parquet(f"{self.path}/parts")
        else:
            parts = self.spark.createDataFrame([], schema)
        if upto is not None:
            parts = parts.filter(F.col("batch_id") <= upto)
        folds = [v for v in self.folded.versions() if folded_before is None or v < folded_before]
        if folds:
            parts = parts.filter(F.col("batch_id") > folds[-1])
        rows = parts.drop("batch_id")
        if folds:
            rows = rows.unionByName(self.folded.read(before=folds[-1] + 1))
        types = {f.name: f.dataType for f in rows.schema.fields}
        combined = [_COMBINE[how](m).cast(types[m]).alias(m) for m, how in self.measures.items()]
        return rows.groupBy(*self.keys).agg(*combined)


class SeenIds:
    """Which ids earlier batches held, as one bit per id.

    Meant for ids given out by a counter: a bitmap covers 32,768 neighbouring
    ids, so checking a batch reads bitmaps instead of all accepted rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.bitmaps = RunningTotals(spark, path, {"bucket": "bigint"}, {"bits": ("binary", "bits")})

    def add(self, ids: DataFrame, batch_id: int) -> None:
        column = ids.columns[0]
        per_bucket = ids.groupBy(F.bitmap_bucket_number(column).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("bits")
        )
        self.bitmaps.add(per_bucket, batch_id)

    def unseen(self, rows: DataFrame, column: str, batch_id: int) -> DataFrame:
        """The rows whose id no batch before ``batch_id`` held."""
        keyed = rows.withColumn("__bucket", F.bitmap_bucket_number(column))
        bitmaps = self.bitmaps.read(before=batch_id).withColumnsRenamed({"bucket": "__bucket", "bits": "__bits"})
        place = F.bitmap_bit_position(column)
        byte = F.conv(F.hex(F.substring("__bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        known = F.expr("shiftright(__byte, cast(__place % 8 AS int)) & 1 = 1")
        joined = keyed.join(bitmaps, on="__bucket", how="left").withColumns({"__place": place, "__byte": byte})
        return joined.filter(F.col("__bits").isNull() | ~known).select(*rows.columns)
