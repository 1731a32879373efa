"""Tables with one row per key that the batches of a stream update while it runs.

The rows lie in buckets, one folder each.  A batch is merged with the rows of the buckets that it touches,
and these buckets are written anew; all others stay as they are.  A small state file then names the folder
of every bucket and the batch that was merged last.  Readers see the table before or after a batch, never
in between, and a batch that a restarted stream repeats is left out.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class KeyedTable:
    """``key`` names the key columns and ``merge`` says how rows of one key become one: ``{column: aggregate}``.

    ``bucket`` is a whole number computed from the key.  Choose it so that a batch touches few buckets:
    the week of a dated key, for example.  The default spreads keys evenly over 16 buckets.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], merge: dict[str, Column], bucket: Column | None = None):
        self.spark, self.path, self.key, self.merge = spark, path.rstrip("/"), key, merge
        self.bucket = (F.pmod(F.xxhash64(*key), F.lit(16)) if bucket is None else bucket).cast("long")
        self._made: set[str] = set()
        self._jvm = spark.sparkContext._jvm
        self._fs = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def _state(self) -> dict:
        files = self._fs.listStatus(self._at("")) if self._fs.exists(self._at("")) else []
        names = [f.getPath().getName() for f in files]
        numbers = [int(n[6:-5]) for n in names if n.startswith("state-") and n.endswith(".json")]
        if not numbers:
            return {"batch": -1, "folders": {}, "schema": None}
        stream = self._fs.open(self._at(f"state-{max(numbers)}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, state: dict) -> None:
        part, done = self._at(f"part-{uuid.uuid4().hex}"), self._at(f"state-{state['batch']}.json")
        out = self._fs.create(part, True)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if not self._fs.rename(part, done):
            raise RuntimeError(f"could not publish {done.toString()}")
        self._made.add(f"state-{state['batch']}.json")

    def _rows(self, state: dict, buckets: list[int] | None = None) -> DataFrame | None:
        folders = state["folders"]
        some = [f"{self.path}/{folder}/bucket={b}" for b, folder in folders.items() if buckets is None or int(b) in buckets]
        return self.spark.read.schema(StructType.fromJson(state["schema"])).parquet(*some) if some else None

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of some."""
        state = self._state()
        if state["schema"] is None:
            raise ValueError(f"nothing was written to {self.path} yet")
        rows = self._rows(state, buckets)
        return self.spark.createDataFrame([], StructType.fromJson(state["schema"])) if rows is None else rows

    def fold(self, batch: DataFrame, number: int) -> list[int]:
        """Merge the rows of a batch into the table, unless it was merged before; returns the touched buckets."""
        state = self._state()
        kept = batch.is_cached
        batch = batch if kept else batch.persist()
        try:
            touched = sorted(r[0] for r in batch.select(self.bucket).distinct().collect())
            if number > state["batch"]:
                old = self._rows(state, touched)
                rows = batch if old is None else old.unionByName(batch)
                rows = rows.groupBy(*self.key).agg(*[how.alias(name) for name, how in self.merge.items()])
                folder = f"batch-{number}-{uuid.uuid4().hex[:8]}"
                rows.withColumn("bucket", self.bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
                self._made.add(folder)
                self._publish({"batch": number, "schema": json.loads(rows.schema.json()), "folders": state["folders"] | {str(b): folder for b in touched}})
                self._tidy()
            return touched
        finally:
            if not kept:
                batch.unpersist()

    def _tidy(self) -> None:
        """Delete what this object wrote and no bucket uses any more.  Files of earlier runs stay."""
        state = self._state()
        for name in self._made - {*state["folders"].values(), f"state-{state['batch']}.json"}:
            self._fs.delete(self._at(name), True)
            self._made.discard(name)
