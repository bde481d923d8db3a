"""A table on shared storage whose rows are replaced key by key, in one step for its readers.

Every change writes one new part: the new rows, and the list of keys they stand for.
A small commit file then names the parts that make up the table, and readers follow
the newest one; until it is there, they see the table as it was.  Of a key's rows,
those of the last part that lists it count, so a key listed without rows is gone.
What a change writes follows the change and not the table: parts are only merged
while a newer one is at least half as large as the one before, so that each row is
rewritten a few times at most, and the number of parts grows with the logarithm of
the table's size.

Merged and replaced parts stay on disk for readers that still use them;
`unused_parts` names those that no later reader needs.
"""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class KeyedStore:
    """A table below ``path`` with one or more rows per value of ``keys`` (never null)."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType | str):
        self.spark, self.path, self.keys, self.schema = spark, path, keys, schema
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def read(self) -> DataFrame:
        """The table as the newest commit has it."""
        return self._joined(self._state()[1]["parts"])

    def overwrite(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        number, state = self._state()
        self._commit(number + 1, {**state, "parts": [self._part(rows)]})

    def replace(self, rows: DataFrame, changed: DataFrame, batch: int | None = None) -> None:
        """Replace all rows of the keys in ``changed`` by ``rows``, which hold no other keys.

        Numbered batches come in order, and one that has been committed before is passed over.
        """
        number, state = self._state()
        if batch is not None and batch <= state["batch"]:
            return
        parts = [*state["parts"], self._part(rows, changed)]
        while len(parts) > 1 and parts[-2]["keys"] <= 2 * parts[-1]["keys"]:
            pair = parts[-2:]
            parts[-2:] = [self._part(self._joined(pair), self._listed(pair))]
        self._commit(number + 1, {"batch": state["batch"] if batch is None else batch, "parts": parts})

    def unused_parts(self) -> list[str]:
        """Folders of parts that the newest commit doesn't name."""
        used = {part["name"] for part in self._state()[1]["parts"]}
        return sorted(f"{self.path}/parts/{name}" for name in self._names("parts") if name not in used)

    def _part(self, rows: DataFrame, keys: DataFrame | None = None) -> dict:
        """Write ``rows`` as a part that stands for ``keys``, or for the keys that the rows have."""
        name = uuid4().hex
        rows.write.option("compression", "zstd").parquet(f"{self.path}/parts/{name}/rows")
        if keys is None:
            keys = self.spark.read.schema(rows.schema).parquet(f"{self.path}/parts/{name}/rows")
        keys.select(*self.keys).distinct().write.parquet(f"{self.path}/parts/{name}/keys")
        return {"name": name, "keys": self._keys(name).count()}

    def _keys(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/parts/{name}/keys")

    def _listed(self, parts: list[dict]) -> DataFrame:
        """Every key in ``parts`` with the last one that lists it."""
        keys = self.spark.createDataFrame([], self.schema).select(*self.keys, F.lit(0).alias("_part"))
        for place, part in enumerate(parts):
            keys = keys.unionAll(self._keys(part["name"]).select(*self.keys, F.lit(place)))
        return keys.groupBy(*self.keys).agg(F.max("_part").alias("_part"))

    def _joined(self, parts: list[dict]) -> DataFrame:
        empty = self.spark.createDataFrame([], self.schema)
        read = [self.spark.read.schema(empty.schema).parquet(f"{self.path}/parts/{part['name']}/rows") for part in parts]
        if len(read) < 2:
            return read[0] if read else empty
        # The last part is current as a whole.
        older = read[0].withColumn("_part", F.lit(0))
        for place, rows in enumerate(read[1:-1], 1):
            older = older.unionAll(rows.withColumn("_part", F.lit(place)))
        return older.join(self._listed(parts), [*self.keys, "_part"], "left_semi").drop("_part").select(
            empty.columns).unionAll(read[-1])

    def _names(self, folder: str) -> list[str]:
        path = self._hadoop.Path(f"{self.path}/{folder}")
        return [status.getPath().getName() for status in self._files.listStatus(path)] if self._files.exists(path) else []

    def _state(self) -> tuple[int, dict]:
        """Number and content of the newest complete commit."""
        numbers = sorted((int(name[:-5]) for name in self._names("commits") if name.endswith(".json")), reverse=True)
        for number in numbers:
            file = self._files.open(self._commit_path(number))
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
            file.close()
            if text.endswith("\n"):
                return numbers[0], json.loads(text)
        return (numbers or [0])[0], {"batch": -1, "parts": []}

    def _commit_path(self, number: int):
        return self._hadoop.Path(f"{self.path}/commits/{number:012d}.json")

    def _commit(self, number: int, state: dict) -> None:
        """Create the commit file; fails if another writer was first."""
        file = self._files.create(self._commit_path(number), False)
        try:
            # The line end comes last: a commit without it was cut short and doesn't count.
            file.write(bytearray(json.dumps(state) + "\n", "utf-8"))
        finally:
            file.close()
