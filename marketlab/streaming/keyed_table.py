"""A table with one current row per key, kept up to date by a stream.

Every trigger adds its rows as a run: the newest row of each key that it saw.  Runs are
merged when the ones before are not much larger, as in a log-structured merge tree, so a
row is rewritten only a few times and a reader meets few runs however many triggers there
were.  A version is a small note that names the runs of the table.  It appears at once, so
readers between two triggers see whole versions, and a trigger that is repeated after a
failure finds its version there and changes nothing.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.sources.files import file_names, read_note, remove, write_note

# A run is merged with the one before it unless that one has so many times its rows.
GROWTH = 4
# Versions that stay readable after newer ones have replaced them.
KEPT_VERSIONS = 3


def newest_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the highest ``order`` of each key.

    An aggregation, so tasks thin out their own rows before any are moved, and a key with
    very many rows is no burden.
    """
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_newest")) \
        .select(*keys, "_newest.*").select(*rows.columns)


@dataclass
class KeyedTable:
    """The table in ``path``: rows are identified by ``keys``, and the highest ``order`` wins.

    One stream writes at a time; any number of readers can be active.
    """
    spark: SparkSession
    path: str
    keys: list[str]
    order: list[str]
    # What this writer has made itself, and what of it newer versions have replaced.
    own: set[str] = field(default_factory=set)
    replaced: list[tuple[int, str]] = field(default_factory=list)

    def _versions(self) -> list[str]:
        return [n for n in file_names(self.spark, f"{self.path}/versions") if n.endswith(".json")]

    def _newest(self) -> dict:
        versions = self._versions()
        if not versions:
            return {"version": -1, "epoch": -1, "runs": []}
        return json.loads(read_note(self.spark, f"{self.path}/versions/{versions[-1]}"))

    def _merged(self, runs: list[dict]) -> DataFrame:
        return newest_rows(self.spark.read.parquet(*(f"{self.path}/runs/{r['name']}" for r in runs)), self.keys, self.order)

    def _write(self, rows: DataFrame) -> dict:
        name = uuid.uuid4().hex
        self.own.add(f"runs/{name}")
        rows.write.parquet(f"{self.path}/runs/{name}")
        return {"name": name, "rows": self.spark.read.parquet(f"{self.path}/runs/{name}").count()}

    def update(self, rows: DataFrame, epoch: int) -> None:
        """Take in the rows of a trigger; a trigger that has been taken in is left out."""
        old = self._newest()
        if epoch <= old["epoch"]:
            return
        runs = [*old["runs"], self._write(newest_rows(rows, self.keys, self.order))]
        first = len(runs) - 1
        while first and runs[first - 1]["rows"] <= GROWTH * sum(r["rows"] for r in runs[first:]):
            first -= 1
        unused = [f"runs/{r['name']}" for r in runs[first:]] if first < len(runs) - 1 else []
        if unused:
            runs[first:] = [self._write(self._merged(runs[first:]))]
        version = old["version"] + 1
        note = f"versions/{version:012d}.json"
        self.own.add(note)
        write_note(self.spark, f"{self.path}/{note}", json.dumps({"version": version, "epoch": epoch, "runs": runs}))
        self._tidy(version, [*unused, f"versions/{version - 1:012d}.json"])

    def _tidy(self, version: int, unused: list[str]) -> None:
        """Remove what this writer has made and no reader should need any more."""
        self.replaced += [(version, name) for name in unused if name in self.own]
        for entry in [e for e in self.replaced if e[0] <= version - KEPT_VERSIONS]:
            remove(self.spark, f"{self.path}/{entry[1]}")
            self.replaced.remove(entry)

    def read(self) -> DataFrame:
        """The newest version of the table."""
        runs = self._newest()["runs"]
        if not runs:
            raise FileNotFoundError(f"{self.path} has no version yet")
        return self._merged(runs)
