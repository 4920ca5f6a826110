"""A tree of per-stay exports that can be pruned after it was written.

Layout under the tree's root: ``<export>/patientunitstayid=<id>/part-*``. Whether a stay has
an export is told by its folder alone, so pruning lists folders and reads no rows.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stayframe import spec
from stayframe.plans.storage import scratch_path
from stayframe.sources import sinks as S

# File systems answer slowly but many at once; so many folders are looked at together.
REQUESTS = 32
FOLDERS_TOGETHER = 10_000


class StayExports:
    """Exports in a new folder, which this object makes; only what it has written can be pruned."""

    def __init__(self, spark: SparkSession, name: str = "exports", stay_col: str = spec.STAY) -> None:
        self.spark, self.stay_col = spark, stay_col
        self.root = scratch_path(spark, name)
        self._written: list[str] = []

    def path(self, export: str) -> str:
        return os.path.join(self.root, export)

    def write(self, export: str, rows: DataFrame, order: Sequence[str]) -> None:
        """One folder per stay, rows sorted by ``order``; next to them the export's ``columns``."""
        S.write_per_stay(rows, self.path(export), order, stay_col=self.stay_col)
        S.write_table(self.spark.createDataFrame(rows.dtypes, "name string, type string"), os.path.join(self.path(export), "columns"))
        self._written.append(export)

    def read(self, export: str, schema: T.StructType) -> DataFrame:
        return S.read_per_stay(self.spark, self.path(export), schema, stay_col=self.stay_col)

    def _names(self, export: str) -> Iterator[str]:
        if mounted := S.mounted_folder(self.spark, self.path(export)):
            with os.scandir(mounted) as entries:
                yield from (entry.name for entry in entries)
            return
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(export))
        entries = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatusIterator(folder)
        while entries.hasNext():
            yield entries.next().getPath().getName()

    def _stay_folders(self, export: str) -> Iterator[str]:
        """Names of an export's stay folders, as the file system lists them; other entries are left out."""
        for name in self._names(export):
            key, _, value = name.partition("=")
            if key == self.stay_col and value.lstrip("-").isdigit():
                yield name

    def prune(self, by: str = "series") -> int:
        """Delete all exports of the stays that the export ``by`` lacks; the number of deleted folders.

        Folders that aren't a stay's stay. Pruning again deletes nothing, and after a stop
        halfway it deletes what is left.
        """
        # A local or mounted tree is looked at directly: each request by way of Hadoop takes far longer.
        mounted = S.mounted_folder(self.spark, self.root)
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()

        def prune_one(export: str, name: str) -> bool:
            if mounted:
                if os.path.exists(os.path.join(mounted, by, name)):
                    return False
                shutil.rmtree(os.path.join(mounted, export, name))
                return True
            if S.path_exists(self.spark, os.path.join(self.path(by), name)):
                return False
            folder = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path(export), name))
            return folder.getFileSystem(conf).delete(folder, True)

        deleted = 0
        with ThreadPoolExecutor(REQUESTS) as pool:
            for export in self._written:
                names = self._stay_folders(export) if export != by else iter(())
                while some := list(islice(names, FOLDERS_TOGETHER)):
                    deleted += sum(pool.map(lambda name, export=export: prune_one(export, name), some))
        return deleted
