"""Persistence for fitted stages whose state is a table.

Fitted encoders keep their state as DataFrames (a WoE map or a customer
aggregate table can be as large as the customer base), so saving writes
the params as standard ML metadata and each state table as Parquet beside
it.  Stages written this way load through ``pyspark.ml`` persistence,
including inside a saved ``PipelineModel``.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Model, Transformer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession


class _StageWriter(MLWriter):
    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        tables = self.instance._table_state()
        extra = {"state_json": json.dumps(self.instance._json_state()), "state_tables": sorted(tables)}
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sc, extraMetadata=extra)
        for name, table in tables.items():
            table.write.mode("errorifexists").parquet(os.path.join(path, "state", name))


class _StageReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        meta = DefaultParamsReader.loadMetadata(path, self.sc)
        instance = self.cls()
        DefaultParamsReader.getAndSetParams(instance, meta)
        spark = SparkSession.builder.getOrCreate()
        tables = {name: spark.read.parquet(os.path.join(path, "state", name))
                  for name in meta.get("state_tables", [])}
        instance._restore(json.loads(meta.get("state_json", "{}")), tables)
        return instance


class PersistentStage(MLWritable, MLReadable):
    """Mixin: subclasses describe their JSON-able state and their state tables."""

    def _json_state(self) -> dict:
        return {}

    def _table_state(self) -> dict[str, DataFrame]:
        return {}

    def _restore(self, state: dict, tables: dict[str, DataFrame]) -> None:
        return None

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class PersistentTransformer(Transformer, PersistentStage):
    pass


class PersistentModel(Model, PersistentStage):
    pass
