"""Helpers for declaring pipeline stage parameters and persisting DataFrame attributes."""

from __future__ import annotations

from collections.abc import Callable
from typing import ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)


def declare_param(name: str, doc: str, converter: Callable) -> Param:
    """Create a stage ``Param``, to be assigned to the class attribute of the same name."""
    return Param(Params._dummy(), name, doc, typeConverter=converter)


class SavedWithTables(MLReadable, MLWritable):
    """Persists a stage's params and writes the DataFrame attributes in ``tables`` as Parquet."""

    tables: ClassVar[tuple[str, ...]]

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name in self.instance.tables:
            getattr(self.instance, name).write.parquet(f"{path}/{name}")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> SavedWithTables:
        stage = super().load(path)
        for name in stage.tables:
            setattr(stage, name, self.sparkSession.read.parquet(f"{path}/{name}"))
        return stage
