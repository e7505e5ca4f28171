"""Cache of materialized tables for reuse across runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from zonetide.runtime.scratch import materialize
from zonetide.runtime.session import run_concurrently
from zonetide.sinks.layer import Layer


class SharedTableCache:
    """Table cache shared by runs with the same session, inputs and output folder.

    The runs' studies may differ only in their years. Tables are materialized to the cluster's
    shared folder, so they use no memory and don't depend on layer files that a rerun overwrites.
    """

    def __init__(self) -> None:
        self._by_path: dict[str, DataFrame] = {}

    def computed_once(
        self, layer: Layer, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Return the cached versions of a layer's tables, materializing any not yet cached."""
        uncached_names = [
            name for name in tables if layer.path(name) not in self._by_path
        ]
        materialized_dfs = run_concurrently(
            layer.spark, materialize, [tables[name] for name in uncached_names]
        )
        self._by_path.update(zip(map(layer.path, uncached_names), materialized_dfs))
        return {name: self._by_path[layer.path(name)] for name in tables}

    def load(self, layer: Layer, name: str) -> DataFrame:
        """Load a saved table. On a cache hit its files aren't parsed, but must still be complete.

        Use only for cleaned tables: they contain no empty strings or NaN, which are saved as null.
        """
        saved_df = layer.load(name)
        return self._by_path.get(layer.path(name), saved_df)
