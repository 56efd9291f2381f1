"""Results and metadata of a single report run, as passed to a renderer."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from heatledger.functions.times import now_as_text
from heatledger.sources.files import StoragePath
from heatledger.sources.scratch import write_table


@dataclass(frozen=True)
class ReportRun:
    """A report run's metadata, typed parameters and named result DataFrames."""

    template_name: str
    report_name: str | None
    version: str
    parameters: Mapping[str, object]
    results: Mapping[str, DataFrame]
    description: str | None = None
    generated_at: str = field(default_factory=now_as_text)

    def store(self, spark: SparkSession, output: str) -> ReportRun:
        """Write each result to a table of the same name, then write the ``run.json`` manifest last.

        Returns a copy of the run whose results are read from storage.
        """
        if any(
            part in ("", ".", "..") for name in self.results for part in name.split("/")
        ):
            raise ValueError(
                f"the results {sorted(self.results)} do not all name a folder under {output}"
            )
        stored_dfs = {
            name: write_table(df, f"{output}/{name}")
            for name, df in self.results.items()
        }
        manifest = json.dumps(
            {**vars(self), "results": list(stored_dfs)},
            ensure_ascii=False,
            indent=2,
            default=str,
        )
        StoragePath(spark, f"{output}/run.json").create_text(manifest)
        return replace(self, results=stored_dfs)
