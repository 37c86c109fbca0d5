"""Standardized and current views of the source tables, shared by the reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditlake.functions import standardize_strings
from creditlake.operators.latest import current_borrowers, current_loans
from creditlake.sources.tables import read_table


@dataclass
class Prepared:
    spark: SparkSession
    tables_dir: str

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def standardized(self, name: str) -> DataFrame:
        """Silver form of a source table: string values upper-cased, nothing trimmed."""
        return standardize_strings(self.raw(name))

    def current_loans(self) -> DataFrame:
        return current_loans(self.standardized("loans"))

    def current_borrowers(self) -> DataFrame:
        return current_borrowers(self.standardized("borrowers"))
