"""The inputs of the jobs, read lazily: tables of a data folder, or raw NDJSON files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlens.functions.states import state_pairs
from reviewlens.sources import tables
from reviewlens.sources.ndjson import read_whole_objects
from reviewlens.sources.schemas import RAW_BUSINESS_SCHEMA, RAW_REVIEW_SCHEMA


@dataclass(frozen=True)
class Inputs:
    """Reviews and businesses come from ``data_dir`` unless NDJSON files are named."""

    spark: SparkSession
    data_dir: str
    reviews_json: str | None = None
    businesses_json: str | None = None

    def reviews(self) -> DataFrame:
        if self.reviews_json:
            return read_whole_objects(self.spark, self.reviews_json, RAW_REVIEW_SCHEMA)
        return tables.read_reviews_table(self.spark, self.data_dir)

    def businesses(self) -> DataFrame:
        if self.businesses_json:
            return read_whole_objects(self.spark, self.businesses_json, RAW_BUSINESS_SCHEMA)
        return tables.read_businesses_table(self.spark, self.data_dir)

    def states(self) -> list[tuple[str, str]]:
        return state_pairs(tables.read_study_states(self.spark, self.data_dir))

    def review_lines(self) -> DataFrame:
        return tables.read_review_lines(self.spark, self.data_dir)

    def business_lines(self) -> DataFrame:
        return tables.read_business_lines(self.spark, self.data_dir)

    def locations(self) -> list[str]:
        """Every folder or file read, none of which may be written over."""
        return [p for p in (self.data_dir, self.reviews_json, self.businesses_json) if p]

    def path(self, name: str) -> str:
        return tables.table_path(self.data_dir, name)
