"""The raw feeds of one source folder and their cleaned forms.

:class:`FundTables` is the single place where feeds are read and cleaned.
Every job builds its inputs from it, so a job only reads the columns and
tables it needs (Catalyst prunes the rest) and cleaning rules live in one
place.
"""

from __future__ import annotations

import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators import cleaning
from fundspark.operators.calendar import build_date_dimension
from fundspark.session import reliable_checkpoint
from fundspark.sources.feeds import read_table


# Where the tables of a warehouse load stand in for the cleaned feeds.
LOADED_AS = {
    "funds": "dim_fund", "nav": "fact_nav", "transactions": "fact_transactions", "performance": "fact_performance",
    "holdings": "portfolio_holdings", "benchmarks": "benchmark_indices", "house_aum": "fact_aum", "sip_inflows": "sip_inflows",
    "category_inflows": "category_inflows", "folio_counts": "industry_folio_count", "calendar": "dim_date",
}


class FundTables:
    """Lazily built raw and cleaned DataFrames of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._raw: dict[str, DataFrame] = {}
        self._stored: frozenset[str] = frozenset()

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.source_dir, name)
        return self._raw[name]

    # stored tables -------------------------------------------------------

    def use_stored(self, name: str, table: DataFrame) -> None:
        """Read the cleaned feed ``name`` from where it was written, here and in all that is built on it."""
        setattr(self, name, table)
        self._stored |= {name}
        if name == "nav":
            self.nav_span = table
        if name == "transactions" and "transaction_id" in table.columns:
            self.transactions_with_ids = table

    def storing(self, **columns: tuple[str, ...]) -> FundTables:
        """The same tables, with the cleaned feeds named here stored for the running job, which reads them repeatedly.

        Each comes with its columns to keep (none given: all). What is stored already is not written again.
        """
        tables = copy.copy(self)
        for name, kept in columns.items():
            if name not in tables._stored:
                tables.use_stored(name, reliable_checkpoint(getattr(tables, name).select(*kept or "*")))
        return tables

    # cleaned feeds -------------------------------------------------------

    @cached_property
    def nav(self) -> DataFrame:
        """Deduplicated, validated and gap-filled NAV (amfi_code, date, nav)."""
        return cleaning.clean_nav_history(self.raw("nav_history").select("amfi_code", "date", "nav", "received_at"))

    @cached_property
    def nav_observed(self) -> DataFrame:
        """Deduplicated and validated NAV before filling."""
        return cleaning.valid_nav(self.raw("nav_history").select("amfi_code", "date", "nav", "received_at"))

    @cached_property
    def nav_span(self) -> DataFrame:
        """Every fund with its first and last NAV date; the days between them may be left out."""
        return self.nav_observed

    @cached_property
    def transactions(self) -> DataFrame:
        """Cleaned transactions without surrogate ids (what aggregate reports need)."""
        return cleaning.standardise_transactions(self.raw("investor_transactions"))

    @cached_property
    def transactions_with_ids(self) -> DataFrame:
        """Cleaned transactions with ``transaction_id`` in arrival order."""
        return cleaning.clean_investor_transactions(self.raw("investor_transactions"))

    @cached_property
    def performance(self) -> DataFrame:
        return cleaning.clean_scheme_performance(self.raw("scheme_performance"))

    @cached_property
    def funds(self) -> DataFrame:
        return cleaning.trim_and_dedupe(self.raw("fund_master"))

    @cached_property
    def holdings(self) -> DataFrame:
        return cleaning.trim_and_dedupe(self.raw("portfolio_holdings"))

    @cached_property
    def house_aum(self) -> DataFrame:
        return cleaning.trim_and_dedupe(self.raw("house_aum"))

    @cached_property
    def sip_inflows(self) -> DataFrame:
        return cleaning.trim_and_dedupe(self.raw("sip_inflows"))

    @cached_property
    def category_inflows(self) -> DataFrame:
        return cleaning.trim_and_dedupe(self.raw("category_inflows"))

    @cached_property
    def folio_counts(self) -> DataFrame:
        return cleaning.trim_and_dedupe(self.raw("folio_counts"))

    @cached_property
    def benchmarks(self) -> DataFrame:
        return cleaning.trim_and_dedupe(self.raw("benchmark_closes"))

    @cached_property
    def calendar(self) -> DataFrame:
        """Every day from the earliest to the latest NAV, transaction or index date."""
        return build_date_dimension(
            self.nav_span.select("date"),
            self.transactions.select(F.col("transaction_date").alias("date")).where(F.col("date").isNotNull()),
            self.benchmarks.select("date").where(F.col("date").isNotNull()),
        )

    def cleaned(self, numbered: bool = True) -> dict[str, DataFrame]:
        """The ten cleaned feeds under their warehouse table names.

        With ``numbered=False`` the transactions come without their ids:
        the same rows, without the range sort and staging that numbering
        needs (enough for counting).
        """
        return {
            "dim_fund": self.funds,
            "fact_nav": self.nav,
            "fact_transactions": self.transactions_with_ids if numbered else self.transactions,
            "fact_performance": self.performance,
            "portfolio_holdings": self.holdings,
            "benchmark_indices": self.benchmarks,
            "fact_aum": self.house_aum,
            "sip_inflows": self.sip_inflows,
            "category_inflows": self.category_inflows,
            "industry_folio_count": self.folio_counts,
        }


def fund_tables(spark: SparkSession, source: str | FundTables) -> FundTables:
    """The tables of a source folder, or tables that a job has prepared already."""
    return source if isinstance(source, FundTables) else FundTables(spark, source)
