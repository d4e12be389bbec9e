"""Container for the five fact tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Facts(NamedTuple):
    """The five fact tables, or the same selection from each of them."""

    site_metrics: DataFrame
    staking_assets: DataFrame
    asset_yields: DataFrame
    asset_prices: DataFrame
    pool_metrics: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()


FACT_TABLES = Facts._fields


def get_asset_name_column(fact_table: str) -> str:
    """Return the column that holds the asset name in a fact table."""
    return "asset" if fact_table == "site_metrics" else "symbol"
