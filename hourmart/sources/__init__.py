"""Table readers, declared schemas and the layered Parquet store."""

from hourmart.sources.store import Store, conform
from hourmart.sources.tables import Tables, provider_landing_pattern, read_seed_csv, read_table

__all__ = ["Store", "Tables", "conform", "provider_landing_pattern", "read_seed_csv", "read_table"]
