"""Build, store, query and audit SCD Type 2 histories of vehicles, trips and alerts."""
