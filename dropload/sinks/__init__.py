"""Writers: Parquet tables, dated snapshots, CSV, JSON Lines and text exports."""
