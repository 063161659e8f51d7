"""Writers: keyed upserts, partitioned tables, CSV and text exports."""
