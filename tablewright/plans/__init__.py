"""Jobs over the project tables. Each public job takes (spark, folder), reads
the Parquet tables it needs from that folder and returns a DataFrame."""
