"""Writers: datasets, fixed file counts, date-partitioned and clustered tables,
one dataset per source file, and JDBC tables."""
