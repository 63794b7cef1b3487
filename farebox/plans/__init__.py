"""Taxi-domain jobs.  Each public job takes (spark, tables_dir), reads the landed
tables it needs from that folder and returns its result as a DataFrame; the
DataFrame-to-DataFrame steps beside them are reusable on their own."""
