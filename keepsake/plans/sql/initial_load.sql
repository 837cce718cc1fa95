-- every query_history row, stamped with the load time
SELECT *, TIMESTAMPTZ '2027-01-01 02:00:00+00' AS archived_at FROM query_history
