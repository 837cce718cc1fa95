-- login rows with one stamp (the stamp is later than the archive's latest)
SELECT *, TIMESTAMPTZ '2027-01-01 02:00:00+00' AS archived_at FROM login_history
