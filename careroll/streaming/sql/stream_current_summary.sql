SELECT * FROM summaries WHERE snapshot_date = (SELECT max(snapshot_date) FROM calendar)
